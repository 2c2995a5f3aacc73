"""Apply a user-defined rule to a stream, keeping per-key state in Spark's state store.

State is loaded and saved only for the keys in each micro-batch, so key cardinality is not limited. Spark delivers a
key's rows unsorted, as serialized Arrow payloads. Hot keys use an external merge sort: rows are sorted one run at a
time, and the runs are spilled to the disk-backed state store until they are merged. A task therefore holds only a few
runs and pages in memory, rather than the key's entire backlog.
Sorting and merging operate on Arrow columns; rows are converted to Python values only for the rule's step function.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from tickloom.dataframes import arrow_schema
from tickloom.functions.times import MICROS_PER_MILLI, format_duration, epoch_micros
from tickloom.operators.imbalance_rule import (
    IMBALANCE_BAR,
    VOLUME_IMBALANCE_RULE,
    with_exact_volumes,
)
from tickloom.operators.keyed_rules import KeyedRule, Record
from tickloom.operators.trades import VOLUME, BarRules
from tickloom.schemas import ARRIVAL_ORDER, Columns, cast_exprs, to_ddl
from tickloom.session import STATE_STORE_PROVIDER_CONF, ensure_session_conf
from tickloom.sources.messages import decode_bars, encode_bars
from tickloom.sources.topics import Topic
from tickloom.streaming.consumer import Consumer, OutOfOrderError
from tickloom.streaming.parcels import (
    PAYLOAD_COLUMN,
    serialize_row_groups,
    rebatch_tables,
    serialize_table,
    iter_records,
    deserialize_table,
)

# State store access is expensive both per call and per byte, so use few pages and compress them.
_PAGES_PER_RUN = 32


@dataclass(frozen=True)
class Timeout:
    """Inactivity timeout that calls ``fire(key, state)`` once, like a rule's step, when a key is idle for ``after``.

    Time is measured on the ``event_time`` column. The watermark trails the latest event time of any key by
    ``lateness``; timers fire when it reaches them, and rows behind it are dropped. The watermark advances between
    micro-batches, so results depend on batch boundaries.
    """

    event_time: str
    after: timedelta
    lateness: timedelta
    fire: Callable[[Record, Record], Iterable[Mapping[str, Any]]]


def start_rule(
    df: DataFrame,
    rule: KeyedRule,
    write_batch: Callable[[DataFrame, str], None],
    consumer: Consumer,
    states: DataFrame | None = None,
    timeout: Timeout | None = None,
    run_rows: int = 100_000,
) -> StreamingQuery:
    """Apply ``rule`` to a stream and call ``write_batch(output, label)`` with each micro-batch's output.

    A new consumer uses ``states`` as its initial state. A row that sorts before one already processed for its key is
    an error. Each task sorts ``run_rows`` rows at a time, which controls memory usage and does not affect the result.
    """
    if run_rows < 1:
        raise ValueError("A run must hold at least one row.")
    ensure_session_conf(df.sparkSession, STATE_STORE_PROVIDER_CONF)
    # Spark drops a late payload as a whole, so with a timeout all rows in a payload must share the same event time.
    payloads_df = serialize_row_groups(
        df, [*rule.key, timeout.event_time] if timeout else rule.key, run_rows
    )
    if timeout:
        payloads_df = payloads_df.withWatermark(
            timeout.event_time, format_duration(timeout.lateness)
        )
    output_df = payloads_df.groupBy(*rule.key).transformWithState(
        _RuleProcessor(rule, dict(df.select(*rule.order).dtypes), timeout, run_rows),
        StructType.fromDDL(to_ddl(rule.output)),
        outputMode="append",
        timeMode="eventTime" if timeout else "none",
        initialState=(
            None
            if states is None
            else states.selectExpr(*rule.key, *cast_exprs(rule.state)).groupBy(
                *rule.key
            )
        ),
    )
    return consumer.each_result(output_df, write_batch)


def start_imbalance_bars(
    trades: DataFrame,
    rules: BarRules,
    bars: Topic,
    consumer: Consumer,
    states: DataFrame | None = None,
) -> StreamingQuery:
    """Publish volume-imbalance bars keyed by product, using each product's volume bar threshold."""

    def publish(closed_bars: DataFrame, label: str) -> None:
        bars.publish(encode_bars(closed_bars, ARRIVAL_ORDER, IMBALANCE_BAR), label)

    rules.report_unusable(VOLUME)
    valid_trades = with_exact_volumes(rules.usable_trades(trades, VOLUME))
    return start_rule(valid_trades, VOLUME_IMBALANCE_RULE, publish, consumer, states)


def read_imbalance_bars(bars: Topic) -> DataFrame:
    """Read the published volume-imbalance bars."""
    return decode_bars(bars.read(), IMBALANCE_BAR).select(*IMBALANCE_BAR)


class _RuleProcessor(StatefulProcessor):
    """Run a rule per key, storing its state along with the last row's sort key and the timer's expiry time."""

    def __init__(
        self, rule: KeyedRule, order: Columns, timeout: Timeout | None, run_rows: int
    ) -> None:
        self._rule = rule
        self._timeout = timeout
        self._run_rows = run_rows
        self._last = [f"_last_{name}" for name in order]
        columns = {
            **rule.state,
            **dict(zip(self._last, order.values())),
            "_due": "bigint",
        }
        self._schema = StructType.fromDDL(to_ddl(columns))
        self._as_record = pa.struct(arrow_schema(columns))
        self._page_schemas = StructType.fromDDL(
            "run int, first_row int"
        ), StructType.fromDDL("records binary")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._saved = handle, handle.getValueState("state", self._schema)
        self._pages = handle.getMapState("pages", *self._page_schemas)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        self._save(initialState.asDict(recursive=True))

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        state, metadata = self._load()
        last_sort_key = tuple(metadata[name] for name in self._last)
        expiry_ms = metadata["_due"]
        for table in filter(
            len, self._in_order(deserialize_table(row[PAYLOAD_COLUMN]) for row in rows)
        ):
            if (
                None not in last_sort_key
                and (sort_key := self._place(table, 0)) < last_sort_key
            ):
                raise OutOfOrderError(
                    f"Row {sort_key} of {key} came after row {last_sort_key} had taken effect."
                )
            last_sort_key = self._place(table, -1)
            for record in iter_records(table):
                expiry_ms = self._postponed(expiry_ms, record)
                for output in self._rule.step(record, state):
                    yield self._as_row(output)
        if expiry_ms != metadata["_due"]:
            if metadata["_due"] is not None:
                self._handle.deleteTimer(metadata["_due"])
            self._handle.registerTimer(expiry_ms)
        self._save(state | dict(zip(self._last, last_sort_key), _due=expiry_ms))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        state, metadata = self._load()
        yield from map(
            self._as_row, self._timeout.fire(dict(zip(self._rule.key, key)), state)
        )
        self._save(state | metadata | {"_due": None})

    def _place(self, table: pa.Table, row_index: int) -> tuple:
        return tuple(table[name][row_index].as_py() for name in self._rule.order)

    def _sorting(self, table: pa.Table) -> pa.Array:
        return pc.sort_indices(
            table,
            [(name, "ascending") for name in self._rule.order],
            null_placement="at_start",
        )

    def _in_order(self, tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        """Yield a key's rows in sorted chunks, using an external merge sort.

        The final partial run, which for most keys is the only run, stays in memory. Spilled pages are read back in
        order of their first rows, so any row that sorts before the latest page's first row is safe to emit.
        """
        buffer, page_keys, page_min_keys = [], [], []
        for run_id, run in enumerate(rebatch_tables(tables, self._run_rows)):
            if len(run) < self._run_rows:
                buffer.append(run)
                continue
            run = run.take(self._sorting(run))
            offsets = self._set_down(run, run_id)
            page_keys += [(run_id, offset) for offset in offsets]
            page_min_keys.append(run.select(self._rule.order).take(offsets))

        n_loaded = 0
        for page_index in (
            self._sorting(pa.concat_tables(page_min_keys)).to_pylist()
            if page_min_keys
            else ()
        ):
            buffer.append(page := self._take_up(page_keys[page_index]))
            n_loaded += len(page)
            if n_loaded >= max(self._run_rows, len(buffer[0])):
                sort_indices = self._sorting(
                    combined := pa.concat_tables(buffer).combine_chunks()
                )
                n_ready = sort_indices.index(len(combined) - len(page)).as_py()
                buffer = [combined.take(sort_indices[n_ready:])]
                n_loaded = 0
                yield combined.take(sort_indices[:n_ready])
        combined = pa.concat_tables(buffer).combine_chunks()
        yield combined.take(self._sorting(combined))

    def _set_down(self, run: pa.Table, run_id: int) -> list[int]:
        """Spill a sorted run to the state store and return the starting row offset of each page."""
        page_size = math.ceil(len(run) / _PAGES_PER_RUN)
        offsets = list(range(0, len(run), page_size))
        for offset in offsets:
            self._pages.updateValue(
                (run_id, offset),
                (serialize_table(run.slice(offset, page_size), "zstd"),),
            )
        return offsets

    def _take_up(self, page_key: tuple[int, int]) -> pa.Table:
        (payload,) = self._pages.getValue(page_key)
        self._pages.removeKey(page_key)
        return deserialize_table(payload)

    def _postponed(self, expiry_ms: int | None, record: Record) -> int | None:
        if not (self._timeout and record[self._timeout.event_time]):
            return expiry_ms
        new_expiry_ms = (
            epoch_micros(record[self._timeout.event_time] + self._timeout.after)
            // MICROS_PER_MILLI
        )
        return new_expiry_ms if expiry_ms is None else max(expiry_ms, new_expiry_ms)

    def _load(self) -> tuple[Record, Record]:
        """Load the rule's state and the processor's metadata.

        The state store returns timestamps as numbers, so Arrow is used to convert them back.
        """
        values = self._saved.get() or (None,) * len(self._schema)
        fields = pa.array([values], self._as_record)[0].as_py()
        return {name: fields.pop(name) for name in self._rule.state}, fields

    def _save(self, values: Record) -> None:
        self._saved.update(tuple(map(values.get, self._schema.names)))

    def _as_row(self, output: Mapping[str, Any]) -> Row:
        return Row(**{name: output.get(name) for name in self._rule.output})
