"""Streaming jobs that aggregate trades into bars."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import cached, with_columns, materialize
from tickloom.jobs.bars import (
    NUMBERED_TICK_BAR,
    TICK_BAR_SPEC,
    TICK_BAR_SPEC_BY_TRADE_TIME,
    VOLUME_BAR_SPEC,
    IncrementalBarSpec,
)
from tickloom.operators.lateness import (
    READY,
    STANDARD_LATENESS,
    TOO_LATE,
    WAITING,
    classify_trade_lateness,
)
from tickloom.operators.tick_bars import CLOSING_ORDER
from tickloom.operators.time_bars import (
    RAW_TIME_BAR_SCHEMA,
    WINDOW_KEY,
    aggregate_final_time_bars,
    aggregate_time_bars,
    merge_time_bars,
)
from tickloom.operators.trades import (
    REJECTED_TRADE_SCHEMA,
    SIZED_TRADE_SCHEMA,
    TICK_IMBALANCE,
    TIME,
    BarRules,
)
from tickloom.operators.volume_bars import COMPLETION_ORDER, VOLUME_BAR_SCHEMA
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.session import MERGE_SESSIONS_LOCALLY_CONF, ensure_session_conf
from tickloom.sources.batch_tables import (
    LONG_COMPACTION_INTERVAL,
    AppendTable,
    KeyedTable,
)
from tickloom.sources.messages import decode_bars, encode_bars
from tickloom.sources.topics import Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.totals import merge_totals

_TICK_HEADERS = ("symbol", "bar_seq")


def open_rejected_trades_table(consumer: Consumer) -> AppendTable:
    """Open the table of trades that failed a bar job's validation, with the rejection reason for each."""
    return consumer.table("rejected_trades", REJECTED_TRADE_SCHEMA)


def start_tick_bars(
    trades: DataFrame,
    rules: BarRules,
    bars: Topic,
    consumer: Consumer,
    open_bars: DataFrame | None = None,
) -> StreamingQuery:
    """Publish tick-imbalance bars, keyed by product. Late trades are added to the currently open bar.

    A new consumer can bootstrap its state from the ``open_bars`` saved by a batch job. The stream
    must then contain only trades after those the batch job processed.
    """

    def publish(closed_bars: DataFrame, label: str) -> None:
        publish_tick_bars(closed_bars, bars, label)

    return _start_bar_aggregation(
        trades, rules, TICK_BAR_SPEC, publish, consumer, open_bars
    )


def publish_tick_bars(closed_bars: DataFrame, bars: Topic, label: str) -> None:
    """Publish closed bars in the order they closed."""
    bars.publish(encode_bars(closed_bars, CLOSING_ORDER, headers=_TICK_HEADERS), label)


def read_tick_bars(bars: Topic) -> DataFrame:
    """Read the published tick-imbalance bars, taking ``symbol`` and ``bar_seq`` from the message headers."""
    decoded_df = with_columns(
        decode_bars(bars.read()),
        symbol="headers['symbol']",
        bar_seq="bigint(headers['bar_seq'])",
    )
    return decoded_df.selectExpr(*NUMBERED_TICK_BAR)


def start_volume_bars(
    trades: DataFrame, rules: BarRules, bars: Topic, consumer: Consumer
) -> StreamingQuery:
    """Publish volume bars, keyed by product."""

    def publish(completed_bars: DataFrame, label: str) -> None:
        bars.publish(
            encode_bars(completed_bars, COMPLETION_ORDER, VOLUME_BAR_SCHEMA), label
        )

    return _start_bar_aggregation(trades, rules, VOLUME_BAR_SPEC, publish, consumer)


def read_volume_bars(bars: Topic) -> DataFrame:
    """Read the published volume bars."""
    return decode_bars(bars.read(), VOLUME_BAR_SCHEMA).selectExpr(*VOLUME_BAR_SCHEMA)


def open_time_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that :func:`start_time_bars` maintains."""
    return KeyedTable(
        spark, path, RAW_TIME_BAR_SCHEMA, WINDOW_KEY, LONG_COMPACTION_INTERVAL
    )


def start_time_bars(
    trades: DataFrame, rules: BarRules, bars: KeyedTable, consumer: Consumer
) -> StreamingQuery:
    """Upsert the time bars affected by each micro-batch. Late trades are always included."""

    def process_batch(valid_trades: DataFrame, label: str) -> None:
        merge_totals(
            bars,
            aggregate_time_bars(valid_trades),
            merge_time_bars,
            "window_start",
            label,
        )

    return _start_on_valid_trades(trades, rules, TIME, process_batch, consumer)


def start_final_time_bars(
    trades: DataFrame,
    rules: BarRules,
    bars: AppendTable,
    consumer: Consumer,
    lateness: timedelta = STANDARD_LATENESS,
) -> StreamingQuery:
    """Append each finalized time bar once, for readers that cannot handle updates. Idle products' bars also close.

    Trades at most ``lateness`` behind the global maximum event time are always included. Later ones are included only
    if their bar has not been written yet, which depends on micro-batch boundaries. A ``ProgressLog`` shows how often
    late trades were dropped.
    """
    ensure_session_conf(trades.sparkSession, MERGE_SESSIONS_LOCALLY_CONF)
    rules.report_unusable(TIME)
    return consumer.each_result(
        aggregate_final_time_bars(rules.usable_trades(trades, TIME), lateness),
        bars.append_if_any,
    )


class ReorderedTickBars:
    """Builds tick-imbalance bars in event-time order. Each bar is published once and never updated.

    With ``quiet_after``, a buffered trade is released once any symbol has traded that much later, and trades that
    arrive that late are rejected.
    """

    def __init__(
        self,
        bars: Topic,
        consumer: Consumer,
        lateness: timedelta = STANDARD_LATENESS,
        quiet_after: timedelta | None = None,
    ) -> None:
        self.bars = bars
        self.consumer = consumer
        self.lateness = lateness
        self.quiet_after = quiet_after
        self.too_late = consumer.table("too_late_trades", SIZED_TRADE_SCHEMA)
        self._fold = TICK_BAR_SPEC_BY_TRADE_TIME
        self._waiting = consumer.table("waiting_trades", SIZED_TRADE_SCHEMA)
        self._open_bars = consumer.table("open_bars", self._fold.state_columns)

    def start(self, trades: DataFrame, rules: BarRules) -> StreamingQuery:
        """Buffer trades until their order is final, then aggregate them into bars."""
        if self._open_bars.has(self.consumer.label("end")):
            raise RuntimeError(
                "This stream has been finished, so later trades could not be kept in order."
            )
        return _start_on_valid_trades(
            trades, rules, TICK_IMBALANCE, self._process, self.consumer
        )

    def finish(self) -> None:
        """Flush the buffered trades. Call this only after the stream has permanently ended."""
        buffered_trades = self._waiting.newest()
        if buffered_trades is not None:
            self._fold.step(
                buffered_trades,
                self._open_bars,
                self._publish,
                self.consumer.label("end"),
            )

    def _process(self, valid_trades: DataFrame, label: str) -> None:
        if self._waiting.has(label):
            return
        arrival_key = f"struct({', '.join(ARRIVAL_ORDER)})"
        self.consumer.check_order(
            label,
            *valid_trades.selectExpr(
                f"min({arrival_key})", f"max({arrival_key})"
            ).first(),
        )
        buffered_trades = self._waiting.newest()
        pending_trades = (
            valid_trades
            if buffered_trades is None
            else valid_trades.unionByName(buffered_trades)
        )
        classified_df = materialize(
            classify_trade_lateness(pending_trades, self.lateness, self.quiet_after)
        )
        self.too_late.append_if_any(
            classified_df.filter(f"status = '{TOO_LATE}'"), label
        )
        self._fold.step(
            classified_df.filter(f"status = '{READY}'"),
            self._open_bars,
            self._publish,
            label,
        )
        self._waiting.append(classified_df.filter(f"status = '{WAITING}'"), label)

    def _publish(self, closed_bars: DataFrame, label: str) -> None:
        self.bars.publish(
            encode_bars(
                closed_bars, ("unix_micros(end_time)", "bar_seq"), headers=_TICK_HEADERS
            ),
            label,
        )


def _start_bar_aggregation(
    trades: DataFrame,
    rules: BarRules,
    spec: IncrementalBarSpec,
    publish: Callable[[DataFrame, str], None],
    consumer: Consumer,
    open_bars: DataFrame | None = None,
) -> StreamingQuery:
    state_table = consumer.table("open_bars", spec.state_columns)
    if open_bars is not None and not state_table.last_batch():
        state_table.append(open_bars, "handover")
    return _start_on_valid_trades(
        trades,
        rules,
        spec.bar_type,
        lambda valid_trades, label: spec.step(
            valid_trades, state_table, publish, label
        ),
        consumer,
    )


def _start_on_valid_trades(
    trades: DataFrame,
    rules: BarRules,
    bar_type: str,
    process: Callable[[DataFrame, str], None],
    consumer: Consumer,
) -> StreamingQuery:
    """Quarantine each micro-batch's invalid trades and pass the valid ones to ``process``."""
    rules.report_unusable(bar_type)
    rejected_table = open_rejected_trades_table(consumer)

    def validate_and_process(batch_df: DataFrame, label: str) -> None:
        with cached(rules.judged_trades(batch_df, bar_type)) as validated_df:
            rejected_table.append_if_any(validated_df.filter("verdict != 'ok'"), label)
            process(
                validated_df.filter("verdict = 'ok'").select(*SIZED_TRADE_SCHEMA), label
            )

    return consumer.start(trades, validate_and_process)
