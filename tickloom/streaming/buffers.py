"""Buffering of low-volume streams into fewer, larger writes.

Writing one row to a sink costs about as much as writing thousands. A buffered consumer therefore stages each
micro-batch in its own table and flushes the rows once a size or time threshold is reached. Because the buffer is a
table, it survives restarts and does not have to fit in any task's memory.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import empty_df
from tickloom.schemas import Columns
from tickloom.streaming.consumer import FULL, Consumer

#: Flush causes other than ``FULL``: idle timeout, maximum wait exceeded, or end of input.
IDLE = "idle"
OVERDUE = "overdue"
DRAINED = "drained"

# Label suffix of the batch holding the rows left over from a flush. That batch supersedes all earlier ones.
_REMAINDER_SUFFIX = ".rest"


@dataclass(frozen=True)
class FlushPolicy:
    """Flush exactly ``size`` rows whenever that many are buffered.

    Fewer rows are flushed only when no row has arrived for ``idle_seconds``; when the oldest row has waited
    ``max_wait_seconds``, which bounds sink staleness under slow but steady input; or when an ``availableNow`` job
    reaches the end of its input. With ``exit_when_idle``, a long-running job also stops after ``idle_seconds`` without
    input, once everything is flushed.
    """

    size: int
    idle_seconds: float = 120
    max_wait_seconds: float = float("inf")
    exit_when_idle: bool = False

    def __post_init__(self) -> None:
        if self.size < 1 or not (self.idle_seconds > 0 and self.max_wait_seconds > 0):
            raise ValueError(
                "A buffer must hold at least one row, and its times must be positive."
            )

    def cause(
        self, n_buffered: int, seconds_quiet: float, seconds_waited: float
    ) -> str | None:
        """Return the reason to flush the buffered rows now, or None if no flush is due."""
        conditions = {
            FULL: n_buffered >= self.size,
            IDLE: seconds_quiet >= self.idle_seconds,
            OVERDUE: seconds_waited >= self.max_wait_seconds,
        }
        return next(
            (cause for cause, is_met in conditions.items() if is_met and n_buffered),
            None,
        )


class BufferedConsumer(Consumer):
    """A consumer for any job that processes rows according to a :class:`FlushPolicy` instead of on every trigger.

    Timeouts are checked once per trigger and reset on restart. The policy may change between runs, but a folder
    cannot be shared between buffered and unbuffered consumers. In a multi-stage pipeline, only the last stage is
    buffered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: FlushPolicy,
        every_seconds: float | None = None,
        one_sequence: bool = True,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        super().__init__(spark, path, every_seconds, one_sequence=one_sequence)
        self.rule = policy
        self.clock = clock

    def start(
        self, stream: DataFrame, process: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process(df, label)`` for each write. In ``availableNow`` mode, block until the job finishes."""
        buffer = _Buffer(self, dict(stream.dtypes), process)
        started = threading.Event()

        def on_trigger(batch_df: DataFrame, label: str) -> None:
            seconds_quiet = buffer.take(batch_df, label)
            if self.rule.exit_when_idle and seconds_quiet >= self.rule.idle_seconds:
                started.wait()
                _stop_after_current_batch(query)

        # Spark skips micro-batches when there is no new data. A rate source with all rows filtered out keeps them running.
        heartbeat_df = (
            self.spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .filter("value < 0")
            .select()
        )
        query = self.each_batch(
            stream.unionByName(heartbeat_df, allowMissingColumns=True), on_trigger
        )
        started.set()
        if self.every_seconds is None:
            query.awaitTermination()
            buffer.flush(DRAINED)
        return query

    def cause_of(self, label: str, n_rows: int) -> str:
        return label.rpartition(".")[2]

    def last_stage(self, path: str, one_sequence: bool) -> Consumer:
        return BufferedConsumer(
            self.spark, path, self.rule, self.every_seconds, one_sequence, self.clock
        )


def _stop_after_current_batch(query: StreamingQuery) -> None:
    """Stop the query from another thread, because ``stop()`` blocks on the current micro-batch.

    Wait until the query is inactive so that no new micro-batch starts only to be interrupted.
    """
    threading.Thread(target=query.stop).start()
    while query.isActive:
        time.sleep(0.01)


class _Buffer:
    """A table-backed buffer made up of all batches appended since the last flush."""

    def __init__(
        self,
        consumer: BufferedConsumer,
        columns: Columns,
        process: Callable[[DataFrame, str], None],
    ) -> None:
        self._consumer, self._process = consumer, process
        self._table = consumer.table("buffer", columns)
        self._flushes = self._table.folder.child("_flushes")
        self._labels: list[str] = []
        for _, label in self._table.newest_first():
            self._labels.insert(0, label)
            if label.endswith(_REMAINDER_SUFFIX):
                break
        self._n_rows = self._count(self._labels)
        if self._labels and self._flushes.has(f"{self._labels[-1]}.json"):
            self.flush(FULL)
        self._last_arrival = self._first_arrival = consumer.clock()
        self._has_run = False
        self._flush_if_due(seconds_quiet=0)

    def take(self, batch_df: DataFrame, label: str) -> float:
        """Buffer a micro-batch, flush if due, and return the seconds since a row last arrived."""
        now = self._consumer.clock()
        # The first micro-batch may be a replay of an empty one from before a restart, so it does not imply idleness.
        self._last_arrival, self._has_run = (
            self._last_arrival if self._has_run else now
        ), True
        if not self._table.has(label) and not batch_df.isEmpty():
            self._table.append(batch_df, label)
            self._labels.append(label)
            self._first_arrival = self._first_arrival if self._n_rows else now
            self._n_rows += self._count([label])
            self._last_arrival = now
        self._flush_if_due(now - self._last_arrival)
        return now - self._last_arrival

    def flush(self, cause: str) -> None:
        """Write the buffered rows. An interrupted flush reuses its original cause and size to keep its labels stable."""
        if not self._n_rows:
            return
        flush_label = self._labels[-1]
        flush_record = self._flushes.record_once(
            f"{flush_label}.json", {"cause": cause, "size": self._consumer.rule.size}
        )

        def write_step(step_df: DataFrame, label: str) -> None:
            if flush_record["cause"] == FULL and step_df.count() < flush_record["size"]:
                self._table.append(step_df, flush_label + _REMAINDER_SUFFIX)
            else:
                self._process(step_df, f"{label}.{flush_record['cause']}")

        self._consumer.work_off(
            self._table.read_batches(self._labels).drop("batch"),
            flush_label,
            write_step,
            flush_record["size"],
        )
        self._table.append(
            empty_df(self._consumer.spark, self._table.columns),
            flush_label + _REMAINDER_SUFFIX,
        )
        self._labels = [flush_label + _REMAINDER_SUFFIX]
        self._n_rows = (
            self._n_rows % flush_record["size"] if flush_record["cause"] == FULL else 0
        )

    def _flush_if_due(self, seconds_quiet: float) -> None:
        seconds_waited = self._consumer.clock() - self._first_arrival
        if cause := self._consumer.rule.cause(
            self._n_rows, seconds_quiet, seconds_waited
        ):
            self.flush(cause)
            self._first_arrival = self._last_arrival

    def _count(self, labels: list[str]) -> int:
        return self._table.read_batches(labels).count() if labels else 0
