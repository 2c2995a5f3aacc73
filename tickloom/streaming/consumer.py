"""Exactly-once stream processing.

Spark replays an uncommitted micro-batch with the same rows and batch ID. Each micro-batch gets a
label derived from that ID, and table writes are idempotent per label.

The bar jobs keep their state in these tables rather than in Spark's per-key state store. This lets
a micro-batch reuse the batch operators, which spread a hot symbol across many tasks, whereas a
per-key stateful operator would send all of its trades to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import cached, with_columns, materialize
from tickloom.operators.series import add_row_number
from tickloom.schemas import Columns
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.files import Folder, Journal

FULL, MICRO_BATCH = "full", "micro_batch"

# Columns that define the arrival order of frames, trades and messages.
_ARRIVAL_COLUMNS = ("frame_id", "trade_seq", "seq", "pos")


class OutOfOrderError(RuntimeError):
    """Raised when incoming rows precede rows that have already been processed."""


class Consumer:
    """Manages a streaming job's checkpoints and state in a single folder.

    With ``every_seconds``, the job runs on a processing-time trigger until stopped. Otherwise it uses
    ``availableNow`` to process the available data and exit. A job restarted on the same folder resumes
    from its checkpoint.

    Micro-batches larger than ``rows_per_step`` are processed in steps of that size, in arrival order
    regardless of file layout. A restart resumes at the unfinished step.

    ``one_sequence`` means that sequence numbers increase across the whole stream, as in the input
    tables, so a decrease is an error. Disable it for topics, where sequence numbers are per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        every_seconds: float | None = None,
        rows_per_step: int | None = None,
        one_sequence: bool = True,
    ) -> None:
        if rows_per_step is not None and rows_per_step < 1:
            raise ValueError("A step must take at least one row.")
        self.spark = spark
        self.path = path
        self.every_seconds = every_seconds
        self.rows_per_step = rows_per_step
        self.one_sequence = one_sequence
        self._folder = Folder(spark, path)
        self._rewinds = Journal(self._folder.child("rewinds"))

    def rewind(self) -> None:
        """Reset the stream position by switching to a new checkpoint. Tables are kept, so this suits stateless jobs."""
        self._rewinds.append({"at": datetime.now(UTC).isoformat()})

    def table(self, name: str, columns: Columns) -> AppendTable:
        """Open a table owned by this job, such as a state or quarantine table."""
        return AppendTable(self.spark, f"{self._folder.path}/{name}", columns)

    def reading(self) -> str:
        """Return an ID for this consumer's current pass over the stream, unique across consumers."""
        return f"{self._folder.identity()}.{self._rewinds.length()}"

    def label(self, batch_id: int | str) -> str:
        """Return this consumer's batch label for ``batch_id``."""
        return f"{self.reading()}.{batch_id}"

    def cause_of(self, label: str, n_rows: int) -> str:
        """Return what triggered a batch: reaching the step size (``FULL``) or the end of its micro-batch."""
        return FULL if n_rows == self.rows_per_step else MICRO_BATCH

    def start(
        self, stream: DataFrame, process: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process(df, label)`` for each micro-batch, or for each of its steps."""
        return self.each_batch(
            stream,
            lambda df, label: self.work_off(df, label, process, self.rows_per_step),
        )

    def each_batch(
        self, stream: DataFrame, process: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process(df, label)`` for each whole micro-batch."""
        label_prefix = self.reading()
        writer = stream.writeStream.option(
            "checkpointLocation",
            f"{self._folder.path}/checkpoints/{self._rewinds.length()}",
        )
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.every_seconds * 1000)} milliseconds"
            )
        return writer.foreachBatch(
            lambda df, batch_id: process(df, f"{label_prefix}.{batch_id}")
        ).start()

    def each_result(
        self, stateful_df: DataFrame, emit: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``emit(df, label)`` with the output of a Spark stateful operator for each micro-batch.

        Spark commits state only when the output is computed, so it is materialized even if ``emit`` skips the label.
        """
        if self.rows_per_step is not None:
            raise ValueError(
                "A job with state in Spark's store takes whole micro-batches; limit them at its source."
            )
        return self.each_batch(
            stateful_df, lambda df, label: emit(materialize(df), label)
        )

    def start_stages(
        self, **stages: Callable[[Consumer], StreamingQuery]
    ) -> list[StreamingQuery]:
        """Start a pipeline of jobs connected by topics, each with its own checkpoint under this folder.

        In ``availableNow`` mode, each stage finishes before the next one starts.
        """
        queries: list[StreamingQuery] = []
        for stage_number, (name, start_stage) in enumerate(stages.items(), 1):
            create_consumer = (
                self.last_stage if stage_number == len(stages) else self._stage
            )
            queries.append(
                start_stage(
                    create_consumer(
                        f"{self._folder.path}/{name}", self.one_sequence and not queries
                    )
                )
            )
            if self.every_seconds is None:
                queries[-1].awaitTermination()
        return queries

    def last_stage(self, path: str, one_sequence: bool) -> Consumer:
        """Create the consumer for the last stage of a pipeline."""
        return self._stage(path, one_sequence)

    def _stage(self, path: str, one_sequence: bool) -> Consumer:
        return Consumer(
            self.spark, path, self.every_seconds, self.rows_per_step, one_sequence
        )

    def check_order(
        self,
        label: str,
        min_arrival: Sequence[int] | None,
        max_arrival: Sequence[int] | None,
    ) -> None:
        """Raise :class:`OutOfOrderError` if ``min_arrival`` is not after the previous batch's ``max_arrival``."""
        if min_arrival is None or not self.one_sequence:
            return
        high_water_marks = Journal(
            self._folder.child(f"marks/{self._rewinds.length()}")
        )
        previous_mark = next(
            (
                mark
                for _, mark in high_water_marks.newest_first()
                if mark["label"] != label
            ),
            None,
        )
        if previous_mark and list(min_arrival) <= previous_mark["last"]:
            raise OutOfOrderError(
                f"Arrival {min_arrival[0]} came after arrival {previous_mark['last'][0]} had taken effect."
            )
        high_water_marks.append({"label": label, "last": list(max_arrival)})

    def work_off(
        self,
        df: DataFrame,
        label: str,
        process: Callable[[DataFrame, str], None],
        max_rows: int | None,
    ) -> None:
        """Pass rows to ``process`` in arrival order, at most ``max_rows`` at a time, skipping completed steps."""
        backlog = self._folder.child("backlog")
        # A replayed micro-batch must be split the same way as on its first attempt, even if the limit has changed.
        max_rows = backlog.record_once(f"{label}.json", {"rows_per_step": max_rows})[
            "rows_per_step"
        ]
        if max_rows is None or not (
            backlog.has(label) or _split_backlog(df, max_rows, backlog, label)
        ):
            process(df, label)
            return
        steps_folder = backlog.child(label)
        completed_steps = Journal(steps_folder.child("_done"))
        while steps_folder.has(f"step={(step := completed_steps.length())}"):
            process(
                df.sparkSession.read.schema(df.schema).parquet(
                    f"{steps_folder.path}/step={step}"
                ),
                f"{label}.{step}",
            )
            completed_steps.append({})


def _split_backlog(df: DataFrame, max_rows: int, backlog: Folder, label: str) -> bool:
    """If ``df`` exceeds ``max_rows``, write it in arrival-ordered steps of that size. Return whether it was split."""
    with cached(df):
        if df.count() <= max_rows:
            return False
        numbered_df = add_row_number(
            df,
            [],
            [column for column in _ARRIVAL_COLUMNS if column in df.columns],
            "step",
        )
        staging_dir = backlog.draft_name()
        with_columns(numbered_df, step=f"step div {max_rows}").write.partitionBy(
            "step"
        ).parquet(f"{backlog.path}/{staging_dir}")
    backlog.publish(staging_dir, label)
    return True
