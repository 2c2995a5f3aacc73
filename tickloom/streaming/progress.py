"""Persist Spark's micro-batch progress metrics for the streaming queries in a session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from tickloom.dataframes import empty_df
from tickloom.schemas import Columns, to_ddl
from tickloom.sources.files import Folder

#: ``stream_id`` is stable across restarts. ``n_read`` counts a row once for each time the job scans it.
PROGRESS: Columns = {
    "stream_id": "string",
    "batch_no": "bigint",
    "started_at": "timestamp",
    "seconds": "double",
    "write_seconds": "double",
    "n_read": "bigint",
    "n_held": "bigint",
    "n_too_late": "bigint",
    "watermark": "timestamp",
}

_WAIT_TIMEOUT_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """Write a small JSON record for each micro-batch that has input rows or state, without running a Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._session = spark
        self._folder = Folder(spark, path)
        self._running: set[str] = set()
        self._changed = threading.Condition()

    @contextmanager
    def listening(self) -> Iterator[ProgressLog]:
        """Record the progress of queries that run within the context.

        Listener events are asynchronous, so on exit this waits for the pending events of terminated queries.
        """
        streams = self._session.streams
        streams.addListener(self)
        try:
            yield self
        finally:
            active_run_ids = {query.runId for query in streams.active}
            with self._changed:
                self._changed.wait_for(
                    lambda: self._running <= active_run_ids, _WAIT_TIMEOUT_SECONDS
                )
            streams.removeListener(self)

    def read(self) -> DataFrame:
        """Return the progress records written so far. Safe to call while queries are running."""
        if not self._folder.names():
            return empty_df(self._session, PROGRESS)
        return self._session.read.json(
            self._folder.path, to_ddl(PROGRESS), multiLine=True
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if "addBatch" in progress.durationMs and (
            progress.numInputRows or progress.stateOperators
        ):
            record = {
                "stream_id": str(progress.id),
                "batch_no": progress.batchId,
                "started_at": progress.timestamp,
                "seconds": progress.durationMs["triggerExecution"] / 1000,
                "write_seconds": progress.durationMs["addBatch"] / 1000,
                "n_read": progress.numInputRows,
                "n_held": sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
                "n_too_late": sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
                "watermark": progress.eventTime.get("watermark"),
            }
            self._folder.record_once(f"{progress.id}.{progress.batchId}.json", record)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()
