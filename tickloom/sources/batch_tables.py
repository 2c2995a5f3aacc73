"""Append-only Parquet tables with idempotent batch writes.

Each batch is an immutable ``batch=<label>`` directory that is committed atomically. The label
identifies the unit of work, such as a micro-batch, so retrying that work is a no-op. A journal records
the batch order, so neither writes nor latest-batch lookups need to list the table directory. Data is
never overwritten or deleted, so readers are isolated from concurrent writes. Each table supports a
single writer at a time, though another job may compact it concurrently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import last_per_key, empty_df
from tickloom.schemas import Columns, cast_exprs, to_ddl
from tickloom.sources.files import Folder, Journal

# Number of upserts between compactions: short for tables that stay small, long for those that grow over time.
SHORT_COMPACTION_INTERVAL = 16
LONG_COMPACTION_INTERVAL = 512

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_BATCH_PREFIX = "batch="
_SNAPSHOT_PREFIX = "snapshot."
_SEED_SNAPSHOT = f"{_SNAPSHOT_PREFIX}seed"


class Batch(NamedTuple):
    """A single committed write to a table."""

    number: int
    label: str


def batch_folder_name(label: str) -> str:
    """Validate a batch label and return its directory name."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A batch label may hold only letters, digits and '_.-', not {label!r}."
        )
    return _BATCH_PREFIX + label


class AppendTable:
    """An append-only table of batches, each partitioned by the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns
        self._partitions = list(partition_by)
        self._order = Journal(self.folder.child("_order"))

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return self.folder.has(batch_folder_name(label))

    def labels(self) -> list[str]:
        """Return the labels of all batch directories, in no particular order."""
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.folder.names()
            if name.startswith(_BATCH_PREFIX)
        ]

    def newest_first(self) -> Iterator[Batch]:
        """Yield committed batches from newest to oldest, skipping uncommitted write attempts."""
        seen = set()
        for batch_number, record in self._order.newest_first():
            if record["label"] not in seen and self.has(record["label"]):
                seen.add(record["label"])
                yield Batch(batch_number, record["label"])

    def batches(self, first: int = 0) -> list[Batch]:
        """Return the batches numbered ``first`` or higher, oldest first."""
        return sorted(
            takewhile(lambda batch: batch.number >= first, self.newest_first())
        )

    def last_batch(self) -> Batch | None:
        """Return the latest batch, or ``None`` if there are no batches."""
        return next(self.newest_first(), None)

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch unless one with this label already exists."""
        if not self.has(label):
            self._order.append({"label": label})
            self.write(df, label)

    def append_if_any(self, df: DataFrame, label: str) -> None:
        """Call :meth:`append` unless ``df`` is empty. Evaluates ``df`` twice, so it should be cheap to compute."""
        if not df.isEmpty():
            self.append(df, label)

    def write(self, df: DataFrame, label: str) -> None:
        """Write a batch to a staging directory, then commit it atomically."""
        staging_name = self.folder.draft_name()
        df.selectExpr(*cast_exprs(self.columns)).write.parquet(
            f"{self.folder.path}/{staging_name}", partitionBy=self._partitions
        )
        self.folder.publish(staging_name, batch_folder_name(label))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.labels()).drop("batch")

    def read_batches(self, labels: Sequence[str]) -> DataFrame:
        """Read the given batches, with each row's batch label in the ``batch`` column."""
        schema = {**self.columns, "batch": "string"}
        if not labels:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(self.path_of, labels))

    def newest(self) -> DataFrame | None:
        """Read the latest batch, if any. Intended for tables where each batch is a full snapshot of a job's state."""
        latest_batch = self.last_batch()
        return (
            self.read_batches([latest_batch.label]).drop("batch")
            if latest_batch
            else None
        )

    def path_of(self, label: str) -> str:
        """Return the path of a batch directory."""
        return f"{self.folder.path}/{batch_folder_name(label)}"


class KeyedTable:
    """A merge-on-read table with one row per key, where the latest batch takes precedence.

    An upsert writes only the incoming rows, regardless of table size. Reads merge the latest snapshot
    with the batches written after it, and :meth:`compact` writes a new snapshot. Filters on the key are
    pushed down through the merge; use a ``DailyTable`` for data that is queried by other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        compact_every: int = SHORT_COMPACTION_INTERVAL,
    ) -> None:
        self.keys = list(keys)
        self.compact_every = compact_every
        self._table = AppendTable(spark, path, columns)

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been applied."""
        return self._table.has(label)

    def seed(self, df: DataFrame) -> None:
        """Write ``df``, which must be unique by key, as the initial snapshot. No-op if the table has any batches."""
        if not self._table.last_batch():
            self._table.append(df.sortWithinPartitions(*self.keys), _SEED_SNAPSHOT)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace rows by key. ``df`` must be unique by key."""
        self._table.append(df.sortWithinPartitions(*self.keys), label)
        if len(self._live_labels()[1]) >= self.compact_every:
            self.compact()

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self._merged(*self._live_labels())

    def compact(self) -> None:
        """Write a snapshot sorted by key, so that key range scans can skip most files.

        The snapshot is named after the last upsert it includes, so concurrent upserts are still ordered after it.
        """
        snapshot_labels, upsert_labels = self._live_labels()
        if upsert_labels:
            self._table.write(
                self._merged(snapshot_labels, upsert_labels).orderBy(*self.keys),
                _SNAPSHOT_PREFIX + upsert_labels[-1],
            )

    def superseded(self) -> list[str]:
        """Return the batch directories that new readers no longer need and a retention policy may delete."""
        labels, (snapshot_labels, upsert_labels) = (
            self._table.labels(),
            self._live_labels(),
        )
        retained_labels = {
            *snapshot_labels,
            *upsert_labels,
            *(label.removeprefix(_SNAPSHOT_PREFIX) for label in snapshot_labels),
        }
        return [
            self._table.path_of(label)
            for label in labels
            if label not in retained_labels
        ]

    def _live_labels(self) -> tuple[list[str], list[str]]:
        """Return the labels of the latest snapshot, if any, and of the subsequent upserts, oldest first."""
        upsert_labels: list[str] = []
        for _, label in self._table.newest_first():
            snapshot_label = (
                label if label == _SEED_SNAPSHOT else _SNAPSHOT_PREFIX + label
            )
            if self._table.has(snapshot_label):
                return [snapshot_label], upsert_labels
            upsert_labels.insert(0, label)
        return [], upsert_labels

    def _merged(
        self, snapshot_labels: list[str], upsert_labels: list[str]
    ) -> DataFrame:
        if not upsert_labels:
            return self._table.read_batches(snapshot_labels).drop("batch")
        latest_df = upserts_df = self._table.read_batches(upsert_labels)
        if len(upsert_labels) > 1:
            ranked_df = upserts_df.withColumn(
                "batch",
                F.array_position(
                    F.split(F.lit(" ".join(upsert_labels)), " "), F.col("batch")
                ),
            )
            latest_df = last_per_key(ranked_df, self.keys, ["batch"])
        if not snapshot_labels:
            return latest_df.drop("batch")
        unchanged_df = (
            self._table.read_batches(snapshot_labels)
            .drop("batch")
            .join(upserts_df, self.keys, "left_anti")
        )
        return latest_df.drop("batch").unionByName(unchanged_df)
