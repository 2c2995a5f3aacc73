"""Tick-imbalance bars built by a backfill, persisted so that they can be revised incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import broadcast_if_small, with_columns, materialize, union_all
from tickloom.functions.times import timestamp_literal
from tickloom.operators.stored_bars import with_epoch_millis
from tickloom.operators.tick_bars import (
    RAW_TICK_BAR_SCHEMA,
    finished_bars,
    deduplicate_bars,
)
from tickloom.schemas import BAR_KEY
from tickloom.sources.batch_tables import KeyedTable
from tickloom.sources.daily_tables import DailyTable

_HISTORY_KEY = [*BAR_KEY, "symbol", "bar_seq"]


class BarHistory:
    """A table of all closed raw bars for all symbols.

    The offline table holds only one rounded bar per product and start time. This table also retains the duplicates,
    so that one can replace a bar that a revision removes, and aggregation can resume from any of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            {**RAW_TICK_BAR_SCHEMA, "revision": "string", "retired": "boolean"},
            _HISTORY_KEY,
        )

    def has(self, label: str) -> bool:
        """Return whether the revision with this label has been committed."""
        return self._table.has(label)

    def read(self) -> DataFrame:
        """Return the current bars, excluding soft-deleted ones."""
        return self._table.read().filter("NOT retired").select(*RAW_TICK_BAR_SCHEMA)

    def revise(self, stale_bars: DataFrame, new_bars: DataFrame, label: str) -> None:
        """Upsert the closed bars in ``new_bars`` and soft-delete the ``stale_bars`` they do not replace."""
        new_bars = new_bars.filter("closed")
        deleted_bars = stale_bars.join(new_bars, _HISTORY_KEY, "left_anti")
        changes = union_all(
            [
                with_columns(new_bars, retired="false"),
                with_columns(deleted_bars, retired="true"),
            ]
        )
        self._table.upsert(changes.withColumn("revision", F.lit(label)), label)

    def deliver(self, offline_table: DailyTable, label: str) -> None:
        """Sync the offline table with the latest revision. Keys outside that revision are left unchanged."""
        if offline_table.has(label):
            return
        changed_keys = broadcast_if_small(
            self._table.read()
            .filter(F.col("revision") == label)
            .select(*BAR_KEY)
            .distinct()
        )
        min_start_micros = changed_keys.selectExpr(
            "coalesce(unix_micros(min(start_time)), 0)"
        ).first()[0]
        candidate_bars = (
            self.read()
            .filter(f"start_time >= {timestamp_literal(min_start_micros)}")
            .join(changed_keys, list(BAR_KEY), "left_semi")
        )
        deduplicated_bars = materialize(
            with_epoch_millis(deduplicate_bars(finished_bars(candidate_bars)))
        )
        offline_table.upsert(
            deduplicated_bars,
            label,
            retired=changed_keys.join(deduplicated_bars, list(BAR_KEY), "left_anti"),
        )
