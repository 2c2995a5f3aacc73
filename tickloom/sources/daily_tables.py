"""Keyed Parquet tables partitioned by the UTC date of an event time.

An upsert merges only the affected partitions and rewrites them to a new batch directory (copy-on-write).
A journal records which batch holds the current version of each partition. A read is therefore a single scan
with full predicate pushdown, and the cost of an upsert does not depend on the length of the history.

To avoid small files on low-volume days, a month is stored as one partition until it exceeds a row threshold.
A second partition column, ``reach_days``, bounds how many days a row's other timestamps are from its event
time. It enables partition pruning on those timestamps too, without missing rows that span an unusually long time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import (
    MAX_BROADCAST_ROWS,
    cached,
    count_written,
    with_columns,
    last_per_key,
    empty_df,
    sql_literal,
    aggregate_by,
    union_all,
)
from tickloom.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    timestamp_literal,
    micros_between,
    utc_date,
    to_utc_date,
)
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA, Columns, cast_exprs, to_ddl
from tickloom.sources.batch_tables import AppendTable, batch_folder_name
from tickloom.sources.files import Folder, Journal

#: Months with at most this many rows are not split into daily partitions.
SMALL_MONTH_ROWS = 200_000

_DAY, _REACH = "event_day", "reach_days"
_PARTITION_SCHEMA: Columns = {"batch": "string", _DAY: "string", _REACH: "int"}
_UNKNOWN_DAY = "unknown"
_DAY_OF_MONTH_PATTERN = r"(?<=\d-\d\d)-\d\d$"
# reach_days is rounded up to one of these buckets to limit the files per day. It is null above the largest.
_REACH_BUCKETS = (4, 64)
# The writer that produced a row, and the row's position in that writer's input.
_LINEAGE_SCHEMA: Columns = {"_source": "string", "_seq": "bigint", "_pos": "bigint"}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, its primary key, and the event time column it is partitioned by."""

    columns: Columns
    key: tuple[str, ...]
    event_time: str

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= self.columns.keys():
            raise ValueError(f"The key {self.key} must consist of the table's columns.")
        if self.columns.get(self.event_time) != "timestamp":
            raise ValueError(
                f"The event time {self.event_time!r} must be a timestamp column of the table."
            )


TICK_BAR_LAYOUT = TableLayout(STORED_BAR_SCHEMA, BAR_KEY, "start_time")


@dataclass(frozen=True)
class Period:
    """An inclusive time range from ``first`` to ``last`` on the timestamp ``column``."""

    column: str
    first: datetime
    last: datetime

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows within this period."""
        first, last = (
            timestamp_literal(epoch_micros(ts)) for ts in (self.first, self.last)
        )
        return df.filter(f"`{self.column}` BETWEEN {first} AND {last}")


class DailyTable:
    """A table with one row per key. Supports one writer at a time; readers are isolated from writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TICK_BAR_LAYOUT,
        month_rows: int = SMALL_MONTH_ROWS,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._month_rows = month_rows
        self._folder = Folder(spark, path)
        self._versions = Journal(self._folder.child("_versions"))

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return self._folder.has(batch_folder_name(label))

    def read(self, period: Period | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to ``period``. Later writes do not affect it.

        Partitions outside the period are pruned. For a period on the event time column, they are not even listed.
        """
        partitions = self._current()
        if period is None:
            return self._scan(partitions).select(*self.layout.columns)
        first_date, last_date = (
            to_utc_date(ts).isoformat() for ts in (period.first, period.last)
        )
        by_event_time = period.column == self.layout.event_time
        if by_event_time:
            lower_bound = f"{_DAY}={first_date}"
            upper_bound = f"{_DAY}={last_date}"
            partitions = {
                name: batch
                for name, batch in partitions.items()
                if lower_bound[: len(name)] <= name <= upper_bound
            }
        margin_days = "0" if by_event_time else _REACH
        partition_start = f"try_cast({_DAY} AS date)"
        partition_end = f"IF({_DAY} RLIKE r'{_DAY_OF_MONTH_PATTERN}', {partition_start}, last_day({partition_start}))"
        out_of_range = f"datediff({partition_start}, DATE '{last_date}') > {margin_days} OR datediff(DATE '{first_date}', {partition_end}) > {margin_days}"
        return period.of(
            self._scan(partitions).filter(f"({out_of_range}) IS NOT TRUE")
        ).select(*self.layout.columns)

    def seed(self, df: DataFrame) -> None:
        """Load the initial data, which must have one row per key. Does nothing if the table already has data."""
        if not self.has("seed") and not self._current():
            self._publish(
                df.selectExpr(*cast_exprs(self.layout.columns)),
                self._rows_per_day(df),
                "seed",
                untouched={},
            )

    def upsert(
        self,
        df: DataFrame,
        label: str,
        retired: DataFrame | None = None,
        source: str | None = None,
    ) -> int | None:
        """Upsert ``df`` and delete the ``retired`` rows. Does nothing if ``label`` is already committed.

        Without a ``source``, ``df`` must have one row per key. With one, rows carry their arrival order in ``seq``
        and ``pos``, and each key keeps the source's latest row even if upserts are applied out of order.
        Returns the number of rows written, including unchanged rows in the rewritten partitions.
        """
        if self.has(label):
            return None
        source_literal = sql_literal(source or label)
        order_exprs = ["seq AS _seq", "pos AS _pos"] if source else []
        changes_df = df.selectExpr(
            *cast_exprs(self.layout.columns),
            f"{source_literal} AS _source",
            *order_exprs,
            "true AS _stays",
        )
        if retired is not None:
            deletes_df = retired.select(*{*self.layout.key, self.layout.event_time})
            changes_df = union_all(
                [
                    changes_df,
                    with_columns(deletes_df, _source=source_literal, _stays="false"),
                ]
            )

        with cached(changes_df):
            snapshot = self._current()
            changes_per_day = self._rows_per_day(changes_df)
            n_changes = changes_per_day.total()
            if self.layout.event_time not in self.layout.key:
                changes_per_day |= self._former_days(
                    changes_df, snapshot, changes_per_day, label
                )
            affected_partitions = _find_partitions_for_days(changes_per_day, snapshot)
            month_partitions = {
                name: batch
                for name, batch in affected_partitions.items()
                if name == _to_month_partition(name)
            }
            broadcast_keys = (
                month_partitions != affected_partitions
                and n_changes <= MAX_BROADCAST_ROWS
            )
            merged_df = self._merge(
                self._scan(affected_partitions).drop(*_PARTITION_SCHEMA),
                changes_df,
                source_literal,
                broadcast_keys,
            )
            row_counts = (
                changes_per_day
                + _count_rows_per_partition(self._scan(month_partitions))
                if month_partitions
                else changes_per_day
            )
            untouched = dict(snapshot.items() - affected_partitions.items())
            return self._publish(
                merged_df.filter("_stays IS NOT FALSE").drop("_stays"),
                row_counts,
                label,
                untouched,
            )

    def superseded(self) -> list[str]:
        """Return the partition paths that are not in the current snapshot, which a retention policy may expire."""
        all_partitions = [
            (batch, name)
            for batch in self._folder.names()
            for name in self._folder.child(batch).names()
        ]
        snapshot = self._current()
        return [
            f"{self._folder.path}/{batch}/{name}"
            for batch, name in all_partitions
            if snapshot.get(name) != batch
        ]

    def _current(self) -> dict[str, str]:
        """Map each partition to its batch directory, as of the latest committed upsert."""
        return next(
            (
                record["days"]
                for _, record in self._versions.newest_first()
                if self.has(record["label"])
            ),
            {},
        )

    def _scan(self, partitions: Mapping[str, str]) -> DataFrame:
        schema = {**self.layout.columns, **_LINEAGE_SCHEMA, **_PARTITION_SCHEMA}
        paths = [
            f"{self._folder.path}/{batch}/{name}"
            for name, batch in sorted(partitions.items())
        ]
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths) if paths else empty_df(self.spark, schema)

    def _merge(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        source_literal: str,
        broadcast_keys: bool,
    ) -> DataFrame:
        """Merge the changes into the existing rows, deduplicating by key.

        With ``broadcast_keys``, the changed keys are broadcast so that unmatched existing rows skip the sort.
        For small monthly partitions, sorting all rows is faster than the broadcast.
        """
        key = self.layout.key
        order_by = [f"_source <=> {source_literal}", "_seq", "_pos", "_stays"]
        if not broadcast_keys:
            return last_per_key(union_all([existing_df, changes_df]), key, order_by)
        changed_keys_df = F.broadcast(
            changes_df.selectExpr(*(f"`{name}` AS `_changed_{name}`" for name in key))
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` <=> `_changed_{name}`" for name in key)
        )
        matched_df, unmatched_df = (
            existing_df.join(changed_keys_df, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return union_all(
            [
                unmatched_df,
                last_per_key(union_all([matched_df, changes_df]), key, order_by),
            ]
        )

    def _former_days(
        self,
        changes_df: DataFrame,
        snapshot: Mapping[str, str],
        changes_per_day: Counter[str],
        label: str,
    ) -> Counter[str]:
        """Find other days that contain a changed key, for tables whose key does not include the event time.

        A key above the high-water mark of its series, such as a product's next bar, is new. A replayed key is
        found in the partition of its event time. Only the remaining keys require a full table scan.
        """
        *series_cols, sequence_col = key = list(self.layout.key)
        max_keys_table = AppendTable(
            self.spark,
            f"{self._folder.path}/_greatest",
            dict(changes_df.select(key).dtypes),
        )
        prev_max_df = max_keys_table.newest() or aggregate_by(
            self._scan(snapshot), series_cols, **{sequence_col: f"max({sequence_col})"}
        )
        max_keys_table.append(
            aggregate_by(
                prev_max_df.union(changes_df.select(key)),
                series_cols,
                **{sequence_col: f"max({sequence_col})"},
            ),
            label,
        )

        same_series = [
            F.col(f"asked.{name}").eqNullSafe(F.col(f"known.{name}"))
            for name in series_cols
        ]
        join_conditions = [
            *same_series,
            F.expr(f"asked.{sequence_col} <= known.{sequence_col}"),
        ]
        candidate_keys_df = (
            changes_df.select(key)
            .alias("asked")
            .join(prev_max_df.alias("known"), join_conditions, "left_semi")
        )
        missing_keys_df = candidate_keys_df.join(
            self._scan(_find_partitions_for_days(changes_per_day, snapshot)),
            key,
            "left_anti",
        )
        if missing_keys_df.isEmpty():
            return Counter()
        return self._rows_per_day(
            self._scan(snapshot).join(missing_keys_df, key, "left_semi")
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df,
            **{
                _DAY: f"coalesce(string({utc_date(self.layout.event_time)}), '{_UNKNOWN_DAY}')"
            },
        )

    def _rows_per_day(self, df: DataFrame) -> Counter[str]:
        return _count_rows_per_partition(self._with_day(df))

    def _small_months(
        self, row_counts: Counter[str], untouched: Mapping[str, str]
    ) -> list[str]:
        """Return the months that are written in full and are small enough for a single partition."""
        rows_per_month: Counter[str] = Counter()
        for partition, n_rows in row_counts.items():
            rows_per_month[_to_month_partition(partition)] += n_rows
        fully_written = rows_per_month.keys() - map(_to_month_partition, untouched)
        return sorted(
            month.removeprefix(f"{_DAY}=")
            for month in fully_written
            if rows_per_month[month] <= self._month_rows
        )

    def _reach(self) -> str:
        timestamp_cols = (
            name for name, dtype in self.layout.columns.items() if dtype == "timestamp"
        )
        max_offset_micros = f"greatest(0, {', '.join(f'abs({micros_between(self.layout.event_time, name)})' for name in timestamp_cols)})"
        return f"CASE {' '.join(f'WHEN {max_offset_micros} <= {days * MICROS_PER_DAY} THEN {days}' for days in _REACH_BUCKETS)} END"

    def _publish(
        self,
        df: DataFrame,
        row_counts: Counter[str],
        label: str,
        untouched: Mapping[str, str],
    ) -> int:
        """Write the partitions in parallel and commit. Rebalancing splits large partitions and coalesces small ones."""
        staging_name = self._folder.draft_name()
        batch = batch_folder_name(label)
        month = F.regexp_replace(_DAY, _DAY_OF_MONTH_PATTERN, "")
        partition_value = F.when(
            month.isin(self._small_months(row_counts, untouched)), month
        ).otherwise(F.col(_DAY))
        rebalanced_df = (
            self._with_day(df)
            .withColumns({_DAY: partition_value, _REACH: F.expr(self._reach())})
            .hint("rebalance", _DAY)
        )
        n_written = count_written(
            rebalanced_df.sortWithinPartitions(_DAY, _REACH, *self.layout.key),
            lambda output_df: output_df.write.partitionBy(_DAY, _REACH).parquet(
                f"{self._folder.path}/{staging_name}"
            ),
        )
        written_partitions = dict.fromkeys(
            self._folder.child(staging_name).names(), batch
        )
        self._versions.append(
            {"label": label, "days": {**untouched, **written_partitions}}
        )
        self._folder.publish(staging_name, batch)
        return n_written


def _count_rows_per_partition(df: DataFrame) -> Counter[str]:
    return Counter(
        {f"{_DAY}={day}": n_rows for day, n_rows in df.groupBy(_DAY).count().collect()}
    )


def _find_partitions_for_days(
    days: Counter[str], snapshot: Mapping[str, str]
) -> dict[str, str]:
    """Return the daily or monthly partitions of ``snapshot`` that contain these days."""
    candidates = {*days, *map(_to_month_partition, days)}
    return {name: batch for name, batch in snapshot.items() if name in candidates}


def _to_month_partition(folder: str) -> str:
    """Convert a daily partition name to its monthly partition name. Other names are returned unchanged."""
    return re.sub(_DAY_OF_MONTH_PATTERN, "", folder)
