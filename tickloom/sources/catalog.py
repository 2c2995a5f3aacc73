"""Feature store catalog of named, versioned bar tables and their views."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import ONLINE_LIST_SCHEMA, to_ddl
from tickloom.sources.batch_tables import SHORT_COMPACTION_INTERVAL, KeyedTable
from tickloom.sources.daily_tables import (
    TICK_BAR_LAYOUT,
    DailyTable,
    Period,
    TableLayout,
)
from tickloom.sources.files import Folder

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class CatalogError(LookupError):
    """Raised when the catalog rejects a request. The catalog is left unchanged."""

    outcome = "refused"


class MissingTableError(CatalogError):
    """Raised when no table exists with the given name and version."""

    outcome = "missing_table"


class MissingViewError(CatalogError):
    """Raised when a view does not exist and no parent table was given to create it from."""

    outcome = "missing_view"


class ParentMismatchError(CatalogError):
    """Raised when a view already exists on a different table or table version."""

    outcome = "parent_mismatch"


@dataclass(frozen=True)
class Versioned:
    """The name and version of a table or view."""

    name: str
    version: int = 1

    def __post_init__(self) -> None:
        if not _NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"A name may hold only letters, digits, '_' and '-', not {self.name!r}."
            )

    def __str__(self) -> str:
        return f"{self.name}.v{self.version}"

    @classmethod
    def parse(cls, identifier: str) -> Versioned:
        """Parse an identifier of the form ``name`` or ``name:version``."""
        name, _, version = identifier.partition(":")
        return cls(name, int(version or 1))


@dataclass(frozen=True)
class View:
    """A view of all columns of one table version, optionally filtered to a period."""

    name: Versioned
    parent: Versioned
    rows: DataFrame
    created: bool


class Catalog:
    """A catalog of tables and views under one root directory. Metadata persists across sessions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables = Folder(spark, f"{self.root}/tables")
        self._views = Folder(spark, f"{self.root}/views")

    def offline_table(
        self, table: Versioned, layout: TableLayout | None = None
    ) -> DailyTable:
        """Get or create an offline table for the full bar history. New tables default to the tick-imbalance layout.

        The layout is stored in the table metadata, so later callers can omit it. A conflicting layout
        raises ``CatalogError``.
        """
        metadata = self._tables.read_record(f"{table}.json")
        layout = layout or (_parse_layout(metadata) if metadata else TICK_BAR_LAYOUT)
        self._declare(table, layout, external_path=None)
        return DailyTable(self.spark, f"{self.root}/offline/{table}", layout)

    def online_table(self, table: Versioned) -> KeyedTable:
        """Return the online table, which stores each product's latest bars as a JSON array."""
        path = f"{self.root}/online/{table}"
        return KeyedTable(
            self.spark,
            path,
            ONLINE_LIST_SCHEMA,
            ["product_id"],
            SHORT_COMPACTION_INTERVAL,
        )

    def register(
        self, table: Versioned, path: str, layout: TableLayout = TICK_BAR_LAYOUT
    ) -> None:
        """Register existing Parquet bars as an external table without copying or modifying them."""
        self._declare(table, layout, external_path=path)

    def read(self, table: Versioned, period: Period | None = None) -> DataFrame:
        """Read an offline or external table, optionally filtered to ``period``."""
        metadata = self._tables.read_record(f"{table}.json")
        if metadata is None:
            raise MissingTableError(f"There is no table {table}.")
        if metadata["external_path"]:
            df = self.spark.read.schema(to_ddl(metadata["columns"])).parquet(
                metadata["external_path"]
            )
            return period.of(df) if period else df
        return self.offline_table(table).read(period)

    def view(
        self,
        view: Versioned,
        table: Versioned | None = None,
        period: Period | None = None,
    ) -> View:
        """Get a view, or create it on ``table``. A view's parent table cannot be changed."""
        metadata = self._views.read_record(f"{view}.json")
        if metadata is None:
            if table is None:
                raise MissingViewError(
                    f"There is no view {view}; name a table to create it on."
                )
            df = self.read(table, period)
            self._views.write_record(f"{view}.json", {"parent": asdict(table)})
            return View(view, table, df, created=True)
        parent = Versioned(**metadata["parent"])
        if table is not None and table != parent:
            raise ParentMismatchError(
                f"The view {view} belongs to {parent}, not to {table}."
            )
        return View(view, parent, self.read(parent, period), created=False)

    def _declare(
        self, table: Versioned, layout: TableLayout, external_path: str | None
    ) -> None:
        metadata = {
            **asdict(layout),
            "key": list(layout.key),
            "external_path": external_path,
        }
        if (
            existing := self._tables.record_once(f"{table}.json", metadata)
        ) != metadata:
            raise CatalogError(
                f"The table {table} already exists with another definition: {existing}."
            )


def _parse_layout(metadata: dict[str, Any]) -> TableLayout:
    return TableLayout(
        metadata["columns"], tuple(metadata["key"]), metadata["event_time"]
    )
