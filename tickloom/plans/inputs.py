"""Shared readers for query inputs in the data directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades import BarRules
from tickloom.sources.catalog import Catalog, Versioned
from tickloom.sources.daily_tables import Period
from tickloom.sources.settings import parse_bar_settings
from tickloom.sources.tables import read_table, table_path

BARS_TABLE = Versioned("bars")
BARS_VIEW = Versioned("bars_view")


def read_bar_rules(
    spark: SparkSession, data_dir: str, settings: Mapping[str, Any] | None = None
) -> BarRules:
    """Load the symbol map and bar sizes, using ``settings`` if given and the ``bar_settings`` table otherwise."""
    bar_settings = (
        read_table(spark, data_dir, "bar_settings")
        if settings is None
        else parse_bar_settings(spark, settings)
    )
    return BarRules(read_table(spark, data_dir, "symbol_map"), bar_settings)


def read_valid_trades(spark: SparkSession, data_dir: str, bar_type: str) -> DataFrame:
    """Read the trades that pass validation for the given bar type."""
    return read_bar_rules(spark, data_dir).usable_trades(
        read_table(spark, data_dir, "trades"), bar_type
    )


def read_bars_view(
    spark: SparkSession, data_dir: str, workspace: str, period: Period | None = None
) -> DataFrame:
    """Register the stored bars in the workspace catalog and read them through their versioned view."""
    catalog = Catalog(spark, f"{workspace}/store")
    catalog.register(BARS_TABLE, table_path(data_dir, "stored_bars"))
    return catalog.view(BARS_VIEW, BARS_TABLE, period).rows
