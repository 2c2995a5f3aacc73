"""A common schema for all bar types, so that configuration alone determines which bars are built."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, materialize, union_all
from tickloom.operators.series import KeyStats, add_row_number, take_census
from tickloom.operators.tick_bars import (
    SYMBOL_SERIES_KEY,
    finished_bars,
    fold_tick_bars,
)
from tickloom.operators.time_bars import TIME_BAR_SCHEMA, aggregate_time_bars
from tickloom.operators.trades import TICK_IMBALANCE, TIME, VOLUME, BarRules
from tickloom.operators.volume_bars import fold_volume_bars, full_bars
from tickloom.schemas import ARRIVAL_ORDER

COMMON_COLUMNS = (
    "series",
    "bar_seq",
    "product_id",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "start_time",
    "end_time",
)


def _tick_imbalance_bars(trades: DataFrame, census: KeyStats) -> DataFrame:
    return with_columns(
        finished_bars(fold_tick_bars(trades, census=census)), series="symbol"
    )


def _volume_bars(trades: DataFrame, census: KeyStats) -> DataFrame:
    return with_columns(
        full_bars(fold_volume_bars(trades, census=census)), series="product_id"
    )


def _time_bars(trades: DataFrame, census: KeyStats) -> DataFrame:
    bars = materialize(aggregate_time_bars(trades).selectExpr(*TIME_BAR_SCHEMA))
    numbered_bars = add_row_number(bars, ["product_id"], ["window_start"], "bar_seq")
    return with_columns(
        numbered_bars,
        series="product_id",
        start_time="window_start",
        end_time="window_end",
    )


# A new bar type needs an entry here and one in ``VALID_THRESHOLD_CONDITIONS``.
BAR_BUILDERS: dict[str, Callable[[DataFrame, KeyStats], DataFrame]] = {
    TICK_IMBALANCE: _tick_imbalance_bars,
    VOLUME: _volume_bars,
    TIME: _time_bars,
}


def build_configured_bars(trades: DataFrame, rules: BarRules) -> DataFrame:
    """Build each product's bars for every bar type it has a valid threshold for."""
    with take_census(
        rules.mapped_trades(trades).dropna(subset="product_id"),
        SYMBOL_SERIES_KEY,
        ARRIVAL_ORDER,
    ) as key_stats:
        bars_by_type = {
            bar_type: builder(rules.usable_trades(trades, bar_type), key_stats)
            for bar_type, builder in BAR_BUILDERS.items()
        }
    return union_all(
        bars.selectExpr(f"'{bar_type}' AS bar_type", *COMMON_COLUMNS)
        for bar_type, bars in bars_by_type.items()
    )
