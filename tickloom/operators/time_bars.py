"""Time bars with a configurable window length per product."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import aggregate_by
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    format_duration,
    floor_time,
    micros_between,
)
from tickloom.schemas import TRADE_TIME_ORDER, Columns

WINDOW_KEY = ("product_id", "window_start", "window_end")

TIME_BAR_SCHEMA: Columns = {
    "product_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "ticks": "bigint",
}
# Raw bars keep the sort keys of their first and last trades so that late trades can be merged in.
_TRADE_POSITION_TYPE = "struct<ts: timestamp, trade_seq: bigint, pos: bigint>"
RAW_TIME_BAR_SCHEMA: Columns = {
    **TIME_BAR_SCHEMA,
    "first_trade": _TRADE_POSITION_TYPE,
    "last_trade": _TRADE_POSITION_TYPE,
}

_MERGE_AGGREGATES = {
    "open": "min_by(open, first_trade)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, last_trade)",
    "volume": "sum(volume)",
    "ticks": "sum(ticks)",
    "first_trade": "min(first_trade)",
    "last_trade": "max(last_trade)",
}


def aggregate_time_bars(trades: DataFrame) -> DataFrame:
    """Aggregate valid trades into one raw bar per product and non-empty window, aligned to the Unix epoch."""
    return merge_time_bars(_to_single_trade_bars(trades))


def merge_time_bars(raw_bars: DataFrame) -> DataFrame:
    """Merge raw bars of the same window that were built from different trades."""
    return aggregate_by(raw_bars, WINDOW_KEY, **_MERGE_AGGREGATES)


def aggregate_final_time_bars(trades: DataFrame, lateness: timedelta) -> DataFrame:
    """Aggregate a stream of valid trades, emitting each bar once, when the watermark passes its end.

    The watermark trails the latest trade of any product by ``lateness``. Trades for an already emitted bar are
    dropped. Spark's tumbling windows use one length for all keys, so session windows are used instead: each trade
    opens a session that lasts until the end of its window, and all sessions in a window merge into one.
    """
    bars = _to_single_trade_bars(trades.withWatermark("ts", format_duration(lateness)))
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, {micros_between('ts', 'window_end')} * 0.000001BD)"
    )
    windows = bars.groupBy(*WINDOW_KEY, F.session_window("ts", gap_duration))
    measures = (
        F.expr(expr).alias(name)
        for name, expr in _MERGE_AGGREGATES.items()
        if name in TIME_BAR_SCHEMA
    )
    return windows.agg(*measures).select(*TIME_BAR_SCHEMA)


def _to_single_trade_bars(trades: DataFrame) -> DataFrame:
    window_micros = f"floor(threshold) * {MICROS_PER_SECOND}"
    window_start = floor_time("ts", window_micros)
    sort_key = f"struct({', '.join(TRADE_TIME_ORDER)})"
    return trades.selectExpr(
        "product_id",
        "ts",
        f"{window_start} AS window_start",
        f"timestamp_micros(unix_micros({window_start}) + {window_micros}) AS window_end",
        *(f"price AS {name}" for name in ("open", "high", "low", "close")),
        "volume",
        "1L AS ticks",
        f"{sort_key} AS first_trade",
        f"{sort_key} AS last_trade",
    )
