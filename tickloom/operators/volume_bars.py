"""Volume bars: bars of equal traded volume.

Given bar size T and cumulative volume A before and B after a trade, the trade contributes to bars
``floor(A / T)`` through ``floor(B / T)``. A large trade can therefore fill several bars, and the
trade that completes a bar also opens the next, even when it fills the bar exactly. Volumes are
summed as integer units of 1e-8, so exact fills are detected regardless of the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.operators.series import KeyStats, Series
from tickloom.operators.trades import assert_in_order_sql
from tickloom.schemas import ARRIVAL_ORDER, Columns

VOLUME_BAR_SCHEMA: Columns = {
    "product_id": "string",
    "bar_seq": "bigint",
    "unique_id": "bigint",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "start_time": "timestamp",
    "end_time": "timestamp",
}
RAW_VOLUME_BAR_SCHEMA: Columns = {
    **VOLUME_BAR_SCHEMA,
    "closed": "boolean",
    "filled_units": "decimal(38, 0)",
    "last_trade_seq": "bigint",
}
# One trade can complete several bars, so the bar number breaks ties.
COMPLETION_ORDER = ("last_trade_seq", "bar_seq")

# A trade's bar range is exploded in slices so that a very large trade cannot exceed the array size limit.
_BARS_PER_SLICE = 65_536


def _volume_units_sql(volume: str) -> str:
    """Build SQL converting a volume to units of 1e-8. Most scale exactly as doubles, avoiding a slow decimal cast."""
    scaled_double = f"rint({volume} * 1e8)"
    scaled_decimal = (
        f"CAST(CAST({volume} AS decimal(28, 8)) * 100000000 AS decimal(28, 0))"
    )
    return f"IF({volume} < 1e7 AND {scaled_double} / 1e8 = {volume}, bigint({scaled_double}), {scaled_decimal})"


def _full_bar_count_sql(units: str) -> str:
    """Build SQL counting the bars that ``units`` fills. Uses decimal division only where bigint would overflow."""
    return f"IF(greatest(total, size) < {2**63}, bigint({units}) div bigint(size), ({units}) div size)"


def fold_volume_bars(
    trades: DataFrame, previous: DataFrame | None = None, census: KeyStats | None = None
) -> DataFrame:
    """Aggregate valid trades into raw bars per product. The last bar of each product is open.

    ``previous`` is the :func:`carried_state` of a prior run; a trade that sorts before its last trade
    raises an error. Passing key stats as ``census`` avoids a scan.
    """
    with_units = with_columns(trades, units=_volume_units_sql("volume"))
    series = (
        census.series(with_units, ["product_id"])
        if census
        else Series.measure(with_units, ["product_id"], ARRIVAL_ORDER)
    )
    cumulative = with_columns(
        series.spans(sums=["units"]),
        n=series.position,
        total=series.running_sum("units"),
    )
    cumulative = with_columns(
        cumulative, size=_volume_units_sql("threshold"), first_bar="0L"
    )
    if previous is not None:
        open_bars = previous.selectExpr(
            "product_id", "bar_seq AS open_bar", "filled_units", "last_trade_seq"
        )
        cumulative = with_columns(
            cumulative.join(open_bars, "product_id", "left"),
            first_bar=assert_in_order_sql(
                "trade_seq < last_trade_seq", "coalesce(open_bar, 0)"
            ),
            # If the bar size was lowered since the last run, clamp the open bar's volume to one unit below it.
            total="total + least(coalesce(filled_units, 0), size - 1)",
        )
    bar_ranges = with_columns(
        cumulative,
        from_bar=f"first_bar + {_full_bar_count_sql('total - units')}",
        to_bar=f"first_bar + {_full_bar_count_sql('total')}",
    )
    slices = with_columns(
        bar_ranges, from_bar=f"explode(sequence(from_bar, to_bar, {_BARS_PER_SLICE}))"
    )
    exploded = with_columns(
        slices,
        bar_seq=f"explode(sequence(from_bar, least(to_bar, from_bar + {_BARS_PER_SLICE - 1})))",
    )
    bars = aggregate_by(
        exploded,
        ["product_id", "bar_seq"],
        # Unique within a product by construction; the hash makes collisions across products unlikely.
        unique_id="xxhash64(product_id) ^ bar_seq",
        open="min_by(price, n)",
        high="max(price)",
        low="min(price)",
        close="max_by(price, n)",
        volume="round(max(threshold), 8)",
        start_time="min_by(ts, n)",
        end_time="max_by(ts, n)",
        closed="max(to_bar) > bar_seq",
        filled_units="IF(max(to_bar) > bar_seq, max(size), max(total) % max(size))",
        last_trade_seq="max(trade_seq)",
    )
    return bars if previous is None else _merge_open_bars(bars, previous)


def _merge_open_bars(bars: DataFrame, previous: DataFrame) -> DataFrame:
    open_bars = previous.selectExpr(
        "product_id", "bar_seq", "struct(open, high, low, start_time) AS begun"
    )
    return with_columns(
        bars.join(open_bars, ["product_id", "bar_seq"], "left"),
        open="coalesce(begun.open, open)",
        high="greatest(begun.high, high)",
        low="least(begun.low, low)",
        start_time="coalesce(begun.start_time, start_time)",
    ).drop("begun")


def full_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the bars that have reached their volume threshold."""
    return raw_bars.filter("closed")


def carried_state(raw_bars: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return each product's open bar as the state for the next run."""
    open_bars = raw_bars.filter("NOT closed")
    return (
        open_bars
        if previous is None
        else open_bars.unionByName(previous.join(open_bars, "product_id", "left_anti"))
    )
