"""Volume-imbalance bars, implemented as a stateful keyed rule.

Buys add their volume to the imbalance and sells subtract it. The trade that brings the absolute imbalance to the
threshold is included in full and closes the bar, and the imbalance resets to 0. Any excess is discarded, so each
bar boundary depends on the previous one and cannot be derived from a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.operators.keyed_rules import KeyedRule, Record
from tickloom.schemas import ARRIVAL_ORDER, Columns

_DECIMAL_TYPE = "decimal(28, 8)"
_PRICE_COLUMNS: Columns = dict.fromkeys(("open", "high", "low"), "double")

IMBALANCE_BAR: Columns = {
    "symbol": "string",
    "bar_seq": "bigint",
    "product_id": "string",
    **_PRICE_COLUMNS,
    "close": "double",
    "volume": "double",
    "volume_imbalance": "double",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "ticks": "bigint",
}


def with_exact_volumes(usable_trades: DataFrame) -> DataFrame:
    """Prepare trades usable for volume bars as rule input, casting volume and threshold to decimals of scale 8."""
    decimal_trades = with_columns(
        usable_trades,
        **{
            name: f"CAST({name} AS {_DECIMAL_TYPE})" for name in ("volume", "threshold")
        },
    )
    return decimal_trades.drop("exchange")


def _add_trade(trade: Record, bar: Record) -> Iterator[Record]:
    price, volume = trade["price"], trade["volume"]
    if not bar["ticks"]:
        bar.update(
            dict.fromkeys(_PRICE_COLUMNS, price),
            start_time=trade["ts"],
            volume=0,
            volume_imbalance=0,
            ticks=0,
        )
        bar["bar_seq"] = 0 if bar["bar_seq"] is None else bar["bar_seq"] + 1
    bar["high"], bar["low"] = max(bar["high"], price), min(bar["low"], price)
    bar["volume"] += volume
    bar["volume_imbalance"] += volume if trade["side"] == "buy" else -volume
    bar["ticks"] += 1
    if abs(bar["volume_imbalance"]) >= trade["threshold"]:
        volumes = {name: float(bar[name]) for name in ("volume", "volume_imbalance")}
        yield trade | bar | volumes | {"close": price, "end_time": trade["ts"]}
        bar["ticks"] = 0


#: Keyed by raw symbol. Emits each closed bar with the arrival-order columns of its last trade.
VOLUME_IMBALANCE_RULE = KeyedRule(
    key=("symbol",),
    order=ARRIVAL_ORDER,
    state={
        "bar_seq": "bigint",
        **_PRICE_COLUMNS,
        "volume": _DECIMAL_TYPE,
        "volume_imbalance": _DECIMAL_TYPE,
        "start_time": "timestamp",
        "ticks": "bigint",
    },
    output={**IMBALANCE_BAR, **dict.fromkeys(ARRIVAL_ORDER, "bigint")},
    step=_add_trade,
)
