"""Schemas of the records exchanged between jobs."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

KRAKEN = "Kraken"
COINBASE = "Coinbase"
EXCHANGES = (KRAKEN, COINBASE)

TRADE_SCHEMA: Columns = {
    "symbol": "string",
    "side": "string",
    "price": "double",
    "volume": "double",
    "ts": "timestamp",
    "exchange": "string",
}

# Trade arrival order: message sequence number, then position within the message.
ARRIVAL_ORDER = ("trade_seq", "pos")
TRADE_TIME_ORDER = ("ts", *ARRIVAL_ORDER)

BAR_OHLCV_SCHEMA: Columns = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "cumulative_trade_amount": "double",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "tick_imbalance": "bigint",
    "ticks": "bigint",
}
BAR_ORDER_FLOW_SCHEMA: Columns = {
    "net_buy_ratio": "double",
    "bar_formation_time_seconds": "double",
    "trade_intensity": "double",
    "max_buy_run": "bigint",
    "max_sell_run": "bigint",
    "price_volatility": "double",
    "inter_bar_gap_seconds": "double",
}
BAR_SCHEMA: Columns = {
    "product_id": "string",
    **BAR_OHLCV_SCHEMA,
    **BAR_ORDER_FLOW_SCHEMA,
}
EPOCH_MILLIS_SCHEMA: Columns = {
    "end_timestamp_unix": "bigint",
    "start_timestamp_unix": "bigint",
}
STORED_BAR_SCHEMA: Columns = {**BAR_SCHEMA, **EPOCH_MILLIS_SCHEMA}

BAR_KEY = ("product_id", "start_time")
BAR_ORDER = ("end_time", "start_time")

ONLINE_LIST_SCHEMA: Columns = {"product_id": "string", "bars_array": "string"}
ONLINE_LIST_LENGTH = 14

# Topic message schema. Messages with the same key are ordered by (seq, pos).
MESSAGE_SCHEMA: Columns = {
    "seq": "bigint",
    "pos": "bigint",
    "key": "string",
    "value": "string",
    "headers": "map<string, string>",
}
MESSAGE_ORDER = ("seq", "pos")

MODEL_VERSION_SCHEMA: Columns = {
    "model_name": "string",
    "version": "string",
    "status": "string",
    "experiment_key": "string",
    "feature_config": "string",
    "intercept": "double",
    "weights": "array<struct<feature: string, weight: double>>",
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def cast_exprs(schema: Columns) -> list[str]:
    """Return SQL expressions that select each column in ``schema`` and cast it to its declared type."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
