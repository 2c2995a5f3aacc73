"""JSON serialization and deserialization of trades, bars and the online store's bar lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.functions.json_values import (
    finite_or_null,
    to_json_object,
    to_json_text,
    record_schema,
    extract_typed_fields,
    with_parsed_json,
)
from tickloom.functions.times import parse_iso
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    MESSAGE_ORDER,
    STORED_BAR_SCHEMA,
    Columns,
)

# In a trade message, product_id is the exchange's raw symbol, which is also the message key.
TRADE_MESSAGE_SCHEMA = "product_id string, side string, price double, volume double, timestamp string, exchange string"

BAR_MESSAGE_ERROR_SCHEMA: Columns = {
    "seq": "bigint",
    "pos": "bigint",
    "key": "string",
    "reason": "string",
    "value": "string",
}

_BAR_ERROR_REASON_EXPR = """CASE
    WHEN document IS NULL THEN 'unreadable'
    WHEN product_id IS NULL THEN 'no_product'
    WHEN start_time IS NULL THEN 'bad_start_time'
    WHEN end_time IS NULL THEN 'bad_end_time'
    WHEN {lacks_key} THEN 'no_key'
END"""


def _to_messages(
    df: DataFrame,
    order: Sequence[str],
    key_expr: str,
    value_expr: str,
    headers: Sequence[str] = (),
) -> DataFrame:
    seq_expr, pos_expr = order
    header_entries = ", ".join(f"'{name}', CAST({name} AS string)" for name in headers)
    return df.selectExpr(
        f"CAST({seq_expr} AS bigint) AS seq",
        f"CAST({pos_expr} AS bigint) AS pos",
        f"{key_expr} AS key",
        f"{value_expr} AS value",
        f"CAST(map({header_entries}) AS map<string, string>) AS headers",
    )


def encode_trades(trades_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Serialize each trade as a message keyed by raw symbol. ``order`` supplies its ``seq`` and ``pos``."""
    value_expr = to_json_object(
        [
            "symbol AS product_id",
            "side",
            "price",
            "volume",
            "ts AS timestamp",
            "exchange",
        ]
    )
    return _to_messages(trades_df, order, "symbol", value_expr)


def decode_trades(messages_df: DataFrame) -> DataFrame:
    """Deserialize trade messages. ``seq`` becomes ``trade_seq``, and unparseable fields become null.

    Trades are validated at ingestion and have by far the highest volume, so this uses the faster ``from_json`` parser.
    """
    parsed_df = messages_df.selectExpr(
        "seq",
        "pos",
        "key",
        f"inline(array(from_json(value, '{TRADE_MESSAGE_SCHEMA}')))",
    )
    return parsed_df.selectExpr(
        "seq AS trade_seq",
        "pos",
        "key AS message_key",
        "timestamp AS timestamp_text",
        "product_id AS symbol",
        "side",
        f"{finite_or_null('price')} AS price",
        f"{finite_or_null('volume')} AS volume",
        f"{parse_iso('timestamp')} AS ts",
        "exchange",
    )


def encode_bars(
    bars_df: DataFrame,
    order: Sequence[str],
    fields: Columns = BAR_SCHEMA,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Serialize each bar as a message keyed by product. The ``headers`` columns become message headers."""
    return _to_messages(bars_df, order, "product_id", to_json_object(fields), headers)


def decode_bars(
    messages_df: DataFrame, fields: Columns = BAR_SCHEMA, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Parse the bar ``fields`` of each message, setting ``reason`` if the product, a timestamp or the ``key`` is missing."""
    parsed_df = with_parsed_json(messages_df, "value", record_schema(fields))
    reason_expr = _BAR_ERROR_REASON_EXPR.format(
        lacks_key=" OR ".join(f"{name} IS NULL" for name in key)
    )
    return with_columns(
        with_columns(parsed_df, **extract_typed_fields("document", fields)),
        reason=reason_expr,
    ).drop("document")


def select_valid_bars(decoded_df: DataFrame, fields: Columns = BAR_SCHEMA) -> DataFrame:
    """Return the decoded bars that passed validation, with their arrival order."""
    return decoded_df.filter("reason IS NULL").selectExpr(*MESSAGE_ORDER, *fields)


def select_bar_message_errors(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the error reason and raw value."""
    return decoded_df.filter("reason IS NOT NULL").selectExpr(*BAR_MESSAGE_ERROR_SCHEMA)


def from_bar_archive(archive_df: DataFrame) -> DataFrame:
    """Convert the ``bar_messages`` table, batch or streaming, to topic messages."""
    return _to_messages(archive_df, ("message_seq", "0"), "message_key", "payload")


def encode_lists(lists_df: DataFrame) -> DataFrame:
    """Serialize each product's array of stored ``bars`` as JSON."""
    return lists_df.selectExpr(
        "product_id", f"{to_json_text('bars', zone_suffix='+00:00')} AS bars_array"
    )


def decode_lists(lists_df: DataFrame) -> DataFrame:
    """Explode each list into one row per stored bar, with its ``pos``. Values that are not JSON arrays yield no rows."""
    fields = {
        name: dtype for name, dtype in STORED_BAR_SCHEMA.items() if name != "product_id"
    }
    parsed_df = with_parsed_json(
        lists_df, "bars_array", f"array<{record_schema(fields)}>"
    )
    exploded_df = parsed_df.selectExpr(
        "product_id", "posexplode(document) AS (pos, entry)"
    )
    return with_columns(exploded_df, **extract_typed_fields("entry", fields)).drop(
        "entry"
    )
