"""Parse responses from Kraken's paginated trade history API."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.functions.json_values import parse_finite_number, with_parsed_json
from tickloom.functions.times import parse_epoch_seconds

# ``result`` maps the pair to its trades and "last" to the next cursor.
RESPONSE_SCHEMA = "struct<error: array<string>, result: map<string, variant>>"
THROTTLED_ERROR = "EGeneral:Too many requests"

PAGE_TRADE_SCHEMA = (
    "struct<pos: int, side: string, price: double, volume: double, ts: timestamp>"
)

# Each element is [price, volume, epoch seconds, side flag, ...].
_TRADES_EXPR = f"""filter(
    transform(elements, (element, pos) -> named_struct(
        'pos', pos,
        'side', CASE WHEN size(element) >= 4 THEN IF(element[3] <=> 'b', 'buy', 'sell') END,
        'price', {parse_finite_number("get(element, 0)")},
        'volume', {parse_finite_number("get(element, 1)")},
        'ts', {parse_epoch_seconds("get(element, 2)")})),
    trade -> trade.side IS NOT NULL AND trade.price IS NOT NULL AND trade.volume IS NOT NULL AND trade.ts IS NOT NULL
)"""
_OUTCOME_EXPR = f"""CASE
    WHEN document IS NULL THEN 'unreadable'
    WHEN array_contains(document.error, '{THROTTLED_ERROR}') THEN 'throttled'
    WHEN next_cursor IS NULL OR elements IS NULL THEN 'failed'
    WHEN size(elements) = 0 THEN 'empty'
    ELSE 'ok'
END"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` column with its parsed fields.

    ``usable`` flags responses with a cursor and at least one element. ``trades`` holds the
    well-formed elements, each with its original index ``pos`` among all ``n_elements``.
    """
    parsed_df = with_columns(
        with_parsed_json(responses_df, "body", RESPONSE_SCHEMA),
        next_cursor="try_cast(CAST(try_element_at(document.result, 'last') AS string) AS bigint)",
        elements="try_cast(try_element_at(document.result, pair) AS array<array<string>>)",
    )
    classified_df = with_columns(
        parsed_df,
        outcome=_OUTCOME_EXPR,
        usable="next_cursor IS NOT NULL AND coalesce(array_size(elements), 0) > 0",
        n_elements="CAST(array_size(elements) AS bigint)",
        trades=_TRADES_EXPR,
    )
    return classified_df.drop("body", "document", "elements")
