"""Classify live exchange frames and parse trades from them.

All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.functions.json_values import (
    parse_finite_number,
    variant_as_string,
    with_parsed_json,
)
from tickloom.functions.times import parse_iso
from tickloom.schemas import COINBASE, KRAKEN, TRADE_SCHEMA, Columns

# The fields read from each exchange's frames.
KRAKEN_FRAME_SCHEMA = "channel: string, data: array<struct<symbol: variant, side: string, price: string, qty: string, timestamp: string>>"
COINBASE_FRAME_SCHEMA = "type: string, product_id: variant, side: string, price: string, last_size: string, time: string"

FRAME_ERROR_SCHEMA: Columns = {
    "frame_id": "bigint",
    "pos": "int",
    "exchange": "string",
    "reason": "string",
    "payload": "string",
}
WHOLE_FRAME_POS = -1

_FRAME_TYPE_EXPR = f"CASE exchange WHEN '{KRAKEN}' THEN document.channel WHEN '{COINBASE}' THEN document.type END"
_CANDIDATE_TRADES_EXPR = f"""CASE
    WHEN document IS NULL THEN array(NULL)
    WHEN exchange = '{KRAKEN}' AND document.channel IS DISTINCT FROM 'heartbeat' THEN document.data
    WHEN exchange = '{COINBASE}' AND document.type = 'ticker' THEN array(named_struct(
        'symbol', document.product_id, 'side', document.side, 'price', document.price,
        'qty', document.last_size, 'timestamp', document.time))
END"""
_ERROR_REASON_EXPR = """CASE
    WHEN unreadable THEN 'unreadable'
    WHEN symbol IS NULL THEN 'no_symbol'
    WHEN (side IN ('buy', 'sell')) IS NOT TRUE THEN 'bad_side'
    WHEN price IS NULL OR volume IS NULL THEN 'bad_number'
    WHEN ts IS NULL THEN 'bad_time'
END"""


def classify_frames(frames_df: DataFrame) -> DataFrame:
    """Add the flags ``unreadable`` (not a JSON object) and ``heartbeat``."""
    parsed_df = with_parsed_json(
        frames_df, "payload", "struct<channel: string, type: string>"
    )
    return with_columns(
        parsed_df,
        unreadable="document IS NULL",
        heartbeat=f"{_FRAME_TYPE_EXPR} <=> 'heartbeat'",
    ).drop("document")


def parse_candidate_trades(frames_df: DataFrame) -> DataFrame:
    """Return one row per candidate trade, plus one row per unparseable frame.

    ``reason`` holds the first validation error and is null for a valid trade, so an invalid trade
    does not affect the others in its frame. Invalid rows keep the raw ``payload``.
    """
    return _explode_candidate_trades(frames_df, "posexplode").select(
        "frame_id", "pos", *TRADE_SCHEMA, "received_at", "reason", "payload"
    )


def parse_frame_contents(frames_df: DataFrame) -> DataFrame:
    """Like :func:`parse_candidate_trades`, but keep all frame columns and emit a row for each frame without trades.

    ``opens_frame`` flags the first row of each frame, ``heartbeat`` flags heartbeats, and ``is_trade`` flags valid trades.
    """
    return with_columns(
        _explode_candidate_trades(frames_df, "posexplode_outer"),
        opens_frame="coalesce(pos, 0) <= 0",
        is_trade="reason IS NULL",
        reason="IF(pos IS NULL, NULL, reason)",
    )


def _explode_candidate_trades(frames_df: DataFrame, explode_func: str) -> DataFrame:
    parsed_df = with_parsed_json(
        frames_df, "payload", f"struct<{KRAKEN_FRAME_SCHEMA}, {COINBASE_FRAME_SCHEMA}>"
    )
    flagged_df = with_columns(
        parsed_df,
        unreadable="document IS NULL",
        heartbeat=f"{_FRAME_TYPE_EXPR} <=> 'heartbeat'",
    )
    typed_df = with_columns(
        flagged_df.selectExpr(
            "*", f"{explode_func}({_CANDIDATE_TRADES_EXPR}) AS (pos, offer)"
        ),
        pos=f"IF(unreadable, {WHOLE_FRAME_POS}, pos)",
        symbol=variant_as_string("offer.symbol"),
        side="offer.side",
        price=parse_finite_number("offer.price"),
        volume=parse_finite_number("offer.qty"),
        ts=parse_iso("offer.timestamp"),
    )
    return with_columns(
        with_columns(typed_df, reason=_ERROR_REASON_EXPR),
        payload="IF(reason IS NULL, NULL, payload)",
    ).drop("document", "offer")


def select_valid_trades(candidates_df: DataFrame) -> DataFrame:
    """Return the candidate trades that passed validation."""
    return candidates_df.filter("reason IS NULL").drop("reason", "payload")


def select_frame_errors(candidates_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the error reason and raw payload."""
    return candidates_df.filter("reason IS NOT NULL").selectExpr(*FRAME_ERROR_SCHEMA)
