"""Detect silences: intervals in which an exchange's feed delivers no trades for a product.

Time is measured by the feed *clock*, the running maximum of ``received_at`` over frames of all exchanges and types.
Heartbeats therefore expose an ongoing silence, and a replay detects the same silences as the live run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.dataframes import (
    with_columns,
    materialize,
    repartition_for_parsing,
    aggregate_by,
)
from tickloom.functions.times import floor_time, timestamp_literal, micros_between
from tickloom.operators.series import Series, window_clause
from tickloom.schemas import Columns
from tickloom.sources.live_frames import select_valid_trades, parse_candidate_trades

DEFAULT_SILENCE_THRESHOLD = timedelta(minutes=10)

FEED_KEY = ("exchange", "product_id")
#: ``resumed_at`` is null while the silence is ongoing.
SILENCE_SCHEMA: Columns = {
    "exchange": "string",
    "product_id": "string",
    "last_frame_id": "bigint",
    "silent_since": "timestamp",
    "resumed_at": "timestamp",
}
SILENCE_KEY = ("product_id", "last_frame_id")


def compute_frame_clocks(
    frames: DataFrame, previous_clock_micros: int | None = None
) -> DataFrame:
    """Return each ``frame_id`` with its ``clock``, resuming from ``previous_clock_micros`` if given."""
    series = Series.measure(frames.select("frame_id", "received_at"), [], ["frame_id"])
    initial_clock = (
        "NULL"
        if previous_clock_micros is None
        else timestamp_literal(previous_clock_micros)
    )
    clock = f"greatest({series.running_max('received_at')}, {initial_clock})"
    return series.own_rows(
        with_columns(series.spans(maxima=["received_at"]), clock=clock)
    ).select("frame_id", "clock")


def detect_silences(
    frames: DataFrame,
    clocks: DataFrame,
    symbol_map: DataFrame,
    threshold: timedelta,
    open_silences: DataFrame | None = None,
) -> DataFrame:
    """Return the silences longer than ``threshold`` that ended within ``frames``, plus each feed's open silence.

    ``open_silences`` carries over the open silences from earlier frames. A silence longer than the threshold cannot
    fit in a time bucket of that width, so each feed is reduced to its first and last frame per bucket before sorting.
    """
    threshold_micros = threshold // timedelta(microseconds=1)
    if threshold_micros <= 0:
        raise ValueError("The silence limit must be positive.")
    trades = select_valid_trades(
        parse_candidate_trades(repartition_for_parsing(frames, "frame_id"))
    ).join(symbol_map, "symbol")
    trade_clocks = trades.select(*FEED_KEY, "frame_id").join(clocks, "frame_id")
    if open_silences is not None:
        trade_clocks = trade_clocks.unionByName(
            open_silences.selectExpr(
                *FEED_KEY, "last_frame_id AS frame_id", "silent_since AS clock"
            )
        )
    buckets = aggregate_by(
        with_columns(trade_clocks, period=floor_time("clock", threshold_micros)),
        [*FEED_KEY, "period"],
        first_heard="min(clock)",
        last_frame_id="max(frame_id)",
        silent_since="max(clock)",
    )
    gaps = with_columns(
        buckets, resumed_at=f"lead(first_heard) {window_clause(FEED_KEY, ['period'])}"
    )
    return materialize(
        gaps.filter(
            f"{silence_exceeds_sql(threshold, 'resumed_at')} IS NOT FALSE"
        ).select(*SILENCE_SCHEMA)
    )


def silence_exceeds_sql(threshold: timedelta, end_time: str) -> str:
    """Return a SQL predicate that is true if a silence lasting until ``end_time`` exceeds ``threshold``."""
    return f"({micros_between('silent_since', end_time)} > {threshold // timedelta(microseconds=1)})"
