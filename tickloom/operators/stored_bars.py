"""Transformations for writing bars to the offline table and querying them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, materialize, aggregate_by
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MILLI,
    epoch_micros,
    floor_div,
    timestamp_literal,
    micros_between,
)
from tickloom.operators.series import interleave_events, add_row_number
from tickloom.schemas import BAR_SCHEMA, BAR_KEY, MESSAGE_ORDER

_BAR_STRUCT = f"struct({', '.join(BAR_SCHEMA)})"


def with_epoch_millis(bars: DataFrame) -> DataFrame:
    """Add the start and end times in epoch milliseconds, as required by the stored bar schema."""
    return with_columns(
        bars,
        end_timestamp_unix="unix_millis(end_time)",
        start_timestamp_unix="unix_millis(start_time)",
    )


def classify_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate to the latest incoming bar per key and set its upsert ``action``: insert, update or unchanged."""
    latest = aggregate_by(
        incoming,
        BAR_KEY,
        n_messages="count(*)",
        winning_seq="max(seq)",
        bar=f"max_by({_BAR_STRUCT}, struct({', '.join(MESSAGE_ORDER)}))",
    )
    joined = latest.join(
        stored.selectExpr(*BAR_KEY, f"{_BAR_STRUCT} AS held"), list(BAR_KEY), "left"
    )
    action = "CASE WHEN held IS NULL THEN 'insert' WHEN held = bar THEN 'unchanged' ELSE 'update' END"
    return with_epoch_millis(
        joined.selectExpr("bar.*", "n_messages", "winning_seq", f"{action} AS action")
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every bar in either snapshot with its latest values and an ``action``: added, kept or retired."""
    old, new = (
        bars.selectExpr(*BAR_KEY, f"struct(*) AS {name}")
        for name, bars in (("old", before), ("new", after))
    )
    action = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'retired' ELSE 'kept' END"
    joined = with_columns(
        old.join(new, list(BAR_KEY), "full"), action=action, bar="coalesce(new, old)"
    )
    return joined.select(
        *BAR_KEY,
        "action",
        *(f"bar.{name}" for name in after.columns if name not in BAR_KEY),
    )


def filter_products(bars: DataFrame, products: Sequence[str] | None) -> DataFrame:
    """Filter to the given products, or return all bars if ``products`` is None."""
    return (
        bars if products is None else bars.filter(F.col("product_id").isin(*products))
    )


def filter_recent_bars(
    bars: DataFrame, products: Sequence[str] | None, days: int, now: datetime
) -> DataFrame:
    """Return the bars that ended in the ``days`` days up to ``now``, inclusive of both bounds."""
    end_millis = epoch_micros(now) // MICROS_PER_MILLI
    start_millis = end_millis - days * MICROS_PER_DAY // MICROS_PER_MILLI
    return filter_products(bars, products).filter(
        f"end_timestamp_unix BETWEEN {start_millis} AND {end_millis}"
    )


def with_row_id(bars: DataFrame) -> DataFrame:
    """Add ``row_id``, a global row number across all products, ordered by end time."""
    numbered = add_row_number(bars, [], ["end_timestamp_unix", *BAR_KEY], "row_id")
    return numbered.selectExpr("row_id", *bars.columns)


def get_latest_end_micros(bars: DataFrame) -> int:
    """Return the latest end time in epoch microseconds, or 0 if there are no bars.

    Using the result as a literal in time range filters enables file skipping in later scans.
    """
    return bars.selectExpr("coalesce(unix_micros(max(end_time)), 0)").first()[0]


def filter_last_days(bars: DataFrame, days: int, latest_micros: int) -> DataFrame:
    """Return the bars that end at most ``days`` days before ``latest_micros``."""
    return bars.filter(
        f"end_time >= {timestamp_literal(latest_micros - days * MICROS_PER_DAY)}"
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find confirmed and possible gaps in the bars, and the time range of trades to backfill for each.

    ``inter_bar_gap_seconds`` implies when the previous bar ended. If no bar of the product ended then,
    the gap has ``status`` ``missing``: ``until`` is the implied end time and ``after`` is the latest end
    time before it (null if there is none). A null ``inter_bar_gap_seconds`` is inconclusive, as is 0,
    which also occurs after a cold start. The range between such a bar and the preceding end time has
    ``status`` ``unverifiable``.
    """
    end_times = materialize(bars.select("product_id", "end_time").distinct())
    previous_end = "timestamp_micros(unix_micros(start_time) - bigint(rint(coalesce(inter_bar_gap_seconds, 0) * 1e6)))"
    status = "IF(bool_or(inter_bar_gap_seconds != 0), 'missing', 'unverifiable')"
    expected_ends = aggregate_by(
        with_columns(bars, end_time=previous_end), end_times.columns, status=status
    )
    unmatched_ends = materialize(
        expected_ends.join(end_times, end_times.columns, "left_anti")
    )
    timeline = materialize(
        interleave_events(end_times, unmatched_ends, ["product_id"], "end_time")
    )
    gap_starts = timeline.filter("is_event").selectExpr(
        "product_id", "n_events", "end_time AS after"
    )
    candidate_gaps = timeline.filter("NOT is_event").join(
        gap_starts, ["product_id", "n_events"], "left"
    )
    gaps = candidate_gaps.filter("status = 'missing' OR after IS NOT NULL")
    return gaps.selectExpr("product_id", "after", "end_time AS until", "status")


def build_candles(bars: DataFrame, after: datetime, until: datetime) -> DataFrame:
    """Compute candlestick chart geometry for each bar whose start time is in ``(after, until]``."""
    in_range = f"start_time > {timestamp_literal(epoch_micros(after))} AND start_time <= {timestamp_literal(epoch_micros(until))}"
    width_micros = micros_between("start_time", "end_time")
    return bars.filter(in_range).selectExpr(
        *BAR_KEY,
        f"timestamp_micros(unix_micros(start_time) + {floor_div(width_micros, 2)}) AS middle_time",
        f"{width_micros} / 1e3 AS width_ms",
        "CASE WHEN close > open THEN 'inc' WHEN open > close THEN 'dec' ELSE 'neither' END AS direction",
        "open AS body_bottom",
        "close AS body_top",
        "high AS wick_high",
        "low AS wick_low",
    )


def content_hash_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL for two 64-bit hashes of ``columns``. Spark's hash skips nulls, so null flags are hashed too."""
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in columns)
    return [f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)]


def fingerprint(bars: DataFrame) -> DataFrame:
    """Return a single-row summary of the bars with an order-independent ``fingerprint``.

    The fingerprint is built from two exact sums of 64-bit row hashes.
    """
    hashes = content_hash_exprs([f"`{name}`" for name in sorted(bars.columns)])
    hash_sums = ", ".join(
        f"sum(CAST({row_hash} AS decimal(28, 0)))" for row_hash in hashes
    )
    return aggregate_by(
        bars,
        [],
        n_bars="count(*)",
        n_products="count(DISTINCT product_id)",
        first_end_time="min(end_time)",
        last_end_time="max(end_time)",
        fingerprint=f"md5(concat_ws(':', count(*), {hash_sums}))",
    )
