"""Health and latency metrics for feed ingestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, aggregate_by, union_all
from tickloom.functions.times import (
    MICROS_PER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
)
from tickloom.schemas import KRAKEN, Columns
from tickloom.sources.live_frames import (
    classify_frames,
    select_valid_trades,
    parse_candidate_trades,
)

LATENCY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FEED_HOUR_KEY = ("exchange", "hour_start")
FEED_HOUR: Columns = {
    "exchange": "string",
    "hour_start": "timestamp",
    "request_count": "bigint",
    "unreadable_count": "bigint",
    "heartbeat_count": "bigint",
    "wait_sum": "double",
    "wait_max": "double",
}


def _union_requests(frames: DataFrame, fetches: DataFrame) -> DataFrame:
    live = with_columns(frames, source="'live'", read_at="received_at")
    history = with_columns(
        fetches, source="'history'", read_at="fetched_at", exchange=f"'{KRAKEN}'"
    )
    return union_all([live, history])


def request_totals(frames: DataFrame, fetches: DataFrame) -> DataFrame:
    """Aggregate request counts, wait times and heartbeats per exchange across live and history reads."""
    return aggregate_by(
        _union_requests(classify_frames(frames), fetches),
        ["exchange"],
        request_count="count(*)",
        timed_count="count(wait_seconds)",
        wait_sum="sum(wait_seconds)",
        wait_mean="avg(wait_seconds)",
        heartbeat_count="count_if(heartbeat)",
    )


def daily_latency(frames: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of wait time per source, exchange and UTC day."""
    timed_requests = with_columns(
        _union_requests(frames, fetches).filter("wait_seconds IS NOT NULL"),
        read_date=utc_date("read_at"),
    )
    daily_stats = aggregate_by(
        timed_requests,
        ["source", "exchange", "read_date"],
        n_reads="count(*)",
        wait_max="max(wait_seconds)",
        found=f"percentile_approx(wait_seconds, array({', '.join(map(str, LATENCY_QUANTILES.values()))}))",
    )
    return with_columns(
        daily_stats, **{name: f"found[{i}]" for i, name in enumerate(LATENCY_QUANTILES)}
    ).drop("found")


def delivery_lag(frames: DataFrame, tolerance: timedelta) -> DataFrame:
    """Compute trade delivery lag in seconds and the late-trade count per exchange and UTC hour of receipt."""
    trades = with_columns(
        select_valid_trades(parse_candidate_trades(frames)),
        hour_start=floor_time("received_at", MICROS_PER_HOUR),
        lag=seconds_between("ts", "received_at"),
    )
    return aggregate_by(
        trades,
        FEED_HOUR_KEY,
        n_trades="count(*)",
        lag_mean="avg(lag)",
        lag_max="max(lag)",
        n_late=f"count_if(lag > {tolerance.total_seconds()})",
    )


def hourly_feed_health(frames: DataFrame) -> DataFrame:
    """Aggregate frame counts and wait times per exchange and UTC hour."""
    per_frame_metrics = with_columns(
        classify_frames(frames),
        hour_start=floor_time("received_at", MICROS_PER_HOUR),
        request_count="1",
        unreadable_count="int(unreadable)",
        heartbeat_count="int(heartbeat)",
        wait_sum="wait_seconds",
        wait_max="wait_seconds",
    )
    return merge_feed_hours(per_frame_metrics)


def merge_feed_hours(hours: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same exchange and hour that were computed from different frames."""
    sums = {
        name: f"sum({name})"
        for name in ("request_count", "unreadable_count", "heartbeat_count", "wait_sum")
    }
    return aggregate_by(hours, FEED_HOUR_KEY, **sums, wait_max="max(wait_max)")
