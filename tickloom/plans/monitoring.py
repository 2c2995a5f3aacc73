"""Queries that monitor the health of the feeds and store loaders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import (
    with_columns,
    run_concurrently,
    repartition_for_parsing,
    union_all,
)
from tickloom.operators.lateness import STANDARD_LATENESS
from tickloom.operators.monitoring import daily_latency, delivery_lag, request_totals
from tickloom.operators.silences import SILENCE_SCHEMA, DEFAULT_SILENCE_THRESHOLD
from tickloom.plans.inputs import BARS_TABLE
from tickloom.session import new_workspace_path
from tickloom.sources.catalog import Catalog
from tickloom.sources.messages import from_bar_archive
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.alerts import open_silence_table, start_silence_alerts
from tickloom.streaming.buffers import BufferedConsumer, FlushPolicy
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import feed_health_table, start_feed_health
from tickloom.streaming.stores import start_offline_load, start_online_load, write_log


def ingest_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, latency and heartbeat counts per exchange across live and history reads."""
    frames = repartition_for_parsing(
        read_table(spark, data_dir, "feed_frames"), "frame_id"
    )
    return request_totals(frames, read_table(spark, data_dir, "history_pages"))


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per source and exchange."""
    return daily_latency(
        read_table(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "history_pages"),
    )


def trade_delivery_lag(
    spark: SparkSession, data_dir: str, lateness: timedelta = STANDARD_LATENESS
) -> DataFrame:
    """Compute the delivery lag of live trades per exchange and hour, for tuning the allowed lateness."""
    return delivery_lag(
        repartition_for_parsing(read_table(spark, data_dir, "feed_frames"), "frame_id"),
        lateness,
    )


def feed_health_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream live frames into a table of hourly health metrics per exchange and return it."""
    workspace = workspace or new_workspace_path(spark)
    health_table = feed_health_table(spark, f"{workspace}/feed_health")
    frames = stream_table(spark, data_dir, "feed_frames")
    start_feed_health(
        frames, health_table, Consumer(spark, f"{workspace}/progress")
    ).awaitTermination()
    return health_table.read()


def feed_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limit: timedelta = DEFAULT_SILENCE_THRESHOLD,
) -> DataFrame:
    """Stream live frames into an alert table of trade gaps longer than ``limit``, per exchange and product."""
    workspace = workspace or new_workspace_path(spark)
    alerts = open_silence_table(spark, f"{workspace}/alerts")
    consumer = Consumer(spark, f"{workspace}/progress")
    frames = stream_table(spark, data_dir, "feed_frames")
    symbol_map = read_table(spark, data_dir, "symbol_map")
    start_silence_alerts(frames, symbol_map, alerts, consumer, limit).awaitTermination()
    return alerts.read().select(*SILENCE_SCHEMA)


def store_flush_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    buffer_size: int = 40_000,
    idle_seconds: float = 1,
) -> DataFrame:
    """Load the bar topic into both stores with buffered writes and return each flush's size, duration and trigger.

    The offline and online loaders stop after ``idle_seconds`` without a new message.
    """
    workspace, flush_policy = workspace or new_workspace_path(spark), FlushPolicy(
        buffer_size, idle_seconds, exit_when_idle=True
    )
    catalog = Catalog(spark, f"{workspace}/store")
    offline = catalog.offline_table(BARS_TABLE)
    online = catalog.online_table(BARS_TABLE)
    consumers = {
        store: BufferedConsumer(
            spark,
            f"{workspace}/progress/{store}",
            flush_policy,
            every_seconds=idle_seconds / 2,
        )
        for store in ("offline", "online")
    }
    messages = from_bar_archive(stream_table(spark, data_dir, "bar_messages"))
    run_concurrently(
        spark,
        lambda: start_offline_load(
            messages, offline, consumers["offline"]
        ).awaitTermination(),
        lambda: start_online_load(
            messages, online, consumers["online"]
        ).awaitTermination(),
    )
    logs = (
        with_columns(write_log(consumer).read(), label=f"'{store}'")
        for store, consumer in consumers.items()
    )
    return union_all(logs).withColumnRenamed("label", "store")
