"""Queries that ingest trades from exchange messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import with_columns, repartition_for_parsing
from tickloom.functions.times import epoch_micros, timestamp_literal
from tickloom.jobs.history import (
    PageCache,
    get_archived_trades,
    get_downloaded_pages,
    publish_history,
)
from tickloom.operators.history import response_stats, resume_cursors, trades_in_range
from tickloom.operators.trades import TICK_IMBALANCE, compute_connection_loads
from tickloom.plans.inputs import read_bar_rules
from tickloom.schemas import EXCHANGES, TRADE_SCHEMA
from tickloom.session import new_workspace_path
from tickloom.sources.history_answers import parse_responses
from tickloom.sources.live_frames import select_frame_errors, parse_candidate_trades
from tickloom.sources.messages import decode_trades, encode_trades
from tickloom.sources.tables import read_table, stream_table, write_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import start_trade_ingest


def live_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    exchanges: Sequence[str] = EXCHANGES,
) -> DataFrame:
    """Stream live frames into the trade topic and return the published trades."""
    workspace = workspace or new_workspace_path(spark)
    topic = FolderTopic(spark, f"{workspace}/trade_topic")
    consumer = Consumer(spark, f"{workspace}/progress")
    start_trade_ingest(
        stream_table(spark, data_dir, "feed_frames"), topic, consumer, exchanges
    ).awaitTermination()
    return decode_trades(topic.read()).selectExpr(
        "trade_seq AS frame_id", "int(pos) AS pos", *TRADE_SCHEMA
    )


def history_trade_ingest(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Cache the history pages, publish their trades to the trade topic and return the published trades."""
    workspace = workspace or new_workspace_path(spark)
    topic = FolderTopic(spark, f"{workspace}/trade_topic")
    publish_history(
        read_table(spark, data_dir, "history_pages"),
        PageCache(spark, f"{workspace}/page_cache"),
        topic,
    )
    return decode_trades(topic.read()).selectExpr(
        "symbol",
        "trade_seq AS since_ns",
        "int(pos) AS pos",
        "side",
        "price",
        "volume",
        "ts",
        "exchange",
    )


def union_trade_sources(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Union the trades from archived live frames and history pages and write them to one table."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feed_frames", "history_pages", "symbol_map")
    )
    return write_table(
        get_archived_trades(*tables), f"{workspace or new_workspace_path(spark)}/trades"
    )


def frame_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Quarantine rejected frames and trades with their payloads and return the rejection reasons."""
    errors_df = select_frame_errors(
        parse_candidate_trades(
            repartition_for_parsing(
                read_table(spark, data_dir, "feed_frames"), "frame_id"
            )
        )
    )
    return write_table(
        errors_df, f"{workspace or new_workspace_path(spark)}/quarantine"
    ).drop("payload")


def history_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, trade count and trade time range of each history request."""
    return response_stats(
        parse_responses(
            repartition_for_parsing(
                read_table(spark, data_dir, "history_pages"), "fetch_id"
            )
        )
    )


def history_range(
    spark: SparkSession,
    data_dir: str,
    run_day: date = date(2025, 4, 30),
    days: int = 90,
) -> DataFrame:
    """Return historical trades for the ``days`` before ``run_day``, plus any later trades on each final page."""
    trades = trades_in_range(
        get_downloaded_pages(read_table(spark, data_dir, "history_pages")),
        run_day,
        days,
    )
    return trades.drop("exchange", "fetch_id")


def page_cache_merge(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    first_run_at: datetime = datetime(2025, 5, 1, 10, tzinfo=UTC),
) -> DataFrame:
    """Load a page cache in two runs (fetches before ``first_run_at``, then all fetches) and return its pages."""
    fetches = read_table(spark, data_dir, "history_pages")
    cache = PageCache(spark, f"{workspace or new_workspace_path(spark)}/page_cache")
    cache.add(
        fetches.filter(f"fetched_at < {timestamp_literal(epoch_micros(first_run_at))}")
    )
    cache.add(fetches)
    return cache.pages().drop("trades")


def history_resume_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination cursors needed to resume an interrupted history download."""
    return resume_cursors(
        parse_responses(
            repartition_for_parsing(
                read_table(spark, data_dir, "history_pages"), "fetch_id"
            )
        )
    )


def trade_topic_roundtrip(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replay the trade table into a trade topic and return the records a consumer receives."""
    workspace = workspace or new_workspace_path(spark)
    topic = FolderTopic(spark, f"{workspace}/trade_topic")
    trades = repartition_for_parsing(read_table(spark, data_dir, "trades"), "trade_seq")
    topic.publish(encode_trades(trades, ("trade_seq", "0")), "replay")
    consumer = Consumer(spark, f"{workspace}/progress")
    sink = consumer.table(
        "received",
        {
            "trade_seq": "bigint",
            "message_key": "string",
            "timestamp_text": "string",
            **TRADE_SCHEMA,
        },
    )
    consumer.start(decode_trades(topic.stream()), sink.append).awaitTermination()
    return sink.read()


def validate_trades(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate trades for tick-imbalance bars, write them partitioned by outcome and return each trade's result."""
    workspace = workspace or new_workspace_path(spark)
    trades = read_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    validated_df = with_columns(
        rules.judged_trades(trades, TICK_IMBALANCE),
        outcome="IF(verdict = 'ok', 'accepted', 'rejected')",
    )
    written_df = write_table(
        validated_df, f"{workspace}/trades", partition_by=["outcome"]
    )
    return written_df.select("trade_seq", "product_id", "verdict")


def connection_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exchange's symbols to connections and count the trades per connection."""
    return compute_connection_loads(read_table(spark, data_dir, "trades"))
