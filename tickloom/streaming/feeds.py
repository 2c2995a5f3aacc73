"""Streaming jobs that process raw frames from the live feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import cached, repartition_for_parsing
from tickloom.operators.monitoring import (
    FEED_HOUR,
    FEED_HOUR_KEY,
    hourly_feed_health,
    merge_feed_hours,
)
from tickloom.schemas import EXCHANGES
from tickloom.sources.batch_tables import (
    SHORT_COMPACTION_INTERVAL,
    AppendTable,
    KeyedTable,
)
from tickloom.sources.live_frames import (
    FRAME_ERROR_SCHEMA,
    select_frame_errors,
    select_valid_trades,
    parse_candidate_trades,
)
from tickloom.sources.messages import encode_trades
from tickloom.sources.topics import Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.totals import merge_totals


def skipped_frames_table(consumer: Consumer) -> AppendTable:
    """Open the quarantine table of frames and trades skipped by :func:`start_trade_ingest`, with their payloads."""
    return consumer.table("quarantine", FRAME_ERROR_SCHEMA)


def start_trade_ingest(
    frames: DataFrame,
    trades_topic: Topic,
    consumer: Consumer,
    exchanges: Sequence[str] = EXCHANGES,
) -> StreamingQuery:
    """Parse the frames from ``exchanges`` and publish the valid trades, keyed by raw symbol."""
    if unknown_exchanges := sorted(set(exchanges) - set(EXCHANGES)):
        raise ValueError(
            f"Only the formats of {EXCHANGES} are known, not those of {unknown_exchanges}."
        )
    quarantine_table = skipped_frames_table(consumer)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            parse_candidate_trades(repartition_for_parsing(batch_df, "frame_id"))
        ) as candidates_df:
            quarantine_table.append_if_any(select_frame_errors(candidates_df), label)
            trades_topic.publish(
                encode_trades(select_valid_trades(candidates_df), ("frame_id", "pos")),
                label,
            )

    return consumer.start(
        frames.filter(F.col("exchange").isin(*exchanges)), process_batch
    )


def feed_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that :func:`start_feed_health` maintains."""
    return KeyedTable(spark, path, FEED_HOUR, FEED_HOUR_KEY, SHORT_COMPACTION_INTERVAL)


def start_feed_health(
    frames: DataFrame, health_table: KeyedTable, consumer: Consumer
) -> StreamingQuery:
    """Upsert hourly feed health metrics per exchange. Late frames are always included."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        merge_totals(
            health_table,
            hourly_feed_health(repartition_for_parsing(batch_df, "frame_id")),
            merge_feed_hours,
            "hour_start",
            label,
        )

    return consumer.start(frames, process_batch)
