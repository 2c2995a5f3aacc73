"""Queries that load and read the offline and online feature stores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import repartition_for_parsing, union_all
from tickloom.jobs.history import backfill
from tickloom.jobs.stores import merge_bars, rebuild_online_store
from tickloom.operators.stored_bars import (
    build_candles,
    with_row_id,
    find_gaps,
    filter_products,
    filter_recent_bars,
    with_epoch_millis,
)
from tickloom.plans.inputs import BARS_TABLE, BARS_VIEW, read_bar_rules, read_bars_view
from tickloom.session import new_workspace_path
from tickloom.sources.catalog import Catalog
from tickloom.sources.daily_tables import Period
from tickloom.sources.messages import (
    select_bar_message_errors,
    decode_bars,
    decode_lists,
    from_bar_archive,
    select_valid_bars,
)
from tickloom.sources.tables import read_table, stream_table, write_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.handover import ColdStartHandover
from tickloom.streaming.live import start_live_path
from tickloom.streaming.stores import start_offline_load, start_online_load


def live_feature_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the streaming pipeline from exchange frames to the online store and return the store's entries."""
    workspace = workspace or new_workspace_path(spark)
    online_table = Catalog(spark, f"{workspace}/store").online_table(BARS_TABLE)
    start_live_path(
        stream_table(spark, data_dir, "feed_frames"),
        read_bar_rules(spark, data_dir),
        trades=FolderTopic(spark, f"{workspace}/trade_topic"),
        bars=FolderTopic(spark, f"{workspace}/bar_topic"),
        online=online_table,
        consumer=Consumer(spark, f"{workspace}/progress"),
    )
    return decode_lists(online_table.read())


def backfill_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the offline table from trade history API responses and return its contents."""
    workspace = workspace or new_workspace_path(spark)
    offline_table = Catalog(spark, f"{workspace}/store").offline_table(BARS_TABLE)
    backfill(
        read_table(spark, data_dir, "history_pages"),
        read_bar_rules(spark, data_dir),
        offline_table,
        workspace,
    )
    return offline_table.read()


def backfill_live_handover(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill both stores, resume the open bars from the live stream, and return all closed bars."""
    workspace = workspace or new_workspace_path(spark)
    catalog = Catalog(spark, f"{workspace}/store")
    handover = ColdStartHandover(
        read_bar_rules(spark, data_dir),
        catalog.offline_table(BARS_TABLE),
        catalog.online_table(BARS_TABLE),
        FolderTopic(spark, f"{workspace}/bar_topic"),
        Consumer(spark, f"{workspace}/progress"),
    )
    history_pages, feed_frames = (
        read_table(spark, data_dir, name) for name in ("history_pages", "feed_frames")
    )
    handover.start(
        history_pages, feed_frames, stream_table(spark, data_dir, "feed_frames")
    ).awaitTermination()
    return handover.closed_bars()


def offline_store_load(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    from_start: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert all available bar messages into a copy of the stored bars and return the resulting table.

    ``from_start`` ignores existing checkpoints, and ``files_per_batch`` limits the size of each upsert.
    """
    workspace = workspace or new_workspace_path(spark)
    offline_table = Catalog(spark, f"{workspace}/store").offline_table(BARS_TABLE)
    offline_table.seed(read_table(spark, data_dir, "stored_bars"))
    consumer = Consumer(spark, f"{workspace}/progress")
    messages = from_bar_archive(
        stream_table(spark, data_dir, "bar_messages", files_per_batch)
    )
    start_offline_load(messages, offline_table, consumer, from_start).awaitTermination()
    return offline_table.read()


def online_store_load(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load all available bar messages into a copy of the online store and return the store's entries."""
    workspace = workspace or new_workspace_path(spark)
    online_table = Catalog(spark, f"{workspace}/store").online_table(BARS_TABLE)
    online_table.seed(read_table(spark, data_dir, "online_bars"))
    messages = from_bar_archive(stream_table(spark, data_dir, "bar_messages"))
    start_online_load(
        messages, online_table, Consumer(spark, f"{workspace}/progress")
    ).awaitTermination()
    return with_epoch_millis(decode_lists(online_table.read()))


def bar_message_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Quarantine invalid bar messages with their payloads and return the rejection reason for each."""
    invalid_messages = select_bar_message_errors(
        _read_decoded_messages(spark, data_dir)
    )
    quarantined = write_table(
        invalid_messages, f"{workspace or new_workspace_path(spark)}/quarantine"
    )
    return quarantined.selectExpr("seq AS message_seq", "key AS message_key", "reason")


def offline_upsert_changes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge the bar messages into a copy of the stored bars and return the merge action for each key."""
    offline_table = Catalog(
        spark, f"{workspace or new_workspace_path(spark)}/store"
    ).offline_table(BARS_TABLE)
    offline_table.seed(read_table(spark, data_dir, "stored_bars"))
    return merge_bars(
        select_valid_bars(_read_decoded_messages(spark, data_dir)), offline_table
    )


def offline_store_read(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] | None = ("BTC-USD", "ETH-USD"),
    days: int = 90,
    now: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Return the stored bars for ``products`` in the ``days`` up to ``now``, with chronological row IDs."""
    return with_row_id(
        filter_recent_bars(
            read_table(spark, data_dir, "stored_bars"), products, days, now
        )
    )


def offline_period_read(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    first: datetime = datetime(2025, 4, 4, tzinfo=UTC),
    last: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Seed the offline table with the stored bars, then read a period once by start time and once by end time.

    Both reads use partition pruning. The ``read_by`` column names the timestamp column that was filtered on.
    """
    catalog = Catalog(spark, f"{workspace or new_workspace_path(spark)}/store")
    catalog.offline_table(BARS_TABLE).seed(read_table(spark, data_dir, "stored_bars"))
    return union_all(
        catalog.view(
            BARS_VIEW, BARS_TABLE, Period(time_col, first, last)
        ).rows.selectExpr(f"'{time_col}' AS read_by", "*")
        for time_col in ("start_time", "end_time")
    )


def offline_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges where the offline table is missing bars or its completeness cannot be verified."""
    return find_gaps(read_table(spark, data_dir, "stored_bars"))


def online_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each product's bar list in the online store into typed rows."""
    return decode_lists(read_table(spark, data_dir, "online_bars"))


def online_store_rebuild(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rebuild the online store from each product's latest stored bars and return its entries."""
    online_table = Catalog(
        spark, f"{workspace or new_workspace_path(spark)}/store"
    ).online_table(BARS_TABLE)
    rebuild_online_store(read_table(spark, data_dir, "stored_bars"), online_table)
    return decode_lists(online_table.read())


def dashboard_candles(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    after: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    until: datetime = datetime(2025, 4, 14, tzinfo=UTC),
    product: str | None = None,
) -> DataFrame:
    """Return candlesticks for the bars that start in a time range, optionally filtered to one product."""
    bars = read_bars_view(
        spark,
        data_dir,
        workspace or new_workspace_path(spark),
        Period("start_time", after, until),
    )
    return build_candles(
        filter_products(bars, None if product is None else [product]), after, until
    )


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_bars(
        repartition_for_parsing(
            from_bar_archive(read_table(spark, data_dir, "bar_messages")), "seq"
        )
    )
