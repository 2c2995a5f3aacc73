"""Subcommands that start streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.model_commands import SERVED_MODEL, read_served_model
from tickloom.cli.options import (
    BAR_SETTINGS,
    DATA,
    OUTPUT,
    STORE,
    TABLE,
    CommandRegistry,
    option,
    read_rules,
)
from tickloom.operators.lateness import STANDARD_LATENESS
from tickloom.operators.running_indicators import RunningIndicators
from tickloom.operators.silences import DEFAULT_SILENCE_THRESHOLD
from tickloom.operators.time_bars import TIME_BAR_SCHEMA
from tickloom.schemas import EXCHANGES
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.catalog import Catalog, Versioned
from tickloom.sources.messages import decode_trades, from_bar_archive
from tickloom.sources.settings import get_symbols_by_exchange, read_settings
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import EARLIEST, KAFKA_SCHEME, open_topic, parse_start
from tickloom.streaming import archive
from tickloom.streaming.alerts import open_silence_table, start_silence_alerts
from tickloom.streaming.bars import (
    ReorderedTickBars,
    start_final_time_bars,
    start_tick_bars,
    start_time_bars,
    start_volume_bars,
    open_time_bar_table,
)
from tickloom.streaming.buffers import BufferedConsumer, FlushPolicy
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import (
    feed_health_table,
    start_feed_health,
    start_trade_ingest,
)
from tickloom.streaming.handover import ColdStartHandover
from tickloom.streaming.live import (
    VOLUME_BAR_LAYOUT,
    start_live_path,
    start_volume_path,
)
from tickloom.streaming.producer import producer_metrics_table, start_producer
from tickloom.streaming.rules import start_imbalance_bars
from tickloom.streaming.signals import (
    BAR_FORECAST,
    indicator_table,
    start_indicators,
    start_scoring,
    tracked_forecast_table,
)
from tickloom.streaming.stores import start_offline_load, start_online_load

commands = CommandRegistry()

WHOLE_BATCHES = (
    DATA,
    option(
        "--progress",
        "folder for the job's progress and state; the same folder resumes it",
    ),
    option(
        "--every",
        "seconds between micro-batches; without it the job drains its input",
        type=float,
        default=None,
    ),
    option(
        "--start",
        "a new job's start in a topic: earliest, latest or a time",
        type=parse_start,
        default=EARLIEST,
    ),
)
STREAM = (
    *WHOLE_BATCHES,
    option(
        "--batch-limit",
        "most rows or messages to work off in one step",
        type=int,
        default=None,
    ),
    option(
        "--buffer",
        "gather this many rows or messages over several triggers for one write",
        type=int,
        default=None,
    ),
    option(
        "--idle",
        "quiet seconds after which a buffer is written",
        type=float,
        default=FlushPolicy.idle_seconds,
    ),
    option(
        "--max-wait",
        "most seconds that a row stays in a buffer",
        type=float,
        default=FlushPolicy.max_wait_seconds,
    ),
    option(
        "--exit-when-idle", "end a buffered job once it is idle", action="store_true"
    ),
)
TRADES_OUT = option(
    "--trades", "trade topic to publish to: a folder or kafka://BROKERS/TOPIC"
)
BARS_OUT = option(
    "--bars", "bar topic to publish to: a folder or kafka://BROKERS/TOPIC"
)
TRADES_IN = option(
    "--trades",
    "trade topic to read instead of the trades table",
    default=None,
    dest="topic",
)
BARS_IN = option(
    "--bars",
    "bar topic to read instead of the bar_messages table",
    default=None,
    dest="topic",
)
FEEDS = option(
    "--exchanges",
    "exchanges whose frames to use",
    nargs="+",
    choices=EXCHANGES,
    default=EXCHANGES,
)
FORECASTS = option(
    "--forecasts",
    "folder for a forecast at each bar, settled by the next",
    default=None,
)
LATENESS = option(
    "--lateness",
    "seconds that a trade may be late",
    type=float,
    default=STANDARD_LATENESS.seconds,
)
VOLUME_TABLE = option(
    "--table",
    "table in the store, as NAME[:VERSION]",
    type=Versioned.parse,
    default="volume_bars:1",
)


@commands.add(
    *STREAM,
    BAR_SETTINGS,
    FEEDS,
    TRADES_OUT,
    BARS_OUT,
    STORE,
    TABLE,
    FORECASTS,
    *SERVED_MODEL,
)
def live(spark: SparkSession, options: Namespace) -> None:
    """Run the end-to-end live pipeline from exchange frames to the online store, with optional forecasts."""
    consumer = _consumer(spark, options)
    start_live_path(
        _stream_frames(spark, options),
        read_rules(spark, options),
        open_topic(spark, options.trades),
        open_topic(spark, options.bars),
        Catalog(spark, options.store).online_table(options.table),
        consumer,
        options.exchanges,
        forecasts=options.forecasts
        and tracked_forecast_table(spark, options.forecasts),
        model=options.forecasts and read_served_model(spark, options),
    )
    if consumer.every_seconds is not None:
        spark.streams.awaitAnyTermination()


@commands.add(*STREAM, BAR_SETTINGS, BARS_OUT, STORE, TABLE)
def cold_start(spark: SparkSession, options: Namespace) -> None:
    """Backfill the offline and online stores from history, then continue the open bars from the live stream."""
    catalog = Catalog(spark, options.store)
    bar_topic = open_topic(spark, options.bars)
    stores = catalog.offline_table(options.table), catalog.online_table(options.table)
    handover = ColdStartHandover(
        read_rules(spark, options), *stores, bar_topic, _consumer(spark, options)
    )
    pages_df, landed_frames_df = (
        read_table(spark, options.data, name)
        for name in ("history_pages", "feed_frames")
    )
    handover.start(
        pages_df, landed_frames_df, _stream_frames(spark, options)
    ).awaitTermination()


@commands.add(*STREAM, BAR_SETTINGS, TRADES_IN, BARS_OUT, STORE, VOLUME_TABLE)
def store_volume_bars(spark: SparkSession, options: Namespace) -> None:
    """Publish volume bars and load them into a dedicated offline table."""
    offline_table = Catalog(spark, options.store).offline_table(
        options.table, VOLUME_BAR_LAYOUT
    )
    bar_topic = open_topic(spark, options.bars)
    consumer = _consumer(spark, options)
    start_volume_path(
        _stream_trades(spark, options),
        read_rules(spark, options),
        bar_topic,
        offline_table,
        consumer,
    )
    if consumer.every_seconds is not None:
        spark.streams.awaitAnyTermination()


@commands.add(*STREAM, FEEDS, TRADES_OUT)
def ingest_live(spark: SparkSession, options: Namespace) -> None:
    """Parse trades from the live frames and publish them."""
    frames_df = _stream_frames(spark, options)
    topic = open_topic(spark, options.trades)
    start_trade_ingest(
        frames_df, topic, _consumer(spark, options), options.exchanges
    ).awaitTermination()


@commands.add(
    *STREAM,
    option(
        "--settings",
        "JSON or YAML file with the exchanges and their symbols",
        type=Path,
    ),
    TRADES_OUT,
    option("--metrics", "folder of the table that gets the counters after every batch"),
)
def produce(spark: SparkSession, options: Namespace) -> None:
    """Publish live trades for the symbols in a settings file and record per-exchange counters."""
    symbols = get_symbols_by_exchange(read_settings(options.settings))
    metrics = producer_metrics_table(spark, options.metrics)
    frames_df = _stream_frames(spark, options)
    topic = open_topic(spark, options.trades)
    start_producer(
        frames_df, symbols, topic, metrics, _consumer(spark, options)
    ).awaitTermination()


@commands.add(
    option("--trades", "trade topic to read"),
    option("--group", "folder of the consumer group"),
    OUTPUT,
)
def archive_trades(spark: SparkSession, options: Namespace) -> None:
    """Append the trades after a consumer group's offset to a table partitioned by trade date."""
    topic = open_topic(spark, options.trades)
    consumer = Consumer(spark, options.group)
    archive.archive_trades(
        topic, consumer, archive.open_trade_archive(spark, options.output)
    ).show()


@commands.add(
    *STREAM,
    BAR_SETTINGS,
    TRADES_IN,
    BARS_OUT,
    option("--open-bars", "saved bars to go on from", default=None),
)
def stream_tick_bars(spark: SparkSession, options: Namespace) -> None:
    """Publish tick-imbalance bars in arrival order."""
    start_tick_bars(
        _stream_trades(spark, options),
        read_rules(spark, options),
        open_topic(spark, options.bars),
        _consumer(spark, options),
        spark.read.parquet(options.open_bars) if options.open_bars else None,
    ).awaitTermination()


@commands.add(
    *STREAM,
    BAR_SETTINGS,
    TRADES_IN,
    BARS_OUT,
    LATENESS,
    option(
        "--quiet-after",
        "seconds of other trading that release a quiet symbol's trades",
        type=float,
        default=None,
    ),
    option(
        "--finish",
        "release the waiting trades at the end; the stream cannot go on then",
        action="store_true",
    ),
)
def stream_reordered_bars(spark: SparkSession, options: Namespace) -> None:
    """Publish tick-imbalance bars in event-time order."""
    allowed_lateness = timedelta(seconds=options.lateness)
    idle_timeout = (
        None if options.quiet_after is None else timedelta(seconds=options.quiet_after)
    )
    job = ReorderedTickBars(
        open_topic(spark, options.bars),
        _consumer(spark, options),
        allowed_lateness,
        idle_timeout,
    )
    job.start(
        _stream_trades(spark, options), read_rules(spark, options)
    ).awaitTermination()
    if options.finish:
        job.finish()


@commands.add(*STREAM, BAR_SETTINGS, TRADES_IN, BARS_OUT)
def stream_volume_bars(spark: SparkSession, options: Namespace) -> None:
    """Publish volume bars."""
    trades_df = _stream_trades(spark, options)
    rules = read_rules(spark, options)
    start_volume_bars(
        trades_df, rules, open_topic(spark, options.bars), _consumer(spark, options)
    ).awaitTermination()


@commands.add(*STREAM, BAR_SETTINGS, TRADES_IN, OUTPUT)
def stream_time_bars(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of time bars up to date."""
    trades_df = _stream_trades(spark, options)
    rules = read_rules(spark, options)
    table = open_time_bar_table(spark, options.output)
    start_time_bars(
        trades_df, rules, table, _consumer(spark, options)
    ).awaitTermination()


@commands.add(*WHOLE_BATCHES, BAR_SETTINGS, TRADES_IN, LATENESS, OUTPUT)
def stream_final_time_bars(spark: SparkSession, options: Namespace) -> None:
    """Append each time bar once, after its allowed lateness has passed."""
    trades_df = _stream_trades(spark, options)
    rules = read_rules(spark, options)
    table = AppendTable(spark, options.output, TIME_BAR_SCHEMA)
    consumer = Consumer(spark, options.progress, options.every)
    start_final_time_bars(
        trades_df, rules, table, consumer, timedelta(seconds=options.lateness)
    ).awaitTermination()


@commands.add(
    *WHOLE_BATCHES,
    BAR_SETTINGS,
    TRADES_IN,
    BARS_OUT,
    option("--states", "states to go on from", default=None),
)
def stream_imbalance_bars(spark: SparkSession, options: Namespace) -> None:
    """Publish volume-imbalance bars."""
    start_imbalance_bars(
        _stream_trades(spark, options),
        read_rules(spark, options),
        open_topic(spark, options.bars),
        Consumer(spark, options.progress, options.every),
        spark.read.parquet(options.states) if options.states else None,
    ).awaitTermination()


@commands.add(
    *STREAM,
    BARS_IN,
    STORE,
    TABLE,
    option("--from-start", "forget earlier progress", action="store_true"),
)
def load_offline(spark: SparkSession, options: Namespace) -> None:
    """Upsert bar messages into the offline table."""
    messages_df = _stream_bar_messages(spark, options)
    table = Catalog(spark, options.store).offline_table(options.table)
    start_offline_load(
        messages_df, table, _consumer(spark, options), options.from_start
    ).awaitTermination()


@commands.add(*STREAM, BARS_IN, STORE, TABLE)
def load_online(spark: SparkSession, options: Namespace) -> None:
    """Merge bar messages into the online store."""
    table = Catalog(spark, options.store).online_table(options.table)
    start_online_load(
        _stream_bar_messages(spark, options), table, _consumer(spark, options)
    ).awaitTermination()


@commands.add(*STREAM, BARS_IN, STORE, TABLE, *SERVED_MODEL, OUTPUT)
def stream_forecasts(spark: SparkSession, options: Namespace) -> None:
    """Merge bar messages into the online store and forecast after each new bar."""
    start_scoring(
        _stream_bar_messages(spark, options),
        Catalog(spark, options.store).online_table(options.table),
        read_served_model(spark, options),
        AppendTable(spark, options.output, BAR_FORECAST),
        _consumer(spark, options),
    ).awaitTermination()


@commands.add(*STREAM, BARS_IN, OUTPUT)
def stream_indicators(spark: SparkSession, options: Namespace) -> None:
    """Append the stateful indicators of each new bar to a table."""
    indicators = RunningIndicators()
    table = indicator_table(spark, options.output, indicators)
    start_indicators(
        _stream_bar_messages(spark, options),
        indicators,
        table,
        _consumer(spark, options),
    ).awaitTermination()


@commands.add(*STREAM, OUTPUT)
def stream_feed_health(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly health metrics for the live feeds."""
    health_table = feed_health_table(spark, options.output)
    start_feed_health(
        _stream_frames(spark, options), health_table, _consumer(spark, options)
    ).awaitTermination()


@commands.add(
    *STREAM,
    OUTPUT,
    option(
        "--limit",
        "seconds of silence",
        type=float,
        default=DEFAULT_SILENCE_THRESHOLD.seconds,
    ),
)
def stream_silence_alerts(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of gaps in live trades per product and exchange."""
    symbol_map_df = read_table(spark, options.data, "symbol_map")
    alert_table = open_silence_table(spark, options.output)
    frames_df = _stream_frames(spark, options)
    threshold = timedelta(seconds=options.limit)
    start_silence_alerts(
        frames_df, symbol_map_df, alert_table, _consumer(spark, options), threshold
    ).awaitTermination()


def _consumer(spark: SparkSession, options: Namespace) -> Consumer:
    reads_table = not vars(options).get("topic")
    if options.buffer is None:
        return Consumer(
            spark, options.progress, options.every, options.batch_limit, reads_table
        )
    flush_policy = FlushPolicy(
        options.buffer, options.idle, options.max_wait, options.exit_when_idle
    )
    return BufferedConsumer(
        spark, options.progress, flush_policy, options.every, reads_table
    )


def _stream_frames(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_table(spark, options.data, "feed_frames")


def _stream_trades(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        decode_trades(_stream_topic(spark, options))
        if options.topic
        else stream_table(spark, options.data, "trades")
    )


def _stream_bar_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.topic:
        return _stream_topic(spark, options)
    return from_bar_archive(stream_table(spark, options.data, "bar_messages"))


def _stream_topic(spark: SparkSession, options: Namespace) -> DataFrame:
    batch_limit = (
        options.batch_limit if options.topic.startswith(KAFKA_SCHEME) else None
    )
    return open_topic(spark, options.topic, batch_limit).stream(options.start)
