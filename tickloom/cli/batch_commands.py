"""Subcommands that run batch jobs on trades and bars."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tickloom.cli.model_commands import read_feature_config
from tickloom.cli.options import (
    BAR_SETTINGS,
    DATA,
    FEATURES,
    OPTIONAL_OUTPUT,
    OUTPUT,
    PARENT_TABLE,
    PRODUCTS,
    STORE,
    TABLE,
    VIEW,
    CommandRegistry,
    deliver,
    option,
    read_rules,
    read_view,
)
from tickloom.jobs import history
from tickloom.jobs.bars import IncrementalTickBars, write_configured_bars
from tickloom.jobs.stores import rebuild_online_store
from tickloom.operators import stored_bars
from tickloom.operators.features import feature_rows
from tickloom.plans import (
    bars,
    datasets,
    features,
    ingest,
    monitoring,
    serving,
    stores,
    training,
)
from tickloom.sources.catalog import Catalog
from tickloom.sources.daily_tables import Period
from tickloom.sources.tables import read_table
from tickloom.sources.topics import open_topic

commands = CommandRegistry()

QUERIES = {
    name: function
    for module in (
        ingest,
        bars,
        stores,
        features,
        datasets,
        training,
        serving,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@commands.add(
    DATA,
    option("--cache", "folder of the page cache"),
    option("--trades", "trade topic to publish to"),
)
def ingest_history(spark: SparkSession, options: Namespace) -> None:
    """Cache new history pages and publish their trades."""
    pages_df = read_table(spark, options.data, "history_pages")
    history.publish_history(
        pages_df,
        history.PageCache(spark, options.cache),
        open_topic(spark, options.trades),
    )


@commands.add(
    DATA,
    BAR_SETTINGS,
    option("--progress", "folder for the stages; the same folder resumes"),
    STORE,
    TABLE,
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the offline table from history responses, or repair it after retried requests."""
    pages_df = read_table(spark, options.data, "history_pages")
    rules = read_rules(spark, options)
    history.backfill(
        pages_df,
        rules,
        Catalog(spark, options.store).offline_table(options.table),
        options.progress,
    )


@commands.add(DATA, BAR_SETTINGS, OUTPUT)
def build_bars(spark: SparkSession, options: Namespace) -> None:
    """Build all configured bars from the trades table."""
    trades_df = read_table(spark, options.data, "trades")
    rules = read_rules(spark, options)
    write_configured_bars(trades_df, rules, options.output)


@commands.add(DATA, BAR_SETTINGS, OUTPUT)
def extend_bars(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a tick-imbalance bar table with the trades that arrived since the last run."""
    trades_df = read_table(spark, options.data, "trades")
    rules = read_rules(spark, options)
    IncrementalTickBars(spark, options.output).extend(trades_df, rules)


@commands.add(DATA, STORE, TABLE)
def seed_store(spark: SparkSession, options: Namespace) -> None:
    """Seed an empty store from the stored_bars and online_bars tables."""
    catalog = Catalog(spark, options.store)
    catalog.offline_table(options.table).seed(
        read_table(spark, options.data, "stored_bars")
    )
    catalog.online_table(options.table).seed(
        read_table(spark, options.data, "online_bars")
    )


@commands.add(STORE, TABLE)
def rebuild_online(spark: SparkSession, options: Namespace) -> None:
    """Seed or repair the online store from the offline table."""
    catalog = Catalog(spark, options.store)
    rebuild_online_store(
        catalog.read(options.table), catalog.online_table(options.table)
    )


@commands.add(STORE, TABLE)
def list_superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the offline table directories superseded by later upserts."""
    print(
        *Catalog(spark, options.store).offline_table(options.table).superseded(),
        sep="\n",
    )


@commands.add(
    STORE,
    VIEW,
    PARENT_TABLE,
    PRODUCTS,
    option("--days", "days to go back", type=int, default=90),
    option(
        "--now",
        "ISO-8601 time to go back from instead of the present",
        type=datetime.fromisoformat,
        default=None,
    ),
    OPTIONAL_OUTPUT,
)
def read_offline(spark: SparkSession, options: Namespace) -> None:
    """Read recent bars from the offline table and assign row IDs in time order."""
    now = options.now or datetime.now(UTC)
    # Bars are filtered at millisecond precision, so pad the read range by 1 ms on each side.
    period = Period(
        "end_time",
        now - timedelta(options.days, milliseconds=1),
        now + timedelta(milliseconds=1),
    )
    recent_df = stored_bars.filter_recent_bars(
        read_view(spark, options, period), options.products, options.days, now
    )
    deliver(stored_bars.with_row_id(recent_df), options.output)


@commands.add(STORE, VIEW, PARENT_TABLE, PRODUCTS, FEATURES, OPTIONAL_OUTPUT)
def build_features(spark: SparkSession, options: Namespace) -> None:
    """Compute feature rows from the offline table."""
    filtered_df = stored_bars.filter_products(
        read_view(spark, options), options.products
    )
    deliver(feature_rows(filtered_df, read_feature_config(options)), options.output)


@commands.add(
    STORE,
    VIEW,
    PARENT_TABLE,
    PRODUCTS,
    option(
        "--after",
        "ISO-8601 time after which the bars start",
        type=datetime.fromisoformat,
    ),
    option(
        "--until", "ISO-8601 time by which the bars start", type=datetime.fromisoformat
    ),
    OPTIONAL_OUTPUT,
)
def candles(spark: SparkSession, options: Namespace) -> None:
    """Build the candle table for a dashboard."""
    bars_df = read_view(
        spark, options, Period("start_time", options.after, options.until)
    )
    filtered_df = stored_bars.filter_products(bars_df, options.products)
    deliver(
        stored_bars.build_candles(filtered_df, options.after, options.until),
        options.output,
    )


@commands.add(
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    DATA,
    OPTIONAL_OUTPUT,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    deliver(QUERIES[options.name](spark, options.data), options.output)
