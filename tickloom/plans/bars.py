"""Queries that aggregate trades into bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.bars import IncrementalTickBars, write_configured_bars
from tickloom.operators.imbalance_rule import (
    IMBALANCE_BAR,
    VOLUME_IMBALANCE_RULE,
    with_exact_volumes,
)
from tickloom.operators.keyed_rules import fold_by_key
from tickloom.operators.lateness import STANDARD_LATENESS
from tickloom.operators.tick_bars import (
    assign_trades_to_bars,
    carried_state,
    build_consolidated_bars,
    describe_open_bars,
    finished_bars,
    fold_tick_bars,
    sweep_thresholds,
)
from tickloom.operators.time_bars import TIME_BAR_SCHEMA, aggregate_time_bars
from tickloom.operators.trades import TICK_IMBALANCE, TIME, VOLUME
from tickloom.operators.volume_bars import (
    VOLUME_BAR_SCHEMA,
    fold_volume_bars,
    full_bars,
)
from tickloom.plans.inputs import read_bar_rules, read_valid_trades
from tickloom.schemas import BAR_OHLCV_SCHEMA, BAR_ORDER_FLOW_SCHEMA
from tickloom.session import new_workspace_path
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.tables import read_table, stream_table, write_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.bars import (
    ReorderedTickBars,
    read_tick_bars,
    read_volume_bars,
    start_final_time_bars,
    start_tick_bars,
    start_time_bars,
    start_volume_bars,
    open_time_bar_table,
)
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.rules import read_imbalance_bars, start_imbalance_bars

_TICK_BAR_ID = ("symbol", "bar_seq", "product_id")


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLCV values and timestamps for every closed tick-imbalance bar in the trade history."""
    bars = finished_bars(
        fold_tick_bars(read_valid_trades(spark, data_dir, TICK_IMBALANCE))
    )
    return bars.selectExpr(*_TICK_BAR_ID, *BAR_OHLCV_SCHEMA)


def tick_bar_microstructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-flow metrics per tick-imbalance bar: net buy ratio, intensity, runs, volatility and inter-bar gap."""
    bars = finished_bars(
        fold_tick_bars(read_valid_trades(spark, data_dir, TICK_IMBALANCE))
    )
    return bars.selectExpr(*_TICK_BAR_ID, *BAR_ORDER_FLOW_SCHEMA)


def tick_bar_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trade with the tick-imbalance bar it belongs to."""
    return assign_trades_to_bars(
        read_valid_trades(spark, data_dir, TICK_IMBALANCE)
    ).drop("pos")


def tick_bar_open_state(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write the state that a stream can resume from, and return each symbol's open bar."""
    state = carried_state(
        fold_tick_bars(read_valid_trades(spark, data_dir, TICK_IMBALANCE))
    )
    return describe_open_bars(
        write_table(state, f"{workspace or new_workspace_path(spark)}/open_bars")
    )


def tick_bars_incremental(
    spark: SparkSession, data_dir: str, workspace: str | None = None, runs: int = 3
) -> DataFrame:
    """Build the tick-imbalance bar table in ``runs`` incremental runs over consecutive ``trade_seq`` ranges."""
    trades = read_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    job = IncrementalTickBars(spark, workspace or new_workspace_path(spark))
    min_seq, max_seq = trades.selectExpr(
        "coalesce(min(trade_seq), 0)", "coalesce(max(trade_seq), 0)"
    ).first()
    for run in range(1, runs + 1):
        job.extend(trades, rules, through=min_seq + (max_seq - min_seq) * run // runs)
    return job.bars.read().selectExpr(*_TICK_BAR_ID, *BAR_OHLCV_SCHEMA)


def tick_bars_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick-imbalance bars per product across exchanges, built in trade-time order."""
    return build_consolidated_bars(read_valid_trades(spark, data_dir, TICK_IMBALANCE))


def tick_threshold_sweep(
    spark: SparkSession, data_dir: str, factors: Sequence[float] = (0.5, 1, 2, 4)
) -> DataFrame:
    """Return bar count and size statistics per symbol with its threshold scaled by each factor."""
    trades = read_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    return sweep_thresholds(
        rules.usable_trades(trades, TICK_IMBALANCE, any_threshold=True), factors
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every closed volume bar in the trade history."""
    return full_bars(
        fold_volume_bars(read_valid_trades(spark, data_dir, VOLUME))
    ).selectExpr(*VOLUME_BAR_SCHEMA)


def time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time bar for every product and window that has trades."""
    return aggregate_time_bars(read_valid_trades(spark, data_dir, TIME)).selectExpr(
        *TIME_BAR_SCHEMA
    )


def configured_bars(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write all bars configured in the settings to a single table."""
    trades = read_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    return write_configured_bars(trades, rules, workspace or new_workspace_path(spark))


def tick_bars_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream trades into a topic of tick-imbalance bars and return the published bars."""
    topic, consumer = _create_topic_and_consumer(spark, workspace)
    trades = stream_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    start_tick_bars(trades, rules, topic, consumer).awaitTermination()
    return read_tick_bars(topic)


def tick_bars_reordered_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    lateness: timedelta = STANDARD_LATENESS,
) -> DataFrame:
    """Stream trades into tick-imbalance bars in trade-time order, excluding trades more than ``lateness`` late."""
    topic, consumer = _create_topic_and_consumer(spark, workspace)
    job = ReorderedTickBars(topic, consumer, lateness)
    job.start(
        stream_table(spark, data_dir, "trades"), read_bar_rules(spark, data_dir)
    ).awaitTermination()
    job.finish()
    return read_tick_bars(topic).selectExpr(*_TICK_BAR_ID, *BAR_OHLCV_SCHEMA)


def volume_bars_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream trades into a topic of volume bars and return the published bars."""
    topic, consumer = _create_topic_and_consumer(spark, workspace)
    trades = stream_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    start_volume_bars(trades, rules, topic, consumer).awaitTermination()
    return read_volume_bars(topic)


def time_bars_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream trades into a time bar table, updating bars as late trades arrive, and return its contents."""
    workspace = workspace or new_workspace_path(spark)
    table = open_time_bar_table(spark, f"{workspace}/time_bars")
    trades = stream_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    start_time_bars(
        trades, rules, table, Consumer(spark, f"{workspace}/progress")
    ).awaitTermination()
    return table.read().selectExpr(*TIME_BAR_SCHEMA)


def final_time_bars_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    lateness: timedelta = STANDARD_LATENESS,
) -> DataFrame:
    """Stream trades into time bars, writing each once when the watermark (delayed by ``lateness``) passes its end."""
    workspace = workspace or new_workspace_path(spark)
    table = AppendTable(spark, f"{workspace}/time_bars", TIME_BAR_SCHEMA)
    trades = stream_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    start_final_time_bars(
        trades, rules, table, Consumer(spark, f"{workspace}/progress"), lateness
    ).awaitTermination()
    return table.read()


def volume_imbalance_bars(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return every volume-imbalance bar in the trade history and write the rule's state for a stream to resume from."""
    result = fold_by_key(
        with_exact_volumes(read_valid_trades(spark, data_dir, VOLUME)),
        VOLUME_IMBALANCE_RULE,
    )
    write_table(result.states, f"{workspace or new_workspace_path(spark)}/states")
    return result.emitted.select(*IMBALANCE_BAR)


def custom_rule_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the volume-imbalance rule over the trade stream using Spark's state store, and return the bars."""
    topic, consumer = _create_topic_and_consumer(spark, workspace)
    trades = stream_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    start_imbalance_bars(trades, rules, topic, consumer).awaitTermination()
    return read_imbalance_bars(topic)


def _create_topic_and_consumer(
    spark: SparkSession, workspace: str | None
) -> tuple[FolderTopic, Consumer]:
    workspace = workspace or new_workspace_path(spark)
    return FolderTopic(spark, f"{workspace}/bar_topic"), Consumer(
        spark, f"{workspace}/progress"
    )
