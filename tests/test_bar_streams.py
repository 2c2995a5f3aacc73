"""Test that streaming bars match batch results across micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up
from tests.made_up import RULES, make_trade
from tests.support import (
    DataDirectory,
    assert_rows_equal,
    column,
    split_rows,
    collect_rows,
)
from tickloom.operators.lateness import classify_trade_lateness
from tickloom.plans import bars
from tickloom.plans.inputs import read_bar_rules, read_valid_trades
from tickloom.schemas import BAR_SCHEMA
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.bars import (
    ReorderedTickBars,
    read_tick_bars,
    open_rejected_trades_table,
    start_tick_bars,
)
from tickloom.streaming.consumer import Consumer

TRADES = made_up.trades(700, seed=1)
TICK_TRADES = by_hand.filter_valid_trades(TRADES, "tick imbalance", **RULES)
BAR_SEQ_KEY = ["symbol", "bar_seq"]


def test_tick_bars_recover_from_restarts_and_crash(
    spark, tables, workspace, crash_before
):
    first_batch, second_batch, third_batch = split_rows(TRADES, 250, 251)
    bars.tick_bars_stream(spark, tables.add(trades=first_batch, **RULES).dir, workspace)
    bars.tick_bars_stream(spark, tables.add(trades=second_batch).dir, workspace)
    crash_before("open_bars")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        bars.tick_bars_stream(spark, tables.add(trades=third_batch).dir, workspace)

    assert_rows_equal(
        bars.tick_bars_stream(spark, tables.dir, workspace),
        by_hand.build_tick_bars(TICK_TRADES),
        BAR_SEQ_KEY,
    )
    assert open_rejected_trades_table(
        Consumer(spark, f"{workspace}/progress")
    ).read().count() == len(TRADES) - len(TICK_TRADES)
    message = FolderTopic(spark, f"{workspace}/bar_topic").read().first()
    assert list(json.loads(message.value)) == list(BAR_SCHEMA)
    assert message.key == json.loads(message.value)["product_id"]


def test_stream_resumes_from_batch_state_with_skewed_symbol(
    spark, tables, tmp_path, workspace, cut_series
):
    historical_trades, live_trades = split_rows(TRADES, 300)
    bars.tick_bar_open_state(
        spark, tables.add(trades=historical_trades, **RULES).dir, workspace
    )
    topic = FolderTopic(spark, f"{workspace}/bar_topic")
    start_tick_bars(
        stream_table(
            spark,
            DataDirectory(tmp_path / "live").add(trades=live_trades).dir,
            "trades",
        ),
        read_bar_rules(spark, tables.dir),
        topic,
        Consumer(spark, f"{workspace}/progress"),
        open_bars=spark.read.parquet(f"{workspace}/open_bars"),
    ).awaitTermination()
    expected = (
        bar
        for bar in by_hand.build_tick_bars(TICK_TRADES)
        if bar["trade_seq"] >= live_trades[0]["trade_seq"]
    )
    assert_rows_equal(read_tick_bars(topic), expected, BAR_SEQ_KEY)


def test_open_bar_closes_on_next_trade_after_threshold_is_lowered(
    spark, tables, tmp_path, workspace
):
    tables.add(trades=[make_trade(seq, symbol="HOT/USD") for seq in range(4)], **RULES)
    assert bars.tick_bars_stream(spark, tables.dir, workspace).isEmpty()
    lowered_settings = [
        {"product_id": "HOT-USD", "bar_type": "tick imbalance", "threshold": 3.0}
    ]
    rules = read_bar_rules(
        spark,
        DataDirectory(tmp_path / "new")
        .add(**RULES | {"bar_settings": lowered_settings})
        .dir,
    )
    tables.add(trades=[make_trade(seq, symbol="HOT/USD") for seq in range(4, 9)])
    topic = FolderTopic(spark, f"{workspace}/bar_topic")
    consumer = Consumer(spark, f"{workspace}/progress")
    start_tick_bars(
        stream_table(spark, tables.dir, "trades"), rules, topic, consumer
    ).awaitTermination()
    assert column(read_tick_bars(topic), "ticks", "bar_seq") == [5, 3]


def test_partial_volume_bars_persist_across_restarts(spark, tables, workspace):
    tables.add(**RULES)
    for batch in split_rows(TRADES, 200, 202):
        result_df = bars.volume_bars_stream(
            spark, tables.add(trades=batch).dir, workspace
        )
    expected = by_hand.volume_bars(
        by_hand.filter_valid_trades(TRADES, "volume", **RULES)
    )
    assert_rows_equal(result_df.drop("unique_id"), expected, ["product_id", "bar_seq"])


def test_volume_bars_resume_from_open_bar_with_skewed_product(
    spark, tables, workspace, cut_series
):
    tables.add(**RULES)
    for batch in split_rows(TRADES, 310):
        result_df = bars.volume_bars_stream(
            spark, tables.add(trades=batch).dir, workspace
        )
    assert_rows_equal(
        result_df,
        collect_rows(bars.volume_bars(spark, tables.dir)),
        ["product_id", "bar_seq"],
    )


def test_classifies_lateness_across_spans_of_skewed_symbol(spark, tables, cut_series):
    valid_df = read_valid_trades(
        spark, tables.add(trades=TRADES, **RULES).dir, "tick imbalance"
    )
    too_late_df = classify_trade_lateness(valid_df, timedelta(seconds=30)).filter(
        "status = 'too_late'"
    )
    expected = by_hand.split_late_trades(TICK_TRADES, timedelta(seconds=30))[1]
    assert column(too_late_df, "trade_seq") == [row["trade_seq"] for row in expected]


def test_late_trades_update_existing_time_bars(spark, tables, workspace, crash_before):
    first_batch, second_batch = split_rows(TRADES, 350)
    bars.time_bars_stream(spark, tables.add(trades=first_batch, **RULES).dir, workspace)
    crash_before("time_bars")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        bars.time_bars_stream(spark, tables.add(trades=second_batch).dir, workspace)
    expected = collect_rows(bars.time_bars(spark, tables.dir))
    assert_rows_equal(
        bars.time_bars_stream(spark, tables.dir, workspace),
        expected,
        ["product_id", "window_start"],
    )


def test_reordered_bars_are_independent_of_batch_boundaries(
    spark, tables, workspace, crash_before
):
    rules = read_bar_rules(spark, tables.add(**RULES).dir)
    job = ReorderedTickBars(
        FolderTopic(spark, f"{workspace}/bar_topic"),
        Consumer(spark, f"{workspace}/progress"),
    )

    def run_stream() -> None:
        job.start(stream_table(spark, tables.dir, "trades"), rules).awaitTermination()

    first_batch, second_batch = split_rows(TRADES, 333)
    tables.add(trades=first_batch)
    run_stream()
    tables.add(trades=second_batch)
    crash_before("waiting_trades")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream()
    run_stream()
    job.finish()
    job.finish()

    on_time_trades, late_trades = by_hand.split_late_trades(TICK_TRADES)
    assert_rows_equal(
        read_tick_bars(job.bars),
        by_hand.build_tick_bars(on_time_trades, order=["ts", "trade_seq"]),
        BAR_SEQ_KEY,
    )
    assert (
        column(job.too_late.read(), "trade_seq")
        == [row["trade_seq"] for row in late_trades]
        != []
    )
    with pytest.raises(RuntimeError, match="finished"):
        run_stream()


@pytest.mark.parametrize("stream", [bars.tick_bars_stream, bars.volume_bars_stream])
def test_out_of_sequence_trade_fails_stream(spark, tables, workspace, stream):
    stream(spark, tables.add(trades=[make_trade(5)], **RULES).dir, workspace)
    assert (
        open_rejected_trades_table(Consumer(spark, f"{workspace}/progress")).batches()
        == []
    )
    with pytest.raises(
        StreamingQueryException, match="Trade 3 of LOW/USD came after later trades"
    ):
        stream(spark, tables.add(trades=[make_trade(3)]).dir, workspace)
