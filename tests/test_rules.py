"""Tests for user-defined stateful rules, in batch and streaming, against row-by-row reference implementations."""

from __future__ import annotations

import gc
import json
import random
import zlib
from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up
from tests.made_up import RULES, at, make_trade
from tests.support import DataDirectory, assert_rows_equal, split_rows, collect_rows
from tickloom.operators.keyed_rules import KeyedRule, fold_by_key
from tickloom.plans import bars
from tickloom.plans.inputs import read_bar_rules
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.rules import (
    Timeout,
    read_imbalance_bars,
    start_imbalance_bars,
    start_rule,
)

TRADES = made_up.trades(700, seed=5)
BAR_SEQ_KEY = ["symbol", "bar_seq"]


def reference_imbalance_bars(trades: list[dict]) -> Iterator[dict]:
    for series in by_hand.group_rows(
        by_hand.filter_valid_trades(trades, "volume", **RULES), "symbol"
    ).values():
        bar_trades, bar_seq = [], 0
        for trade in series:
            bar_trades.append(trade)
            signed_volumes = [
                Decimal(repr(t["volume"])) * (1 if t["side"] == "buy" else -1)
                for t in bar_trades
            ]
            if abs(sum(signed_volumes)) >= Decimal(repr(trade["threshold"])):
                totals = {
                    "volume": float(sum(map(abs, signed_volumes))),
                    "volume_imbalance": float(sum(signed_volumes)),
                }
                yield trade | by_hand.compute_ohlc(bar_trades) | totals | {
                    "bar_seq": bar_seq,
                    "ticks": len(bar_trades),
                }
                bar_trades, bar_seq = [], bar_seq + 1


def test_stream_recovers_state_after_crash_and_rejects_out_of_order_rows(
    spark, tables, workspace, crash_before
):
    first_batch, second_batch = split_rows(TRADES, 333)
    bars.custom_rule_stream(
        spark, tables.add(trades=first_batch, **RULES).dir, workspace
    )
    crash_before("bar_topic")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        bars.custom_rule_stream(spark, tables.add(trades=second_batch).dir, workspace)
    assert_rows_equal(
        bars.custom_rule_stream(spark, tables.dir, workspace),
        reference_imbalance_bars(TRADES),
        BAR_SEQ_KEY,
    )
    message = FolderTopic(spark, f"{workspace}/bar_topic").read().first()
    assert message.key == json.loads(message.value)["product_id"]
    with pytest.raises(StreamingQueryException, match="had taken effect"):
        bars.custom_rule_stream(
            spark, tables.add(trades=[make_trade(3)]).dir, workspace
        )


def test_stream_bootstraps_from_batch_state(spark, tables, tmp_path, workspace):
    history, live = split_rows(TRADES, 300)
    batch_bars_df = bars.volume_imbalance_bars(
        spark, tables.add(trades=history, **RULES).dir, workspace
    )
    start_imbalance_bars(
        stream_table(
            spark, DataDirectory(tmp_path / "live").add(trades=live).dir, "trades"
        ),
        read_bar_rules(spark, tables.dir),
        topic := FolderTopic(spark, f"{workspace}/bar_topic"),
        Consumer(spark, f"{workspace}/progress"),
        states=spark.read.parquet(f"{workspace}/states"),
    ).awaitTermination()
    assert_rows_equal(
        batch_bars_df.union(read_imbalance_bars(topic)),
        reference_imbalance_bars(TRADES),
        BAR_SEQ_KEY,
    )


def test_rule_supports_zero_or_more_output_rows_and_null_keys(spark):
    def emit_gaps(row, state):
        yield from (
            {"name": row["name"], "skipped": n}
            for n in range(state["next"] or 2**60, row["n"])
        )
        state["next"] = row["n"] + 1

    rule = KeyedRule(
        ("name",),
        ("n",),
        {"next": "bigint"},
        {"name": "string", "skipped": "bigint"},
        emit_gaps,
    )
    first_df, second_df = (
        spark.createDataFrame(
            [(name, 2**60 + n, "extra") for name, n in batch],
            "name string, n long, key string",
        )
        for batch in ([("a", 3), ("a", 0), (None, 1), ("b", 0)], [(None, 3), ("a", 4)])
    )
    first_result = fold_by_key(first_df, rule)
    second_result = fold_by_key(second_df, rule, first_result.states)
    emitted = [
        {(name, n - 2**60) for name, n in df.collect()}
        for df in (first_result.emitted, *second_result)
    ]
    assert emitted == [
        {("a", 1), ("a", 2), (None, 0)},
        {(None, 2)},
        {("a", 5), ("b", 1), (None, 4)},
    ]


def test_timeout_closes_session_of_idle_symbol_once(spark, tables, workspace):
    def count_ticks(row, state):
        state.update(ticks=(state["ticks"] or 0) + 1, until=row["ts"])
        return ()

    def close_session(key, state):
        yield key | state
        state["ticks"] = 0

    state_schema = {"ticks": "int", "until": "timestamp"}
    emitted = []
    rule = KeyedRule(
        ("symbol",),
        ("trade_seq",),
        state_schema,
        {"symbol": "string", **state_schema},
        count_ticks,
    )
    timeout = Timeout(
        "ts",
        after=timedelta(seconds=60),
        lateness=timedelta(seconds=5),
        fire=close_session,
    )

    def run(*trades: dict) -> list[list]:
        stream = stream_table(spark, tables.add(trades=trades).dir, "trades")
        consumer = Consumer(spark, workspace)
        query = start_rule(
            stream,
            rule,
            lambda batch_df, _: emitted.extend(collect_rows(batch_df)),
            consumer,
            timeout=timeout,
        )
        query.awaitTermination()
        return [list(row.values()) for row in emitted]

    assert run(make_trade(1), make_trade(2), make_trade(66, symbol="HOT/USD")) == []
    assert run(
        make_trade(126, symbol="HOT/USD"), make_trade(140, symbol="HOT/USD")
    ) == [["LOW/USD", 2, at(2)]]


def test_hot_key_is_processed_in_order_with_bounded_memory(spark, tables, workspace):
    def track_order_and_memory(row, state):
        state["checksum"] = zlib.crc32(
            str(row["trade_seq"]).encode(), state["checksum"] or 0
        )
        if row["trade_seq"] % 1000 == 0:
            rows_in_memory = sum(
                type(obj) is dict and obj.keys() == row.keys()
                for obj in gc.get_objects()
            )
            yield row | state | {"held": rows_in_memory}

    output_schema = {
        "trade_seq": "bigint",
        "ts": "timestamp",
        "checksum": "bigint",
        "held": "int",
    }
    emitted = []
    rule = KeyedRule(
        ("symbol",),
        ("trade_seq",),
        {"checksum": "bigint"},
        output_schema,
        track_order_and_memory,
    )
    shuffled_trades = [
        make_trade(seq) for seq in random.Random(0).sample(range(3001), 3001)
    ]
    # Add an array column because Python's garbage collector only tracks row dicts that contain a mutable value.
    stream = stream_table(
        spark, tables.add(trades=shuffled_trades).dir, "trades"
    ).selectExpr("*", "array(1) AS tracked")
    consumer = Consumer(spark, workspace)
    start_rule(
        stream,
        rule,
        lambda batch_df, _: emitted.extend(collect_rows(batch_df)),
        consumer,
        run_rows=700,
    ).awaitTermination()

    assert [(row["trade_seq"], row["ts"], row["checksum"]) for row in emitted] == [
        (seq, at(seq), zlib.crc32("".join(map(str, range(seq + 1))).encode()))
        for seq in range(0, 3001, 1000)
    ]
    assert 0 < max(row["held"] for row in emitted) <= 700
    assert (
        spark.read.format("statestore")
        .load(f"{workspace}/checkpoints/0", stateVarName="pages")
        .isEmpty()
    )


def test_interleaved_files_are_merged_in_order_with_bounded_state_updates(
    spark, tables, workspace
):
    def number_rows(row, state):
        state["n_seen"] = (state["n_seen"] or 0) + 1
        yield row | state

    output_schema = {"trade_seq": "bigint", "n_seen": "int"}
    emitted = []
    rule = KeyedRule(
        ("symbol",), ("trade_seq",), {"n_seen": "int"}, output_schema, number_rows
    )
    for start_seq in (1000, 999):
        tables.add(trades=[make_trade(seq) for seq in range(start_seq, 0, -2)])
    stream = stream_table(spark, tables.dir, "trades")
    consumer = Consumer(spark, workspace)
    query = start_rule(
        stream,
        rule,
        lambda batch_df, _: emitted.extend(collect_rows(batch_df)),
        consumer,
        run_rows=250,
    )
    query.awaitTermination()

    assert emitted == [{"trade_seq": seq, "n_seen": seq} for seq in range(1, 1001)]
    # State store updates are limited to a few large pages for each of the four sorted runs, plus the key's state.
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsUpdated"] <= 4 * 32 + 1


def test_timeout_watermark_drops_only_late_rows_of_key(spark, tables, workspace):
    rule = KeyedRule(
        ("symbol",),
        ("trade_seq",),
        {"unused": "int"},
        {"trade_seq": "bigint"},
        lambda row, state: [row],
    )
    timeout = Timeout(
        "ts", timedelta(seconds=60), timedelta(seconds=5), lambda key, state: ()
    )
    emitted = []
    for trades in (
        [make_trade(100)],
        [
            make_trade(101) | {"ts": at(1)},
            make_trade(102),
            make_trade(103) | {"ts": None},
        ],
    ):
        stream = stream_table(spark, tables.add(trades=trades).dir, "trades")
        consumer = Consumer(spark, workspace)
        query = start_rule(
            stream,
            rule,
            lambda batch_df, _: emitted.extend(collect_rows(batch_df)),
            consumer,
            timeout=timeout,
        )
        query.awaitTermination()
    assert [row["trade_seq"] for row in emitted] == [100, 102, 103]


def test_state_schema_containing_key_column_is_rejected():
    with pytest.raises(ValueError, match="symbol"):
        KeyedRule(
            ("symbol",),
            ("n",),
            {"symbol": "string"},
            {"n": "int"},
            lambda row, state: (),
        )
