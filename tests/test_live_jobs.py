"""Tests for the producer and its metrics, feed silence alerts, finalized time bars and cold-start backfill."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.made_up import (
    RULES,
    at,
    make_coinbase_frame,
    element,
    make_history_fetch,
    make_feed_frames,
    make_kraken_frame,
    make_trade,
)
from tests.support import assert_rows_equal, column, split_rows, collect_rows
from tests.test_live_frames import EXPECTED_REJECTIONS, FRAMES, to_kraken_frames
from tickloom.plans import bars, monitoring, stores
from tickloom.plans.inputs import BARS_TABLE, read_bar_rules
from tickloom.schemas import BAR_KEY, EXCHANGES
from tickloom.sources.catalog import Catalog
from tickloom.sources.messages import decode_lists
from tickloom.sources.settings import get_symbols_by_exchange
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.bars import ReorderedTickBars, read_tick_bars
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import skipped_frames_table
from tickloom.streaming.producer import COUNTERS, producer_metrics_table, start_producer
from tickloom.streaming.progress import ProgressLog

HEARTBEAT = ("Kraken", {"channel": "heartbeat"})


def test_producer_publishes_configured_symbols_and_records_metrics_exactly_once(
    spark, tables, workspace, crash_before
):
    settings = [
        {"name": "kraken", "product_ids": ["HOT/USD", "HOT-USD"]},
        {"name": "Coinbase", "product_ids": []},
    ]
    topic = FolderTopic(spark, f"{workspace}/trades")
    metrics = producer_metrics_table(spark, f"{workspace}/metrics")
    consumer = Consumer(spark, f"{workspace}/progress")

    def run(frames: list[dict]) -> list[list]:
        stream = stream_table(spark, tables.add(feed_frames=frames).dir, "feed_frames")
        start_producer(
            stream,
            get_symbols_by_exchange({"exchanges": settings}),
            topic,
            metrics,
            consumer,
        ).awaitTermination()
        return sorted(map(list, metrics.newest().select(*COUNTERS).collect()))

    assert run(make_feed_frames([("Bazaar", "{}")])) == [
        ["Coinbase", *[0] * 6],
        ["Kraken", *[0] * 6],
    ]
    crash_before("metrics")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run(FRAMES[:3])
    kraken_wait, coinbase_wait = (
        sum(row["wait_seconds"] or 0 for row in FRAMES if row["exchange"] == exchange)
        for exchange in EXCHANGES
    )
    assert run(FRAMES[3:]) == [
        ["Coinbase", 8, 1, coinbase_wait, 0, 1, 6],
        ["Kraken", 11, 1, kraken_wait, 1, 1, 16],
    ]
    assert column(topic.read(), "key") == ["HOT/USD"] and skipped_frames_table(
        consumer
    ).read().count() == len(EXPECTED_REJECTIONS)
    timing_df = (
        metrics.read()
        .filter("exchange = 'Kraken'")
        .selectExpr("batch_no", "write_seconds > 0 AS timed")
    )
    assert column(timing_df, "timed", "batch_no") == [None, True, None, True]


@pytest.mark.parametrize(
    "entry",
    [
        {"name": "bazaar", "product_ids": []},
        {"name": "kraken", "product_ids": "bazaar"},
    ],
)
def test_invalid_producer_settings_are_rejected(entry):
    with pytest.raises(ValueError, match="bazaar"):
        get_symbols_by_exchange({"exchanges": [entry]})


def test_silence_alert_opens_on_timeout_and_closes_when_trades_resume(
    spark, tables, workspace, crash_before, either_layout
):
    feed = [
        (0, make_kraken_frame({}, {"symbol": "HOT-USD"}, {"symbol": "unknown"})),
        (100, make_coinbase_frame()),
        (50, make_kraken_frame({"symbol": "LOW/USD"})),
        (600, make_kraken_frame({"side": "hold"})),
        (600.000001, HEARTBEAT),
        (700, make_coinbase_frame()),
        (701, ("Bazaar", None)),
        (10, make_kraken_frame({})),
    ]
    frames = [
        frame | {"received_at": at(second)}
        for (second, _), frame in zip(
            feed, make_feed_frames([payload for _, payload in feed])
        )
    ]
    batches = iter(split_rows(frames, 4, 5))

    def run(batch) -> list[list]:
        alerts_df = monitoring.feed_silence_alerts(
            spark, tables.add(feed_frames=batch).dir, workspace
        )
        return [
            list(row.values())
            for row in collect_rows(alerts_df.orderBy("last_frame_id"))
        ]

    tables.add(**RULES)
    assert run(next(batches)) == []
    assert run(next(batches)) == [["Kraken", "HOT-USD", 0, at(0), None]]
    crash_before("last_heard")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run(next(batches))
    final_batch = [frames[4] | {"frame_id": 9, "received_at": at(800)}]
    assert run(final_batch) == [
        ["Kraken", "HOT-USD", 0, at(0), at(701)],
        ["Kraken", "LOW-USD", 2, at(100), None],
    ]
    assert spark.read.parquet(f"{workspace}/alerts").count() == 3


def test_final_time_bars_are_written_once_including_for_idle_products(
    spark, tables, tmp_path, workspace
):
    def run(*trades: tuple[str, float]) -> list[tuple]:
        tables.add(
            trades=[
                make_trade(int(second), symbol=f"{name}/USD", ts=at(second))
                for name, second in trades
            ]
        )
        written_bars = collect_rows(
            bars.final_time_bars_stream(
                spark, tables.dir, workspace, timedelta(seconds=30)
            )
        )
        return sorted(
            (row["product_id"][:3], (row["window_end"] - at(0)).seconds, row["ticks"])
            for row in written_bars
        )

    tables.add(**RULES)
    with ProgressLog(spark, f"{tmp_path}/log").listening() as log:
        assert run(
            ("HOT", 1), ("HOT", 59.999999), ("MID", 2), ("HOT", 60), ("HOT", 149)
        ) == [("HOT", 60, 2)]
        result = run(("HOT", 58), ("HOT", 61), ("HOT", 1000))
    assert result == [("HOT", 60, 2), ("HOT", 120, 2), ("HOT", 180, 1), ("MID", 360, 1)]
    batches = collect_rows(log.read().orderBy("batch_no"))
    counts = [(row["n_read"], row["n_too_late"], row["n_held"]) for row in batches]
    assert counts == [(5, 0, 4), (0, 0, 3), (3, 1, 4), (0, 0, 1)]
    assert batches[-1]["watermark"] == at(970) and all(
        0 < row["write_seconds"] <= row["seconds"] for row in batches
    )


def test_active_symbols_flush_buffered_trades_of_idle_symbol(spark, tables, workspace):
    topic = FolderTopic(spark, f"{workspace}/bars")
    consumer = Consumer(spark, f"{workspace}/progress")
    job = ReorderedTickBars(
        topic, consumer, timedelta(seconds=10), quiet_after=timedelta(seconds=100)
    )
    rules = read_bar_rules(spark, tables.add(**RULES).dir)

    def run(*trades: dict) -> list:
        job.start(
            stream_table(spark, tables.add(trades=trades).dir, "trades"), rules
        ).awaitTermination()
        return column(read_tick_bars(topic), "start_time")

    assert (
        run(
            make_trade(1, ts=at(2)),
            make_trade(2, ts=at(1)),
            make_trade(101, symbol="HOT/USD"),
        )
        == []
    )
    assert run(make_trade(102, symbol="HOT/USD"), make_trade(103, ts=at(1.5))) == [
        at(1)
    ]
    assert column(job.too_late.read(), "trade_seq") == [103]


def test_cold_start_produces_contiguous_series_when_cutover_is_found_late(
    spark, tables, workspace, crash_before
):
    rng = random.Random(1)

    def make_trades(symbol: str, *seconds: float) -> list[dict]:
        sides = (rng.choice(["buy"] * 3 + ["sell"]) for _ in seconds)
        return [
            make_trade(0, side, 10.0, 1.5, symbol=symbol, ts=at(second))
            for side, second in zip(sides, seconds)
        ]

    symbols = ["LOW/USD", "MID/USD", "HOT/USD"]
    history = [make_trades(symbol, *range(120)) for symbol in symbols]
    early_trades = [
        *make_trades("LOW/USD", 101.0005, 90, *range(102, 130)),
        *make_trades("MID-USD", *range(200, 220)),
    ]
    late_trades = make_trades("MID/USD", *range(95, 115))
    cutover_times = {"LOW/USD": at(101), "MID/USD": at(95), "HOT/USD": at(999)}
    backfill_trades = [
        row
        for symbol_trades in history
        for row in symbol_trades
        if row["ts"] < cutover_times[row["symbol"]]
    ]
    sequenced_trades = [
        row | {"trade_seq": n}
        for n, row in enumerate(backfill_trades + early_trades + late_trades)
    ]
    valid_trades = by_hand.filter_valid_trades(
        sequenced_trades, "tick imbalance", **RULES
    )
    expected = sorted(
        by_hand.build_tick_bars(valid_trades), key=lambda bar: bar["trade_seq"]
    )
    for symbol_bars in by_hand.group_rows(expected, "symbol").values():
        remaining = sum(
            row["symbol"] == symbol_bars[0]["symbol"] for row in backfill_trades
        )
        for bar in symbol_bars:
            bar["history_ticks"], remaining = min(remaining, bar["ticks"]), max(
                remaining - bar["ticks"], 0
            )

    pages = (
        [element(second, row["side"][0]) for second, row in enumerate(symbol_trades)]
        for symbol_trades in history
    )
    tables.add(
        history_pages=[
            make_history_fetch(n, 10**18, page, 0, symbols[n])
            for n, page in enumerate(pages)
        ],
        **RULES,
    )
    first_batch, second_batch = split_rows(
        to_kraken_frames(early_trades + late_trades), 16
    )
    for crash_point, frames in (
        ("joints", first_batch),
        (None, []),
        ("open_bars", second_batch),
        (None, []),
    ):
        tables.add(feed_frames=frames)
        if crash_point:
            crash_before(crash_point)
            with pytest.raises(
                (OSError, StreamingQueryException), match="made-up crash"
            ):
                stores.backfill_live_handover(spark, tables.dir, workspace)
        else:
            result = stores.backfill_live_handover(spark, tables.dir, workspace)

    assert_rows_equal(result, expected, ["symbol", "bar_seq"])
    assert any(0 < bar["history_ticks"] < bar["ticks"] for bar in expected)
    catalog = Catalog(spark, f"{workspace}/store")
    backfilled_bars, live_bars = split_rows(
        expected, sum(bar["trade_seq"] < len(backfill_trades) for bar in expected)
    )
    assert_rows_equal(
        catalog.read(BARS_TABLE), map(by_hand.stored, backfilled_bars), BAR_KEY
    )
    expected_entries = by_hand.compute_online_entries(
        [], [*backfilled_bars, *live_bars]
    )
    assert_rows_equal(
        decode_lists(catalog.online_table(BARS_TABLE).read()),
        expected_entries,
        ["product_id", "pos"],
    )
