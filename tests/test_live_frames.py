"""Tests for parsing live frames, publishing their trades and monitoring the feeds."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up
from tests.made_up import (
    RULES,
    at,
    make_coinbase_frame,
    make_feed_frames,
    make_kraken_frame,
    make_trade,
)
from tests.support import assert_rows_equal, column, split_rows, collect_rows
from tickloom.plans import ingest, monitoring, stores
from tickloom.plans.inputs import BARS_TABLE, read_bar_rules
from tickloom.sources.catalog import Catalog
from tickloom.sources.messages import decode_lists
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import skipped_frames_table
from tickloom.streaming.live import start_live_path

# Synthetic frames, many deliberately malformed, each paired with its records' rejection reasons (None if valid).
VALIDATION_CASES = [
    (
        make_kraken_frame({}, {"side": "Buy"}, {"price": "-1.5e2", "symbol": ""}),
        [None, "bad_side", None],
    ),
    (
        make_kraken_frame({"symbol": 5, "side": "hold"}, {"symbol": None}, 7, None),
        ["no_symbol"] * 4,
    ),
    (
        make_kraken_frame(
            {"qty": "1d"}, {"qty": True}, {"price": "NaN"}, {"price": "1e999"}
        ),
        ["bad_number"] * 4,
    ),
    (
        make_kraken_frame(
            {"timestamp": "2025-02-30T00:00:00Z"},
            {"timestamp": 1},
            {"timestamp": "now"},
        ),
        ["bad_time"] * 3,
    ),
    (make_coinbase_frame(price=9.5, note="heartbeat"), [None]),
    (make_coinbase_frame(last_size=None), ["bad_number"]),
    (make_coinbase_frame(type="heartbeat"), []),
    (("Kraken", {"channel": "heartbeat", "data": [{}]}), []),
    (
        (
            "Kraken",
            {"channel": "status", "type": "heartbeat", "data": [{"system": "online"}]},
        ),
        ["no_symbol"],
    ),
    (("Kraken", {"data": {"symbol": "HOT/USD"}}), []),
    (("Kraken", make_coinbase_frame()[1]), []),
    (("Kraken", json.dumps(make_kraken_frame({})[1])[:-1]), ["unreadable"]),
    (("Kraken", json.dumps(make_kraken_frame({})[1]) + "{}"), ["unreadable"]),
    (("Kraken", "{'channel': 'heartbeat'}"), ["unreadable"]),
    *(
        (("Coinbase", text), ["unreadable"])
        for text in (None, "", "[]", "null", "{}, {}")
    ),
]
FRAMES = make_feed_frames([frame for frame, _ in VALIDATION_CASES])
EXPECTED_RECORDS = [
    {
        "frame_id": frame_id,
        "pos": -1 if reason == "unreadable" else pos,
        "exchange": frame[0],
        "reason": reason,
    }
    for frame_id, (frame, reasons) in enumerate(VALIDATION_CASES)
    for pos, reason in enumerate(reasons)
]
EXPECTED_REJECTIONS = [record for record in EXPECTED_RECORDS if record["reason"]]


def to_kraken_frames(trades: list[dict]) -> list[dict]:
    records = [
        {
            "symbol": t["symbol"],
            "side": t["side"],
            "price": t["price"],
            "qty": t["volume"],
        }
        for t in trades
    ]
    timestamped = [
        record | {"timestamp": t["ts"] and t["ts"].isoformat()}
        for record, t in zip(records, trades)
    ]
    return make_feed_frames(
        [
            make_kraken_frame(*timestamped[start : start + 3])
            for start in range(0, len(timestamped), 3)
        ]
    )


def test_invalid_records_are_quarantined_with_first_rejection_reason(spark, tables):
    assert_rows_equal(
        ingest.frame_quarantine(spark, tables.add(feed_frames=FRAMES).dir),
        EXPECTED_REJECTIONS,
        ["frame_id", "pos"],
    )


def test_records_are_published_or_skipped_exactly_once_after_crash(
    spark, tables, workspace, crash_before
):
    first_batch, second_batch = split_rows(FRAMES, 2)
    ingest.live_trade_ingest(spark, tables.add(feed_frames=first_batch).dir, workspace)
    crash_before("trade_topic")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest.live_trade_ingest(
            spark, tables.add(feed_frames=second_batch).dir, workspace
        )

    trades = collect_rows(
        ingest.live_trade_ingest(spark, tables.dir, workspace).orderBy(
            "frame_id", "pos"
        )
    )
    assert [list(row.values()) for row in trades] == [
        [0, 0, "HOT/USD", "buy", 10.5, 2, at(0), "Kraken"],
        [0, 2, "", "buy", -150, 2, at(0), "Kraken"],
        [4, 0, "HOT-USD", "sell", 9.5, 3, at(1), "Coinbase"],
    ]
    skipped_df = skipped_frames_table(Consumer(spark, f"{workspace}/progress")).read()
    assert_rows_equal(
        skipped_df,
        [
            rejection | FRAMES[rejection["frame_id"]]
            for rejection in EXPECTED_REJECTIONS
        ],
        ["frame_id", "pos"],
    )


def test_ingest_truncates_timestamps_to_microseconds_and_filters_by_exchange(
    spark, tables
):
    timestamps = [
        "2025-03-09T00:00:01.123456999Z",
        "2025-03-09T02:00:01.123456+02:00",
        "2025-03-09T00:00:01.123456",
    ]
    tables.add(
        feed_frames=make_feed_frames(
            [
                make_kraken_frame({}),
                *(make_coinbase_frame(time=text) for text in timestamps),
            ]
        )
    )
    assert (
        column(
            ingest.live_trade_ingest(spark, tables.dir, exchanges=["Coinbase"]), "ts"
        )
        == [at(1.123456)] * 3
    )
    with pytest.raises(ValueError, match="Bazaar"):
        ingest.live_trade_ingest(spark, tables.dir, exchanges=["Bazaar"])


def test_ingest_handles_duplicate_json_keys_trailing_text_and_uncommon_timestamp_formats(
    spark, tables
):
    valid_json = json.dumps(make_coinbase_frame()[1])
    texts = [
        valid_json[:-1] + extra
        for extra in (
            ', "x": 1, "x": 2}',
            ', "x": {"y": 1, "y": 2}}',
            ', "price": "7"}',
        )
    ]
    texts += [
        valid_json + suffix
        for suffix in (', "end of the document"', ', "end of the document"]', "]")
    ]
    valid_times = {
        "2025-03-09T00:01Z": 60,
        "2025-03-09T00:00:01,5Z": 1.5,
        "20250309T020003+0200": 3,
        "2025-03-09T01": 3600,
    }
    invalid_times = ["2025-03-09", "2025-03-09T24:61Z", "2025-03-09T00:00:01.Z"]
    payloads = [("Coinbase", text) for text in texts] + [
        make_coinbase_frame(time=text) for text in [*valid_times, *invalid_times]
    ]
    trades = collect_rows(
        ingest.live_trade_ingest(
            spark, tables.add(feed_frames=make_feed_frames(payloads)).dir
        ).orderBy("frame_id")
    )
    assert [(row["frame_id"], row["price"]) for row in trades[:3]] == [
        (0, 9.5),
        (1, 9.5),
        (2, 7),
    ]
    assert [row["ts"] for row in trades[3:]] == list(map(at, valid_times.values()))


def test_ingest_metrics_and_delivery_lag_match_known_values(spark, tables):
    late_frame = make_kraken_frame(
        {}, {"timestamp": at(900).isoformat()}, {"side": "hold"}
    )
    tables.add(
        feed_frames=make_feed_frames(
            [
                make_coinbase_frame(),
                make_coinbase_frame(type="heartbeat"),
                late_frame,
                ("Kraken", None),
            ]
        )
    )
    tables.add(
        history_pages=[made_up.make_history_fetch(1, 0, [], 0, wait_seconds=1.75)]
    )
    assert sorted(
        map(list, monitoring.ingest_monitoring(spark, tables.dir).collect())
    ) == [
        ["Coinbase", 2, 2, 0.125, 0.0625, 1],
        ["Kraken", 3, 2, 2, 1, 0],
    ]
    lags = collect_rows(
        monitoring.trade_delivery_lag(spark, tables.dir).orderBy("exchange")
    )
    assert [list(row.values()) for row in lags] == [
        ["Coinbase", at(0), 1, -1, -1, 0],
        ["Kraken", at(0), 2, 750, 1200, 1],
    ]


def test_trade_topic_roundtrip_is_lossless(spark, tables, workspace):
    symbols = ["", " ETH\\USD\t", 'É"\u0000\U0001f4c8', "null", None]
    trades = [
        make_trade(i, symbol=symbol, price=0.1 + 0.2, volume=5e-324)
        for i, symbol in enumerate(symbols)
    ]
    trades.append(dict.fromkeys(trades[0]) | {"trade_seq": 99})
    result = collect_rows(
        ingest.trade_topic_roundtrip(
            spark, tables.add(trades=trades).dir, workspace
        ).orderBy("trade_seq")
    )
    assert [{name: row[name] for name in trades[0]} for row in result] == trades
    assert [row["message_key"] for row in result] == [*symbols, None]
    assert [result[1]["timestamp_text"], result[-1]["timestamp_text"]] == [
        "2025-03-09T00:00:01.000000Z",
        None,
    ]
    values = column(FolderTopic(spark, f"{workspace}/trade_topic").read(), "value")
    assert {tuple(json.loads(value)) for value in values} == {
        ("product_id", "side", "price", "volume", "timestamp", "exchange")
    }


def test_dedicated_connection_requires_exact_symbol_match(spark, tables):
    symbols = [
        "BTC/USD",
        "BTC/USD",
        "E.T-H\\USD",
        "btc/usd",
        "BTC USD",
        "BTC‐USD",
        None,
    ]
    tables.add(
        trades=[make_trade(seq, symbol=symbol) for seq, symbol in enumerate(symbols)]
    )
    tiers = collect_rows(ingest.connection_tiers(spark, tables.dir))
    trades_per_connection = {
        row["connection_name"]: row["connection_trades"] for row in tiers
    }
    assert trades_per_connection == {"BTC/USD": 2, "E.T-H\\USD": 1, "shared": 3}


def test_live_pipeline_resumes_every_stage_after_restart(spark, tables, workspace):
    trades = made_up.trades(600, seed=2)
    tables.add(**RULES)
    for batch in split_rows(to_kraken_frames(trades), 150):
        result = stores.live_feature_job(
            spark, tables.add(feed_frames=batch).dir, workspace
        )
    closed_bars = by_hand.build_tick_bars(
        by_hand.filter_valid_trades(trades, "tick imbalance", **RULES)
    )
    expected = by_hand.compute_online_entries(
        [], sorted(closed_bars, key=lambda bar: bar["trade_seq"])
    )
    assert_rows_equal(result, expected, ["product_id", "pos"])


def test_live_pipeline_runs_with_processing_time_trigger(spark, tables, workspace):
    tables.add(
        feed_frames=to_kraken_frames([make_trade(seq) for seq in range(5)]), **RULES
    )
    online_table = Catalog(spark, workspace).online_table(BARS_TABLE)
    topics = (FolderTopic(spark, f"{workspace}/{name}") for name in ("trades", "bars"))
    consumer = Consumer(spark, f"{workspace}/progress", every_seconds=0.2)
    stream = stream_table(spark, tables.dir, "feed_frames")
    queries = start_live_path(
        stream, read_bar_rules(spark, tables.dir), *topics, online_table, consumer
    )
    try:
        deadline = time.monotonic() + 180
        while online_table.read().isEmpty() and time.monotonic() < deadline:
            for query in queries:
                query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert column(decode_lists(online_table.read()), "start_time") == [at(0), at(2)]


def test_feed_health_counts_each_frame_once_across_restarts(spark, tables, workspace):
    for batch in split_rows(FRAMES, 7):
        hourly_rows = collect_rows(
            monitoring.feed_health_stream(
                spark, tables.add(feed_frames=batch).dir, workspace
            )
        )
    totals = [
        sum(row[name] for row in hourly_rows)
        for name in ("request_count", "unreadable_count", "heartbeat_count")
    ]
    assert totals == [len(FRAMES), 8, 2]
    assert {row["hour_start"] for row in hourly_rows} == {
        at(3600 * hour) for hour in range(4)
    }


def test_latency_percentiles_are_within_rank_tolerance(spark, sample):
    reads = [
        row | {"source": "live", "day": row["received_at"].date()}
        for row in sample.rows("feed_frames")
    ]
    history_fields = {"source": "history", "exchange": "Kraken"}
    reads += [
        row | history_fields | {"day": row["fetched_at"].date()}
        for row in sample.rows("history_pages")
    ]
    timed_reads = (row for row in reads if row["wait_seconds"] is not None)
    groups = by_hand.group_rows(
        timed_reads, "source", "exchange", "day", order=["wait_seconds"]
    )
    result = collect_rows(monitoring.fetch_latency_quantiles(spark, sample.dir))
    assert len(result) == len(groups)
    for row in result:
        latencies = [
            read["wait_seconds"]
            for read in groups[row["source"], row["exchange"], row["read_date"]]
        ]
        assert (row["n_reads"], row["wait_max"]) == (len(latencies), latencies[-1])
        assert all(
            by_hand.is_near_quantile(row[f"p{percentile}"], latencies, percentile / 100)
            for percentile in (50, 90, 99)
        )
