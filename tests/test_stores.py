"""Tests for loading and reading the offline and online stores."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up
from tests.made_up import at, bar, bar_json, bar_messages, make_online_lists
from tests.support import assert_rows_equal, column, split_rows, collect_rows
from tickloom.plans import monitoring, stores
from tickloom.schemas import BAR_KEY
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.stores import invalid_messages_table, write_log

LIST_ENTRY_KEY = ["product_id", "pos"]


def make_modified_bar_json(index: int, **overrides) -> str:
    return json.dumps(bar_json(bar(index)) | overrides)


def test_quarantines_only_messages_without_valid_product_or_timestamps(spark, tables):
    # Deliberately malformed synthetic payloads, each paired with its expected quarantine reason.
    cases = [
        (None, "unreadable"),
        (make_modified_bar_json(1)[:-1], "unreadable"),
        ("[1]", "unreadable"),
        (make_modified_bar_json(1, product_id=7, start_time=None), "no_product"),
        (
            make_modified_bar_json(1, start_time=1741478400, end_time=None),
            "bad_start_time",
        ),
        (make_modified_bar_json(1, end_time="soon"), "bad_end_time"),
        (
            make_modified_bar_json(
                1, close="n/a", extra=[1], end_time="1999-01-01T00:00:00Z"
            ),
            None,
        ),
    ]
    tables.add(bar_messages=bar_messages([payload for payload, _ in cases]))
    result_df = stores.bar_message_quarantine(spark, tables.dir)
    assert column(result_df, "reason", "message_seq") == [
        reason for _, reason in cases if reason
    ]


def test_latest_message_replaces_whole_stored_row(
    spark, tables, workspace, crash_before
):
    mistyped_payload = make_modified_bar_json(
        2,
        start_time="2025-03-09T03:00:00+01:00",
        open="1.5",
        high=True,
        ticks=2.5,
        low=3,
    )
    first_batch, second_batch = split_rows(
        bar_messages(
            [bar(1, 11), bar(2, 12), None, bar(3, 13), mistyped_payload, bar(3, 14)]
        ),
        3,
    )
    tables.add(stored_bars=[bar(0), bar(1)], bar_messages=first_batch)
    stores.offline_store_load(spark, tables.dir, workspace)
    crash_before("write_log")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stores.offline_store_load(
            spark, tables.add(bar_messages=second_batch).dir, workspace
        )

    expected = [
        bar(0),
        bar(1, 11),
        bar(2, open=None, high=None, ticks=None, low=3),
        bar(3, 14),
    ]
    assert_rows_equal(
        stores.offline_store_load(spark, tables.dir, workspace), expected, BAR_KEY
    )
    consumer = Consumer(spark, f"{workspace}/progress")
    assert column(write_log(consumer).read(), "n_faulty", "first_seq") == [1, 0]
    assert column(invalid_messages_table(consumer).read(), "seq") == [20]

    for from_start in (True, False):
        assert_rows_equal(
            stores.offline_store_load(spark, tables.dir, workspace, from_start),
            expected,
            BAR_KEY,
        )
    assert column(write_log(consumer).read(), "n_messages") == [3, 3, 6]


def test_offline_load_is_independent_of_file_modification_times(spark, tables):
    for message in bar_messages([bar(1, 10), bar(1, 20)]):
        tables.add(bar_messages=[message])
    older_file, newer_file = sorted((tables.folder / "bar_messages.parquet").iterdir())
    os.utime(newer_file, (older_file.stat().st_mtime - 60,) * 2)
    assert column(
        stores.offline_store_load(
            spark, tables.add(stored_bars=[]).dir, files_per_batch=1
        ),
        "close",
    ) == [20]


def test_online_store_rejects_out_of_order_messages(spark, tables, workspace):
    first_message, second_message = bar_messages([bar(1), bar(2)])
    stores.online_store_load(
        spark, tables.add(online_bars=[], bar_messages=[second_message]).dir, workspace
    )
    with pytest.raises(
        StreamingQueryException, match="Arrival 0 came after arrival 10"
    ):
        stores.online_store_load(
            spark, tables.add(bar_messages=[first_message]).dir, workspace
        )
    assert (
        invalid_messages_table(Consumer(spark, f"{workspace}/progress")).batches() == []
    )


def test_offline_upsert_is_idempotent(spark, tables, workspace):
    incoming_bars = [bar(0, 99), bar(0, None), bar(1, None), bar(2)]
    tables.add(
        stored_bars=[bar(0, None), bar(1), bar(5)],
        bar_messages=bar_messages(incoming_bars),
    )
    changes = collect_rows(
        stores.offline_upsert_changes(spark, tables.dir, workspace).orderBy(
            "start_time"
        )
    )
    assert [list(row.values())[2:] for row in changes] == [
        [2, 10, "unchanged"],
        [1, 20, "update"],
        [1, 30, "insert"],
    ]
    assert (
        column(stores.offline_upsert_changes(spark, tables.dir, workspace), "action")
        == ["unchanged"] * 3
    )


def test_online_store_recovers_after_crash_and_restart(
    spark, tables, workspace, crash_before
):
    existing_bars = made_up.bars(20)
    incoming_bars = made_up.with_duplicates_and_revisions(made_up.bars(90)[10:], seed=3)
    first_batch, second_batch = split_rows(
        bar_messages([*incoming_bars, bar(1, product_id="CUT-USD")]),
        len(incoming_bars) - 9,
    )
    truncated_lists = [
        {
            "product_id": "CUT-USD",
            "bars_array": make_online_lists(existing_bars)[0]["bars_array"][:-1],
        }
    ]
    tables.add(
        online_bars=make_online_lists(existing_bars) + truncated_lists,
        bar_messages=first_batch,
    )
    crash_before("write_log")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stores.online_store_load(spark, tables.dir, workspace)
    result_df = stores.online_store_load(
        spark, tables.add(bar_messages=second_batch).dir, workspace
    )
    assert_rows_equal(
        result_df,
        by_hand.compute_online_entries(
            existing_bars, [*incoming_bars, bar(1, product_id="CUT-USD")]
        ),
        LIST_ENTRY_KEY,
    )


def test_online_read_returns_entries_only_for_valid_json_arrays(spark, tables):
    payloads = [
        None,
        "",
        "[]",
        "{}",
        '[{"close": 1}, {"close"',
        '[{"close": "1", "ticks": 3, "product_id": "x"}, null]',
    ]
    tables.add(
        online_bars=[
            {"product_id": f"P{i}", "bars_array": payload}
            for i, payload in enumerate(payloads)
        ]
    )
    result_df = (
        stores.online_store_read(spark, tables.dir)
        .select("product_id", "pos", "close", "ticks")
        .orderBy("pos")
    )
    assert [list(row) for row in result_df.collect()] == [
        ["P5", 0, None, 3],
        ["P5", 1, None, None],
    ]


def test_online_rebuild_keeps_latest_bars_unchanged(spark, tables):
    history = made_up.bars(120)
    bars_by_product = by_hand.group_rows(
        history, "product_id", order=["end_time", "start_time"]
    )
    expected = [
        row | {"pos": pos}
        for rows in bars_by_product.values()
        for pos, row in enumerate(rows[-14:])
    ]
    assert_rows_equal(
        stores.online_store_rebuild(spark, tables.add(stored_bars=history).dir),
        expected,
        LIST_ENTRY_KEY,
    )


def test_offline_read_bounds_are_inclusive(spark, tables):
    cases = [
        (-0.001, "A"),
        (0, "B"),
        (0.0009, "A"),
        (50, "C"),
        (86_400.0009, "A"),
        (86_400.001, "A"),
    ]
    tables.add(
        stored_bars=[
            bar(i, product_id=product, end_time=at(end_seconds))
            for i, (end_seconds, product) in enumerate(cases)
        ]
    )
    result_df = stores.offline_store_read(
        spark, tables.dir, products=["A", "B"], days=1, now=at(86_400)
    )
    assert column(result_df, "start_time", "row_id") == [at(7200), at(3600), at(14_400)]


def test_detects_missing_bars_from_inter_bar_gap_of_next_bar(spark, tables):
    gap_fields = {"inter_bar_gap_seconds": 1799.999001}
    other_product_bars = [
        bar(i, product_id="B", inter_bar_gap_seconds=seconds)
        for i, seconds in [(7, 0.0), (9, None), (12, 0.0)]
    ]
    tables.add(
        stored_bars=[*(bar(i, **gap_fields) for i in (1, 2, 5, 6)), *other_product_bars]
    )
    assert [
        list(row.values())
        for row in collect_rows(
            stores.offline_store_gaps(spark, tables.dir).orderBy("until")
        )
    ] == [
        ["HOT-USD", None, bar(0)["end_time"], "missing"],
        ["HOT-USD", bar(2)["end_time"], bar(4)["end_time"], "missing"],
        ["B", bar(7)["end_time"], bar(9)["start_time"], "unverifiable"],
        ["B", bar(9)["end_time"], bar(12)["start_time"], "unverifiable"],
    ]


def test_candles_are_filtered_by_product_and_half_open_range(spark, tables):
    bars = [
        bar(0),
        bar(1, 11),
        bar(2, 9, end_time=at(7199.999997)),
        bar(3, None),
        bar(4),
        bar(2, product_id="B"),
    ]
    tables.add(stored_bars=bars)
    result_df = stores.dashboard_candles(
        spark, tables.dir, after=at(0), until=at(10_800), product="HOT-USD"
    )
    assert [
        list(row.values())[2:5] for row in collect_rows(result_df.orderBy("start_time"))
    ] == [
        [at(4500.000499), 1_800_000.999, "inc"],
        [at(7199.999998), -0.003, "dec"],
        [at(11_700.000499), 1_800_000.999, "neither"],
    ]


def test_flush_monitor_reports_loader_writes(spark, tables, tmp_path, workspace):
    messages = bar_messages([bar(0), bar(1), "é", bar(2), bar(3)])
    writes = collect_rows(
        monitoring.store_flush_monitor(
            spark, tables.add(bar_messages=messages).dir, workspace, buffer_size=3
        )
    )
    for store, store_writes in by_hand.group_rows(
        writes, "store", order=["first_seq"]
    ).items():
        assert [
            (row["trigger"], row["n_messages"], row["n_faulty"], row["last_seq"])
            for row in store_writes
        ] == [
            ("full", 3, 1, 20),
            ("idle", 2, 0, 40),
        ]
        assert sum(row["n_bytes"] for row in store_writes) == sum(
            len(row["payload"].encode()) for row in messages
        )
        assert len(
            list((tmp_path / "workspace/store" / store / "bars.v1").glob("batch=*"))
        ) == len(store_writes)
    assert len(writes) == 4
