"""Tests for history API responses, the page cache and backfills."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from tests.made_up import RULES, at, bar, element, make_history_fetch
from tests.support import assert_rows_equal, column, make_df, collect_rows
from tests.test_storage import corrupt_files
from tickloom.jobs.history import PageCache, repair_backfill
from tickloom.plans import ingest, stores
from tickloom.plans.inputs import BARS_TABLE, read_bar_rules
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA
from tickloom.sources.catalog import Catalog
from tickloom.sources.tables import INPUT_TABLE_SCHEMAS, read_table

CURSOR_NS = 1_741_478_400_000_000_001
DAY = 86_400


def values(df, *order: str) -> list[list]:
    return [list(row.values()) for row in collect_rows(df.orderBy(*order))]


def test_page_stats_classify_responses_and_exclude_malformed_trades(spark, tables):
    # All responses are synthetic, including the deliberately corrupted bodies.
    mixed_trades = [
        ["1", "2"],
        element(7.0019),
        element(8, price="n/a"),
        None,
        element(5.999999),
        ["1", "2", "x", "b"],
    ]
    fetches = [
        make_history_fetch(0, 0, mixed_trades, str(CURSOR_NS)),
        make_history_fetch(1, 0, [], CURSOR_NS),
        make_history_fetch(2, 0, [element(1)], "12.5"),
        make_history_fetch(3, 0, "none", "12"),
        make_history_fetch(
            4, 0, [], 0, body='{"error":["EGeneral:Too many requests"]}'
        ),
        make_history_fetch(
            5,
            0,
            [],
            0,
            body='{"error":[],"result":{"LOW/USD":[["1","2",3,"b"]],"last":"4"',
        ),
        make_history_fetch(6, 0, [], 0, body=None),
        make_history_fetch(7, 0, [["1", "2"]], "9"),
    ]
    result = ingest.history_page_stats(spark, tables.add(history_pages=fetches).dir)
    assert [row[2:] for row in values(result, "fetch_id")] == [
        ["ok", CURSOR_NS, 2, at(7.001), at(5.999)],
        ["empty", CURSOR_NS, 0, None, None],
        ["failed", None, 0, None, None],
        ["failed", None, 0, None, None],
        ["throttled", None, 0, None, None],
        ["unreadable", None, 0, None, None],
        ["unreadable", None, 0, None, None],
        ["ok", 9, 0, None, None],
    ]


def test_drops_only_first_duplicate_of_previous_page_last_trade(
    spark, tables, either_layout
):
    fetches = [
        make_history_fetch(5, 10, [element(1), element(2, "s")], 20),
        make_history_fetch(6, 10, [element(99)], 20),
        make_history_fetch(
            1, 20, [["bad"], element(2.0004, "x"), element(2, "s"), element(3)], 30
        ),
        make_history_fetch(2, 30, [["bad"]], 40),
        make_history_fetch(3, 40, [element(3)], 50),
        make_history_fetch(4, 50, [element(3), element(4)], 60),
        make_history_fetch(7, 60, [element(4, price="11")], 70),
        make_history_fetch(8, 65, [element(4, price="11")], 70, pair="MID/USD"),
    ]
    result = ingest.history_trade_ingest(spark, tables.add(history_pages=fetches).dir)
    expected = [[10, 0], [10, 1], [20, 2], [20, 3], [50, 1], [60, 0], [65, 0]]
    assert values(result.select("since_ns", "pos"), "since_ns", "pos") == expected


def test_reruns_publish_only_new_pages_after_crash(
    spark, tables, workspace, crash_before
):
    tables.add(history_pages=[make_history_fetch(5, 10, [element(1), element(2)], 20)])
    crash_before("published")
    with pytest.raises(OSError, match="made-up crash"):
        ingest.history_trade_ingest(spark, tables.dir, workspace)
    tables.add(
        history_pages=[
            make_history_fetch(1, 10, [element(99)], 20),
            make_history_fetch(6, 20, [element(2), element(3)], 30),
        ]
    )
    for _ in range(2):
        assert column(
            ingest.history_trade_ingest(spark, tables.dir, workspace), "ts"
        ) == [at(1), at(2), at(3)]


def test_cached_pages_are_immutable(spark, tables, workspace):
    early_fetch = {"fetched_at": at(0)}
    late_fetch = {"fetched_at": at(10)}
    fetches = [
        make_history_fetch(5, 10, [element(1)], 20, **early_fetch),
        make_history_fetch(1, 10, [element(1), element(2)], 21, **late_fetch),
        make_history_fetch(2, 20, [], 20, **early_fetch),
        make_history_fetch(6, 20, [["bad"], element(3)], 30, **late_fetch),
    ]
    result = ingest.page_cache_merge(
        spark, tables.add(history_pages=fetches).dir, workspace, first_run_at=at(10)
    )
    assert [row[2:] for row in values(result, "since_ns")] == [
        [10, 5, 20, 1, 1],
        [20, 6, 30, 2, 2],
    ]
    cache = PageCache(spark, f"{workspace}/page_cache")
    cache.add(read_table(spark, tables.dir, "history_pages"))
    assert values(cache.pages().drop("trades"), "since_ns") == values(
        result, "since_ns"
    )


def test_rerun_prunes_other_pairs_and_avoids_cache_shuffle(spark, tmp_path, capsys):
    cache = PageCache(spark, str(tmp_path))
    schema = INPUT_TABLE_SCHEMAS["history_pages"]
    cache.add(
        make_df(
            spark, [make_history_fetch(1, 10, [element(1)], 20, pair="MID/USD")], schema
        )
    )
    corrupt_files(tmp_path.glob("pages/batch=1/*/*.parquet"))
    fetches_df = make_df(
        spark,
        [
            make_history_fetch(2, 10, [element(1)], 20),
            make_history_fetch(3, 20, [element(2)], 30),
        ],
        schema,
    )
    cache.add(fetches_df.filter("fetch_id = 2"))
    cache.add(fetches_df)
    assert column(cache.edges_around(3), "is_new", "since_ns") == [False, True]
    cache.hits(fetches_df).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<pair:string,since_ns:bigint>" in plan and not re.search(
        r"\bExchange", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(since_ns,10\), LessThanOrEqual\(since_ns,20\)",
        plan,
    )


def test_history_range_ends_at_first_page_reaching_run_day(spark, tables):
    fetches = [
        make_history_fetch(
            1, 10, [element(-0.001), element(0), element(2 * DAY), element(DAY)], 20
        ),
        make_history_fetch(2, 20, [element(2 * DAY - 1), element(2 * DAY)], 30),
        make_history_fetch(3, 30, [element(DAY)], 40),
        make_history_fetch(4, 30, [element(5)], 40, pair="MID/USD"),
    ]
    result = ingest.history_range(
        spark, tables.add(history_pages=fetches).dir, run_day=date(2025, 3, 11), days=2
    )
    assert values(result.select("since_ns", "pos", "overshoot"), "since_ns", "pos") == [
        [10, 1, False],
        [10, 2, True],
        [10, 3, False],
        [20, 0, False],
        [20, 1, True],
        [30, 0, False],
    ]


def test_resume_cursors_mark_gaps_and_end_of_each_page_chain(
    spark, tables, either_layout
):
    cursor_offsets = [(0, 1), (1, 2), (5, 6), (6, 3), (7, 7), (8, 9)]
    fetches = [
        make_history_fetch(i, CURSOR_NS + since, [element(1)], str(CURSOR_NS + last))
        for i, (since, last) in enumerate(cursor_offsets)
    ]
    fetches += [
        make_history_fetch(10, CURSOR_NS + 2, [], 0),
        make_history_fetch(11, CURSOR_NS + 2, [], 0, body=None),
        make_history_fetch(12, CURSOR_NS + 4, [], 0),
    ]
    fetches += [
        make_history_fetch(
            13, CURSOR_NS + 2, [element(1)], CURSOR_NS + 5, pair="low/usd"
        )
    ]
    assert values(
        ingest.history_resume_cursors(spark, tables.add(history_pages=fetches).dir),
        "pair",
        "since_ns",
    ) == [
        ["LOW/USD", CURSOR_NS + 1, CURSOR_NS + 2, CURSOR_NS + 5, 2],
        ["LOW/USD", CURSOR_NS + 6, CURSOR_NS + 3, CURSOR_NS + 5, 0],
        ["LOW/USD", CURSOR_NS + 8, CURSOR_NS + 9, None, 0],
        ["low/usd", CURSOR_NS + 2, CURSOR_NS + 5, None, 0],
    ]


def test_backfill_recovers_from_crash_and_deduplicates_by_start_time(
    spark, tables, workspace, crash_before
):
    fetches = [
        make_history_fetch(
            1, 10, [element(1), element(1, price="11"), element(1, price="12")], 20
        ),
        make_history_fetch(
            2,
            90,
            [element(2, price="13"), element(3), element(4, price="14"), element(5)],
            99,
        ),
    ]
    tables.add(history_pages=fetches, **RULES)
    crash_before("offline/bars.v1")
    with pytest.raises(OSError, match="made-up crash"):
        stores.backfill_job(spark, tables.dir, workspace)
    for _ in range(2):
        result = stores.backfill_job(spark, tables.dir, workspace)
        assert values(result.select("start_time", "open", "close"), "start_time") == [
            [at(1), 12, 13],
            [at(3), 10, 14],
        ]


def test_incremental_ingest_of_out_of_order_pages_matches_full_run(
    spark, tables, workspace
):
    rng = random.Random(0)
    fetches_by_run = [[], [], []]
    for i in range(600):
        trades = [element(rng.randrange(2)) for _ in range(rng.choice([1, 1, 2, 3]))]
        rng.choice(fetches_by_run).append(
            make_history_fetch(i, i % 10, trades, 0, pair=f"P{i // 10}")
        )
    for fetches in fetches_by_run:
        result = ingest.history_trade_ingest(
            spark, tables.add(history_pages=fetches).dir, workspace
        )
    full_run_df = ingest.union_trade_sources(
        spark, tables.add(feed_frames=[], **RULES).dir
    )
    assert values(result.select("symbol", "ts"), "symbol", "ts") == values(
        full_run_df.select("symbol", "ts"), "symbol", "ts"
    )


def test_repair_removes_stale_bars_without_affecting_other_products_or_writers(
    spark, tables, workspace, monkeypatch
):
    # Force one file per day, as in a high-volume table, to show which days the repair rewrites.
    monkeypatch.setattr(
        "tickloom.sources.daily_tables.DailyTable._small_months", lambda *_: []
    )

    def make_page(fetch_id: int, first: int, last: int, pair: str = "LOW/USD") -> dict:
        return make_history_fetch(
            fetch_id,
            first,
            [element(second) for second in range(first, last + 1)],
            last,
            pair,
        )

    tables.add(
        history_pages=[
            make_page(1, 1, 2),
            make_page(2, 4, 8),
            make_page(3, DAY, DAY + 3, "MID/USD"),
        ],
        **RULES,
    )
    stores.backfill_job(spark, tables.dir, workspace)
    offline_table = Catalog(spark, f"{workspace}/store").offline_table(BARS_TABLE)
    other_writer_bar = bar(3, product_id="LOW-USD")
    offline_table.upsert(
        make_df(spark, [other_writer_bar], STORED_BAR_SCHEMA), "foreign"
    )
    unaffected_files = {
        file for file in offline_table.read().inputFiles() if "2025-03-10" in file
    }

    fetches_df = read_table(
        spark, tables.add(history_pages=[make_page(4, 2, 4)]).dir, "history_pages"
    )
    report_df = repair_backfill(
        fetches_df, read_bar_rules(spark, tables.dir), offline_table, workspace
    )
    assert (
        column(report_df, "action", "start_time")
        == "kept added retired added retired added kept kept".split()
    )
    assert_rows_equal(
        offline_table.read(),
        [*collect_rows(stores.backfill_job(spark, tables.dir)), other_writer_bar],
        BAR_KEY,
    )
    files_after_repair = set(offline_table.read().inputFiles())
    assert unaffected_files and unaffected_files < files_after_repair
    assert (
        set(stores.backfill_job(spark, tables.dir, workspace).inputFiles())
        == files_after_repair
    )


def test_backfill_resumes_from_last_bar_before_new_page(spark, tables, workspace):
    rng = random.Random(2)
    fetches_by_run = [[], [], []]
    for i in range(60):
        trades = [
            element(i // 2 + rng.randrange(2), rng.choice("bbs"), str(10 + i))
            for _ in range(5)
        ]
        run_index = 2 if i == 57 else i % 7 == 3
        fetches_by_run[run_index].append(
            make_history_fetch(i, i, trades, 0, pair=("LOW/USD", "LOW-USD")[i % 2])
        )
    tables.add(**RULES)
    for fetches in fetches_by_run:
        result = stores.backfill_job(
            spark, tables.add(history_pages=fetches).dir, workspace
        )
    assert_rows_equal(
        result, collect_rows(stores.backfill_job(spark, tables.dir)), BAR_KEY
    )
    recomputed_df = spark.read.parquet(f"{workspace}/bars").filter(
        "revision LIKE '%.3'"
    )
    assert set(column(recomputed_df, "last_trade_seq")) == {57, 59}
