"""Tests for batch tables, topics, the catalog and the shared checkpoint directory."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import assert_rows_equal, column, make_df, collect_rows
from tickloom.dataframes import broadcast_if_small, salted_left_join, with_group_totals
from tickloom.jobs.views import open_views
from tickloom.operators.stored_bars import filter_recent_bars
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA
from tickloom.session import ensure_checkpoint_dir
from tickloom.sources.batch_tables import AppendTable, KeyedTable
from tickloom.sources.catalog import Catalog, CatalogError, Versioned
from tickloom.sources.daily_tables import DailyTable, Period, TableLayout
from tickloom.sources.files import Folder, Journal
from tickloom.sources.tables import table_path
from tickloom.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tickloom.streaming.consumer import Consumer

COLUMNS = {"name": "string", "amount": "bigint"}


def make_amounts_df(spark, **amounts):
    return make_df(
        spark,
        [{"name": name, "amount": amount} for name, amount in amounts.items()],
        COLUMNS,
    )


def collect_amounts(df) -> dict:
    return {row["name"]: row["amount"] for row in collect_rows(df)}


def messages(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id AS seq",
        "0L AS pos",
        "'hot' AS key",
        "string(id) AS value",
        "map('kind', 'test') AS headers",
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd, but legal"), COLUMNS)
    assert (
        table.read().columns == list(COLUMNS)
        and table.read().isEmpty()
        and table.newest() is None
    )
    for label, amount in [("z", 1), ("a-1", 2), ("z", 3)]:
        table.append(make_amounts_df(spark, x=amount), label)
    assert table.batches() == [(0, "z"), (1, "a-1")]
    assert (column(table.read(), "amount"), collect_amounts(table.newest())) == (
        [1, 2],
        {"x": 2},
    )
    with pytest.raises(ValueError, match="label"):
        table.append(make_amounts_df(spark), "../elsewhere")


def test_uncommitted_batch_is_not_visible_to_readers(spark, workspace, crash_before):
    table = AppendTable(spark, workspace, COLUMNS)
    table.append(make_amounts_df(spark, x=1), "first")
    crash_before("workspace")
    with pytest.raises(OSError, match="made-up crash"):
        table.append(make_amounts_df(spark, y=2), "second")
    assert (
        collect_amounts(table.read())
        == collect_amounts(spark.read.parquet(workspace))
        == {"x": 1}
    )


def test_upsert_replaces_whole_rows_and_compaction_preserves_data(spark, workspace):
    table = KeyedTable(spark, workspace, COLUMNS, ["name"], compact_every=3)
    table.seed(make_amounts_df(spark, kept=1, nulled=1, twice=1))
    table.seed(make_amounts_df(spark, ignored=1))
    table.upsert(make_amounts_df(spark, nulled=None, twice=2), "z")
    table.upsert(make_amounts_df(spark, twice=3, added=3), "a")
    snapshot_df = table.read()
    assert table.superseded() == []
    table.upsert(make_amounts_df(spark, added=4), "m")
    table.upsert(make_amounts_df(spark, twice=2), "z")
    assert collect_amounts(snapshot_df) == {
        "kept": 1,
        "nulled": None,
        "twice": 3,
        "added": 3,
    }
    assert collect_amounts(table.read()) == {
        "kept": 1,
        "nulled": None,
        "twice": 3,
        "added": 4,
    }
    assert table.superseded() and all(
        Path(folder).is_dir() for folder in table.superseded()
    )
    assert not any(
        folder in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_concurrent_upsert_during_compaction_is_not_lost(spark, workspace, monkeypatch):
    table = KeyedTable(spark, workspace, COLUMNS, ["name"])
    original_publish = Folder.publish
    table.upsert(make_amounts_df(spark, x=1, y=1), "before")

    def upsert_then_publish(folder: Folder, staging_path: str, name: str) -> None:
        monkeypatch.undo()
        table.upsert(make_amounts_df(spark, x=2), "during")
        original_publish(folder, staging_path, name)

    monkeypatch.setattr(Folder, "publish", upsert_then_publish)
    table.compact()
    assert collect_amounts(table.read()) == {"x": 2, "y": 1}


def test_folder_topic_is_consumed_in_whole_batches(spark, workspace):
    topic = open_topic(spark, f"{workspace}/topic")
    consumer = Consumer(spark, f"{workspace}/progress")
    received = []
    for batches in ([], [(0, 30), (30, 40)], [(30, 40), (40, 90)]):
        for start, end in batches:
            topic.publish(messages(spark, start, end).repartition(5), f"from{start}")
        consumer.start(
            topic.stream(), lambda batch_df, _: received.append(column(batch_df, "seq"))
        ).awaitTermination()
    # The first micro-batch of a new job only records its starting offset.
    assert received == [[], list(range(40)), list(range(40, 90))]
    with pytest.raises(ValueError, match="folder topic"):
        open_topic(spark, f"{workspace}/topic", messages_per_batch=3)


def test_backlog_is_processed_in_order_and_restart_skips_completed_steps(
    spark, workspace
):
    topic = open_topic(spark, f"{workspace}/topic")
    received = []
    topic.publish(messages(spark, 0, 25).repartition(5), "all")

    def process_batch(batch_df, label: str) -> None:
        received.append(column(batch_df, "seq"))
        if len(received) == 2:
            raise OSError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        Consumer(spark, f"{workspace}/progress", rows_per_step=10).start(
            topic.stream(), process_batch
        ).awaitTermination()
    Consumer(spark, f"{workspace}/progress", rows_per_step=3).start(
        topic.stream(), process_batch
    ).awaitTermination()
    assert received == [
        list(range(start, min(start + 10, 25))) for start in (0, 10, 10, 20)
    ]


def test_journal_length_is_correct_after_each_append(spark, workspace):
    journal = Journal(Folder(spark, workspace))
    for i in range(18):
        assert journal.length() == Journal(Folder(spark, workspace)).length() == i
        journal.append({"number": i})
    assert next(journal.newest_first()) == (17, {"number": 17})


def test_writes_and_state_lookups_do_not_list_directories(
    spark, workspace, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    state_table = AppendTable(spark, f"{workspace}/a", COLUMNS)
    totals_table = KeyedTable(spark, f"{workspace}/b", COLUMNS, ["name"])
    for amount in (1, 2):
        state_table.append(
            make_amounts_df(spark, x=amount),
            label := Consumer(spark, workspace).label(amount),
        )
        totals_table.upsert(make_amounts_df(spark, x=amount), label)
    assert (
        collect_amounts(state_table.newest())
        == collect_amounts(totals_table.read())
        == {"x": 2}
    )


def test_monthly_partition_splits_into_daily_partitions_above_row_limit(
    spark, workspace
):
    layout = TableLayout({"name": "string", "at": "timestamp"}, ("name",), "at")
    table = DailyTable(spark, workspace, layout, month_rows=3)

    def upsert_and_list_partitions(label: str, **days: str | None) -> list[str]:
        df = spark.createDataFrame(list(days.items()), "name string, day string")
        table.upsert(
            df.selectExpr("name", "timestamp('2025-' || day || 'T00:00:00Z') AS at"),
            label,
        )
        return sorted(
            Path(file).parts[-3].removeprefix("event_day=")
            for file in table.read().inputFiles()
        )

    assert upsert_and_list_partitions(
        "first", a="01-01", b="01-02", c="02-01", d=None
    ) == ["2025-01", "2025-02", "unknown"]
    assert upsert_and_list_partitions("grown", e="01-02", f="01-03") == [
        "2025-01-01",
        "2025-01-02",
        "2025-01-03",
        "2025-02",
        "unknown",
    ]
    assert sum("batch=first" in file for file in table.read().inputFiles()) == 2
    assert upsert_and_list_partitions("moved", a="02-07", g="01-09") == [
        "2025-01-02",
        "2025-01-03",
        "2025-01-09",
        "2025-02",
        "unknown",
    ]
    assert column(table.read(), "name") == list("abcdefg")


def test_upsert_rewrites_only_affected_partitions_and_time_filters_are_pushed_down(
    spark, workspace, capsys
):
    table = DailyTable(spark, workspace, month_rows=9)
    bars = [made_up.bar(12 * i) for i in range(10)]
    table.seed(make_df(spark, bars, STORED_BAR_SCHEMA))
    for i in (2, 3, 8):
        bars[i] = made_up.bar(12 * i, close=99)
        table.upsert(make_df(spark, [bars[i]], STORED_BAR_SCHEMA), f"fix{i}")
    assert_rows_equal(table.read(), bars, BAR_KEY)
    assert sum("batch=seed" in file for file in table.read().inputFiles()) == 3
    assert len(table.superseded()) == 3
    assert not any(
        folder in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )

    filter_recent_bars(table.read(), None, 1, made_up.at(0)).explain("formatted")
    plan = capsys.readouterr().out
    assert [
        "GreaterThanOrEqual(end_timestamp_unix" in line
        for line in re.findall("PushedFilters.*", plan)
    ] == [True]
    assert "Exchange" not in plan


def test_custom_primary_key_persists_and_stays_unique_across_partitions(
    spark, workspace
):
    layout = TableLayout({**COLUMNS, "at": "timestamp"}, ("name",), "at")

    def make_dated_df(**days):
        rows = [
            {"name": name, "amount": day, "at": day and made_up.at(86_400 * day)}
            for name, day in days.items()
        ]
        return make_df(spark, rows, layout.columns)

    Catalog(spark, workspace).offline_table(Versioned("own"), layout).upsert(
        make_dated_df(x=1, y=2, z=None), "first"
    )
    reopened = Catalog(spark, workspace).offline_table(Versioned("own"))
    reopened.upsert(make_dated_df(x=5), "second", retired=make_dated_df(y=2))
    assert (
        reopened.layout,
        reopened.read().count(),
        collect_amounts(reopened.read()),
    ) == (layout, 2, {"x": 5, "z": None})
    with pytest.raises(CatalogError, match="another definition"):
        Catalog(spark, workspace).offline_table(
            Versioned("own"), TableLayout(layout.columns, ("amount",), "at")
        )
    with pytest.raises(ValueError, match="event time"):
        TableLayout(COLUMNS, ("name",), "amount")


@pytest.mark.parametrize("broadcast_rows", [0, 10], ids=["shuffled", "broadcast"])
def test_upsert_keeps_latest_record_per_key_with_either_join_strategy(
    spark, workspace, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "tickloom.sources.daily_tables.MAX_BROADCAST_ROWS", broadcast_rows
    )
    table = DailyTable(
        spark,
        workspace,
        TableLayout({**COLUMNS, "at": "timestamp"}, ("name", "at"), "at"),
        month_rows=0,
    )

    def make_updates_df(*rows: tuple[str | None, int]):
        df = make_df(spark, [dict(zip(COLUMNS, row)) for row in rows], COLUMNS)
        return df.selectExpr(
            "*", "timestamp_seconds(0) AS at", "amount AS seq", "0L AS pos"
        )

    table.upsert(
        make_updates_df(("spared", 1), (None, 2), ("ahead", 9), ("renewed", 3)),
        "first",
        source="topic",
    )
    updates_df = make_updates_df(
        (None, 4), ("ahead", 5), ("renewed", 7), ("renewed", 6), ("new", 8)
    )
    assert table.upsert(updates_df, "second", source="topic") == 5
    assert collect_amounts(table.read()) == {
        "spared": 1,
        None: 4,
        "ahead": 9,
        "renewed": 7,
        "new": 8,
    }


def corrupt_files(files) -> None:
    for file in files:
        file.write_text(
            "deliberately corrupted for the test: reading this file is an error"
        )


@pytest.mark.parametrize("month_rows", [0, 1000], ids=["days", "months"])
def test_period_read_returns_all_matching_rows_and_prunes_partitions(
    spark, tmp_path, capsys, month_rows
):
    duration_days = {0: 100, 40: 60, 97: 3, 112: -3, 190: -85}
    bars = [
        made_up.bar(
            24 * day, end_time=made_up.at(86_400 * (day + duration_days.get(day, 0)))
        )
        for day in range(200)
    ]
    table = DailyTable(spark, str(tmp_path), month_rows=month_rows)
    table.seed(
        make_df(
            spark,
            [row for day, row in enumerate(bars) if day % 5 == 0 or 94 < day < 116],
            STORED_BAR_SCHEMA,
        )
    )
    start = made_up.at(86_400 * 100)
    end = made_up.at(86_400 * 109)
    stored_rows = collect_rows(table.read())

    corrupt_files(
        tmp_path.glob("batch=seed/event_day=2025-0[34589]*/reach_days=4/*.parquet")
    )
    for time_col in ("end_time", "start_time"):
        period_df = table.read(Period(time_col, start, end))
        assert_rows_equal(
            period_df,
            [row for row in stored_rows if start <= row[time_col] <= end],
            BAR_KEY,
        )
        period_df.explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(
            rf"PartitionFilters: \[.*event_day.*\nPushedFilters: .*OrEqual\({time_col}",
            plan,
        )
    expected_partitions = {
        str((start + timedelta(days=day)).date())[: 7 if month_rows else 10]
        for day in range(10)
    }
    assert {
        Path(file).parts[-3].removeprefix("event_day=")
        for file in period_df.inputFiles()
    } == expected_partitions


def test_upsert_of_new_and_repeated_keys_does_not_scan_old_partitions(spark, tmp_path):
    layout = TableLayout({**COLUMNS, "at": "timestamp"}, ("name", "amount"), "at")
    table = DailyTable(spark, str(tmp_path), layout, month_rows=0)

    def make_dated_df(*rows: tuple[str, int, int]):
        records = [
            {"name": name, "amount": amount, "at": made_up.at(86_400 * day)}
            for name, amount, day in rows
        ]
        return make_df(spark, records, layout.columns)

    table.seed(
        make_dated_df(("busy", 0, 0), ("busy", 1, 0), ("busy", 2, 0), ("quiet", 0, 0))
    )
    assert table.upsert(make_dated_df(("busy", 2, 1), ("busy", 3, 1)), "moved") == 5
    corrupt_files(tmp_path.glob("batch=*/event_day=2025-03-09/*/*.parquet"))
    assert (
        table.upsert(
            make_dated_df(
                ("busy", 3, 1), ("busy", 4, 2), ("quiet", 1, 2), ("new", 0, 2)
            ),
            "usual",
        )
        == 5
    )


def test_salted_aggregation_and_join_match_unsalted_results(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 'hot' WHEN id < 299 THEN string(id) END AS name"
    )
    totals_df = with_group_totals(
        skewed_df, "name", "id", n=("sum", "1"), last=("max", "id")
    )
    assert sorted(map(tuple, totals_df.select("id", "n", "last").collect())) == [
        (i, 200, 199) if i < 200 else (i, 1, i) for i in range(299)
    ]
    lookup_df = make_df(
        spark, [{"name": "hot", "amount": 1}, {"name": None, "amount": 2}], COLUMNS
    )
    assert column(
        salted_left_join(skewed_df, lookup_df, ["name"], "id"), "amount", "id"
    ) == [1] * 200 + [None] * 99 + [2]


def test_kafka_record_round_trip_preserves_order_and_headers(spark):
    topic = open_topic(
        spark, "kafka://broker.invalid:9092/bars", messages_per_batch=500
    )
    assert isinstance(topic, KafkaTopic)
    assert (
        topic.read_options.items()
        >= {"subscribe": "bars", "maxOffsetsPerTrigger": "500"}.items()
    )
    records_df = to_kafka_records(messages(spark, 0, 20).repartition(4)).selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "headers",
        "monotonically_increasing_id() AS offset",
        "0 AS partition",
    )
    received_df = from_kafka_records(records_df)
    assert column(received_df, "value", "seq") == [str(seq) for seq in range(20)]
    assert received_df.first().headers == {"kind": "test"}


def test_views_persist_and_cannot_change_parent_table(spark, tables, workspace):
    bars_v1 = Versioned("bars", 1)
    bars_v2 = Versioned.parse("bars:2")
    view = Versioned("recent")
    catalog = Catalog(spark, workspace)
    catalog.register(
        bars_v1, table_path(tables.add(stored_bars=made_up.bars(5)).dir, "stored_bars")
    )
    catalog.offline_table(bars_v2).upsert(
        make_df(spark, made_up.bars(3), STORED_BAR_SCHEMA), "first"
    )
    requests = [
        (view, None),
        (view, Versioned("absent")),
        (view, bars_v2),
        (view, bars_v1),
        (Versioned("recent", 2), bars_v1),
    ]
    report = collect_rows(open_views(catalog, requests).orderBy("request_no"))
    assert [
        (row["outcome"], row["parent_version"], row["n_rows"]) for row in report
    ] == [
        ("missing_view", None, None),
        ("missing_table", None, None),
        ("created", 2, 3),
        ("parent_mismatch", None, None),
        ("created", 1, 5),
    ]
    reopened = Catalog(spark, workspace).view(view)
    assert (reopened.parent, reopened.created, set(reopened.rows.columns)) == (
        bars_v2,
        False,
        set(STORED_BAR_SCHEMA),
    )


def test_registered_table_is_read_only(spark, workspace):
    catalog = Catalog(spark, workspace)
    catalog.register(Versioned("bars"), "/somewhere/else")
    with pytest.raises(CatalogError, match="another definition"):
        catalog.offline_table(Versioned("bars"))
    with pytest.raises(ValueError, match="name"):
        Versioned("../bars")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_lookup_is_broadcast_only_within_row_limit(spark, capsys):
    for max_rows, expected in [(10, True), (9, False)]:
        broadcast_if_small(spark.range(10), max_rows).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) is expected
