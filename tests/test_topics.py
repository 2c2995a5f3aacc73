"""Tests for reading folder topics by offset and archiving the trade topic."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import assert_rows_equal, column, make_df, split_rows, collect_rows
from tests.test_storage import messages
from tickloom.sources import topic_source, topics
from tickloom.sources.messages import encode_trades
from tickloom.sources.tables import INPUT_TABLE_SCHEMAS
from tickloom.sources.topics import LATEST, FolderTopic, KafkaTopic, parse_start
from tickloom.streaming.archive import (
    open_archive_run_log,
    archive_trades,
    open_trade_archive,
)
from tickloom.streaming.consumer import Consumer


def drain_stream(spark, stream_df, checkpoint_dir: str) -> list[int]:
    received = []
    Consumer(spark, checkpoint_dir).start(
        stream_df, lambda batch_df, _: received.extend(column(batch_df, "seq"))
    ).awaitTermination()
    return received


def test_trigger_lists_only_batches_after_its_offset(tmp_path, monkeypatch):
    for offset in range(100):
        (batch_dir := tmp_path / f"offset={offset}/batch=b{offset}").mkdir(parents=True)
        (batch_dir / "part.parquet").write_text("made up, and never opened")
    fs_calls, local_fs = [], fs.LocalFileSystem()
    spy_fs = SimpleNamespace(
        get_file_info=lambda target: fs_calls.append(target)
        or local_fs.get_file_info(target)
    )
    monkeypatch.setattr(topic_source, "open_folder", lambda path: (spy_fs, path))
    reader = topic_source.TopicReader({"folder": str(tmp_path), "tasks": "2"}, None)

    assert reader.latestOffset() == {"offset": 100} and len(fs_calls) < 16
    fs_calls.clear()
    partitions = reader.partitions({"offset": 97}, reader.latestOffset())
    assert [len(partition.value) for partition in partitions] == [2, 1]
    assert [
        getattr(target, "base_dir", target).rpartition("=")[2] for target in fs_calls
    ] == ["100", "97", "98", "99"]


def test_new_job_starts_at_latest_offset_then_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "odd, but legal%20"))
    topic.publish(messages(spark, 0, 3), "old")
    assert drain_stream(spark, topic.stream(LATEST), f"{tmp_path}/job") == []
    topic.publish(messages(spark, 3, 3), "empty")
    topic.publish(messages(spark, 3, 5), "new")
    assert drain_stream(spark, topic.stream(LATEST), f"{tmp_path}/job") == [3, 4]


def test_new_job_can_replay_from_timestamp(spark, tmp_path):
    # Simulate retention cleanup, which leaves the first offset as an empty directory.
    (tmp_path / "topic/offset=0").mkdir(parents=True)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    timestamps = []
    for i in range(3):
        timestamps.append(datetime.now(UTC))
        topic.publish(messages(spark, 2 * i, 2 * i + 2), str(i))
    start_positions = [
        "earliest",
        "2001-01-01",
        *(ts.isoformat() for ts in timestamps),
        "2999-01-01T00:00Z",
        "latest",
    ]
    assert [topic.offset_of(parse_start(start)) for start in start_positions] == [
        0,
        1,
        1,
        2,
        3,
        4,
        4,
    ]
    assert drain_stream(spark, topic.stream(timestamps[1]), f"{tmp_path}/job") == [
        2,
        3,
        4,
        5,
    ]
    assert column(topic.read(), "seq") == list(range(6))
    options = KafkaTopic(spark, "broker.invalid:9092", "bars").options_from(
        parse_start("1970-01-01T01:00:02+01:00")
    )
    assert options["startingTimestamp"] == "2000"


def test_failed_batch_retried_after_later_batch_is_delivered_exactly_once(
    spark, workspace, crash_before
):
    topic = FolderTopic(spark, f"{workspace}/topic")
    crash_before("topic")
    with pytest.raises(OSError, match="made-up crash"):
        topic.publish(messages(spark, 0, 1), "a")
    assert topic.read().isEmpty() and not topic.has("a")
    for start, label in [(1, "b"), (0, "a"), (0, "a"), (1, "b")]:
        topic.publish(messages(spark, start, start + 1), label)
    assert (topic.end_offset(), column(topic.read(), "seq")) == (2, [0, 1])


def test_falls_back_to_file_listing_when_arrow_cannot_open_file_system(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(
        topics,
        "open_folder",
        lambda _: topic_source.open_folder("unheard-of://host/topic"),
    )
    topic = FolderTopic(spark, f"{workspace}/topic")
    topic.publish(messages(spark, 0, 3), "first")
    assert drain_stream(spark, topic.stream(), f"{workspace}/job") == [0, 1, 2]


def test_archive_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, crash_before, capsys
):
    trades = made_up.trades(300) + [
        made_up.make_trade(10**6 + day, ts=made_up.at(86_400 * day)) for day in (1, 2)
    ]
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    archive = open_trade_archive(spark, f"{tmp_path}/archive")
    consumer = Consumer(spark, f"{tmp_path}/group")
    batches = split_rows(trades, 100, 200)

    def publish_batch(index: int) -> None:
        batch_df = make_df(spark, batches[index], INPUT_TABLE_SCHEMAS["trades"])
        topic.publish(encode_trades(batch_df, ("trade_seq", "0")), str(index))

    publish_batch(0)
    archive_trades(topic, consumer, archive)
    for file in tmp_path.glob("topic/offset=0/*/*.parquet"):
        file.write_text(
            "deliberately corrupted for the test: a later run must not read it"
        )
    publish_batch(1)
    crash_before("archive")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        archive_trades(topic, consumer, archive)
    publish_batch(2)
    archive_trades(topic, consumer, archive)
    archive_trades(topic, consumer, archive)

    def count_distinct_days(rows: list[dict]) -> int:
        return len({row["ts"].date() for row in rows if row["ts"]})

    assert [
        list(row.values())[:7]
        for row in collect_rows(open_archive_run_log(consumer).read().orderBy("run_no"))
    ] == [
        [
            1,
            0,
            100,
            trades[0]["trade_seq"],
            trades[99]["trade_seq"],
            count_distinct_days(trades[:100]),
            100,
        ],
        [
            2,
            100,
            302,
            trades[100]["trade_seq"],
            trades[-1]["trade_seq"],
            count_distinct_days(trades[100:]),
            302,
        ],
        [3, 302, 302, None, None, 0, 302],
    ]
    expected = [
        row | {"pos": 0, "trade_day": row["ts"] and row["ts"].date()} for row in trades
    ]
    assert_rows_equal(archive.read(), expected, ["trade_seq"])
    archive.read().filter("trade_day = DATE '2025-03-10'").explain()
    assert re.search(r"PartitionFilters: \[[^\]]*trade_day", capsys.readouterr().out)
