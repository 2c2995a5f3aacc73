"""Tests that buffered consumers flush on size or timeout and record the flush reason."""

from __future__ import annotations

import time
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.made_up import bar, bar_messages
from tests.support import assert_rows_equal, column, collect_rows
from tickloom.plans.inputs import BARS_TABLE
from tickloom.schemas import BAR_KEY
from tickloom.sources.catalog import Catalog
from tickloom.sources.messages import decode_lists, from_bar_archive
from tickloom.sources.tables import stream_table
from tickloom.streaming.buffers import BufferedConsumer, FlushPolicy
from tickloom.streaming.stores import start_offline_load, start_online_load, write_log

BARS = [bar(number) for number in range(12)]
MESSAGES = bar_messages(BARS)


class BufferedJobHarness:
    """Run a buffered streaming job with test-controlled input and a fake clock."""

    def __init__(self, spark, tables, folder, policy: FlushPolicy) -> None:
        self.now = 0
        self.writes = []
        self._sent = 0
        self._tables = tables.add(bar_messages=[])
        self._folder = folder
        consumer = BufferedConsumer(
            spark, str(folder), policy, every_seconds=0.1, clock=lambda: self.now
        )

        def record_write(batch_df, label: str) -> None:
            self.writes.append(
                (
                    consumer.cause_of(label, 0),
                    [seq // 10 for seq in column(batch_df, "seq")],
                )
            )

        self.query = consumer.start(
            from_bar_archive(stream_table(spark, tables.dir, "bar_messages")),
            record_write,
        )

    def send(self, count: int, at: float) -> None:
        """Set the clock to `at`, send the next `count` messages, and wait for a micro-batch that has seen both."""
        self.now = at
        if count:
            self._tables.add(bar_messages=MESSAGES[self._sent : self._sent + count])
            self._sent += count
        started_batches = len(list(self._folder.glob("checkpoints/0/offsets/[0-9]*")))
        wait_until(
            lambda: (
                self._folder / f"checkpoints/0/commits/{started_batches + 1}"
            ).exists()
            or not self.query.isActive
        )


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


@pytest.fixture
def trickle(spark, tables, tmp_path):
    jobs = []
    yield lambda policy: jobs.append(
        BufferedJobHarness(spark, tables, tmp_path / "job", policy)
    ) or jobs[-1]
    for job in jobs:
        job.query.stop()


def test_flushes_when_buffer_is_full_idle_or_overdue(trickle):
    job = trickle(FlushPolicy(size=4, idle_seconds=10, max_wait_seconds=15))
    job.send(2, at=0)
    job.send(1, at=5)
    assert job.writes == []
    job.send(2, at=9)
    job.send(0, at=18)
    assert job.writes == [("full", [0, 1, 2, 3])]
    job.send(0, at=19)
    job.send(1, at=100)
    job.send(1, at=108)
    job.send(0, at=115)
    assert job.writes[1:] == [("idle", [4]), ("overdue", [5, 6])] and job.query.isActive


def test_exit_when_idle_flushes_and_stops_query(trickle):
    job = trickle(FlushPolicy(size=4, idle_seconds=10, exit_when_idle=True))
    job.send(1, at=9)
    assert job.query.isActive and job.writes == []
    job.send(0, at=19)
    assert job.query.awaitTermination(60) and job.writes == [("idle", [0])]


def test_buffered_rows_survive_restart(spark, tables, tmp_path, trickle):
    job = trickle(FlushPolicy(size=3))
    job.send(2, at=0)
    job.query.stop()
    stream_df = from_bar_archive(
        stream_table(spark, tables.add(bar_messages=MESSAGES[2:4]).dir, "bar_messages")
    )
    offline_table = Catalog(spark, f"{tmp_path}/store").offline_table(BARS_TABLE)
    start_offline_load(
        stream_df,
        offline_table,
        consumer := BufferedConsumer(spark, f"{tmp_path}/job", FlushPolicy(size=3)),
    )
    assert_rows_equal(offline_table.read(), BARS[:4], BAR_KEY)

    writes = collect_rows(write_log(consumer).read().orderBy("first_seq"))
    assert [(write["trigger"], write["n_messages"]) for write in writes] == [
        ("full", 3),
        ("drained", 1),
    ]
    for write in writes:
        written_df = spark.read.parquet(
            f"{tmp_path}/store/offline/bars.v1/batch={write['label']}"
        )
        assert written_df.count() == write["n_written"]


def test_interrupted_flush_is_replayed_with_original_batch_size(
    spark, tables, workspace, crash_before
):
    online_table = Catalog(spark, workspace).online_table(BARS_TABLE)

    def run_load(buffer_size: int, messages: list[dict]) -> BufferedConsumer:
        stream_df = from_bar_archive(
            stream_table(spark, tables.add(bar_messages=messages).dir, "bar_messages")
        )
        start_online_load(
            stream_df,
            online_table,
            consumer := BufferedConsumer(
                spark, f"{workspace}/job", FlushPolicy(buffer_size)
            ),
        )
        return consumer

    crash_before("write_log")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_load(3, MESSAGES[:7])
    log_df = write_log(run_load(5, MESSAGES[7:])).read()
    assert column(log_df, "n_messages", "first_seq") == [3, 3, 5, 1]
    assert column(log_df, "n_written", "first_seq") == [None, 1, 1, 1]
    assert_rows_equal(
        decode_lists(online_table.read()),
        by_hand.compute_online_entries([], BARS),
        ["product_id", "pos"],
    )


@pytest.mark.parametrize(
    "settings",
    [{"size": 0}, {"size": 1, "idle_seconds": 0}, {"size": 1, "max_wait_seconds": -1}],
)
def test_rejects_invalid_flush_policy(settings):
    with pytest.raises(ValueError, match="buffer"):
        FlushPolicy(**settings)
