"""Incremental archiving of the trade topic in scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.functions.times import utc_date
from tickloom.schemas import TRADE_SCHEMA, Columns
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.messages import decode_trades
from tickloom.sources.topics import Topic
from tickloom.streaming.consumer import Consumer

#: ``trade_day`` is the UTC date of ``ts``, or null if the trade has no timestamp.
ARCHIVED_TRADE_SCHEMA: Columns = {
    "trade_seq": "bigint",
    "pos": "bigint",
    **TRADE_SCHEMA,
    "trade_day": "date",
}
#: The offsets are the number of messages the consumer group had consumed at the start and end of the run.
ARCHIVE_RUN_SCHEMA: Columns = {
    "run_no": "int",
    "start_offset": "bigint",
    "end_offset": "bigint",
    "first_seq": "bigint",
    "last_seq": "bigint",
    "n_days": "bigint",
    "archive_rows": "bigint",
    "n_batches": "int",
    "ended_at": "timestamp",
}


def open_trade_archive(spark: SparkSession, path: str) -> AppendTable:
    """Open the table that :func:`archive_trades` appends to. Filters on ``trade_day`` use partition pruning."""
    return AppendTable(spark, path, ARCHIVED_TRADE_SCHEMA, partition_by=["trade_day"])


def open_archive_run_log(consumer: Consumer) -> AppendTable:
    """Open the log of a consumer group's archive runs."""
    return consumer.table("runs", ARCHIVE_RUN_SCHEMA)


def archive_trades(topic: Topic, consumer: Consumer, archive: AppendTable) -> DataFrame:
    """Archive all trades after the ``consumer``'s checkpoint, valid or not, and return the run's log entry.

    The checkpoint advances only after the trades are written, and batch writes are idempotent. Trades archived by an
    interrupted run are reported by the next run. Earlier batches of the topic and the archive are not read.
    """
    if consumer.every_seconds is not None:
        raise ValueError(
            "An archive run ends when the topic is drained, so its consumer must not keep running."
        )

    def append_batch(messages: DataFrame, label: str) -> None:
        trades = with_columns(decode_trades(messages), trade_day=utc_date("ts")).select(
            *ARCHIVED_TRADE_SCHEMA
        )
        partitioned_df = trades.hint("rebalance", "trade_day").sortWithinPartitions(
            "trade_day", "symbol", "trade_seq", "pos"
        )
        archive.append(partitioned_df, label)

    consumer.start(topic.stream(), append_batch).awaitTermination()

    run_log = open_archive_run_log(consumer)
    previous_run = (
        run_log.newest().first()
        if run_log.last_batch()
        else dict.fromkeys(ARCHIVE_RUN_SCHEMA, 0)
    )
    new_batches = archive.batches(first=previous_run["n_batches"])
    run_stats_df = aggregate_by(
        archive.read_batches([batch.label for batch in new_batches]),
        [],
        end_offset=f"{previous_run['end_offset']} + count(*)",
        first_seq="min(trade_seq)",
        last_seq="max(trade_seq)",
        n_days="count(DISTINCT trade_day)",
        archive_rows=f"{previous_run['archive_rows']} + count(*)",
    )
    run_no = previous_run["run_no"] + 1
    n_batches = new_batches[-1].number + 1 if new_batches else previous_run["n_batches"]
    run_metadata = {
        "run_no": run_no,
        "start_offset": previous_run["end_offset"],
        "n_batches": n_batches,
        "ended_at": F.now(),
    }
    run_log.append(
        run_stats_df.withColumns(
            {name: F.lit(value) for name, value in run_metadata.items()}
        ),
        str(run_no),
    )
    return run_log.newest()
