"""Live trade producer that publishes trades for the configured symbols and records per-exchange metrics."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import (
    cached,
    from_records,
    observe_write,
    sql_literal,
    repartition_for_parsing,
)
from tickloom.schemas import Columns
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.live_frames import parse_frame_contents, select_frame_errors
from tickloom.sources.messages import encode_trades
from tickloom.sources.topics import Topic
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import skipped_frames_table

# SQL expressions for the amount that each parsed frame row adds to each counter.
_COUNTER_EXPRESSIONS = {
    "request_count": "int(opens_frame)",
    "heartbeat_count": "int(heartbeat)",
    "wait_sum": "IF(opens_frame, wait_seconds, 0D)",
    "published_count": "int(is_trade AND is_listed)",
    "unlisted_count": "int(is_trade AND NOT is_listed)",
    "fault_count": "int(reason IS NOT NULL)",
}
COUNTERS: Columns = {
    "exchange": "string",
    **dict.fromkeys(_COUNTER_EXPRESSIONS, "bigint"),
    "wait_sum": "double",
}
#: Cumulative counters since the job first started, per batch. ``write_seconds`` is null if a restart lost the timing.
PRODUCER_METRICS: Columns = {
    "batch_no": "bigint",
    **COUNTERS,
    "write_seconds": "double",
    "written_at": "timestamp",
}


def producer_metrics_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the metrics table that :func:`start_producer` appends to. Its latest batch holds the current counters."""
    return AppendTable(spark, path, PRODUCER_METRICS)


def start_producer(
    frames: DataFrame,
    symbols: Mapping[str, Sequence[str]],
    trades: Topic,
    metrics: AppendTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Publish valid trades for each exchange's ``symbols``, and append the counters to ``metrics`` after every batch.

    The counters are observed in the same pass that writes the messages, so they need no extra Spark job and
    ``published_count`` matches what was written to the topic. Frames from other exchanges are ignored, and invalid
    frames are quarantined.
    """
    if not symbols:
        raise ValueError("The producer needs at least one exchange.")
    quarantine = skipped_frames_table(consumer)
    symbol_filters = (
        F.when(F.col("exchange") == name, F.col("symbol").isin(*exchange_symbols))
        for name, exchange_symbols in symbols.items()
    )
    is_listed = F.coalesce(*symbol_filters)
    aggregates = {
        f"{exchange} {counter}": f"coalesce(sum(IF(exchange = {sql_literal(exchange)}, {increment}, NULL)), 0)"
        for exchange in symbols
        for counter, increment in _COUNTER_EXPRESSIONS.items()
    }

    def record_metrics(
        label: str, batch_counts: Mapping[str, float], write_seconds: float | None
    ) -> None:
        previous = (
            {row.exchange: row.asDict() for row in metrics.newest().collect()}
            if metrics.last_batch()
            else {}
        )
        batch_metadata = {
            "batch_no": max(
                (row["batch_no"] + 1 for row in previous.values()), default=0
            ),
            "write_seconds": write_seconds,
        }
        rows = [
            {
                name: previous.get(exchange, {}).get(name, 0)
                + batch_counts.get(f"{exchange} {name}", 0)
                for name in _COUNTER_EXPRESSIONS
            }
            | {"exchange": exchange, **batch_metadata}
            for exchange in {*previous, *symbols}
        ]
        metrics.append(
            from_records(consumer.spark, rows, PRODUCER_METRICS).withColumn(
                "written_at", F.now()
            ),
            label,
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        if metrics.has(label):
            return
        already_published = trades.has(label)
        start_time = time.monotonic()

        def publish(parsed_df: DataFrame) -> None:
            messages = encode_trades(
                parsed_df.filter("is_trade AND is_listed"), ("frame_id", "pos")
            )
            if already_published:
                messages.write.format("noop").mode("append").save()
            else:
                trades.publish(messages, label)

        with cached(
            parse_frame_contents(repartition_for_parsing(batch, "frame_id"))
        ) as parsed_df:
            batch_counts = observe_write(
                parsed_df.withColumn("is_listed", is_listed), publish, **aggregates
            )
            write_seconds = None if already_published else time.monotonic() - start_time
            if any(batch_counts[f"{exchange} fault_count"] for exchange in symbols):
                quarantine.append(select_frame_errors(parsed_df), label)
        record_metrics(label, batch_counts, write_seconds)

    if not metrics.last_batch():
        record_metrics("start", {}, None)
    return consumer.start(
        frames.filter(F.col("exchange").isin(*symbols)), process_batch
    )
