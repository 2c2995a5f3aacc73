"""Alerts for live feeds that have stopped delivering trades."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import cached, single_row_df, union_all
from tickloom.functions.times import timestamp_literal
from tickloom.operators.silences import (
    SILENCE_SCHEMA,
    SILENCE_KEY,
    DEFAULT_SILENCE_THRESHOLD,
    detect_silences,
    compute_frame_clocks,
    silence_exceeds_sql,
)
from tickloom.sources.batch_tables import LONG_COMPACTION_INTERVAL, KeyedTable
from tickloom.streaming.consumer import Consumer


def open_silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that :func:`start_silence_alerts` maintains."""
    return KeyedTable(
        spark, path, SILENCE_SCHEMA, SILENCE_KEY, LONG_COMPACTION_INTERVAL
    )


def start_silence_alerts(
    frames: DataFrame,
    symbol_map: DataFrame,
    alerts_table: KeyedTable,
    consumer: Consumer,
    threshold: timedelta = DEFAULT_SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Upsert an alert as soon as an exchange has sent no trades for a product for longer than ``threshold``.

    Each alert is written once, then updated with ``resumed_at`` when trades resume. Products that have never been
    seen raise no alerts.
    """
    # The state holds each feed's ongoing silence, plus one extra row for the stream clock.
    state_table = consumer.table(
        "last_heard", {**SILENCE_SCHEMA, "clock_micros": "bigint"}
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_table.has(label):
            return
        with cached(batch_df):
            bounds_exprs = (
                "min(frame_id)",
                "max(frame_id)",
                "unix_micros(max(received_at))",
            )
            min_frame_id, max_frame_id, max_received_micros = batch_df.selectExpr(
                *bounds_exprs
            ).first()
            if min_frame_id is None:
                return
            consumer.check_order(label, [min_frame_id], [max_frame_id])
            state_df = state_table.newest()
            previous_clock = (
                state_df and state_df.selectExpr("max(clock_micros)").first()[0]
            )
            last_seen_df = state_df and state_df.filter("clock_micros IS NULL")
            silences_df = detect_silences(
                batch_df,
                compute_frame_clocks(batch_df, previous_clock),
                symbol_map,
                threshold,
                last_seen_df,
            )
        current_clock = (
            max_received_micros
            if previous_clock is None
            else max(previous_clock, max_received_micros)
        )
        already_alerted_sql = (
            "false"
            if previous_clock is None
            else silence_exceeds_sql(threshold, timestamp_literal(previous_clock))
        )
        updates_df = silences_df.filter(
            f"resumed_at IS NOT NULL OR {silence_exceeds_sql(threshold, timestamp_literal(current_clock))} AND NOT {already_alerted_sql}"
        )
        if not updates_df.isEmpty():
            alerts_table.upsert(updates_df, label)
        clock_df = single_row_df(batch_df.sparkSession, clock_micros=current_clock)
        state_table.append(
            union_all([silences_df.filter("resumed_at IS NULL"), clock_df]), label
        )

    return consumer.start(frames, process_batch)
