"""Streaming jobs that derive indicators and forecasts from the bar topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import with_columns, first_per_key, materialize
from tickloom.functions.times import timestamp_literal
from tickloom.models.registry import ServedModel
from tickloom.models.serving import (
    FORECAST,
    TRACKED_FORECAST,
    forecast_appends,
    track_forecasts,
)
from tickloom.operators.features import filter_priced_bars
from tickloom.operators.running_indicators import INDICATOR_STATE, RunningIndicators
from tickloom.schemas import BAR_KEY, MESSAGE_ORDER, Columns
from tickloom.sources.batch_tables import (
    LONG_COMPACTION_INTERVAL,
    AppendTable,
    KeyedTable,
)
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.stores import start_bar_consumer, start_online_load

BAR_FORECAST: Columns = {"message_seq": "bigint", **FORECAST}


def indicator_table(
    spark: SparkSession, path: str, indicators: RunningIndicators
) -> KeyedTable:
    """Return the table that :func:`start_indicators` writes to."""
    id_columns = {
        "message_seq": "bigint",
        "product_id": "string",
        "start_time": "timestamp",
    }
    return KeyedTable(
        spark,
        path,
        id_columns | dict.fromkeys(indicators.columns, "double"),
        BAR_KEY,
        LONG_COMPACTION_INTERVAL,
    )


def start_indicators(
    messages: DataFrame,
    indicators: RunningIndicators,
    output_table: KeyedTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Append indicators for each new bar. Duplicates and revisions of bars already in the table are ignored."""
    state = consumer.table("running_values", INDICATOR_STATE)

    def process_batch(bars: DataFrame, label: str) -> None:
        incoming_bars = filter_priced_bars(bars).selectExpr(
            *MESSAGE_ORDER, *BAR_KEY, "close", "volume"
        )
        min_start_micros = incoming_bars.selectExpr(
            "unix_micros(min(start_time))"
        ).first()[0]
        if min_start_micros is None or state.has(label):
            return
        existing_keys = (
            output_table.read()
            .filter(f"start_time >= {timestamp_literal(min_start_micros)}")
            .select(*BAR_KEY, "message_seq")
        )
        candidates = first_per_key(incoming_bars, BAR_KEY, MESSAGE_ORDER).join(
            existing_keys, list(BAR_KEY), "left"
        )
        # An existing row from the same message was written by an incomplete attempt at this batch, so reprocess it.
        new_bars = materialize(
            candidates.filter("message_seq IS NULL OR message_seq = seq")
        )
        indicators_df = materialize(indicators.extend(new_bars, state.newest()))
        output_table.upsert(
            with_columns(indicators_df.filter("is_new"), message_seq="seq"), label
        )
        state.append(indicators.carried_state(indicators_df), label)

    return start_bar_consumer(messages, process_batch, consumer)


def start_scoring(
    messages: DataFrame,
    online: KeyedTable,
    model: ServedModel | None,
    forecasts: AppendTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Load bars into the online store and append a forecast for each bar added."""

    def score_batch(appended: DataFrame, label: str) -> None:
        forecasts.append(forecast_appends(appended, model), label)

    return start_online_load(messages, online, consumer, on_append=score_batch)


def tracked_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that :func:`start_scoring_with_outcomes` maintains."""
    return KeyedTable(
        spark, path, TRACKED_FORECAST, MESSAGE_ORDER, LONG_COMPACTION_INTERVAL
    )


def start_scoring_with_outcomes(
    messages: DataFrame,
    online: KeyedTable,
    model: ServedModel | None,
    forecasts: KeyedTable,
    consumer: Consumer,
) -> StreamingQuery:
    """Load bars into the online store, write a forecast for each, and record its outcome when the next bar arrives."""
    pending_forecasts = consumer.table("unsettled_forecasts", TRACKED_FORECAST)

    def score_batch(appended: DataFrame, label: str) -> None:
        if not pending_forecasts.has(label):
            tracked = materialize(
                track_forecasts(appended, model, pending_forecasts.newest())
            )
            forecasts.upsert(tracked.filter("is_new OR settled"), label)
            pending_forecasts.append(tracked.filter("NOT settled"), label)

    return start_online_load(messages, online, consumer, on_append=score_batch)
