"""Batch jobs that generate and persist forecasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.models.registry import ServedModel
from tickloom.models.serving import ANSWER, FORECAST, answer_requests, forecast_products
from tickloom.schemas import Columns
from tickloom.sources.batch_tables import AppendTable


def write_forecasts(
    online_lists: DataFrame, symbol_map: DataFrame, model: ServedModel | None, path: str
) -> DataFrame:
    """Append a forecast for every supported product to the table at ``path``, and return the new rows."""
    return _append_with_timestamp(
        forecast_products(online_lists, symbol_map, model), FORECAST, path
    )


def write_answers(
    requests: DataFrame,
    online_lists: DataFrame,
    symbol_map: DataFrame,
    model: ServedModel | None,
    path: str,
) -> DataFrame:
    """Append a response for every request to the table at ``path``, and return the new rows."""
    return _append_with_timestamp(
        answer_requests(requests, online_lists, symbol_map, model), ANSWER, path
    )


def _append_with_timestamp(df: DataFrame, schema: Columns, path: str) -> DataFrame:
    table = AppendTable(df.sparkSession, path, {**schema, "processed_at": "timestamp"})
    table.append(with_columns(df, processed_at="current_timestamp()"), uuid.uuid4().hex)
    return table.newest()
