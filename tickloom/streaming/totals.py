"""Maintain per-window totals in a table that also serves as the stream's only state.

Spark's built-in streaming aggregation must either drop rows behind a watermark or keep every window in
its state store indefinitely. Merging into the table instead supports arbitrarily late data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.dataframes import materialize
from tickloom.functions.times import timestamp_literal
from tickloom.sources.batch_tables import KeyedTable


def merge_totals(
    totals: KeyedTable,
    batch_totals: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    window_start_col: str,
    label: str,
) -> None:
    """Merge a micro-batch's totals into the stored totals by key. Windows older than the batch's are not read."""
    if totals.has(label):
        return
    batch_totals = materialize(batch_totals)
    min_start_micros = batch_totals.selectExpr(
        f"unix_micros(min({window_start_col}))"
    ).first()[0]
    if min_start_micros is not None:
        existing_totals = (
            totals.read()
            .filter(f"{window_start_col} >= {timestamp_literal(min_start_micros)}")
            .join(batch_totals, totals.keys, "left_semi")
        )
        totals.upsert(merge(batch_totals.unionByName(existing_totals)), label)
