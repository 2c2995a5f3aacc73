"""Batch job that processes view requests and reports the outcome of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import empty_df, single_row_df, aggregate_by, union_all
from tickloom.schemas import Columns
from tickloom.sources.catalog import Catalog, CatalogError, Versioned

VIEW_REPORT: Columns = {
    "request_no": "int",
    "outcome": "string",
    "parent_version": "int",
    "n_rows": "bigint",
    "n_products": "bigint",
}


def open_views(
    catalog: Catalog, requests: Sequence[tuple[Versioned, Versioned | None]]
) -> DataFrame:
    """Get or create the view for each (view, table) request in order, and report its row and product counts.

    A rejected request is reported with the reason and does not abort the remaining requests.
    """
    reports = [empty_df(catalog.spark, VIEW_REPORT)]
    for request_no, (view_name, table_name) in enumerate(requests, 1):
        try:
            view = catalog.view(view_name, table_name)
        except CatalogError as error:
            reports.append(
                single_row_df(
                    catalog.spark, request_no=request_no, outcome=error.outcome
                )
            )
            continue
        counts = aggregate_by(
            view.rows, [], n_rows="count(*)", n_products="count(DISTINCT product_id)"
        )
        metadata_columns = {
            "request_no": F.lit(request_no),
            "outcome": F.lit("created" if view.created else "reused"),
            "parent_version": F.lit(view.parent.version),
        }
        reports.append(counts.withColumns(metadata_columns))
    return union_all(reports)
