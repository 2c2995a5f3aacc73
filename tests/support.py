"""Test helpers for building input tables from Python rows and comparing results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import MODEL_VERSION_SCHEMA, Columns
from tickloom.sources.tables import INPUT_TABLE_SCHEMAS

Row = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MODEL_VERSION_SCHEMA["weights"]: pa.list_(
        pa.struct([("feature", pa.string()), ("weight", pa.float64())])
    ),
}


def _to_arrow_table(rows: Iterable[Row], schema: Columns) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(spark: SparkSession, rows: Iterable[Row], schema: Columns) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


class DataDirectory:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.dir = str(folder)

    def add(self, **rows_by_table: Iterable[Row]) -> DataDirectory:
        """Append one Parquet file to each named table. Rows are reversed, since results must not depend on file order."""
        for name, rows in rows_by_table.items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
            # Write to a temporary file and rename it so a running stream never reads a partial file.
            pq.write_table(
                _to_arrow_table(reversed(list(rows)), INPUT_TABLE_SCHEMAS[name]),
                temp_path := self.folder / "draft",
            )
            temp_path.rename(part_path)
        return self

    def sql(self, statement: str) -> pa.Table:
        """Run DuckDB SQL over the tables."""
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
            return connection.sql(statement).to_arrow_table()

    def rows(self, table_name: str) -> list[Row]:
        """Read all rows of a table."""
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame as a list of dicts with timezone-aware UTC timestamps."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, *order: str) -> list[Any]:
    """Collect one column's values, sorted by the ``order`` columns or, if none are given, by the column itself."""
    return [
        row[name]
        for row in sorted(
            collect_rows(df), key=lambda row: [row[key] for key in order or [name]]
        )
    ]


def split_rows(rows: Sequence[Row], *split_points: int) -> list[Sequence[Row]]:
    """Split rows into consecutive batches at the given indexes."""
    return [
        rows[start:end]
        for start, end in zip((0, *split_points), (*split_points, len(rows)))
    ]


def assert_rows_equal(
    result: DataFrame | list[Row], expected: Iterable[Row], key_columns: Sequence[str]
) -> None:
    """Assert that rows match one-to-one by key, comparing all of the result's columns with a float tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    expected = list(expected)
    actual_by_key = {tuple(row[name] for name in key_columns): row for row in actual}
    expected_by_key = {
        tuple(row[name] for name in key_columns): row for row in expected
    }
    assert (len(actual_by_key), len(expected_by_key)) == (
        len(actual),
        len(expected),
    ), "a key occurs twice"
    missing = list(expected_by_key.keys() - actual_by_key.keys())
    extra = list(actual_by_key.keys() - expected_by_key.keys())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, like {missing[:3]}; {len(extra)} extra: {extra[:3]}"
    differences = [
        (row_key, name, value, expected_by_key[row_key][name])
        for row_key, row in actual_by_key.items()
        for name, value in row.items()
        if not _values_match(value, expected_by_key[row_key][name])
    ]
    assert (
        not differences
    ), f"{len(differences)} values differ, like (key, column, actual, expected) {differences[:3]}"


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected
