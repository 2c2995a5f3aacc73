"""Tests that rows grouped by key serialize into a few Arrow payloads and round-trip unchanged."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest

from tickloom.streaming.parcels import (
    PAYLOAD_COLUMN,
    serialize_row_groups,
    rebatch_tables,
    serialize_table,
    iter_records,
    deserialize_table,
)


def test_each_payload_contains_rows_for_exactly_one_key(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "array(NULL, 'null', '')[id % 3] AS label",
        "struct(timestamp_micros(id % 2) AS at) AS row",
    )
    groups = serialize_row_groups(df, ["label", "row"], run_rows=200).collect()
    payloads = [
        deserialize_table(group[PAYLOAD_COLUMN]).to_pydict() for group in groups
    ]
    assert len(groups) == 6 * 2 * 2
    assert sorted(row_id for payload in payloads for row_id in payload["id"]) == list(
        range(600)
    )
    for group, payload in zip(groups, payloads):
        assert set(payload["label"]) == {group.label}
        assert {value["at"].microsecond for value in payload["row"]} == {
            group.row.at.microsecond
        }


@pytest.mark.parametrize("table_rows", [1, 700, 3001])
def test_output_batch_size_is_independent_of_input_batch_size(table_rows):
    table = pa.table({"n": range(3001)})
    batches = list(
        rebatch_tables(
            (table.slice(offset, table_rows) for offset in range(0, 3001, table_rows)),
            1500,
        )
    )
    assert (
        list(map(len, batches)) == [1500, 1500, 1]
        and pa.concat_tables(batches) == table
    )


@pytest.mark.parametrize("n_rows", [2, 3], ids=["filled", "with_nulls"])
def test_iter_records_returns_exact_values_as_native_python_types(n_rows):
    micros = [0, -1, 1_762_057_800_000_001, None]
    zones = (None, "UTC", "+05:30", "America/St_Johns")
    columns = {
        f"time in {zone}": pa.array(micros, pa.timestamp("us", zone)) for zone in zones
    } | {
        "whole": [0, 2**60 + 1, -3, None],
        "real": [0.0, float("nan"), -0.0, None],
        "exact": pa.array(
            [0, Decimal("1e-8"), Decimal("-12345678901234567890.5"), None],
            pa.decimal128(28, 8),
        ),
        "text": ["a", "", "é", None],
        "flag": [True, False, True, None],
        "nested": [[], [{"n": 1}], [None], None],
    }
    table = pa.table(columns).slice(1, n_rows)
    assert (
        repr(list(iter_records(table)))
        == repr(list(iter_records(deserialize_table(serialize_table(table)))))
        == repr(table.to_pylist())
    )
