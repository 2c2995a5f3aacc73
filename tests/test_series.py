"""Tests that splitting long series into spans preserves results and removes partition skew."""

from __future__ import annotations

from itertools import accumulate

import pytest

from tests.by_hand import group_rows
from tests.support import assert_rows_equal, column, make_df, collect_rows
from tickloom.dataframes import with_columns
from tickloom.operators import series as series_module
from tickloom.operators.series import Series, interleave_events, add_row_number


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where half the rows share a hot key and most of those tie on the first sort column."""
    return spark.range(num_rows).selectExpr(
        "id",
        r"IF(id % 2 = 0, 'hot \\ é\" \' ${x}', concat('cold', id % 41)) AS name",
        "timestamp_micros(IF(id % 10 = 0, id * id - 50000, 7)) AS moment",
        "IF(id % 13 = 0, NULL, id % 17 - 8) AS amount",
    )


def test_balanced_series_are_not_split(spark, cut_series):
    assert not Series.measure(
        spark.range(5000).selectExpr("id", "id % 100 AS name"), ["name"], ["id"]
    ).is_cut


def test_hot_key_is_balanced_across_partitions_despite_sort_ties(spark):
    series = Series.measure(make_skewed_df(spark, 400_000), ["name"], ["moment", "id"])
    windowed_df = with_columns(
        series.spans(look_back=5), before=f"lag(id, 5) {series.in_order}"
    )
    partition_counts_df = (
        with_columns(windowed_df, task="spark_partition_id()")
        .groupBy("task")
        .agg({"before": "count"})
    )
    partition_sizes = column(partition_counts_df, "count(before)")
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.3 * 400_000 / 8
    assert sum(partition_sizes) < 1.1 * 400_000


@pytest.mark.parametrize(
    ("look_back", "look_ahead"), [(0, 0), (1, 1), (9, 0), (0, 7), (70, 30)]
)
def test_window_functions_are_correct_across_span_boundaries(
    spark, cut_series, look_back, look_ahead
):
    df = make_skewed_df(spark, 400)
    series = Series.measure(df, ["name"], ["moment", "id"])
    result = with_columns(
        series.spans(look_back, look_ahead, sums=["amount"], maxima=["id"]),
        position=series.position,
        total=series.running_sum("amount"),
        highest=series.running_max("id"),
        before=f"lag(id, {look_back}) {series.in_order}",
        after=f"lead(id, {look_ahead}) {series.in_order}",
    )
    expected = []
    for group in group_rows(collect_rows(df), "name", order=["moment", "id"]).values():
        ids = dict(enumerate(row["id"] for row in group))
        running_sums = accumulate(row["amount"] or 0 for row in group)
        running_maxima = accumulate(ids.values(), max)
        for i, row in enumerate(group):
            lag_lead = {
                "before": ids.get(i - look_back),
                "after": ids.get(i + look_ahead),
            }
            expected.append(
                row
                | lag_lead
                | {
                    "position": i,
                    "total": next(running_sums),
                    "highest": next(running_maxima),
                }
            )
    assert_rows_equal(series.own_rows(result), expected, ["id"])


def test_row_number_is_global_without_partition_keys(spark, cut_series):
    numbered_df = add_row_number(
        spark.range(0, 3000, 3).repartition(4), [], ["id"], "row_id"
    )
    assert column(numbered_df, "row_id", "id") == list(range(1000))


def test_row_number_handles_empty_input(spark, cut_series):
    assert add_row_number(spark.range(0), [], ["id"], "row_id").count() == 0


def test_probe_rows_count_events_at_or_before_their_timestamp(spark, either_layout):
    schema = {"name": "string", "moment": "bigint"}
    events_df = make_df(
        spark, [{"name": "a", "moment": ts} for ts in range(10, 200, 10)], schema
    )
    probes = [{"name": "a", "moment": ts} for ts in (9, 10, 11, 100, 999)] + [
        {"name": "b", "moment": 50}
    ]
    interleaved_df = interleave_events(
        events_df, make_df(spark, probes, schema), ["name"], "moment"
    )
    assert column(
        interleaved_df.filter("NOT is_event"), "n_events", "name", "moment"
    ) == [0, 1, 1, 10, 19, 0]


def test_block_assignment_does_not_inline_many_split_points_in_plan(spark, capsys):
    plan_sizes = []
    for n_splits in (4100, 40_000):
        assigned_df = series_module._assign_blocks(
            spark.range(130_000),
            ["id"],
            [{"id": 3 * n} for n in range(1, n_splits + 1)],
        )
        assert assigned_df.filter(f"_block != least(id div 3, {n_splits})").count() == 0
        assigned_df.explain(extended=True)
        plan_sizes.append(len(capsys.readouterr().out))
    assert plan_sizes[1] < 1.5 * plan_sizes[0]
