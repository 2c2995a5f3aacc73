"""Tests for train/test splits, labels, fingerprints, target profiles and baselines."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from tests import by_hand, made_up
from tests.made_up import at, bar
from tests.support import assert_rows_equal, make_df, collect_rows
from tickloom.models.baselines import BASELINES, multistep_forecasts
from tickloom.operators import target_profile
from tickloom.operators.feature_config import STANDARD_FEATURES
from tickloom.operators.labels import Periods
from tickloom.operators.stored_bars import fingerprint
from tickloom.plans import datasets, training
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA

DAY = 86_400
BARS = made_up.bars(400, seed=4)
SHORT_PERIODS = Periods(days=15, test_days=4, horizon=3)


def reference_labelled_rows(config_json: str) -> list[dict]:
    priced_bars = [
        row for series in by_hand.group_priced_bars(BARS).values() for row in series
    ]
    max_end_time = max(row["end_time"] for row in priced_bars)
    bars_with_age = [
        (row, (max_end_time - row["end_time"]).total_seconds() / DAY)
        for row in priced_bars
    ]
    recent_bars = [
        row | {"split": "test" if age <= SHORT_PERIODS.test_days else "train"}
        for row, age in bars_with_age
        if age <= SHORT_PERIODS.days
    ]
    return [
        row | feature_row | {"target": 100 * (future_row["close"] / row["close"] - 1)}
        for series in by_hand.group_rows(recent_bars, "product_id", "split").values()
        for row, feature_row, future_row in zip(
            series,
            by_hand.features(series, config_json),
            series[SHORT_PERIODS.horizon :],
        )
    ]


def test_labels_look_ahead_by_horizon_within_each_split(spark, tables, either_layout):
    result = datasets.labelled_bars(
        spark, tables.add(stored_bars=BARS).dir, SHORT_PERIODS
    )
    assert_rows_equal(
        result, reference_labelled_rows('{"00_pct_change": {"n_bars": 3}}'), BAR_KEY
    )


def test_features_are_computed_separately_per_split(spark, tables, workspace):
    expected = [
        row
        for row in reference_labelled_rows(STANDARD_FEATURES.to_json())
        if None not in row.values()
    ]
    assert_rows_equal(
        datasets.training_set(
            spark, tables.add(stored_bars=BARS).dir, workspace, SHORT_PERIODS
        ),
        expected,
        BAR_KEY,
    )


def test_period_bounds_are_inclusive_and_ignore_unpriced_bars(spark, tables):
    end_offsets = [-0.000001, 0, 80 * DAY - 0.000001, 80 * DAY, 90 * DAY]
    unpriced_bar = bar(9, 0, end_time=at(99 * DAY))
    tables.add(
        stored_bars=[
            *(bar(i, end_time=at(offset)) for i, offset in enumerate(end_offsets)),
            unpriced_bar,
        ]
    )
    counts = collect_rows(
        datasets.temporal_split_counts(spark, tables.dir).orderBy("split")
    )
    assert [list(row.values())[2:] for row in counts] == [
        [at(80 * DAY), at(end_offsets[3]), at(end_offsets[4]), 2, 1, 1],
        [at(80 * DAY), at(end_offsets[1]), at(end_offsets[2]), 2, 1, 1],
    ]


def test_fingerprint_ignores_row_order_and_detects_changes(spark):
    def compute_fingerprint(rows: list[dict]) -> str:
        return fingerprint(make_df(spark, rows, STORED_BAR_SCHEMA)).first().fingerprint

    original = [bar(1), bar(2, open=None, high=3.0)]
    variants = [
        [bar(1)],
        [bar(1), bar(2, open=0.0, high=3.0)],
        [bar(1), bar(2, open=3.0, high=None)],
        [],
    ]
    assert compute_fingerprint(original) == compute_fingerprint(original[::-1])
    assert (
        len({compute_fingerprint(rows) for rows in [original, *variants]} - {None}) == 5
    )


def test_target_thresholds_are_exclusive_and_bins_are_left_closed(spark):
    targets = [
        100 * (100.1 / 100 - 1),
        100 * (99.9 / 100 - 1),
        1e-12,
        -0.05,
        0.10000001,
        250.0,
    ]
    schema = {"split": "string", "product_id": "string", "target": "double"}
    labelled_df = make_df(
        spark,
        [{"split": "train", "product_id": "A", "target": target} for target in targets],
        schema,
    )
    summary = target_profile.summarize_target(labelled_df).first()
    assert (summary.n_positive, summary.n_above, summary.n_below) == (3, 2, 0)
    assert {
        row.bin: row.n_rows
        for row in target_profile.compute_histogram(labelled_df).collect()
    } == {-1: 2, 0: 1, 1: 2, 2500: 1}


def test_target_quantiles_are_within_rank_tolerance(spark, sample):
    labelled_rows = collect_rows(datasets.labelled_bars(spark, sample.dir))
    groups = by_hand.group_rows(labelled_rows, "split", "product_id", order=["target"])
    result = collect_rows(datasets.target_quantiles(spark, sample.dir))
    assert len(result) == len(groups)
    for row in result:
        targets = [
            labelled_row["target"]
            for labelled_row in groups[row["split"], row["product_id"]]
        ]
        assert row["n_rows"] == len(targets)
        assert all(
            by_hand.is_near_quantile(row[f"p{q:02d}"], targets, q / 100)
            for q in (5, 25, 50, 75, 95)
        )


def test_density_matches_exact_kde_within_one_percent_of_peak(spark, sample):
    edge_cases_df = spark.range(60_000).selectExpr(
        "'train' AS split",
        "IF(id < 9, 'FLAT', 'OUTLIER') AS product_id",
        "CASE WHEN id < 9 THEN 0 WHEN id = 9 THEN -4000 WHEN id = 10 THEN 9000 ELSE sin(id) END AS target",
    )
    labelled_df = (
        datasets.labelled_bars(spark, sample.dir)
        .select(edge_cases_df.columns)
        .union(edge_cases_df)
    )
    curves = by_hand.group_rows(
        collect_rows(target_profile.estimate_density(labelled_df)),
        "split",
        "product_id",
        order=["grid_no"],
    )
    for key, rows in by_hand.group_rows(
        collect_rows(labelled_df), "split", "product_id"
    ).items():
        targets = np.array([row["target"] for row in rows])
        assert (key in curves) == (np.ptp(targets) > 1e-6)
        if key in curves:
            grid = np.linspace(targets.min(), targets.max(), 200)
            bandwidth = targets.std(ddof=1) * len(targets) ** -0.2
            exact_kde = np.exp(
                -(((grid[:, None] - targets) / bandwidth) ** 2) / 2
            ).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
            assert [point["x"] for point in curves[key]] == pytest.approx(
                grid, abs=1e-9
            )
            assert [point["density"] for point in curves[key]] == pytest.approx(
                exact_kde, abs=exact_kde.max() / 100
            )


def test_multistep_forecasts_are_recursive(spark, either_layout):
    expected = []
    for series in by_hand.group_priced_bars(BARS, order=["start_time"]).values():
        closes = [row["close"] for row in series]
        for i, row in enumerate(series):
            window = closes[: i + 1]
            for horizon in range(1, 6):
                window.append(statistics.fmean(window[-3:]))
                target = (
                    100 * (closes[i + horizon] / closes[i] - 1)
                    if i + horizon < len(closes)
                    else None
                )
                forecasts = {
                    "close_forecast": window[-1],
                    "forecast": 100 * (window[-1] / closes[i] - 1),
                }
                expected.append(
                    row | forecasts | {"horizon": horizon, "target": target}
                )
    assert_rows_equal(
        multistep_forecasts(make_df(spark, BARS, STORED_BAR_SCHEMA), window=3),
        expected,
        [*BAR_KEY, "horizon"],
    )


def test_relative_error_is_null_for_flat_prices_without_train_rows(spark, tables):
    metrics_df = training.baseline_metrics(
        spark, tables.add(stored_bars=[bar(i) for i in range(5)]).dir
    )
    assert sorted(map(list, metrics_df.collect())) == [
        [model, "test", 4, 0, None] for model in BASELINES
    ]
