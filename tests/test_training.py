"""Tests for fitting, comparing, saving and registering models."""

from __future__ import annotations

import json
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import by_hand, made_up
from tests.support import assert_rows_equal, column, make_df, collect_rows
from tickloom.dataframes import with_columns, materialize
from tickloom.jobs.training import Experiments, TrainingSettings
from tickloom.models.challengers import (
    BoostedTrees,
    FittedModel,
    LeastSquares,
    fit_model,
)
from tickloom.models.evaluation import RegistrationRule, choose_models
from tickloom.models.registry import Registry
from tickloom.operators.feature_config import CALENDAR_PERIODS, STANDARD_FEATURES
from tickloom.operators.features import model_inputs
from tickloom.operators.labels import training_rows
from tickloom.plans import features, training
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA
from tickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark, sample):
    return materialize(training_rows(read_table(spark, sample.dir, "stored_bars")))


def least_squares_mse(train_pdf: pd.DataFrame) -> float:
    numeric_pdf = train_pdf[
        [name for name in model_inputs() if name not in CALENDAR_PERIODS.values()]
    ].astype(float)
    design_matrix = np.hstack(
        [
            (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(),
            pd.get_dummies(train_pdf.product_id, dtype=float),
        ]
    )
    return np.mean(
        (
            design_matrix @ np.linalg.lstsq(design_matrix, train_pdf.target)[0]
            - train_pdf.target
        )
        ** 2
    )


def test_linear_model_minimizes_squared_error(spark, sample, rows):
    scored_pdf = training.linear_model(spark, sample.dir).toArrow().to_pandas()
    residuals = (scored_pdf.target - scored_pdf.forecast)[scored_pdf.split == "train"]
    optimal_mse = least_squares_mse(rows.where("split = 'train'").toArrow().to_pandas())
    assert len(scored_pdf) == rows.count() and np.isfinite(scored_pdf.forecast).all()
    assert optimal_mse <= np.mean(residuals**2) <= 1.01 * optimal_mse
    assert abs(residuals.mean()) < 1e-6


def test_linear_model_recovers_fixed_effects_for_ten_thousand_products(spark):
    df = spark.range(40_000).selectExpr(
        "id % 10000 AS n", "sin(id) + n / 100 AS x", "cos(id * id) AS y"
    )
    df = with_columns(
        df,
        product_id="string(n)",
        fixed="sqrt(n)",
        flat="0.1D",
        twin="2 * x",
        target="3 * x - y + n % 7",
    )
    model = LeastSquares().fit(df, ["x", "y", "twin", "fixed", "flat"], 40_000)
    assert model.effects.count() == 10_000
    assert model.predict(df).selectExpr("max(abs(target - forecast))").first()[0] < 1e-4
    unseen_product_bias = (
        model.predict(with_columns(df, product_id="'new'"))
        .selectExpr("avg(target - forecast)")
        .first()[0]
    )
    assert abs(unseen_product_bias) < 1e-9


@pytest.mark.parametrize(
    "challenger", [LeastSquares(), BoostedTrees(n_trees=4)], ids=["linear", "trees"]
)
def test_fit_does_not_leak_test_split(rows, challenger):
    corrupted_df = with_columns(
        rows,
        target="IF(split = 'test', 1000, target)",
        close="IF(split = 'test', 1e9, close)",
    )
    unseen_product_df = with_columns(
        rows, product_id="IF(product_id = 'ETH-USD', 'NEW-USD', product_id)"
    )
    clean_forecasts, corrupted_forecasts = (
        collect_rows(
            fit_model(challenger, df, STANDARD_FEATURES)
            .predict(unseen_product_df)
            .select(*BAR_KEY, "forecast")
        )
        for df in (rows, corrupted_df)
    )
    assert all(abs(row["forecast"]) < 100 for row in clean_forecasts)
    assert_rows_equal(clean_forecasts, corrupted_forecasts, BAR_KEY)


def test_boosted_trees_beat_median_baseline_on_train_and_test_splits(
    spark, sample_root, workspace
):
    scored_pdf = (
        training.boosted_tree_model(spark, str(sample_root / "sf0.1"), workspace)
        .toArrow()
        .to_pandas()
    )
    train_median = scored_pdf.target[scored_pdf.split == "train"].median()
    for _, split_pdf in scored_pdf.groupby("split"):
        assert (split_pdf.target - split_pdf.forecast).abs().mean() < (
            split_pdf.target - train_median
        ).abs().mean()
    assert FittedModel.load(spark, f"{workspace}/model").features == STANDARD_FEATURES


def test_boosted_trees_are_robust_to_price_outlier(spark, sample, tables):
    bars = sample.rows("stored_bars")
    complete_bars = [
        bar
        for bar in by_hand.group_priced_bars(bars)["BTC-USD"]
        if None not in bar.values()
    ]
    complete_bars[len(complete_bars) // 2]["close"] *= 10
    # Use a small ensemble, which is least able to compensate for a tree distorted by the outlier.
    result_df = training.boosted_tree_model(
        spark, tables.add(stored_bars=bars).dir, trees=BoostedTrees(n_trees=10)
    )
    train_pdf = result_df.where("split = 'train'").toArrow().to_pandas()
    assert train_pdf.target.max() > 800 and train_pdf.forecast.abs().max() < 5
    assert (train_pdf.target - train_pdf.forecast).abs().mean() < (
        train_pdf.target - train_pdf.target.median()
    ).abs().mean()


def test_boosted_trees_use_product_feature_with_one_row_per_product(rows):
    train_df = (
        rows.where("split = 'train'")
        .limit(1)
        .selectExpr("*", "explode(sequence(0, 3)) AS n")
    )
    train_df = materialize(
        with_columns(train_df, product_id="string(n)", target="double(n = 2)")
    )
    exact_fit_params = {
        "loss": "squared",
        "learning_rate": 1.0,
        "l2": 0.0,
        "row_share": 1.0,
        "input_share": 1.0,
    }
    estimator = BoostedTrees(
        n_trees=1, min_leaf_rows=1, min_product_rows=1, **exact_fit_params
    )
    assert column(
        fit_model(estimator, train_df, STANDARD_FEATURES).predict(train_df),
        "forecast",
        "n",
    ) == [0, 0, 1, 0]


def test_save_load_round_trip_preserves_forecasts(spark, sample):
    scored_rows = collect_rows(training.train_save_load_score(spark, sample.dir))
    assert len(scored_rows) == features.serving_features(spark, sample.dir).count()
    assert all(
        np.isfinite(row["forecast"]) and row["forecast"] == row["forecast_before_save"]
        for row in scored_rows
    )


def test_model_forecasts_zero_without_training_rows(spark, tables):
    tables.add(stored_bars=[made_up.bar(i, 10 + i) for i in range(4)])
    assert column(training.linear_model(spark, tables.dir), "forecast") == [0, 0, 0]


@pytest.mark.parametrize(
    "challenger", [LeastSquares(), BoostedTrees(n_trees=1)], ids=["linear", "trees"]
)
def test_fits_on_single_training_row(rows, challenger):
    single_row_df = materialize(rows.where("split = 'train'").limit(1))
    assert np.isfinite(
        column(
            fit_model(challenger, single_row_df, STANDARD_FEATURES).predict(rows),
            "forecast",
        )
    ).all()


def test_walk_forward_folds_have_no_lookahead(spark, sample):
    folds = collect_rows(
        training.walk_forward_validation(spark, sample.dir).orderBy("fold")
    )
    assert [fold["fold"] for fold in folds] == [0, 1, 2] and len(
        {fold["n_train"] for fold in folds}
    ) == 3
    bars = [bar for bar in sample.rows("stored_bars") if (bar["close"] or 0) > 0]
    max_end_time = max(bar["end_time"] for bar in bars)
    for fold in folds:
        fold_bars = [
            bar
            for bar in bars
            if bar["end_time"] <= max_end_time - timedelta(days=10 * fold["fold"])
        ]
        fold_df = materialize(
            training_rows(make_df(spark, fold_bars, STORED_BAR_SCHEMA))
        )
        scored_pdf = (
            fit_model(LeastSquares(), fold_df, STANDARD_FEATURES)
            .predict(fold_df)
            .toArrow()
            .to_pandas()
        )
        train_pdf, test_pdf = (
            scored_pdf[scored_pdf.split == split] for split in ("train", "test")
        )
        assert (fold["n_train"], fold["n_test"]) == (len(train_pdf), len(test_pdf))
        assert fold["baseline_mae"] == pytest.approx(
            (test_pdf.target - train_pdf["pct_change"].mean()).abs().mean()
        )
        assert fold["linear_train_mse"] == pytest.approx(
            least_squares_mse(train_pdf), rel=0.01
        )
        assert fold["linear_test_mae"] == pytest.approx(
            (test_pdf.target - test_pdf.forecast).abs().mean(), rel=0.001
        )


def test_model_selection_breaks_ties_by_listed_order_and_ignores_missing_models(spark):
    mape_by_run = {
        1: {
            "moving_average": 90.0,
            "train_mean": 90.0,
            "linear": 80.00000000000001,
            "boosted_trees": 80.0,
        },
        2: {
            "moving_average": None,
            "train_mean": 70.0,
            "boosted_trees": 80.0,
            "guess": 1.0,
        },
        3: {"train_mean": 70.0, "linear": 70.0},
        4: {"linear": 70.0},
    }
    metrics = [
        {"run_id": run_id, "model": model, "split": "test", "mape": mape}
        for run_id, mape_by_model in mape_by_run.items()
        for model, mape in mape_by_model.items()
    ]
    metrics.append({"run_id": 5, "model": "linear", "split": "train", "mape": 1.0})
    metrics_df = make_df(
        spark,
        metrics,
        {"run_id": "bigint", "model": "string", "split": "string", "mape": "double"},
    )
    assert sorted(
        map(
            list,
            choose_models(
                metrics_df, "run_id", RegistrationRule.BASELINE_BETTER
            ).collect(),
        )
    ) == [
        [1, "moving_average", "linear", 90, 80.00000000000001, True, False],
        [2, "train_mean", "boosted_trees", 70, 80, False, True],
        [3, "train_mean", "linear", 70, 70, False, False],
        [4, None, "linear", None, 70, False, False],
        [5, None, None, None, None, False, False],
    ]
    for rule, expected_run_ids in [
        (RegistrationRule.CHALLENGER_BETTER, [1]),
        (RegistrationRule.ALWAYS, [1, 2, 3, 4]),
    ]:
        assert (
            column(
                choose_models(metrics_df, "run_id", rule).where("registered"), "run_id"
            )
            == expected_run_ids
        )


def test_rejects_unknown_challenger_name():
    with pytest.raises(ValueError, match="ridge"):
        TrainingSettings(challengers={"ridge": LeastSquares(jitter=1.0)})


def test_registry_increments_versions_per_model_and_rejects_invalid_promotions(
    spark, workspace
):
    registry = Registry(spark, workspace)
    versions = [
        registry.register(name, "run", STANDARD_FEATURES, "/models/run")
        for name in ("a", "b", "a")
    ]
    assert versions == ["1.0.0", "1.0.0", "2.0.0"]
    with pytest.raises(LookupError, match="2.0.0"):
        registry.set_status("b", "2.0.0", "production")
    with pytest.raises(ValueError, match="status"):
        registry.set_status("a", "2.0.0", "live")


def test_compatible_rule_registers_challenger_worse_than_baseline(
    spark, tables, workspace
):
    # Prices oscillate in the training period and then stay flat, which favors only the moving average.
    closes = [10 + day % 2 for day in range(30)] + [10] * 10 + [10.01]
    tables.add(
        stored_bars=[made_up.bar(24 * day, close) for day, close in enumerate(closes)]
    )
    settings = TrainingSettings(
        challengers={"linear": LeastSquares()},
        registration_rule=training.COMPATIBLE_RULE,
    )
    result_df = training.train_and_register(spark, tables.dir, workspace, settings)
    assert {(row.challenger_better, row.registered) for row in result_df.collect()} == {
        (False, True)
    }
    model_version = (
        Experiments(spark, f"{workspace}/experiments").registry.versions().first()
    )
    assert (
        model_version.version == "1.0.0"
        and FittedModel.load(spark, model_version.model_path).horizon == 1
    )


def test_experiments_use_settings_file(spark, sample, workspace):
    results = by_hand.group_rows(
        collect_rows(training.configured_experiments(spark, sample.dir, workspace)),
        "experiment",
    )
    for experiment_id, models, metric in [
        (1, {"train_mean", "linear"}, "mape"),
        (2, {"moving_average", "train_mean", "linear"}, "mae"),
    ]:
        errors = {
            row["model"]: row[metric]
            for row in results[experiment_id]
            if row["split"] == "test"
        }
        assert errors.keys() == models and {
            row["metric"] for row in results[experiment_id]
        } == {metric}
        assert [row["model"] for row in results[experiment_id] if row["is_best"]] == [
            min(errors, key=errors.get)
        ] * 2

    bars = [bar for bar in sample.rows("stored_bars") if (bar["close"] or 0) > 0]
    max_end_time = max(bar["end_time"] for bar in bars)
    train_bars = [
        bar
        for bar in bars
        if timedelta(days=10) < max_end_time - bar["end_time"] <= timedelta(days=90)
    ]
    close_series = (
        [bar["close"] for bar in product_bars]
        for product_bars in by_hand.group_priced_bars(train_bars).values()
    )
    pct_changes = [
        [100 * (after / before - 1) for before, after in zip(closes, closes[5:])]
        for closes in close_series
    ]
    targets = [target for product_changes in pct_changes for target in product_changes]
    train_mean = sum(
        change for product_changes in pct_changes for change in product_changes[:-5]
    ) / len(targets)
    actual = by_hand.group_rows(results[2], "model", "split")["train_mean", "train"][0]
    assert (actual["horizon"], actual["n_rows"]) == (5, len(targets))
    assert actual["mae"] == pytest.approx(
        statistics.fmean(abs(target - train_mean) for target in targets)
    )

    experiment_store = Experiments(spark, f"{workspace}/experiments")
    saved_models = (
        FittedModel.load(spark, experiment_store.model_path(key))
        for key in column(experiment_store.runs.read(), "experiment_key")
    )
    assert (
        sorted(model.horizon for model in saved_models) == [1, 5]
        and experiment_store.registry.versions().isEmpty()
    )


def test_without_training_rows_evaluates_only_baselines_and_breaks_ties_by_listed_order(
    spark, tables, tmp_path
):
    experiments = [
        {
            "metric": "mae",
            "models": {
                "linear": None,
                "train_mean": None,
                "moving_average": {"window": 1},
            },
        }
    ]
    (tmp_path / "tie.json").write_text(json.dumps({"experiments": experiments}))
    tables.add(stored_bars=[made_up.bar(0, 10), made_up.bar(1, 15)])
    result_df = training.configured_experiments(
        spark, tables.dir, settings_file=tmp_path / "tie.json"
    )
    assert sorted((row.model, row.mae, row.is_best) for row in result_df.collect()) == [
        ("moving_average", 50, False),
        ("train_mean", 50, True),
    ]


def test_rejects_unknown_models_and_metrics():
    with pytest.raises(ValueError, match="forest"):
        TrainingSettings.for_models({"linear": {}, "forest": {}})
    with pytest.raises(ValueError, match="rmse"):
        TrainingSettings(metric="rmse")
