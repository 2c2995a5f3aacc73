"""Queries for model training, evaluation and selection."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import materialize
from tickloom.jobs.training import Experiments, TrainingSettings, run_experiments, train
from tickloom.models.backtests import walk_forward
from tickloom.models.baselines import (
    unpivot_forecasts,
    multistep_forecasts,
    with_baselines,
)
from tickloom.models.challengers import (
    BoostedTrees,
    Challenger,
    FittedModel,
    LeastSquares,
    fit_model,
    parse_model_settings,
)
from tickloom.models.diagnostics import input_importance, learning_curve
from tickloom.models.evaluation import (
    RegistrationRule,
    choose_models,
    logged_forecast_errors,
    evaluate_forecasts,
)
from tickloom.models.trees import read_nodes
from tickloom.operators.feature_config import STANDARD_FEATURES
from tickloom.operators.features import serving_rows
from tickloom.operators.labels import label_bars, training_rows
from tickloom.plans.inputs import read_bars_view
from tickloom.schemas import BAR_KEY
from tickloom.session import new_workspace_path
from tickloom.sources.messages import decode_lists
from tickloom.sources.settings import read_settings
from tickloom.sources.tables import read_table, write_table

# Existing deployments register a challenger when the baseline outperforms it. These queries use the same
# rule to keep results comparable, and also report whether the challenger was actually better.
COMPATIBLE_RULE = RegistrationRule.BASELINE_BETTER
STANDARD_EXPERIMENTS = Path(__file__).with_name("experiments.json")
STANDARD_TREES = Path(__file__).with_name("boosted_trees.json")


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train-mean and moving-average forecasts for every labelled bar."""
    forecasts = with_baselines(label_bars(read_table(spark, data_dir, "stored_bars")))
    return forecasts.selectExpr(
        *BAR_KEY,
        "split",
        "target",
        "train_mean_forecast",
        "close_forecast",
        "moving_average_forecast",
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for both baselines on the train and test splits."""
    return evaluate_forecasts(
        unpivot_forecasts(baseline_forecasts(spark, data_dir)), ["model", "split"]
    )


def moving_average_multistep(
    spark: SparkSession, data_dir: str, horizons: int = 5
) -> DataFrame:
    """Return each bar's moving-average forecasts for 1 to ``horizons`` bars ahead."""
    return multistep_forecasts(
        read_table(spark, data_dir, "stored_bars"), horizons=horizons
    ).drop("target")


def horizon_backtest(
    spark: SparkSession, data_dir: str, horizons: int = 5
) -> DataFrame:
    """Compute error metrics for the moving-average baseline per product and horizon."""
    forecasts = multistep_forecasts(
        read_table(spark, data_dir, "stored_bars"), horizons=horizons
    )
    return evaluate_forecasts(forecasts, ["product_id", "horizon"])


def linear_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit and save the least-squares model and return its forecasts for the train and test splits."""
    dataset, model, _ = _fit_and_save(spark, data_dir, workspace, LeastSquares())
    return model.predict(dataset).selectExpr(*BAR_KEY, "split", "target", "forecast")


def boosted_tree_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    trees: BoostedTrees | None = None,
) -> DataFrame:
    """Fit and save the boosted-tree model and return its forecasts for the train and test splits."""
    dataset, model, _ = _fit_and_save(
        spark, data_dir, workspace, trees or BoostedTrees()
    )
    return model.predict(dataset).selectExpr(*BAR_KEY, "split", "target", "forecast")


def huber_model_export(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings_file: Path = STANDARD_TREES,
) -> DataFrame:
    """Fit the boosted-tree model configured in ``settings_file`` and return its exported node table."""
    *_, model_path = _fit_and_save(
        spark,
        data_dir,
        workspace,
        parse_model_settings(BoostedTrees, read_settings(settings_file)),
    )
    return read_nodes(spark, model_path)


def boosted_tree_learning_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    trees: BoostedTrees | None = None,
) -> DataFrame:
    """Fit and save the boosted-tree model and return the train and test errors after each boosting iteration."""
    dataset, model, _ = _fit_and_save(
        spark, data_dir, workspace, trees or BoostedTrees()
    )
    return learning_curve(model.forecaster, dataset)


def boosted_tree_importance(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    trees: BoostedTrees | None = None,
) -> DataFrame:
    """Fit and save the boosted-tree model and return its feature importances on the train and test splits."""
    dataset, model, _ = _fit_and_save(
        spark, data_dir, workspace, trees or BoostedTrees()
    )
    return input_importance(model.forecaster, dataset)


def train_save_load_score(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score the online store with the linear model before and after a save/load round trip."""
    _, fitted_model, model_path = _fit_and_save(
        spark, data_dir, workspace, LeastSquares()
    )
    loaded_model = FittedModel.load(spark, model_path)
    features_df = serving_rows(
        decode_lists(read_table(spark, data_dir, "online_bars")), loaded_model.features
    )
    forecasts = loaded_model.predict(
        fitted_model.predict(features_df).withColumnRenamed(
            "forecast", "forecast_before_save"
        )
    )
    return forecasts.selectExpr(
        "product_id", "start_time AS bar_start_time", "forecast", "forecast_before_save"
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Compare the linear model with the train-mean baseline using walk-forward validation."""
    return walk_forward(read_table(spark, data_dir, "stored_bars"), folds)


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: TrainingSettings | None = None,
) -> DataFrame:
    """Run the full training job and return each model's metrics with the selection and registration results."""
    workspace = workspace or new_workspace_path(spark)
    settings = settings or TrainingSettings(registration_rule=COMPATIBLE_RULE)
    experiment_store = Experiments(spark, f"{workspace}/experiments")
    return train(
        read_bars_view(spark, data_dir, workspace), settings, experiment_store
    ).drop("experiment_key")


def configured_experiments(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings_file: Path = STANDARD_EXPERIMENTS,
) -> DataFrame:
    """Run the experiments in ``settings_file`` and return the error metrics and best model for each."""
    experiment_store = Experiments(
        spark, f"{workspace or new_workspace_path(spark)}/experiments"
    )
    experiment_configs = read_settings(settings_file)["experiments"]
    return run_experiments(
        read_table(spark, data_dir, "stored_bars"), experiment_configs, experiment_store
    )


def forecast_metrics(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write error metrics for the logged forecasts per run, model and split."""
    return write_table(
        _compute_logged_errors(spark, data_dir),
        f"{workspace or new_workspace_path(spark)}/metrics",
    )


def model_selection(
    spark: SparkSession, data_dir: str, rule: RegistrationRule = COMPATIBLE_RULE
) -> DataFrame:
    """Return each logged run's best baseline and challenger, and whether the challenger is registered."""
    return choose_models(_compute_logged_errors(spark, data_dir), "run_id", rule)


def _compute_logged_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_forecast_errors(
        read_table(spark, data_dir, "forecast_log"),
        read_table(spark, data_dir, "stored_bars"),
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, workspace: str | None, challenger: Challenger
) -> tuple[DataFrame, FittedModel, str]:
    dataset = materialize(training_rows(read_table(spark, data_dir, "stored_bars")))
    model = fit_model(challenger, dataset, STANDARD_FEATURES)
    model_path = f"{workspace or new_workspace_path(spark)}/model"
    model.save(spark, model_path)
    return dataset, model, model_path
