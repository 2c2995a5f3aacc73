"""Subcommands that train, promote and serve models."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from tickloom.cli.options import (
    DATA,
    FEATURES,
    OUTPUT,
    PARENT_TABLE,
    PRODUCTS,
    STORE,
    TABLE,
    VIEW,
    CommandRegistry,
    option,
    read_view,
)
from tickloom.dataframes import materialize
from tickloom.jobs import training
from tickloom.jobs.scoring import write_answers, write_forecasts
from tickloom.models.baselines import BASELINES
from tickloom.models.challengers import (
    CHALLENGERS,
    BoostedTrees,
    FittedModel,
    fit_model,
    parse_model_settings,
)
from tickloom.models.diagnostics import input_importance, learning_curve
from tickloom.models.evaluation import METRICS, RegistrationRule
from tickloom.models.registry import (
    PRODUCTION,
    DEFAULT_MODEL_NAME,
    STATUSES,
    ServedModel,
    load_served_model,
)
from tickloom.models.trees import Forest
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.labels import STANDARD_PERIODS, Periods, training_rows
from tickloom.sources.catalog import Catalog
from tickloom.sources.settings import read_settings
from tickloom.sources.tables import read_table, write_table

commands = CommandRegistry()

EXPERIMENTS = option(
    "--experiments", "folder with the training runs, their models and the registry"
)
MODEL_NAME = option(
    "--model-name", "name of the model in the registry", default=DEFAULT_MODEL_NAME
)
STATUS = option(
    "--status", "status of the version", choices=STATUSES, default=PRODUCTION
)
SERVED_MODEL = (
    option(
        "--experiments",
        "take the model from this registry instead of the model_versions table",
        default=None,
    ),
    MODEL_NAME,
    STATUS,
)


@commands.add(
    STORE,
    VIEW,
    PARENT_TABLE,
    EXPERIMENTS,
    PRODUCTS,
    option("--days", "days of bars to use", type=int, default=STANDARD_PERIODS.days),
    option(
        "--test-days",
        "last days of those to test on",
        type=int,
        default=STANDARD_PERIODS.test_days,
    ),
    option(
        "--horizon", "bars to look ahead", type=int, default=STANDARD_PERIODS.horizon
    ),
    FEATURES,
    option(
        "--models",
        "JSON or YAML file with the baselines and challengers to run",
        type=Path,
        default=None,
    ),
    option(
        "--metric",
        "test error by which models are compared",
        choices=METRICS,
        default=METRICS[0],
    ),
    MODEL_NAME,
    option(
        "--register-when",
        "when to register the best challenger",
        choices=[rule.value for rule in RegistrationRule],
        default=RegistrationRule.CHALLENGER_BETTER.value,
    ),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train and compare the models, save the best challenger, and register it if the registration rule is met."""
    settings = training.TrainingSettings.for_models(
        (
            read_settings(options.models)
            if options.models
            else dict.fromkeys((*BASELINES, *CHALLENGERS))
        ),
        products=options.products,
        periods=Periods(options.days, options.test_days, options.horizon),
        features=read_feature_config(options),
        metric=options.metric,
        model_name=options.model_name,
        registration_rule=RegistrationRule(options.register_when),
    )
    metrics_df = training.train(
        read_view(spark, options),
        settings,
        training.Experiments(spark, options.experiments),
    )
    metrics_df.orderBy("split", options.metric).show(truncate=False)


@commands.add(
    STORE,
    VIEW,
    PARENT_TABLE,
    EXPERIMENTS,
    option("--settings", "JSON or YAML file that lists them", type=Path),
)
def run_experiments(spark: SparkSession, options: Namespace) -> None:
    """Run several experiments, each with its own models, horizon and metric."""
    experiment_store = training.Experiments(spark, options.experiments)
    experiment_configs = read_settings(options.settings)["experiments"]
    metrics_df = training.run_experiments(
        read_view(spark, options), experiment_configs, experiment_store
    )
    metrics_df.orderBy("experiment", "split", "model").show(
        metrics_df.count(), truncate=False
    )


@commands.add(
    STORE,
    VIEW,
    PARENT_TABLE,
    FEATURES,
    option(
        "--settings",
        "JSON or YAML file with the settings of the trees",
        type=Path,
        default=None,
    ),
    OUTPUT,
)
def export_trees(spark: SparkSession, options: Namespace) -> None:
    """Fit boosted trees and write them as a table of nodes, with the training loss after each tree."""
    estimator = parse_model_settings(
        BoostedTrees, options.settings and read_settings(options.settings)
    )
    feature_config = read_feature_config(options)
    dataset_df = materialize(
        training_rows(read_view(spark, options), config=feature_config)
    )
    fit_model(estimator, dataset_df, feature_config).save(spark, options.output)


@commands.add(
    STORE, VIEW, PARENT_TABLE, option("--model", "folder of the saved trees"), OUTPUT
)
def inspect_trees(spark: SparkSession, options: Namespace) -> None:
    """Write the learning curve and feature importances of a saved tree model."""
    model = FittedModel.load(spark, options.model)
    if not isinstance(model.forecaster, Forest):
        raise ValueError(f"{options.model} holds a model without trees.")
    periods = replace(STANDARD_PERIODS, horizon=model.horizon)
    dataset_df = materialize(
        training_rows(read_view(spark, options), periods, model.features)
    )
    for report_fn in (learning_curve, input_importance):
        write_table(
            report_fn(model.forecaster, dataset_df),
            f"{options.output}/{report_fn.__name__}",
        )


@commands.add(EXPERIMENTS, MODEL_NAME, option("--version", "version to change"), STATUS)
def promote(spark: SparkSession, options: Namespace) -> None:
    """Set the status of a registered model version."""
    registry = training.Experiments(spark, options.experiments).registry
    registry.set_status(options.model_name, options.version, options.status)


@commands.add(DATA, STORE, TABLE, *SERVED_MODEL, OUTPUT)
def forecast(spark: SparkSession, options: Namespace) -> None:
    """Generate a forecast for every supported product from the online store."""
    online_df = Catalog(spark, options.store).online_table(options.table).read()
    symbol_map_df = read_table(spark, options.data, "symbol_map")
    write_forecasts(
        online_df, symbol_map_df, read_served_model(spark, options), options.output
    )


@commands.add(DATA, STORE, TABLE, *SERVED_MODEL, OUTPUT)
def answer_requests(spark: SparkSession, options: Namespace) -> None:
    """Serve forecast requests from the online store."""
    online_df = Catalog(spark, options.store).online_table(options.table).read()
    requests_df, symbol_map_df = (
        read_table(spark, options.data, name)
        for name in ("predict_requests", "symbol_map")
    )
    write_answers(
        requests_df,
        online_df,
        symbol_map_df,
        read_served_model(spark, options),
        options.output,
    )


def read_served_model(spark: SparkSession, options: Namespace) -> ServedModel | None:
    """Load the model specified by the ``DATA`` and ``SERVED_MODEL`` options."""
    if options.experiments:
        versions_df = training.Experiments(
            spark, options.experiments
        ).registry.versions()
        return load_served_model(
            versions_df, options.model_name, options.status, by_number=True
        )
    return load_served_model(
        read_table(spark, options.data, "model_versions"),
        options.model_name,
        options.status,
    )


def read_feature_config(options: Namespace) -> FeatureConfig:
    """Load the feature config specified by the ``FEATURES`` option, defaulting to the standard features."""
    config = (
        FeatureConfig.of(read_settings(options.features))
        if options.features
        else STANDARD_FEATURES
    )
    config.report_skipped()
    return config
