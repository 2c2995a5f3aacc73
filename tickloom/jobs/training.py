"""The training pipeline: fit and compare models, log the run, and save and register the best challenger."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import (
    with_columns,
    materialize,
    empty_df,
    single_row_df,
    run_concurrently,
    union_all,
)
from tickloom.models.baselines import (
    BASELINE_KINDS,
    MOVING_AVERAGE,
    MovingAverage,
    TrainMean,
    unpivot_forecasts,
    with_baselines,
)
from tickloom.models.challengers import (
    CHALLENGER_KINDS,
    Challenger,
    fit_model,
    parse_model_settings,
)
from tickloom.models.evaluation import (
    METRICS,
    RegistrationRule,
    best_model_expr,
    choose_models,
    evaluate_forecasts,
)
from tickloom.models.registry import DEFAULT_MODEL_NAME, Registry
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.features import model_inputs
from tickloom.operators.labels import (
    STANDARD_PERIODS,
    TEST,
    TRAIN,
    Periods,
    label_bars,
    split_by_time,
    training_rows,
)
from tickloom.operators.stored_bars import (
    fingerprint,
    filter_last_days,
    get_latest_end_micros,
    filter_products,
)
from tickloom.schemas import Columns
from tickloom.sources.batch_tables import AppendTable

logger = logging.getLogger(__name__)

RUN: Columns = {
    "experiment_key": "string",
    "started_at": "timestamp",
    "parameters": "string",
    "feature_config": "string",
    "fingerprint": "string",
    "n_bars": "bigint",
    "n_train_bars": "bigint",
    "n_test_bars": "bigint",
    "n_train_rows": "bigint",
    "n_test_rows": "bigint",
    "n_inputs": "int",
}
RUN_METRIC: Columns = {
    "experiment_key": "string",
    "model": "string",
    "split": "string",
    "role": "string",
    "n_rows": "bigint",
    "mae": "double",
    "mape": "double",
}
EXPERIMENT_RESULT: Columns = {
    "experiment": "int",
    "model": "string",
    "split": "string",
    "horizon": "int",
    "metric": "string",
    "n_rows": "bigint",
    "mae": "double",
    "mape": "double",
    "is_best": "boolean",
}


@dataclass(frozen=True)
class TrainingSettings:
    """The full configuration of a training run. ``products=None`` selects all products."""

    products: Sequence[str] | None = None
    periods: Periods = STANDARD_PERIODS
    features: FeatureConfig = STANDARD_FEATURES
    baselines: Mapping[str, MovingAverage | TrainMean] = field(
        default_factory=lambda: _instantiate_models(BASELINE_KINDS)
    )
    challengers: Mapping[str, Challenger] = field(
        default_factory=lambda: _instantiate_models(CHALLENGER_KINDS)
    )
    metric: str = "mape"
    model_name: str = DEFAULT_MODEL_NAME
    registration_rule: RegistrationRule = RegistrationRule.CHALLENGER_BETTER

    def __post_init__(self) -> None:
        _validate_model_names(self.baselines, BASELINE_KINDS)
        _validate_model_names(self.challengers, CHALLENGER_KINDS)
        if self.metric not in METRICS:
            raise ValueError(
                f"The metric must be one of {METRICS}, not {self.metric!r}."
            )

    @classmethod
    def for_models(
        cls, models: Mapping[str, Mapping[str, Any] | None], **kwargs: Any
    ) -> TrainingSettings:
        """Create settings that run only the named baselines and challengers, each with its hyperparameters."""
        _validate_model_names(models, BASELINE_KINDS | CHALLENGER_KINDS)
        baselines, challengers = (
            {
                name: parse_model_settings(model_classes[name], params)
                for name, params in models.items()
                if name in model_classes
            }
            for model_classes in (BASELINE_KINDS, CHALLENGER_KINDS)
        )
        return cls(baselines=baselines, challengers=challengers, **kwargs)

    def to_json(self) -> str:
        """Serialize the settings to JSON, excluding the feature config, which is logged separately."""
        params = asdict(self) | {"registration_rule": self.registration_rule.value}
        del params["features"]
        return json.dumps(params)


class Experiments:
    """Storage for run metadata, metrics, saved models and the model registry under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.runs = AppendTable(spark, f"{root}/runs", RUN)
        self.metrics = AppendTable(spark, f"{root}/metrics", RUN_METRIC)
        self.registry = Registry(spark, f"{root}/registry")

    def model_path(self, experiment_key: str) -> str:
        """Return the path where a run's best challenger is saved."""
        return f"{self.root}/models/{experiment_key}"


def train(bars: DataFrame, settings: TrainingSettings, store: Experiments) -> DataFrame:
    """Run training and return error metrics per model and split, with the selection and registration results.

    The best challenger is always saved. It is also registered if it satisfies the registration rule.
    """
    experiment_key = uuid.uuid4().hex
    settings.features.report_skipped()
    bars = filter_products(bars, settings.products)
    dataset = materialize(training_rows(bars, settings.periods, settings.features))
    horizon = settings.periods.horizon
    _, baseline_forecasts, *models = run_concurrently(
        bars.sparkSession,
        lambda: store.runs.append(
            _build_run_record(experiment_key, bars, dataset, settings), experiment_key
        ),
        lambda: _baseline_forecasts(bars, settings),
        *(
            partial(fit_model, challenger, dataset, settings.features, horizon)
            for challenger in settings.challengers.values()
        ),
    )
    fitted_models = dict(zip(settings.challengers, models))
    forecasts = union_all(
        [
            with_columns(baseline_forecasts, role="'baseline'"),
            *(
                with_columns(
                    model.predict(dataset), model=f"'{name}'", role="'challenger'"
                )
                for name, model in fitted_models.items()
            ),
        ]
    )
    metrics = materialize(
        evaluate_forecasts(forecasts, ["model", "split", "role"]).withColumn(
            "experiment_key", F.lit(experiment_key)
        )
    )
    store.metrics.append(metrics, experiment_key)

    model_names = [*settings.baselines, *settings.challengers]
    selection_df = choose_models(
        metrics,
        "experiment_key",
        settings.registration_rule,
        settings.metric,
        model_names,
    )
    selection = selection_df.first()
    if selection and selection.best_challenger:
        path = store.model_path(experiment_key)
        fitted_models[selection.best_challenger].save(bars.sparkSession, path)
        logger.info("Saved %s to %s.", selection.best_challenger, path)
        if selection.registered:
            version = store.registry.register(
                settings.model_name, experiment_key, settings.features, path
            )
            logger.info(
                "Registered it as version %s of %s.", version, settings.model_name
            )
        else:
            logger.info(
                "It is not registered, as the rule is %s.",
                settings.registration_rule.value,
            )
    return metrics.join(selection_df, "experiment_key").selectExpr(
        *RUN_METRIC,
        "model <=> best_baseline OR model <=> best_challenger AS is_best",
        "challenger_better",
        "registered",
    )


def run_experiments(
    bars: DataFrame, configs: Sequence[Mapping[str, Any]], store: Experiments
) -> DataFrame:
    """Run one experiment per config and flag its best model, whether baseline or challenger.

    Each config has ``models`` with their hyperparameters, and optionally ``metric``, ``features`` and the fields of
    :class:`Periods`. All configs are validated before the first run. Each run saves its best challenger but
    does not register it. Challengers are omitted if there are no training rows. Ties go to the model listed first.
    """

    def run_experiment(
        experiment_id: int, models: Sequence[str], settings: TrainingSettings
    ) -> DataFrame:
        metrics = train(bars, settings, store)
        if metrics.filter(f"role = 'challenger' AND split = '{TRAIN}'").isEmpty():
            metrics = metrics.filter("role = 'baseline'")
        best_model = metrics.selectExpr(
            f"{best_model_expr(models, settings.metric)}.model"
        ).first()[0]
        results = with_columns(
            metrics,
            experiment=str(experiment_id),
            horizon=str(settings.periods.horizon),
            metric=f"'{settings.metric}'",
        )
        return results.withColumn(
            "is_best", F.col("model").eqNullSafe(best_model)
        ).select(*EXPERIMENT_RESULT)

    experiments = [
        (experiment_id, list(config["models"]), _build_settings(**config))
        for experiment_id, config in enumerate(configs, 1)
    ]
    return union_all(
        [
            empty_df(bars.sparkSession, EXPERIMENT_RESULT),
            *(run_experiment(*experiment) for experiment in experiments),
        ]
    )


def _build_settings(
    models: Mapping[str, Any],
    metric: str = "mape",
    features: Mapping[str, Any] | None = None,
    **periods: int,
) -> TrainingSettings:
    return TrainingSettings.for_models(
        models,
        periods=Periods(**periods),
        features=STANDARD_FEATURES if features is None else FeatureConfig.of(features),
        metric=metric,
        registration_rule=RegistrationRule.NEVER,
    )


def _instantiate_models(model_classes: Mapping[str, type]) -> dict[str, Any]:
    return {name: model_class() for name, model_class in model_classes.items()}


def _validate_model_names(
    models: Mapping[str, Any], model_classes: Mapping[str, type]
) -> None:
    if unknown_names := sorted(models.keys() - model_classes.keys()):
        raise ValueError(
            f"Models must be named one of {list(model_classes)}, not {unknown_names}."
        )


def _baseline_forecasts(bars: DataFrame, settings: TrainingSettings) -> DataFrame:
    window = settings.baselines.get(MOVING_AVERAGE, MovingAverage()).window
    wide_forecasts = with_baselines(
        label_bars(bars, settings.periods), window, settings.periods.horizon
    )
    return unpivot_forecasts(wide_forecasts, list(settings.baselines))


def _build_run_record(
    experiment_key: str, bars: DataFrame, dataset: DataFrame, settings: TrainingSettings
) -> DataFrame:
    data_summary = fingerprint(
        filter_last_days(bars, settings.periods.days, get_latest_end_micros(bars))
    ).first()
    split_count_exprs = [f"count_if(split = '{split}')" for split in (TRAIN, TEST)]
    n_train_bars, n_test_bars = (
        split_by_time(bars, settings.periods).selectExpr(*split_count_exprs).first()
    )
    n_train_rows, n_test_rows = dataset.selectExpr(*split_count_exprs).first()
    return single_row_df(
        bars.sparkSession,
        experiment_key=experiment_key,
        started_at=F.current_timestamp(),
        parameters=settings.to_json(),
        feature_config=settings.features.to_json(),
        fingerprint=data_summary.fingerprint,
        n_bars=data_summary.n_bars,
        n_train_bars=n_train_bars,
        n_test_bars=n_test_bars,
        n_train_rows=n_train_rows,
        n_test_rows=n_test_rows,
        n_inputs=len(model_inputs(settings.features)),
    )
