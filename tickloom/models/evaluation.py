"""Forecast error metrics and model selection."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.models.baselines import BASELINES
from tickloom.models.challengers import CHALLENGERS
from tickloom.operators.features import bar_series
from tickloom.operators.formulas import apply_formulas
from tickloom.operators.indicators import future_change
from tickloom.operators.labels import TEST
from tickloom.schemas import BAR_KEY

METRICS = ("mape", "mae")

# Floating-point sums vary slightly with summation order. Errors within this relative tolerance count as a tie.
_TIE_TOLERANCE = 1e-12


class RegistrationRule(Enum):
    """Policy that decides when a run's best challenger is added to the registry.

    ``BASELINE_BETTER`` is the opposite of the usual policy. It exists to reproduce the
    decisions of systems that have been registering models by that rule.
    """

    CHALLENGER_BETTER = "challenger_better"
    BASELINE_BETTER = "baseline_better"
    ALWAYS = "always"
    NEVER = "never"


def error_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``mae`` and ``mape`` per group, where ``mape`` is the MAE as a percentage of the mean absolute target.

    Returns are often 0, so errors are normalised by the mean absolute target rather than row by row.
    """
    return aggregate_by(
        forecasts,
        keys,
        n_targets="count(target)",
        n_scored="count(target - forecast)",
        mae="avg(abs(target - forecast))",
        mape="try_divide(100 * avg(abs(target - forecast)), avg(abs(target)))",
    )


def evaluate_forecasts(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`error_metrics` over rows with a non-null target, with their count as ``n_rows``."""
    metrics = error_metrics(forecasts.filter("target IS NOT NULL"), keys)
    return metrics.selectExpr(*keys, "n_targets AS n_rows", "mae", "mape")


def logged_forecast_errors(forecast_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Evaluate logged forecasts against the actual next-bar return, per run, model and split."""
    series = bar_series(bars)
    targets = apply_formulas(series, {"target": future_change(series, 1)}).selectExpr(
        *BAR_KEY, "target"
    )
    # Repartition by the bar key so that deduplication and the join share one shuffle.
    deduplicated = forecast_log.repartition(*BAR_KEY).distinct()
    return error_metrics(
        deduplicated.join(targets, list(BAR_KEY), "left"), ["run_id", "model", "split"]
    )


def choose_models(
    metrics: DataFrame,
    run_key: str,
    rule: RegistrationRule,
    metric: str = "mape",
    models: Sequence[str] = (*BASELINES, *CHALLENGERS),
) -> DataFrame:
    """Select each run's baseline and challenger with the lowest test ``metric``, and apply the registration rule.

    Ties are broken by the order of ``models``. If either is missing, neither counts as better.
    """
    best_models = aggregate_by(
        metrics,
        [run_key],
        baseline=best_model_expr(
            [name for name in models if name in BASELINES], metric
        ),
        challenger=best_model_expr(
            [name for name in models if name in CHALLENGERS], metric
        ),
    )
    comparison = with_columns(
        best_models,
        challenger_better=_is_lower_expr("challenger.error", "baseline.error"),
        baseline_better=_is_lower_expr("baseline.error", "challenger.error"),
        always="challenger IS NOT NULL",
        never="false",
    )
    return comparison.selectExpr(
        run_key,
        "baseline.model AS best_baseline",
        "challenger.model AS best_challenger",
        f"baseline.error AS baseline_{metric}",
        f"challenger.error AS challenger_{metric}",
        "challenger_better",
        f"{rule.value} AS registered",
    )


def best_model_expr(models: Sequence[str], metric: str) -> str:
    """Build a SQL aggregate over metric rows that returns the first ``model`` with the lowest test ``error``, or null."""
    null_struct = "CAST(NULL AS struct<model: string, error: double>)"
    errors = {
        name: f"max({metric}) FILTER (WHERE model = '{name}' AND split = '{TEST}')"
        for name in models
    }
    candidates = [
        f"named_struct('model', '{name}', 'error', {error})"
        for name, error in errors.items()
    ]
    return f"""aggregate(
        filter(array({", ".join([null_struct, *candidates])}), candidate -> candidate.error IS NOT NULL),
        {null_struct},
        (best, candidate) -> IF(best IS NULL OR {_is_lower_expr("candidate.error", "best.error")}, candidate, best))"""


def _is_lower_expr(error: str, other_error: str) -> str:
    return f"coalesce({error} < {other_error} * (1 - {_TIE_TOLERANCE}), false)"
