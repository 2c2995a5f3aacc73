"""Moving-average and train-mean baselines that trained models are compared against."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, materialize
from tickloom.operators.features import bar_series
from tickloom.operators.formulas import BAR_NO, Formula, apply_formulas
from tickloom.operators.indicators import future_change, percent_change
from tickloom.operators.labels import TRAIN
from tickloom.operators.series import Series
from tickloom.schemas import BAR_KEY

MOVING_AVERAGE = "moving_average"
TRAIN_MEAN = "train_mean"
BASELINES = (MOVING_AVERAGE, TRAIN_MEAN)

STANDARD_WINDOW = 10


@dataclass(frozen=True)
class MovingAverage:
    """Baseline that forecasts the close reverting to its mean over the last ``window`` bars."""

    window: int = STANDARD_WINDOW


@dataclass(frozen=True)
class TrainMean:
    """Baseline that always forecasts the mean ``pct_change`` of the train split."""


BASELINE_KINDS = {MOVING_AVERAGE: MovingAverage, TRAIN_MEAN: TrainMean}


def with_baselines(
    labelled_df: DataFrame, window: int = STANDARD_WINDOW, horizon: int = 1
) -> DataFrame:
    """Add a forecast column for each baseline to labelled bars.

    The train-mean forecast is the mean ``pct_change`` over the train split of all products. The
    moving-average forecast assumes that the close reverts to its moving average.
    """
    labelled_df = materialize(labelled_df)
    train_mean = (
        labelled_df.filter(f"split = '{TRAIN}'")
        .selectExpr("coalesce(avg(pct_change), 0)")
        .first()[0]
    )
    series = Series.measure(labelled_df, ["product_id", "split"], ["start_time"])
    return (
        _with_close_forecasts(series, window, horizon, {})
        .selectExpr(*labelled_df.columns, f"close_forecast_{horizon} AS close_forecast")
        .withColumn(f"{TRAIN_MEAN}_forecast", F.lit(train_mean))
        .withColumn(
            f"{MOVING_AVERAGE}_forecast",
            F.expr(percent_change("close", "close_forecast")),
        )
    )


def unpivot_forecasts(
    forecasts: DataFrame, models: Sequence[str] = BASELINES
) -> DataFrame:
    """Unpivot the output of :func:`with_baselines` to one row per bar and model. Unlisted models are not computed."""
    map_entries = ", ".join(f"'{model}', {model}_forecast" for model in models)
    explode_expr = (
        f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (model, forecast)"
    )
    return forecasts.selectExpr(*BAR_KEY, "split", "target", explode_expr)


def multistep_forecasts(
    bars: DataFrame, window: int = STANDARD_WINDOW, horizons: int = 5
) -> DataFrame:
    """Return the moving-average forecast for each bar and horizon, with the ``target`` where known."""
    series = bar_series(bars, order=["start_time"])
    steps = range(1, horizons + 1)
    wide_df = _with_close_forecasts(
        series,
        window,
        horizons,
        {f"target_{h}": future_change(series, h) for h in steps},
    )
    stack_args = ", ".join(f"{h}, close_forecast_{h}, target_{h}" for h in steps)
    long_df = wide_df.selectExpr(
        *BAR_KEY,
        "close",
        f"stack({horizons}, {stack_args}) AS (horizon, close_forecast, target)",
    )
    return with_columns(
        long_df, forecast="100 * (close_forecast - close) / close"
    ).drop("close")


def _with_close_forecasts(
    series: Series, window: int, horizons: int, formulas: dict[str, Formula]
) -> DataFrame:
    """Add ``close_forecast_<h>``, a recursive moving-average forecast, for each horizon.

    At horizon h the window contains up to h - 1 earlier forecasts, and observed closes fill the remainder.
    Any additional ``formulas`` are computed in the same pass.
    """
    n_observed = {h: max(window - h + 1, 0) for h in range(1, horizons + 1)}
    observed_sums = {
        f"_closes_{h}": Formula(
            f"sum(close) {series.last(n)}" if n else "0D", look_back=n
        )
        for h, n in n_observed.items()
    }
    df = apply_formulas(
        series, {**formulas, **observed_sums, "_known": Formula(f"{BAR_NO} + 1")}
    )
    for h, n in n_observed.items():
        prior_cols = [
            f"close_forecast_{prior}" for prior in range(max(1, h - window), h)
        ]
        mean_expr = f"({' + '.join([f'_closes_{h}', *prior_cols])}) / (least(_known, {n}) + {len(prior_cols)})"
        df = with_columns(df, **{f"close_forecast_{h}": mean_expr})
    return df.drop("_known", *observed_sums)
