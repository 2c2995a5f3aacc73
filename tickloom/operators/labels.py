"""Split bars into train and test periods and label them with the future price change.

Each product and split is a separate series, so targets and features cannot leak between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.functions.times import MICROS_PER_DAY, timestamp_literal
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.features import (
    add_features,
    bar_series,
    is_complete_expr,
    model_inputs,
    filter_priced_bars,
)
from tickloom.operators.stored_bars import filter_last_days, get_latest_end_micros

TRAIN = "train"
TEST = "test"
SPLIT_SERIES_KEYS = ("split", "product_id")


@dataclass(frozen=True)
class Periods:
    """Use the last ``days`` of bars, test on the last ``test_days`` and look ``horizon`` bars ahead."""

    days: int = 90
    test_days: int = 10
    horizon: int = 1


STANDARD_PERIODS = Periods()


def split_by_time(bars: DataFrame, periods: Periods = STANDARD_PERIODS) -> DataFrame:
    """Assign a ``split`` to the priced bars in the period, counting back from the latest bar across all products."""
    bars = filter_priced_bars(bars)
    latest_end_micros = get_latest_end_micros(bars)
    cutoff = timestamp_literal(latest_end_micros - periods.test_days * MICROS_PER_DAY)
    split_expr = f"IF(end_time >= {cutoff}, '{TEST}', '{TRAIN}')"
    return with_columns(
        filter_last_days(bars, periods.days, latest_end_micros),
        split=split_expr,
        cutoff=cutoff,
    )


def label_bars(bars: DataFrame, periods: Periods = STANDARD_PERIODS) -> DataFrame:
    """Return the bars that have a ``target``, with the trailing ``pct_change`` over the same horizon."""
    pct_change_config = FeatureConfig.of({"pct_change": {"n_bars": periods.horizon}})
    labelled = _with_targets(bars, periods, pct_change_config).filter(
        "target IS NOT NULL"
    )
    return labelled.selectExpr(
        "product_id", "start_time", "end_time", "split", "close", "pct_change", "target"
    )


def training_rows(
    bars: DataFrame,
    periods: Periods = STANDARD_PERIODS,
    config: FeatureConfig = STANDARD_FEATURES,
) -> DataFrame:
    """Return the rows from both splits that have complete features and a ``target``."""
    complete_rows = _with_targets(bars, periods, config).filter(
        f"target IS NOT NULL AND {is_complete_expr(config)}"
    )
    return complete_rows.selectExpr(
        "product_id", "split", "start_time", *model_inputs(config), "target"
    )


def split_counts(
    bars: DataFrame,
    periods: Periods = STANDARD_PERIODS,
    config: FeatureConfig = STANDARD_FEATURES,
) -> DataFrame:
    """Count the bars per product and split, and how many remain after each filtering step."""
    return aggregate_by(
        _with_targets(bars, periods, config),
        SPLIT_SERIES_KEYS,
        cutoff="max(cutoff)",
        first_end_time="min(end_time)",
        last_end_time="max(end_time)",
        n_bars="count(*)",
        n_labelled="count(target)",
        n_feature_rows=f"count_if(target IS NOT NULL AND {is_complete_expr(config)})",
    )


def _with_targets(
    bars: DataFrame, periods: Periods, config: FeatureConfig
) -> DataFrame:
    return add_features(
        bar_series(split_by_time(bars, periods), ["product_id", "split"]),
        config,
        periods.horizon,
    )
