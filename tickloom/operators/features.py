"""Compute configured features on bars.

Training, backtests and serving all use :func:`add_features`, so feature definitions are consistent
across them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.formulas import apply_formulas
from tickloom.operators.indicators import (
    PER_BAR_EXPRS,
    build_feature_formula,
    future_change,
)
from tickloom.operators.series import Series, window_clause
from tickloom.schemas import BAR_KEY, BAR_ORDER, ONLINE_LIST_LENGTH, STORED_BAR_SCHEMA

# Stored columns that can be used directly as model inputs.
NUMERIC_BAR_COLUMNS = tuple(
    name for name, dtype in STORED_BAR_SCHEMA.items() if dtype in ("double", "bigint")
)


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep only bars with a positive close, as required for a series."""
    return bars.filter("close > 0")


def bar_series(
    bars: DataFrame,
    keys: Sequence[str] = ("product_id",),
    order: Sequence[str] = BAR_ORDER,
) -> Series:
    """Group bars with a positive close into one series per ``keys``, by default per product."""
    return Series.measure(filter_priced_bars(bars), keys, order)


def add_features(
    series: Series,
    config: FeatureConfig = STANDARD_FEATURES,
    horizon: int | None = None,
) -> DataFrame:
    """Add the configured features, computed from the current and preceding bars of the same series.

    If ``horizon`` is set, also add ``target``: the percent change to the close that many bars later,
    or null if the series ends before then.
    """
    formulas = {
        feature.column: build_feature_formula(feature, series)
        for feature in config.features
    }
    if horizon is not None:
        formulas["target"] = future_change(series, horizon)
    return apply_formulas(series, formulas)


def with_features(
    bars: DataFrame, config: FeatureConfig = STANDARD_FEATURES
) -> DataFrame:
    """Add features over each product's full history. No shuffle is needed if all features are per-bar."""
    if all(feature.kind in PER_BAR_EXPRS for feature in config.features):
        return with_columns(
            filter_priced_bars(bars),
            **{
                feature.column: PER_BAR_EXPRS[feature.kind]
                for feature in config.features
            },
        )
    return add_features(bar_series(bars), config)


def is_complete_expr(config: FeatureConfig = STANDARD_FEATURES) -> str:
    """Build a SQL predicate that checks that all stored columns and features of a bar are non-null.

    It is applied after computing features, so an incomplete bar still contributes to its neighbours' features.
    """
    return _all_not_null_expr([*STORED_BAR_SCHEMA, *config.columns])


def model_inputs(config: FeatureConfig = STANDARD_FEATURES) -> list[str]:
    """Return the names of the numeric columns of a feature row."""
    return [*NUMERIC_BAR_COLUMNS, *config.columns]


def feature_rows(
    bars: DataFrame, config: FeatureConfig = STANDARD_FEATURES
) -> DataFrame:
    """Return the key and model inputs of every complete bar."""
    return (
        with_features(bars, config)
        .filter(is_complete_expr(config))
        .selectExpr(*BAR_KEY, *model_inputs(config))
    )


def serving_rows(
    entries: DataFrame,
    config: FeatureConfig = STANDARD_FEATURES,
    keys: Sequence[str] = ("product_id",),
    order: str = "pos",
) -> DataFrame:
    """Return the last complete feature row of each online list, which is the row a model scores.

    Features are computed as if the list, identified by ``keys``, were the full history.
    """
    # Precompute the null check as one flag so that columns the model does not use are pruned before the shuffle.
    flagged_df = with_columns(
        filter_priced_bars(entries), _filled=_all_not_null_expr(STORED_BAR_SCHEMA)
    )
    features_df = add_features(
        Series.short(flagged_df, keys, [order], at_most=ONLINE_LIST_LENGTH), config
    )
    complete_df = features_df.filter(
        f"_filled AND {_all_not_null_expr(config.columns)}"
    )
    latest_df = with_columns(
        complete_df, _next=f"lead({order}) {window_clause(keys, [order])}"
    ).filter("_next IS NULL")
    return latest_df.selectExpr(*keys, "start_time", *model_inputs(config))


def unpivot_features(features_df: DataFrame, config: FeatureConfig) -> DataFrame:
    """Unpivot to one row per bar and feature, so that the output schema is the same for any configuration."""
    map_entries = ", ".join(
        f"'{column}', double({column})" for column in config.columns
    )
    return features_df.selectExpr(
        *BAR_KEY,
        f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (feature, feature_value)",
    )


def _all_not_null_expr(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"
