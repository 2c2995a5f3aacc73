"""Queries that compute indicators and feature tables from bars.

Only bars with a positive close are used. Unless stated otherwise, bars are partitioned by product
and ordered by end time, then start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.bars import write_bars_and_features
from tickloom.models.registry import STAGING, DEFAULT_MODEL_NAME, load_served_model
from tickloom.operators.feature_config import (
    CALENDAR_ENTRY,
    STANDARD_FEATURES,
    FeatureConfig,
)
from tickloom.operators.features import (
    feature_rows,
    unpivot_features,
    serving_rows,
    with_features,
)
from tickloom.operators.running_indicators import RunningIndicators
from tickloom.plans.inputs import read_bar_rules
from tickloom.schemas import BAR_KEY
from tickloom.session import new_workspace_path
from tickloom.sources.messages import decode_lists, from_bar_archive
from tickloom.sources.tables import read_table, stream_table, write_table
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.signals import indicator_table, start_indicators


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-bar percent change of the close and its one- and five-bar log returns."""
    return _compute_standard_features(spark, data_dir, "pct_change", "log_return")


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's relative strength index over 14 bars."""
    return _compute_standard_features(spark, data_dir, "rsi_indicator")


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the close over 14 bars."""
    return _compute_standard_features(spark, data_dir, "momentum_indicator")


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 14 percent changes."""
    return _compute_standard_features(spark, data_dir, "volatility_indicator")


def bar_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change, high-low range, volume per net trade and accumulation/distribution index."""
    entries = (
        "cumulative_price_change",
        "high_low_pct_range",
        "average_trade_size",
        "accumulation_distribution_index",
    )
    return _compute_standard_features(spark, data_dir, *entries)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative volume-weighted average close since the product's first bar."""
    return _compute_standard_features(spark, data_dir, "vwap")


def simple_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple moving average of the close over 3 bars."""
    return _compute_standard_features(spark, data_dir, "moving_average")


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the close over 10 bars."""
    return _compute_standard_features(spark, data_dir, "ema")


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample skewness and excess kurtosis of the last 10 log returns."""
    return _compute_standard_features(spark, data_dir, "skewness", "kurtosis")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC weekday, day of month, hour and minute from each bar's end time."""
    return _compute_standard_features(spark, data_dir, CALENDAR_ENTRY)


def feature_matrix(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a table of all standard features for every bar with no missing values."""
    features_df = feature_rows(read_table(spark, data_dir, "stored_bars"))
    return write_table(
        features_df, f"{workspace or new_workspace_path(spark)}/features"
    )


def configured_features(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL_NAME,
    status: str = STAGING,
) -> DataFrame:
    """Compute a registered model's configured features in long format, one row per bar and feature."""
    model = load_served_model(
        read_table(spark, data_dir, "model_versions"), model_name, status
    )
    config = model.predictor.features if model else FeatureConfig(())
    return unpivot_features(
        with_features(read_table(spark, data_dir, "stored_bars"), config), config
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature row used to score each product, using only its bar list in the online store."""
    return serving_rows(decode_lists(read_table(spark, data_dir, "online_bars")))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in RSI, EMA and VWAP between an online bar list and the full history."""
    return RunningIndicators().serving_gaps(read_table(spark, data_dir, "stored_bars"))


def indicator_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the bar topic into a table of stateful indicators, computed in arrival order."""
    workspace = workspace or new_workspace_path(spark)
    indicators = RunningIndicators()
    sink = indicator_table(spark, f"{workspace}/indicators", indicators)
    messages = from_bar_archive(stream_table(spark, data_dir, "bar_messages"))
    start_indicators(
        messages, indicators, sink, Consumer(spark, f"{workspace}/progress")
    ).awaitTermination()
    return sink.read()


def trades_to_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the bar and feature tables from historical trades and return the feature table."""
    trades = read_table(spark, data_dir, "trades")
    rules = read_bar_rules(spark, data_dir)
    return write_bars_and_features(
        trades, rules, workspace or new_workspace_path(spark)
    )


def _compute_standard_features(
    spark: SparkSession, data_dir: str, *entries: str
) -> DataFrame:
    config = STANDARD_FEATURES.only(*entries)
    return with_features(read_table(spark, data_dir, "stored_bars"), config).selectExpr(
        *BAR_KEY, *config.columns
    )
