"""Queries that prepare and profile model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import target_profile
from tickloom.operators.labels import (
    STANDARD_PERIODS,
    Periods,
    label_bars,
    split_counts,
    training_rows,
)
from tickloom.operators.stored_bars import (
    fingerprint,
    filter_last_days,
    get_latest_end_micros,
)
from tickloom.session import new_workspace_path
from tickloom.sources.tables import read_table, write_table


def labelled_bars(
    spark: SparkSession, data_dir: str, periods: Periods = STANDARD_PERIODS
) -> DataFrame:
    """Return recent bars, split by time and labelled with the percent change to a future close."""
    return label_bars(read_table(spark, data_dir, "stored_bars"), periods)


def training_set(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    periods: Periods = STANDARD_PERIODS,
) -> DataFrame:
    """Write the train and test features and targets, partitioned by split."""
    training_df = training_rows(read_table(spark, data_dir, "stored_bars"), periods)
    return write_table(
        training_df,
        f"{workspace or new_workspace_path(spark)}/training_set",
        partition_by=["split"],
    )


def temporal_split_counts(
    spark: SparkSession, data_dir: str, periods: Periods = STANDARD_PERIODS
) -> DataFrame:
    """Return the train/test cutoff and per-product row counts after labelling and feature computation."""
    return split_counts(read_table(spark, data_dir, "stored_bars"), periods)


def dataset_fingerprint(
    spark: SparkSession, data_dir: str, days: int = STANDARD_PERIODS.days
) -> DataFrame:
    """Return a single-row fingerprint for checking whether two training runs read the same bars."""
    bars = read_table(spark, data_dir, "stored_bars")
    return fingerprint(filter_last_days(bars, days, get_latest_end_micros(bars)))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's mean, range and threshold counts per split and product."""
    return target_profile.summarize_target(labelled_bars(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the target per split and product, in bins of 0.1 percent."""
    return target_profile.compute_histogram(labelled_bars(spark, data_dir))


def target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate quantiles of the target per split and product."""
    return target_profile.compute_quantiles(labelled_bars(spark, data_dir))


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed density estimate of the target per split and product, evaluated at 200 points."""
    return target_profile.estimate_density(labelled_bars(spark, data_dir))
