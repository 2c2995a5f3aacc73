"""Distribution statistics for the target, per split and product."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    materialize,
    aggregate_by,
)
from tickloom.operators.labels import SPLIT_SERIES_KEYS
from tickloom.operators.series import window_clause

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Round targets to 8 decimal places so that floating-point error cannot push one across a threshold.
_DECIMAL_TARGET = "CAST(target AS decimal(32, 8))"

# Binning targets at this resolution and truncating the kernel at this many bandwidths
# keeps the error of every density value within 1% of the curve's peak.
_CELLS_PER_BANDWIDTH = 40
_KERNEL_RADIUS = 9


def summarize_target(
    labelled: DataFrame, threshold: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute the target's mean and range, and count values above 0, above ``threshold`` and below ``-threshold``."""
    return aggregate_by(
        with_columns(labelled, exact=_DECIMAL_TARGET),
        SPLIT_SERIES_KEYS,
        n_rows="count(*)",
        mean_target="avg(target)",
        min_target="min(target)",
        max_target="max(target)",
        n_positive="count_if(exact > 0)",
        n_above=f"count_if(exact > {threshold:f})",
        n_below=f"count_if(exact < -{threshold:f})",
    )


def compute_histogram(labelled: DataFrame, bins_per_unit: int = 10) -> DataFrame:
    """Compute the count and share of targets in each non-empty bin. Bin 0 starts at 0."""
    binned = with_columns(
        labelled, bin=f"bigint(floor({_DECIMAL_TARGET} * {bins_per_unit}))"
    )
    counts = aggregate_by(binned, [*SPLIT_SERIES_KEYS, "bin"], n_rows="count(*)")
    return with_columns(
        counts, share=f"n_rows / sum(n_rows) {window_clause(SPLIT_SERIES_KEYS)}"
    )


def compute_quantiles(labelled: DataFrame) -> DataFrame:
    """Compute approximate quantiles from a mergeable sketch, with a relative rank error of at most 1/10,000."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles = aggregate_by(
        labelled,
        SPLIT_SERIES_KEYS,
        n_rows="count(*)",
        found=f"percentile_approx(target, array({probabilities}))",
    )
    return quantiles.selectExpr(
        *SPLIT_SERIES_KEYS,
        "n_rows",
        *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def estimate_density(
    labelled: DataFrame, n_points: int = 200, min_spread: float = 1e-6
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid, using Scott's rule for the bandwidth.

    Groups whose target range is at most ``min_spread`` are omitted. Targets are first binned into
    narrow cells, so the cost of kernel evaluation scales with the number of cells rather than rows.
    """
    keys = list(SPLIT_SERIES_KEYS)
    targets = materialize(labelled.selectExpr(*keys, "target"))
    group_stats = aggregate_by(
        targets,
        keys,
        n="count(*)",
        lowest="min(target)",
        highest="max(target)",
        bandwidth="stddev_samp(target) * pow(count(*), -0.2)",
    ).filter(f"highest - lowest > {min_spread}")
    group_stats = broadcast_if_small(
        with_columns(group_stats, step=f"(highest - lowest) / {n_points - 1}")
    )

    binned = with_columns(
        targets.join(group_stats, keys),
        cell=f"floor((target - lowest) / bandwidth * {_CELLS_PER_BANDWIDTH})",
    )
    cells = aggregate_by(
        binned, [*keys, "cell"], weight="count(*)", centre="avg(target - lowest)"
    ).join(group_stats, keys)
    first_grid_index = (
        f"greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth) / step), 0)"
    )
    last_grid_index = (
        f"least(ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step), {n_points - 1})"
    )
    contributions = with_columns(
        cells,
        grid_no=f"explode(sequence(int({first_grid_index}), int({last_grid_index})))",
    )
    full_grid = with_columns(
        group_stats,
        grid_no=f"explode(sequence(0, {n_points - 1}))",
        weight="0",
        centre="0D",
    )
    kernel = "exp(-pow((grid_no * step - centre) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    return aggregate_by(
        contributions.drop("cell").unionByName(full_grid),
        [*keys, "grid_no"],
        x=f"max(IF(grid_no = {n_points - 1}, highest, lowest + grid_no * step))",
        density=f"sum(weight / n * {kernel})",
    )
