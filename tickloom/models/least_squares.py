"""Least squares regression with product fixed effects, for any number of products.

Products are never one-hot encoded. Demeaning the rows within each product eliminates the fixed effects and leaves the
other weights unchanged (the Frisch-Waugh-Lovell theorem). Each product's effect is then recovered from its means.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import broadcast_if_small, with_columns, aggregate_by
from tickloom.operators.feature_config import CALENDAR_PERIODS
from tickloom.sources.files import Folder

_METADATA_FILE = "formula.json"
_EFFECTS_SCHEMA = "product_id string, effect double"


class Term(NamedTuple):
    """The ``weight`` of an input standardised with its training ``mean`` and ``scale``."""

    name: str
    mean: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearFormula:
    """A fitted linear model: an ``intercept``, weighted inputs and a table of per-product fixed ``effects``.

    The effects average 0 over the training rows, so an unseen product is treated as an average one.
    """

    intercept: float
    terms: tuple[Term, ...]
    effects: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearFormula:
        """Load a model written by :meth:`save`."""
        metadata = Folder(spark, path).read_record(_METADATA_FILE)
        effects = spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{path}/effects")
        return cls(
            metadata["intercept"],
            tuple(Term(**term) for term in metadata["terms"]),
            effects,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients and the fixed effects table to the model directory."""
        self.effects.write.parquet(f"{path}/effects")
        metadata = {
            "intercept": self.intercept,
            "terms": [term._asdict() for term in self.terms],
        }
        Folder(spark, path).write_record(_METADATA_FILE, metadata)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to a DataFrame that contains the model inputs."""
        joined = df.join(
            broadcast_if_small(self.effects.withColumnRenamed("effect", "_effect")),
            "product_id",
            "left",
        )
        forecast_expr = f"{self.intercept!r}D + coalesce(_effect, 0) + {_weighted_terms_expr(self.terms)}"
        return with_columns(joined, forecast=forecast_expr).select(
            *dict.fromkeys([*df.columns, "forecast"])
        )


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression on standardised inputs with one fixed effect per product.

    Calendar features are categorical and are excluded unless ``with_calendar`` is set. Prices
    and their averages are nearly collinear; ``jitter`` keeps the normal equations solvable and is
    far too small to act as regularisation.
    """

    with_calendar: bool = False
    jitter: float = 1e-11

    def fit(self, train_df: DataFrame, inputs: list[str], n_rows: int) -> LinearFormula:
        """Solve the normal equations in two passes over the data, shuffling only partial aggregates."""
        feature_names = [
            name
            for name in inputs
            if self.with_calendar or name not in CALENDAR_PERIODS.values()
        ]
        columns = [*feature_names, "target"]
        mean_exprs = ", ".join(f"avg(double({name}))" for name in columns)
        product_stats = broadcast_if_small(
            aggregate_by(
                train_df,
                ["product_id"],
                _rows="count(*)",
                _means=f"array({mean_exprs})",
            )
        )
        global_means = product_stats.selectExpr(
            *(f"sum(_rows * _means[{i}]) / {n_rows}" for i in range(len(columns)))
        ).first()

        product_deviations = ", ".join(
            f"{name} - _means[{i}]" for i, name in enumerate(columns)
        )
        global_deviations = ", ".join(
            f"{name} - {mean!r}D" for name, mean in zip(columns, global_means)
        )
        centred = train_df.join(product_stats, "product_id")
        centred = centred.selectExpr(
            f"array({product_deviations}) AS own",
            f"array({global_deviations}) AS whole",
        )
        # Compute one covariance matrix row per group to keep the generated code small.
        moments_df = aggregate_by(
            centred.selectExpr("*", "posexplode(own) AS (place, value)"),
            ["place"],
            variance="avg(whole[place] * whole[place])",
            **{f"with_{i}": f"avg(value * own[{i}])" for i in range(len(columns))},
        )
        moments = np.array(sorted(moments_df.collect()))[:-1]
        # Treat an input as constant if its variation is within floating-point rounding error.
        scales = np.where(
            moments[:, 1] > (1e-12 * np.array(global_means[:-1])) ** 2,
            np.sqrt(moments[:, 1]),
            np.inf,
        )
        gram_matrix = moments[:, 2:-1] / np.outer(
            scales, scales
        ) + self.jitter * np.identity(len(feature_names))
        weights = np.linalg.lstsq(gram_matrix, moments[:, -1] / scales, rcond=None)[0]

        all_terms = map(
            Term, feature_names, global_means, scales.tolist(), weights.tolist()
        )
        terms = tuple(term for term in all_terms if term.scale < np.inf)
        product_means = with_columns(
            product_stats, **{name: f"_means[{i}]" for i, name in enumerate(columns)}
        )
        effects = product_means.selectExpr(
            "product_id",
            f"target - {global_means[-1]!r}D - ({_weighted_terms_expr(terms)}) AS effect",
        )
        return LinearFormula(global_means[-1], terms, effects)


def _weighted_terms_expr(terms: tuple[Term, ...]) -> str:
    term_exprs = (
        f"{weight!r}D * (`{name}` - {mean!r}D) / {scale!r}D"
        for name, mean, scale, weight in terms
    )
    return " + ".join(term_exprs) or "0"
