"""Model registry that tracks the versions of named models and resolves which one is served."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, single_row_df, aggregate_by
from tickloom.models.challengers import FittedModel
from tickloom.operators.feature_config import FeatureConfig
from tickloom.schemas import MODEL_VERSION_SCHEMA, Columns
from tickloom.sources.batch_tables import SHORT_COMPACTION_INTERVAL, KeyedTable

DEFAULT_MODEL_NAME = "next_bar_return"
DEVELOPMENT = "development"
STAGING = "staging"
PRODUCTION = "production"
STATUSES = (DEVELOPMENT, STAGING, PRODUCTION)

# Forecast horizon of versions that are registered as inline coefficients.
NEXT_BAR_HORIZON = 1

# A version stores either inline coefficients (intercept and weights) or the path of a saved model.
REGISTERED_VERSION: Columns = {**MODEL_VERSION_SCHEMA, "model_path": "string"}

_VERSION_PARTS_EXPR = (
    "transform(split(version, '[.]'), part -> try_cast(part AS bigint))"
)


class Predictor(Protocol):
    """A model that forecasts the percent change over ``horizon`` bars from a feature row."""

    features: FeatureConfig
    horizon: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to complete feature rows."""


@dataclass(frozen=True)
class WeightedSum:
    """A linear model defined by an intercept and one weight per feature."""

    intercept: float
    weights: tuple[tuple[str, float], ...]
    features: FeatureConfig
    horizon: int = NEXT_BAR_HORIZON

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to complete feature rows."""
        if missing_features := [
            feature for feature, _ in self.weights if feature not in df.columns
        ]:
            raise ValueError(
                f"The model weighs features that it is not configured to have: {missing_features}."
            )
        return with_columns(
            df, forecast=weighted_sum_expr(self.intercept, self.weights)
        )


@dataclass(frozen=True)
class ServedModel:
    """The version served for a given model name and status."""

    version: str
    predictor: Predictor


def weighted_sum_expr(intercept: float, weights: Iterable[tuple[str, float]]) -> str:
    """Build the SQL expression that evaluates a linear model on its feature columns."""
    return " + ".join(
        [
            _double_literal(intercept),
            *(
                f"{_double_literal(weight)} * `{feature}`"
                for feature, weight in weights
            ),
        ]
    )


def load_served_model(
    versions: DataFrame,
    name: str = DEFAULT_MODEL_NAME,
    status: str = PRODUCTION,
    by_number: bool = False,
) -> ServedModel | None:
    """Load the highest version with the given name and status, or return ``None`` if there is none.

    Versions are compared lexicographically, so 2.9.0 ranks above 2.10.0, unless ``by_number`` is set.
    """
    sort_key = F.expr(_VERSION_PARTS_EXPR if by_number else "version")
    row = filter_by_status(versions, name, status).orderBy(sort_key.desc()).first()
    return (
        None
        if row is None
        else ServedModel(row.version, _load_predictor(versions.sparkSession, row))
    )


def served_horizon(model: ServedModel | None) -> int:
    """Return the only forecast horizon that can be served."""
    return model.predictor.horizon if model else NEXT_BAR_HORIZON


def filter_by_status(versions: DataFrame, name: str, status: str) -> DataFrame:
    """Return the versions whose model name and status match exactly."""
    return versions.filter((F.col("model_name") == name) & (F.col("status") == status))


def served_feature_entries(versions: DataFrame) -> DataFrame:
    """Return the served version and its feature entries in stored order, per model name and status.

    ``newest_version`` is the version that would be served if versions were compared numerically.
    """
    served = aggregate_by(
        versions.filter("status IS NOT NULL"),
        ["model_name", "status"],
        served_version="max(version)",
        newest_version=f"max_by(version, struct({_VERSION_PARTS_EXPR}, version))",
        experiment_key="max_by(experiment_key, version)",
        config="try_cast(try_parse_json(max_by(feature_config, version)) AS map<string, variant>)",
    )
    return served.selectExpr(
        "*", "posexplode(sort_array(map_keys(config))) AS (pos, entry)"
    ).selectExpr(
        "model_name",
        "status",
        "pos",
        "served_version",
        "newest_version",
        "experiment_key",
        "substring(entry, instr(entry, '_') + 1) AS entry_name",
        "coalesce(array_size(try_cast(config[entry] AS array<variant>)), 1) AS n_calls",
    )


class Registry:
    """A table of the model versions registered by training runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = KeyedTable(
            spark,
            path,
            REGISTERED_VERSION,
            ["model_name", "version"],
            SHORT_COMPACTION_INTERVAL,
        )

    def versions(self) -> DataFrame:
        """Return all versions of all models."""
        return self._table.read()

    def register(
        self, name: str, experiment_key: str, features: FeatureConfig, model_path: str
    ) -> str:
        """Register a saved model as the next major version of ``name``, with development status."""
        existing_versions = self.versions().filter(F.col("model_name") == name)
        next_major = existing_versions.selectExpr(
            f"coalesce(max({_VERSION_PARTS_EXPR}[0]), 0) + 1"
        ).first()[0]
        version = f"{next_major}.0.0"
        version_df = single_row_df(
            self.spark,
            model_name=name,
            version=version,
            status=DEVELOPMENT,
            experiment_key=experiment_key,
            feature_config=features.to_json(),
            intercept=None,
            weights=None,
            model_path=model_path,
        )
        self._table.upsert(version_df, uuid.uuid4().hex)
        return version

    def set_status(self, name: str, version: str, status: str) -> None:
        """Promote or demote a version by updating its status."""
        if status not in STATUSES:
            raise ValueError(f"The status must be one of {STATUSES}, not {status!r}.")
        version_df = self.versions().filter(
            (F.col("model_name") == name) & (F.col("version") == version)
        )
        if version_df.isEmpty():
            raise LookupError(f"The registry has no version {version} of {name}.")
        self._table.upsert(
            version_df.withColumn("status", F.lit(status)), uuid.uuid4().hex
        )


def _load_predictor(spark: SparkSession, row: Row) -> Predictor:
    if model_path := row.asDict().get("model_path"):
        return FittedModel.load(spark, model_path)
    features = FeatureConfig.from_json(row.feature_config)
    features.report_skipped()
    return WeightedSum(row.intercept, tuple(map(tuple, row.weights)), features)


def _double_literal(value: float | None) -> str:
    return "NULL" if value is None else f"double('{value!r}')"
