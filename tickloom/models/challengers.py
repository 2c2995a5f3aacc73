"""Challenger models: least squares and gradient-boosted trees, each trained as one model across all products."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.boosting import BoostedTrees
from tickloom.models.least_squares import LeastSquares, LinearFormula
from tickloom.models.trees import Forest
from tickloom.operators.feature_config import FeatureConfig
from tickloom.operators.features import model_inputs
from tickloom.operators.labels import TRAIN
from tickloom.sources.files import Folder

T = TypeVar("T")

LINEAR = "linear"
BOOSTED_TREES = "boosted_trees"
CHALLENGERS = (LINEAR, BOOSTED_TREES)

#: The hyperparameters of one model type.
Challenger = LeastSquares | BoostedTrees
CHALLENGER_KINDS = {LINEAR: LeastSquares, BOOSTED_TREES: BoostedTrees}

_FORECASTERS = {LINEAR: LinearFormula, BOOSTED_TREES: Forest}
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with everything needed for scoring: product encoding, scaling, feature config and horizon."""

    forecaster: LinearFormula | Forest
    features: FeatureConfig
    horizon: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to rows that have no missing features."""
        return self.forecaster.predict(rows)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.forecaster.save(spark, path)
        model_type = next(
            name
            for name, forecaster_cls in _FORECASTERS.items()
            if isinstance(self.forecaster, forecaster_cls)
        )
        metadata = {
            "kind": model_type,
            "feature_config": self.features.to_json(),
            "horizon": self.horizon,
        }
        Folder(spark, path).write_record(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        """Load a saved model from its self-contained directory."""
        metadata = Folder(spark, path).read_record(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no completely saved model.")
        features = FeatureConfig.from_json(metadata["feature_config"])
        return cls(
            _FORECASTERS[metadata["kind"]].load(spark, path),
            features,
            metadata["horizon"],
        )


def parse_model_settings(settings_cls: type[T], params: Mapping[str, Any] | None) -> T:
    """Build a model's settings from a config file entry. Unknown keys raise ``ValueError``."""
    valid_keys = [field.name for field in fields(settings_cls)]
    if unknown_keys := sorted((params or {}).keys() - set(valid_keys)):
        raise ValueError(
            f"{settings_cls.__name__} has the settings {valid_keys}, but not {unknown_keys}."
        )
    return settings_cls(**(params or {}))


def fit_model(
    challenger: Challenger, rows: DataFrame, features: FeatureConfig, horizon: int = 1
) -> FittedModel:
    """Fit a model on the train split of ``rows``. An empty split yields an empty forest that forecasts no change."""
    train_df = rows.filter(f"split = '{TRAIN}'")
    n_rows = train_df.count()
    forecaster = (
        challenger.fit(train_df, model_inputs(features), n_rows)
        if n_rows
        else Forest(())
    )
    return FittedModel(forecaster, features, horizon)
