"""Feature configurations: which indicators to compute, in which order and with which periods."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

logger = logging.getLogger(__name__)

# Maps each entry name to (feature column template, period parameter name, default period).
# These names are persisted in the configurations stored in the model registry.
FEATURE_SPECS: dict[str, tuple[str, str | None, int | None]] = {
    "pct_change": ("pct_change", "n_bars", 1),
    "log_return": ("log_return_{}", "n_bars", 1),
    "rsi_indicator": ("rsi_{}", "rsi_timeperiod", 14),
    "momentum_indicator": ("momentum_{}", "momentum_timeperiod", 14),
    "volatility_indicator": ("volatility_{}", "volatility_timeperiod", 14),
    "cumulative_price_change": ("cumulative_price_change", None, None),
    "high_low_pct_range": ("high_low_pct", None, None),
    "vwap": ("vwap", None, None),
    "average_trade_size": ("average_trade_size", None, None),
    "accumulation_distribution_index": ("adi", None, None),
    "moving_average": ("moving_avg_{}", "window", 10),
    "ema": ("ema_{}", "window", 10),
    "skewness": ("skewness", "window", 10),
    "kurtosis": ("kurtosis", "window", 10),
}
# The calendar entry's "timeperiod" parameter selects its feature column.
CALENDAR_ENTRY = "temporal_features"
CALENDAR_PERIODS = {
    "week day": "weekday",
    "month day": "month_day",
    "hour": "hour",
    "minute": "minute",
}


@dataclass(frozen=True)
class Feature:
    """A feature column to compute. ``change_period`` is the period of the preceding ``pct_change`` entry."""

    column: str
    kind: str
    period: int | None = None
    change_period: int = 1


@dataclass(frozen=True)
class FeatureConfig:
    """An ordered list of feature entries, each pairing a name with one parameter mapping or a list of them."""

    entries: tuple[tuple[str, Any], ...]

    @classmethod
    def of(cls, entries: Mapping[str, Any]) -> FeatureConfig:
        """Create a configuration from a mapping, preserving its order."""
        return cls(tuple(entries.items()))

    @classmethod
    def from_json(cls, json_str: str) -> FeatureConfig:
        """Deserialise a stored configuration, whose keys are ``<position>_<name>`` in any order."""
        raw_config = json.loads(json_str)
        return cls(
            tuple(
                (key.partition("_")[2], raw_config[key]) for key in sorted(raw_config)
            )
        )

    def to_json(self) -> str:
        """Serialise to JSON, prefixing each key with its position so that entry order survives key reordering."""
        n_digits = max(2, len(str(len(self.entries) - 1)))
        return json.dumps(
            {
                f"{pos:0{n_digits}d}_{name}": value
                for pos, (name, value) in enumerate(self.entries)
            }
        )

    def only(self, *names: str) -> FeatureConfig:
        """Return a copy containing only the named entries."""
        return FeatureConfig(
            tuple(entry for entry in self.entries if entry[0] in names)
        )

    @cached_property
    def features(self) -> list[Feature]:
        """The features to compute. If a column is configured more than once, the last definition is used."""
        features_by_column: dict[str, Feature] = {}
        for name, parameters in self._calls():
            change_period = (
                features_by_column["pct_change"].period
                if "pct_change" in features_by_column
                else 1
            )
            if feature := _parse_feature(name, parameters, change_period):
                features_by_column[feature.column] = feature
        return list(features_by_column.values())

    @property
    def columns(self) -> list[str]:
        """The names of the feature columns."""
        return [feature.column for feature in self.features]

    @property
    def skipped(self) -> list[str]:
        """The entries that are skipped because their name or calendar period is unknown."""
        return [
            f"{name} {json.dumps(parameters)}"
            for name, parameters in self._calls()
            if not _parse_feature(name, parameters)
        ]

    def report_skipped(self) -> None:
        """Log a warning for each skipped entry."""
        for entry in self.skipped:
            logger.warning("Skipping the unknown feature entry %s.", entry)

    def _calls(self) -> Iterator[tuple[str, Mapping[str, Any]]]:
        for name, value in self.entries:
            for parameters in value if isinstance(value, list) else [value]:
                yield name, parameters or {}


def _parse_feature(
    name: str, parameters: Mapping[str, Any], change_period: int = 1
) -> Feature | None:
    if name == CALENDAR_ENTRY:
        column = CALENDAR_PERIODS.get(parameters.get("timeperiod"))
        return Feature(column, kind=column) if column else None
    if name not in FEATURE_SPECS:
        return None
    column, period_param, default_period = FEATURE_SPECS[name]
    period = parameters.get(period_param, default_period)
    if period_param and (type(period) is not int or period < 1):
        raise ValueError(
            f"{name} needs a whole {period_param} of at least 1, not {period!r}."
        )
    return Feature(column.format(period), name, period, change_period)


# Default feature set for model training.
STANDARD_FEATURES = FeatureConfig.of(
    {
        "pct_change": [{"n_bars": 1}],
        CALENDAR_ENTRY: [{"timeperiod": period} for period in CALENDAR_PERIODS],
        "log_return": [{"n_bars": 1}, {"n_bars": 5}],
        "rsi_indicator": {"rsi_timeperiod": 14},
        "momentum_indicator": {"momentum_timeperiod": 14},
        "volatility_indicator": {"volatility_timeperiod": 14},
        "cumulative_price_change": {},
        "high_low_pct_range": {},
        "vwap": {},
        "average_trade_size": {},
        "accumulation_distribution_index": {},
        "moving_average": {"window": 3},
        "ema": {"window": 10},
        "skewness": {"window": 10},
        "kurtosis": {"window": 10},
    }
)
