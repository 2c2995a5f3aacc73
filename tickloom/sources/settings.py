"""Read and validate JSON or YAML settings files."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades import VALID_THRESHOLD_CONDITIONS
from tickloom.schemas import EXCHANGES
from tickloom.sources.files import Folder

_BAR_SETTINGS_SCHEMA = pa.schema(
    {"product_id": pa.string(), "bar_type": pa.string(), "threshold": pa.float64()}
)


def read_settings(path: Path) -> dict[str, Any]:
    """Read a settings file from the local file system."""
    return _parse_settings(path.name, path.read_text(encoding="utf-8"))


def read_shared_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a settings file from any file system that Spark can access."""
    parent_dir, _, filename = path.rpartition("/")
    return _parse_settings(
        filename, Folder(spark, parent_dir or ".").read_text(filename)
    )


def parse_bar_settings(spark: SparkSession, settings: Mapping[str, Any]) -> DataFrame:
    """Convert the configured bar thresholds to rows of the ``bar_settings`` table.

    The ``product_ids`` list has entries like ``{"coin": "BTC-USD", "aggregation": {"type": "volume", "interval": 5}}``.
    Raises ``ValueError`` for unknown types, intervals that are not finite numbers, and conflicting entries.
    """
    thresholds: dict[tuple[str, str], float] = {}
    for entry in settings["product_ids"]:
        product_id = entry["coin"]
        aggregation = entry["aggregation"]
        bar_type = aggregation.get("type")
        interval = aggregation.get("interval")
        if bar_type not in VALID_THRESHOLD_CONDITIONS:
            raise ValueError(
                f"The bar type of {product_id} must be one of {list(VALID_THRESHOLD_CONDITIONS)}, not {bar_type!r}."
            )
        if type(interval) not in (int, float) or not math.isfinite(interval):
            raise ValueError(
                f"The interval of {product_id} must be a number, not {interval!r}."
            )
        if thresholds.setdefault((product_id, bar_type), interval) != interval:
            raise ValueError(
                f"{product_id} has two different intervals of type {bar_type!r}."
            )
    rows = [
        dict(zip(_BAR_SETTINGS_SCHEMA.names, (*key, float(threshold))))
        for key, threshold in thresholds.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _BAR_SETTINGS_SCHEMA))


def get_symbols_by_exchange(settings: Mapping[str, Any]) -> dict[str, list[str]]:
    """Return the raw symbols in a producer's settings, keyed by the exchange name used in frames.

    The ``exchanges`` list has entries like ``{"name": "kraken", "product_ids": ["BTC/USD"]}``. Names are
    case-insensitive, and unknown names raise ``ValueError``.
    """
    canonical_names = {name.lower(): name for name in EXCHANGES}
    symbols_by_exchange = {}
    for entry in settings["exchanges"]:
        name, symbols = str(entry.get("name")).lower(), entry.get("product_ids")
        if name not in canonical_names:
            raise ValueError(
                f"An exchange must be named one of {list(canonical_names)}, not {entry.get('name')!r}."
            )
        if not isinstance(symbols, list) or not all(
            isinstance(symbol, str) for symbol in symbols
        ):
            raise ValueError(
                f"The product_ids of {name} must be a list of symbols, not {symbols!r}."
            )
        symbols_by_exchange.setdefault(canonical_names[name], []).extend(symbols)
    return symbols_by_exchange


def _parse_settings(filename: str, text: str) -> dict[str, Any]:
    if not filename.endswith((".yaml", ".yml")):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading YAML needs PyYAML; install it or use JSON."
        ) from error
    return yaml.safe_load(text)
