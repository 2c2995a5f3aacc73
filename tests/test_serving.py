"""Tests for serving registered models, both online and in point-in-time replay."""

from __future__ import annotations

import statistics

import pytest

from tests import by_hand, made_up
from tests.made_up import SYMBOL_MAP, at, bar, make_model_version
from tests.support import assert_rows_equal, column
from tickloom.models.registry import load_served_model
from tickloom.operators.feature_config import FeatureConfig
from tickloom.plans import features, stores_sql
from tickloom.sources.tables import read_table

BARS = made_up.bars(200, seed=5)
CONFIG = FeatureConfig.of(
    {"rsi_indicator": {"rsi_timeperiod": 9}, "ema": {"window": 6}, "vwap": {}}
)
SERVED_VERSION = make_model_version(
    "2.9.0", {"rsi_9": 0.01, "ema_6": -0.5, "vwap": 0.25, "ticks": 2.0}, CONFIG
)
VERSIONS = [
    SERVED_VERSION,
    make_model_version("2.10.0", {"close": 1.0}),
    make_model_version("3.0.0", {"close": 1.0}, status=None),
    make_model_version("3.0.0", {"close": 1.0}, model_name="Next_Bar_Return"),
]


def make_request(
    request_id: int, product_id: str | None, horizon: int | None = 1, second: float = 0
) -> dict:
    params = {"product_id": product_id, "prediction_horizon": horizon}
    return {"request_id": request_id, "requested_at": at(second), **params}


def reference_replay(
    requests: list[dict], bars: list[dict], version: dict
) -> list[dict]:
    bars_by_product = by_hand.group_priced_bars(bars)
    results_by_id = {}
    for request in requests:
        series = bars_by_product.get(request["product_id"], [])
        n_closed = sum(row["end_time"] <= request["requested_at"] for row in series)
        actual = (
            100 * (series[n_closed]["close"] / series[n_closed - 1]["close"] - 1)
            if 0 < n_closed < len(series)
            else None
        )
        null_prediction = {"bar_start_time": None, "predicted_pct_change": None}
        prediction = (
            by_hand.forecast(series[:n_closed][-14:], version) or null_prediction
        )
        results_by_id[request["request_id"]] = (
            request | prediction | {"actual_pct_change": actual}
        )
    return [row for row in results_by_id.values() if row["prediction_horizon"] == 1]


def test_versions_sort_lexicographically_unless_numeric_order_is_requested(
    spark, tables
):
    versions_df = read_table(
        spark, tables.add(model_versions=VERSIONS).dir, "model_versions"
    )
    assert (
        load_served_model(versions_df).version,
        load_served_model(versions_df, by_number=True).version,
    ) == ("2.9.0", "2.10.0")


def get_served_version(sample, status: str = "production") -> dict:
    candidates = by_hand.group_rows(
        sample.rows("model_versions"), "model_name", "status", order=["version"]
    )
    return candidates["next_bar_return", status][-1]


def get_online_lists(sample) -> dict[str, list[dict]]:
    entries = sample.sql(
        f"SELECT * EXCLUDE (pos) FROM ({stores_sql.ONLINE_STORE_READ}) ORDER BY pos"
    )
    return by_hand.group_rows(entries.to_pylist(), "product_id")


def test_staging_model_features_match_reference_on_sample_data(spark, sample):
    expected = by_hand.compute_long_features(
        sample.rows("stored_bars"),
        get_served_version(sample, "staging")["feature_config"],
    )
    assert_rows_equal(
        features.configured_features(spark, sample.dir),
        expected,
        ["product_id", "start_time", "feature"],
    )


def test_short_period_rsi_is_neutral_only_during_warmup(spark, tables):
    staging_version = make_model_version(
        "1.0.0",
        {},
        FeatureConfig.of({"rsi_indicator": {"rsi_timeperiod": 2}}),
        status="staging",
    )
    tables.add(
        stored_bars=[bar(i, close) for i, close in enumerate([10, 13, 12, 10])],
        model_versions=[staging_version],
    )
    result = features.configured_features(spark, tables.dir)
    assert column(result, "feature_value", "start_time") == pytest.approx(
        [50, 50, 75, 37.5]
    )
