"""Tests for feature computation, checked against bar-by-bar reference implementations."""

from __future__ import annotations

import json
import statistics

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, made_up
from tests.made_up import bar, bar_messages, make_model_version, make_online_lists
from tests.support import assert_rows_equal, column, make_df, split_rows, collect_rows
from tickloom.dataframes import with_columns, materialize
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.features import bar_series, with_features
from tickloom.operators.running_indicators import RunningIndicators
from tickloom.plans import features
from tickloom.schemas import BAR_KEY, STORED_BAR_SCHEMA

BARS = made_up.bars(400)
STANDARD_CONFIG_JSON = STANDARD_FEATURES.to_json()
CUSTOM_CONFIG = FeatureConfig.of(
    {
        "pct_change": [{"n_bars": 1}, {"n_bars": 3}],
        "temporal_features": [{"timeperiod": "hour"}, {"timeperiod": "season"}],
        "volatility_indicator": [
            {"volatility_timeperiod": 1},
            {"volatility_timeperiod": 6},
        ],
        "tide_gauge": {"window": 4},
        "log_return": {"n_bars": 8},
        "momentum_indicator": {"momentum_timeperiod": 2},
        "moving_average": {"window": 7},
        "ema": {"window": 1},
        "rsi_indicator": {"rsi_timeperiod": 1},
        "vwap": {},
        "skewness": [{"window": 20}, {"window": 5}],
        "kurtosis": {"window": 6},
    }
)


def make_long_series(spark, num_bars: int):
    """Generate bars for one product, with a constant price for the first 400 of every 1,000 bars."""
    return spark.range(num_bars).selectExpr(
        "'HOT-USD' AS product_id",
        "timestamp_seconds(id) AS start_time",
        "timestamp_seconds(id) AS end_time",
        "IF(id % 1000 < 400, 100, 100 + sin(id) + sin(id * id) / 3) AS close",
        "double(id % 7) AS volume",
    )


def test_rsi_and_ema_match_known_values(spark):
    closes = [10, 11, 10.5, 11.5, 12, 11, 11.5, 12.5, 12, 13, 12.5, 13.5]
    config = FeatureConfig.of(
        {"rsi_indicator": {"rsi_timeperiod": 8}, "ema": {"window": 3}}
    )
    result = with_features(
        make_df(spark, map(bar, range(12), closes), STORED_BAR_SCHEMA), config
    )
    expected_rsi = [50] * 7 + [72.727273, 66.666667, 72, 65.968586, 71.437539]
    expected_ema = [
        10,
        10.5,
        10.5,
        11,
        11.5,
        11.25,
        11.375,
        11.9375,
        11.96875,
        12.484375,
        12.492188,
        12.996094,
    ]
    assert column(result, "rsi_8", "start_time") == pytest.approx(
        expected_rsi, abs=1e-6
    )
    assert column(result, "ema_3", "start_time") == pytest.approx(
        expected_ema, abs=1e-6
    )


def test_rows_with_nulls_are_dropped_after_features_are_computed(spark, tables):
    expected = [
        row
        for row in by_hand.compute_features(BARS, STANDARD_CONFIG_JSON)
        if None not in row.values()
    ]
    assert_rows_equal(
        features.feature_matrix(spark, tables.add(stored_bars=BARS).dir),
        expected,
        BAR_KEY,
    )


def test_features_use_registered_model_config(spark, tables, either_layout, caplog):
    versions = [
        make_model_version("2.9.0", {}, CUSTOM_CONFIG, status="staging"),
        make_model_version("2.10.0", {}, status="staging"),
    ]
    result = features.configured_features(
        spark, tables.add(stored_bars=BARS, model_versions=versions).dir
    )
    assert_rows_equal(
        result,
        by_hand.compute_long_features(BARS, CUSTOM_CONFIG.to_json()),
        [*BAR_KEY, "feature"],
    )
    assert "tide_gauge" in caplog.text and "season" in caplog.text


@pytest.mark.parametrize("window", [1, 4, 40])
def test_skewness_and_kurtosis_over_short_and_long_windows(spark, window):
    config = FeatureConfig.of(
        {"skewness": {"window": window}, "kurtosis": {"window": window}}
    )
    bars = BARS + [bar(i, 2.0**i, product_id="DOUBLING") for i in range(50)]
    result = with_features(make_df(spark, bars, STORED_BAR_SCHEMA), config)
    assert_rows_equal(result, by_hand.compute_features(bars, config.to_json()), BAR_KEY)


def test_features_are_empty_without_registered_model(spark, tables):
    result = features.configured_features(
        spark, tables.add(stored_bars=BARS, model_versions=[]).dir
    )
    assert result.isEmpty() and result.columns == [*BAR_KEY, "feature", "feature_value"]


def test_smoothing_continues_across_span_boundaries(spark, cut_series):
    bars_df = make_long_series(spark, 70_000)
    config = FeatureConfig.of(
        {
            "rsi_indicator": [{"rsi_timeperiod": 2}, {"rsi_timeperiod": 14}],
            "ema": {"window": 10},
            "vwap": {},
        }
    )
    assert bar_series(bars_df).is_cut
    assert_rows_equal(
        with_features(bars_df, config),
        by_hand.compute_features(collect_rows(bars_df), config.to_json()),
        BAR_KEY,
    )


def test_indicator_state_carries_over_to_multi_span_batch(spark, cut_series):
    bars_df = make_long_series(spark, 9000).selectExpr(
        "*", "unix_seconds(start_time) AS seq", "0L AS pos"
    )
    indicators = RunningIndicators(rsi_period=2, ema_period=3)
    state_df = indicators.carried_state(
        indicators.extend(bars_df.filter("seq < 1200"))
    ).checkpoint()
    result = (
        indicators.extend(bars_df.filter("seq >= 1200"), state_df)
        .filter("is_new")
        .select("seq", *indicators.columns)
    )
    entries = {
        "pct_change": {"n_bars": 1},
        "rsi_indicator": {"rsi_timeperiod": 2},
        "ema": {"window": 3},
        "vwap": {},
    }
    assert_rows_equal(
        result,
        by_hand.compute_features(
            collect_rows(bars_df), FeatureConfig.of(entries).to_json()
        )[1200:],
        ["seq"],
    )


def test_rsi_stays_constant_over_long_run_of_unchanged_closes(spark, either_layout):
    initial_closes = [10 + i * 7 % 5 for i in range(40)]
    close_expr = f"CASE WHEN id < 40 THEN 10 + id * 7 % 5 WHEN id < 40000 THEN {initial_closes[-1]} ELSE 99 END"
    bars_df = spark.range(40_002).selectExpr(
        "'A' AS product_id", f"double({close_expr}) AS close", "id AS seq", "0L AS pos"
    )
    bars_df = with_columns(
        bars_df,
        volume="1D",
        start_time="timestamp_seconds(seq)",
        end_time="timestamp_seconds(seq)",
    )
    initial_rsi = [
        row["rsi_14"]
        for row in by_hand.compute_features(
            [bar(*args) for args in enumerate(initial_closes)], STANDARD_CONFIG_JSON
        )
    ]
    expected = pytest.approx(initial_rsi + initial_rsi[-1:] * 39_960 + [100, 100])
    assert (
        column(
            with_features(bars_df, STANDARD_FEATURES.only("rsi_indicator")),
            "rsi_14",
            "seq",
        )
        == expected
    )

    indicators = RunningIndicators()
    first_batch_df = materialize(indicators.extend(bars_df.filter("seq < 20000")))
    second_batch_df = indicators.extend(
        bars_df.filter("seq >= 20000"), indicators.carried_state(first_batch_df)
    ).filter("is_new")
    assert (
        column(first_batch_df.unionByName(second_batch_df), "rsi_14", "seq") == expected
    )


def test_indicator_stream_uses_first_version_of_each_bar(
    spark, tables, workspace, crash_before
):
    input_bars = made_up.with_duplicates_and_revisions(BARS[:150])
    messages = bar_messages(input_bars)
    first_batch, second_batch, third_batch = split_rows(messages, 5, 120)
    features.indicator_stream(
        spark, tables.add(bar_messages=first_batch).dir, workspace
    )
    crash_before("running_values")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        features.indicator_stream(
            spark, tables.add(bar_messages=second_batch).dir, workspace
        )
    result = features.indicator_stream(
        spark, tables.add(bar_messages=third_batch).dir, workspace
    )

    priced_bars = (
        row | message
        for row, message in zip(input_bars, messages)
        if (row["close"] or 0) > 0
    )
    first_versions = [
        versions[0] for versions in by_hand.group_rows(priced_bars, *BAR_KEY).values()
    ]
    assert_rows_equal(
        result,
        by_hand.compute_features(
            first_versions, STANDARD_CONFIG_JSON, order=["message_seq"]
        ),
        ["message_seq"],
    )


def test_serving_features_use_last_complete_entry_in_list_order(spark, tables):
    entries = [
        bar(9, 12),
        bar(1, 0),
        bar(5, 11),
        bar(3, 13),
        bar(7, 14, open=None),
        bar(1, None, product_id="B"),
    ]
    expected = by_hand.compute_features(entries, STANDARD_CONFIG_JSON, order=())[2:3]
    result = features.serving_features(
        spark, tables.add(online_bars=make_online_lists(entries)).dir
    )
    assert_rows_equal(result, expected, BAR_KEY)


def test_serving_skew_compares_full_history_with_last_14_bars(spark, tables):
    expected = []
    for product_id, series in by_hand.group_priced_bars(BARS).items():
        offline_features = by_hand.features(series, STANDARD_CONFIG_JSON)
        pairs = [
            (
                offline_features[i],
                by_hand.features(series[i - 13 : i + 1], STANDARD_CONFIG_JSON)[-1],
            )
            for i in range(14, len(series))
        ]
        gaps = {
            gap_col: statistics.fmean(
                abs(offline[feature] - online[feature])
                for offline, online in pairs
                if online[feature] is not None
            )
            for gap_col, feature in {
                "rsi_gap": "rsi_14",
                "ema_gap": "ema_10",
                "vwap_gap": "vwap",
            }.items()
        }
        expected.append({"product_id": product_id, "n_bars": len(pairs), **gaps})
    assert_rows_equal(
        features.serving_skew(spark, tables.add(stored_bars=BARS).dir),
        expected,
        ["product_id"],
    )


def test_json_round_trip_preserves_order_of_large_config():
    config = FeatureConfig(
        tuple(("moving_average", {"window": window}) for window in range(1, 151))
    )
    reversed_json = json.dumps(dict(reversed(json.loads(config.to_json()).items())))
    assert FeatureConfig.from_json(reversed_json) == config


def test_volatility_uses_preceding_pct_change_period():
    entries = (
        ("pct_change", {"n_bars": 2}),
        ("volatility_indicator", {}),
        ("pct_change", {"n_bars": 5}),
    )
    pct_change, volatility = FeatureConfig(entries).features
    assert (pct_change.period, volatility.column, volatility.change_period) == (
        5,
        "volatility_14",
        2,
    )


@pytest.mark.parametrize("window", [0, 2.5, "3; DROP", None])
def test_rejects_invalid_periods(window):
    with pytest.raises(ValueError, match="window"):
        FeatureConfig.of({"ema": {"window": window}}).report_skipped()
