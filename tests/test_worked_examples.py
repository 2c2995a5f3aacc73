"""Small test cases with expected results computed by hand or in plain Python, independently of any SQL."""

from __future__ import annotations

from tests import by_hand, made_up
from tests.made_up import RULES, at, bar
from tests.support import assert_rows_equal
from tickloom.operators.feature_config import STANDARD_FEATURES
from tickloom.plans import features, training
from tickloom.schemas import BAR_KEY


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row), product_id="HOT-USD") for row in rows]


def test_baseline_forecasts(spark, tables):
    close_by_hour = {0: 10, 1: 20, 2: 30, 3: 15, 400: 40, 401: 10, 402: 11}
    tables.add(stored_bars=[bar(hour, close) for hour, close in close_by_hour.items()])
    expected = table(
        "start_time split target train_mean_forecast close_forecast moving_average_forecast",
        (at(0), "train", 100, 50, 10, 0),
        (at(3600), "train", 50, 50, 15, -25),
        (at(7200), "train", -50, 50, 20, -100 / 3),
        (at(400 * 3600), "test", -75, 50, 40, 0),
        (at(401 * 3600), "test", 10, 50, 25, 150),
    )
    assert_rows_equal(training.baseline_forecasts(spark, tables.dir), expected, BAR_KEY)


def test_horizon_backtest(spark, tables):
    # The forecasts for the first two bars are 0 and -25 percent at every horizon.
    tables.add(stored_bars=[bar(0, 10), bar(1, 20), bar(2, None), bar(3, 30)])
    expected = table(
        "horizon n_rows mae mape", (1, 2, 87.5, 100 * 87.5 / 75), (2, 1, 200, 100)
    )
    assert_rows_equal(
        training.horizon_backtest(spark, tables.dir), expected, ["horizon"]
    )


def test_forecast_metrics(spark, tables):
    # The targets are 100, -50 and null. One forecast is duplicated, one is null and one has no matching bar.
    forecasts = [(0, 90.0), (0, 90.0), (1, None), (2, 5.0), (9, 5.0)]
    forecast_log = table(
        "run_id model split start_time forecast",
        *((7, "linear", "test", at(3600 * hour), value) for hour, value in forecasts),
    )
    tables.add(
        stored_bars=[bar(0, 10), bar(1, 20), bar(2, 10)], forecast_log=forecast_log
    )
    expected = table(
        "run_id model split n_targets n_scored mae mape",
        (7, "linear", "test", 2, 1, 10, 100 * 10 / 75),
    )
    assert_rows_equal(
        training.forecast_metrics(spark, tables.dir), expected, ["run_id"]
    )


def test_trades_to_features(spark, tables):
    trades = made_up.trades(600, seed=6)
    closed_bars = sorted(
        by_hand.build_tick_bars(
            by_hand.filter_valid_trades(trades, "tick imbalance", **RULES)
        ),
        key=lambda row: row["trade_seq"],
    )
    stored_bars_by_key = {
        (row["product_id"], row["start_time"]): by_hand.stored(row)
        for row in closed_bars
    }
    expected = [
        row
        for row in by_hand.compute_features(
            stored_bars_by_key.values(), STANDARD_FEATURES.to_json()
        )
        if None not in row.values()
    ]
    assert_rows_equal(
        features.trades_to_features(spark, tables.add(trades=trades, **RULES).dir),
        expected,
        BAR_KEY,
    )
