"""Formula definitions for all features.

Insufficient history never produces a null: early bars use a partial window or a neutral default.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from tickloom.functions.times import utc_date, utc_hour, utc_minute
from tickloom.operators.feature_config import Feature
from tickloom.operators.formulas import BAR_NO, Formula
from tickloom.operators.series import Series
from tickloom.operators.smoothing import SmoothedAverage

# Fewer price changes than this would always give an extreme RSI, so it stays neutral unless a full period has elapsed.
RSI_MIN_CHANGES = 7
NEUTRAL_RSI = 50
# Fallback when there are too few returns to estimate kurtosis.
DEFAULT_KURTOSIS = 3
# Added to a bar's price range to avoid division by zero.
RANGE_PADDING = 1e-5

_MAX_LAGGED_COLUMNS = 24


def percent_change(before: str, after: str) -> str:
    """Return the SQL expression for the percent change between two prices."""
    return f"100 * ({after} / {before} - 1)"


def past_change(series: Series, n_bars: int) -> str:
    """Return the expression for the percent change in close over ``n_bars``, or 0 if history is too short."""
    return f"coalesce({percent_change(f'lag(close, {n_bars}) {series.in_order}', 'close')}, 0)"


def future_change(series: Series, n_bars: int) -> Formula:
    """Return the formula for the percent change to the close ``n_bars`` ahead, or null if the series ends first."""
    if n_bars < 1:
        raise ValueError("The horizon must be at least one bar.")
    return Formula(
        percent_change("close", f"lead(close, {n_bars}) {series.in_order}"),
        look_ahead=n_bars,
    )


def relative_strength(gain: str, movement: str, n_changes: str, period: int) -> str:
    """Return the RSI expression: gains as a percentage of total price movement, or 0 if there is no movement."""
    min_changes = min(RSI_MIN_CHANGES, period)
    return f"IF({n_changes} < {min_changes}, {NEUTRAL_RSI}, coalesce(100 * try_divide({gain}, {movement}), 0))"


def null_if_unchanged(rsi_expr: str, change: str, n_changes: str, period: int) -> str:
    """Null out the RSI where an unchanged close decays both averages equally, leaving their ratio the same.

    After thousands of such bars the averages underflow a double, so the RSI must be forward-filled instead.
    """
    return f"IF({period > 1} AND {n_changes} > {period} AND {change} = 0, NULL, {rsi_expr})"


def wilder_averages(
    period: int, change: str, n_changes: str
) -> tuple[SmoothedAverage, SmoothedAverage]:
    """Return Wilder's moving averages of gains and absolute movement, given each bar's price ``change``."""
    return (
        SmoothedAverage(
            f"_gain_{period}", f"greatest({change}, 0)", n_changes, period, 1 / period
        ),
        SmoothedAverage(
            f"_movement_{period}",
            f"coalesce(abs({change}), 0)",
            n_changes,
            period,
            1 / period,
        ),
    )


def exponential_average(period: int, n_bars: str) -> SmoothedAverage:
    """Return the exponential moving average of the close, seeded with a simple mean."""
    return SmoothedAverage(f"_ema_{period}", "close", n_bars, period, 2 / (period + 1))


def weighted_price(traded_amount: str, traded_volume: str) -> str:
    """Return the VWAP expression, which is null if the bar's volume is null or the traded volume is zero."""
    return f"IF(volume IS NULL, NULL, try_divide({traded_amount}, {traded_volume}))"


def _lagged_close(series: Series, n_bars: int) -> str:
    """Return the expression for the close ``n_bars`` ago, falling back to the first close."""
    return f"coalesce(lag(close, {n_bars}) {series.in_order}, first(close) {series.so_far()})"


def _pct_change(series: Series, feature: Feature) -> Formula:
    return Formula(past_change(series, feature.period), feature.period)


def _log_return(series: Series, feature: Feature) -> Formula:
    return Formula(
        f"ln(close / {_lagged_close(series, feature.period)})", feature.period
    )


def _momentum(series: Series, feature: Feature) -> Formula:
    return Formula(f"close - {_lagged_close(series, feature.period)}", feature.period)


def _moving_average(series: Series, feature: Feature) -> Formula:
    return Formula(f"avg(close) {series.last(feature.period)}", feature.period)


def _volatility(series: Series, feature: Feature) -> Formula:
    change_column = f"_pct_change_{feature.change_period}"
    return Formula(
        f"coalesce(stddev_samp(IF({BAR_NO} > 0, {change_column}, NULL)) {series.last(feature.period)}, 0)",
        feature.period + feature.change_period,
        inputs={change_column: past_change(series, feature.change_period)},
    )


def _rsi(series: Series, feature: Feature) -> Formula:
    gain, movement = wilder_averages(feature.period, "_change", BAR_NO)
    rsi_expr = relative_strength(
        gain.value(series, BAR_NO),
        movement.value(series, BAR_NO),
        BAR_NO,
        feature.period,
    )
    can_underflow = gain.can_vanish(series.longest)
    return Formula(
        (
            null_if_unchanged(rsi_expr, "_change", BAR_NO, feature.period)
            if can_underflow
            else rsi_expr
        ),
        gain.look_back + 1,
        inputs={"_change": f"close - lag(close) {series.in_order}"},
        helpers=gain.helpers(series, BAR_NO) | movement.helpers(series, BAR_NO),
        holds=can_underflow,
    )


def _ema(series: Series, feature: Feature) -> Formula:
    average = exponential_average(feature.period, f"({BAR_NO} + 1)")
    return Formula(
        average.value(series, BAR_NO),
        average.look_back,
        helpers=average.helpers(series, BAR_NO),
    )


def _vwap(series: Series, feature: Feature) -> Formula:
    return Formula(
        weighted_price(series.running_sum("_amount"), series.running_sum("_volume")),
        summed={"_amount": "close * volume", "_volume": "volume"},
    )


def _standardized_moment(series: Series, period: int, power: int) -> Formula:
    """Return the formula for the rolling third or fourth standardised moment of log returns; null if all are equal.

    The first bar contributes a return of 0. Spark's built-in aggregates recompute the window for every row
    and are several times slower than sums over lagged columns, so they are used only for long periods.
    """
    inputs = {"_log_return": f"ln(close / {_lagged_close(series, 1)})"}
    returns_over_window = f"(_log_return) {series.last(period)}"
    if period > _MAX_LAGGED_COLUMNS:
        return Formula(
            (
                f"skewness{returns_over_window}"
                if power == 3
                else f"(kurtosis{returns_over_window} + 3)"
            ),
            period,
            inputs=inputs,
        )

    mean = f"_mean_return_{period}"
    n = _window_size(period)
    lags = {
        f"_log_return_lag_{offset}": f"lag(_log_return, {offset}) {series.in_order}"
        for offset in range(period)
    }
    deviations = {f"{lag}_off_{period}": f"coalesce({lag} - {mean}, 0)" for lag in lags}
    sum_squares, sum_powers = (
        " + ".join(" * ".join([name] * exponent) for name in deviations)
        for exponent in (2, power)
    )
    has_variance = " OR ".join(f"{lag} != _log_return" for lag in lags)
    return Formula(
        f"CASE WHEN {has_variance} THEN try_divide(({sum_powers}) / {n}, pow(({sum_squares}) / {n}, {power / 2}D)) END",
        period,
        inputs=inputs,
        helpers={mean: f"avg{returns_over_window}", **lags},
        terms=deviations,
    )


def _window_size(period: int) -> str:
    return f"least({BAR_NO} + 1, {period})"


def _skewness(series: Series, feature: Feature) -> Formula:
    moment = _standardized_moment(series, feature.period, 3)
    n = _window_size(feature.period)
    unbiased = f"sqrt({n} * ({n} - 1)) / ({n} - 2) * {moment.value}"
    return replace(moment, value=f"IF({n} < 3, 0, coalesce({unbiased}, 0))")


def _kurtosis(series: Series, feature: Feature) -> Formula:
    moment = _standardized_moment(series, feature.period, 4)
    n = _window_size(feature.period)
    unbiased = (
        f"({n} - 1) / (({n} - 2) * ({n} - 3)) * (({n} + 1) * ({moment.value} - 3) + 6)"
    )
    return replace(
        moment, value=f"IF({n} < 4, {DEFAULT_KURTOSIS}, coalesce({unbiased}, 0))"
    )


_SERIES_FORMULAS: dict[str, Callable[[Series, Feature], Formula]] = {
    "pct_change": _pct_change,
    "log_return": _log_return,
    "rsi_indicator": _rsi,
    "momentum_indicator": _momentum,
    "volatility_indicator": _volatility,
    "vwap": _vwap,
    "moving_average": _moving_average,
    "ema": _ema,
    "skewness": _skewness,
    "kurtosis": _kurtosis,
}

# Features computed from a single bar, without a window.
PER_BAR_EXPRS = {
    "cumulative_price_change": "try_divide(close - open, open)",
    "high_low_pct_range": "try_divide(high - low, low)",
    "average_trade_size": "try_divide(volume, abs(double(tick_imbalance)))",
    "accumulation_distribution_index": (
        f"try_divide(((close - low) - (high - close)) * volume, high - low + {RANGE_PADDING})"
    ),
    "weekday": f"weekday({utc_date('end_time')})",
    "month_day": f"dayofmonth({utc_date('end_time')})",
    "hour": utc_hour("end_time"),
    "minute": utc_minute("end_time"),
}


def build_feature_formula(feature: Feature, series: Series) -> Formula:
    """Build the formula for a feature over the given series."""
    if feature.kind in PER_BAR_EXPRS:
        return Formula(PER_BAR_EXPRS[feature.kind])
    return _SERIES_FORMULAS[feature.kind](series, feature)
