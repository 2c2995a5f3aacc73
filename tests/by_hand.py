"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import groupby, pairwise
from typing import Any

from tests.support import Row
from tickloom.schemas import BAR_SCHEMA, BAR_KEY, STORED_BAR_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def group_rows(
    rows: Iterable[Row], *keys: str, order: Iterable[str] = ()
) -> dict[Any, list[Row]]:
    """Group rows by key, sorting each group by the ``order`` columns."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def stored(bar: Row) -> Row:
    """Return a bar's ``BAR_SCHEMA`` fields plus its start and end times in epoch milliseconds."""
    since_epoch = {
        f"{bound}_timestamp_unix": bar[f"{bound}_time"] - EPOCH
        for bound in ("end", "start")
    }
    return {name: bar[name] for name in BAR_SCHEMA} | {
        name: delta // timedelta(milliseconds=1) for name, delta in since_epoch.items()
    }


def filter_valid_trades(
    trades: Iterable[Row], bar_type: str, symbol_map: list[Row], bar_settings: list[Row]
) -> list[Row]:
    """Return the valid trades for a bar type in arrival order, enriched with product ID and threshold."""
    products = {row["symbol"]: row["product_id"] for row in symbol_map}
    lower_bound = {"tick imbalance": 1, "volume": 0}[bar_type]
    thresholds = {
        row["product_id"]: row["threshold"]
        for row in bar_settings
        if row["bar_type"] == bar_type
    }
    return [
        trade
        | {
            "product_id": products[trade["symbol"]],
            "threshold": thresholds[products[trade["symbol"]]],
        }
        for trade in sorted(trades, key=lambda trade: trade["trade_seq"])
        if thresholds.get(products.get(trade["symbol"]), 0) > lower_bound
        and trade["side"] in ("buy", "sell")
        and (trade["price"] or 0) > 0
        and (trade["volume"] or 0) > 0
        and trade["ts"]
    ]


def _trade_sign(trade: Row) -> int:
    return 1 if trade["side"] == "buy" else -1


def _round_to_four_places(value: float) -> float:
    return float(
        Decimal(repr(round(value, 9))).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
    )


def split_at_imbalance(trades: list[Row]) -> tuple[list[list[Row]], list[Row]]:
    """Split one series into the trades of each closed bar and the trades of the open bar."""
    closed_bars, open_bar, imbalance = [], [], 0
    for trade in trades:
        imbalance += _trade_sign(trade)
        open_bar.append(trade | {"imbalance": imbalance, "bar_seq": len(closed_bars)})
        if abs(imbalance) >= trade["threshold"]:
            closed_bars.append(open_bar)
            open_bar, imbalance = [], 0
    return closed_bars, open_bar


def compute_ohlc(trades: list[Row]) -> Row:
    """Return the OHLC prices and the start and end times of the given trades."""
    return {
        "open": trades[0]["price"],
        "high": max(trade["price"] for trade in trades),
        "low": min(trade["price"] for trade in trades),
        "close": trades[-1]["price"],
        "start_time": trades[0]["ts"],
        "end_time": trades[-1]["ts"],
    }


def build_tick_bars(
    trades: list[Row], key: str = "symbol", order: Iterable[str] = ("trade_seq",)
) -> Iterator[Row]:
    """Yield closed tick-imbalance bars, with all metrics, from valid trades."""
    for series in group_rows(trades, key, order=order).values():
        previous_end = None
        for bar_trades in split_at_imbalance(series)[0]:
            first, last = bar_trades[0], bar_trades[-1]
            seconds = (last["ts"] - first["ts"]).total_seconds()
            runs = [sum(run) for _, run in groupby(map(_trade_sign, bar_trades))]
            yield compute_ohlc(bar_trades) | {
                **{
                    name: last[name]
                    for name in ("symbol", "product_id", "bar_seq", "trade_seq")
                },
                "volume": _round_to_four_places(
                    math.fsum(trade["volume"] for trade in bar_trades)
                ),
                "cumulative_trade_amount": _round_to_four_places(
                    math.fsum(t["price"] * t["volume"] for t in bar_trades)
                ),
                "tick_imbalance": last["imbalance"],
                "ticks": len(bar_trades),
                "net_buy_ratio": _round_to_four_places(
                    last["imbalance"] / len(bar_trades)
                ),
                "bar_formation_time_seconds": _round_to_four_places(seconds),
                "trade_intensity": (
                    _round_to_four_places(len(bar_trades) / seconds)
                    if seconds > 0
                    else 0
                ),
                "max_buy_run": max(*runs, 0),
                "max_sell_run": -min(*runs, 0),
                "price_volatility": _round_to_four_places(
                    statistics.pstdev(trade["price"] for trade in bar_trades)
                ),
                "inter_bar_gap_seconds": (
                    first["ts"] - (previous_end or first["ts"])
                ).total_seconds(),
                "n_exchanges": len(
                    {trade["exchange"] for trade in bar_trades} - {None}
                ),
            }
            previous_end = last["ts"]


def volume_bars(trades: list[Row]) -> Iterator[Row]:
    """Yield complete volume bars from valid trades, carrying excess volume over to the next bar."""
    for product, series in group_rows(trades, "product_id").items():
        threshold = Decimal(repr(series[0]["threshold"]))
        bar_trades = []
        remaining_volume = threshold
        bar_seq = 0
        for trade in series:
            bar_trades.append(trade)
            remaining_volume -= Decimal(repr(trade["volume"]))
            while remaining_volume <= 0:
                yield compute_ohlc(bar_trades) | {
                    "product_id": product,
                    "bar_seq": bar_seq,
                    "volume": float(threshold),
                }
                bar_trades = [trade]
                remaining_volume = remaining_volume + threshold
                bar_seq = bar_seq + 1


def split_late_trades(
    trades: list[Row], tolerance: timedelta = timedelta(minutes=10)
) -> tuple[list[Row], list[Row]]:
    """Split valid trades into on-time and late trades using a per-symbol watermark."""
    max_event_time, on_time, late = {}, [], []
    for trade in trades:
        max_event_time[trade["symbol"]] = max(
            max_event_time.get(trade["symbol"], trade["ts"]), trade["ts"]
        )
        (
            late
            if max_event_time[trade["symbol"]] - trade["ts"] > tolerance
            else on_time
        ).append(trade)
    return on_time, late


def try_append_bar(online_lists: dict[str, list[Row]], bar: Row) -> bool:
    """Append a bar to its product's online list unless already present. Return whether it was appended."""
    entries = online_lists.setdefault(bar["product_id"], [])
    if stored(bar) in entries:
        return False
    entries[:] = [*entries, stored(bar)][-14:]
    return True


def compute_online_entries(
    existing_entries: list[Row], incoming_bars: Iterable[Row]
) -> list[Row]:
    """Return the online store entries after applying all incoming bars."""
    online_lists = group_rows(existing_entries, "product_id")
    for bar in incoming_bars:
        try_append_bar(online_lists, bar)
    return [
        entry | {"pos": pos}
        for entries in online_lists.values()
        for pos, entry in enumerate(entries)
    ]


def group_priced_bars(
    bars: Iterable[Row], order: Iterable[str] = ("end_time", "start_time")
) -> dict[str, list[Row]]:
    """Group bars with a positive close price by product."""
    return group_rows(
        (bar for bar in bars if (bar["close"] or 0) > 0), "product_id", order=order
    )


def exponential_moving_average(
    values: Iterable[float], period: int, alpha: float
) -> list[float]:
    """Compute an EMA, seeded with the cumulative mean of the first ``period`` values."""
    averages = [0.0]
    for count, value in enumerate(values, 1):
        weight = 1 / count if count <= period else alpha
        averages.append(averages[-1] * (1 - weight) + value * weight)
    return averages[1:]


def rsi(closes: list[float], period: int) -> list[float]:
    """Compute Wilder's relative strength index."""
    changes = [current - previous for previous, current in pairwise(closes)]
    gains = exponential_moving_average(
        (max(change, 0) for change in changes), period, 1 / period
    )
    losses = exponential_moving_average(
        (max(-change, 0) for change in changes), period, 1 / period
    )
    ratios = [
        100 * gain / (gain + loss) if gain + loss else 0
        for gain, loss in zip(gains, losses)
    ]
    n_neutral = min(7, period)
    return ([50] * n_neutral + ratios[n_neutral - 1 :])[: len(closes)]


def _vwap(bars: list[Row]) -> Iterator[float | None]:
    amount = volume = 0.0
    for bar in bars:
        amount += bar["close"] * (bar["volume"] or 0)
        volume += bar["volume"] or 0
        yield amount / volume if volume and bar["volume"] is not None else None


def _standardized_moment(name: str, returns: list[float]) -> float:
    k = len(returns)
    if name == "kurtosis" and k < 4:
        return 3
    if k < 3 or len(set(returns)) == 1:
        return 0
    m2, m3, m4 = (
        statistics.fmean((r - statistics.fmean(returns)) ** power for r in returns)
        for power in (2, 3, 4)
    )
    if name == "skewness":
        return math.sqrt(k * (k - 1)) / (k - 2) * m3 / m2**1.5
    return (k - 1) / ((k - 2) * (k - 3)) * ((k + 1) * (m4 / m2**2 - 3) + 6)


_PER_BAR_FEATURES = {
    "cumulative_price_change": (
        "cumulative_price_change",
        lambda b: (b["close"] - b["open"]) / b["open"],
    ),
    "high_low_pct_range": ("high_low_pct", lambda b: (b["high"] - b["low"]) / b["low"]),
    "average_trade_size": (
        "average_trade_size",
        lambda b: b["volume"] / abs(b["tick_imbalance"]),
    ),
    "accumulation_distribution_index": (
        "adi",
        lambda b: ((b["close"] - b["low"]) - (b["high"] - b["close"]))
        * b["volume"]
        / (b["high"] - b["low"] + 1e-5),
    ),
    "week day": ("weekday", lambda b: b["end_time"].weekday()),
    "month day": ("month_day", lambda b: b["end_time"].day),
    "hour": ("hour", lambda b: b["end_time"].hour),
    "minute": ("minute", lambda b: b["end_time"].minute),
}


def _evaluate_or_null(formula: Any, bar: Row) -> float | None:
    try:
        return formula(bar)
    except (TypeError, ZeroDivisionError):
        return None


def features(bars: list[Row], feature_config: str) -> list[Row]:
    """Compute the configured features for each bar in one series with positive close prices."""
    closes = [bar["close"] for bar in bars]
    indices = range(len(bars))
    returns = [math.log(closes[i] / closes[max(i - 1, 0)]) for i in indices]
    columns: dict[str, list] = {}
    for key, value in sorted(json.loads(feature_config).items()):
        for parameters in value if isinstance(value, list) else [value]:
            name, n = key[3:], next(iter(parameters.values()), None)
            if per_bar := _PER_BAR_FEATURES.get(
                n if name == "temporal_features" else name
            ):
                columns[per_bar[0]] = [
                    _evaluate_or_null(per_bar[1], bar) for bar in bars
                ]
            elif name == "pct_change":
                columns[name] = [
                    100 * (closes[i] / closes[i - n] - 1) if i >= n else 0
                    for i in indices
                ]
            elif name == "log_return":
                columns[f"log_return_{n}"] = [
                    math.log(closes[i] / closes[max(i - n, 0)]) for i in indices
                ]
            elif name == "momentum_indicator":
                columns[f"momentum_{n}"] = [
                    closes[i] - closes[max(i - n, 0)] for i in indices
                ]
            elif name == "volatility_indicator":
                windows = (
                    columns["pct_change"][max(1, i - n + 1) : i + 1] for i in indices
                )
                columns[f"volatility_{n}"] = [
                    statistics.stdev(window) if len(window) > 1 else 0
                    for window in windows
                ]
            elif name == "moving_average":
                columns[f"moving_avg_{n}"] = [
                    statistics.fmean(closes[max(0, i - n + 1) : i + 1]) for i in indices
                ]
            elif name == "rsi_indicator":
                columns[f"rsi_{n}"] = rsi(closes, n)
            elif name == "ema":
                columns[f"ema_{n}"] = exponential_moving_average(closes, n, 2 / (n + 1))
            elif name == "vwap":
                columns[name] = list(_vwap(bars))
            elif name in ("skewness", "kurtosis"):
                columns[name] = [
                    _standardized_moment(name, returns[max(0, i - n + 1) : i + 1])
                    for i in indices
                ]
    return [{name: values[i] for name, values in columns.items()} for i in indices]


def compute_features(
    bars: Iterable[Row],
    feature_config: str,
    order: Iterable[str] = ("end_time", "start_time"),
) -> list[Row]:
    """Return all bars with a positive close price, with their feature columns added."""
    return [
        bar | bar_features
        for series in group_priced_bars(bars, order).values()
        for bar, bar_features in zip(series, features(series, feature_config))
    ]


def compute_long_features(bars: Iterable[Row], feature_config: str) -> Iterator[Row]:
    """Yield features in long format: one row per feature for each bar with a positive close price."""
    for row in compute_features(bars, feature_config):
        for name in row.keys() - STORED_BAR_SCHEMA.keys():
            yield {key: row[key] for key in BAR_KEY} | {
                "feature": name,
                "feature_value": row[name],
            }


def forecast(entries: list[Row], model_version: Row) -> Row | None:
    """Apply a registered linear model to the last null-free row of an online list, or return None if there is none."""
    complete_rows = [
        row
        for row in compute_features(entries, model_version["feature_config"], order=())
        if None not in row.values()
    ]
    if not complete_rows:
        return None
    terms = (
        term["weight"] * complete_rows[-1][term["feature"]]
        for term in model_version["weights"]
    )
    return {
        "bar_start_time": complete_rows[-1]["start_time"],
        "predicted_pct_change": model_version["intercept"] + sum(terms),
    }


def is_near_quantile(value: float, sorted_values: list[float], quantile: float) -> bool:
    """Return whether a value is within 1% rank error of the quantile, allowing for floating-point error."""
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
    return (
        sorted_values[min_rank - 1] - 1e-12
        <= value
        <= sorted_values[max_rank - 1] + 1e-12
    )
