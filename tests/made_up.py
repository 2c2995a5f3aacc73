"""Synthetic market data for the tests. None of it comes from a real exchange."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from typing import Any

from tests.by_hand import stored
from tests.support import Row
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.schemas import BAR_SCHEMA

START = datetime(2025, 3, 9, tzinfo=UTC)

# The data is skewed: HOT-USD holds most of the rows. OFF-USD has no valid bar settings.
PRODUCT_WEIGHTS = {"HOT-USD": 12, "MID-USD": 4, "LOW-USD": 1, "OFF-USD": 1}
SYMBOL_MAP = [
    {"symbol": symbol, "product_id": product}
    for product in PRODUCT_WEIGHTS
    for symbol in (product, product.replace("-", "/"))
]
THRESHOLDS = {
    "tick imbalance": {"HOT-USD": 5.0, "MID-USD": 2.5, "LOW-USD": 2.0, "OFF-USD": 1.0},
    "volume": {"HOT-USD": 12.3, "MID-USD": 0.7, "LOW-USD": 40.0, "OFF-USD": 0.0},
    "time": {"HOT-USD": 60.0, "MID-USD": 420.9, "OFF-USD": 0.5},
    "moon phase": {"HOT-USD": 1.0},
}
BAR_SETTINGS = [
    {"product_id": product, "bar_type": bar_type, "threshold": threshold}
    for bar_type, thresholds in THRESHOLDS.items()
    for product, threshold in thresholds.items()
]
RULES = {"symbol_map": SYMBOL_MAP, "bar_settings": BAR_SETTINGS}

_TRADE_EDGE_CASES = [
    {"symbol": None},
    {"symbol": "hot/usd"},
    {"side": "Buy"},
    {"side": None},
    {"price": 0.0},
    {"price": None},
    {"volume": -1.0},
    {"ts": None},
    {"exchange": None},
]
_BAR_EDGE_CASES = [
    {"close": None},
    {"close": 0.0},
    {"volume": None},
    {"volume": 0.0},
    {"open": 0.0},
    {"tick_imbalance": 0},
]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_trade(
    trade_seq: int,
    side: str = "buy",
    price: float = 10.0,
    volume: float = 1.0,
    **others: Any,
) -> Row:
    """Build a trade row, by default for LOW/USD at ``trade_seq`` seconds after ``START``."""
    defaults = {"symbol": "LOW/USD", "ts": at(trade_seq), "exchange": "Kraken"}
    return {
        "trade_seq": trade_seq,
        "side": side,
        "price": price,
        "volume": volume,
        **defaults,
        **others,
    }


def trades(count: int, seed: int = 0) -> list[Row]:
    """Generate trades in arrival order, with long runs, tied timestamps, late arrivals, large volumes and invalid rows."""
    rng = random.Random(seed)
    rows = []
    side = "buy"
    elapsed_seconds = 0.0
    for i in range(count):
        side = rng.choice(["buy", "sell"]) if rng.random() < 0.6 else side
        elapsed_seconds += rng.choice([0, 0, 0.000001, 7.3, 60])
        product = _random_product(rng)
        symbol, exchange = (
            (product, "Coinbase")
            if rng.random() < 0.2
            else (product.replace("-", "/"), "Kraken")
        )
        row = make_trade(
            1000 * i + rng.randrange(1000),
            side,
            price=round(30_000 + rng.gauss(0, 3), 2),
            volume=rng.choice([0.1, 0.2, 0.7, 1.23456789, 4.1, 30.0]),
            symbol=symbol,
            exchange=exchange,
            ts=at(elapsed_seconds - rng.choice([0] * 12 + [30, 600, 5000])),
        )
        rows.append(
            row | (rng.choice(_TRADE_EDGE_CASES) if rng.random() < 0.05 else {})
        )
    return rows


def bar(
    number: int, close: float | None = 10.0, product_id: str = "HOT-USD", **others: Any
) -> Row:
    """Build a stored bar row, by default spanning the first half of hour ``number``."""
    defaults = {
        "product_id": product_id,
        "open": 10.0,
        "high": 14.0,
        "low": 9.0,
        "close": close,
        "volume": 2.0,
        "cumulative_trade_amount": 20.0,
        "start_time": at(3600 * number),
        "end_time": at(3600 * number + 1800.000999),
        "tick_imbalance": -5,
        "ticks": 9,
        "net_buy_ratio": -0.5556,
        "bar_formation_time_seconds": 1800.001,
        "trade_intensity": 0.005,
        "max_buy_run": 1,
        "max_sell_run": 4,
        "price_volatility": 0.25,
        "inter_bar_gap_seconds": 1800.0,
    }
    return stored(defaults | others)


def bars(count: int, seed: int = 0) -> list[Row]:
    """Generate stored bars in start-time order, with flat price periods, tied end times, nulls and zeros."""
    rng = random.Random(seed)
    rows = []
    closes = dict.fromkeys(PRODUCT_WEIGHTS, 100.0)
    for i in range(count):
        product = _random_product(rng)
        if i % 100 >= 30:
            closes[product] = round(closes[product] * (1 + rng.gauss(0, 0.01)), 2)
        overrides = {
            "close": closes[product],
            "volume": round(rng.uniform(0.1, 9), 4),
            "net_buy_ratio": rng.random(),
        }
        if rng.random() < 0.15:
            overrides["end_time"] = at(3600 * (i - i % 5))
        rows.append(
            bar(
                i,
                product_id=product,
                **overrides | (rng.choice(_BAR_EDGE_CASES) if i % 11 == 3 else {}),
            )
        )
    return rows


def bar_json(row: Row, fields: Any = BAR_SCHEMA) -> dict[str, Any]:
    """Convert a bar to a JSON-serializable dict with ISO 8601 timestamps."""
    return {
        name: row[name].isoformat() if isinstance(row[name], datetime) else row[name]
        for name in fields
    }


def bar_messages(payloads: list[Row | str | None]) -> list[Row]:
    """Build one message per bar or raw payload, published one minute apart."""
    return [
        {
            "message_seq": 10 * i,
            "message_key": "ignored",
            "published_at": at(60 * i),
            "payload": (
                json.dumps(bar_json(payload)) if isinstance(payload, dict) else payload
            ),
        }
        for i, payload in enumerate(payloads)
    ]


def with_duplicates_and_revisions(rows: list[Row], seed: int = 0) -> list[Row]:
    """Insert duplicate and revised bars at varying lags, leaving some long ranges without any."""
    rng, result = random.Random(seed), []
    for i, row in enumerate(rows):
        result.append(row)
        while i % 120 < 50 and rng.random() < 0.4:
            earlier_bar = result[
                -min(len(result), rng.choice([1, 1, 2, 9, 20, 24, 28, 32]))
            ]
            result.append(
                earlier_bar if rng.random() < 0.85 else earlier_bar | {"close": 77.0}
            )
    return result


def make_online_lists(rows: list[Row]) -> list[Row]:
    """Build one online store row per product, holding its stored bars as a JSON array in input order."""
    products = dict.fromkeys(row["product_id"] for row in rows)
    return [
        {
            "product_id": product,
            "bars_array": json.dumps(
                [bar_json(row, row) for row in rows if row["product_id"] == product]
            ),
        }
        for product in products
    ]


def make_feed_frames(payloads: list[tuple[str, Any]]) -> list[Row]:
    """Build one live feed frame per (exchange, payload) pair, serializing dict payloads as JSON."""
    return [
        {
            "frame_id": i,
            "exchange": exchange,
            "received_at": at(600 * i),
            "wait_seconds": None if i % 4 == 3 else i / 8,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for i, (exchange, payload) in enumerate(payloads)
    ]


def make_kraken_frame(*entries: Any) -> tuple[str, Row]:
    """Build a Kraken trade frame. Dict entries override fields of a valid trade; other entries are included as is."""
    defaults = {
        "symbol": "HOT/USD",
        "side": "buy",
        "price": 10.5,
        "qty": 2,
        "timestamp": "2025-03-09T00:00:00Z",
    }
    return "Kraken", {
        "channel": "trade",
        "data": [
            defaults | entry if isinstance(entry, dict) else entry for entry in entries
        ],
    }


def make_coinbase_frame(**overrides: Any) -> tuple[str, Row]:
    """Build a Coinbase ticker frame."""
    defaults = {
        "product_id": "HOT-USD",
        "side": "sell",
        "price": "9.5",
        "last_size": "3",
        "time": "2025-03-09T00:00:01Z",
    }
    return "Coinbase", {"type": "ticker", **defaults, **overrides}


def make_history_fetch(
    fetch_id: int,
    since_ns: int,
    elements: Any,
    last: Any,
    pair: str = "LOW/USD",
    **others: Any,
) -> Row:
    """Build a row holding one trade history API response."""
    body = json.dumps({"error": [], "result": {pair: elements, "last": last}})
    return {
        "fetch_id": fetch_id,
        "pair": pair,
        "since_ns": since_ns,
        "fetched_at": at(0),
        "body": body,
    } | others


def element(
    offset_seconds: float, side_flag: Any = "b", price: Any = "10.0"
) -> list[Any]:
    """Build one trade entry of a trade history API response."""
    return [
        price,
        "1.5",
        round(START.timestamp() + offset_seconds, 6),
        side_flag,
        "l",
        "",
    ]


def make_model_version(
    version: str,
    weights: dict[str, float],
    config: FeatureConfig = STANDARD_FEATURES,
    **others,
) -> Row:
    """Build a model registry row for a linear model, with production status by default."""
    return {
        "model_name": "next_bar_return",
        "version": version,
        "status": "production",
        "experiment_key": f"run-{version}",
        "feature_config": config.to_json(),
        "intercept": 0.25,
        "weights": [
            {"feature": feature, "weight": weight}
            for feature, weight in weights.items()
        ],
    } | others


def _random_product(rng: random.Random) -> str:
    return rng.choices(list(PRODUCT_WEIGHTS), list(PRODUCT_WEIGHTS.values()))[0]
