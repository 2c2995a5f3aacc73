"""Trade validation and enrichment with product IDs and bar thresholds."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.schemas import ARRIVAL_ORDER, TRADE_SCHEMA, Columns

logger = logging.getLogger(__name__)

TICK_IMBALANCE = "tick imbalance"
VOLUME = "volume"
TIME = "time"

# Threshold constraint per bar type. Units are net trades, volume to 8 decimals, and whole seconds respectively.
VALID_THRESHOLD_CONDITIONS = {
    TICK_IMBALANCE: "threshold > 1",
    VOLUME: "round(threshold, 8) > 0",
    TIME: "threshold >= 1",
}

# Symbols that get a dedicated connection, listed without separators.
HIGH_VOLUME_SYMBOLS = ("ETHUSD", "BTCUSD")
SYMBOL_SEPARATORS = r"\/-."

SIZED_TRADE_SCHEMA: Columns = {
    "trade_seq": "bigint",
    "pos": "bigint",
    **TRADE_SCHEMA,
    "product_id": "string",
    "threshold": "double",
}
REJECTED_TRADE_SCHEMA: Columns = {
    "trade_seq": "bigint",
    "pos": "bigint",
    **TRADE_SCHEMA,
    "product_id": "string",
    "verdict": "string",
}

# Maps each rejection reason to the condition a valid trade must satisfy, in order of precedence.
_VALIDATION_RULES = {
    "unknown_symbol": "product_id IS NOT NULL",
    "bad_side": "side IN ('buy', 'sell')",
    "bad_price": "price > 0",
    "bad_volume": "volume > 0",
    "no_time": "ts IS NOT NULL",
    "no_threshold": "threshold IS NOT NULL",
}


@dataclass(frozen=True)
class BarRules:
    """Lookup tables mapping raw symbols to products, and each product and bar type to a threshold.

    The tables are joined separately so that Spark can estimate each one's size and broadcast it if
    it is small enough.
    """

    symbol_map: DataFrame
    settings: DataFrame

    def usable_trades(
        self, trades: DataFrame, bar_type: str, any_threshold: bool = False
    ) -> DataFrame:
        """Return the trades that are valid for this bar type, with ``product_id`` and ``threshold``.

        ``any_threshold`` also allows thresholds below the minimum, for callers that rescale them.
        """
        valid_trades = self._looked_up(trades, bar_type, any_threshold).filter(
            " AND ".join(_VALIDATION_RULES.values())
        )
        return valid_trades.selectExpr(*SIZED_TRADE_SCHEMA)

    def judged_trades(self, trades: DataFrame, bar_type: str) -> DataFrame:
        """Return all trades with ``verdict`` set to the first failed validation rule, or ``ok``."""
        cases = " ".join(
            f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
            for reason, condition in _VALIDATION_RULES.items()
        )
        return with_columns(
            self._looked_up(trades, bar_type), verdict=f"CASE {cases} ELSE 'ok' END"
        )

    def mapped_trades(self, trades: DataFrame) -> DataFrame:
        """Return all trades with their ``product_id``, which is null for unmapped symbols."""
        if "pos" not in trades.columns:
            trades = with_columns(trades, pos="0L")
        return trades.selectExpr(*ARRIVAL_ORDER, *TRADE_SCHEMA).join(
            self.symbol_map, "symbol", "left"
        )

    def unusable_settings(self) -> DataFrame:
        """Return the settings with an invalid threshold or unknown bar type, along with the ``reason``."""
        cases = " ".join(
            f"WHEN '{bar_type}' THEN IF({condition}, NULL, 'unusable_threshold')"
            for bar_type, condition in VALID_THRESHOLD_CONDITIONS.items()
        )
        validated = with_columns(
            self.settings, reason=f"CASE bar_type {cases} ELSE 'unknown_bar_type' END"
        )
        return validated.filter("reason IS NOT NULL")

    def report_unusable(self, bar_type: str) -> None:
        """Log a warning if any settings for this bar type are invalid."""
        if (
            n_invalid := self.unusable_settings()
            .filter(F.col("bar_type") == bar_type)
            .count()
        ):
            logger.warning(
                "%d '%s' thresholds are unusable; their products get no bars.",
                n_invalid,
                bar_type,
            )

    def _looked_up(
        self, trades: DataFrame, bar_type: str, any_threshold: bool = False
    ) -> DataFrame:
        threshold_filter = (
            "true" if any_threshold else VALID_THRESHOLD_CONDITIONS[bar_type]
        )
        thresholds = self.settings.filter(
            f"bar_type = '{bar_type}' AND {threshold_filter}"
        ).drop("bar_type")
        return self.mapped_trades(trades).join(thresholds, "product_id", "left")


def assert_in_order_sql(is_out_of_order: str, value: str) -> str:
    """Build a SQL expression that returns ``value``, or fails the job if a trade ``is_out_of_order``."""
    message = "concat('Trade ', trade_seq, ' of ', symbol, ' came after later trades had been folded into bars.')"
    return f"IF({is_out_of_order}, raise_error({message}), {value})"


def compute_connection_loads(trades: DataFrame) -> DataFrame:
    """Assign high-volume symbols dedicated connections and the rest a shared one, and count trades per connection."""
    symbol_counts = aggregate_by(
        trades.dropna(subset=["exchange", "symbol"]),
        ["exchange", "symbol"],
        n_trades="count(*)",
    )
    is_high_volume = F.translate("symbol", SYMBOL_SEPARATORS, "").isin(
        *HIGH_VOLUME_SYMBOLS
    )
    tiers = symbol_counts.withColumns(
        {
            "tier": F.when(is_high_volume, "high").otherwise("low"),
            "connection_name": F.when(is_high_volume, F.col("symbol")).otherwise(
                "shared"
            ),
        }
    )
    connection_counts = aggregate_by(
        tiers, ["exchange", "connection_name"], connection_trades="sum(n_trades)"
    )
    return tiers.join(connection_counts, ["exchange", "connection_name"]).selectExpr(
        "exchange", "symbol", "tier", "connection_name", "n_trades", "connection_trades"
    )
