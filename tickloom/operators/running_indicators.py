"""Indicators that depend on a product's full history: RSI, EMA and VWAP.

They can be computed incrementally from a small per-product state. They are also subject to
training-serving skew when the serving path computes them from a short list of recent bars.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, last_per_key, aggregate_by, union_all
from tickloom.operators.feature_config import Feature
from tickloom.operators.features import bar_series
from tickloom.operators.formulas import BAR_NO, Formula, apply_formulas
from tickloom.operators.indicators import (
    exponential_average,
    build_feature_formula,
    past_change,
    relative_strength,
    null_if_unchanged,
    weighted_price,
    wilder_averages,
)
from tickloom.operators.series import Series
from tickloom.schemas import MESSAGE_ORDER, ONLINE_LIST_LENGTH, Columns

# State carried from one bar to the next.
_RUNNING_STATE_TYPE = "struct<n_bars: bigint, gain: double, movement: double, ema: double, amount: double, volume: double>"
INDICATOR_STATE: Columns = {
    "product_id": "string",
    "close": "double",
    "strength": "double",
    "running": _RUNNING_STATE_TYPE,
}

_STATE_FIRST_ORDER = ("is_new", *MESSAGE_ORDER)


@dataclass(frozen=True)
class RunningIndicators:
    """The history-dependent indicators with their periods."""

    rsi_period: int = 14
    ema_period: int = 10

    @property
    def columns(self) -> list[str]:
        """The user-facing columns added by :meth:`extend`."""
        return [
            "pct_change",
            f"rsi_{self.rsi_period}",
            f"ema_{self.ema_period}",
            "vwap",
        ]

    def extend(
        self, bars: DataFrame, previous_state: DataFrame | None = None
    ) -> DataFrame:
        """Add the indicators to priced bars in message order, optionally resuming from a :meth:`carried_state`.

        Each state row sorts before its product's bars and summarises all earlier history. State rows
        remain in the result, with ``is_new`` set to false.
        """
        df = with_columns(
            bars,
            is_new="true",
            strength="double(NULL)",
            running=f"CAST(NULL AS {_RUNNING_STATE_TYPE})",
        )
        if previous_state is not None:
            df = union_all(
                [df, with_columns(previous_state, is_new="false", seq="0L", pos="0L")]
            )
        series = Series.measure(df, ["product_id"], _STATE_FIRST_ORDER)
        formulas = {
            "pct_change": Formula(past_change(series, 1), look_back=1),
            **self._running(series),
        }
        _, rsi, ema, vwap = self.columns
        indicators = {
            rsi: "strength",
            ema: "running.ema",
            vwap: weighted_price("running.amount", "running.volume"),
        }
        return with_columns(apply_formulas(series, formulas), **indicators)

    @staticmethod
    def carried_state(indicators_df: DataFrame) -> DataFrame:
        """Return the latest close and running values for each product."""
        state_rows = indicators_df.selectExpr(*INDICATOR_STATE, *_STATE_FIRST_ORDER)
        return last_per_key(state_rows, ["product_id"], _STATE_FIRST_ORDER).selectExpr(
            *INDICATOR_STATE
        )

    def serving_gaps(
        self, bars: DataFrame, length: int = ONLINE_LIST_LENGTH
    ) -> DataFrame:
        """Compute each indicator's mean absolute difference between full history and the last ``length`` bars, per product."""
        series = bar_series(bars)
        gain, movement = wilder_averages(self.rsi_period, "_change", BAR_NO)
        serving_window = series.last(length)
        n_changes = length - 1
        serving_averages = gain.of_last(series, n_changes), movement.of_last(
            series, n_changes
        )
        comparisons = {
            "rsi_gap": (
                Feature("rsi", "rsi_indicator", self.rsi_period),
                relative_strength(*serving_averages, str(n_changes), self.rsi_period),
            ),
            "ema_gap": (
                Feature("ema", "ema", self.ema_period),
                exponential_average(self.ema_period, BAR_NO).of_last(series, length),
            ),
            "vwap_gap": (
                Feature("vwap", "vwap"),
                weighted_price(
                    f"sum(close * volume) {serving_window}",
                    f"sum(volume) {serving_window}",
                ),
            ),
        }
        formulas = {"outgrown": Formula(f"{BAR_NO} >= {length}", look_back=length)}
        for name, (feature, serving_expr) in comparisons.items():
            formulas |= {
                f"whole_{name}": build_feature_formula(feature, series),
                f"short_{name}": Formula(serving_expr),
            }
        gaps = {name: f"avg(abs(whole_{name} - short_{name}))" for name in comparisons}
        return aggregate_by(
            apply_formulas(series, formulas).filter("outgrown"),
            ["product_id"],
            n_bars="count(*)",
            **gaps,
        )

    def _running(self, series: Series) -> dict[str, Formula]:
        gain, movement = wilder_averages(self.rsi_period, "_change", "(_n_bars - 1)")
        averages = {
            "gain": gain,
            "movement": movement,
            "ema": exponential_average(self.ema_period, "_n_bars"),
        }
        averages = {
            name: replace(average, carried=f"running.{name}")
            for name, average in averages.items()
        }
        fields = {
            "n_bars": "_n_bars",
            **{
                name: average.value(series, BAR_NO)
                for name, average in averages.items()
            },
            "amount": series.running_sum("_amount"),
            "volume": series.running_sum("_volume"),
        }
        rsi_expr = relative_strength(
            fields["gain"], fields["movement"], gain.count, self.rsi_period
        )
        nullable_rsi_expr = f"coalesce(strength, {null_if_unchanged(rsi_expr, '_change', gain.count, self.rsi_period)})"
        state_formula = Formula(
            f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})",
            look_back=max(average.look_back for average in averages.values()) + 1,
            summed={
                "_bars": "coalesce(running.n_bars, 1)",
                "_amount": "coalesce(running.amount, close * volume)",
                "_volume": "coalesce(running.volume, volume)",
            },
            inputs={
                "_n_bars": series.running_sum("_bars"),
                "_change": f"close - lag(close) {series.in_order}",
            },
            helpers={
                name: helper
                for average in averages.values()
                for name, helper in average.helpers(series, BAR_NO).items()
            },
        )
        return {
            "running": state_formula,
            "strength": Formula(nullable_rsi_expr, holds=True),
        }
