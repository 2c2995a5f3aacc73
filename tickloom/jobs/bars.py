"""Batch jobs that build bar tables from trades."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import materialize
from tickloom.operators import tick_bars, volume_bars
from tickloom.operators.bar_types import build_configured_bars
from tickloom.operators.feature_config import STANDARD_FEATURES, FeatureConfig
from tickloom.operators.features import feature_rows
from tickloom.operators.stored_bars import with_epoch_millis
from tickloom.operators.trades import TICK_IMBALANCE, VOLUME, BarRules
from tickloom.schemas import BAR_SCHEMA, STORED_BAR_SCHEMA, Columns
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.tables import write_table

logger = logging.getLogger(__name__)

NUMBERED_TICK_BAR: Columns = {"symbol": "string", "bar_seq": "bigint", **BAR_SCHEMA}

_RUN_PREFIX = "through."


@dataclass(frozen=True)
class IncrementalBarSpec:
    """A bar type that can be built incrementally from checkpointed open-bar state."""

    bar_type: str
    state_columns: Columns
    fold: Callable[[DataFrame, DataFrame | None], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    carry: Callable[[DataFrame, DataFrame | None], DataFrame]

    def step(
        self,
        trades: DataFrame,
        state_table: AppendTable,
        emit: Callable[[DataFrame, str], None],
        label: str,
    ) -> None:
        """Aggregate the next batch of valid trades, emit the closed bars and checkpoint the new state.

        The state is saved last, which makes retries idempotent: an interrupted step reruns from the previous
        state and emits the same bars under the same label, which the sink then ignores.
        """
        if state_table.has(label):
            return
        previous_state = state_table.newest()
        raw_bars = materialize(self.fold(trades, previous_state))
        emit(self.finish(raw_bars), label)
        state_table.append(self.carry(raw_bars, previous_state), label)


TICK_BAR_SPEC = IncrementalBarSpec(
    TICK_IMBALANCE,
    tick_bars.RAW_TICK_BAR_SCHEMA,
    tick_bars.fold_tick_bars,
    tick_bars.finished_bars,
    tick_bars.carried_state,
)
TICK_BAR_SPEC_BY_TRADE_TIME = replace(
    TICK_BAR_SPEC, fold=partial(tick_bars.fold_tick_bars, by_trade_time=True)
)
VOLUME_BAR_SPEC = IncrementalBarSpec(
    VOLUME,
    volume_bars.RAW_VOLUME_BAR_SCHEMA,
    volume_bars.fold_volume_bars,
    volume_bars.full_bars,
    volume_bars.carried_state,
)


class IncrementalTickBars:
    """A tick-imbalance bar table that each run extends with the trades received since the previous run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.bars = AppendTable(spark, f"{path}/bars", NUMBERED_TICK_BAR)
        self.state = AppendTable(
            spark, f"{path}/open_bars", tick_bars.RAW_TICK_BAR_SCHEMA
        )

    @property
    def progress(self) -> int | None:
        """The high-water mark: the last ``trade_seq`` covered by a completed run."""
        return _get_high_water_mark(self.state)

    def extend(
        self, trades: DataFrame, rules: BarRules, through: int | None = None
    ) -> None:
        """Aggregate unprocessed trades with ``trade_seq <= through``, or all of them by default."""
        # First recover any run that wrote its bars but not its state, by replaying the same trades.
        self._run(trades, rules, _get_high_water_mark(self.bars))
        if through is None:
            through = self._unread(trades).selectExpr("max(trade_seq)").first()[0]
        self._run(trades, rules, through)

    def _unread(self, trades: DataFrame) -> DataFrame:
        high_water_mark = self.progress
        return (
            trades
            if high_water_mark is None
            else trades.filter(f"trade_seq > {high_water_mark}")
        )

    def _run(self, trades: DataFrame, rules: BarRules, through: int | None) -> None:
        high_water_mark = self.progress
        if through is not None and (
            high_water_mark is None or through > high_water_mark
        ):
            valid_trades = rules.usable_trades(
                self._unread(trades).filter(f"trade_seq <= {through}"), TICK_IMBALANCE
            )
            TICK_BAR_SPEC.step(
                valid_trades, self.state, self.bars.append, f"{_RUN_PREFIX}{through}"
            )


def write_configured_bars(trades: DataFrame, rules: BarRules, path: str) -> DataFrame:
    """Write all configured bars, partitioned by bar type and sorted by product within each partition.

    Invalid settings are written to a separate table under the same path.
    """
    n_invalid = write_table(
        rules.unusable_settings(), f"{path}/unusable_settings"
    ).count()
    if n_invalid:
        logger.warning(
            "%d bar settings give no bars; see %s/unusable_settings.", n_invalid, path
        )
    bars = build_configured_bars(trades, rules).sortWithinPartitions(
        "bar_type", "product_id", "series", "bar_seq"
    )
    return write_table(bars, f"{path}/bars", partition_by=["bar_type"])


def write_bars_and_features(
    trades: DataFrame,
    rules: BarRules,
    path: str,
    config: FeatureConfig = STANDARD_FEATURES,
) -> DataFrame:
    """Write the deduplicated tick-imbalance bar table, then write and return its feature table."""
    bars = tick_bars.finished_bars(
        tick_bars.fold_tick_bars(rules.usable_trades(trades, TICK_IMBALANCE))
    )
    stored_bars = write_table(
        with_epoch_millis(tick_bars.deduplicate_bars(bars)).selectExpr(
            *STORED_BAR_SCHEMA
        ),
        f"{path}/bars",
    )
    return write_table(feature_rows(stored_bars, config), f"{path}/features")


def _get_high_water_mark(table: AppendTable) -> int | None:
    last_batch = table.last_batch()
    return int(last_batch.label.removeprefix(_RUN_PREFIX)) if last_batch else None
