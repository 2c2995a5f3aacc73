"""Entry points that start multi-stage streaming pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.models.registry import ServedModel
from tickloom.operators.trades import BarRules
from tickloom.operators.volume_bars import VOLUME_BAR_SCHEMA
from tickloom.schemas import EPOCH_MILLIS_SCHEMA, EXCHANGES
from tickloom.sources.batch_tables import KeyedTable
from tickloom.sources.daily_tables import DailyTable, TableLayout
from tickloom.sources.messages import decode_trades
from tickloom.sources.topics import Topic
from tickloom.streaming.bars import start_tick_bars, start_volume_bars
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import start_trade_ingest
from tickloom.streaming.signals import start_scoring_with_outcomes
from tickloom.streaming.stores import start_offline_load, start_online_load

#: Keyed by ``bar_seq`` because one trade can open several volume bars, so their start times are not unique.
VOLUME_BAR_LAYOUT = TableLayout(
    {**VOLUME_BAR_SCHEMA, **EPOCH_MILLIS_SCHEMA},
    ("product_id", "bar_seq"),
    "start_time",
)


def start_live_path(
    frames: DataFrame,
    rules: BarRules,
    trades: Topic,
    bars: Topic,
    online: KeyedTable,
    consumer: Consumer,
    exchanges: Sequence[str] = EXCHANGES,
    forecasts: KeyedTable | None = None,
    model: ServedModel | None = None,
) -> list[StreamingQuery]:
    """Parse exchange frames into trades, build tick-imbalance bars and load them into the online store.

    If a ``forecasts`` table is given, each bar added to the store is also scored by ``model`` and
    provides the outcome for the previous bar's forecast.
    """

    def start_online_stage(stage_consumer: Consumer) -> StreamingQuery:
        if forecasts is None:
            return start_online_load(bars.stream(), online, stage_consumer)
        return start_scoring_with_outcomes(
            bars.stream(), online, model, forecasts, stage_consumer
        )

    return consumer.start_stages(
        trades=lambda stage_consumer: start_trade_ingest(
            frames, trades, stage_consumer, exchanges
        ),
        bars=lambda stage_consumer: start_tick_bars(
            decode_trades(trades.stream()), rules, bars, stage_consumer
        ),
        online=start_online_stage,
    )


def start_volume_path(
    trades: DataFrame,
    rules: BarRules,
    bars: Topic,
    offline: DailyTable,
    consumer: Consumer,
) -> list[StreamingQuery]:
    """Publish volume bars built from trades, and load them into an offline table with :data:`VOLUME_BAR_LAYOUT`."""
    return consumer.start_stages(
        bars=lambda stage_consumer: start_volume_bars(
            trades, rules, bars, stage_consumer
        ),
        offline=lambda stage_consumer: start_offline_load(
            bars.stream(), offline, stage_consumer
        ),
    )
