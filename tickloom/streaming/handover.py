"""Cold start: backfill historical bars, then continue the same bar series from the live feed.

The history and the live feed overlap. A symbol's cutover time (the ``seam`` column) is the timestamp of its first live
trade, truncated to the millisecond precision of historical timestamps. Its series consists of its historical trades
before the cutover, followed by all of its live trades.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    materialize,
    repartition_for_parsing,
    aggregate_by,
    union_all,
)
from tickloom.functions.times import MICROS_PER_MILLI, floor_time
from tickloom.jobs.bar_history import BarHistory
from tickloom.jobs.bars import NUMBERED_TICK_BAR
from tickloom.jobs.history import PageCache
from tickloom.operators.online_lists import final_lists, last_entries
from tickloom.operators.tick_bars import (
    CLOSING_ORDER,
    RAW_TICK_BAR_SCHEMA,
    carried_state,
    finished_bars,
    fold_tick_bars,
)
from tickloom.operators.trades import TICK_IMBALANCE, BarRules
from tickloom.schemas import ARRIVAL_ORDER, BAR_SCHEMA, MESSAGE_ORDER, Columns
from tickloom.sources.batch_tables import KeyedTable
from tickloom.sources.daily_tables import DailyTable
from tickloom.sources.live_frames import (
    select_frame_errors,
    select_valid_trades,
    parse_candidate_trades,
)
from tickloom.sources.messages import decode_bars, encode_lists, select_valid_bars
from tickloom.sources.topics import Topic
from tickloom.streaming.bars import publish_tick_bars, read_tick_bars
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.feeds import skipped_frames_table
from tickloom.streaming.stores import append_to_online_store

# Each symbol's last historical raw bar (open or closed), plus the timestamp of its latest backfilled trade.
_STITCHED_BAR_COLUMNS: Columns = {**RAW_TICK_BAR_SCHEMA, "history_until": "timestamp"}


class ColdStartHandover:
    """Run the backfill and live stages of a cold start.

    All progress is stored in the consumer's directory, so a restart resumes either stage.
    """

    def __init__(
        self,
        rules: BarRules,
        offline: DailyTable,
        online: KeyedTable,
        bars: Topic,
        consumer: Consumer,
    ) -> None:
        self.rules = rules
        self.offline = offline
        self.online = online
        self.bars = bars
        self.consumer = consumer
        self._cache = PageCache(consumer.spark, f"{consumer.path}/page_cache")
        self._history = BarHistory(consumer.spark, f"{consumer.path}/history_bars")
        self._joints = consumer.table("joints", _STITCHED_BAR_COLUMNS)
        self._open_bars = consumer.table("open_bars", RAW_TICK_BAR_SCHEMA)

    def start(
        self, fetches: DataFrame, landed_frames: DataFrame, frames: DataFrame
    ) -> StreamingQuery:
        """Backfill both stores up to the cutover times in ``landed_frames``, then stream all ``frames`` into bars.

        The live stage publishes its bars and appends them to the online lists. It only reads history when a symbol
        missing from the landed frames arrives with trades that overlap its backfill. In that case, the symbol's
        backfill is first truncated to its cutover time.
        """
        label = self.consumer.label("backfill")
        if not self._joints.has(label):
            if not self._history.has(label):
                self._cache.add(fetches)
            cutover_times = _get_cutover_times(
                self._usable(
                    parse_candidate_trades(
                        repartition_for_parsing(landed_frames, "frame_id")
                    )
                )
            )
            self._backfill(
                self.rules.symbol_map.join(cutover_times, "symbol", "left"), label
            )
        return self.consumer.start(frames, self._continue)

    def closed_bars(self) -> DataFrame:
        """Return all closed bars, with ``history_ticks`` counting the historical trades in each."""
        boundary_bars = (
            self._joints.newest()
            .filter("NOT closed")
            .selectExpr("symbol", "bar_seq", "ticks AS history_ticks")
        )
        live_bars = (
            read_tick_bars(self.bars)
            .join(boundary_bars, ["symbol", "bar_seq"], "left")
            .fillna({"history_ticks": 0})
        )
        all_bars = union_all(
            [
                with_columns(
                    finished_bars(self._history.read()), history_ticks="ticks"
                ),
                live_bars,
            ]
        )
        columns = list(NUMBERED_TICK_BAR)
        return all_bars.select(*columns[:3], "history_ticks", *columns[3:])

    def _backfill(self, symbols: DataFrame, label: str) -> None:
        """Build or replace the historical bars of ``symbols``, each up to its cutover time if it has one."""
        # Persist the cutover times: more frames may land before a retry, which must use the same values.
        cutover_table = self.consumer.table(
            "seams", {"symbol": "string", "product_id": "string", "seam": "timestamp"}
        )
        cutover_table.append(symbols, label)
        symbols = broadcast_if_small(cutover_table.newest())
        historical_trades = with_columns(
            self._cache.trades(symbols.selectExpr("symbol AS pair")),
            trade_seq="since_ns",
        )
        valid_trades = replace(
            self.rules, symbol_map=symbols.drop("seam")
        ).usable_trades(historical_trades, TICK_IMBALANCE)
        before_cutover = valid_trades.join(symbols.drop("product_id"), "symbol").filter(
            "(ts >= seam) IS NOT TRUE"
        )
        valid_trades = materialize(before_cutover.drop("seam"))
        raw_bars = materialize(fold_tick_bars(valid_trades))
        self._history.revise(
            self._history.read().join(symbols, "symbol", "left_semi"), raw_bars, label
        )
        self._history.deliver(self.offline, label)
        if not self.online.has(label):
            self._seed_lists(
                broadcast_if_small(symbols.select("product_id").distinct()), label
            )

        handover_state = carried_state(raw_bars).join(
            aggregate_by(valid_trades, ["symbol"], history_until="max(ts)"), "symbol"
        )
        if existing_state := self._joints.newest():
            handover_state = handover_state.unionByName(
                existing_state.join(symbols, "symbol", "left_anti")
            )
        self._joints.append(handover_state, label)

    def _seed_lists(self, products: DataFrame, label: str) -> None:
        """Set each product's online list to its latest offline bars, followed by any live bars already published."""
        offline_entries = last_entries(self.offline.read().join(products, "product_id"))
        live_bars = select_valid_bars(
            decode_bars(
                self.bars.read().join(products.selectExpr("product_id AS key"), "key")
            )
        )
        existing_products = (
            self.online.read().select("product_id").join(products, "product_id")
        )
        lists = existing_products.join(
            encode_lists(final_lists(offline_entries, live_bars)), "product_id", "full"
        )
        self.online.upsert(lists.fillna({"bars_array": "[]"}), label)

    def _continue(self, batch: DataFrame, label: str) -> None:
        if self._open_bars.has(label):
            return
        candidate_trades = materialize(
            parse_candidate_trades(repartition_for_parsing(batch, "frame_id"))
        )
        skipped_frames_table(self.consumer).append_if_any(
            select_frame_errors(candidate_trades), label
        )
        trades = self._usable(candidate_trades)
        live_state = self._open_bars.newest() or self._open_bars.read()

        new_cutovers = materialize(
            _get_cutover_times(trades).join(live_state, "symbol", "left_anti")
        )
        overlapping = new_cutovers.join(self._joints.newest(), "symbol").filter(
            "seam <= history_until"
        )
        if not overlapping.isEmpty():
            self._backfill(overlapping, f"{label}.backfill")
        # History cursors and frame IDs are not comparable, so use the minimum bigint to order history before any frame.
        handover_state = with_columns(
            self._joints.newest().join(new_cutovers, "symbol", "left_semi"),
            last_trade_seq=str(-(2**63)),
        )
        previous_state = materialize(
            live_state.unionByName(handover_state.select(*RAW_TICK_BAR_SCHEMA))
        )

        raw_bars = materialize(fold_tick_bars(trades, previous_state))
        closed_bars = finished_bars(raw_bars)
        publish_tick_bars(closed_bars, self.bars, label)
        append_to_online_store(
            closed_bars.select(*CLOSING_ORDER, *BAR_SCHEMA).toDF(
                *MESSAGE_ORDER, *BAR_SCHEMA
            ),
            self.online,
            label,
        )
        self._open_bars.append(carried_state(raw_bars, previous_state), label)

    def _usable(self, candidate_trades: DataFrame) -> DataFrame:
        trades = with_columns(
            select_valid_trades(candidate_trades),
            trade_seq="frame_id",
            pos="bigint(pos)",
        )
        return self.rules.usable_trades(trades, TICK_IMBALANCE)


def _get_cutover_times(live_trades: DataFrame) -> DataFrame:
    first_trade_times = aggregate_by(
        live_trades, ["symbol"], seam=f"min_by(ts, struct({', '.join(ARRIVAL_ORDER)}))"
    )
    return with_columns(first_trade_times, seam=floor_time("seam", MICROS_PER_MILLI))
