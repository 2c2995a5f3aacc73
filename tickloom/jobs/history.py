"""Batch jobs that process downloaded trade history."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    materialize,
    repartition_for_parsing,
    aggregate_by,
    union_all,
)
from tickloom.jobs.bar_history import BarHistory
from tickloom.operators.history import (
    BOUNDARY_TRADES,
    PAGE,
    PAGE_KEY_COLUMNS,
    incremental_trades,
    explode_trades,
    deduplicate_pages,
    trades_after_first,
    flag_overlap,
    page_trades,
    with_boundary_trades,
)
from tickloom.operators.stored_bars import diff_snapshots
from tickloom.operators.tick_bars import (
    RAW_TICK_BAR_SCHEMA,
    carried_state,
    fold_tick_bars,
)
from tickloom.operators.trades import TICK_IMBALANCE, BarRules
from tickloom.schemas import TRADE_SCHEMA, Columns
from tickloom.sources.batch_tables import AppendTable, KeyedTable, batch_folder_name
from tickloom.sources.daily_tables import DailyTable
from tickloom.sources.files import Folder
from tickloom.sources.history_answers import parse_responses
from tickloom.sources.live_frames import select_valid_trades, parse_candidate_trades
from tickloom.sources.messages import encode_trades
from tickloom.sources.topics import Topic

_PAGE_TRADE: Columns = {"since_ns": "bigint", "pos": "bigint", **TRADE_SCHEMA}
_OPENING_TRADE: Columns = {**_PAGE_TRADE, "repeats": "boolean"}
_PARTITION_COLUMN = "pair_folder"
# A pair can be any string, so partition by its hash. This many buckets make collisions between pairs rare.
_PAIR_PARTITION_EXPR = "int(pmod(xxhash64(pair), 65536))"


class PageCache:
    """An append-only cache of parsed pages, partitioned by pair. A cached page is never reinserted or updated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        schema = {
            **PAGE,
            **BOUNDARY_TRADES,
            "added_in_run": "int",
            _PARTITION_COLUMN: "int",
        }
        self._table = AppendTable(
            spark, f"{path}/pages", schema, partition_by=[_PARTITION_COLUMN]
        )

    def add(self, fetches: DataFrame) -> None:
        """Append the uncached pages as a new run. Fetches of cached pages are dropped before parsing."""
        last_batch = self._table.last_batch()
        run_id = int(last_batch.label) + 1 if last_batch else 1
        cache_misses = (
            fetches.join(
                broadcast_if_small(self.hits(fetches)),
                list(PAGE_KEY_COLUMNS),
                "left_anti",
            )
            if last_batch
            else fetches
        )
        pages = with_boundary_trades(
            deduplicate_pages(
                parse_responses(repartition_for_parsing(cache_misses, "fetch_id"))
            )
        )
        output_df = with_columns(
            pages, added_in_run=str(run_id), **{_PARTITION_COLUMN: _PAIR_PARTITION_EXPR}
        )
        self._table.append(
            output_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
                _PARTITION_COLUMN, *PAGE_KEY_COLUMNS
            ),
            str(run_id),
        )

    def hits(self, fetches: DataFrame) -> DataFrame:
        """Return the pair and cursor of each fetched page that is already cached.

        The scan reads only those two columns, prunes partitions to the fetched pairs and skips files outside the
        fetched cursor range. The fetched keys are broadcast if they fit within the broadcast limit.
        """
        requested_keys = broadcast_if_small(
            fetches.select(*PAGE_KEY_COLUMNS).distinct()
        )
        min_cursor, max_cursor = requested_keys.selectExpr(
            "coalesce(min(since_ns), 0)", "coalesce(max(since_ns), 0)"
        ).first()
        candidate_pages = self._in_folders_of(requested_keys).filter(
            f"since_ns BETWEEN {min_cursor} AND {max_cursor}"
        )
        return candidate_pages.select(*PAGE_KEY_COLUMNS).join(
            requested_keys, list(PAGE_KEY_COLUMNS), "left_semi"
        )

    def pages(self, run_id: int | None = None) -> DataFrame:
        """Return all pages, or those of one run, with their trades, next cursor and the run that added them."""
        pages = (
            self._table.read()
            if run_id is None
            else self._table.read_batches([str(run_id)])
        )
        return pages.select(*PAGE, "added_in_run")

    def trades(self, pairs: DataFrame) -> DataFrame:
        """Return the trades of the given pairs, deduplicated where pages overlap."""
        return page_trades(
            self._in_folders_of(pairs).select(*PAGE).join(pairs, "pair", "left_semi")
        )

    def edges_around(self, run_id: int) -> DataFrame:
        """Return the boundary trades of all pages cached as of a run, for the pairs that run added pages to."""
        pairs = broadcast_if_small(self.pages(run_id).select("pair").distinct())
        boundaries = (
            self._in_folders_of(pairs)
            .filter(f"added_in_run <= {run_id}")
            .join(pairs, "pair")
        )
        return materialize(
            boundaries.selectExpr(
                *PAGE_KEY_COLUMNS,
                "fetch_id",
                *BOUNDARY_TRADES,
                f"added_in_run = {run_id} AS is_new",
            )
        )

    def fruitful_runs(self) -> list[int]:
        """Return the IDs of the runs that added at least one page, in ascending order."""
        return sorted(
            int(label)
            for label in self._table.labels()
            if self._table.folder.child(batch_folder_name(label)).names()
        )

    def label(self, run_id: int) -> str:
        """Return a batch label that identifies this cache as of the given run."""
        return f"{self.folder.identity()}.{run_id}"

    def _in_folders_of(self, pairs: DataFrame) -> DataFrame:
        partition_values = pairs.selectExpr(
            f"collect_set({_PAIR_PARTITION_EXPR})"
        ).first()[0]
        return self._table.read().filter(
            f"{_PARTITION_COLUMN} IN ({', '.join(map(str, partition_values)) or 'NULL'})"
        )


def publish_history(fetches: DataFrame, cache: PageCache, trades_topic: Topic) -> None:
    """Cache new pages and publish their new trades, so that the topic holds each cached trade exactly once."""
    cache.add(fetches)
    commit_log = cache.folder.child("published")
    for run_id in cache.fruitful_runs():
        if not commit_log.has(f"{run_id}.json"):
            new_trades = incremental_trades(
                cache.pages(run_id), cache.edges_around(run_id)
            )
            trades_topic.publish(
                encode_trades(new_trades, ("since_ns", "pos")), cache.label(run_id)
            )
            commit_log.write_record(f"{run_id}.json", {"label": cache.label(run_id)})


def backfill(
    fetches: DataFrame, rules: BarRules, offline_table: DailyTable, workspace: str
) -> None:
    """Parse history responses into trades, build tick-imbalance bars and upsert them into the offline table.

    Each stage checkpoints under ``workspace``, and a rerun resumes from there. New pages, including those that
    fill a gap, add only their own trades. Each symbol's aggregation resumes from its last bar before the first new
    page, and previously written bars that no longer exist are retired. All other keys are left unchanged.
    """
    stages = _BackfillStages(fetches.sparkSession, workspace)
    cache = stages.cache
    cache.add(fetches)
    pending_runs = takewhile(
        lambda run_id: not offline_table.has(cache.label(run_id)),
        reversed(cache.fruitful_runs()),
    )
    for run_id in sorted(pending_runs):
        if not stages.bars.has(cache.label(run_id)):
            stages.add_trades(run_id)
            stages.rebuild_bars(run_id, rules)
        stages.bars.deliver(offline_table, cache.label(run_id))


def repair_backfill(
    fetches: DataFrame, rules: BarRules, offline_table: DailyTable, workspace: str
) -> DataFrame:
    """Rerun :func:`backfill` after retried requests, and report each bar as added, kept or retired."""
    previous_snapshot = offline_table.read()
    backfill(fetches, rules, offline_table, workspace)
    return diff_snapshots(previous_snapshot, offline_table.read())


class _BackfillStages:
    """Staging tables between responses and the offline table. Only a page's first trade can change duplicate status."""

    def __init__(self, spark: SparkSession, workspace: str) -> None:
        self.cache = PageCache(spark, f"{workspace}/page_cache")
        self.openings = KeyedTable(
            spark, f"{workspace}/opening_trades", _OPENING_TRADE, ["symbol", "since_ns"]
        )
        self.later = AppendTable(spark, f"{workspace}/later_trades", _PAGE_TRADE)
        self.bars = BarHistory(spark, f"{workspace}/bars")

    def add_trades(self, run_id: int) -> None:
        label = self.cache.label(run_id)
        self.later.append(trades_after_first(self.cache.pages(run_id)), label)
        self.openings.upsert(
            explode_trades(
                flag_overlap(self.cache.edges_around(run_id)),
                "array(opening)",
                "repeats",
            ),
            label,
        )

    def rebuild_bars(self, run_id: int, rules: BarRules) -> None:
        trades = with_columns(
            union_all([self.later.read(), self.openings.read().filter("NOT repeats")]),
            trade_seq="since_ns",
        )
        stale_bars, resume_state = self.bars.read(), None
        if not stale_bars.isEmpty():
            new_pages = self.cache.pages(run_id).withColumnRenamed("pair", "symbol")
            changed_symbols = broadcast_if_small(
                aggregate_by(new_pages, ["symbol"], changed_from="min(since_ns)")
            )
            existing_bars = self.bars.read().join(changed_symbols, "symbol")
            stale_bars = existing_bars.filter("last_trade_seq >= changed_from").select(
                *RAW_TICK_BAR_SCHEMA
            )
            resume_state = materialize(
                carried_state(
                    existing_bars.filter("last_trade_seq < changed_from").select(
                        *RAW_TICK_BAR_SCHEMA
                    )
                )
            )
            mapped_symbols = changed_symbols.join(
                rules.symbol_map, "symbol", "left_semi"
            )
            trades = _filter_after_last_bar(
                trades, mapped_symbols.join(resume_state, "symbol", "left")
            )
        new_bars = materialize(
            fold_tick_bars(rules.usable_trades(trades, TICK_IMBALANCE), resume_state)
        )
        self.bars.revise(stale_bars, new_bars, self.cache.label(run_id))


def _filter_after_last_bar(trades: DataFrame, last_bars: DataFrame) -> DataFrame:
    """Return each given symbol's trades after its last bar, or all of its trades if that bar is null.

    The minimum cursor is inlined as a literal so that predicate pushdown skips earlier files.
    """
    high_water_marks = broadcast_if_small(
        last_bars.selectExpr(
            "symbol", f"coalesce(last_trade_seq, {-(2**63)}) AS last_seq", "last_pos"
        )
    )
    min_cursor = high_water_marks.selectExpr("coalesce(min(last_seq), 0)").first()[0]
    joined_df = trades.filter(f"since_ns >= {min_cursor}").join(
        high_water_marks, "symbol"
    )
    return joined_df.filter(
        "struct(since_ns, pos) > struct(last_seq, last_pos)"
    ).select(*trades.columns)


def get_downloaded_pages(fetches: DataFrame) -> DataFrame:
    """Parse and deduplicate downloaded pages, for jobs that do not use a page cache."""
    return materialize(
        deduplicate_pages(parse_responses(repartition_for_parsing(fetches, "fetch_id")))
    )


def get_archived_trades(
    frames: DataFrame, fetches: DataFrame, symbol_map: DataFrame
) -> DataFrame:
    """Union the trades from archived live frames and history pages, adding the product ID where it is known."""
    live_trades = with_columns(
        select_valid_trades(
            parse_candidate_trades(repartition_for_parsing(frames, "frame_id"))
        ),
        source="'live'",
        source_id="frame_id",
    )
    history_trades = with_columns(
        page_trades(get_downloaded_pages(fetches)),
        source="'history'",
        source_id="fetch_id",
    )
    return (
        union_all([live_trades, history_trades])
        .join(symbol_map, "symbol", "left")
        .selectExpr(
            "source",
            "source_id",
            "pos",
            "symbol",
            "product_id",
            "side",
            "price",
            "volume",
            "ts",
            "exchange",
        )
    )
