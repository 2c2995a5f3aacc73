"""Skew-resistant window operations on series that may be too large for one task.

Bars and indicators are window functions over one product's rows, and one product can account for a
large share of the data. A plain ``PARTITION BY product`` would send all of it to a single task.
Instead, rows are range-partitioned by (key, order) into equally sized *spans*, one per task:

1. A first pass counts the rows per series and samples cut points. If no series exceeds a task's
   share of the rows, nothing is split and windows are partitioned by key as usual.
2. Otherwise a second pass aggregates the *blocks* between cut points. This small table provides
   the prefix totals for the series that each span starts in.
3. Rows are shuffled to their spans once. A block near a span boundary is also replicated to the
   adjacent span as *overlap* rows if window frames there extend into it.

Sampling only affects how balanced the spans are, never the results. A row's span depends only on
its values, so task retries are deterministic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    cached,
    with_columns,
    materialize,
    sql_literal,
    aggregate_by,
    union_all,
)

SPAN = "_span"

# Series up to this length are never split: the extra pass would cost more than it saves.
UNSPLIT_ROW_LIMIT_KEY = "spark.tickloom.alwaysWholeRows"
DEFAULT_UNSPLIT_ROW_LIMIT = 32_768

_BLOCKS_PER_SPAN = 16
_CANDIDATES_PER_BLOCK = 64
_MAX_BLOCKS = 131_072
_MAX_CANDIDATES = 1_000_000
# Number of binary search steps that use literals in the query plan, and number per subsequent broadcast join.
_INLINE_SEARCH_STEPS = 7
_JOIN_SEARCH_STEPS = 5

_BLOCK = "_block"
_OWNED = "_owned"
_PRIOR_TOTAL_PREFIX = "_before_"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def window_clause(
    partition_cols: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def preceding_window_clause(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    """Build an ``OVER`` clause covering all rows before the current row."""
    return window_clause(partition_cols, order, _PRECEDING_ROWS_FRAME)


@dataclass(frozen=True)
class Series:
    """A DataFrame with one series per value of ``keys``, each totally ordered by ``order``.

    Key and order columns must not contain nulls. Call :meth:`spans`, apply expressions built from
    the window properties to the result, and finish with :meth:`own_rows`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    cuts: tuple[dict[str, Any], ...] = ()
    block_rows: float = 1
    blocks_per_span: int = 1

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Count the rows per series and select cut points if any series is too long.

        ``rows`` is scanned here and up to twice more, so materialize it first if it is expensive to compute.
        """
        with take_census(rows, keys, order) as key_stats:
            return key_stats.series(rows, keys)

    @classmethod
    def short(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], at_most: int
    ) -> Series:
        """Create an unsplit ``Series`` from a known maximum length, without scanning the data."""
        return cls(rows, tuple(keys), tuple(order), longest=at_most)

    @property
    def is_cut(self) -> bool:
        """Whether a series may be split across multiple spans."""
        return bool(self.cuts)

    @property
    def in_order(self) -> str:
        """Window clause for ``lag``, ``lead`` and ``row_number``."""
        return self._over("")

    @property
    def earlier(self) -> str:
        """Window clause covering the span's rows before the current row."""
        return self._over(_PRECEDING_ROWS_FRAME)

    @property
    def whole_span(self) -> str:
        """Window clause covering all rows of the series within the span."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def so_far(self, reset_key: str | None = None) -> str:
        """Return a cumulative window within the span, optionally resetting when ``reset_key`` changes."""
        return self._over("ROWS UNBOUNDED PRECEDING", reset_key)

    def last(self, n_rows: int) -> str:
        """Return a rolling window over the current row and the ``n_rows - 1`` preceding rows."""
        return self._over(f"ROWS {n_rows - 1} PRECEDING")

    def within(self, start_offset: int, end_offset: int) -> str:
        """Return a range window between two offsets from the current row's value in the single order column."""
        return self._over(
            f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
        )

    @property
    def starts_here(self) -> str:
        """SQL predicate that is true if the span contains the first row of the series."""
        return f"{_PRIOR_TOTAL_PREFIX}rows = 0"

    @property
    def position(self) -> str:
        """SQL expression for a row's zero-based index in the full series."""
        return f"(row_number() {self.in_order} - 1L + {_PRIOR_TOTAL_PREFIX}rows)"

    def running_sum(self, column: str) -> str:
        """Return SQL for the cumulative sum, across spans, of a column listed in ``sums``."""
        return f"(coalesce(sum({column}) {self.so_far()}, 0) + {_PRIOR_TOTAL_PREFIX}{column})"

    def running_max(self, column: str) -> str:
        """Return SQL for the cumulative maximum, across spans, of a column listed in ``maxima``."""
        return f"greatest(max({column}) {self.so_far()}, {_PRIOR_TOTAL_PREFIX}{column})"

    def spans(
        self,
        look_back: int = 0,
        look_ahead: int = 0,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ) -> DataFrame:
        """Partition the rows into spans that overlap by at least ``look_back`` and ``look_ahead`` rows."""
        agg_funcs = {
            "rows": "sum",
            **dict.fromkeys(sums, "sum"),
            **dict.fromkeys(maxima, "max"),
        }
        prior_defaults = {
            _PRIOR_TOTAL_PREFIX + column: "0" if agg_func == "sum" else "NULL"
            for column, agg_func in agg_funcs.items()
        }
        if not self.is_cut:
            return with_columns(
                self.rows, **{SPAN: "0", _OWNED: "true"}, **prior_defaults
            )

        if look_back or look_ahead:
            # Make each span at least as long as its overlap.
            cut_points = self.cuts
            blocks_per_span = max(
                self.blocks_per_span,
                math.ceil((look_back + look_ahead) / self.block_rows),
            )
        else:
            cut_points = self.cuts[self.blocks_per_span - 1 :: self.blocks_per_span]
            blocks_per_span = 1
        owner_span = f"int({_BLOCK} div {blocks_per_span})"
        rows_with_block = _assign_blocks(
            self.rows, [*self.keys, *self.order], cut_points
        )
        routes = _route_blocks_to_spans(
            rows_with_block, self.keys, owner_span, agg_funcs, look_back, look_ahead
        )
        # Safe to broadcast: only series containing a cut point have routes, so there are at most a few per block.
        routed = rows_with_block.join(F.broadcast(routes), [*self.keys, _BLOCK], "left")
        return routed.selectExpr(
            *self.rows.columns,
            *(
                f"coalesce({name}, {default}) AS {name}"
                for name, default in prior_defaults.items()
            ),
            f"coalesce({SPAN}, {owner_span}) AS {SPAN}",
            f"coalesce({SPAN}, {owner_span}) = {owner_span} AS {_OWNED}",
        ).repartitionById(len(cut_points) // blocks_per_span + 1, SPAN)

    def fill_forward(
        self, rows: DataFrame, columns: Sequence[str], position: str
    ) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the last non-null value in the series, across spans.

        Overlap rows may hold values computed from incomplete windows, so each span is seeded from earlier spans instead.
        """
        owned_exprs = {name: f"IF({_OWNED}, {name}, NULL)" for name in columns}
        fill_exprs = {
            name: f"last({expr}) IGNORE NULLS {self.so_far()}"
            for name, expr in owned_exprs.items()
        }
        if not (columns and self.is_cut):
            return with_columns(rows, **fill_exprs)
        last_value_exprs = {
            name: f"max_by({name}, IF({expr} IS NULL, NULL, {position}))"
            for name, expr in owned_exprs.items()
        }
        seed_values = aggregate_by(
            rows, [*self.keys, SPAN], **last_value_exprs
        ).selectExpr(
            *self.keys,
            SPAN,
            *(
                f"last({name}) IGNORE NULLS {preceding_window_clause(self.keys, [SPAN])} AS {_PRIOR_TOTAL_PREFIX}{name}"
                for name in columns
            ),
        )
        # Only a series that started in an earlier span has a seed value, and each span has at most one such series.
        seed_values = seed_values.dropna(
            how="all", subset=[_PRIOR_TOTAL_PREFIX + name for name in columns]
        )
        seeded = rows.join(F.broadcast(seed_values), [*self.keys, SPAN], "left")
        return with_columns(
            seeded,
            **{
                name: f"coalesce({expr}, {_PRIOR_TOTAL_PREFIX}{name})"
                for name, expr in fill_exprs.items()
            },
        )

    @staticmethod
    def own_rows(rows: DataFrame) -> DataFrame:
        """Drop the overlap rows replicated from adjacent spans and the internal partitioning columns."""
        return rows.filter(_OWNED).drop(
            SPAN,
            _OWNED,
            *(name for name in rows.columns if name.startswith(_PRIOR_TOTAL_PREFIX)),
        )

    def _over(self, frame: str, reset_key: str | None = None) -> str:
        return window_clause(
            [*self.keys, SPAN, *([reset_key] if reset_key else [])], self.order, frame
        )


@dataclass(frozen=True)
class KeyStats:
    """Row counts by key. About one in ``one_in`` rows is sampled as a candidate cut point and counted separately."""

    counts: DataFrame
    order: tuple[str, ...]
    always_whole: int
    smallest_span: int
    one_in: int

    def series(self, rows: DataFrame, keys: Sequence[str]) -> Series:
        """Build a ``Series`` from all or some of the counted rows, keyed by all or some of the counted keys."""
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lengths = aggregate_by(self.counts, keys, length="sum(length)")
        n_rows, max_length = lengths.selectExpr(
            "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
        ).first()
        if max_length <= max(self.always_whole, n_rows / n_tasks):
            return Series.short(rows, keys, self.order, at_most=max_length)

        n_spans = min(n_tasks, n_rows // self.smallest_span, _MAX_BLOCKS // 2)
        blocks_per_span = min(_BLOCKS_PER_SPAN, _MAX_BLOCKS // n_spans)
        n_blocks = n_spans * blocks_per_span
        sample_fraction = (
            min(n_blocks * _CANDIDATES_PER_BLOCK, _MAX_CANDIDATES)
            * self.one_in
            / n_rows
        )
        candidates = self.counts.filter(f"{self.order[0]} IS NOT NULL").sample(
            min(1.0, sample_fraction), seed=0
        )
        cut_points = _select_cut_points(candidates, [*keys, *self.order], n_blocks)
        return Series(
            rows,
            tuple(keys),
            self.order,
            max_length,
            cut_points,
            n_rows / n_blocks,
            blocks_per_span,
        )


@contextmanager
def take_census(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Iterator[KeyStats]:
    """Compute key statistics in one scan and cache them for every ``Series`` built inside the ``with`` block."""
    unsplit_row_limit = int(
        rows.sparkSession.conf.get(
            UNSPLIT_ROW_LIMIT_KEY, str(DEFAULT_UNSPLIT_ROW_LIMIT)
        )
    )
    min_span_rows = math.ceil(unsplit_row_limit / 4)
    sample_interval = math.ceil(min_span_rows / (2 * _BLOCKS_PER_SPAN))
    is_candidate = (
        f"pmod(xxhash64({', '.join([*keys, *order])}), {sample_interval}) = 0"
    )
    masked = rows.selectExpr(
        *keys, *(f"IF({is_candidate}, {name}, NULL) AS {name}" for name in order)
    )
    # Spark does not automatically coalesce the small partitions of a cached result.
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    with cached(
        aggregate_by(masked, [*keys, *order], length="count(*)").coalesce(n_cores)
    ) as counts:
        yield KeyStats(
            counts, tuple(order), unsplit_row_limit, min_span_rows, sample_interval
        )


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive, zero-based row numbers within each series."""
    series = Series.measure(rows, keys, order)
    return series.own_rows(
        with_columns(series.spans(), **{output_col: series.position})
    )


def interleave_events(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str = "0L",
) -> DataFrame:
    """Union events and probes and add ``n_events``, the running event count per key.

    An event's count includes itself, and a probe's includes all events at or before its ``time_col``.
    This turns an as-of join into an equi-join on ``n_events``. ``is_event`` distinguishes events from
    probes, and ``tie_break`` orders rows of the same type with equal times.
    """
    combined = union_all(
        [
            with_columns(events, _event="1", _probe="0"),
            with_columns(probes, _event="0", _probe="1"),
        ]
    )
    series = Series.measure(
        with_columns(combined, _tie=tie_break), keys, [time_col, "_probe", "_tie"]
    )
    counted = with_columns(
        series.spans(sums=["_event"]),
        n_events=series.running_sum("_event"),
        is_event="_event = 1",
    )
    return series.own_rows(counted).drop("_event", "_probe", "_tie")


def _place(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a composite sort key over ``columns`` that round-trips losslessly through JSON."""
    dtypes = dict(rows.dtypes)
    return f"struct({', '.join(f'unix_micros({name})' if dtypes[name] == 'timestamp' else name for name in columns)})"


def _select_cut_points(
    candidates: DataFrame, columns: Sequence[str], n_blocks: int
) -> tuple[dict[str, Any], ...]:
    """Return the sort keys that divide a bounded sample into ``n_blocks`` equally sized ranges."""
    sorted_sample = candidates.selectExpr(
        f"to_json(sort_array(collect_list({_place(candidates, columns)})))"
    )
    sort_keys = json.loads(sorted_sample.first()[0])
    return (
        tuple(
            sort_keys[block * len(sort_keys) // n_blocks]
            for block in range(1, n_blocks)
        )
        if sort_keys
        else ()
    )


def _assign_blocks(
    rows: DataFrame, columns: Sequence[str], cut_points: Sequence[dict[str, Any]]
) -> DataFrame:
    """Assign each row a block ID by binary search over the cut points, using one projection per step.

    Every task deserializes the plan, so only the few cut points for the first steps are inlined. The
    rest, at most ``_MAX_BLOCKS``, are broadcast, and each row is joined to those in its current search range.
    """
    rows = with_columns(rows, _place=_place(rows, columns), **{_BLOCK: "0"})
    cuts_type = f"array<{dict(rows.dtypes)['_place']}>"

    def apply_search_step(rows: DataFrame, midpoint: str) -> DataFrame:
        return with_columns(
            rows, **{_BLOCK: f"shiftleft({_BLOCK}, 1) | IF({midpoint} <= _place, 1, 0)"}
        )

    strides = [2**depth for depth in reversed(range(len(cut_points).bit_length()))]
    for stride in strides[:_INLINE_SEARCH_STEPS]:
        midpoints_json = json.dumps(cut_points[stride - 1 :: 2 * stride])
        rows = apply_search_step(
            rows,
            f"get(from_json({sql_literal(midpoints_json)}, '{cuts_type}'), {_BLOCK})",
        )
    for first_step in range(_INLINE_SEARCH_STEPS, len(strides), _JOIN_SEARCH_STEPS):
        join_strides = strides[first_step : first_step + _JOIN_SEARCH_STEPS]
        width, min_stride = 2 * join_strides[0], join_strides[-1]
        cuts_by_block = [
            json.dumps(
                cut_points[start + min_stride - 1 : start + width - 1 : min_stride]
            )
            for start in range(0, len(cut_points) + 1, width)
        ]
        lookup = rows.sparkSession.createDataFrame(
            pa.table({"block": range(len(cuts_by_block)), "cuts": cuts_by_block})
        )
        lookup = materialize(
            lookup.selectExpr(
                f"int(block) AS {_BLOCK}", f"from_json(cuts, '{cuts_type}') AS _cuts"
            )
        )
        rows = rows.join(F.broadcast(lookup), _BLOCK, "left")
        for step, stride in enumerate(join_strides):
            rows = apply_search_step(
                rows,
                f"get(_cuts, (2 * ({_BLOCK} % {2**step}) + 1) * {stride // min_stride} - 1)",
            )
        rows = rows.drop("_cuts")
    return rows.drop("_place")


def _route_blocks_to_spans(
    rows_with_block: DataFrame,
    keys: Sequence[str],
    owner_span: str,
    agg_funcs: Mapping[str, str],
    look_back: int,
    look_ahead: int,
) -> DataFrame:
    """Return one row per block and destination span, with the prefix totals before that span's first row."""
    block_aggs = {
        f"_total_{column}": f"{agg_func}({column})"
        for column, agg_func in agg_funcs.items()
    }
    blocks = aggregate_by(
        rows_with_block, [*keys, _BLOCK], **(block_aggs | {"_total_rows": "count(*)"})
    )
    preceding_window = preceding_window_clause(keys, [_BLOCK])
    blocks = with_columns(
        blocks,
        **{
            _PRIOR_TOTAL_PREFIX
            + column: f"{agg_func}(_total_{column}) {preceding_window}"
            for column, agg_func in agg_funcs.items()
        },
        **{SPAN: owner_span},
        _is_cut=f"min({owner_span}) {window_clause(keys)} < max({owner_span}) {window_clause(keys)}",
    ).filter("_is_cut")
    if look_back or look_ahead:
        span_window = window_clause([*keys, SPAN], [_BLOCK])
        prior_totals = {
            _PRIOR_TOTAL_PREFIX
            + column: f"first({_PRIOR_TOTAL_PREFIX}{column}) {span_window}"
            for column in agg_funcs
        }
        blocks = with_columns(
            _replicate_blocks_to_spans(blocks, keys, look_back, look_ahead),
            **prior_totals,
        )
    return blocks.selectExpr(
        *keys, _BLOCK, SPAN, *(_PRIOR_TOTAL_PREFIX + column for column in agg_funcs)
    )


def _replicate_blocks_to_spans(
    blocks: DataFrame, keys: Sequence[str], look_back: int, look_ahead: int
) -> DataFrame:
    """Replicate each block to every span that owns a row whose window frame overlaps the block."""
    blocks = with_columns(blocks, _start=f"coalesce({_PRIOR_TOTAL_PREFIX}rows, 0)")
    start_order = ["_start"]

    def span_at_offset(offset: int) -> str:
        """Return SQL for the span that owns the row ``offset`` rows after the block's first row."""
        return f"max({SPAN}) {window_clause(keys, start_order, f'RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} FOLLOWING')}"

    first_span = f"coalesce({span_at_offset(-look_ahead)}, first({SPAN}) {window_clause(keys, start_order)})"
    span_ranges = with_columns(
        blocks, _first=first_span, _far=span_at_offset(look_back - 1)
    )
    span_ranges = with_columns(
        span_ranges,
        _last=f"greatest(lead(_far) {window_clause(keys, start_order)}, {SPAN})",
    )
    return with_columns(span_ranges, **{SPAN: "explode(sequence(_first, _last))"})
