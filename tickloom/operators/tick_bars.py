"""Tick-imbalance bars.

Buys count +1 and sells -1. The trade that brings the absolute imbalance to the threshold closes the
bar and resets the imbalance to 0. This can be computed without a sequential scan. Take the
cumulative sum of trade signs, which never resets (``walk``), and call each multiple of
``ceil(threshold)`` a *mark*. A bar closes exactly when the cumulative sum reaches a mark that
differs from the previously reached mark, so bar boundaries can be derived with window functions.

Long series are split into spans. Each span has its starting cumulative sum but not the last mark
before it, so it always places a provisional boundary at its first mark and aggregates the trades
between boundaries into partial bars (numbered by ``piece``). A summary table with one row per span
then determines whether that first boundary is valid and how many bars precede the span, and partial
bars of the same bar are merged. A bar left open by a previous run is merged as one more partial
bar, which lets streaming and incremental jobs share this code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    with_columns,
    last_per_key,
    materialize,
    aggregate_by,
    union_all,
)
from tickloom.functions.times import seconds_between
from tickloom.operators.series import (
    SPAN,
    KeyStats,
    Series,
    window_clause,
    preceding_window_clause,
)
from tickloom.operators.trades import assert_in_order_sql
from tickloom.schemas import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_OHLCV_SCHEMA,
    TRADE_TIME_ORDER,
    Columns,
)

# Bars are built separately for each raw symbol that maps to a product.
SYMBOL_SERIES_KEY = ("symbol", "product_id")
CLOSING_ORDER = ("last_trade_seq", "last_pos")

# Unrounded bar aggregates, including the state needed to merge in more trades.
_RAW_MEASURES: Columns = {
    **BAR_OHLCV_SCHEMA,
    "previous_end_time": "timestamp",
    "price_mean": "double",
    "price_variance": "double",
    "max_buy_run": "bigint",
    "max_sell_run": "bigint",
    "last_run": "bigint",
    "last_trade_seq": "bigint",
    "last_pos": "bigint",
}
RAW_TICK_BAR_SCHEMA: Columns = {
    "symbol": "string",
    "product_id": "string",
    "bar_seq": "bigint",
    "closed": "boolean",
    **_RAW_MEASURES,
}

_PARTIAL_BAR_ORDER = f"struct({SPAN}, piece)"
_POOLED_MEAN = "sum(price_mean * ticks) / sum(ticks)"
_POOLED_VARIANCE = f"""aggregate(
    collect_list(struct(ticks, price_mean, price_variance)), 0D,
    (total, p) -> total + p.ticks * (p.price_variance + pow(p.price_mean - {_POOLED_MEAN}, 2))
) / sum(ticks)"""
# Run lengths are signed. A run continues into the next partial bar if that bar starts with the same sign.
_MERGED_RUN_LENGTH = (
    "p.first_run + IF(signum(runs.last) = signum(p.first_run), runs.last, 0)"
)
_MERGED_RUNS = f"""aggregate(
    sort_array(collect_list(struct({SPAN}, piece, ticks, first_run, last_run))),
    named_struct('last', 0L, 'buy', 0L, 'sell', 0L),
    (runs, p) -> named_struct(
        'last', IF(abs(p.first_run) = p.ticks, {_MERGED_RUN_LENGTH}, p.last_run),
        'buy', greatest(runs.buy, {_MERGED_RUN_LENGTH}),
        'sell', greatest(runs.sell, -({_MERGED_RUN_LENGTH}))))"""

# Per measure: (partial aggregate over trades numbered by n, merge aggregate over partial bars).
# A bar has at most two partial bars per span, which bounds the size of the lists collected above.
_MEASURE_AGGREGATES = {
    "open": ("min_by(price, n)", f"min_by(open, {_PARTIAL_BAR_ORDER})"),
    "high": ("max(price)", "max(high)"),
    "low": ("min(price)", "min(low)"),
    "close": ("max_by(price, n)", f"max_by(close, {_PARTIAL_BAR_ORDER})"),
    "volume": ("sum(volume)", "sum(volume)"),
    "cumulative_trade_amount": ("sum(price * volume)", "sum(cumulative_trade_amount)"),
    "start_time": ("min_by(ts, n)", f"min_by(start_time, {_PARTIAL_BAR_ORDER})"),
    "end_time": ("max_by(ts, n)", f"max_by(end_time, {_PARTIAL_BAR_ORDER})"),
    "tick_imbalance": ("sum(sign)", "sum(tick_imbalance)"),
    "ticks": ("count(*)", "sum(ticks)"),
    "previous_end_time": (
        "min_by(ts_before, n)",
        f"min_by(coalesce(previous_end_time, entry_time), {_PARTIAL_BAR_ORDER})",
    ),
    "price_mean": ("avg(price)", _POOLED_MEAN),
    "price_variance": ("var_pop(price)", _POOLED_VARIANCE),
    "max_buy_run": (
        "greatest(max(run), 0)",
        f"greatest(max(max_buy_run), {_MERGED_RUNS}.buy)",
    ),
    "max_sell_run": (
        "greatest(-min(run), 0)",
        f"greatest(max(max_sell_run), {_MERGED_RUNS}.sell)",
    ),
    "last_run": ("max_by(run, n)", f"{_MERGED_RUNS}.last"),
    "last_trade_seq": (
        "max_by(trade_seq, n)",
        f"max_by(last_trade_seq, {_PARTIAL_BAR_ORDER})",
    ),
    "last_pos": ("max_by(pos, n)", f"max_by(last_pos, {_PARTIAL_BAR_ORDER})"),
    "exchanges": (
        "collect_set(exchange)",
        "array_distinct(flatten(collect_list(exchanges)))",
    ),
}

# Volumes have 8 decimals. Rounding off floating-point summation error first makes ties round deterministically.
_ROUNDED_TOTALS = {
    "volume": "bround(round(volume, 8), 4)",
    "cumulative_trade_amount": "bround(cumulative_trade_amount, 4)",
}
_DURATION_SECONDS = seconds_between("start_time", "end_time")


def fold_tick_bars(
    trades: DataFrame,
    previous: DataFrame | None = None,
    by_trade_time: bool = False,
    census: KeyStats | None = None,
) -> DataFrame:
    """Aggregate valid trades into raw bars per symbol. The last bar of each symbol may be open.

    ``previous`` is the :func:`carried_state` of a prior run; a trade that sorts before its last trade raises an error.
    Trades are processed in arrival order unless ``by_trade_time`` is set. Passing key stats as ``census`` avoids a scan.
    """
    series = _build_signed_series(
        trades, ["symbol"], TRADE_TIME_ORDER if by_trade_time else ARRIVAL_ORDER, census
    )
    segmented = _cut(series, _walk(series, previous))
    return _aggregate_bars(
        replace(series, keys=SYMBOL_SERIES_KEY), segmented, _RAW_MEASURES, previous
    ).selectExpr(*RAW_TICK_BAR_SCHEMA)


def finished_bars(raw_bars: DataFrame) -> DataFrame:
    """Filter to closed bars and compute their rounded output measures."""
    return with_columns(
        raw_bars.filter("closed"),
        **_ROUNDED_TOTALS,
        net_buy_ratio="bround(tick_imbalance / ticks, 4)",
        bar_formation_time_seconds=f"bround({_DURATION_SECONDS}, 4)",
        trade_intensity=f"IF({_DURATION_SECONDS} > 0, bround(ticks / {_DURATION_SECONDS}, 4), 0D)",
        price_volatility="bround(sqrt(price_variance), 4)",
        inter_bar_gap_seconds=f"coalesce({seconds_between('previous_end_time', 'start_time')}, 0D)",
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by product and start time, keeping the one that closed last."""
    return last_per_key(bars, BAR_KEY, [*CLOSING_ORDER, "symbol"])


def carried_state(raw_bars: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Return the latest raw bar per symbol, open or closed, as the state for the next run."""
    all_bars = (
        raw_bars
        if previous is None
        else raw_bars.unionByName(previous.filter("closed"))
    )
    return last_per_key(all_bars, SYMBOL_SERIES_KEY, ["bar_seq"])


def describe_open_bars(state: DataFrame) -> DataFrame:
    """Summarize each symbol's open bar in a :func:`carried_state`, using an empty bar if the last one is closed."""
    return state.selectExpr(
        "symbol",
        "bar_seq + int(closed) AS closed_bars",
        "IF(closed, end_time, previous_end_time) AS previous_end_time",
        "IF(closed, 0, ticks) AS ticks",
        "IF(closed, 0, (ticks + tick_imbalance) div 2) AS buy_trades",
        "IF(closed, 0, tick_imbalance) AS imbalance",
        *(
            f"IF(closed, 0, {name}) AS {name}"
            for name in ("volume", "cumulative_trade_amount")
        ),
        *(
            f"IF(closed, NULL, {name}) AS {name}"
            for name in ("open", "high", "low", "start_time")
        ),
    )


def build_consolidated_bars(trades: DataFrame) -> DataFrame:
    """Build closed bars per product across all of its symbols, in trade-time order."""
    series = _build_signed_series(trades, ["product_id"], TRADE_TIME_ORDER)
    bars = _aggregate_bars(
        series, _cut(series, _walk(series)), [*BAR_OHLCV_SCHEMA, "exchanges"]
    )
    return with_columns(bars.filter("closed"), **_ROUNDED_TOTALS).selectExpr(
        "product_id",
        "bar_seq",
        *BAR_OHLCV_SCHEMA,
        "bigint(size(exchanges)) AS n_exchanges",
    )


def assign_trades_to_bars(trades: DataFrame) -> DataFrame:
    """Tag each valid trade with its bar, the running imbalance and whether that bar is complete."""
    series = _build_signed_series(trades, ["symbol"], ARRIVAL_ORDER)
    segmented = _cut(series, _walk(series))
    return _place(
        series, segmented, _aggregate_partial_bars(series, segmented, ["end_time"])
    ).selectExpr(
        *ARRIVAL_ORDER,
        "symbol",
        "bar_seq",
        "walk - coalesce(mark_before, entry_mark) AS imbalance",
        "closed AS closes_bar",
        "bar_seq < coalesce(series_bars, span_cuts) AS bar_complete",
    )


def sweep_thresholds(trades: DataFrame, factors: Iterable[float]) -> DataFrame:
    """Compute bar count and size statistics per symbol with its threshold scaled by each factor.

    The cumulative sum does not depend on the threshold, so the trades are shuffled once for all factors.
    """
    series = _build_signed_series(trades, ["symbol"], ARRIVAL_ORDER)
    variants = _walk(series).withColumn(
        "factor", F.explode(F.lit(sorted(set(map(float, factors)))))
    )
    variants = with_columns(variants, threshold="factor * threshold").filter(
        "threshold > 1"
    )
    series = replace(series, keys=("symbol", "factor", "threshold"))
    return aggregate_by(
        _aggregate_bars(
            series, _cut(series, variants), ["ticks", "start_time", "end_time"]
        ),
        series.keys,
        n_bars="count_if(closed)",
        mean_ticks="avg(ticks) FILTER (WHERE closed)",
        max_ticks="max(ticks) FILTER (WHERE closed)",
        mean_seconds=f"avg({_DURATION_SECONDS}) FILTER (WHERE closed)",
        open_ticks="sum(IF(closed, 0, ticks))",
    )


def _build_signed_series(
    trades: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    census: KeyStats | None = None,
) -> Series:
    signed_trades = with_columns(trades, sign="IF(side = 'buy', 1, -1)")
    return (
        census.series(signed_trades, keys)
        if census
        else Series.measure(signed_trades, keys, order)
    )


def _walk(series: Series, previous: DataFrame | None = None) -> DataFrame:
    """Add the cumulative sign sum ``walk``, the row number ``n`` in the span, and the previous trade's sign and time."""
    cumulative = with_columns(
        series.spans(sums=["sign"]),
        n=f"row_number() {series.in_order}",
        walk=series.running_sum("sign"),
        sign_before=f"lag(sign) {series.in_order}",
        ts_before=f"lag(ts) {series.in_order}",
    )
    if previous is None:
        return cumulative
    last_trade = (
        "struct(end_time AS ts, last_trade_seq AS trade_seq, last_pos AS pos) AS folded"
    )
    state = previous.selectExpr(
        *SYMBOL_SERIES_KEY, "IF(closed, 0, tick_imbalance) AS carried", last_trade
    )
    # If the threshold was lowered since the last run, clamp the open bar's imbalance to one trade short of it.
    initial_imbalance = "greatest(1 - ceil(threshold), least(ceil(threshold) - 1, coalesce(carried, 0)))"
    is_out_of_order = f"struct({', '.join(series.order)}) < struct({', '.join(f'folded.{name}' for name in series.order)})"
    with_state = cumulative.join(state, list(SYMBOL_SERIES_KEY), "left")
    return with_columns(
        with_state,
        walk=assert_in_order_sql(is_out_of_order, f"walk + {initial_imbalance}"),
    )


def _cut(series: Series, cumulative: DataFrame) -> DataFrame:
    """Add ``cut_mark`` at partial bar boundaries, the partial bar index ``piece`` and the signed ``run`` length."""
    mark = "CASE WHEN walk % ceil(threshold) = 0 THEN walk END"
    marked = with_columns(
        cumulative,
        mark_before=f"coalesce(last({mark}) IGNORE NULLS {series.earlier}, IF({series.starts_here}, 0, NULL))",
        turn=f"max(IF(sign <=> sign_before, NULL, n)) {series.so_far()}",
    )
    numbered = with_columns(
        with_columns(marked, cut_mark=f"IF(walk <=> mark_before, NULL, {mark})"),
        piece=f"count(cut_mark) {series.earlier}",
        piece_start=f"coalesce(max(IF(cut_mark IS NULL, NULL, n)) {series.earlier}, 0) + 1",
        span_cuts=f"count(cut_mark) {series.whole_span}",
    )
    return with_columns(numbered, run="sign * (n + 1L - greatest(turn, piece_start))")


def _aggregate_partial_bars(
    series: Series, segmented: DataFrame, measures: Iterable[str]
) -> DataFrame:
    """Aggregate the trades between consecutive boundaries into one partial bar."""
    aggregates = {name: _MEASURE_AGGREGATES[name][0] for name in measures}
    if "last_run" in aggregates:
        aggregates["first_run"] = "max_by(run, IF(turn <= piece_start, n, NULL))"
    return aggregate_by(
        segmented, [*series.keys, SPAN, "piece"], cut_mark="max(cut_mark)", **aggregates
    )


def _aggregate_bars(
    series: Series,
    segmented: DataFrame,
    measures: Iterable[str],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return one row per bar. Most partial bars are already complete; only those at a span edge are merged."""
    partial_bars = _aggregate_partial_bars(series, segmented, measures)
    if previous is None and not series.is_cut:
        return _place(series, partial_bars, partial_bars)
    partial_bars = materialize(partial_bars)
    partial_bars = _place(series, partial_bars, partial_bars)
    if previous is not None:
        partial_bars = _resume_from_state(previous, series.keys, partial_bars)
    is_complete = "closed AND piece > coalesce(false_cuts, 0)"
    merge_exprs = {name: _MEASURE_AGGREGATES[name][1] for name in measures}
    merged = aggregate_by(
        partial_bars.filter(f"NOT ({is_complete})"),
        [*series.keys, "bar_seq"],
        closed="bool_or(closed)",
        **merge_exprs,
    )
    return partial_bars.filter(is_complete).selectExpr(*merged.columns).union(merged)


def _place(series: Series, df: DataFrame, partial_bars: DataFrame) -> DataFrame:
    """Assign a series-wide ``bar_seq`` to trades or partial bars and flag the rows that close a bar."""
    if series.is_cut:
        # Small enough to broadcast: only split series have rows, and a span holds at most two such series.
        df = df.join(
            F.broadcast(_compute_span_start_states(series.keys, partial_bars)),
            [*series.keys, SPAN],
            "left",
        )
    else:
        df = with_columns(
            df,
            entry_mark="0L",
            entry_time="NULL",
            false_cuts="0",
            bars_before="0L",
            series_bars="NULL",
        )
    return with_columns(
        df,
        bar_seq="coalesce(bars_before, 0) + greatest(piece - coalesce(false_cuts, 0), 0)",
        closed="cut_mark IS NOT NULL AND piece >= coalesce(false_cuts, 0)",
    )


def _compute_span_start_states(
    keys: Sequence[str], partial_bars: DataFrame
) -> DataFrame:
    """Compute the last mark, last trade time and bar count preceding each span of a split series."""
    spans = aggregate_by(
        partial_bars,
        [*keys, SPAN],
        cuts="count(cut_mark)",
        first_mark="min_by(cut_mark, piece)",
        last_mark="max_by(cut_mark, piece) FILTER (WHERE cut_mark IS NOT NULL)",
        last_time="max_by(end_time, piece)",
    )
    preceding_spans = preceding_window_clause(keys, [SPAN])
    spans = with_columns(
        spans,
        entry_mark=f"coalesce(last(last_mark) IGNORE NULLS {preceding_spans}, 0)",
        entry_time=f"last(last_time) {preceding_spans}",
        n_spans=f"count(*) {window_clause(keys)}",
    )
    return with_columns(
        spans.filter("n_spans > 1"), false_cuts="int(first_mark <=> entry_mark)"
    ).selectExpr(
        *keys,
        SPAN,
        "entry_mark",
        "entry_time",
        "false_cuts",
        f"sum(cuts - false_cuts) {preceding_spans} AS bars_before",
        f"sum(cuts - false_cuts) {window_clause(keys)} AS series_bars",
    )


def _resume_from_state(
    previous: DataFrame, keys: Sequence[str], partial_bars: DataFrame
) -> DataFrame:
    """Continue ``bar_seq`` from the previous state and prepend its open bars as partial bars."""
    offsets = previous.selectExpr(
        *keys, "bar_seq + int(closed) AS first_bar", "end_time AS resume_time"
    )
    renumbered = with_columns(
        partial_bars.join(offsets, list(keys), "left"),
        bar_seq="bar_seq + coalesce(first_bar, 0)",
        entry_time="coalesce(entry_time, resume_time)",
    )
    open_bars = with_columns(
        previous.filter("NOT closed"), **{SPAN: "-1"}, piece="0L", first_run="last_run"
    )
    return union_all([renumbered, open_bars])
