"""Convert parsed history responses into pages, and pages into trades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    first_per_key,
    materialize,
    aggregate_by,
)
from tickloom.functions.times import MICROS_PER_DAY, epoch_micros, timestamp_literal
from tickloom.operators.series import Series, interleave_events
from tickloom.schemas import KRAKEN, Columns
from tickloom.sources.history_answers import PAGE_TRADE_SCHEMA

PAGE_KEY_COLUMNS = ("pair", "since_ns")
PAGE: Columns = {
    "page_key": "string",
    "pair": "string",
    "since_ns": "bigint",
    "fetch_id": "bigint",
    "next_cursor": "bigint",
    "n_elements": "bigint",
    "trades": f"array<{PAGE_TRADE_SCHEMA}>",
}
# A page's first and last trade. Overlap detection needs only these, which avoids shuffling the other trades.
BOUNDARY_TRADES: Columns = {"opening": PAGE_TRADE_SCHEMA, "closing": PAGE_TRADE_SCHEMA}


def response_stats(responses: DataFrame) -> DataFrame:
    """Return the outcome, trade count and first and last trade timestamps of each fetch."""
    return with_columns(
        responses, trades="IF(outcome = 'ok', trades, NULL)"
    ).selectExpr(
        "fetch_id",
        "pair",
        "outcome",
        "IF(outcome IN ('ok', 'empty'), next_cursor, NULL) AS next_cursor",
        "bigint(coalesce(array_size(trades), 0)) AS n_trades",
        "try_element_at(trades, 1).ts AS first_ts",
        "try_element_at(trades, -1).ts AS last_ts",
    )


def deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Return one page per pair and cursor, keeping the first usable response."""
    pages = first_per_key(responses.filter("usable"), PAGE_KEY_COLUMNS, ["fetch_id"])
    return with_columns(
        pages, page_key="md5(concat('pair=', pair, '&since=', since_ns))"
    ).selectExpr(*PAGE)


def with_boundary_trades(pages: DataFrame) -> DataFrame:
    """Add the ``BOUNDARY_TRADES`` columns, which are null for a page without trades."""
    return with_columns(
        pages, opening="try_element_at(trades, 1)", closing="try_element_at(trades, -1)"
    )


def flag_overlap(boundaries: DataFrame) -> DataFrame:
    """Return non-empty pages, with ``repeats`` set if the first trade duplicates the last of the pair's previous page.

    The exchange includes the trade at the cursor in both pages. Any other identical trades are genuine.
    """
    series = Series.measure(
        boundaries.filter("opening IS NOT NULL"), ["pair"], ["since_ns"]
    )
    with_previous = with_columns(
        series.spans(look_back=1), handed_over=f"lag(closing) {series.in_order}"
    )
    is_duplicate = " AND ".join(
        f"opening.{name} <=> handed_over.{name}"
        for name in ("side", "price", "volume", "ts")
    )
    return series.own_rows(with_columns(with_previous, repeats=is_duplicate)).drop(
        "handed_over"
    )


def explode_trades(
    pages: DataFrame, trades_expr: str, *extra_columns: str
) -> DataFrame:
    """Explode the array ``trades_expr`` into one row per trade. ``(since_ns, pos)`` orders a symbol's trades."""
    return pages.selectExpr(
        "pair AS symbol",
        "since_ns",
        f"inline({trades_expr})",
        f"'{KRAKEN}' AS exchange",
        "fetch_id",
        *extra_columns,
    )


def trades_after_first(pages: DataFrame) -> DataFrame:
    """Return all trades except each page's first. These do not depend on any other page."""
    return explode_trades(pages, "slice(trades, 2, size(trades))")


def page_trades(pages: DataFrame) -> DataFrame:
    """Return the trades of all pages, deduplicated at page boundaries."""
    non_overlapping = flag_overlap(with_boundary_trades(pages).drop("trades")).filter(
        "NOT repeats"
    )
    return trades_after_first(pages).union(
        explode_trades(non_overlapping, "array(opening)")
    )


def incremental_trades(new_pages: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the trades to append after loading new pages, given that existing trades cannot be retracted.

    ``boundaries`` holds the boundary trades of both existing and new pages, flagged by ``is_new``. If a page fills
    a gap and its last trade was already emitted by the next existing page, that trade is skipped. If it separates
    two existing pages that appeared to overlap, the second page's first trade is added.
    """
    existing = flag_overlap(boundaries.filter("NOT is_new")).selectExpr(
        *PAGE_KEY_COLUMNS, "NOT repeats AS brought"
    )
    flagged = with_columns(
        flag_overlap(boundaries).join(existing, list(PAGE_KEY_COLUMNS), "left"),
        single="opening.pos = closing.pos",
    )
    series = Series.measure(
        materialize(flagged.filter("NOT (is_new AND single AND repeats)")),
        ["pair"],
        ["since_ns"],
    )
    with_next = with_columns(
        series.spans(look_ahead=1),
        has_close=f"(lead(repeats AND brought) {series.in_order}) IS TRUE",
    )
    opening = "IF(repeats OR brought IS TRUE OR single AND has_close, NULL, opening)"
    closing = "IF(NOT is_new OR single OR has_close, NULL, closing)"
    boundary_trades = explode_trades(
        series.own_rows(with_next), f"array_compact(array({opening}, {closing}))"
    )
    return explode_trades(
        new_pages, "slice(trades, 2, greatest(size(trades) - 2, 0))"
    ).union(boundary_trades)


def trades_in_range(pages: DataFrame, run_day: date, days: int) -> DataFrame:
    """Return the trades from the ``days`` days before ``run_day``.

    A download ends with the first page that reaches the run day. That page is kept in full, and its
    trades on or after the run day are flagged as ``overshoot``.
    """
    end = timestamp_literal(epoch_micros(run_day))
    start = timestamp_literal(epoch_micros(run_day) - days * MICROS_PER_DAY)
    pages_reaching_end = pages.filter(f"try_element_at(trades, -1).ts >= {end}")
    final_pages = broadcast_if_small(
        aggregate_by(pages_reaching_end, ["pair"], final_since_ns="min(since_ns)")
    )
    downloaded = pages.join(final_pages, "pair", "left").filter(
        "(since_ns > final_since_ns) IS NOT TRUE"
    )
    return with_columns(
        page_trades(downloaded).filter(f"ts >= {start}"), overshoot=f"ts >= {end}"
    )


def resume_cursors(responses: DataFrame) -> DataFrame:
    """Return pages whose next cursor has no matching page, marking each gap in a pair's pagination and its end."""
    cursors = materialize(
        aggregate_by(
            responses,
            PAGE_KEY_COLUMNS,
            fetches="count(*)",
            next_cursor="min_by(next_cursor, fetch_id) FILTER (WHERE usable)",
        )
    )
    pages = cursors.filter("next_cursor IS NOT NULL")
    cursor_status = cursors.selectExpr(
        "pair", "since_ns AS cursor", "fetches", "next_cursor IS NOT NULL AS answered"
    )
    unresolved_cursors = (
        pages.selectExpr("pair", "since_ns", "next_cursor AS cursor")
        .join(cursor_status, ["pair", "cursor"], "left")
        .filter("answered IS NOT TRUE")
    )
    page_starts = pages.selectExpr("pair", "since_ns", "since_ns AS cursor")
    interleaved = materialize(
        interleave_events(
            page_starts, unresolved_cursors, ["pair"], "cursor", tie_break="since_ns"
        )
    )
    next_pages = interleaved.filter("is_event").selectExpr(
        "pair", "n_events - 1 AS n_events", "cursor AS next_since_ns"
    )
    return (
        interleaved.filter("NOT is_event")
        .join(next_pages, ["pair", "n_events"], "left")
        .selectExpr(
            "pair",
            "since_ns",
            "cursor AS resume_ns",
            "next_since_ns",
            "coalesce(fetches, 0) AS failed_fetches",
        )
    )
