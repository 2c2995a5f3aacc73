"""Buffer out-of-order trades so that bars can be built in event-time order.

Spark's built-in watermark is shared by all keys and advances only between micro-batches, so results would
depend on batch boundaries. Here each symbol has its own watermark, which is updated on every trade.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    materialize,
    aggregate_by,
)
from tickloom.functions.times import timestamp_literal, micros_between
from tickloom.operators.series import Series
from tickloom.schemas import ARRIVAL_ORDER

STANDARD_LATENESS = timedelta(minutes=10)

TOO_LATE = "too_late"
READY = "ready"
WAITING = "waiting"


def classify_trade_lateness(
    trades: DataFrame, tolerance: timedelta, idle_timeout: timedelta | None = None
) -> DataFrame:
    """Add a ``status`` column to buffered and newly arrived trades.

    A trade is too late if an earlier arrival for its symbol is more than ``tolerance`` ahead in event time.
    It is ready once no on-time trade can still precede it, and is buffered until then. A symbol's
    latest trade is always buffered, so the buffered trades are the only state required.

    On its own, this buffers an idle symbol's last trades indefinitely. ``idle_timeout`` is a second, longer
    tolerance, applied as a global watermark across all symbols, so that active symbols flush the idle one's trades.
    """
    classified = with_columns(trades, status=f"'{WAITING}'")
    if idle_timeout is not None:
        classified = materialize(_judge(classified, [], idle_timeout))
    return _judge(classified, ["symbol"], tolerance)


def _judge(trades: DataFrame, keys: list[str], tolerance: timedelta) -> DataFrame:
    tolerance_micros = tolerance // timedelta(microseconds=1)
    if tolerance_micros <= 0:
        raise ValueError("The tolerated lateness must be positive.")
    series = Series.measure(trades, keys, ARRIVAL_ORDER)
    with_max_ts = series.own_rows(
        with_columns(
            series.spans(maxima=["ts"]), newest_so_far=series.running_max("ts")
        )
    )
    status_expr = f"""CASE
        WHEN status = '{TOO_LATE}' OR {micros_between("ts", "newest_so_far")} > {tolerance_micros} THEN '{TOO_LATE}'
        WHEN {micros_between("ts", "newest")} >= {tolerance_micros} THEN '{READY}'
        ELSE status
    END"""
    if keys:
        with_max_ts = with_max_ts.join(
            broadcast_if_small(aggregate_by(trades, keys, newest="max(ts)")), keys
        )
    else:
        with_max_ts = with_columns(
            with_max_ts,
            newest=timestamp_literal(
                trades.selectExpr("coalesce(unix_micros(max(ts)), 0)").first()[0]
            ),
        )
    return with_columns(with_max_ts, status=status_expr).drop("newest_so_far", "newest")
