"""DuckDB reference SQL for the bar queries."""

from __future__ import annotations

from tickloom.plans.common_sql import round_half_even, seconds
from tickloom.schemas import BAR_OHLCV_SCHEMA, BAR_ORDER_FLOW_SCHEMA

_OHLCV = ", ".join(BAR_OHLCV_SCHEMA)
_ORDER_FLOW = ", ".join(BAR_ORDER_FLOW_SCHEMA)


def usable_trades(bar_type: str, condition: str, trades: str = "trades") -> str:
    """Build a subquery selecting valid trades whose product threshold satisfies ``condition``."""
    return f"""(
    SELECT * FROM {trades} JOIN symbol_map USING (symbol) JOIN bar_settings USING (product_id)
    WHERE bar_type = '{bar_type}' AND {condition}
      AND side IN ('buy', 'sell') AND price > 0 AND volume > 0 AND ts IS NOT NULL)"""


def tick_bar_ctes(
    trades: str, keys: str = "symbol, product_id", order: str = "trade_seq"
) -> str:
    """Build the CTEs ``tagged`` (trades with their bar), ``raw_bars`` (including open bars) and ``closed_bars``."""
    preceding_window = f"(PARTITION BY {keys} ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    duration = seconds("start_time", "end_time")
    return f"""
walked AS (
    SELECT *, row_number() OVER w AS n, IF(side = 'buy', 1, -1) AS sign,
           (sum(IF(side = 'buy', 1, -1)) OVER w)::BIGINT AS walk
    FROM {trades} WINDOW w AS (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING)
),
balanced AS (
    SELECT *, walk - coalesce(last_value(IF(walk % ceil(threshold)::BIGINT = 0, walk, NULL) IGNORE NULLS)
                              OVER {preceding_window}, 0) AS imbalance
    FROM walked
),
tagged AS (
    SELECT *, abs(imbalance) >= threshold AS closes_bar,
           count(*) FILTER (WHERE abs(imbalance) >= threshold) OVER {preceding_window} AS bar_seq,
           n - row_number() OVER (PARTITION BY {keys}, side ORDER BY n) AS run_no
    FROM balanced
),
raw_bars AS (
    SELECT {keys}, bar_seq, bool_or(closes_bar) AS closed,
           arg_min(price, n) AS open, max(price) AS high, min(price) AS low, arg_max(price, n) AS close,
           sum(volume ORDER BY n) AS raw_volume, sum(price * volume ORDER BY n) AS raw_amount,
           arg_min(ts, n) AS start_time, arg_max(ts, n) AS end_time,
           sum(sign)::BIGINT AS tick_imbalance, count(*) AS ticks, stddev_pop(price) AS spread,
           max(IF(side = 'buy', run, 0)) AS max_buy_run, max(IF(side = 'sell', run, 0)) AS max_sell_run,
           count(DISTINCT exchange) AS n_exchanges, arg_max(row({order}), n) AS closing_trade,
           lag(arg_max(ts, n)) OVER (PARTITION BY {keys} ORDER BY bar_seq) AS previous_end_time
    FROM (SELECT *, count(*) OVER (PARTITION BY {keys}, bar_seq, side, run_no) AS run FROM tagged)
    GROUP BY {keys}, bar_seq
),
closed_bars AS (
    SELECT *, {round_half_even("round(raw_volume, 8)")} AS volume, {round_half_even("raw_amount")} AS cumulative_trade_amount,
           {round_half_even("tick_imbalance / ticks")} AS net_buy_ratio,
           {round_half_even(duration)} AS bar_formation_time_seconds,
           IF({duration} > 0, {round_half_even(f"ticks / {duration}")}, 0) AS trade_intensity,
           {round_half_even("spread")} AS price_volatility,
           coalesce({seconds("previous_end_time", "start_time")}, 0) AS inter_bar_gap_seconds
    FROM raw_bars WHERE closed
)"""


TICK_TRADES = usable_trades("tick imbalance", "threshold > 1")
TICK_BAR_CTES = tick_bar_ctes(TICK_TRADES)

TICK_BARS = f"WITH {TICK_BAR_CTES} SELECT symbol, bar_seq, product_id, {_OHLCV} FROM closed_bars"

TICK_BARS_INCREMENTAL = TICK_BARS

TICK_BAR_MICROSTRUCTURE = f"WITH {TICK_BAR_CTES} SELECT symbol, bar_seq, product_id, {_ORDER_FLOW} FROM closed_bars"

TICK_BARS_STREAM = f"""WITH {TICK_BAR_CTES}
SELECT symbol, bar_seq, product_id, {_OHLCV}, {_ORDER_FLOW} FROM closed_bars"""

TICK_BAR_ASSIGNMENT = f"""WITH {TICK_BAR_CTES}
SELECT trade_seq, symbol, bar_seq, imbalance, closes_bar,
       bool_or(closes_bar) OVER (PARTITION BY symbol, bar_seq) AS bar_complete
FROM tagged"""

TICK_BAR_OPEN_STATE = f"""WITH {TICK_BAR_CTES}
SELECT symbol, n_closed AS closed_bars, last_close_time AS previous_end_time,
       coalesce(ticks, 0) AS ticks, coalesce((ticks + tick_imbalance) // 2, 0) AS buy_trades,
       coalesce(tick_imbalance, 0) AS imbalance, coalesce(raw_volume, 0) AS volume,
       coalesce(raw_amount, 0) AS cumulative_trade_amount, open, high, low, start_time
FROM (SELECT symbol, count(*) FILTER (WHERE closes_bar) AS n_closed,
             arg_max(ts, n) FILTER (WHERE closes_bar) AS last_close_time
      FROM tagged GROUP BY symbol)
LEFT JOIN (SELECT * FROM raw_bars WHERE NOT closed) USING (symbol)"""

TICK_BARS_CONSOLIDATED = f"""WITH {tick_bar_ctes(TICK_TRADES, "product_id", "ts, trade_seq")}
SELECT product_id, bar_seq, {_OHLCV}, n_exchanges FROM closed_bars"""

TICK_BARS_REORDERED_STREAM = f"""WITH
timely AS (
    SELECT * FROM {TICK_TRADES}
    QUALIFY {seconds("ts", "max(ts) OVER (PARTITION BY symbol ORDER BY trade_seq)")} <= 600
), {tick_bar_ctes("timely", order="ts, trade_seq")}
SELECT symbol, bar_seq, product_id, {_OHLCV} FROM closed_bars"""

TICK_THRESHOLD_SWEEP = f"""WITH
scaled AS (
    SELECT * REPLACE (factor * threshold AS threshold)
    FROM (SELECT *, unnest([0.5, 1, 2, 4]::DOUBLE[]) AS factor FROM {usable_trades("tick imbalance", "true")})
    WHERE factor * threshold > 1
), {tick_bar_ctes("scaled", "symbol, factor, threshold")}
SELECT symbol, factor, threshold, count(*) FILTER (WHERE closed) AS n_bars,
       avg(ticks) FILTER (WHERE closed) AS mean_ticks, max(ticks) FILTER (WHERE closed) AS max_ticks,
       avg({seconds("start_time", "end_time")}) FILTER (WHERE closed) AS mean_seconds,
       sum(IF(closed, 0, ticks))::BIGINT AS open_ticks
FROM raw_bars GROUP BY symbol, factor, threshold"""

# Omits unique_id, whose values are arbitrary.
VOLUME_BAR_PRICES = f"""WITH
counted AS (
    SELECT *, (volume::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS units,
           (threshold::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS size
    FROM {usable_trades("volume", "round(threshold, 8) > 0")}
),
parts AS (
    SELECT *, unnest(generate_series(((total - units) // size)::BIGINT, (total // size)::BIGINT)) AS bar_seq
    FROM (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY trade_seq) AS total FROM counted)
)
SELECT product_id, bar_seq, arg_min(price, trade_seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_seq) AS close, round(max(threshold), 8) AS volume,
       arg_min(ts, trade_seq) AS start_time, arg_max(ts, trade_seq) AS end_time
FROM parts GROUP BY product_id, bar_seq HAVING max(total // size) > bar_seq"""

TIME_BARS = f"""
SELECT product_id, make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + length_us) AS window_end,
       first(price ORDER BY ts, trade_seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_seq) AS close, sum(volume) AS volume, count(*) AS ticks
FROM (SELECT *, floor(threshold)::BIGINT * 1000000 AS length_us,
             epoch_us(ts) - (epoch_us(ts) % length_us + length_us) % length_us AS start_us
      FROM {usable_trades("time", "threshold >= 1")})
GROUP BY product_id, start_us, length_us"""

TIME_BARS_STREAM = TIME_BARS

# Assumes all trades arrive in one micro-batch, so none are dropped as late. Watermarks have millisecond precision.
FINAL_TIME_BARS_STREAM = f"""
SELECT * FROM ({TIME_BARS})
WHERE epoch_us(window_end) // 1000 + 600000
    <= (SELECT epoch_us(max(ts)) // 1000 FROM {usable_trades("time", "threshold >= 1")})"""

VOLUME_IMBALANCE_BARS = f"""WITH RECURSIVE
signed AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, sum(IF(side = 'buy', amount, -amount)) OVER w AS walk
    FROM (SELECT *, volume::VARCHAR::DECIMAL(28, 8) AS amount, threshold::VARCHAR::DECIMAL(28, 8) AS size
          FROM {usable_trades("volume", "round(threshold, 8) > 0")})
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_seq)
),
edges AS (
    SELECT DISTINCT symbol, 0::BIGINT AS bar_seq, 0::BIGINT AS n, 0::DECIMAL(38, 8) AS walk FROM signed
    UNION ALL
    SELECT e.symbol, e.bar_seq + 1, min(t.n), arg_min(t.walk, t.n)
    FROM edges e JOIN signed t ON t.symbol = e.symbol AND t.n > e.n AND abs(t.walk - e.walk) >= t.size
    GROUP BY e.symbol, e.bar_seq
)
SELECT t.symbol, bar_seq, product_id, arg_min(price, t.n) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, t.n) AS close, sum(amount)::DOUBLE AS volume,
       sum(IF(side = 'buy', amount, -amount))::DOUBLE AS volume_imbalance,
       arg_min(ts, t.n) AS start_time, arg_max(ts, t.n) AS end_time, count(*) AS ticks
FROM signed t ASOF JOIN edges e ON t.symbol = e.symbol AND t.n > e.n
GROUP BY t.symbol, bar_seq, product_id HAVING abs(sum(IF(side = 'buy', amount, -amount))) >= max(size)"""

CUSTOM_RULE_STREAM = VOLUME_IMBALANCE_BARS

CONFIGURED_BARS = f"""
SELECT bar_type, series, bar_seq, product_id, open, high, low, close, volume, start_time, end_time FROM (
    SELECT 'tick imbalance' AS bar_type, symbol AS series, * FROM ({TICK_BARS})
    UNION ALL BY NAME
    SELECT 'volume' AS bar_type, product_id AS series, * FROM ({VOLUME_BAR_PRICES})
    UNION ALL BY NAME
    SELECT 'time' AS bar_type, product_id AS series, *, window_start AS start_time, window_end AS end_time,
           row_number() OVER (PARTITION BY product_id ORDER BY window_start) - 1 AS bar_seq
    FROM ({TIME_BARS}))"""
