"""DuckDB SQL equivalents of the feature queries. RSI and EMA are computed with a recursive CTE."""

from __future__ import annotations

from tickloom.operators.features import model_inputs
from tickloom.plans.bars_sql import TICK_BAR_CTES
from tickloom.plans.stores_sql import (
    STORED_BAR_PROJECTION,
    BAR_MESSAGE_CTES,
    ONLINE_STORE_READ,
)

MODEL_INPUTS = ", ".join(model_inputs())
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in ("start_time", "end_time", *model_inputs())
)


def feature_ctes(
    bars: str, partition_keys: str = "product_id", order: str = "end_time, start_time"
) -> str:
    """Return CTEs defining ``featured``: bars with a positive close, their row index ``i`` and standard features."""
    return f"""
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {partition_keys}) AS series_no, row_number() OVER w - 1 AS i,
           close - lag(close) OVER w AS change, coalesce(100 * (close / lag(close) OVER w - 1), 0) AS pct_change,
           coalesce(ln(close / lag(close) OVER w), 0) AS log_return_1
    FROM {bars} WHERE close > 0 WINDOW w AS (PARTITION BY {partition_keys} ORDER BY {order})
),
smoothed AS (
    SELECT series_no, i, 0::DOUBLE AS gain, 0::DOUBLE AS loss, close AS ema_10 FROM numbered WHERE i = 0
    UNION ALL
    SELECT b.series_no, b.i,
           (gain * (least(b.i, 14) - 1) + greatest(change, 0)) / least(b.i, 14),
           (loss * (least(b.i, 14) - 1) + greatest(-change, 0)) / least(b.i, 14),
           ema_10 + (close - ema_10) * IF(b.i < 10, 1 / (b.i + 1), 2 / 11)
    FROM smoothed s JOIN numbered b ON b.series_no = s.series_no AND b.i = s.i + 1
),
moments AS (
    SELECT series_no, i, len(returns) AS k, list_min(returns) = list_max(returns) AS all_equal,
           list_avg([pow(r - mean, 2) FOR r IN returns]) AS m2, list_avg([pow(r - mean, 3) FOR r IN returns]) AS m3,
           list_avg([pow(r - mean, 4) FOR r IN returns]) AS m4
    FROM (SELECT series_no, i, list(log_return_1) OVER w AS returns, avg(log_return_1) OVER w AS mean
          FROM numbered WINDOW w AS (PARTITION BY series_no ORDER BY i ROWS 9 PRECEDING))
),
featured AS (
    SELECT *, (isodow(utc_end) - 1)::INT AS weekday, day(utc_end)::INT AS month_day,
           hour(utc_end)::INT AS hour, minute(utc_end)::INT AS minute,
           ln(close / first_value(close) OVER (w ROWS 5 PRECEDING)) AS log_return_5,
           IF(i < 7, 50, coalesce(100 * gain / nullif(gain + loss, 0), 0)) AS rsi_14,
           close - first_value(close) OVER (w ROWS 14 PRECEDING) AS momentum_14,
           coalesce(stddev_samp(IF(i > 0, pct_change, NULL)) OVER (w ROWS 13 PRECEDING), 0) AS volatility_14,
           (close - open) / nullif(open, 0) AS cumulative_price_change, (high - low) / nullif(low, 0) AS high_low_pct,
           IF(volume IS NULL, NULL, sum(close * volume) OVER w / nullif(sum(volume) OVER w, 0)) AS vwap,
           volume / nullif(abs(tick_imbalance), 0) AS average_trade_size,
           ((close - low) - (high - close)) * volume / nullif(high - low + 1e-5, 0) AS adi,
           avg(close) OVER (w ROWS 2 PRECEDING) AS moving_avg_3,
           IF(k < 3 OR all_equal, 0, sqrt(k * (k - 1)) / (k - 2) * m3 / pow(m2, 1.5)) AS skewness,
           CASE WHEN k < 4 THEN 3 WHEN all_equal THEN 0
                ELSE (k - 1) / ((k - 2) * (k - 3)) * ((k + 1) * (m4 / (m2 * m2) - 3) + 6) END AS kurtosis
    FROM (SELECT *, make_timestamp(epoch_us(end_time)) AS utc_end FROM numbered)
    JOIN smoothed USING (series_no, i) JOIN moments USING (series_no, i)
    WINDOW w AS (PARTITION BY series_no ORDER BY i)
)"""


def _build_feature_query(columns: str) -> str:
    return f"WITH RECURSIVE {feature_ctes('stored_bars')} SELECT product_id, start_time, {columns} FROM featured"


BAR_RETURNS = _build_feature_query("pct_change, log_return_1, log_return_5")
WILDER_RSI = _build_feature_query("rsi_14")
PRICE_MOMENTUM = _build_feature_query("momentum_14")
RETURN_VOLATILITY = _build_feature_query("volatility_14")
BAR_SHAPE = _build_feature_query(
    "cumulative_price_change, high_low_pct, average_trade_size, adi"
)
RUNNING_VWAP = _build_feature_query("vwap")
SIMPLE_MOVING_AVERAGE = _build_feature_query("moving_avg_3")
EXPONENTIAL_MOVING_AVERAGE = _build_feature_query("ema_10")
RETURN_MOMENTS = _build_feature_query("skewness, kurtosis")
CALENDAR_FEATURES = _build_feature_query("weekday, month_day, hour, minute")

FEATURE_MATRIX = f"{_build_feature_query(MODEL_INPUTS)} WHERE {IS_COMPLETE}"

SERVING_FEATURES = f"""WITH RECURSIVE {feature_ctes(f"({ONLINE_STORE_READ})", order="pos")}
SELECT product_id, start_time, {MODEL_INPUTS} FROM featured WHERE {IS_COMPLETE}
QUALIFY i = max(i) OVER (PARTITION BY product_id)"""

INDICATOR_STREAM = f"""WITH RECURSIVE {BAR_MESSAGE_CTES},
first_versions AS (
    SELECT * FROM counting WHERE close > 0
    QUALIFY message_seq = min(message_seq) OVER (PARTITION BY product_id, start_time)
), {feature_ctes("first_versions", order="message_seq")}
SELECT message_seq, product_id, start_time, pct_change, rsi_14, ema_10, vwap FROM featured"""

SERVING_SKEW = f"""WITH RECURSIVE {feature_ctes("stored_bars")},
short AS (
    SELECT *, list(close) OVER (w ROWS 13 PRECEDING) AS closes,
           coalesce(100 * sum(greatest(change, 0)) OVER (w ROWS 12 PRECEDING)
                    / nullif(sum(abs(change)) OVER (w ROWS 12 PRECEDING), 0), 0) AS short_rsi,
           sum(close * volume) OVER (w ROWS 13 PRECEDING)
               / nullif(sum(volume) OVER (w ROWS 13 PRECEDING), 0) AS short_vwap
    FROM featured WINDOW w AS (PARTITION BY product_id ORDER BY i)
)
SELECT product_id, count(*) AS n_bars, avg(abs(rsi_14 - short_rsi)) AS rsi_gap,
       avg(abs(ema_10 - list_reduce(closes[11:], lambda ema, c: ema + (c - ema) * 2 / 11, list_avg(closes[:10]))))
           AS ema_gap,
       avg(abs(vwap - short_vwap)) AS vwap_gap
FROM short WHERE i >= 14 GROUP BY product_id"""

TRADES_TO_FEATURES = f"""WITH RECURSIVE {TICK_BAR_CTES},
keyed_bars AS (
    SELECT {STORED_BAR_PROJECTION} FROM closed_bars
    QUALIFY row_number() OVER (PARTITION BY product_id, start_time ORDER BY closing_trade DESC) = 1
), {feature_ctes("keyed_bars")}
SELECT product_id, start_time, {MODEL_INPUTS} FROM featured WHERE {IS_COMPLETE}"""
