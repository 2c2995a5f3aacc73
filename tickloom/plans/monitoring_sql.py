"""DuckDB SQL equivalents of the monitoring queries."""

from __future__ import annotations

from tickloom.plans.common_sql import seconds
from tickloom.plans.ingest_sql import FRAMES_CTE, LIVE_TRADE_CTES

IS_HEARTBEAT = """CASE exchange WHEN 'Kraken' THEN doc ->> '$.channel' WHEN 'Coinbase' THEN doc ->> '$.type' END
    = 'heartbeat'"""
_RECEIVED_HOUR = "make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(received_at)))))"

INGEST_MONITORING = f"""WITH {FRAMES_CTE}
SELECT exchange, count(*) AS request_count, count(wait_seconds) AS timed_count, sum(wait_seconds) AS wait_sum,
       avg(wait_seconds) AS wait_mean, count(*) FILTER (WHERE heartbeat) AS heartbeat_count
FROM (SELECT exchange, wait_seconds, {IS_HEARTBEAT} AS heartbeat FROM frames
      UNION ALL SELECT 'Kraken', wait_seconds, false FROM history_pages)
GROUP BY exchange"""

FEED_HEALTH_STREAM = f"""WITH {FRAMES_CTE}
SELECT exchange, {_RECEIVED_HOUR} AS hour_start,
       count(*) AS request_count, count(*) FILTER (WHERE doc IS NULL) AS unreadable_count,
       count(*) FILTER (WHERE {IS_HEARTBEAT}) AS heartbeat_count,
       sum(wait_seconds) AS wait_sum, max(wait_seconds) AS wait_max
FROM frames GROUP BY exchange, hour_start"""

TRADE_DELIVERY_LAG = f"""WITH {LIVE_TRADE_CTES}
SELECT exchange, {_RECEIVED_HOUR} AS hour_start, count(*) AS n_trades,
       avg(delay) AS lag_mean, max(delay) AS lag_max, count(*) FILTER (WHERE delay > 600) AS n_late
FROM (SELECT *, {seconds("ts", "received_at")} AS delay FROM live_trades JOIN feed_frames USING (frame_id, exchange))
GROUP BY exchange, hour_start"""

FEED_SILENCE_ALERTS = f"""WITH {LIVE_TRADE_CTES},
clocks AS (SELECT frame_id, max(received_at) OVER (ORDER BY frame_id) AS clock FROM feed_frames),
heard AS (SELECT DISTINCT exchange, product_id, frame_id FROM live_trades JOIN symbol_map USING (symbol))
SELECT exchange, product_id, frame_id AS last_frame_id, clock AS silent_since,
       lead(clock) OVER (PARTITION BY exchange, product_id ORDER BY frame_id) AS resumed_at
FROM heard JOIN clocks USING (frame_id)
QUALIFY {seconds("clock", "coalesce(resumed_at, (SELECT max(clock) FROM clocks))")} > 600"""
