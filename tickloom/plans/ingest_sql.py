"""DuckDB SQL equivalents of the ingestion queries."""

from __future__ import annotations

from tickloom.plans.common_sql import (
    parse_finite_number,
    parse_iso_timestamp,
    parse_json_as,
    json_string,
)

FRAMES_CTE = f"frames AS (SELECT *, {parse_json_as('payload', 'OBJECT')} AS doc FROM feed_frames)"


def _trade_fields_sql(symbol_field: str, size_field: str, time_field: str) -> str:
    return f"""{json_string("item", symbol_field)} AS symbol, item ->> '$.side' AS side,
        {parse_finite_number("item ->> '$.price'")} AS price, {parse_finite_number(f"item ->> '$.{size_field}'")} AS volume,
        {parse_iso_timestamp(f"item ->> '$.{time_field}'")} AS ts"""


LIVE_TRADE_CTES = f"""{FRAMES_CTE},
offers AS (
    SELECT frame_id, exchange, pos::INT AS pos, {_trade_fields_sql("symbol", "qty", "timestamp")}
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS pos
          FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM frames
                WHERE exchange = 'Kraken' AND (doc ->> '$.channel') IS DISTINCT FROM 'heartbeat'))
    UNION ALL
    SELECT frame_id, exchange, 0, {_trade_fields_sql("product_id", "last_size", "time")}
    FROM (SELECT *, doc AS item FROM frames WHERE exchange = 'Coinbase' AND (doc ->> '$.type') = 'ticker')
),
judged_offers AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 'no_symbol'
                   WHEN side IS NULL OR side NOT IN ('buy', 'sell') THEN 'bad_side'
                   WHEN price IS NULL OR volume IS NULL THEN 'bad_number'
                   WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM offers
),
live_trades AS (
    SELECT frame_id, pos, symbol, side, price, volume, ts, exchange FROM judged_offers WHERE reason IS NULL
)"""

HISTORY_TRADE_CTES = f"""
answers AS (
    SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS items,
           CASE WHEN regexp_full_match(doc ->> '$.result.last', '-?[0-9]+')
                THEN try_cast(doc ->> '$.result.last' AS BIGINT) END AS next_cursor
    FROM (SELECT *, json_extract(doc, '/result/' || replace(replace(pair, '~', '~0'), '/', '~1')) AS listed
          FROM (SELECT *, {parse_json_as("body", "OBJECT")} AS doc FROM history_pages))
),
elements AS (
    SELECT * FROM (
        SELECT fetch_id, pos::INT AS pos, IF((item ->> '$[3]') = 'b', 'buy', 'sell') AS side,
               {parse_finite_number("item ->> '$[0]'")} AS price, {parse_finite_number("item ->> '$[1]'")} AS volume,
               make_timestamptz(floor(try_cast(item ->> '$[2]' AS DECIMAL(30, 12)) * 1000)::BIGINT * 1000) AS ts
        FROM (SELECT fetch_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM answers)
        WHERE json_array_length(item) >= 4)
    WHERE price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL
),
chosen_pages AS (
    SELECT * FROM answers WHERE next_cursor IS NOT NULL AND len(items) > 0
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY pair, since_ns)
),
page_edges AS (
    SELECT fetch_id, pair, since_ns, min(pos) AS first_pos,
           arg_min((side, price, volume, ts), pos)
               = lag(arg_max((side, price, volume, ts), pos)) OVER (PARTITION BY pair ORDER BY since_ns) AS repeats
    FROM chosen_pages JOIN elements USING (fetch_id) GROUP BY fetch_id, pair, since_ns
),
history_trades AS (
    SELECT pair AS symbol, since_ns, pos, side, price, volume, ts, 'Kraken' AS exchange, fetch_id
    FROM page_edges JOIN elements USING (fetch_id) WHERE pos > first_pos OR repeats IS NOT TRUE
)"""

LIVE_TRADE_INGEST = f"WITH {LIVE_TRADE_CTES} SELECT * FROM live_trades"

FRAME_QUARANTINE = f"""WITH {LIVE_TRADE_CTES}
SELECT frame_id, pos, exchange, reason FROM judged_offers WHERE reason IS NOT NULL
UNION ALL SELECT frame_id, -1, exchange, 'unreadable' FROM frames WHERE doc IS NULL"""

HISTORY_TRADE_INGEST = (
    f"WITH {HISTORY_TRADE_CTES} SELECT * EXCLUDE (fetch_id) FROM history_trades"
)

UNION_TRADE_SOURCES = f"""WITH {LIVE_TRADE_CTES}, {HISTORY_TRADE_CTES}
SELECT source, source_id, pos, symbol, product_id, side, price, volume, ts, exchange
FROM (SELECT 'live' AS source, frame_id AS source_id, * FROM live_trades
      UNION ALL BY NAME SELECT 'history' AS source, fetch_id AS source_id, * FROM history_trades)
LEFT JOIN symbol_map USING (symbol)"""

HISTORY_PAGE_STATS = f"""WITH {HISTORY_TRADE_CTES},
outcomes AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'unreadable'
                   WHEN list_contains(doc ->> '$.error[*]', 'EGeneral:Too many requests') THEN 'throttled'
                   WHEN next_cursor IS NULL OR items IS NULL THEN 'failed'
                   WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome
    FROM answers
)
SELECT o.fetch_id, pair, outcome, IF(outcome IN ('ok', 'empty'), o.next_cursor, NULL) AS next_cursor,
       count(pos) AS n_trades, arg_min(ts, pos) AS first_ts, arg_max(ts, pos) AS last_ts
FROM outcomes o LEFT JOIN elements e ON e.fetch_id = IF(outcome = 'ok', o.fetch_id, NULL)
GROUP BY o.fetch_id, pair, outcome, o.next_cursor"""

HISTORY_RANGE = f"""WITH {HISTORY_TRADE_CTES},
final_pages AS (
    SELECT symbol, min(since_ns) AS final_ns
    FROM (SELECT symbol, since_ns FROM history_trades GROUP BY symbol, since_ns
          HAVING arg_max(ts, pos) >= TIMESTAMPTZ '2025-04-30 00:00:00+00')
    GROUP BY symbol
)
SELECT symbol, since_ns, pos, side, price, volume, ts, ts >= TIMESTAMPTZ '2025-04-30 00:00:00+00' AS overshoot
FROM history_trades LEFT JOIN final_pages USING (symbol)
WHERE ts >= TIMESTAMPTZ '2025-01-30 00:00:00+00' AND (final_ns IS NULL OR since_ns <= final_ns)"""

PAGE_CACHE_MERGE = f"""WITH {HISTORY_TRADE_CTES}
SELECT md5('pair=' || pair || '&since=' || since_ns) AS page_key, pair, since_ns, fetch_id, next_cursor,
       len(items) AS n_elements, IF(fetched_at < TIMESTAMPTZ '2025-05-01 10:00:00+00', 1, 2) AS added_in_run
FROM answers WHERE next_cursor IS NOT NULL AND len(items) > 0
QUALIFY row_number() OVER (PARTITION BY pair, since_ns ORDER BY added_in_run, fetch_id) = 1"""

HISTORY_RESUME_CURSORS = f"""WITH {HISTORY_TRADE_CTES}
SELECT pair, since_ns, next_cursor AS resume_ns,
       (SELECT min(q.since_ns) FROM chosen_pages q WHERE q.pair = p.pair AND q.since_ns > p.next_cursor)
           AS next_since_ns,
       (SELECT count(*) FROM history_pages f WHERE f.pair = p.pair AND f.since_ns = p.next_cursor) AS failed_fetches
FROM chosen_pages p
WHERE NOT EXISTS (SELECT 1 FROM chosen_pages q WHERE q.pair = p.pair AND q.since_ns = p.next_cursor)"""

TRADE_TOPIC_ROUNDTRIP = """
SELECT trade_seq, symbol AS message_key,
       strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_text,
       symbol, side, price, volume, ts, exchange
FROM trades"""

VALIDATE_TRADES = """
SELECT trade_seq, product_id,
       CASE WHEN product_id IS NULL THEN 'unknown_symbol'
            WHEN side IS NULL OR side NOT IN ('buy', 'sell') THEN 'bad_side'
            WHEN price IS NULL OR price <= 0 THEN 'bad_price'
            WHEN volume IS NULL OR volume <= 0 THEN 'bad_volume'
            WHEN ts IS NULL THEN 'no_time'
            WHEN threshold IS NULL OR threshold <= 1 THEN 'no_threshold'
            ELSE 'ok' END AS verdict
FROM trades LEFT JOIN symbol_map USING (symbol)
LEFT JOIN (SELECT * FROM bar_settings WHERE bar_type = 'tick imbalance') USING (product_id)"""

CONNECTION_TIERS = r"""
SELECT *, (sum(n_trades) OVER (PARTITION BY exchange, connection_name))::BIGINT AS connection_trades
FROM (SELECT exchange, symbol,
             IF(regexp_replace(symbol, '[\\/.-]', '', 'g') IN ('ETHUSD', 'BTCUSD'), 'high', 'low') AS tier,
             IF(tier = 'high', symbol, 'shared') AS connection_name, count(*) AS n_trades
      FROM trades WHERE exchange IS NOT NULL AND symbol IS NOT NULL GROUP BY exchange, symbol)"""
