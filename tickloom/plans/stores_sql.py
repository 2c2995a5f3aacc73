"""DuckDB SQL equivalents of the feature store queries."""

from __future__ import annotations

from tickloom.plans.bars_sql import tick_bar_ctes, usable_trades
from tickloom.plans.common_sql import parse_iso_timestamp, parse_json_as, json_string
from tickloom.plans.ingest_sql import HISTORY_TRADE_CTES, LIVE_TRADE_CTES
from tickloom.schemas import BAR_SCHEMA, STORED_BAR_SCHEMA, Columns

_BAR_COLUMNS = ", ".join(BAR_SCHEMA)
_BAR_STRUCT = f"struct_pack({_BAR_COLUMNS})"
STORED_BAR_PROJECTION = f"""{_BAR_COLUMNS}, floor(epoch_us(end_time) * 0.001)::BIGINT AS end_timestamp_unix,
    floor(epoch_us(start_time) * 0.001)::BIGINT AS start_timestamp_unix"""

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_field_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return json_string("doc", name)
    if dtype == "timestamp":
        return parse_iso_timestamp(f"doc ->> '$.{name}'")
    return f"IF(json_type(doc, '$.{name}') IN ({_JSON_TYPES[dtype]}), try_cast(doc ->> '$.{name}' AS {dtype}), NULL)"


def _json_fields_sql(schema: Columns) -> str:
    return ", ".join(
        f"{_json_field_sql(name, dtype)} AS {name}" for name, dtype in schema.items()
    )


def _final_lists_sql(existing_lists: str, incoming_bars: str) -> str:
    """Build SQL that appends ``incoming_bars`` to each product's list in ``existing_lists``, one at a time.

    ``incoming_bars`` needs a ``bar`` column and a 1-based sequence number ``n``. Bars already in the list are skipped.
    """
    return f"""
lists AS (
    SELECT product_id, 0::BIGINT AS n, coalesce(bars, []) AS bars
    FROM {existing_lists} FULL JOIN (SELECT DISTINCT product_id FROM {incoming_bars}) USING (product_id)
    UNION ALL
    SELECT l.product_id, a.n, IF(list_contains(bars, bar), bars, list_append(bars, bar)[-14:])
    FROM lists l JOIN {incoming_bars} a ON a.product_id = l.product_id AND a.n = l.n + 1
)
SELECT pos::INT AS pos, {STORED_BAR_PROJECTION}
FROM (SELECT unnest(range(len(bars))) AS pos, unnest(bars, max_depth := 2)
      FROM (SELECT arg_max(bars, n) AS bars FROM lists GROUP BY product_id))"""


BAR_MESSAGE_CTES = f"""
decoded AS (
    SELECT *, {_json_fields_sql(BAR_SCHEMA)} FROM (SELECT *, {parse_json_as("payload", "OBJECT")} AS doc FROM bar_messages)
),
counting AS (
    SELECT * FROM decoded WHERE product_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)"""

BAR_MESSAGE_QUARANTINE = f"""WITH {BAR_MESSAGE_CTES}
SELECT message_seq, message_key,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN product_id IS NULL THEN 'no_product'
            WHEN start_time IS NULL THEN 'bad_start_time' ELSE 'bad_end_time' END AS reason
FROM decoded ANTI JOIN counting USING (message_seq)"""

OFFLINE_STORE_LOAD = f"""WITH {BAR_MESSAGE_CTES}
SELECT {STORED_BAR_PROJECTION} FROM counting QUALIFY message_seq = max(message_seq) OVER (PARTITION BY product_id, start_time)
UNION ALL BY NAME
SELECT * FROM stored_bars ANTI JOIN counting USING (product_id, start_time)"""

OFFLINE_UPSERT_CHANGES = f"""WITH {BAR_MESSAGE_CTES}
SELECT product_id, start_time, n_messages, winning_seq,
       CASE WHEN held IS NULL THEN 'insert' WHEN held IS NOT DISTINCT FROM bar THEN 'unchanged' ELSE 'update' END
           AS action
FROM (SELECT product_id, start_time, count(*) AS n_messages, max(message_seq) AS winning_seq,
             arg_max({_BAR_STRUCT}, message_seq) AS bar
      FROM counting GROUP BY product_id, start_time)
LEFT JOIN (SELECT product_id, start_time, {_BAR_STRUCT} AS held FROM stored_bars) USING (product_id, start_time)"""

OFFLINE_STORE_READ = f"""
SELECT row_number() OVER (ORDER BY end_timestamp_unix, product_id, start_time) - 1 AS row_id, {", ".join(STORED_BAR_SCHEMA)}
FROM stored_bars
WHERE product_id IN ('BTC-USD', 'ETH-USD')
  AND end_timestamp_unix BETWEEN epoch_ms(TIMESTAMP '2025-01-14') AND epoch_ms(TIMESTAMP '2025-04-14')"""

OFFLINE_STORE_GAPS = """
SELECT product_id,
       (SELECT max(end_time) FROM stored_bars b WHERE b.product_id = holes.product_id AND end_time < until) AS after,
       until, IF(has_gap, 'missing', 'unverifiable') AS status
FROM (SELECT product_id, bool_or(inter_bar_gap_seconds != 0) AS has_gap,
             make_timestamptz(epoch_us(start_time) - (coalesce(inter_bar_gap_seconds, 0) * 1e6)::BIGINT) AS until
      FROM stored_bars GROUP BY ALL) holes
WHERE NOT EXISTS (FROM stored_bars b WHERE b.product_id = holes.product_id AND end_time = until)
  AND (has_gap OR EXISTS (FROM stored_bars b WHERE b.product_id = holes.product_id AND end_time < until))"""

ONLINE_STORE_READ = f"""
SELECT product_id, pos::INT AS pos, {_json_fields_sql({name: dtype for name, dtype in STORED_BAR_SCHEMA.items() if dtype != "string"})}
FROM (SELECT product_id, unnest(range(len(items))) AS pos, unnest(items) AS doc
      FROM (SELECT product_id, json_extract({parse_json_as("bars_array", "ARRAY")}, '$[*]') AS items
            FROM online_bars))"""

ONLINE_STORE_LOAD = f"""WITH RECURSIVE {BAR_MESSAGE_CTES},
held AS (SELECT product_id, list({_BAR_STRUCT} ORDER BY pos) AS bars FROM ({ONLINE_STORE_READ}) GROUP BY product_id),
arrivals AS MATERIALIZED (
    SELECT product_id, {_BAR_STRUCT} AS bar, row_number() OVER (PARTITION BY product_id ORDER BY message_seq) AS n
    FROM counting
), {_final_lists_sql("held", "arrivals")}"""

ONLINE_STORE_REBUILD = """
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY end_time, start_time) - 1)::INT AS pos
FROM (SELECT * FROM stored_bars
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY end_time DESC, start_time DESC) <= 14)"""

LIVE_FEATURE_JOB = f"""WITH RECURSIVE {LIVE_TRADE_CTES},
{tick_bar_ctes(usable_trades("tick imbalance", "threshold > 1", "live_trades"), order="frame_id, pos")},
arrivals AS MATERIALIZED (
    SELECT product_id, {_BAR_STRUCT} AS bar, row_number() OVER (PARTITION BY product_id ORDER BY closing_trade) AS n
    FROM closed_bars
), {_final_lists_sql("(SELECT product_id, [bar] AS bars FROM arrivals WHERE false)", "arrivals")}"""

BACKFILL_JOB = f"""WITH {HISTORY_TRADE_CTES},
{tick_bar_ctes(usable_trades("tick imbalance", "threshold > 1", "history_trades"), order="since_ns, pos")}
SELECT {STORED_BAR_PROJECTION} FROM closed_bars
QUALIFY row_number() OVER (PARTITION BY product_id, start_time ORDER BY closing_trade DESC, symbol DESC) = 1"""

DASHBOARD_CANDLES = """
SELECT product_id, start_time, make_timestamptz((epoch_us(start_time) + epoch_us(end_time)) >> 1) AS middle_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e3 AS width_ms,
       CASE WHEN close > open THEN 'inc' WHEN open > close THEN 'dec' ELSE 'neither' END AS direction,
       open AS body_bottom, close AS body_top, high AS wick_high, low AS wick_low
FROM stored_bars
WHERE start_time > TIMESTAMPTZ '2025-03-15 00:00:00+00' AND start_time <= TIMESTAMPTZ '2025-04-14 00:00:00+00'"""

OFFLINE_PERIOD_READ = " UNION ALL ".join(
    f"""SELECT '{time_col}' AS read_by, * FROM stored_bars
    WHERE {time_col} BETWEEN TIMESTAMPTZ '2025-04-04 00:00:00+00' AND TIMESTAMPTZ '2025-04-14 00:00:00+00'"""
    for time_col in ("start_time", "end_time")
)

BACKFILL_LIVE_HANDOVER = f"""WITH {LIVE_TRADE_CTES}, {HISTORY_TRADE_CTES},
live AS (
    SELECT *, true AS is_live, frame_id AS trade_seq
    FROM {usable_trades("tick imbalance", "threshold > 1", "live_trades")}
),
seams AS (SELECT symbol, epoch_us(first(ts ORDER BY frame_id, pos)) // 1000 * 1000 AS seam FROM live GROUP BY symbol),
both_sources AS (
    SELECT *, false AS is_live, since_ns AS trade_seq
    FROM {usable_trades("tick imbalance", "threshold > 1", "history_trades")} LEFT JOIN seams USING (symbol)
    WHERE seam IS NULL OR epoch_us(ts) < seam
    UNION ALL BY NAME SELECT * FROM live
), {tick_bar_ctes("both_sources", order="is_live, trade_seq, pos")}
SELECT symbol, bar_seq, history_ticks, {_BAR_COLUMNS}
FROM closed_bars JOIN (
    SELECT symbol, bar_seq, count(*) FILTER (WHERE NOT is_live) AS history_ticks FROM tagged GROUP BY symbol, bar_seq
) USING (symbol, bar_seq)"""
