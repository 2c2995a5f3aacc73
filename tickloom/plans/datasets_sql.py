"""DuckDB SQL equivalents of the dataset queries."""

from __future__ import annotations

from tickloom.plans.common_sql import days_before
from tickloom.plans.features_sql import IS_COMPLETE, MODEL_INPUTS, feature_ctes

LABELLED_CTES = f"""
recent AS (
    SELECT *, {days_before("latest", 10)} AS cutoff, IF(end_time >= cutoff, 'test', 'train') AS split
    FROM (SELECT *, max(end_time) OVER () AS latest FROM stored_bars WHERE close > 0)
    WHERE end_time >= {days_before("latest", 90)}
),
labelled AS (
    SELECT *, 100 * (lead(close) OVER w / close - 1) AS target,
           coalesce(100 * (close / lag(close) OVER w - 1), 0) AS past_change
    FROM recent WINDOW w AS (PARTITION BY product_id, split ORDER BY end_time, start_time)
    QUALIFY target IS NOT NULL
)"""

_TRAINING_ROWS_CTES = f"""{LABELLED_CTES}, {feature_ctes("labelled", "product_id, split")},
training_rows AS (SELECT product_id, split, start_time, {MODEL_INPUTS}, target FROM featured WHERE {IS_COMPLETE})"""

LABELLED_BARS = f"""WITH {LABELLED_CTES}
SELECT product_id, start_time, end_time, split, close, past_change AS pct_change, target FROM labelled"""

TRAINING_SET = f"WITH RECURSIVE {_TRAINING_ROWS_CTES} SELECT * FROM training_rows"

TEMPORAL_SPLIT_COUNTS = f"""WITH RECURSIVE {_TRAINING_ROWS_CTES}
SELECT split, product_id, cutoff, min(end_time) AS first_end_time, max(end_time) AS last_end_time,
       count(*) AS n_bars, count(*) - 1 AS n_labelled, count(target) AS n_feature_rows
FROM recent LEFT JOIN training_rows USING (split, product_id, start_time) GROUP BY split, product_id, cutoff"""

TARGET_DISTRIBUTION = f"""WITH {LABELLED_CTES}
SELECT split, product_id, count(*) AS n_rows, avg(target) AS mean_target,
       min(target) AS min_target, max(target) AS max_target,
       count(*) FILTER (WHERE exact > 0) AS n_positive, count(*) FILTER (WHERE exact > 0.1) AS n_above,
       count(*) FILTER (WHERE exact < -0.1) AS n_below
FROM (SELECT *, target::DECIMAL(30, 8) AS exact FROM labelled) GROUP BY split, product_id"""

TARGET_HISTOGRAM = f"""WITH {LABELLED_CTES}
SELECT split, product_id, floor(target::DECIMAL(30, 8) * 10)::BIGINT AS bin, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split, product_id) AS share
FROM labelled GROUP BY split, product_id, bin"""
