"""DuckDB SQL equivalents of the baseline and evaluation queries."""

from __future__ import annotations

from tickloom.plans.common_sql import error_metrics_sql
from tickloom.plans.datasets_sql import LABELLED_CTES

BASELINE_FORECASTS = f"""WITH {LABELLED_CTES}
SELECT product_id, start_time, split, target,
       (SELECT coalesce(avg(past_change), 0) FROM labelled WHERE split = 'train') AS train_mean_forecast,
       avg(close) OVER (PARTITION BY product_id, split ORDER BY start_time ROWS 9 PRECEDING) AS close_forecast,
       100 * (close_forecast / close - 1) AS moving_average_forecast
FROM labelled"""

BASELINE_METRICS = f"""
SELECT model, split, count(*) AS n_rows, {error_metrics_sql()}
FROM (SELECT *, unnest(['moving_average', 'train_mean']) AS model,
             unnest([moving_average_forecast, train_mean_forecast]) AS forecast
      FROM ({BASELINE_FORECASTS}))
GROUP BY model, split"""

_RECURSIVE_FORECAST_CTES = """
steps AS (
    SELECT product_id, start_time, close, 1 AS horizon, list(close) OVER (w ROWS 9 PRECEDING) AS closes,
           list(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later_closes
    FROM stored_bars WHERE close > 0 WINDOW w AS (PARTITION BY product_id ORDER BY start_time)
    UNION ALL
    SELECT product_id, start_time, close, horizon + 1, list_append(closes, list_avg(closes))[-10:], later_closes
    FROM steps WHERE horizon < 5
),
forecasts AS (
    SELECT product_id, start_time, horizon, list_avg(closes) AS close_forecast,
           100 * (close_forecast - close) / close AS forecast, 100 * (later_closes[horizon] / close - 1) AS target
    FROM steps
)"""

MOVING_AVERAGE_MULTISTEP = f"WITH RECURSIVE {_RECURSIVE_FORECAST_CTES} SELECT * EXCLUDE (target) FROM forecasts"

HORIZON_BACKTEST = f"""WITH RECURSIVE {_RECURSIVE_FORECAST_CTES}
SELECT product_id, horizon, count(*) AS n_rows, {error_metrics_sql()}
FROM forecasts WHERE target IS NOT NULL GROUP BY product_id, horizon"""

NEXT_CHANGES = """(
    SELECT product_id, start_time,
           100 * (lead(close) OVER (PARTITION BY product_id ORDER BY end_time, start_time) / close - 1) AS target
    FROM stored_bars WHERE close > 0)"""

FORECAST_METRICS = f"""
SELECT run_id, model, split, count(target) AS n_targets, count(target + forecast) AS n_scored, {error_metrics_sql()}
FROM (SELECT DISTINCT * FROM forecast_log) LEFT JOIN {NEXT_CHANGES} USING (product_id, start_time)
GROUP BY run_id, model, split"""


def _best_model_sql(role: str, preferred_model: str, other_model: str) -> str:
    return f"""(
    SELECT run_id, model AS best_{role}, mape AS {role}_mape FROM metrics
    WHERE split = 'test' AND mape IS NOT NULL AND model IN ('{preferred_model}', '{other_model}')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mape, 9), model = '{other_model}') = 1)"""


MODEL_SELECTION = f"""WITH metrics AS ({FORECAST_METRICS})
SELECT run_id, best_baseline, best_challenger, baseline_mape, challenger_mape,
       coalesce(round(challenger_mape, 9) < round(baseline_mape, 9), false) AS challenger_better,
       coalesce(round(baseline_mape, 9) < round(challenger_mape, 9), false) AS registered
FROM (SELECT DISTINCT run_id FROM metrics)
LEFT JOIN {_best_model_sql("baseline", "moving_average", "train_mean")} USING (run_id)
LEFT JOIN {_best_model_sql("challenger", "linear", "boosted_trees")} USING (run_id)"""
