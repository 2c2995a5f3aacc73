"""DuckDB SQL equivalents of the model registry queries. Scoring has none, as it depends on a stored configuration."""

from __future__ import annotations

from tickloom.operators.features import model_inputs
from tickloom.plans.common_sql import error_metrics_sql
from tickloom.plans.features_sql import FEATURE_MATRIX, MODEL_INPUTS
from tickloom.plans.training_sql import NEXT_CHANGES

REGISTRY_RESOLVE = """
SELECT model_name, status, pos::INT AS pos, served_version, newest_version, experiment_key,
       entry[strpos(entry, '_') + 1:] AS entry_name,
       IF(json_type(config, '/' || entry) = 'ARRAY', json_array_length(config, '/' || entry), 1)::INT AS n_calls
FROM (SELECT *, unnest(list_sort(json_keys(config))) AS entry, unnest(range(len(json_keys(config)))) AS pos
      FROM (SELECT model_name, status, max(version) AS served_version,
                   last(version ORDER BY string_split(version, '.')::BIGINT[]) AS newest_version,
                   arg_max(experiment_key, version) AS experiment_key, arg_max(feature_config, version) AS config
            FROM model_versions WHERE status IS NOT NULL GROUP BY model_name, status))"""

REGISTRY_BACKTEST = f"""WITH
terms AS (
    SELECT version, intercept, unnest(weights, max_depth := 2) FROM model_versions
    WHERE model_name = 'next_bar_return' AND status = 'production'
      AND list_has_all({model_inputs()}, [w.feature FOR w IN weights])
),
inputs AS (
    SELECT product_id, start_time, unnest({model_inputs()}) AS feature, unnest([{MODEL_INPUTS}]::DOUBLE[]) AS amount
    FROM ({FEATURE_MATRIX})
),
forecasts AS (
    SELECT version, product_id, start_time, intercept + sum(weight * amount) AS forecast
    FROM inputs JOIN terms USING (feature) GROUP BY version, intercept, product_id, start_time
)
SELECT version, product_id, count(*) AS n_rows, {error_metrics_sql()}
FROM forecasts JOIN {NEXT_CHANGES} USING (product_id, start_time)
WHERE target IS NOT NULL GROUP BY version, product_id"""
