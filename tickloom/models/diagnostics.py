"""Diagnostics for fitted tree ensembles: learning curves and feature importance.

Both reports make one pass over the data and shuffle only partial aggregates. They need only the model's node table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns, aggregate_by
from tickloom.models.evaluation import evaluate_forecasts
from tickloom.models.trees import Forest


def learning_curve(forest: Forest, rows: DataFrame) -> DataFrame:
    """Return the error metrics per ``split`` for the ensemble truncated after each ``tree``.

    ``is_best`` marks each split's lowest ``mae``, with ties going to the fewest trees. Test error that rises after
    that point indicates overfitting. Rows with a null target are ignored.
    """
    staged_df = forest.predict_by_tree(rows).selectExpr(
        "split", "target", "posexplode(forecasts) AS (tree, forecast)"
    )
    is_best_expr = "row_number() OVER (PARTITION BY split ORDER BY mae, tree) = 1"
    return with_columns(
        evaluate_forecasts(staged_df, ["split", "tree"]), is_best=is_best_expr
    )


def input_importance(forest: Forest, rows: DataFrame) -> DataFrame:
    """Return importance metrics per ``split`` for each feature that the trees use.

    ``n_splits``, ``gain`` and ``gain_share`` are training-time statistics. ``mean_effect`` is the feature's mean
    absolute contribution to a forecast, and ``mae_rise`` is the increase in MAE if that contribution is removed. A
    feature with high gain but no MAE increase on the test split was fitting noise. Rows with a null target are ignored.
    """
    explained_df = forest.explain(rows.filter("target IS NOT NULL"))
    residual_expr = "target - aggregate(map_values(contributions), mean_forecast, (total, part) -> total + part)"
    contributions = with_columns(explained_df, residual=residual_expr).selectExpr(
        "split", "residual", "explode(contributions)"
    )
    effects = aggregate_by(
        contributions.withColumnRenamed("key", "feature"),
        ["split", "feature"],
        n_rows="count(*)",
        mean_effect="avg(abs(value))",
        mae_rise="avg(abs(residual + value) - abs(residual))",
    )
    gains = aggregate_by(
        forest.table(rows.sparkSession),
        ["feature"],
        n_splits="count(*)",
        gain="sum(gain)",
    )
    importance = with_columns(
        effects.join(gains, "feature"),
        gain_share="try_divide(gain, sum(gain) OVER (PARTITION BY split))",
    )
    return importance.select(
        "split",
        "feature",
        "n_splits",
        "gain",
        "gain_share",
        "n_rows",
        "mean_effect",
        "mae_rise",
    )
