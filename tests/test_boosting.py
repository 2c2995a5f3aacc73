"""Tests for boosted trees, checked against a reference tree traversal and an exhaustive split search."""

from __future__ import annotations

import json
import logging
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.support import assert_rows_equal, collect_rows
from tickloom.dataframes import with_columns, materialize
from tickloom.models import tree_passes
from tickloom.models.challengers import BoostedTrees, fit_model, parse_model_settings
from tickloom.models.diagnostics import input_importance, learning_curve
from tickloom.models.trees import Forest
from tickloom.operators.feature_config import STANDARD_FEATURES
from tickloom.operators.labels import training_rows
from tickloom.plans import training
from tickloom.sources.tables import read_table

NO_SUBSAMPLING = {"row_share": 1.0, "input_share": 1.0}


def traverse_tree(
    tree: list[dict], pdf: pd.DataFrame
) -> tuple[np.ndarray, dict[int, int]]:
    """Return the leaf value for each row and the row count for each node."""
    leaf_values, node_masks = np.zeros(len(pdf)), {1: np.ones(len(pdf), bool)}
    for node in tree:
        mask = node_masks[node["node"]]
        if node["feature"] is None:
            leaf_values[mask] = node["leaf_value"]
            continue
        feature_values = pdf[node["feature"]].to_numpy()
        left_products = node["left_products"]
        left_mask = (
            np.isin(feature_values, json.loads(left_products))
            if left_products
            else feature_values <= node["threshold"]
        )
        node_masks |= {
            2 * node["node"]: mask & left_mask,
            2 * node["node"] + 1: mask & ~left_mask,
        }
    return leaf_values, {node_id: mask.sum() for node_id, mask in node_masks.items()}


@pytest.fixture(scope="module")
def simple_rows(spark):
    """Return synthetic rows whose target depends on one feature and the product, with one outlier."""
    target_expr = "CASE WHEN id = 7 THEN 1e4 ELSE sin(id * id) + IF(x > 11, 1, 0) + IF(id % 5 IN (1, 3), 2, 0) END"
    df = spark.range(600).selectExpr(
        "id", "string(id % 5) AS product_id", "timestamp_seconds(id) AS start_time"
    )
    return materialize(
        with_columns(
            with_columns(df, x="id % 17", y="cos(id % 29)"), target=target_expr
        )
    )


def test_exported_table_fully_describes_model(spark, sample, workspace, caplog):
    with caplog.at_level(logging.INFO, "tickloom"):
        model_df = training.huber_model_export(spark, sample.dir, workspace)
    trees = by_hand.group_rows(collect_rows(model_df), "tree", order=["tree", "node"])
    assert list(trees) == list(range(301)) and len(trees[0]) == 1
    assert sum("Train loss" in message for message in caplog.messages) == 301

    unseen_product_expr = (
        "IF(split = 'test' AND product_id = 'ETH-USD', 'NEW-USD', product_id)"
    )
    rows = with_columns(
        training_rows(read_table(spark, sample.dir, "stored_bars")),
        product_id=unseen_product_expr,
    )
    rows = Forest.from_table(model_df).predict(rows).toArrow().to_pandas()
    train_pdf = rows[rows.split == "train"]
    forecasts = 0
    losses = []
    for tree in trees.values():
        leaf_values, row_counts = traverse_tree(tree, train_pdf)
        forecasts += leaf_values
        losses.append(np.mean(np.sqrt(1 + (train_pdf.target - forecasts) ** 2) - 1))
        assert {node["node"]: node["n_rows"] for node in tree} == row_counts and min(
            row_counts.values()
        ) >= 8
        assert (
            max(row_counts) < 64
            and len({node["feature"] for node in tree} - {None}) <= 0.7 * 37
        )
        for node in tree:
            assert node["train_loss"] == pytest.approx(losses[-1], rel=1e-12)
            assert (
                node["gain"] >= 0.1
                if node["leaf_value"] is None
                else node["gain"] is None
            )
    assert losses == sorted(losses, reverse=True)
    assert np.allclose(
        rows.forecast,
        sum(traverse_tree(tree, rows)[0] for tree in trees.values()),
        rtol=0,
        atol=1e-12,
    )
    assert (train_pdf.target - forecasts).abs().mean() < (
        train_pdf.target - train_pdf.target.median()
    ).abs().mean()


def test_first_tree_matches_exhaustive_split_search(simple_rows):
    intercept, *nodes = (
        BoostedTrees(n_trees=1, max_depth=2, **NO_SUBSAMPLING)
        .fit(simple_rows, ["x", "y"], 600)
        .nodes
    )
    pdf = simple_rows.toPandas()
    curvatures = 1 / np.hypot(1, residuals := pdf.target - intercept.leaf_value)
    assert abs((residuals * curvatures).mean()) < 0.01

    def leaf_weight(mask) -> float:
        return (residuals * curvatures)[mask].sum() / (curvatures[mask].sum() + 1)

    def loss_reduction(mask) -> float:
        return leaf_weight(mask) * (residuals * curvatures)[mask].sum() / 2

    candidate_masks = [
        pdf[name] <= value for name in "xy" for value in pdf[name].unique()
    ]
    candidate_masks += [
        pdf.product_id.isin(subset)
        for size in (1, 2)
        for subset in combinations("01234", size)
    ]
    node_masks = {1: pdf.id >= 0}
    for node in nodes:
        mask = node_masks[node.node]
        if node.feature:
            best_reduction = max(
                loss_reduction(mask & left_mask) + loss_reduction(mask & ~left_mask)
                for left_mask in candidate_masks
            )
            assert node.gain == pytest.approx(best_reduction - loss_reduction(mask))
            left_products = json.loads(node.left_products or "[]")
            left_mask = (
                pdf.product_id.isin(left_products)
                if left_products
                else pdf.x <= node.threshold
            )
            node_masks |= {
                2 * node.node: mask & left_mask,
                2 * node.node + 1: mask & ~left_mask,
            }
        else:
            assert node.leaf_value == pytest.approx(0.01 * leaf_weight(mask), abs=1e-7)
    assert [(node.feature, node.threshold) for node in nodes[:3]] == [
        ("product_id", None),
        ("x", 11.5),
        ("x", 11.5),
    ]


def test_min_gain_and_loss_settings_are_applied(simple_rows):
    def fit_nodes(**settings):
        return (
            BoostedTrees(n_trees=1, max_depth=2, **NO_SUBSAMPLING, **settings)
            .fit(simple_rows, ["x", "y"], 600)
            .nodes
        )

    assert [node.node for node in fit_nodes(min_gain=100)] == [1, 1, 2, 3]
    assert fit_nodes(loss="squared")[0].leaf_value == pytest.approx(
        simple_rows.toPandas().target.mean()
    )


def test_trees_are_independent_of_partitioning(simple_rows, monkeypatch):
    def fit_nodes(df, **settings):
        nodes = (
            BoostedTrees(n_trees=4, max_depth=2, **settings)
            .fit(df, ["x", "y"], 600)
            .nodes
        )
        return [node._replace(train_loss=round(node.train_loss, 9)) for node in nodes]

    single_task_nodes = fit_nodes(simple_rows)
    monkeypatch.setattr(tree_passes, "_DIRECT_SUMS", 4)
    monkeypatch.setattr("tickloom.models.boosting._TREES_PER_CHECKPOINT", 2)
    assert (
        fit_nodes(simple_rows.repartition(13), rows_per_task=100) == single_task_nodes
    )


@pytest.fixture(scope="module")
def judged(simple_rows):
    """Return a fitted forest, its nodes grouped by tree, and train/test rows with an unseen product and null targets."""
    forest = BoostedTrees(n_trees=4, max_depth=3, learning_rate=0.5).fit(
        simple_rows, ["x", "y"], 600
    )
    eval_df = with_columns(
        simple_rows,
        split="IF(id < 400, 'train', 'test')",
        product_id="IF(id % 50 = 0, 'unseen', product_id)",
        target="CASE WHEN id < 400 THEN target WHEN id < 590 THEN target / 4 + 1 END",
    )
    return (
        forest,
        by_hand.group_rows(
            [node._asdict() for node in forest.nodes], "tree", order=["tree", "node"]
        ),
        eval_df,
    )


def test_learning_curve_matches_errors_at_each_boosting_round(judged):
    forest, trees, eval_df = judged
    expected = []
    for split, split_pdf in eval_df.toPandas().dropna().groupby("split"):
        errors = abs(
            np.cumsum(
                [traverse_tree(tree, split_pdf)[0] for tree in trees.values()], axis=0
            )
            - split_pdf.target.values
        ).mean(1)
        expected += [
            {
                "split": split,
                "tree": tree,
                "n_rows": len(split_pdf),
                "mae": mae,
                "mape": 100 * mae / split_pdf.target.abs().mean(),
            }
            | {"is_best": bool(tree == errors.argmin())}
            for tree, mae in enumerate(errors.tolist())
        ]
    assert len({row["tree"] for row in expected if row["is_best"]}) == 2
    assert_rows_equal(learning_curve(forest, eval_df), expected, ["split", "tree"])


def test_contributions_sum_to_forecast_and_determine_feature_importance(
    judged, simple_rows
):
    forest, trees, eval_df = judged
    train_pdf = simple_rows.toPandas()
    explained_pdf = forest.explain(forest.predict(eval_df)).toPandas()
    combined_pdf = pd.concat([train_pdf, explained_pdf])
    contributions = pd.DataFrame(
        0.0, explained_pdf.index, sorted(explained_pdf.contributions[0])
    )
    for tree in trees.values():
        leaf_values = traverse_tree(tree, train_pdf)[0]
        leaf_ids = traverse_tree(
            [node | {"leaf_value": node["node"]} for node in tree], combined_pdf
        )[0]
        paths = pd.Series(leaf_ids.astype(int)).map(bin)
        node_masks = {
            node["node"]: np.split(paths.str.startswith(bin(node["node"])).values, 2)
            for node in tree
        }
        for node in (node for node in tree if node["feature"]):
            for train_mask, eval_mask in (
                node_masks[2 * node["node"] + side] for side in (0, 1)
            ):
                contributions.loc[eval_mask, node["feature"]] += (
                    leaf_values[train_mask].mean()
                    - leaf_values[node_masks[node["node"]][0]].mean()
                )
    assert np.allclose(
        pd.DataFrame(list(explained_pdf.contributions))[contributions.columns],
        contributions,
    )
    assert np.allclose(
        explained_pdf.mean_forecast + contributions.sum(axis=1), explained_pdf.forecast
    )

    gains = pd.DataFrame(forest.nodes).groupby("feature").gain
    expected = []
    for split, split_pdf in explained_pdf.dropna().groupby("split"):
        for feature, contribution in contributions.loc[split_pdf.index].items():
            gain = gains.sum()[feature]
            error = split_pdf.target - split_pdf.forecast
            gain_metrics = {
                "n_splits": gains.size()[feature],
                "gain": gain,
                "gain_share": gain / gains.sum().sum(),
            }
            effect_metrics = {
                "mean_effect": contribution.abs().mean(),
                "mae_rise": (error + contribution).abs().mean() - error.abs().mean(),
            }
            expected.append(
                {
                    "split": split,
                    "feature": feature,
                    "n_rows": len(split_pdf),
                    **gain_metrics,
                    **effect_metrics,
                }
            )
    assert_rows_equal(input_importance(forest, eval_df), expected, ["split", "feature"])


@pytest.mark.parametrize("report", [learning_curve, input_importance])
def test_empty_forest_produces_empty_reports(simple_rows, report):
    assert report(Forest(()), with_columns(simple_rows, split="'test'")).collect() == []


def test_row_subsampling_is_independent_per_tree():
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    first_mask, second_mask = (
        tree_passes.subsample_mask(hashes, tree, 0.7) for tree in (1, 2)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.7, 0.49), abs=0.01
    )


def test_empty_train_split_produces_no_nodes(simple_rows):
    assert (
        fit_model(
            BoostedTrees(), with_columns(simple_rows, split="'test'"), STANDARD_FEATURES
        ).forecaster.nodes
        == ()
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"loss": "absolute"},
        {"max_depth": 0},
        {"n_trees": 1.5},
        {"row_share": 0},
        {"min_gain": "0.1"},
        {"dropout": 0.1},
    ],
    ids=lambda settings: next(iter(settings)),
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        parse_model_settings(BoostedTrees, settings)
