"""Tests that tree training collects only splits and leaf sums to the driver, never histograms."""

from __future__ import annotations

import pickle

import pytest
from pyspark import RDD

from tickloom.models.challengers import BoostedTrees
from tickloom.plans import training

SMALL_BOOSTED_TREES = BoostedTrees(n_trees=2, max_depth=2)
# Smaller than the histogram of a single node.
MAX_BYTES = 2_000


@pytest.fixture
def collected_bytes(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each result that `RDD.collect` returns to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        sizes.append(len(pickle.dumps(results := original_collect(rdd))))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def test_multi_partition_fit_collects_no_histograms(spark, collected_bytes):
    feature_exprs = {f"x{i}": f"sin(id * {i})" for i in range(1, 9)}
    train_df = spark.range(1200, numPartitions=8).selectExpr(
        "string(id % 5) AS product_id",
        "timestamp_seconds(id) AS start_time",
        f"{' + '.join(feature_exprs.values())} AS target",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    model = BoostedTrees(n_trees=2, max_depth=2, rows_per_task=300).fit(
        train_df, list(feature_exprs), 1200
    )
    assert len(model.nodes) == 1 + 2 * 7
    assert 0 < max(collected_bytes) < MAX_BYTES


def test_feature_importance_collects_no_histograms(
    spark, sample, workspace, collected_bytes
):
    assert not training.boosted_tree_importance(
        spark, sample.dir, workspace, SMALL_BOOSTED_TREES
    ).isEmpty()
    assert 0 < max(collected_bytes) < MAX_BYTES


def test_learning_curve_collects_no_histograms(
    spark, sample, workspace, collected_bytes
):
    assert (
        training.boosted_tree_learning_curve(
            spark, sample.dir, workspace, SMALL_BOOSTED_TREES
        ).count()
        == 2 * 3
    )
    assert 0 < max(collected_bytes) < MAX_BYTES


def test_fitting_and_scoring_collects_no_histograms(
    spark, sample, workspace, collected_bytes
):
    assert not training.boosted_tree_model(
        spark, sample.dir, workspace, SMALL_BOOSTED_TREES
    ).isEmpty()
    assert 0 < max(collected_bytes) < MAX_BYTES


def test_exporting_trees_collects_no_histograms(
    spark, sample, workspace, tmp_path, collected_bytes
):
    (settings_file := tmp_path / "trees.json").write_text(
        '{"n_trees": 2, "max_depth": 2}'
    )
    nodes = training.huber_model_export(
        spark, sample.dir, workspace, settings_file
    ).collect()
    assert {node.tree for node in nodes} == {0, 1, 2}
    assert 0 < max(collected_bytes) < MAX_BYTES
