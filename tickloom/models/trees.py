"""Regression trees stored as a node table, and inference using only that table.

The root of a tree is node 1. Node ``n`` is either a leaf or has children ``2n`` (left) and ``2n + 1``. A row goes left
if its ``feature`` is at most the ``threshold`` or, for the feature ``product_id``, is in the JSON list
``left_products``. Products unseen in training therefore go right. A forecast is the sum of ``leaf_value`` over
all leaves the row reaches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import from_records
from tickloom.schemas import Columns, to_ddl

PRODUCT_FEATURE = "product_id"

#: ``n_rows`` counts the training rows that reach a node, and ``train_loss`` is the mean training loss up to its tree.
TREE_NODE: Columns = {
    "tree": "int",
    "node": "int",
    "feature": "string",
    "threshold": "double",
    "left_products": "string",
    "gain": "double",
    "leaf_value": "double",
    "n_rows": "bigint",
    "train_loss": "double",
}


class Node(NamedTuple):
    """A row with the :data:`TREE_NODE` schema."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    left_products: str | None = None
    gain: float | None = None
    leaf_value: float | None = None
    n_rows: int = 0
    train_loss: float | None = None


#: Each node, paired with the indices of the rows that reach it.
NodeVisits = Iterator[tuple[Node, np.ndarray]]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, sorted by tree and node ID. Its size is bounded by the hyperparameters, not the data volume."""

    nodes: tuple[Node, ...]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> Forest:
        """Build a forest from a DataFrame with the :data:`TREE_NODE` schema."""
        return cls(
            tuple(sorted(Node(*row) for row in nodes_df.select(*TREE_NODE).collect()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by :meth:`save`."""
        return cls.from_table(read_nodes(spark, path))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with the :data:`TREE_NODE` schema."""
        return from_records(spark, [node._asdict() for node in self.nodes], TREE_NODE)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as a Parquet table in the model directory."""
        self.table(spark).write.parquet(f"{path}/nodes")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to a DataFrame that contains the model inputs."""
        return df.withColumn(
            "forecast", self._walk(df.sparkSession, _sum_of_leaves, "double")
        )

    def predict_by_tree(self, df: DataFrame) -> DataFrame:
        """Add a ``forecasts`` array column with the cumulative forecast after each tree."""
        return df.withColumn(
            "forecasts",
            self._walk(df.sparkSession, _cumulative_predictions, "array<double>"),
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the training ``mean_forecast`` and per-feature ``contributions``, which together sum to the row's forecast.

        At each split on the decision path, the change in expected leaf value is attributed to the split feature.
        """
        feature_names = F.lit(_features_of(self.nodes)).cast("array<string>")
        contributions = F.map_from_arrays(
            feature_names,
            self._walk(df.sparkSession, _feature_contributions, "array<double>"),
        )
        mean_forecast = sum(
            (
                value
                for (_, node_id), value in _mean_node_values(self.nodes).items()
                if node_id == 1
            ),
            0.0,
        )
        return df.withColumns(
            {"mean_forecast": F.lit(mean_forecast), "contributions": contributions}
        )

    def _walk(
        self,
        spark: SparkSession,
        aggregate_fn: Callable[[list[Node], NodeVisits, int], pa.Array],
        return_type: str,
    ) -> Column:
        """Traverse the trees per batch in an Arrow UDF, since thousands of branches are too many for Spark codegen."""
        inputs = [name for name in _features_of(self.nodes) if name != PRODUCT_FEATURE]
        broadcast_nodes = spark.sparkContext.broadcast(
            [tuple(node) for node in self.nodes]
        )

        def score_batch(products: pa.Array, *columns: pa.Array) -> pa.Array:
            feature_values = {
                name: column.to_numpy(zero_copy_only=False)
                for name, column in zip(inputs, columns)
            }
            nodes = list(map(Node._make, broadcast_nodes.value))
            encoded_products = products.dictionary_encode(null_encoding="encode")
            return aggregate_fn(
                nodes,
                _traverse_tree(nodes, encoded_products, feature_values),
                len(products),
            )

        return F.arrow_udf(score_batch, return_type)(
            PRODUCT_FEATURE, *(F.col(name).cast("double") for name in inputs)
        )


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table of the boosted trees saved at ``path``."""
    return spark.read.schema(to_ddl(TREE_NODE)).parquet(f"{path}/nodes")


def _features_of(nodes: Sequence[Node]) -> list[str]:
    return sorted({node.feature for node in nodes} - {None})


def _mean_node_values(nodes: Sequence[Node]) -> dict[tuple[int, int], float]:
    """Return the mean leaf value of the training rows that reach each node, keyed by (tree, node)."""
    sums: dict[tuple[int, int], float] = {}
    for node in reversed(nodes):
        child_sums = (sums[node.tree, 2 * node.node + side] for side in (0, 1))
        sums[node.tree, node.node] = (
            sum(child_sums) if node.feature else node.leaf_value * node.n_rows
        )
    return {
        (node.tree, node.node): sums[node.tree, node.node] / node.n_rows
        for node in nodes
    }


def _sum_of_leaves(nodes: Sequence[Node], visits: NodeVisits, n_rows: int) -> pa.Array:
    totals = np.zeros(n_rows)
    for node, rows in visits:
        if node.feature is None:
            totals[rows] += node.leaf_value
    return pa.array(totals)


def _cumulative_predictions(
    nodes: Sequence[Node], visits: NodeVisits, n_rows: int
) -> pa.Array:
    leaf_values = np.zeros((len({node.tree for node in nodes}), n_rows))
    for node, rows in visits:
        if node.feature is None:
            leaf_values[node.tree, rows] = node.leaf_value
    return _columns_as_lists(leaf_values.cumsum(axis=0))


def _feature_contributions(
    nodes: Sequence[Node], visits: NodeVisits, n_rows: int
) -> pa.Array:
    features = _features_of(nodes)
    means = _mean_node_values(nodes)
    feature_index_by_node = {}
    contributions = np.zeros((len(features), n_rows))
    for node, rows in visits:
        if parent := node.node // 2:
            contributions[feature_index_by_node[parent], rows] += (
                means[node.tree, node.node] - means[node.tree, parent]
            )
        if node.feature:
            feature_index_by_node[node.node] = features.index(node.feature)
    return _columns_as_lists(contributions)


def _columns_as_lists(matrix: np.ndarray) -> pa.Array:
    length, n_lists = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_lists + 1) * length, matrix.T.ravel())


def _traverse_tree(
    nodes: Sequence[Node],
    products: pa.DictionaryArray,
    feature_values: Mapping[str, np.ndarray],
) -> NodeVisits:
    product_codes = products.indices.to_numpy()
    rows_by_node = {}
    for node in nodes:
        rows = (
            np.arange(len(product_codes))
            if node.node == 1
            else rows_by_node.pop(node.node)
        )
        yield node, rows
        if node.feature is None:
            continue
        if node.feature == PRODUCT_FEATURE:
            left_products = pa.array(
                json.loads(node.left_products), products.dictionary.type
            )
            left_mask = pc.is_in(products.dictionary, left_products).to_numpy(
                zero_copy_only=False
            )[product_codes[rows]]
        else:
            left_mask = feature_values[node.feature][rows] <= node.threshold
        rows_by_node[2 * node.node], rows_by_node[2 * node.node + 1] = (
            rows[left_mask],
            rows[~left_mask],
        )
