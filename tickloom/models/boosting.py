"""Gradient-boosted regression trees with pseudo-Huber loss, a minimum split gain and a categorical product feature.

Spark ML's trees support neither of the first two, and need one pass over the data per level of each tree. Here
training is pipelined: consecutive trees grow concurrently, each one level behind the previous one, so each pass
advances all of them and completes one tree. Splits are therefore chosen on stale residuals that exclude the last few
trees, which is harmless with a small learning rate. A tree's gains and leaf values are computed last, from the
residuals of exactly the preceding trees.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from numbers import Real
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.tree_passes import (
    LOSSES,
    UNIT,
    Binning,
    PartialTree,
    Split,
    GradientStats,
    BinnedTrainSet,
)
from tickloom.models.trees import PRODUCT_FEATURE, Forest, Node
from tickloom.schemas import BAR_KEY

logger = logging.getLogger(__name__)

_START_STEPS = 3
_TREES_PER_CHECKPOINT = 20
_MIN_ROWS_PER_CORE = 10_000
# Below this row count, a single task is faster than shuffling partial sums between several tasks.
_MIN_ROWS_FOR_SHUFFLE = 100_000
# Inclusive (min, max) bounds of the integer hyperparameters.
_INT_PARAM_BOUNDS = {
    "n_trees": (0, math.inf),
    "max_depth": (1, 12),
    "min_leaf_rows": (1, math.inf),
    "min_product_rows": (1, math.inf),
    "n_bins": (2, 1 << 16),
    "edge_rows": (1, 1_000_000),
    "rows_per_task": (1, math.inf),
    "seed": (0, 2**31 - 1),
}


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees. Invalid values raise ``ValueError``.

    ``loss`` is either ``pseudo_huber``, defined as ``sqrt(1 + error ** 2) - 1``, or ``squared``. Each tree samples a
    fraction ``row_share`` of the rows and ``input_share`` of the features. A split must leave at least
    ``min_leaf_rows`` sampled rows on each side and reduce the sample's total loss by an estimated ``min_gain`` or more,
    before applying the learning rate. ``l2`` shrinks the values of small leaves towards 0. A product with fewer than
    ``min_product_rows`` rows in a node follows the same branch as unseen products.

    Thresholds are quantiles of the ``edge_rows`` rows with the smallest hashes; everything else uses all rows.
    Each task holds at most about ``rows_per_task`` rows. The same rows produce the same trees on any cluster.
    """

    loss: str = "pseudo_huber"
    n_trees: int = 300
    learning_rate: float = 0.01
    max_depth: int = 5
    min_leaf_rows: int = 8
    min_gain: float = 0.1
    row_share: float = 0.7
    input_share: float = 0.7
    l2: float = 1.0
    min_product_rows: int = 50
    n_bins: int = 64
    edge_rows: int = 50_000
    rows_per_task: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.loss not in list(LOSSES):
            raise ValueError(
                f"The loss must be one of {list(LOSSES)}, not {self.loss!r}."
            )
        for name, (lower, upper) in _INT_PARAM_BOUNDS.items():
            if (
                type(value := getattr(self, name)) is not int
                or not lower <= value <= upper
            ):
                raise ValueError(
                    f"{name} must be a whole number from {lower} to {upper}, not {value!r}."
                )
        for name in ("learning_rate", "row_share", "input_share"):
            if not isinstance(value := getattr(self, name), Real) or not 0 < value <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {value!r}."
                )
        for name in ("min_gain", "l2"):
            if (
                not isinstance(value := getattr(self, name), Real)
                or not 0 <= value < math.inf
            ):
                raise ValueError(
                    f"{name} must be a number of at least 0, not {value!r}."
                )

    def fit(self, train_df: DataFrame, inputs: list[str], n_rows: int) -> Forest:
        """Fit a constant base score as tree 0, then the boosted trees, logging the train loss after each."""
        binning, base_score = self._survey(train_df, inputs, n_rows)
        n_cores = (
            train_df.sparkSession.sparkContext.defaultParallelism
            if n_rows >= _MIN_ROWS_FOR_SHUFFLE
            else 1
        )
        n_tasks = max(
            math.ceil(n_rows / self.rows_per_task),
            min(n_cores, n_rows // _MIN_ROWS_PER_CORE),
        )
        train_set = BinnedTrainSet(
            train_df,
            binning,
            n_tasks,
            LOSSES[self.loss],
            self._judge.best_split,
            self.row_share,
            self.seed,
        )
        try:
            train_set.add({}, np.full(2, base_score))
            for _ in range(_START_STEPS):
                train_set.add(
                    {},
                    np.full(
                        2,
                        step := float(self._judge.best_value(train_set.sums().totals)),
                    ),
                )
                base_score += step
            return Forest(
                tuple(
                    self._grow(
                        train_set,
                        binning,
                        Node(0, 1, leaf_value=base_score, n_rows=n_rows),
                    )
                )
            )
        finally:
            train_set.release()

    @property
    def _judge(self) -> _SplitFinder:
        return _SplitFinder(
            self.l2, self.min_gain, self.min_leaf_rows, self.min_product_rows
        )

    def _survey(
        self, train_df: DataFrame, inputs: list[str], n_rows: int
    ) -> tuple[Binning, float]:
        """Return the feature binning and the median target of a sample, used as the initial base score."""
        row_hash = F.shiftrightunsigned(F.xxhash64(*BAR_KEY), 1)
        candidates = train_df.filter(row_hash < 2.0**64 * self.edge_rows / n_rows)
        sample = (
            candidates.orderBy(row_hash)
            .limit(self.edge_rows)
            .select(*inputs, "target")
            .toArrow()
        )
        *columns, targets = (
            np.array(column if len(column) else [0], float) for column in sample.columns
        )
        edges = [_compute_bin_edges(column, self.n_bins) for column in columns]
        # These products become part of the model, so collect only those frequent enough to appear in a split.
        frequent_df = (
            train_df.groupBy(PRODUCT_FEATURE)
            .count()
            .filter(F.col("count") >= self.min_product_rows)
            .dropna()
        )
        products = sorted(frequent_df.toArrow()[PRODUCT_FEATURE].to_pylist())
        return Binning(inputs, edges, products), float(np.median(targets))

    def _grow(
        self, train_set: BinnedTrainSet, binning: Binning, base_node: Node
    ) -> Iterator[Node]:
        """Yield the nodes of all trees.

        Each pass starts a new tree, adds a level to those in progress, finalizes the oldest and measures the
        train loss of the trees that precede it.
        """
        partial_trees: dict[int, PartialTree] = {}
        pending_nodes = [base_node]
        for oldest in range(1 - self.max_depth, self.n_trees + 2):
            if (newest := oldest + self.max_depth) <= self.n_trees:
                partial_trees[newest] = PartialTree(
                    newest, self._features_of(newest, binning), {}, [1]
                )
            completed_tree = partial_trees.pop(oldest, None)
            active_trees = [tree for tree in partial_trees.values() if tree.open_nodes]
            stats = train_set.sums(completed_tree, active_trees)
            if pending_nodes:
                loss = float(stats.loss / base_node.n_rows)
                logger.info(
                    "Train loss after tree %d: %.6f", pending_nodes[0].tree, loss
                )
                yield from (node._replace(train_loss=loss) for node in pending_nodes)
            for tree in active_trees:
                partial_trees[tree.number] = _apply_splits(
                    tree, stats.splits[tree.number]
                )
            pending_nodes = (
                self._finish(completed_tree, stats, binning, train_set)
                if completed_tree
                else []
            )
            if (
                completed_tree
                and oldest % _TREES_PER_CHECKPOINT == 0
                and oldest < self.n_trees
            ):
                train_set.settle()

    def _features_of(self, tree_id: int, binning: Binning) -> list[int]:
        n_features = len(binning.widths)
        shuffled = (
            np.random.default_rng([self.seed, tree_id]).permutation(n_features).tolist()
        )
        return sorted(shuffled[: max(1, int(self.input_share * n_features))])

    def _finish(
        self,
        tree: PartialTree,
        stats: GradientStats,
        binning: Binning,
        train_set: BinnedTrainSet,
    ) -> list[Node]:
        """Prune splits whose gain is now below ``min_gain``, compute leaf values and add the tree to the model."""
        row_counts = stats.reached
        node_stats = stats.by_leaf
        for node in sorted(tree.splits, reverse=True):
            row_counts[node] = row_counts[2 * node : 2 * node + 2].sum()
            node_stats[:, node] = node_stats[:, 2 * node : 2 * node + 2].sum(axis=1)
        loss_reductions = self._judge.drop(node_stats)
        leaf_values = self.learning_rate * self._judge.best_value(node_stats)

        nodes, splits, node_ids = [], {}, [1]
        for node_id in node_ids:
            node = Node(tree.number, node_id, n_rows=int(row_counts[node_id]))
            gain = float(
                loss_reductions[2 * node_id : 2 * node_id + 2].sum()
                - loss_reductions[node_id]
            )
            if node_id in tree.splits and gain >= self.min_gain:
                splits[node_id] = tree.splits[node_id]
                nodes.append(
                    _with_split(node._replace(gain=gain), splits[node_id], binning)
                )
                node_ids += [2 * node_id, 2 * node_id + 1]
            else:
                nodes.append(node._replace(leaf_value=float(leaf_values[node_id])))
        train_set.add(splits, leaf_values)
        return nodes


class _SplitFinder(NamedTuple):
    """Computes splits and leaf values from gradient statistics. Serialized to the executors on every pass."""

    l2: float
    min_gain: float
    min_leaf_rows: int
    min_product_rows: int

    def best_split(
        self, all_widths: Sequence[int], features: Sequence[int], histogram: np.ndarray
    ) -> Split | None:
        """Return a node's best split, or ``None`` if no split qualifies. Ties go to the first feature and bin."""
        widths = np.take(all_widths, features)
        offsets = np.cumsum(widths) - widths
        ranks = np.arange(widths.sum()) - np.repeat(offsets, widths)
        is_candidate = histogram[0] > 0
        if features[-1] == len(all_widths) - 1:
            # The optimal categorical split is a single cut after sorting the products by their optimal leaf value.
            product_bins = np.s_[..., offsets[-1] :]
            is_frequent = histogram[0][product_bins] >= self.min_product_rows
            is_frequent[-1] = False
            order = np.argsort(
                np.where(is_frequent, self.best_value(histogram[product_bins]), np.inf),
                kind="stable",
            )
            histogram[product_bins] = histogram[product_bins][:, order]
            is_candidate[product_bins], ranks[product_bins] = is_frequent[
                order
            ], np.argsort(order)

        parent = histogram[:, : widths[0]].sum(axis=1, keepdims=True)
        left = histogram.cumsum(axis=1) - parent * np.repeat(
            np.arange(len(widths)), widths
        )
        is_candidate &= np.minimum(left[0], (parent - left)[0]) >= self.min_leaf_rows
        gains = np.where(
            is_candidate,
            self.drop(left) + self.drop(parent - left) - self.drop(parent),
            -np.inf,
        )
        if gains[best_bin := gains.argmax()] < self.min_gain:
            return None
        feature_idx = np.searchsorted(offsets, best_bin, "right") - 1
        bin_ranks = ranks[
            offsets[feature_idx] : offsets[feature_idx] + widths[feature_idx]
        ]
        return Split(features[feature_idx], bin_ranks > best_bin - offsets[feature_idx])

    def best_value(self, stats: np.ndarray) -> np.ndarray:
        """Return the optimal L2-regularized leaf value for the given gradient statistics."""
        _, gradients, hessians = stats
        return gradients / np.maximum(hessians + self.l2 / UNIT, 1)

    def drop(self, stats: np.ndarray) -> np.ndarray:
        """Return a lower bound on the total loss reduction from adding the optimal leaf value to the forecasts."""
        return stats[1] * UNIT * self.best_value(stats) / 2


def _apply_splits(tree: PartialTree, splits: dict[int, Split]) -> PartialTree:
    children = [2 * node + side for node in splits for side in (0, 1)]
    return tree._replace(splits=tree.splits | splits, open_nodes=children)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place an edge midway between each quantile and the next clearly larger value, so rounding cannot flip a branch."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2)[
        ~np.isclose(distinct[:-1], distinct[1:], rtol=1e-9, atol=1e-9)
    ]
    indices = np.unique(
        np.searchsorted(
            midpoints,
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower"),
        )
    )
    return midpoints[indices[indices < len(midpoints)]]


def _with_split(node: Node, split: Split, binning: Binning) -> Node:
    left_bins = np.flatnonzero(~split.goes_right)
    if split.feature == len(binning.inputs):
        return node._replace(
            feature=PRODUCT_FEATURE,
            left_products=json.dumps([binning.products[code] for code in left_bins]),
        )
    threshold = float(binning.edges[split.feature][left_bins[-1]])
    return node._replace(feature=binning.inputs[split.feature], threshold=threshold)
