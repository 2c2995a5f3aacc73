"""Executor side of gradient boosting: aggregates gradients and Hessians over blocks of binned training rows.

These sums use integers, and rows are subsampled by the hash of their key. The sums, and therefore the
trees, are deterministic regardless of partitioning and task retries.

Histograms are never collected to the driver. One task merges a node's histograms and returns only the chosen split.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.trees import PRODUCT_FEATURE
from tickloom.schemas import BAR_KEY
from tickloom.session import ensure_checkpoint_dir

#: Quantisation step: gradients and Hessians are rounded to multiples of this value.
UNIT = 2.0**-20

_BLOCK_ROWS = 1 << 17
# Number of input partitions per reduce task. Each reduce task merges the sums for a subset of the nodes.
_DIRECT_SUMS = 16
# Sentinel (tree, node) key for the aggregates that are not histograms.
_OVERALL = (0, 0)


class Loss(NamedTuple):
    """A loss function of the residual ``r``, with the ``curvature`` of its quadratic upper bound at ``r``.

    The gradient is ``r * curvature(r)``, and the curvature is used in place of the Hessian. Minimising the bound
    cannot overshoot, unlike a Newton step in a leaf of outliers, where the true Hessian is close to zero.
    """

    value: Callable[[np.ndarray], np.ndarray]
    curvature: Callable[[np.ndarray], np.ndarray]


LOSSES = {
    "pseudo_huber": Loss(lambda r: np.hypot(1, r) - 1, lambda r: 1 / np.hypot(1, r)),
    "squared": Loss(lambda r: r * r / 2, np.ones_like),
}


class Binning(NamedTuple):
    """The upper bin ``edges`` of each input, and the ``products`` that form the last, categorical feature.

    Each feature has an overflow bin for values above the last edge or for unlisted products.
    """

    inputs: Sequence[str]
    edges: Sequence[np.ndarray]
    products: Sequence[str]

    @property
    def widths(self) -> list[int]:
        """The number of bins of each feature."""
        return [len(values) + 1 for values in (*self.edges, self.products)]


class Split(NamedTuple):
    """A feature index and a mask of the bins that go to the right child."""

    feature: int
    goes_right: np.ndarray


class PartialTree(NamedTuple):
    """A tree under construction, with its candidate ``features`` and its ``splits`` by node ID."""

    number: int
    features: Sequence[int]
    splits: dict[int, Split]
    open_nodes: Sequence[int]


class TrainBlock(NamedTuple):
    """A block of training rows: bin indices per feature, row key hashes and current residuals."""

    bins: list[np.ndarray]
    hashes: np.ndarray
    residuals: np.ndarray


class GradientStats(NamedTuple):
    """The result of one pass. The first axis of ``totals`` and ``by_leaf`` is (row count, gradient sum, Hessian sum).

    ``totals`` and ``reached`` (the row count per leaf) cover all rows, while ``by_leaf`` covers the tree's
    subsample. ``splits`` holds the splits chosen for the open nodes, by tree and node.
    """

    loss: float
    totals: np.ndarray
    reached: np.ndarray
    by_leaf: np.ndarray
    splits: dict[int, dict[int, Split]]


#: A fitted tree, represented by its splits and node values.
FittedTree = tuple[dict[int, Split], np.ndarray]
#: Chooses a node's split, if any, given the bin counts of all features, the tree's features and the node's histogram.
SplitChooser = Callable[[Sequence[int], Sequence[int], np.ndarray], Split | None]
#: A (tree, node) key and its sums over a subset of the rows.
PartialAggregate = tuple[tuple[int, int], list]


class BinnedTrainSet:
    """Binned training rows cached on the executors, with their residuals under the trees added so far."""

    def __init__(
        self,
        train_df: DataFrame,
        binning: Binning,
        n_tasks: int,
        loss: Loss,
        choose_split: SplitChooser,
        row_share: float,
        seed: int,
    ) -> None:
        ensure_checkpoint_dir(train_df.sparkSession)
        self._blocks = _persist_blocks(_build_blocks(train_df, binning, n_tasks, seed))
        self._pending: list[FittedTree] = []
        self._widths = binning.widths
        self._loss = loss
        self._choose = choose_split
        self._row_share = row_share

    def add(self, splits: dict[int, Split], node_values: np.ndarray) -> None:
        """Lazily subtract a tree from the residuals. Every pass recomputes the update until :meth:`settle` is called."""
        self._pending.append((splits, node_values))

    def settle(self) -> None:
        """Apply pending trees and checkpoint the residuals to shared storage, so blocks survive executor loss."""
        previous_blocks = self._blocks
        pending = self._pending
        self._blocks, self._pending = (
            _persist_blocks(
                previous_blocks.map(lambda block: _update_residuals(block, pending))
            ),
            [],
        )
        previous_blocks.unpersist()

    def release(self) -> None:
        """Unpersist the cached blocks to free executor memory."""
        self._blocks.unpersist()

    def sums(
        self,
        finished_tree: PartialTree | None = None,
        active_trees: Sequence[PartialTree] = (),
    ) -> GradientStats:
        """Compute leaf statistics for ``finished_tree`` and splits for the open nodes of ``active_trees`` in one pass."""
        pending = self._pending
        widths = self._widths
        loss = self._loss
        share = self._row_share
        choose_split = self._choose
        features_by_tree = {tree.number: tree.features for tree in active_trees}

        def finalize_aggregate(aggregate: PartialAggregate) -> tuple:
            key, sums = aggregate
            return (
                aggregate
                if key == _OVERALL
                else (
                    key,
                    tuple(choose_split(widths, features_by_tree[key[0]], *sums) or ()),
                )
            )

        partials = self._blocks.flatMap(
            lambda block: _compute_partial_aggregates(
                _update_residuals(block, pending),
                finished_tree,
                active_trees,
                widths,
                loss,
                share,
            )
        )
        if (n_tasks := partials.getNumPartitions()) > 1:
            partials = partials.mapPartitions(_merge_partial_aggregates).partitionBy(
                math.ceil(n_tasks / _DIRECT_SUMS)
            )
        results_rdd = partials.mapPartitions(_merge_partial_aggregates).map(
            finalize_aggregate
        )
        results = results_rdd.collectAsMap()
        # Clean up eagerly: shuffle files from hundreds of passes would accumulate if left to garbage collection.
        results_rdd.cleanShuffleDependencies()

        losses, totals, leaf_counts, leaf_stats = results[_OVERALL]
        splits = {
            tree.number: {
                node: Split(*split)
                for node in tree.open_nodes
                if (split := results[tree.number, node])
            }
            for tree in active_trees
        }
        return GradientStats(
            sum(sorted(losses)), totals, leaf_counts, leaf_stats, splits
        )


def _persist_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _build_blocks(
    train_df: DataFrame, binning: Binning, n_tasks: int, seed: int
) -> RDD:
    """Bin rows map-side and repartition them evenly as compact records. Using an RDD avoids query planning on each pass."""
    fields = [
        (f"bin_{feature}", np.min_scalar_type(width - 1))
        for feature, width in enumerate(binning.widths)
    ]
    record_dtype = np.dtype([*fields, ("hash", np.int64), ("target", float)])

    def to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = pa.array(binning.products, pa.string())
        for batch in batches:
            bins = [
                np.searchsorted(edges, column.to_numpy())
                for edges, column in zip(binning.edges, batch.columns)
            ]
            product_codes = pc.index_in(
                batch[PRODUCT_FEATURE].cast(pa.string()), products
            ).fill_null(len(products))
            records = np.rec.fromarrays(
                [*bins, product_codes, batch["_hash"], batch["target"]], record_dtype
            )
            yield pa.record_batch(
                {"lot": [int(records["hash"].min())], "records": [records.tobytes()]}
            )

    def to_blocks(
        serialized_batches: Iterator[tuple[int, bytes]],
    ) -> Iterator[TrainBlock]:
        records = np.frombuffer(
            b"".join(payload for _, payload in serialized_batches), record_dtype
        )
        for start in range(0, len(records), _BLOCK_ROWS):
            *bins, hashes, targets = (
                records[name][start : start + _BLOCK_ROWS].copy()
                for name in record_dtype.names
            )
            yield TrainBlock(bins, hashes.view(np.uint64), targets)

    numeric_columns = (
        F.col(name).cast("double") for name in [*binning.inputs, "target"]
    )
    hashed_df = train_df.select(
        *numeric_columns,
        PRODUCT_FEATURE,
        F.xxhash64(F.lit(seed), *BAR_KEY).alias("_hash"),
    )
    serialized_df = hashed_df.mapInArrow(
        to_records, "lot bigint, records binary"
    ).repartition(n_tasks, "lot")
    return serialized_df.rdd.mapPartitions(to_blocks)


def _update_residuals(block: TrainBlock, trees: Sequence[FittedTree]) -> TrainBlock:
    leaf_values = (
        node_values[_assign_nodes(block, splits)] for splits, node_values in trees
    )
    return block._replace(residuals=reduce(operator.sub, leaf_values, block.residuals))


def _assign_nodes(block: TrainBlock, splits: dict[int, Split]) -> np.ndarray:
    node_ids = np.ones(len(block.hashes), np.intp)
    rows_by_node = {1: np.arange(len(node_ids))}
    for node, (feature, goes_right) in sorted(splits.items()):
        rows = rows_by_node.pop(node)
        right_mask = goes_right.take(block.bins[feature].take(rows))
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows.compress(
            ~right_mask
        ), rows.compress(right_mask)
    for node, rows in rows_by_node.items():
        node_ids[rows] = node
    return node_ids


def subsample_mask(hashes: np.ndarray, tree: int, share: float) -> np.ndarray:
    """Return the mask of rows sampled for a tree. Hashes are salted with the tree number, so each tree gets its own sample."""
    mixed = (hashes + np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return ((mixed ^ mixed >> 32) * np.uint64(0x94D049BB133111EB)) >> 32 < share * 2**32


def _compute_partial_aggregates(
    block: TrainBlock,
    finished_tree: PartialTree | None,
    active_trees: Sequence[PartialTree],
    widths: Sequence[int],
    loss: Loss,
    share: float,
) -> Iterator[PartialAggregate]:
    hessians = loss.curvature(block.residuals) / UNIT
    terms = np.rint([block.residuals * hessians, hessians])
    leaf_counts = leaf_stats = np.zeros(0, np.int64)
    if finished_tree:
        node_ids = _assign_nodes(block, finished_tree.splits)
        sample_mask = subsample_mask(block.hashes, finished_tree.number, share)
        leaf_counts = np.bincount(
            node_ids, minlength=2 * max(finished_tree.splits, default=0) + 2
        )
        leaf_stats = _sum_by_bin(
            node_ids[sample_mask], terms[:, sample_mask], len(leaf_counts)
        )
    totals = np.array([len(hessians), *terms.sum(axis=1)], np.int64)
    # Block losses are floats, so they are collected in a list and later summed in a deterministic order.
    yield _OVERALL, [
        [float(loss.value(block.residuals).sum())],
        totals,
        leaf_counts,
        leaf_stats,
    ]
    for tree in active_trees:
        histograms = _build_histograms(block, terms, tree, widths, share)
        yield from (
            ((tree.number, node), [histograms[:, i]])
            for i, node in enumerate(tree.open_nodes)
        )


def _build_histograms(
    block: TrainBlock,
    terms: np.ndarray,
    tree: PartialTree,
    widths: Sequence[int],
    share: float,
) -> np.ndarray:
    """Build a histogram for each open node, with the tree's features concatenated along the bin axis."""
    n_open = len(tree.open_nodes)
    node_ids = _assign_nodes(block, tree.splits)
    rows = np.flatnonzero(
        (node_ids >= tree.open_nodes[0])
        & subsample_mask(block.hashes, tree.number, share)
    )
    node_offsets, terms = np.searchsorted(tree.open_nodes, node_ids[rows]), terms.take(
        rows, axis=1
    )
    histograms = (
        _sum_by_bin(
            node_offsets * widths[feature] + block.bins[feature].take(rows),
            terms,
            n_open * widths[feature],
        )
        for feature in tree.features
    )
    return np.concatenate(
        [histogram.reshape(3, n_open, -1) for histogram in histograms], axis=2
    )


def _sum_by_bin(bin_indices: np.ndarray, terms: np.ndarray, n_cells: int) -> np.ndarray:
    return np.array(
        [np.bincount(bin_indices, weights, n_cells) for weights in (None, *terms)],
        np.int64,
    )


def _merge_partial_aggregates(
    parts: Iterable[PartialAggregate],
) -> Iterable[PartialAggregate]:
    totals: dict[tuple[int, int], list] = {}
    for key, sums in parts:
        totals[key] = (
            list(map(operator.add, totals[key], sums)) if key in totals else sums
        )
    return totals.items()
