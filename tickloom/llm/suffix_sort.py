"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across many buckets.

Multikey quicksort sorts the suffixes to a shallow depth, which resolves most of them. Groups that are still tied
have long common prefixes and are sorted with blind tries, which store only the depths and bytes at which suffixes
branch. Each step processes all unresolved groups with a few array operations.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm.arrays import run_start_mask
from tickloom.llm.texts import ByteBuffer

SHALLOW_DEPTH = 16


def sort_suffixes(
    text: ByteBuffer,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_starts: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``lengths`` bytes, within consecutive buckets.

    ``bucket_starts`` marks each bucket's first suffix, and lengths must be equal within a bucket. Returns the
    suffix array, as indices into ``starts``, and a mask of the positions in it where a new distinct string begins.
    """
    state = _SortState(text, starts, lengths, bucket_starts)
    for step, max_depth in (
        (state.quicksort_step, shallow_depth),
        (state.blind_trie_step, lengths.max(initial=0)),
    ):
        positions = np.arange(len(starts))
        while len(positions := state.still_tied(positions, max_depth)):
            step(positions)
    return state.order, state.first


class _SortState:
    """A partially sorted suffix array. Groups start where ``first`` is set and share their first ``depth`` bytes."""

    def __init__(
        self,
        text: ByteBuffer,
        starts: np.ndarray,
        lengths: np.ndarray,
        bucket_starts: np.ndarray,
    ) -> None:
        self.text = text
        self.starts = starts
        self.lengths = lengths
        self.order = np.arange(len(starts))
        self.first = bucket_starts.copy()
        self.depth = np.zeros(len(starts), np.int64)
        self.random = np.random.default_rng(0)

    def still_tied(self, positions: np.ndarray, max_depth: int) -> np.ndarray:
        """Filter ``positions``, which must cover whole groups, to groups with multiple suffixes and bytes left."""
        is_first = self.first[positions]
        is_singleton = is_first & np.roll(is_first, -1)
        return positions[
            ~is_singleton
            & (
                self.depth[positions]
                < np.minimum(self.lengths[self.order[positions]], max_depth)
            )
        ]

    def quicksort_step(self, positions: np.ndarray) -> None:
        """Three-way partition each group on a pivot's next eight bytes, advancing the equal partition's depth."""
        suffixes = self.order[positions]
        depth = self.depth[positions]
        groups, pivots = self._groups_and_pivots(positions)
        keys = self.text.read(
            self.starts[suffixes] + depth, self.lengths[suffixes] - depth
        ).byteswap()
        comparison = (keys > keys[pivots]).astype(np.int8) - (keys < keys[pivots])
        self._refine(positions, 3 * groups + comparison, depth + 8 * (comparison == 0))

    def blind_trie_step(self, positions: np.ndarray) -> None:
        """Partition each group along the path to one leaf of its blind trie.

        Each suffix is compared with that leaf once, and assigned to a subtrie by the depth and byte of the first
        mismatch. Subtries are sorted in traversal order: smaller branches by increasing depth, then the leaf, then
        greater branches by decreasing depth. They become the groups for the next step.
        """
        suffixes = self.order[positions]
        starts = self.starts[suffixes]
        lengths = self.lengths[suffixes]
        groups, leaves = self._groups_and_pivots(positions)
        lcp = self._common_prefixes(
            starts, starts[leaves], self.depth[positions], lengths
        )
        branch_byte, leaf_byte = (
            np.where(lcp < lengths, self.text.data[pos + lcp], 0)
            for pos in (starts, starts[leaves])
        )
        traversal_rank = np.where(branch_byte <= leaf_byte, lcp, 2 * lengths - lcp)
        self._refine(
            positions,
            (groups * (2 * lengths.max() + 1) + traversal_rank) * 256 + branch_byte,
            lcp + 1,
        )

    def _groups_and_pivots(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_first = self.first[positions]
        group_starts = np.flatnonzero(is_first)
        groups = np.cumsum(is_first) - 1
        return (
            groups,
            self.random.integers(
                group_starts, np.append(group_starts[1:], len(positions))
            )[groups],
        )

    def _common_prefixes(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_lcp: np.ndarray,
        limit: np.ndarray,
    ) -> np.ndarray:
        lcp = np.where(left == right, limit, min_lcp)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            diff_bits = (
                self.text.eights[left[active] + lcp[active]]
                ^ self.text.eights[right[active] + lcp[active]]
            )
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)

    def _refine(
        self, positions: np.ndarray, ranks: np.ndarray, depths: np.ndarray
    ) -> None:
        rank_order = np.argsort(ranks, kind="stable")
        self.order[positions] = self.order[positions][rank_order]
        self.first[positions] = run_start_mask(ranks[rank_order])
        self.depth[positions] = depths[rank_order]
