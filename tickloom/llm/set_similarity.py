"""Set similarity join between two bounded-size groups of token sets, using PPJoin+ filters (Xiao et al., 2008)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges

_SUFFIX_PARTS = 4
_WORDS_PER_STEP = 1 << 20


class TokenSetGroup:
    """A group of token sets. Each set stores only the tokens that also occur in other sets, rarest first."""

    def __init__(self, members: pa.StructArray, percent: int) -> None:
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy() for name in ("doc_id", "size", "copies")
        )
        self.tokens = members.field("tokens").flatten().to_numpy()
        token_counts = np.diff(members.field("tokens").offsets.to_numpy())
        self.offsets = sizes_to_offsets(token_counts)
        self.owners = sizes_to_group_ids(token_counts)
        prefix_pos = concat_ranges(
            self.offsets[:-1], token_counts - min_overlap(self.sizes, percent) + 1
        )
        #: The positions of all prefix tokens, sorted by token.
        self.prefixes = prefix_pos[np.argsort(self.tokens[prefix_pos])]


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to reach the similarity threshold."""
    return -(-sizes * percent // 100)


def similar_pairs(
    left: TokenSetGroup, right: TokenSetGroup, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Jaccard similarity of at least ``percent``. Pass one group twice for a self-join."""
    left_pos, right_pos, prefix_overlaps = _last_prefix_matches(left, right)
    a = left.owners[left_pos]
    b = right.owners[right_pos]
    size_a, size_b = left.sizes[a], right.sizes[b]
    required_overlaps = -(-(size_a + size_b) * percent // (100 + percent))

    length_filter = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(
        size_a, size_b
    )
    n_remaining = (
        np.minimum(left.offsets[a + 1] - left_pos, right.offsets[b + 1] - right_pos) - 1
    )
    positional_filter = prefix_overlaps + n_remaining >= required_overlaps
    pairs = np.flatnonzero(
        length_filter & positional_filter & ((a < b) | (left is not right))
    )
    if not len(pairs):
        return a[pairs], b[pairs]

    vocabulary, ranks = np.unique(
        np.concatenate((left.tokens, right.tokens)), return_inverse=True
    )
    left_ranks, right_ranks = np.split(ranks, [len(left.tokens)])
    suffix_bounds = _suffix_overlap_bounds(
        left, right, left_ranks, right_ranks, left_pos[pairs], right_pos[pairs]
    )
    pairs = pairs[prefix_overlaps[pairs] + suffix_bounds >= required_overlaps[pairs]]

    left_bits = _build_bitsets(left, left_ranks, len(vocabulary))
    right_bits = _build_bitsets(right, right_ranks, len(vocabulary))
    batches = np.array_split(
        pairs, len(pairs) * left_bits.shape[1] // _WORDS_PER_STEP + 1
    )
    overlaps = [
        np.bitwise_count(left_bits[a[batch]] & right_bits[b[batch]]).sum(axis=1)
        for batch in batches
    ]
    pairs = pairs[np.concatenate(overlaps) >= required_overlaps[pairs]]
    return a[pairs], b[pairs]


def _last_prefix_matches(
    left: TokenSetGroup, right: TokenSetGroup
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join on prefix tokens. Return each candidate pair's last match position on both sides, and its match count."""
    left_keys = left.tokens[left.prefixes]
    right_keys = right.tokens[right.prefixes]
    match_starts = np.searchsorted(right_keys, left_keys)
    n_hits = np.searchsorted(right_keys, left_keys, "right") - match_starts
    left_pos = np.repeat(left.prefixes, n_hits)
    right_pos = right.prefixes[concat_ranges(match_starts, n_hits)]
    pair_ids = left.owners[left_pos] * len(right.ids) + right.owners[right_pos]
    n_matches = np.bincount(pair_ids)
    last_match = np.zeros(len(n_matches), np.int64)
    np.maximum.at(last_match, pair_ids, np.arange(len(pair_ids)))
    has_match = n_matches > 0
    return (
        left_pos[last_match[has_match]],
        right_pos[last_match[has_match]],
        n_matches[has_match],
    )


def _suffix_overlap_bounds(
    left: TokenSetGroup,
    right: TokenSetGroup,
    left_ranks: np.ndarray,
    right_ranks: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the overlap after the given positions.

    Both suffixes are partitioned at the same pivot tokens, and the smaller size of each partition is summed.
    """
    a = left.owners[left_pos]
    b = right.owners[right_pos]
    last_left = left.offsets[a + 1] - 1
    last_right = right.offsets[b + 1] - 1
    pivots = (
        left_pos[:, None]
        + (last_left - left_pos)[:, None] * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
    )
    stride = len(left_ranks) + len(right_ranks)
    right_pivots = (
        np.searchsorted(
            right.owners * stride + right_ranks,
            b[:, None] * stride + left_ranks[pivots],
            "right",
        )
        - 1
    )
    left_part_sizes = np.diff(np.column_stack((left_pos, pivots, last_left)))
    right_part_sizes = np.diff(np.column_stack((right_pos, right_pivots, last_right)))
    return np.minimum(left_part_sizes, right_part_sizes).sum(axis=1)


def _build_bitsets(group: TokenSetGroup, ranks: np.ndarray, n_ranks: int) -> np.ndarray:
    bits = np.zeros((len(group.ids), n_ranks // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        group.owners * bits.shape[1] + ranks // 64,
        np.uint64(1) << (ranks % 64).astype(np.uint64),
    )
    return bits


def connected_component_labels(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of a small graph, given as ``src``-``dst`` edges, with the lowest node id in its component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
