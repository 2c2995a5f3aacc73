"""Deduplication of repeated word sequences, using a count-min sketch as a prefilter for exact grouping.

The sketch width scales with the corpus, so it is never materialized on one machine: each block of documents
stores only its non-zero counters, and the shards of :mod:`tickloom.llm.blocks` sum them by counter range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    merge_windows,
    group_sums,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_mask,
    run_start_mask,
    rolling_hashes,
)
from tickloom.llm.blocks import (
    DocumentBlocks,
    count_keys,
    dense_key_indices,
    total_counts,
)
from tickloom.llm.frames import Arrays
from tickloom.llm.texts import TextBatch, binary_column


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    sketch_depth: int = 2,
    counters_per_byte: float = 2.0,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. The first pass merges the blocks' count-min
    sketches, which never underestimate. The second groups only the candidate duplicate windows, by a fingerprint
    of over 96 bits. A smaller sketch produces more candidates but does not change the result.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words
    joined by single spaces. Null or empty text has no words; texts shorter than a window keep all their words, and
    long texts are not truncated. Rows with a null id are dropped, and rows that share an id are deduplicated to
    the one with the maximum text value. Other columns are ignored. Empty input returns no rows.
    """
    if window < 1 or sketch_depth < 1:
        raise ValueError("The window and the sketch depth must be at least 1.")
    blocks = DocumentBlocks(docs)
    passes = _DedupPasses(
        window,
        sketch_depth,
        max(1, int(counters_per_byte * blocks.n_bytes)),
        blocks.key_space,
    )
    counters = blocks.ask(
        passes.sketch, _merge_sketches, key_space=passes.depth * passes.width
    )
    repeats = blocks.ask(passes.suspects, _count_exact_duplicates, counters)
    return blocks.visit(
        passes.remove,
        "doc_id long, n_words long, n_removed long, kept_text string",
        counters,
        repeats,
    )


class _WordWindows:
    """The sliding word windows of one block. ``firsts`` holds the index of each window's first word."""

    def __init__(self, documents: pa.Table, size: int) -> None:
        self.size = size
        self.texts = TextBatch(documents["text"])
        self.words = self.texts.words()
        self.firsts = concat_ranges(
            self.words.offsets[:-1],
            np.maximum(np.diff(self.words.offsets) - size + 1, 0),
        )

    def hashes(self, seed: int) -> np.ndarray:
        return rolling_hashes(
            self.texts.hashes(self.words.starts, self.words.lengths, seed), self.size
        )[self.firsts]


@dataclass(frozen=True)
class _DedupPasses:
    """The per-block steps of the three deduplication passes."""

    window: int
    depth: int
    width: int
    key_space: int

    def sketch(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sketch as the indices and values of its non-zero counters, in row-major order."""
        hashes = _WordWindows(documents, self.window).hashes(0)
        cells, counts = zip(
            *(count_keys(self._cells(hashes, row)) for row in range(self.depth))
        )
        return np.concatenate(cells), _saturate_counts(np.concatenate(counts))

    def suspects(
        self, documents: pa.Table, counters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct fingerprints of candidate duplicate windows, and their counts within the block."""
        _, keys, checks = self._fingerprints(
            _WordWindows(documents, self.window), counters
        )
        unique_idx, inverse = _unique_fingerprints(keys, checks)
        return (
            keys[unique_idx],
            checks[unique_idx],
            _saturate_counts(np.bincount(inverse)),
        )

    def remove(
        self, documents: pa.Table, counters: np.ndarray, repeats: np.ndarray
    ) -> Arrays:
        windows = _WordWindows(documents, self.window)
        candidate_starts, keys, checks = self._fingerprints(windows, counters)
        duplicate_starts = candidate_starts[
            repeats[_unique_fingerprints(keys, checks)[1]] > 1
        ]
        starts, lengths, offsets = windows.words
        keep_mask = ~run_mask(
            *merge_windows(duplicate_starts, self.window), len(starts)
        )
        n_words = np.diff(offsets)
        n_kept = group_sums(keep_mask, offsets)
        text = _join_words(windows.texts, starts[keep_mask], lengths[keep_mask], n_kept)
        return {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "n_removed": n_words - n_kept,
            "kept_text": text,
        }

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return splitmix64(hashes, row) % np.uint64(self.width) + np.uint64(
            row * self.width
        )

    def _fingerprints(
        self, windows: _WordWindows, counters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first word index and both fingerprint halves of each window whose estimated count exceeds 1."""
        hashes = windows.hashes(0)
        is_candidate = np.ones(len(hashes), bool)
        for row in range(self.depth):
            counter_idx = dense_key_indices(self._cells(hashes, row))
            is_candidate &= counters[counter_idx] > 1
            counters = counters[counter_idx.max(initial=-1) + 1 :]
        return (
            windows.firsts[is_candidate],
            hashes[is_candidate] % np.uint64(self.key_space),
            windows.hashes(1)[is_candidate],
        )


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Cap counts at 2, since counters only need to distinguish unique from repeated."""
    return np.minimum(counts, 2).astype(np.uint8)


def _merge_sketches(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _saturate_counts(total_counts(cells, counts))


def _count_exact_duplicates(
    keys: np.ndarray, checks: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    _, inverse = _unique_fingerprints(keys, checks)
    return _saturate_counts(np.bincount(inverse, counts))[inverse]


def _unique_fingerprints(
    keys: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct fingerprint, in ascending fingerprint order, and the inverse mapping."""
    order = np.lexsort((checks, keys))
    is_first = run_start_mask(keys[order], checks[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def _join_words(
    texts: TextBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
    words_per_text: np.ndarray,
) -> pa.Array:
    """Join the given words of each text with single spaces."""
    offsets = sizes_to_offsets(words_per_text)
    padded_lengths = lengths + 1
    padded_lengths[offsets[1:][words_per_text > 0] - 1] -= 1
    content = texts.data.copy()
    content[starts + lengths] = ord(" ")
    return binary_column(
        content[run_mask(starts, starts + padded_lengths, len(content))],
        group_sums(padded_lengths, offsets),
    )
