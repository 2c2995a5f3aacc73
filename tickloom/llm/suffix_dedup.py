"""Deduplication of byte substrings that also occur in an earlier document, using a sharded suffix array.

Two suffixes match only if their ``span``-byte *prefixes* are equal. The array is therefore bucketed by the
prefix's minimizer, or *anchor*: the minimum hash among its substrings of half its length. Adjacent suffixes
usually share an anchor and are shuffled to their bucket together, as one short *segment* of text. A first pass
counts the segments per bucket, since a bucket with one segment needs no sorting.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    merge_windows,
    splitmix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_mask,
    run_start_mask,
    sliding_min,
)
from tickloom.llm.blocks import (
    DocumentBlocks,
    count_keys,
    dense_key_indices,
    total_counts,
)
from tickloom.llm.frames import Arrays
from tickloom.llm.suffix_sort import sort_suffixes
from tickloom.llm.texts import ByteBuffer, TextBatch, binary_column, list_column

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_LONE, _SHARED, _CROWDED = 0, 1, 2
_SEGMENT_SUFFIXES = 32
_SCAN_BYTES = 1 << 15
_SEGMENTS_PER_SORT = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame, span: int = 50, max_bucket: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``span``-byte substring that also occurs in a document with a smaller id.

    The first document containing a substring keeps it, and matches never cross document boundaries. Suffixes in
    skewed buckets (over ``max_bucket`` segments) are repartitioned by their full prefix, which bounds bucket size
    without losing matches.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges of its UTF-8 bytes (end
    exclusive) and the ``kept`` bytes, which may be split mid-character. Null or empty text has no bytes; texts
    shorter than ``span`` are unchanged, and long texts are not truncated. Rows with a null id are dropped, and
    rows that share an id are deduplicated to the one with the maximum text value. Other columns are ignored.
    Empty input returns no rows.
    """
    if span < 8:
        raise ValueError("The span must be at least 8 bytes.")
    blocks = DocumentBlocks(docs)
    passes = _DedupPasses(span, max_bucket, blocks.key_space)
    size_classes = blocks.ask(passes.count_anchors, passes.grade_buckets)
    duplicate_bits = blocks.ask(passes.send_segments, passes.sort_buckets, size_classes)
    return blocks.visit(passes.remove, _RESULT_SCHEMA, size_classes, duplicate_bits)


class _Segments(NamedTuple):
    """Runs of consecutive suffixes from one document that map to the same bucket."""

    buckets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    doc_ids: np.ndarray

    def take(self, indexer: np.ndarray) -> _Segments:
        return _Segments(*(column[indexer] for column in self))

    def suffixes(self) -> np.ndarray:
        return concat_ranges(self.starts, self.sizes)


class _SegmentGroups:
    """Segments grouped by content. ``distinct`` holds each group's lowest-``doc_id`` segment, sorted by bucket."""

    def __init__(self, text: ByteBuffer, segments: _Segments, span: int) -> None:
        bucket_order = np.lexsort((segments.doc_ids, segments.sizes, segments.buckets))
        buckets, starts, sizes, _ = segments.take(bucket_order)
        order, is_first = sort_suffixes(
            text, starts, sizes + span - 1, run_start_mask(buckets, sizes)
        )
        self.segments = segments
        self.distinct = segments.take(bucket_order[order[is_first]])
        self.numbers = np.empty(len(order), np.int64)
        self.numbers[bucket_order[order]] = np.cumsum(is_first) - 1

    def share(self, duplicate_bits: np.ndarray) -> np.ndarray:
        """Propagate the duplicate-suffix bitmasks from the distinct segments to all segments."""
        is_later = self.segments.doc_ids > self.distinct.doc_ids[self.numbers]
        return np.where(
            is_later, (1 << self.segments.sizes) - 1, duplicate_bits[self.numbers]
        ).astype(np.uint32)


@dataclass(frozen=True)
class _DedupPasses:
    """The alternating per-block and per-shard steps of the deduplication passes."""

    span: int
    max_bucket: int
    key_space: int

    def count_anchors(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return count_keys(
            self._segments(TextBatch(documents["text"]), documents).buckets
        )

    def grade_buckets(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sizes = total_counts(buckets, counts)
        return np.select(
            [sizes == 1, sizes <= self.max_bucket], [_LONE, _SHARED], _CROWDED
        ).astype(np.uint8)

    def send_segments(
        self, documents: pa.Table, size_classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        texts = TextBatch(documents["text"])
        payload = _ShufflePayload(
            self, texts, self._segments(texts, documents), size_classes
        ).pieces.distinct
        content = sliding_window_view(
            np.pad(texts.data, (0, self._width)), self._width
        )[payload.starts]
        content *= np.arange(self._width) < (payload.sizes + self.span - 1)[:, None]
        return payload.buckets, payload.sizes.astype(np.uint8), payload.doc_ids, content

    def sort_buckets(
        self,
        buckets: np.ndarray,
        sizes: np.ndarray,
        doc_ids: np.ndarray,
        content: np.ndarray,
    ) -> np.ndarray:
        """Return a bitmask per segment in the shard, marking suffixes whose prefix occurs in an earlier document."""
        text = ByteBuffer(content)
        segments = _Segments(
            buckets,
            np.arange(len(buckets)) * self._width,
            sizes.astype(np.int64),
            doc_ids,
        )
        n_batches = -(-len(buckets) // _SEGMENTS_PER_SORT)
        batch_ids = buckets % np.uint64(n_batches)
        duplicate_bits = np.zeros(len(buckets), np.uint32)
        for batch_id in range(n_batches):
            groups = _SegmentGroups(
                text, segments.take(batch_ids == batch_id), self.span
            )
            duplicate_bits[batch_ids == batch_id] = groups.share(
                self._seen_before(text, groups.distinct)
            )
        return duplicate_bits

    def remove(
        self, documents: pa.Table, size_classes: np.ndarray, duplicate_bits: np.ndarray
    ) -> Arrays:
        texts = TextBatch(documents["text"])
        match_starts = _ShufflePayload(
            self, texts, self._segments(texts, documents), size_classes
        ).seen_suffixes(duplicate_bits)
        starts, ends = merge_windows(match_starts, self.span)
        doc_idx = texts.owners(starts)
        removed = pa.StructArray.from_arrays(
            [starts - texts.starts[doc_idx], ends - texts.starts[doc_idx]],
            ["start", "end"],
        )
        keep_mask = ~run_mask(starts, ends, texts.size)
        keep_mask[texts.starts + texts.lengths] = False
        n_removed = np.bincount(doc_idx, ends - starts, len(documents)).astype(np.int64)
        return {
            "doc_id": documents["doc_id"],
            "n_bytes": texts.lengths,
            "removed": list_column(
                removed, np.bincount(doc_idx, minlength=len(documents))
            ),
            "kept": binary_column(
                texts.data[: texts.size][keep_mask], texts.lengths - n_removed
            ),
        }

    @property
    def _width(self) -> int:
        return self.span + _SEGMENT_SUFFIXES - 1

    def _seen_before(self, text: ByteBuffer, segments: _Segments) -> np.ndarray:
        """Compute duplicate-suffix bitmasks from each bucket's suffix array, where equal prefixes are adjacent."""
        is_bucket_start = run_start_mask(segments.buckets)
        sizes = np.where(
            is_bucket_start & np.roll(is_bucket_start, -1), 0, segments.sizes
        )
        segment_idx = sizes_to_group_ids(sizes)
        starts = concat_ranges(segments.starts, sizes)
        order, is_first = sort_suffixes(
            text,
            starts,
            np.full(len(starts), self.span),
            run_start_mask(segments.buckets[segment_idx]),
        )
        doc_ids = segments.doc_ids[segment_idx[order]]
        duplicates = order[
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
                np.cumsum(is_first) - 1
            ]
        ]
        bits = 1 << (starts[duplicates] - segments.starts[segment_idx[duplicates]])
        return np.bincount(segment_idx[duplicates], bits, len(sizes)).astype(np.uint32)

    def _segments(self, texts: TextBatch, documents: pa.Table) -> _Segments:
        """Split the suffixes of at least ``span`` bytes into segments, in text order."""
        run_starts, anchors = self._anchor_runs(texts)
        limits = texts.starts + np.maximum(texts.lengths - self.span + 1, 0)
        boundaries = np.sort(np.concatenate((run_starts, texts.starts, limits)))
        doc_idx = texts.owners(boundaries)
        sizes = np.diff(boundaries, append=texts.size)
        n_segments = np.where(
            boundaries < limits[doc_idx], -(-sizes // _SEGMENT_SUFFIXES), 0
        )
        run_idx = sizes_to_group_ids(n_segments)
        offsets_in_run = concat_ranges(0, n_segments) * _SEGMENT_SUFFIXES
        starts = boundaries[run_idx] + offsets_in_run
        buckets = splitmix64(
            anchors[np.searchsorted(run_starts, starts, "right") - 1]
        ) % np.uint64(self.key_space)
        sizes = np.minimum(sizes[run_idx] - offsets_in_run, _SEGMENT_SUFFIXES)
        return _Segments(
            buckets, starts, sizes, documents["doc_id"].to_numpy()[doc_idx[run_idx]]
        )

    def _anchor_runs(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the anchors, returning the start position and anchor of each run."""
        n_words = max(1, self.span // 16)
        factors = splitmix64(np.arange(n_words, dtype=np.uint64)) | np.uint64(1)
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, texts.size - self.span + 1, _SCAN_BYTES):
            words64 = texts.eights[start : start + _SCAN_BYTES + self.span - 8].copy()
            words64 ^= words64 >> np.uint64(29)
            n_hashes = len(words64) - 8 * (n_words - 1)
            hashes = sum(
                words64[8 * i : 8 * i + n_hashes] * factor
                for i, factor in enumerate(factors)
            )
            min_hashes = sliding_min(hashes, self.span - 8 * n_words + 1)
            changed = np.flatnonzero(run_start_mask(min_hashes))
            run_starts.append(start + changed)
            anchors.append(min_hashes[changed])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        changed = run_start_mask(anchors)
        return run_starts[changed], anchors[changed]


class _ShufflePayload:
    """A block's shuffle output: one record per distinct segment, or per distinct prefix for skewed buckets."""

    def __init__(
        self,
        passes: _DedupPasses,
        texts: TextBatch,
        segments: _Segments,
        size_classes: np.ndarray,
    ) -> None:
        size_classes = size_classes[dense_key_indices(segments.buckets)]
        self.whole = _SegmentGroups(
            texts, segments.take(size_classes != _LONE), passes.span
        )
        is_skewed = np.zeros(len(self.whole.distinct.starts), bool)
        is_skewed[self.whole.numbers] = size_classes[size_classes != _LONE] == _CROWDED

        self.n_pieces = np.where(is_skewed, self.whole.distinct.sizes, 1)
        parent_idx = sizes_to_group_ids(self.n_pieces)
        buckets, starts, sizes, doc_ids = self.whole.distinct.take(parent_idx)
        starts += concat_ranges(0, self.n_pieces)
        is_split = is_skewed[parent_idx]
        sizes[is_split] = 1
        buckets[is_split] = texts.hashes(
            starts[is_split], sizes[is_split] * passes.span
        ) % np.uint64(passes.key_space)
        self.pieces = _SegmentGroups(
            texts, _Segments(buckets, starts, sizes, doc_ids), passes.span
        )

    def seen_suffixes(self, duplicate_bits: np.ndarray) -> np.ndarray:
        """Convert the shards' bitmasks for the shuffled records to ascending duplicate positions in the block."""
        shifted = self.pieces.share(duplicate_bits) << concat_ranges(0, self.n_pieces)
        bits = self.whole.share(
            np.bitwise_or.reduceat(shifted, sizes_to_offsets(self.n_pieces)[:-1])
        )
        segments = self.whole.segments.take(bits > 0)
        return segments.suffixes()[
            np.repeat(bits[bits > 0], segments.sizes)
            >> concat_ranges(0, segments.sizes)
            & 1
            == 1
        ]
