"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding byte window gets an entropy score, and scores are ranked by their rarity in the corpus.
A window is selected as a feature if it is the rarest in enough of its neighbourhoods. Selection
depends only on nearby bytes, so texts that share a passage also share its features. Features are
inserted into a chain of small Bloom filters, and the similarity of two digests is the overlap of
their filters beyond what is expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import aggregate_by
from tickloom.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_mask,
    run_start_mask,
    sliding_min,
)
from tickloom.llm.frames import Arrays, map_chunks
from tickloom.llm.texts import TextBatch

#: Window size in bytes. Small enough that one sentence yields about a dozen features and a typo affects few of them.
WINDOW = 8
MIN_POPULARITY = 2
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
MAX_SCORE = 1000
#: Windows at or below this entropy score, such as separator lines and padding, are never selected as features.
WEAK_SCORE = 100
#: Significance level: ignore an overlap more likely than this to occur by chance in any filter of the other digest.
CHANCE = 1e-5

_NO_WINDOW = MAX_SCORE + 1
_CHUNK_BYTES = 2 << 20
_SCAN_BITS = 17
_SCAN_BYTES = (1 << _SCAN_BITS) - 4 * WINDOW
_COUNT_LOG_COUNT = np.round(
    [1024 * count * np.log2(max(count, 1)) for count in range(WINDOW + 1)]
).astype(np.int32)
_GAIN = np.diff(_COUNT_LOG_COUNT)


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy scores by their frequency over all windows of the ``text`` column; rank 0 is the rarest.

    Digests are only comparable if they were built with the same ranks.
    """

    def count_scores(chunk: pa.RecordBatch) -> Arrays:
        score_chunks = _iter_score_chunks(TextBatch(chunk["text"]), margin=0)
        counts = sum(
            np.bincount(scores, minlength=_NO_WINDOW + 1) for _, scores in score_chunks
        )[:_NO_WINDOW]
        return {"score": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = np.zeros(_NO_WINDOW, np.int64)
    counts = map_chunks(
        docs.select("text"), count_scores, "score long, n long", _CHUNK_BYTES
    )
    for score, total in aggregate_by(counts, ["score"], n="sum(n)").collect():
        totals[score] = total
    return np.argsort(np.argsort(totals, kind="stable"))


def fingerprint_texts(
    rows: DataFrame,
    entropy_ranks: np.ndarray,
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a similarity digest of the ``text`` column without a shuffle.

    Returns the ``keep`` columns and ``fingerprint``, the Base64-encoded Bloom filters. Each text
    column ``x`` in ``compare_with`` adds ``x_fingerprint`` and ``near_x``, its
    :func:`fingerprint_similarity` to ``text``.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint. If a
    text has no features, such as a single short word, the whole text is used as its only feature.
    Long texts produce a longer filter chain and are never truncated. Ties between equally rare
    windows go to the first. Returns one row per input row, including duplicates and rows with a
    null id. Other columns are ignored. Empty input returns no rows.
    """
    ranks = np.append(entropy_ranks, _NO_WINDOW).astype(np.int32)
    ranks[: WEAK_SCORE + 1] = _NO_WINDOW

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Arrays:
        texts = pa.concat_arrays(
            [chunk[name].fill_null("") for name in ("text", *compare_with)]
        ).dictionary_encode()
        digests = np.array(_build_digests(TextBatch(texts.dictionary), ranks), object)
        text_digests, *comparison_digests = (
            digests[texts.indices.to_numpy()].reshape(-1, len(chunk)).tolist()
        )
        columns = {name: chunk[name] for name in keep} | {"fingerprint": text_digests}
        for name, other in zip(compare_with, comparison_digests):
            columns |= {
                f"{name}_fingerprint": other,
                f"near_{name}": list(map(compare_digests, text_digests, other)),
            }
        return columns

    comparison_fields = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in compare_with
    )
    schema = f"{rows.select(*keep).schema.toNullable().toDDL()}, fingerprint string{comparison_fields}"
    return map_chunks(
        rows.select(*dict.fromkeys([*keep, "text", *compare_with])),
        fingerprint_chunk,
        schema,
        _CHUNK_BYTES,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply :func:`compare_digests` to two columns of stored fingerprints."""

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_digests, left_digests.to_pylist(), right_digests.to_pylist()),
            pa.float64(),
        )

    return compare(left, right)


def compare_digests(left: str | None, right: str | None) -> float:
    """Return the containment of the smaller digest in the larger, from 0 to 1. Null is treated as empty.

    Identical digests score 1, and an empty digest scores 0 against any non-empty one.
    """
    if (left or "") == (right or ""):
        return 1.0
    if not left or not right:
        return 0.0
    chains = [
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted((left, right))
    ]
    smaller, larger = sorted(
        chains, key=lambda filters: np.bitwise_count(filters).sum()
    )
    fill_ratios = np.bitwise_count(larger).sum(axis=1) / FILTER_BITS
    n_bits = np.bitwise_count(smaller).sum(axis=1)
    matched_bits = 0.0
    for bloom_filter, n_set_bits in zip(smaller, n_bits):
        overlap = np.bitwise_count(larger & bloom_filter).sum(axis=1) / n_set_bits
        adjusted_overlap = (overlap - fill_ratios) / (1 - fill_ratios)
        best = adjusted_overlap.argmax()
        if (
            adjusted_overlap[best] > 0
            and len(fill_ratios)
            * _chernoff_bound(n_set_bits, overlap[best], fill_ratios[best])
            <= CHANCE
        ):
            matched_bits += n_set_bits * adjusted_overlap[best]
    return float(min(1.0, matched_bits / n_bits.sum()))


def _chernoff_bound(n_bits: int, overlap: float, fill_ratio: float) -> float:
    """Bound the probability that at least a fraction ``overlap`` of ``n_bits`` random bits is set in a filter."""
    miss_ratio = 1 - overlap
    return (
        (fill_ratio / overlap) ** overlap
        * (1 - fill_ratio) ** miss_ratio
        / miss_ratio**miss_ratio
    ) ** n_bits


def entropy_scores(content: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding window, scaled from 0 to ``MAX_SCORE``.

    Scores are updated incrementally, since only the counts of the outgoing and incoming bytes change
    between windows. The updates are integers, so a window's score does not depend on preceding data.
    """
    matches_before, matches_after = np.zeros((2, len(content)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (content[distance:] == content[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    initial_sum = _COUNT_LOG_COUNT[np.bincount(content[:WINDOW])].sum(dtype=np.int32)
    sums = np.cumsum(
        np.append(
            initial_sum,
            _GAIN.take(matches_before[WINDOW:]) - _GAIN.take(matches_after[:-WINDOW]),
        ),
        dtype=np.int32,
    )
    return (_COUNT_LOG_COUNT[-1] - sums) * MAX_SCORE // _COUNT_LOG_COUNT[-1]


def _iter_score_chunks(
    texts: TextBatch, margin: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start offset, scores)`` in cache-sized chunks, with ``margin`` extra scores on each side."""
    is_valid = run_mask(
        texts.starts,
        texts.starts + np.maximum(texts.lengths - WINDOW + 1, 0),
        texts.size,
    )
    is_valid = np.pad(is_valid, margin)
    content = np.pad(texts.data[: texts.size], (margin, margin + WINDOW - 1))
    for start in range(0, texts.size, _SCAN_BYTES):
        end = start + _SCAN_BYTES + 2 * margin
        yield start, np.where(
            is_valid[start:end],
            entropy_scores(content[start : end + WINDOW - 1]),
            _NO_WINDOW,
        )


def _feature_positions(texts: TextBatch, ranks: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the windows selected as features.

    A neighbourhood is as wide as the gap between adjacent texts' windows, so it never spans two texts.
    """
    positions = []
    for start, scores in _iter_score_chunks(texts, margin=WINDOW):
        minima = sliding_min(
            ranks.take(scores) << _SCAN_BITS | np.arange(len(scores), dtype=np.int32),
            WINDOW,
        )
        run_starts = np.flatnonzero(run_start_mask(minima))
        selected = minima[
            run_starts[np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY]
        ]
        offsets = (
            selected[selected >> _SCAN_BITS != _NO_WINDOW] & ((1 << _SCAN_BITS) - 1)
        ).astype(np.int64) - WINDOW
        positions.append(start + offsets[(offsets >= 0) & (offsets < _SCAN_BYTES)])
    return np.concatenate(positions)


def _extract_features(
    texts: TextBatch, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's hash and the index of the text it belongs to."""
    positions = _feature_positions(texts, ranks)
    featureless_ids = np.setdiff1d(
        np.flatnonzero(texts.lengths), texts.owners(positions)
    )
    starts = np.append(positions, texts.starts[featureless_ids])
    lengths = np.append(np.full(len(positions), WINDOW), texts.lengths[featureless_ids])
    return texts.hashes(starts, lengths), texts.owners(starts)


def _build_digests(texts: TextBatch, ranks: np.ndarray) -> list[str]:
    """Build each text's Bloom filter chain from its distinct features, in order of first occurrence."""
    hashes, text_ids = _extract_features(texts, ranks)
    order = np.argsort(hashes ^ splitmix64(text_ids.view(np.uint64)))
    first_indices = np.sort(
        np.minimum.reduceat(
            order, np.flatnonzero(run_start_mask(text_ids[order], hashes[order]))
        )
    )
    hashes = hashes[first_indices[np.argsort(text_ids[first_indices], kind="stable")]]
    n_features = np.bincount(text_ids[first_indices], minlength=len(texts.starts))
    chain_offsets = sizes_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_indices = (
        np.repeat(chain_offsets[:-1], n_features)
        + concat_ranges(0, n_features) // FEATURES_PER_FILTER
    )

    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    packed = np.packbits(bits, axis=1)
    return [
        base64.b64encode(packed[start:end].tobytes()).decode()
        for start, end in zip(chain_offsets, chain_offsets[1:])
    ]
