"""Detect periodic runs: spans in which a word, a phrase or a whole page repeats consecutively.

A span with period ``q`` is an interval of *matches*, positions whose word recurs ``q`` words later.
Periods are processed in octaves, from ``scale`` up to twice that. A run with such a period has at least
``(min_repeats - 1) * scale`` matches, so one of them falls on a multiple of that *stride*. Each multiple is the
boundary of a tile that extends one stride to either side, and two Z-functions computed from the boundary give
the extent of the matches for every period in the octave. Each tile is a row, so a long text is distributed across
many tasks. Fragments from adjacent tiles overlap and are merged per document and period.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import MAX_BROADCAST_ROWS, with_columns, aggregate_by
from tickloom.llm.arrays import (
    group_sums,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tickloom.llm.frames import Arrays, map_chunks, deduplicate_by_id, settle
from tickloom.llm.texts import binary_column, list_column

_CHUNK_BYTES = 1 << 20
# ``words`` holds 32-bit word ids, of which the first ``lead`` precede the ``boundary``.
_TILE_SCHEMA = "doc_id long, scale long, boundary long, lead long, words binary"
_FRAGMENT_SCHEMA = "doc_id long, period long, first_match long, end_match long"
_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Return one row per run: ``doc_id``, ``start`` (zero-based word index), ``length`` in words and ``period``.

    A run contains its smallest period at least ``min_repeats`` times, has at least ``min_words`` words, and
    cannot be extended by an adjacent word. Runs may overlap or be nested. Words are compared exactly.

    Null and empty texts have no runs. Long texts are searched in full, for periods of any length. Rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored. Empty input returns no rows.
    """
    return _compute_runs(_deduplicate_documents(docs), min_repeats, min_words)


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse every run to its first period.

    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and
    ``collapsed_text``, the remaining words joined by single spaces. It is empty if the text is null or has no
    words. See :func:`find_runs` for the definition of a run and the handling of edge cases.
    """
    docs = _deduplicate_documents(docs)
    runs = settle(_compute_runs(docs, min_repeats, min_words))
    runs_by_doc = aggregate_by(
        runs, ["doc_id"], runs="sort_array(collect_list(struct(start, period, length)))"
    )
    runs_by_doc = with_columns(
        runs_by_doc,
        runs="transform(runs, run -> struct(run.start, run.length, run.period))",
    )
    joined = docs.join(
        F.broadcast(runs_by_doc) if runs.count() <= MAX_BROADCAST_ROWS else runs_by_doc,
        "doc_id",
        "left",
    )
    joined = with_columns(joined, runs=f"CAST(coalesce(runs, array()) AS {_RUNS_TYPE})")
    schema = f"doc_id long, n_words long, runs {_RUNS_TYPE}, collapsed_text string"
    return map_chunks(joined, _collapse_chunk, schema, _CHUNK_BYTES)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))


def _compute_runs(docs: DataFrame, min_repeats: int, min_words: int) -> DataFrame:
    if min_repeats < 2:
        raise ValueError("A run must hold its period at least twice.")
    tiles = map_chunks(
        docs, partial(_build_tiles, repeats=min_repeats - 1), _TILE_SCHEMA, _CHUNK_BYTES
    )
    tiles = tiles.repartition("doc_id", "scale", "boundary")
    fragments = map_chunks(
        tiles,
        partial(_find_tile_fragments, repeats=min_repeats - 1),
        _FRAGMENT_SCHEMA,
        _CHUNK_BYTES,
        "words",
    )
    spans = _merge_fragments(fragments).filter(
        f"length >= greatest({min_words}, {min_repeats} * period)"
    )
    # Deduplicate: the same span is also detected for each multiple of its period that fits.
    return aggregate_by(spans, ["doc_id", "start", "length"], period="min(period)")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match intervals and return the word spans they cover."""
    window_spec = "PARTITION BY doc_id, period ORDER BY first_match, end_match"
    prev_max_end = f"max(end_match) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    marked = with_columns(
        fragments, opening=f"IF(first_match <= {prev_max_end}, NULL, first_match)"
    )
    with_start = with_columns(marked, start=f"max(opening) OVER ({window_spec})")
    return aggregate_by(
        with_start,
        ["doc_id", "period", "start"],
        length="max(end_match) + period - start",
    )


def _split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    parts = pc.ascii_split_whitespace(column.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), group_sums(is_word, parts.offsets.to_numpy())


def _build_tiles(chunk: pa.RecordBatch, repeats: int) -> Arrays:
    """Build the tiles for all octaves, pruning those whose boundary cannot lie in a run."""
    words, n_words = _split_words(chunk["text"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    doc_offsets = sizes_to_offsets(n_words)
    octaves = [np.empty((3, 0), np.int64)]
    for scale in (
        1 << octave
        for octave in range(int(n_words.max() // (repeats + 1)).bit_length())
    ):
        n_tiles = np.where(
            n_words >= (repeats + 1) * scale,
            (n_words - scale - 1) // (repeats * scale) + 1,
            0,
        )
        doc_indices = sizes_to_group_ids(n_tiles)
        boundaries = concat_ranges(0, n_tiles) * repeats * scale
        candidates = _candidate_tile_mask(
            word_ids, doc_offsets[doc_indices] + boundaries, scale, repeats * scale
        )
        octaves.append(
            np.stack(
                (
                    doc_indices[candidates],
                    boundaries[candidates],
                    np.full(len(candidates), scale),
                )
            )
        )
    doc_indices, boundaries, scales = np.concatenate(octaves, axis=1)
    leads = np.minimum(boundaries, repeats * scales)
    sizes = leads + np.minimum(
        n_words[doc_indices] - boundaries, (repeats + 2) * scales - 1
    )
    tile_word_ids = word_ids[
        concat_ranges(doc_offsets[doc_indices] + boundaries - leads, sizes)
    ]
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "scale": scales,
        "boundary": boundaries,
        "lead": leads,
        "words": binary_column(tile_word_ids, sizes * tile_word_ids.itemsize),
    }


def _candidate_tile_mask(
    word_ids: np.ndarray, boundaries: np.ndarray, scale: int, stride: int
) -> np.ndarray:
    """Return the indices of tiles where some period matches at the boundary and half a stride before or after it.

    Every run that crosses a boundary satisfies this, so the filter has no false negatives. It keeps almost all
    ordinary text out of the shuffle.
    """
    word_at = partial(word_ids.take, mode="clip")
    lookahead = word_at(boundaries[:, None] + np.arange(scale, 2 * scale))
    tiles, periods = np.nonzero(lookahead == word_ids[boundaries, None])
    periods, half_stride = periods + scale, stride // 2

    def probes_match(direction: int) -> np.ndarray:
        probes = (
            boundaries[tiles] + direction * distance
            for distance in {half_stride, half_stride // 2, half_stride // 3}
        )
        return np.logical_and.reduce(
            [word_at(probe) == word_at(probe + periods) for probe in probes]
        )

    return np.unique(tiles[probes_match(1) | probes_match(-1)])


def _find_tile_fragments(tiles: pa.RecordBatch, repeats: int) -> Arrays:
    fragments = [
        (doc_id, period, boundary - n_before, boundary + n_after)
        for doc_id, scale, boundary, lead, words in zip(*tiles.to_pydict().values())
        for period, n_before, n_after in _boundary_extensions(
            np.frombuffer(words, np.int32).tolist(), lead, scale, repeats * scale
        )
    ]
    columns = np.array(fragments, np.int64).reshape(-1, 4).T
    return dict(zip(("doc_id", "period", "first_match", "end_match"), columns))


def _boundary_extensions(
    word_ids: list[int], lead: int, scale: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, n_before, n_after)`` for each period with at least ``stride`` matches around the boundary.

    ``n_before`` counts the matches before the boundary, and ``n_after`` those at or after it.
    """
    n_periods = min(2 * scale, len(word_ids) - lead)
    z_forward = z_function(word_ids[lead:], n_periods)
    # Extend backward by matching the reversed words before the boundary against those before ``boundary + period``.
    z_backward = z_function(
        [*word_ids[:lead][::-1], -1, *word_ids[: lead + n_periods - 1][::-1]],
        lead + n_periods,
    )
    for period in range(scale, n_periods):
        n_before = z_backward[lead + n_periods - period]
        n_after = z_forward[period]
        if n_after and n_before + n_after >= stride:
            yield period, n_before, n_after


def z_function(values: Sequence[int], n_positions: int) -> list[int]:
    """Compute the first ``n_positions`` entries of the Z-array.

    Entry ``i`` is the length of the longest common prefix of ``values`` and ``values[i:]``. Entry 0 is left as 0.
    """
    lengths = [0] * n_positions
    size = len(values)
    box_start = 0
    box_end = 0
    for i in range(1, n_positions):
        length = min(lengths[i - box_start], box_end - i) if i < box_end else 0
        while i + length < size and values[length] == values[i + length]:
            length += 1
        lengths[i] = length
        if i + length > box_end:
            box_start, box_end = i, i + length
    return lengths


def _collapse_chunk(chunk: pa.RecordBatch) -> Arrays:
    words, n_words = _split_words(chunk["text"])
    doc_offsets = sizes_to_offsets(n_words)
    starts, lengths, periods = (
        field.to_numpy() for field in chunk["runs"].flatten().flatten()
    )
    starts = starts + np.repeat(
        doc_offsets[:-1], chunk["runs"].value_lengths().to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_words = list_column(
        words.filter(keep_mask), group_sums(keep_mask, doc_offsets)
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": n_words,
        "runs": chunk["runs"],
        "collapsed_text": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }
