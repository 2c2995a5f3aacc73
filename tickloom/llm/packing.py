"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999)."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import aggregate_by
from tickloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from tickloom.llm.frames import Arrays, map_chunks, broadcast_per_worker, settle
from tickloom.llm.texts import binary_column
from tickloom.llm.tokenizing import TextEncoder

_CHUNK_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` as little-endian uint32 values. Each input row is treated as a separate
    document, so duplicates from resampling and rows with a null id are preserved. A null or empty text
    yields only ``end_id``, and long texts are not truncated. Other columns are ignored. Empty input
    returns no rows.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")
    get_encoder = broadcast_per_worker(docs.sparkSession, encoder)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Arrays:
        encoded = get_encoder().encode(chunk["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // capacity)
        row_indices = sizes_to_group_ids(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(n_ids[row_indices] - piece_indices * capacity, capacity)
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": binary_column(ids, 4 * lengths),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        docs.select("doc_id", "text"), tokenize_chunk, schema, _CHUNK_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_lot: int = 16_384
) -> DataFrame:
    """Bin-pack pieces by ``length`` into sequences of ``capacity`` tokens using minimum bin slack.

    Pieces are hash-partitioned into groups of about ``pieces_per_lot``, regardless of document or source, and
    each group is packed by one task. Row numbers are checkpointed, so task retries produce the same packing.

    Returns all input rows and columns plus ``sequence_id`` and ``offset`` (contiguous from 0), replacing any
    existing columns with those names. Pieces of equal length are placed in row order. A length outside
    1 to ``capacity`` raises an error. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = settle(
        pieces.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    n_groups = max(1, math.ceil(numbered.count() / pieces_per_lot))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        lengths = (
            group["piece"].combine_chunks().field("length").fill_null(0).to_numpy()
        )
        bins = list(minimum_slack_bins(lengths.tolist(), capacity))
        order = np.concatenate(bins)
        bin_sizes = [len(items) for items in bins]
        cumulative_lengths = sizes_to_offsets(lengths[order])
        sequence_ids = (
            sizes_to_group_ids(bin_sizes) * n_groups + group["lot"][0].as_py()
        )
        offsets = cumulative_lengths[:-1] - np.repeat(
            cumulative_lengths[sizes_to_offsets(bin_sizes)[:-1]], bin_sizes
        )
        return pa.table(
            {
                "piece": group["piece"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    schema = numbered.selectExpr(
        "piece", "number AS sequence_id", "number AS offset"
    ).schema.toNullable()
    partitioned = numbered.withColumn(
        "lot", F.pmod(F.xxhash64("number"), F.lit(n_groups))
    )
    partitioned = partitioned.withColumn(
        "piece", F.col("piece").cast(schema["piece"].dataType)
    )
    return (
        partitioned.groupBy("lot")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Duplicate documents are preserved and other columns are ignored. Empty input returns no rows.
    """
    pieces = aggregate_by(
        packed,
        ["sequence_id"],
        pieces="array_sort(collect_list(struct(offset, doc_id, ids)))",
    )
    return pieces.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins of item indices, each holding the longest remaining item and the subset that best fills the rest."""
    items_by_length: dict[int, list[int]] = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_length[lengths[item]].append(item)
    available_lengths = sorted(items_by_length)
    if (
        available_lengths
        and not 0 < available_lengths[0] <= available_lengths[-1] <= capacity
    ):
        raise ValueError(f"Lengths must be from 1 to {capacity}.")

    def pop_item(length: int) -> int:
        if len(items_by_length[length]) == 1:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        return items_by_length[length].pop()

    while available_lengths:
        slack = capacity - available_lengths[-1]
        longest = pop_item(available_lengths[-1])
        yield [
            longest,
            *map(pop_item, _best_subset_sum(available_lengths, items_by_length, slack)),
        ]


def _best_subset_sum(
    available_lengths: Sequence[int], items_by_length: dict[int, list[int]], slack: int
) -> list[int]:
    """Return the item lengths with the largest sum that does not exceed ``slack``.

    Solves subset sum with a bitset, where bit ``s`` is set if some of the items tried so far sum to ``s``.
    Long items are tried first and the search stops at an exact fit, which saves the short items
    for gaps that only they can fill.
    """
    reachable = 1
    slack_mask = (2 << slack) - 1
    steps = []
    for index in reversed(range(bisect_right(available_lengths, slack))):
        length = available_lengths[index]
        for _ in range(min(len(items_by_length[length]), slack // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & slack_mask
        if reachable >> slack:
            break
    total = reachable.bit_length() - 1
    selected_lengths = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected_lengths.append(length)
            total -= length
    return selected_lengths
