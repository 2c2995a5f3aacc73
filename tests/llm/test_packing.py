"""Tests for tokenization and sequence packing: exact round trips, and bin packing against exhaustive search."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tickloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    minimum_slack_bins,
    pack_pieces,
)
from tickloom.llm.queries import TOKENIZER
from tickloom.llm.tokenizing import TextEncoder, WordEncoder, tokenizer_path


def reference_packing(rows, capacity: int = 2048) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))
    pieces = []
    for (doc_id, *_), encoding in zip(
        rows,
        tokenizer.encode_batch(
            [row[1] or "" for row in rows], add_special_tokens=False
        ),
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


@pytest.mark.parametrize(
    ("kind", "name"), [(WordEncoder, TOKENIZER), (TextEncoder, "byte_bpe_50k.json")]
)
def test_encoders_match_reference_tokenizer(kind, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    encoder = kind(tokenizer_path(name))
    fragments = [
        *"aeΣİ's1.!😀́  \x1f\x85\0 \n\t\x0b",
        "the ",
        "<|endoftext|>",
        "'ll",
        "한",
    ]
    for extra_fragments in ([], [], ["^", " ^ "], []):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments + extra_fragments, k=rng.randint(0, 30)))
                for _ in range(400)
            ),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_each_bin_has_minimum_slack_given_longest_remaining_item():
    rng = random.Random(1)
    for _ in range(150):
        lengths = [rng.randint(1, 30) for _ in range(10)]
        remaining = Counter(lengths)
        for items in minimum_slack_bins(lengths, 30):
            *others, longest = sorted(remaining.elements())
            subset_sums = (
                longest + sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            )
            assert sum(lengths[item] for item in items) == max(
                total for total in subset_sums if total <= 30
            )
            remaining.subtract(lengths[item] for item in items)
        assert set(remaining.values()) == {0}


def test_bin_count_is_close_to_lower_bound():
    rng = random.Random(2)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(5000)]
    assert (
        len(list(minimum_slack_bins(lengths, 2048)))
        <= math.ceil(sum(lengths) / 2048) + 2
    )


def test_rejects_items_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(minimum_slack_bins([3, 11], 10))


def test_edge_case_pieces_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows() + [
        (20_000 + n, "a " * n) for n in (254, 255, 256, 511)
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        WordEncoder(tokenizer_path(TOKENIZER)),
        capacity=256,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset", "7 AS lot"),
        capacity=256,
        pieces_per_lot=500,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    restored_pieces = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_rows
    ]
    assert Counter(restored_pieces) == Counter(reference_packing(rows, 256))
    assert sum(map(len, sequences.values())) == 4 * sum(
        row.length for row in packed_rows
    )
    assert max(map(len, sequences.values())) == 4 * 256
    assert {row.lot for row in packed_rows} == {7}
