"""Test suffix sorting against ``sorted``, and substring deduplication against a set-based reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
)
from tickloom.llm.arrays import run_start_mask
from tickloom.llm.suffix_dedup import remove_duplicate_substrings
from tickloom.llm.suffix_sort import sort_suffixes
from tickloom.llm.texts import ByteBuffer


def reference_suffix_dedup(texts: dict[int, str], span: int = 50) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        substrings = [content[i : i + span] for i in range(len(content) - span + 1)]
        removal_mask = bytearray(len(content))
        for i, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[i : i + span] = b"\1" * span
        seen.update(substrings)
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            doc_id,
            len(content),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            deduped_bytes,
        )
    return expected


@pytest.mark.parametrize("shallow_depth", [0, 16, 1000])
@pytest.mark.parametrize("length", [1, 13, 50])
def test_sorts_suffixes_of_repetitive_bytes(shallow_depth, length):
    rng = random.Random(length)
    content = b"".join(
        rng.choices([b"\0", b"\xff", b"ab" * 20, b"a" * 70, b"abc"], k=120)
    )
    starts = np.arange(len(content) - length + 1)
    buckets = starts // 700
    buffer = ByteBuffer(np.frombuffer(content, np.uint8))
    order, is_group_start = sort_suffixes(
        buffer,
        starts,
        np.full(len(starts), length),
        run_start_mask(buckets),
        shallow_depth,
    )
    sort_keys = [(buckets[start], content[start : start + length]) for start in order]
    assert sorted(order) == starts.tolist()
    assert sort_keys == sorted(sort_keys)
    assert is_group_start.tolist() == [
        current != previous for current, previous in zip(sort_keys, [None, *sort_keys])
    ]


@pytest.mark.parametrize(("span", "max_bucket"), [(50, 20_000), (50, 3), (9, 10)])
def test_edge_cases_match_reference_regardless_of_bucket_limit(
    spark, small_blocks, span, max_bucket
):
    rows = make_edge_case_rows()
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), span, max_bucket
    )
    assert collect_by_id(result_df) == reference_suffix_dedup(texts_by_id(rows), span)


def test_all_documents_shorter_than_span(spark):
    rows = [(1, None), (2, "é" * 24), (3, "é" * 24)]
    assert collect_by_id(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == reference_suffix_dedup(texts_by_id(rows))


def test_matches_reference_with_relays_enabled(spark, relays):
    rows = make_edge_case_rows()
    assert collect_by_id(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == reference_suffix_dedup(texts_by_id(rows))
