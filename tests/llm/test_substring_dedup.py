"""Test repeated-passage removal against a brute-force count of all word windows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    words_of,
)
from tickloom.llm.substring_dedup import remove_repeated_passages


def _reference_substring_dedup(
    texts: dict[int, str], window_size: int
) -> dict[int, tuple]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in texts.items()}
    windows_by_doc = {
        doc_id: [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    expected = {}
    for doc_id, words in words_by_doc.items():
        removed = {
            i + offset
            for i, window in enumerate(windows_by_doc[doc_id])
            if counts[window] > 1
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[doc_id] = (doc_id, len(words), len(removed), deduped_text)
    return expected


@pytest.mark.parametrize(
    ("window", "depth", "counters_per_byte"), [(35, 2, 2.0), (35, 3, 0.01), (2, 1, 1.0)]
)
def test_edge_cases_match_reference_regardless_of_sketch_size(
    spark, small_blocks, window, depth, counters_per_byte
):
    rows = make_edge_case_rows()
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, depth, counters_per_byte
    )
    assert collect_by_id(result_df) == _reference_substring_dedup(
        texts_by_id(rows), window
    )


def test_all_documents_shorter_than_window(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, None), (2, " a\n b ")])
    )
    assert collect_by_id(result_df) == {1: (1, 0, 0, ""), 2: (2, 2, 0, "a b")}


def test_matches_reference_with_relays_enabled(spark, relays):
    rows = make_edge_case_rows()
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == _reference_substring_dedup(texts_by_id(rows), 35)
