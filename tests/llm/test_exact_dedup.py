"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    fold_case,
    make_documents_df,
    make_edge_case_rows,
)
from tickloom.llm.exact_dedup import (
    BITMAP_WORDS,
    _filter_duplicate_candidates,
    find_exact_duplicates,
)


@pytest.mark.parametrize("bitmap_words", [BITMAP_WORDS, 1])
def test_edge_case_duplicate_groups_are_independent_of_bitmap_size(spark, bitmap_words):
    rows = make_edge_case_rows()
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[fold_case(text)].append(doc_id)
    expected = {
        doc_id: (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    }
    assert (
        collect_by_id(
            find_exact_duplicates(
                make_documents_df(spark, rows), bitmap_words=bitmap_words
            )
        )
        == expected
    )


def test_candidate_filter_keeps_only_duplicate_keys(spark):
    df = spark.range(50).selectExpr("id", "greatest(id, 2) AS length")
    assert sorted(
        row.id
        for row in _filter_duplicate_candidates(
            df, df, ["length"], BITMAP_WORDS
        ).collect()
    ) == [0, 1, 2]
