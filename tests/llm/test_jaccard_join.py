"""Tests for the Jaccard similarity join and connected components, checked against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    apply_random_edits,
    fold_case,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    words_of,
)
from tickloom.llm import jaccard_join
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.set_similarity import TokenSetGroup, similar_pairs


def _connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(
    texts: dict[int, str], shingle_words: int = 5, percent: int = 80
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(fold_case(text))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    components = _connected_components(shingles, edges)
    return {
        doc: (
            doc,
            len(shingles[doc]),
            components[doc],
            sum(doc in edge for edge in edges),
        )
        for doc in shingles
    }


@pytest.mark.parametrize("cell_places", [128, 2])
def test_edge_case_results_are_independent_of_cell_size(
    spark, small_blocks, cell_places
):
    words = random_text(random.Random(2), 105).split()
    boundary_rows = [(20_000 + n, " ".join(words[:n])) for n in (84, 104, 105)]
    rows = make_edge_case_rows() + boundary_rows
    expected = brute_force_jaccard_join(texts_by_id(rows))
    assert [expected[doc_id][3] for doc_id, _ in boundary_rows] == [1, 2, 1]
    assert (
        collect_by_id(
            find_near_duplicates(
                make_documents_df(spark, rows), cell_places=cell_places
            )
        )
        == expected
    )


def test_small_dense_sets_match_brute_force_with_custom_parameters(spark, small_blocks):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(0, 12))))
        for doc_id in range(250)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), shingle_words=2, percent=45, cell_places=4
    )
    assert collect_by_id(result_df) == brute_force_jaccard_join(dict(rows), 2, 45)


def test_disabling_link_counts_preserves_components(spark, small_blocks):
    rng = random.Random(6)
    texts, base_text = [], random_text(rng, 120)
    for _ in range(6):
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(25)
        ]
        base_text = apply_random_edits(rng, base_text, rng.choice([2, 8]))
    rows = make_edge_case_rows() + list(enumerate(texts, 20_000))
    expected = {
        doc_id: row[:3]
        for doc_id, row in brute_force_jaccard_join(texts_by_id(rows)).items()
    }
    assert (
        collect_by_id(
            find_near_duplicates(
                make_documents_df(spark, rows), cell_places=3, count_links=False
            )
        )
        == expected
    )


def test_large_cluster_is_grouped_without_verifying_all_cell_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, percent):
        pair_counts.append(pairs.count())
        return original_verify(pairs, percent)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    base_text = random_text(random.Random(7), 80)
    cluster_df = make_documents_df(
        spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3000)]
    )
    result_df = find_near_duplicates(cluster_df, cell_places=10, count_links=False)
    assert result_df.groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(pair_counts) <= 300


def test_salting_joins_each_cell_pair_once_and_spreads_hot_tokens_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_CELLS_PER_TILE", 50)
    postings_df = spark.range(230).selectExpr(
        "id AS cell", "IF(id < 200, 1L, 2L) AS token"
    )
    probe_df, index_df = jaccard_join._salt_hot_tokens(postings_df, postings_df)
    joined_pdf = probe_df.join(
        index_df.withColumnRenamed("cell", "partner"), ["token", "tile"]
    ).toPandas()
    expected = [
        (a, b) for a in range(230) for b in range(230) if (a < 200) == (b < 200)
    ]
    assert sorted(zip(joined_pdf.cell, joined_pdf.partner)) == expected
    assert joined_pdf.groupby("token").tile.nunique().to_dict() == {1: 16, 2: 1}
    assert joined_pdf.groupby(["token", "tile"]).size().max() < 200**2 / 8


def test_results_are_independent_of_tile_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CELLS_PER_TILE", 2)
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 12))))
        for doc_id in range(80)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), shingle_words=2, percent=45, cell_places=2
    )
    assert collect_by_id(result_df) == brute_force_jaccard_join(dict(rows), 2, 45)


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    token_sets = [sorted(rng.sample(range(16), rng.randint(1, 16))) for _ in range(160)]
    members = pa.array(
        [
            {"doc_id": n, "size": len(tokens), "copies": 1, "tokens": tokens}
            for n, tokens in enumerate(token_sets)
        ]
    )
    left = TokenSetGroup(members[:80], percent)
    right = TokenSetGroup(members[80:], percent)
    actual = [
        pair
        for first, second in ((left, left), (left, right), (right, right))
        for a, b in [similar_pairs(first, second, percent)]
        for pair in zip(first.ids[a], second.ids[b])
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(160), 2)
        if 100 * len({*token_sets[a]} & {*token_sets[b]})
        >= percent * len({*token_sets[a], *token_sets[b]})
    ]
    assert sorted(actual) == expected


def test_connected_components_handles_long_chain_and_star_graph(spark):
    edges = [(n, n + 1) for n in range(200)] + [(5000, n) for n in range(1000, 1300)]
    edges += [(-7, 900), (900, -7), (900, 900)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    assert dict(connected_components(edges_df).collect()) == _connected_components(
        {node for edge in edges for node in edge}, edges
    )
