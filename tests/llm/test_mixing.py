"""Tests for source mixing: targets against an iterative reference allocation, and pivotal rounding guarantees."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    words_of,
)
from tickloom.llm.mixing import (
    cyclic_source_weights,
    compute_source_mix,
    source_weights_by_name,
    pivotal_round,
)


def assert_valid_mix(rows: list) -> None:
    """Assert that the rows form a valid mix for cyclic weights 5, 2, 1 and a budget of 150% of the word count."""
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    targets |= {source: weight * words_per_weight for source, weight in weights.items()}

    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_edge_case_rows_meet_targets_with_small_fan_in_regardless_of_partitioning(
    spark,
):
    rows = make_edge_case_rows()
    mix = collect_by_id(
        compute_source_mix(
            make_documents_df(spark, rows), cyclic_source_weights([5, 2, 1]), fan_in=4
        )
    )
    assert {doc_id: row.size for doc_id, row in mix.items()} == {
        doc_id: len(words_of(text)) for doc_id, text in texts_by_id(rows).items()
    }
    assert_valid_mix(list(mix.values()))
    assert (
        collect_by_id(
            compute_source_mix(
                make_documents_df(spark, rows[::-1]).repartition(5),
                cyclic_source_weights([5, 2, 1]),
                fan_in=4,
            )
        )
        == mix
    )


def test_cyclic_weights_follow_source_order_across_partitions(spark, cut_series):
    names = sorted(f"{letter}{n}" for letter in "aZä'\\\uffee😀" for n in range(40))
    sources = ["", *names, None]
    weights_df = cyclic_source_weights([5, 2, 1])(
        spark.createDataFrame([(name,) for name in sources[::-1]], "source string")
    )
    assert dict(weights_df.collect()) == {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(sources)
    }
    assert (
        weights_df.selectExpr("spark_partition_id()", "weight").distinct().count() > 3
    )


def test_equal_size_documents_match_named_weights_exactly(spark):
    rows = [(n, "one two", None, "ab"[n % 2]) for n in range(600)]
    rows += [(-1, "x y", None, "other"), (-2, None, None, None)]
    weights = source_weights_by_name({"a": 3, "b": 1, None: 9})
    copies_by_source = Counter()
    for row in compute_source_mix(
        make_documents_df(spark, rows), weights, budget=600 / 601, fan_in=16
    ).collect():
        copies_by_source[row.source] += row.copies
    assert copies_by_source == {"a": 450, "b": 150, "other": 0, None: 0}


def test_pivotal_rounding_preserves_sum_and_expected_values():
    rng = random.Random(0)
    sizes = [50, 20, 20, 7, 3, 1]
    probabilities = [0.3, 0.9, 0.1, 0.5, 0.3, 0.7]
    masses = np.multiply(sizes, probabilities).tolist()
    outcomes = np.array(
        [
            pivotal_round(masses, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes.sum(axis=1) == pytest.approx(sum(masses))
    assert ((outcomes > 0) & (outcomes < sizes)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) / sizes == pytest.approx(probabilities, abs=0.015)
