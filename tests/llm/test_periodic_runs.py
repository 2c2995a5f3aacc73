"""Tests for periodic run detection, checked against a brute-force search over all periods and positions."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    words_of,
)
from tickloom.llm.periodic_runs import collapse_runs, find_runs, z_function
from tickloom.llm.queries import summarize_periodic_runs


def reference_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return each run as (start, length, period), sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in (boundaries.reshape(-1, 2) + [0, period]).tolist():
            segment = (
                words[start:end]
                if end - start >= max(min_words, min_repeats * period)
                else None
            )
            if segment and not any(
                segment[shift:] == segment[:-shift] for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_report(doc_id: int, words: list[str]) -> tuple:
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapse(words, runs)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(0, 3))
    body = make_nested_repeats(rng, depth - 1) * 7
    return [
        *make_nested_repeats(rng, depth - 1),
        *body[: rng.randint(len(body) // 3, len(body))],
        rng.choice("abc"),
    ]


def assert_collapsed(spark, rows: list[tuple], *thresholds: int) -> dict:
    actual = collect_by_id(collapse_runs(make_documents_df(spark, rows), *thresholds))
    assert actual.keys() == texts_by_id(rows).keys()
    for doc_id, text in texts_by_id(rows).items():
        runs = reference_runs(words := words_of(text), *thresholds)
        assert actual[doc_id] == (
            doc_id,
            len(words),
            runs,
            reference_collapse(words, runs),
        )
    return actual


@given(st.lists(st.integers(0, 1), min_size=1))
def test_z_function_returns_common_prefix_lengths(values):
    leading_runs = (
        next(groupby(map(int.__eq__, values, values[pos:])))
        for pos in range(1, len(values))
    )
    assert z_function(values, len(values))[1:] == [
        is_match * len(list(run)) for is_match, run in leading_runs
    ]


@pytest.mark.parametrize("rule", [(4, 6), (2, 1), (3, 20)])
def test_finds_all_nested_and_overlapping_runs(spark, rule):
    rng = random.Random(rule[0])
    texts = [" ".join(make_nested_repeats(rng, rng.randint(1, 4))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(100)]
    actual = assert_collapsed(spark, list(enumerate(texts)), *rule)
    assert len({run.period for row in actual.values() for run in row.runs}) > 40


def test_finds_minimum_length_runs_at_any_offset_and_ignores_shorter_runs(spark):
    texts = [
        " ".join(
            map(
                str,
                [
                    *range(-offset, 0),
                    *(n % period for n in range(max(6, 4 * period) - shortfall)),
                    *suffix,
                ],
            )
        )
        for period in (1, 2, 3, 4, 7, 8, 15, 16, 17)
        for offset in range(3 * period + 2)
        for shortfall in (0, 1)
        for suffix in ("", "z")
    ]
    actual = assert_collapsed(spark, list(enumerate(texts)))
    assert [len(actual[doc_id].runs) for doc_id in range(len(texts))] == [
        1,
        1,
        0,
        0,
    ] * (len(texts) // 4)


def test_finds_runs_in_very_long_text_without_truncation(spark):
    page = " ".join(f"w{n}" for n in range(70_001))
    text = f"{random_text(random.Random(1), 1000)} {f'{page} ' * 4}{'stuck ' * 100_000}"
    assert sorted(find_runs(make_documents_df(spark, [(1, text)])).collect()) == [
        (1, 1000, 280_004, 70_001),
        (1, 281_004, 100_000, 1),
    ]


def test_edge_case_rows_match_reference(spark):
    assert_collapsed(spark, make_edge_case_rows())


def test_runs_do_not_cross_documents(spark):
    assert (
        find_runs(
            make_documents_df(spark, [(n, "la la la la la") for n in range(30)])
        ).collect()
        == []
    )


def test_report_breaks_longest_run_ties_by_earliest_start(spark):
    texts = dict(
        enumerate(
            ["x " + "a b " * 4 + "c " * 8, "c " * 6 + "a b " * 4 + "a", "no runs", None]
        )
    )
    report = collect_by_id(
        summarize_periodic_runs(
            collapse_runs(make_documents_df(spark, list(texts.items())))
        )
    )
    assert report == {
        doc_id: reference_report(doc_id, words_of(text))
        for doc_id, text in texts.items()
    }
    assert report[0][1:6] == (2, 1, 8, 2, 4000)


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
