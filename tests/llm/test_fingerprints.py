"""Tests for fingerprints: feature selection against a per-window reference, and similarity of edited texts."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)
from tickloom.llm import fingerprints
from tickloom.llm.fingerprints import (
    MAX_SCORE,
    MIN_POPULARITY,
    WINDOW,
    entropy_scores,
    fingerprint_texts,
    fit_entropy_ranks,
    fingerprint_similarity,
)
from tickloom.llm.texts import TextBatch


def _scores(text: str) -> list[int]:
    content = np.frombuffer(text.encode(), np.uint8)
    return entropy_scores(content).tolist() if len(content) >= WINDOW else []


def test_scores_match_window_entropy():
    text = (
        random_text(random.Random(0), 80) + "a" * 40 + "".join(map(chr, range(40, 90)))
    )
    for start, score in enumerate(_scores(text)):
        entropy = -sum(
            n / WINDOW * math.log2(n / WINDOW)
            for n in Counter(text.encode()[start : start + WINDOW]).values()
        )
        assert score == pytest.approx(MAX_SCORE * entropy / math.log2(WINDOW), abs=1.1)


@pytest.mark.parametrize("scan_bytes", [100_000, 77])
def test_features_are_selected_by_popularity_within_each_text(monkeypatch, scan_bytes):
    monkeypatch.setattr(fingerprints, "_SCAN_BYTES", scan_bytes)
    rng = random.Random(1)
    ranks = np.array(
        [*rng.sample(range(MAX_SCORE + 1), MAX_SCORE + 1), MAX_SCORE + 1], np.int32
    )
    texts = [random_text(rng, rng.choice([0, 3, 6, 7, 100])) for _ in range(40)]
    batch, expected = TextBatch(pa.array(texts)), []
    for offset, text in zip(batch.starts, texts):
        text_ranks = [ranks[score] for score in _scores(text)]
        windows = (
            range(max(start, 0), min(start + WINDOW, len(text_ranks)))
            for start in range(1 - WINDOW, len(text_ranks))
        )
        popularity = Counter(
            min(positions, key=text_ranks.__getitem__)
            for positions in windows
            if positions
        )
        expected += [
            offset + pos
            for pos in sorted(popularity)
            if popularity[pos] >= MIN_POPULARITY
        ]
    assert fingerprints._feature_positions(batch, ranks).tolist() == expected


def test_similarity_is_proportional_to_overlap(spark):
    rng = random.Random(2)
    text = random_text(rng, 3000)
    variants = [
        text[: len(text) * quarters // 4] + random_text(rng, 3000 - 750 * quarters)
        for quarters in range(5)
    ]
    docs = make_documents_df(
        spark, [(n, text, variant) for n, variant in enumerate(variants)]
    ).withColumnRenamed("lang", "other")
    fingerprints_df = fingerprint_texts(docs, fit_entropy_ranks(docs), ["other"])
    actual = collect_by_id(
        fingerprints_df.withColumn(
            "stored", fingerprint_similarity("other_fingerprint", "fingerprint")
        )
    )
    similarities = [actual[quarters].near_other for quarters in range(5)]
    assert similarities == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.1)
    assert (similarities[0], similarities[4]) == (0, 1)
    assert all(row.stored == row.near_other for row in actual.values())


def test_edge_case_rows_have_one_fingerprint_per_text(spark):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    ranks = fit_entropy_ranks(docs)
    counts = Counter(score for _, text, *_ in rows for score in _scores(text or ""))
    assert np.argsort(ranks).tolist() == sorted(
        range(MAX_SCORE + 1), key=counts.__getitem__
    )

    actual = fingerprint_texts(
        docs.repartition(7), ranks, keep=["doc_id", "text"]
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    assert len({(row.text or "", row.fingerprint) for row in actual}) == len(
        {row.text or "" for row in actual}
    )
    assert all(bool(row.fingerprint) == bool(row.text) for row in actual)


def test_similarity_supports_texts_shorter_than_a_window():
    texts = [
        "the quick brown fox",
        "the quick brown cat",
        "an unrelated remark",
        "x",
        "y",
        "",
    ]
    fox, cat, unrelated, x, y, empty = fingerprints._build_digests(
        TextBatch(pa.array(texts)), np.arange(MAX_SCORE + 2)
    )
    assert fingerprints.compare_digests(fox, cat) > 0.5
    assert {
        fingerprints.compare_digests(*pair)
        for pair in [(fox, unrelated), (x, y), (x, empty), (None, x)]
    } == {0}
    assert fingerprints.compare_digests(empty, None) == 1


def _compute_digests(*texts: str) -> list[str]:
    return fingerprints._build_digests(
        TextBatch(pa.array(texts)), np.arange(MAX_SCORE + 2)
    )


def test_bloom_filters_and_similarity_match_set_based_reference():
    def build_bloom_filters(text: str) -> list[set[int]]:
        features = fingerprints._extract_features(
            TextBatch(pa.array([text])), np.arange(MAX_SCORE + 2)
        )[0]
        hashes = list(dict.fromkeys(features.tolist()))
        chunks = (hashes[start : start + 160] for start in range(0, len(hashes), 160))
        return [
            {value // 2048**digit % 2048 for value in chunk for digit in range(5)}
            for chunk in chunks
        ]

    rng = random.Random(3)
    text = random_text(rng, 900)
    texts = (text[2000:] + random_text(rng, 150), text + random_text(rng, 300))
    (smaller, larger), digests = map(build_bloom_filters, texts), _compute_digests(
        *texts
    )
    for bloom_filters, digest in zip((smaller, larger), digests):
        filter_bytes = (
            sum(1 << 2047 - bit for bit in bits).to_bytes(256) for bits in bloom_filters
        )
        assert base64.b64decode(digest) == b"".join(filter_bytes)
    max_overlaps = [
        max(
            (2048 * len(bits & other_bits) / len(bits) - len(other_bits))
            / (2048 - len(other_bits))
            for other_bits in larger
        )
        for bits in smaller
    ]
    assert not any(
        0.1 < overlap < 0.25 for overlap in max_overlaps
    ), "every overlap should be plainly chance or plainly not"
    expected = np.average(
        [overlap * (overlap > 0.1) for overlap in max_overlaps],
        weights=list(map(len, smaller)),
    )
    assert len(smaller) > 2 and 0.3 < expected == pytest.approx(
        fingerprints.compare_digests(*digests)
    )


def test_similarity_varies_smoothly_with_text_length():
    rng, means = random.Random(4), []
    for length in range(64, 129, 8):
        texts = [
            random_text(rng, 60, "abcdefghilmnoprstu")[:length] for _ in range(300)
        ]
        edited_texts = [
            f"{text[:pos]}#{text[pos + 1 :]}"
            for text in texts
            for pos in [rng.randrange(length)]
        ]
        means.append(
            np.mean(
                list(
                    map(
                        fingerprints.compare_digests,
                        _compute_digests(*texts),
                        _compute_digests(*edited_texts),
                    )
                )
            )
        )
    assert min(means) > 0.6 and max(abs(np.diff(means))) < 0.06


def test_short_texts_have_no_false_positives_against_a_long_digest():
    rng = random.Random(5)
    long_text = random_text(rng, 20_000)
    long_digest, excerpt_digest, *word_digests = _compute_digests(
        long_text, long_text[5000:5200], *(f"{n:06}" for n in range(1000))
    )
    assert {
        fingerprints.compare_digests(digest, long_digest) for digest in word_digests
    } == {0}
    assert fingerprints.compare_digests(excerpt_digest, long_digest) > 0.5
