"""Tests for the sharded language model against a recursive reference, and the classifier on held-out labels."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    words_of,
)
from tests.support import DataDirectory
from tickloom.llm import queries
from tickloom.llm.blocks import BLOCK_BYTES_SETTING
from tickloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    score_documents,
    train_model,
)
from tickloom.llm.quality import OutlierThresholds, classify_quality
from tickloom.llm.tables import read_documents, read_trusted_ids
from tickloom.llm.vocabulary import (
    END,
    N_SHAPES,
    SHAPE_MASK,
    START,
    STUTTER,
    extract_tokens,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(
        self, tokenized_texts: list[list[int]], order: int, n_tokens: int
    ) -> None:
        self.order, self.n_tokens = order, n_tokens
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram
            for tokens in tokenized_texts
            for ngram in self.grams(tokens)
            if ngram[-1] != STUTTER
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = discounts(
                *(list(counts.values()).count(n) for n in range(1, 5))
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(followers.values()),
                sum(
                    self.discount(len(context) + 1, count)
                    for count in followers.values()
                ),
            )
            for context, followers in self.followers.items()
        }
        self.shapes = Counter(token & SHAPE_MASK for token in self.followers[()])

    def share(self, token: int) -> float:
        if token in self.followers[()]:
            return 1
        return (self.shapes[token & SHAPE_MASK] + 1) / (
            self.shapes.total() + N_SHAPES - 1
        )

    def grams(self, tokens: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens + [END]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else self.share(ngram[0]) / self.n_tokens
        )
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        total, discount_mass = self.totals[ngram[:-1]]
        count = followers.get(ngram[-1], 0)
        return (
            count - self.discount(len(ngram), count) + discount_mass * lower_order_prob
        ) / total

    def discount(self, length: int, count: int) -> float:
        return self.discounts[length][min(count, 3) - 1] if count else 0


def tokens_of(text: str | None) -> list[int]:
    return extract_tokens(pa.array([text], pa.string()))[0].tolist()


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts(100, 0, 20, 10) == discounts(100, 1, 50, 1) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("order", "block_bytes", "max_turns"),
    [(3, 4000, 2), (4, 10_000, 1), (2, 40_000, 1)],
)
def test_sharded_scores_match_reference(spark, relays, order, block_bytes, max_turns):
    rng = random.Random(order)
    words = random_text(rng, 150).split()
    texts = [
        " ".join(
            rng.choices(
                words, [1 / rank**1.5 for rank in range(1, 151)], k=rng.randint(0, 120)
            )
        )
        for _ in range(90)
    ]
    texts = ["a " * 500, *texts, None, "NEVER!! seen|| 123", "b " * 50]
    spark.conf.set(BLOCK_BYTES_SETTING, str(block_bytes))
    model = train_model(make_documents_df(spark, list(enumerate(texts[:60]))), order)
    spark.conf.set(BLOCK_BYTES_SETTING, "4000")
    tokenized_texts = list(map(tokens_of, texts))
    reference = ReferenceKneserNey(
        tokenized_texts[:60], order, model.smoothing.n_tokens
    )

    context = reference.grams(max(tokenized_texts, key=len))[5][:-1]
    oov_shape_tokens = set(range(N_SHAPES)) - {START & SHAPE_MASK}
    vocabulary = oov_shape_tokens.union([END], *tokenized_texts[:60]) - {STUTTER}
    assert sum(
        reference.probability((*context, token)) for token in vocabulary
    ) == pytest.approx(1)
    actual = collect_by_id(
        score_documents(
            make_documents_df(spark, list(enumerate(texts))),
            model,
            max_turns,
            turn_bytes=1,
        )
    )
    for doc_id, tokens in enumerate(tokenized_texts):
        expected = sum(
            math.log(reference.probability(ngram)) for ngram in reference.grams(tokens)
        )
        counts = sum(token in reference.followers[()] for token in tokens), len(
            set(reference.grams(tokens))
        )
        assert actual[doc_id] == (
            doc_id,
            len(tokens) + 1,
            pytest.approx(expected),
            *counts,
        )
    repeated_word_row = actual[len(texts) - 1]
    assert repeated_word_row.log_probability / repeated_word_row.n_tokens < -math.log(
        reference.n_tokens
    )


def test_vocabulary_grows_with_corpus_size(spark, sample_root):
    vocab_sizes = []
    for scale in ("sf0.01", "sf0.1"):
        docs_df = read_documents(spark, str(sample_root / scale))
        vocab_sizes.append(train_model(docs_df).smoothing.n_tokens - 2)
        assert vocab_sizes[-1] == len(
            {
                word
                for row in docs_df.select("text").collect()
                for word in words_of(row.text)
            }
        )
    small, large = vocab_sizes
    assert 1000 < 2 * small < large


@pytest.mark.parametrize("order", [1, 6])
def test_rejects_unsupported_ngram_order(spark, order):
    with pytest.raises(ValueError, match="order"):
        train_model(make_documents_df(spark, []), order)


@pytest.mark.parametrize(("order", "n_words"), [(4, 40_000), (3, 2_200_000)])
def test_supports_large_vocabularies(spark, order, n_words):
    words_expr = "transform(sequence(id * 100, id * 100 + 99), n -> concat('w', n))"
    docs_df = spark.range(n_words // 100).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert train_model(docs_df, order).smoothing.n_tokens == n_words + 2


def test_classifier_separates_held_out_labels(spark, sample):
    trusted_df = read_trusted_ids(spark, sample.dir).filter("doc_id % 2 = 0")
    actual = collect_by_id(
        classify_quality(read_documents(spark, sample.dir), trusted_df)
    )
    held_out = sample.sql(
        "SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 1 OR quality = 0"
    ).to_pylist()
    high_quality_kept, low_quality_kept = (
        [actual[row["doc_id"]].kept for row in held_out if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_rejects_gibberish_and_repetitive_text_regardless_of_volume(spark, sample):
    # Synthetic inputs: random letters, deliberate mojibake and a repeated phrase.
    rng = random.Random(7)
    junk_texts = [
        random_text(rng, 200, string.ascii_lowercase),
        random_text(rng, 200, "абвгдежзиклмнопрст").encode().decode("latin-1"),
    ]
    junk_texts += ["xqzt vvkp", "of the " * 300]
    docs_df = read_documents(spark, sample.dir).select("doc_id", "text", "lang")
    cases = [
        (text, row.lang)
        for text in junk_texts
        for row in docs_df.select("lang").distinct().collect()
    ]
    for n_docs in (1, 19, 20, 2000):
        cases += [
            (random_text(rng, 100, string.ascii_lowercase), f"new{n_docs}")
            for _ in range(n_docs)
        ]
    junk_df = make_documents_df(
        spark, [(-n, *case) for n, case in enumerate(cases, 1)]
    ).select(docs_df.columns)
    actual = (
        classify_quality(docs_df.union(junk_df), read_trusted_ids(spark, sample.dir))
        .filter("doc_id < 0")
        .collect()
    )
    assert [row.kept for row in actual] == [False] * len(cases)


def test_quality_classifier_query_matches_reference(spark, sample_root):
    data = DataDirectory(sample_root / "sf0.001")
    docs = data.sql(
        "SELECT *, quality = 1 AND toxic = 0 AS trusted FROM documents LEFT JOIN labels USING (doc_id)"
    )
    docs = [doc | {"tokens": tuple(tokens_of(doc["text"]))} for doc in docs.to_pylist()]
    trusted_tokens = [list(doc["tokens"]) for doc in docs if doc["trusted"]]
    reference = ReferenceKneserNey(
        trusted_tokens, 3, len(set().union(*trusted_tokens) - {STUTTER}) + 2
    )
    for doc in docs:
        ngrams = reference.grams(list(doc["tokens"]))
        neg_log_likelihood = -sum(
            math.log(reference.probability(ngram)) for ngram in ngrams
        )
        doc["figures"] = neg_log_likelihood / len(doc["tokens"]), len(
            set(ngrams)
        ) / len(ngrams)

    lang_thresholds, lang_weights = {}, {}
    for lang in {doc["lang"] for doc in docs}:
        trusted_metrics = {
            doc["figures"] for doc in docs if doc["lang"] == lang and doc["trusted"]
        }
        untrusted_metrics = {
            doc["figures"] for doc in docs if doc["lang"] == lang
        } - trusted_metrics
        (q1, _), (median, variety) = np.quantile(
            np.round(list(untrusted_metrics), 3), [0.25, 0.5], axis=0
        )
        lang_thresholds[lang] = np.array(
            [
                median + np.clip(6 * (median - q1), math.log(2), math.log(10)),
                variety / 4,
            ]
        )
        lang_weights[lang] = min(len(trusted_metrics), len(untrusted_metrics))
    mean_thresholds = np.average(
        list(lang_thresholds.values()), axis=0, weights=list(lang_weights.values())
    )

    actual = collect_by_id(queries.quality_classifier(spark, data.dir))
    for doc in docs:
        (score, variety), weight = doc["figures"], lang_weights[doc["lang"]]
        max_score, min_variety = (
            weight * lang_thresholds[doc["lang"]] + mean_thresholds
        ) / (weight + 1)
        in_vocab_ratio = np.mean(
            [token in reference.followers[()] for token in doc["tokens"]]
        )
        max_score += 8 * in_vocab_ratio / math.sqrt(len(doc["tokens"]) + 1)
        row = actual.pop(doc["doc_id"])
        assert row[3:7] == pytest.approx(
            (math.exp(score), math.exp(max_score), variety, min_variety), rel=1e-5
        )
        assert row.kept == (score <= max_score and variety >= min_variety)
    assert not actual


def test_keeps_document_exactly_at_threshold(spark):
    docs_df = make_documents_df(
        spark, list(enumerate(["a b c", "a c b", "b c a", "a b a b a b"]))
    )
    thresholds = OutlierThresholds(least_ratio=1e9, most_ratio=1e9, least_variety=1)
    actual = collect_by_id(
        classify_quality(docs_df, spark.range(1).toDF("doc_id"), thresholds)
    )
    assert (actual[1].variety, [actual[doc_id].kept for doc_id in range(4)]) == (
        actual[1].min_variety,
        [1, 1, 1, 0],
    )


def test_word_seen_once_is_more_probable_than_unseen_word(spark):
    model = train_model(
        make_documents_df(spark, list(enumerate(["the cat sat"] * 5 + ["the dog sat"])))
    )
    texts = ["the cat sat", "the dog sat", "the xqz sat"]
    actual = collect_by_id(
        score_documents(make_documents_df(spark, list(enumerate(texts))), model)
    )
    assert (
        actual[0].log_probability
        > actual[1].log_probability
        > actual[2].log_probability
    )


def test_thresholds_are_computed_per_language(spark):
    rng = random.Random(0)
    plain_texts = [" ".join(["one two three"] * (60 + n)) for n in range(60)]
    varied_texts = [random_text(rng, 200, "aB3.,#") for _ in range(61)]
    rows = [(n, text, "plain") for n, text in enumerate(plain_texts)] + [
        (100 + n, text, "varied") for n, text in enumerate(varied_texts)
    ]
    rows.append((999, varied_texts[-2], "plain"))
    actual = collect_by_id(
        classify_quality(
            make_documents_df(spark, rows), spark.range(0, 200, 2).toDF("doc_id")
        )
    )
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [999]


def test_keeps_all_edge_case_rows_with_words_when_trusted_set_is_empty(spark):
    rows = make_edge_case_rows()
    actual = collect_by_id(
        classify_quality(make_documents_df(spark, rows), spark.range(0).toDF("doc_id"))
    )
    for doc_id, text in texts_by_id(rows).items():
        n_words = len(words_of(text))
        row = actual.pop(doc_id)
        assert (row.n_words, row.kept, row.perplexity is None) == (
            n_words,
            n_words > 0,
            n_words == 0,
        )
    assert not actual
