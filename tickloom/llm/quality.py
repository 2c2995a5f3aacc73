"""Classify document quality by comparing perplexity under a model of trusted text with per-language thresholds."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    salted_left_join,
    aggregate_by,
)
from tickloom.llm.frames import deduplicate_by_id, scratch_folder, settle
from tickloom.llm.kneser_ney import NgramModel, score_documents, train_model


@dataclass(frozen=True)
class OutlierThresholds:
    """Parameters for the per-language outlier thresholds.

    The upper threshold on log perplexity is ``middle + width * (middle - lower)``, using the values at the ``lower``
    and ``middle`` quantiles. It is clamped to between ``least_ratio`` and ``most_ratio`` times the perplexity at the
    middle quantile. Unlike dropping a fixed fraction, this leaves a clean corpus intact, and low-quality texts cannot
    shift the threshold far while they are a minority. The mean over few tokens is noisy, so a text may exceed the
    threshold by ``leeway / sqrt(n_tokens)`` times its fraction of in-vocabulary words.

    Repetitive text can have very low perplexity. A text's fraction of distinct n-grams, its *variety*, must
    therefore be at least ``least_variety`` times the middle quantile for its language.

    Each language's thresholds are shrunk towards the weighted mean across languages. Its own estimate has weight
    ``n / (n + doubt)``, where ``n`` is the smaller of its trusted and untrusted text counts. A language without
    trusted text therefore has zero weight.
    """

    lower: float = 0.25
    middle: float = 0.5
    width: float = 6.0
    least_ratio: float = 2.0
    most_ratio: float = 10.0
    leeway: float = 8.0
    least_variety: float = 0.25
    doubt: float = 1.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    thresholds: OutlierThresholds = OutlierThresholds(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Flag documents whose perplexity or repetitiveness is unusually high for their language.

    ``model`` defaults to one trained on all documents whose ``doc_id`` is in ``trusted_ids``. The model overfits
    those documents, so quantiles are computed over the remaining texts. Duplicates, and other texts that the model
    cannot distinguish, count once towards the quantiles.

    Returns one row per document: ``doc_id``, ``lang``, ``n_words``, per-word ``perplexity``, ``max_perplexity``,
    ``variety``, ``min_variety`` and ``kept``; thresholds are inclusive. A text that is null or has no words has null
    perplexity and is rejected. Long texts are scored in full. A null language forms its own group. If no language has
    both trusted and untrusted texts, no thresholds apply and every document with words is kept. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the maximum text and language. Other columns are
    ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text", "lang"))
    trusted = broadcast_if_small(
        trusted_ids.selectExpr("doc_id", "true AS is_trusted").distinct()
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        model = model or train_model(
            docs.join(trusted, "doc_id", "left_semi"), folder=f"{scratch_dir}/model"
        )
        scored = docs.select("doc_id", "lang").join(
            score_documents(docs, model), "doc_id"
        )
    scored = with_columns(
        scored,
        score="try_divide(-log_probability, n_tokens - 1)",
        variety="n_distinct / n_tokens",
    )
    scored = settle(scored.join(trusted, "doc_id", "left"))

    max_score = f"limit + {thresholds.leeway} * coalesce(try_divide(n_known, n_tokens - 1), 0) / sqrt(n_tokens)"
    return salted_left_join(
        scored, _language_thresholds(scored, thresholds), ["lang"], "doc_id"
    ).selectExpr(
        "doc_id",
        "lang",
        "n_tokens - 1 AS n_words",
        "exp(score) AS perplexity",
        f"exp({max_score}) AS max_perplexity",
        "variety",
        "min_variety",
        f"score IS NOT NULL AND (score > {max_score} OR variety < min_variety) IS NOT TRUE AS kept",
    )


def _language_thresholds(scored: DataFrame, thresholds: OutlierThresholds) -> DataFrame:
    """Compute the score threshold (``limit``) and ``min_variety`` for each language."""

    def quantile_expr(column: str, probability: float) -> str:
        """Build an exact quantile expression over untrusted texts. Rounding bounds the aggregation state."""
        return f"percentile(round({column}, 3), {probability}) FILTER (WHERE NOT is_trusted)"

    non_empty = scored.filter("score IS NOT NULL")
    distinct_texts = aggregate_by(
        non_empty,
        ["lang", "n_tokens", "score", "variety"],
        is_trusted="count(is_trusted) > 0",
    )
    lower = quantile_expr("score", thresholds.lower)
    middle = quantile_expr("score", thresholds.middle)
    margin = f"greatest({thresholds.width} * ({middle} - {lower}), {math.log(thresholds.least_ratio)}D)"
    threshold_exprs = {
        "limit": f"{middle} + least({margin}, {math.log(thresholds.most_ratio)}D)",
        "min_variety": f"{thresholds.least_variety} * {quantile_expr('variety', thresholds.middle)}",
    }
    lang_stats = settle(
        aggregate_by(
            distinct_texts,
            ["lang"],
            n="least(count_if(is_trusted), count_if(NOT is_trusted))",
            **threshold_exprs,
        )
    )
    global_means = lang_stats.selectExpr(
        *(f"try_divide(sum(n * {name}), sum(n))" for name in threshold_exprs)
    ).first()
    weight = F.try_divide("n", F.col("n") + thresholds.doubt)
    smoothed_cols = (
        F.coalesce(weight * F.col(name) + (1 - weight) * mean, F.lit(mean))
        .cast("double")
        .alias(name)
        for name, mean in zip(threshold_exprs, global_means)
    )
    return lang_stats.select("lang", *smoothed_cols)
