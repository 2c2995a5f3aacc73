"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) stored as a table of counts.

``p(w | h) = (count(h w) - discount + freed(h) * p(w | shorter h)) / total(h)``, where the backoff mass ``freed(h)``
is the sum of the discounts of all continuations of ``h``. The table stores every training n-gram, without pruning,
with its count and context totals. It is sharded by the hash of the full n-gram to avoid skew from frequent words or
phrases. Each document block looks up its distinct n-grams in the shards and then applies the formula.

The unigram backoff mass is split uniformly among the known tokens and one extra out-of-vocabulary (OOV) token.
An OOV word gets only a fraction of that share, in proportion to how common its word shape is among known words.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, union_all
from tickloom.llm.arrays import (
    compress_ints,
    compress_sorted_ints,
    run_start_mask,
    decompress_ints,
    decompress_sorted_ints,
)
from tickloom.llm.blocks import (
    RESPONSE_SCHEMA,
    DocumentBlocks,
    ShardEntries,
    dense_key_indices,
)
from tickloom.llm.frames import (
    Arrays,
    lean_execution,
    deduplicate_by_id,
    settle,
    make_table_builder,
    estimate_text_bytes,
)
from tickloom.llm.vocabulary import (
    MAX_ORDER,
    N_SHAPES,
    SHAPE_MASK,
    START,
    STUTTER,
    ngram_suffix_keys,
    extract_ngrams,
)
from tickloom.session import new_workspace_path

#: Discounts for n-grams with counts 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_KEY_SPACE = 2**63
_MAX_BUCKETS = 100_000
# Each shard lookup task handles roughly this many blocks' worth of keys.
_BLOCKS_PER_LOOKUP = 2
# One row per n-gram length and shard. ``parts`` holds the keys, the counts and, below the highest order, the sum of
# each context's continuation counts and how many of those are 1, 2 and 3+. For ``tallies``, see `_count_statistics`.
_SHARD_SCHEMA = "length int, shard long, parts array<binary>, tallies array<long>, sender array<long>, answer array<binary>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, log_probability double, n_known long, n_distinct long"
)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters of a model.

    ``discounts`` holds the discounts for counts 0, 1, 2 and 3+ for each order, starting at 1. ``total`` and ``freed``
    are the total count and backoff mass of the empty context, and ``shapes`` counts the known tokens by word shape.
    """

    discounts: np.ndarray
    total: int
    freed: float
    shapes: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Vocabulary size, including the end-of-text and OOV tokens."""
        return max(int(self.shapes.sum()), 1) + 1


@dataclass(frozen=True)
class NgramModel:
    """A trained model. The ``counts`` table in ``folder`` is bucketed by shard, so scoring never shuffles it."""

    order: int
    smoothing: SmoothingParams
    n_shards: int
    counts: DataFrame
    folder: str


def train_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> NgramModel:
    """Count all n-grams and write them to a new ``folder``, by default under the shared workspace.

    Lower orders use the number of distinct preceding tokens as the count, so orders are processed from highest to
    lowest. A shard returns each count to exactly one block containing the n-gram, which feeds it into the next order.

    An empty corpus yields a uniform distribution. Repetitions (``STUTTER`` tokens) are not counted: even a few in a
    large corpus would teach the model that one repetition predicts another.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}.")
    spark = docs.sparkSession
    blocks = DocumentBlocks(docs)
    table_name = f"ngram_counts_{uuid.uuid4().hex}"
    folder, build_shard = folder or new_workspace_path(spark), make_table_builder(
        spark, _SHARD_SCHEMA
    )

    def write_shards(requests: DataFrame, length: int) -> DataFrame:
        shards = requests.groupBy("shard").applyInArrow(
            lambda group: build_shard(_aggregate_shard(group, length)), _SHARD_SCHEMA
        )
        writer = shards.write.bucketBy(min(blocks.count, _MAX_BUCKETS), "shard")
        writer.saveAsTable(
            table_name,
            "parquet",
            "error" if length == order else "append",
            path=folder,
            compression="none",
        )
        return (
            spark.table(table_name)
            .filter(f"length = {length}")
            .selectExpr("shard", "inline(arrays_zip(sender, answer))")
        )

    try:
        with lean_execution(spark):
            responses: list[DataFrame] = []
            for length in range(order, 0, -1):
                count_fn, serve_fn = partial(
                    _count, order=order, length=length
                ), partial(write_shards, length=length)
                responses = [
                    blocks.consult(
                        count_fn,
                        serve_fn,
                        *responses,
                        key_space=_KEY_SPACE,
                        n_shards=blocks.count,
                    )
                ]
        counts = spark.table(table_name)
    finally:
        # Spark reads bucketing metadata only from the catalog. After the drop, the DataFrame retains it and the files remain.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    return NgramModel(
        order,
        _estimate_smoothing(counts, order),
        blocks.count,
        counts.select("length", "shard", "parts"),
        folder,
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def score_documents(
    docs: DataFrame, model: NgramModel, max_turns: int = 8, turn_bytes: int = 4 << 20
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens`` (words plus the end token) and ``log_probability``.

    ``n_known`` is the number of in-vocabulary words, and ``n_distinct`` the number of distinct highest-order n-grams.

    Shard lookup requests are several times larger than the text, so documents are scored in up to ``max_turns``
    batches of at least ``turn_bytes`` per core. Only one batch's shuffle files are on disk at a time.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    spark = docs.sparkSession
    n_bytes = estimate_text_bytes(docs)
    order = model.order
    smoothing = model.smoothing
    n_batches = max(
        1,
        min(max_turns, n_bytes // (turn_bytes * spark.sparkContext.defaultParallelism)),
    )
    build_responses = make_table_builder(spark, RESPONSE_SCHEMA)

    def get_lookup_keys(documents: pa.Table) -> list[np.ndarray]:
        keys = np.sort(_ngram_keys(documents, order)[0], axis=None)
        return [keys[run_start_mask(keys)]]

    def look_up_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(requests):
            return build_responses({"sender": [], "shard": [], "answer": []})
        entries = ShardEntries(requests)
        return build_responses(
            entries.answers(_look_up(entries.keys, shard, smoothing.discounts))
        )

    def serve_requests(requests: DataFrame, n_replicas: int) -> DataFrame:
        """Look up the requests, spreading them over model replicas if the model is small relative to the input."""
        counts, keys = model.counts, ["shard"]
        if n_replicas > 1:
            requests = with_columns(requests, lane=f"sender % {n_replicas}")
            keys = ["shard", "lane"]
            counts = with_columns(
                counts, lane=f"explode(sequence(0L, {n_replicas - 1}))"
            )
        return (
            requests.groupBy(*keys)
            .cogroup(counts.groupBy(*keys))
            .applyInArrow(look_up_in_shard, RESPONSE_SCHEMA)
        )

    def score_batch(batch_id: int) -> DataFrame:
        blocks = DocumentBlocks(
            docs.filter(F.pmod(F.hash("doc_id"), F.lit(n_batches)) == batch_id),
            n_bytes // n_batches,
        )
        serve_fn = partial(
            serve_requests,
            n_replicas=math.ceil(blocks.count / (_BLOCKS_PER_LOOKUP * model.n_shards)),
        )
        responses = blocks.consult(
            get_lookup_keys, serve_fn, key_space=_KEY_SPACE, n_shards=model.n_shards
        )
        return settle(
            blocks.visit(
                partial(_score_block, order=order, smoothing=smoothing),
                _SCORE_SCHEMA,
                responses,
            )
        )

    return union_all(map(score_batch, range(n_batches)))


def _ngram_keys(documents: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each position (one row per length) and each position's document index."""
    tokens, doc_indices = extract_ngrams(documents["text"], order)
    keys = np.stack([*ngram_suffix_keys(tokens)]).view(np.uint64)
    keys &= np.uint64(_KEY_SPACE - 1)
    return keys, doc_indices


def _count(
    documents: pa.Table, told: np.ndarray | None = None, *, order: int, length: int
) -> list[np.ndarray]:
    """Return a block's distinct n-grams of one length, with their partial counts and context totals.

    ``told`` holds the counts that the shards returned for the next higher order, if there is one.
    """
    keys = _ngram_keys(documents, order)[0]
    key_indices = dense_key_indices(keys[length - 1])
    distinct_keys = np.empty(key_indices.max() + 1, np.uint64)
    distinct_keys[key_indices] = keys[length - 1]
    count_per_key = partial(np.bincount, minlength=len(distinct_keys))
    if told is None:
        return [
            distinct_keys,
            _downcast_counts(
                count_per_key(key_indices[(keys[0] != START) & (keys[0] != STUTTER)])
            ),
        ]

    positions = np.empty(len(told), np.int32)
    positions[dense_key_indices(keys[length])] = np.arange(
        len(key_indices), dtype=np.int32
    )
    positions = positions[told > 0]
    counts = told[told > 0]
    contexts = key_indices[positions - 1]
    continuations = (
        count_per_key(contexts[mask]) for mask in (counts == 1, counts == 2, counts > 2)
    )
    return [
        distinct_keys,
        *map(
            _downcast_counts,
            (
                count_per_key(key_indices[positions]),
                count_per_key(contexts, counts),
                *continuations,
            ),
        ),
    ]


def _aggregate_shard(requests: pa.Table, length: int) -> Arrays:
    """Aggregate partial counts into a shard row. Each count is also returned to the first block containing the n-gram."""
    entries = ShardEntries(requests)
    sort_order = np.argsort(entries.keys)
    starts = np.flatnonzero(run_start_mask(entries.keys[sort_order]))
    first_indices = np.minimum.reduceat(sort_order, starts)
    keys = entries.keys[first_indices]
    sums = [
        np.add.reduceat(column[sort_order], starts, dtype=np.int64)
        for column in entries.columns()
    ]
    response_counts = np.zeros(len(sort_order), np.int64)
    response_counts[first_indices] = sums[0]
    responses = entries.answers(_downcast_counts(response_counts))
    return {
        "length": [length],
        "shard": requests["shard"][:1],
        "parts": [
            [
                compress_sorted_ints(keys),
                *(compress_ints(_downcast_counts(column)) for column in sums),
            ]
        ],
        "tallies": [_count_statistics(keys, sums[0], length)],
        "sender": [responses["sender"].to_pylist()],
        "answer": [responses["answer"]],
    }


def _count_statistics(keys: np.ndarray, counts: np.ndarray, length: int) -> list[int]:
    """Return the total count, the counts of counts (1, 2, 3, 4 and 5+) and, for unigrams, a word shape histogram."""
    shapes = (
        np.bincount(keys[counts > 0].view(np.int64) & SHAPE_MASK) if length == 1 else []
    )
    return [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:], *shapes]


def _estimate_smoothing(counts: DataFrame, order: int) -> SmoothingParams:
    stats = np.zeros((order, 6 + N_SHAPES), np.int64)
    totals = (
        counts.selectExpr("length", "posexplode(tallies)")
        .groupBy("length", "pos")
        .sum("col")
    )
    for length, pos, total in totals.collect():
        stats[length - 1, pos] = total
    discount_table = np.array(
        [(0, *discounts(*order_stats[1:5].tolist())) for order_stats in stats]
    )
    return SmoothingParams(
        discount_table,
        int(stats[0, 0]),
        stats[0, 1:6] @ discount_table[0, [1, 2, 3, 3, 3]],
        stats[0, 6:],
    )


def _look_up(
    keys: np.ndarray, shard: pa.Table, discount_table: np.ndarray
) -> np.ndarray:
    """Return each key's discounted count, context total and backoff mass, or zeros for unknown keys."""
    results = np.zeros((len(keys), 3), np.float32)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    for length, (shard_keys, *columns) in zip(
        shard["length"].to_pylist(), shard["parts"].to_pylist()
    ):
        shard_keys = decompress_sorted_ints(shard_keys)
        positions = np.searchsorted(shard_keys, keys).clip(max=len(shard_keys) - 1)
        is_known = shard_keys[positions] == keys
        rows, positions = sort_order[is_known], positions[is_known]
        counts, *context_stats = (
            decompress_ints(column)[positions] for column in columns
        )
        results[rows, 0] = counts - discount_table[length - 1, np.minimum(counts, 3)]
        if context_stats:
            total, *continuations = context_stats
            results[rows, 1], results[rows, 2] = total, sum(
                map(np.multiply, discount_table[length, 1:], continuations)
            )
    return results


def _score_block(
    documents: pa.Table, found: np.ndarray, *, order: int, smoothing: SmoothingParams
) -> Arrays:
    keys, doc_indices = _ngram_keys(documents, order)
    key_indices = dense_key_indices(keys.ravel()).reshape(keys.shape)
    found = found.reshape(-1, 3)
    sum_per_doc = partial(np.bincount, minlength=len(documents))

    shape_probs = (smoothing.shapes + 1) / (smoothing.shapes.sum() + N_SHAPES - 1)
    is_known = found[key_indices[0], 0] > 0
    p = (
        np.where(is_known, 1, shape_probs[keys[0].view(np.int64) & SHAPE_MASK])[1:]
        / smoothing.n_tokens
    )
    total = smoothing.total
    backoff_mass = smoothing.freed
    for ngram_indices in key_indices:
        ngram_stats = found.take(ngram_indices, axis=0)
        np.divide(ngram_stats[1:, 0] + backoff_mass * p, total, out=p, where=total > 0)
        total = ngram_stats[:-1, 1]
        backoff_mass = ngram_stats[:-1, 2]

    is_predicted = keys[0] != START
    doc_ngram_keys = np.sort(
        (doc_indices.astype(np.int64) << 32 | key_indices[-1])[is_predicted]
    )
    return {
        "doc_id": documents["doc_id"],
        "n_tokens": sum_per_doc(doc_indices[is_predicted]),
        "log_probability": sum_per_doc(
            doc_indices[is_predicted], np.log(p[is_predicted[1:]])
        ),
        "n_known": sum_per_doc(
            doc_indices[is_known & np.append(is_predicted[1:], False)]
        ),
        "n_distinct": sum_per_doc(doc_ngram_keys[run_start_mask(doc_ngram_keys)] >> 32),
    }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))
