"""Resample sources to target weights using pivotal sampling (Deville and Tillé, 1998)."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import (
    broadcast_if_small,
    with_columns,
    salted_left_join,
    aggregate_by,
    union_all,
)
from tickloom.llm.frames import Arrays, map_chunks, deduplicate_by_id, settle
from tickloom.llm.texts import TextBatch
from tickloom.operators.series import add_row_number

#: A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_CHUNK_BYTES = 1 << 20


def source_weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(default_weight))
        )

    return add_weights


def cyclic_source_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last.

    High-cardinality sources, such as the hosts in a web crawl, are numbered by range across several tasks.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        sortable = with_columns(
            sources,
            corpus="0",
            is_null="int(source IS NULL)",
            name="coalesce(source, '')",
        )
        numbered = add_row_number(sortable, ["corpus"], ["is_null", "name"], "turn")
        weight = F.get(
            F.array(*map(F.lit, weights)), (F.col("turn") % len(weights)).cast("int")
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def compute_source_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to sample so that source word counts match their weights.

    The total target is ``budget`` times the corpus word count. Each source's target is capped at
    ``max_copies`` times its size, and the excess is redistributed to the other sources. A document's copy
    count is its source's sampling rate (target / size), rounded up or down. Dependent rounding keeps each
    source within half a document of its target. It runs in groups of about ``fan_in`` documents, each passing
    its one remaining fractional document up a reduction tree. The last one is rounded to nearest, with ties
    rounded up. Random draws are hashes of the ids, so results are deterministic under any partitioning.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and ``copies``. Null is treated as a regular source. A null or empty text has size 0 and its
    copy count is the floor of the sampling rate; long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text and source.
    Other columns are ignored. Empty input returns no rows.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "The budget must not be negative, max_copies must be 1 or more and fan_in 2 or more."
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    sizes = settle(
        map_chunks(
            docs, _count_words, "doc_id long, source string, size long", _CHUNK_BYTES
        )
    )
    sources = aggregate_by(
        sizes,
        ["source"],
        source_size="sum(size)",
        n_leaves=f"ceil(count(*) / {fan_in})",
    )
    sources = settle(with_columns(weighting(settle(sources)), weight="double(weight)"))

    doc_rates = salted_left_join(
        sizes, _with_target_sizes(sources, budget, max_copies), ["source"], "doc_id"
    )
    doc_rates = settle(
        with_columns(doc_rates, rate="coalesce(try_divide(target, source_size), 0)")
    )
    fractional_docs = doc_rates.filter("size > 0 AND rate % 1 > 0").selectExpr(
        "source",
        "pmod(xxhash64(doc_id), n_leaves) AS node",
        "doc_id",
        "size",
        "rate % 1 * size AS mass",
    )
    n_leaves = sources.agg(F.max("n_leaves")).first()[0] or 1
    extra_copies = _tree_pivotal_sample(
        fractional_docs, n_leaves, fan_in, seed
    ).withColumn("extra", F.lit(1))
    return doc_rates.join(extra_copies, "doc_id", "left").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "floor(rate) + coalesce(extra, 0) AS copies",
    )


def resample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` value in ``mix``, preserving all columns regardless of name.

    Rows whose id is null or missing from ``mix`` are dropped. Rows with duplicate ids are each repeated.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(mix.select("doc_id", "copies")), "doc_id"
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _count_words(chunk: pa.RecordBatch) -> Arrays:
    return {
        "doc_id": chunk["doc_id"],
        "source": chunk["source"],
        "size": np.diff(TextBatch(chunk["text"]).words().offsets),
    }


def _with_target_sizes(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _tree_pivotal_sample(
    fractional_docs: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ids of documents that are rounded up. Each source's last fractional document is rounded to nearest."""
    rounded_up = []
    while True:
        with_draws = with_columns(
            fractional_docs,
            draw=f"pmod(xxhash64(doc_id, {seed}, {len(rounded_up)}), {2**53}) / {2**53}",
        )
        rounded = settle(
            with_draws.groupBy("source", "node").applyInArrow(
                _round_tree_node, fractional_docs.schema.toNullable()
            )
        )
        if n_nodes == 1:
            return union_all([*rounded_up, rounded.filter("2 * mass >= size")]).select(
                "doc_id"
            )
        rounded_up.append(rounded.filter("mass = size"))
        fractional_docs = with_columns(
            rounded.filter("mass > 0 AND mass < size"), node=f"node DIV {fan_in}"
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _round_tree_node(node: pa.Table) -> pa.Table:
    """Round one node's documents, longest first, so that the remaining fractional one tends to be short."""
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    masses = pivotal_round(
        *(node[name].to_pylist() for name in ("mass", "size", "draw"))
    )
    return node.drop_columns(["mass", "draw"]).append_column(
        "mass", pa.array(masses, pa.float64())
    )


def pivotal_round(
    masses: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Transfer mass between pairs of items until all but one have either zero mass or their full size.

    Each transfer preserves the pair's sum, and its direction is sampled to preserve each item's expected mass.
    """
    masses, pivot = list(masses), 0
    for item in range(1, len(masses)):
        total = masses[pivot] + masses[item]
        upper = min(sizes[pivot], total)
        lower = max(0, total - sizes[item])
        winner, loser = (
            (pivot, item)
            if draws[item] * (upper - lower) < masses[pivot] - lower
            else (item, pivot)
        )
        masses[winner] = min(sizes[winner], total)
        masses[loser] = total - masses[winner]
        pivot = loser if masses[winner] == sizes[winner] else winner
    return masses
