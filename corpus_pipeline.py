"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. The first four return rows of ``docs`` with all columns
unchanged, including any extra ones. They drop rows with a null ``doc_id`` and deduplicate by ``doc_id``,
keeping the greatest text, language and source. Null is treated as a regular language or source value,
texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.dataframes import broadcast_if_small
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.frames import lean_execution, deduplicate_by_id
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.mixing import (
    cyclic_source_weights,
    compute_source_mix,
    resample_documents,
)
from tickloom.llm.quality import classify_quality
from tickloom.llm.queries import SOURCE_WEIGHTS, packing_layout, training_sequences
from tickloom.llm.tables import read_documents, read_trusted_ids
from tickloom.session import build_session, new_workspace_path
from tickloom.sources.tables import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    docs = _deduplicate_documents(docs)
    return _exclude_dropped(
        docs,
        classify_quality(docs, read_trusted_ids(spark, data_dir)).filter("NOT kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest ``doc_id``. Null text is treated as an empty string."""
    docs = _deduplicate_documents(docs)
    return _exclude_dropped(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Null and blank texts are always kept."""
    docs = _deduplicate_documents(docs)
    return _exclude_dropped(
        docs,
        find_near_duplicates(docs, count_links=False).filter("doc_id != component_id"),
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target source weights. A document appears at most twice, with the same ``doc_id``."""
    docs = _deduplicate_documents(docs)
    return resample_documents(
        docs, compute_source_mix(docs, cyclic_source_weights(SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compute the packing layout for all rows, including repeats. Null or empty text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes a Parquet table that the next one reads."""
    workspace = workspace or new_workspace_path(spark)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        output_df = stage(spark, docs, data_dir)
        with lean_execution(spark):
            docs = write_table(output_df, f"{workspace}/{name}")
    return docs


def write_sequences(spark: SparkSession, workspace: str) -> DataFrame:
    """Write the packed token IDs for a completed run, one row per training sequence."""
    return write_table(
        training_sequences(spark.read.parquet(f"{workspace}/source_mixing")),
        f"{workspace}/sequences",
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, order=["text", "lang", "source"])


def _exclude_dropped(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    dropped_df = broadcast_if_small(dropped_df.selectExpr("doc_id AS dropped_id"))
    return docs.join(
        dropped_df, docs["doc_id"] == dropped_df["dropped_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("workspace", help="new folder for the tables of the stages")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the packed token ids, not only their layout",
    )
    options = parser.parse_args()
    run(session := build_session(), options.data_dir, options.workspace)
    if options.sequences:
        write_sequences(session, options.workspace)
