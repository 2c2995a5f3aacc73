"""Exact deduplication with multi-stage candidate filtering, in pure Spark SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.dataframes import with_group_totals
from tickloom.llm.frames import deduplicate_by_id, settle

#: Maximum size, in 64-bit words, of the broadcast bitmap of candidate keys at each stage.
BITMAP_WORDS = 1 << 20


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the case-folded text."""
    return F.sha2(fold_case(text), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 128, bitmap_words: int = BITMAP_WORDS
) -> DataFrame:
    """Group documents with identical text after ASCII lowercasing, keeping the largest id in each group.

    Candidates are filtered by length, then by a hash of their first ``prefix_chars`` characters.
    Only the remaining candidates are case-folded and hashed in full. The text is not shuffled.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Null text is
    treated as empty, and texts are never truncated for comparison. Rows with a null id are dropped,
    and rows with the same id are deduplicated to the one with the greatest text. Other columns are
    ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).alias("length")
    prefix_hash = F.xxhash64(fold_case(F.substring("text", 1, prefix_chars))).alias(
        "prefix"
    )
    doc_keys = settle(docs.select("doc_id", length, prefix_hash))

    same_length = _filter_duplicate_candidates(
        doc_keys, doc_keys, ["length"], bitmap_words
    )
    same_prefix = _filter_duplicate_candidates(
        docs.select("doc_id", "text", length, prefix_hash),
        same_length,
        ["length", "prefix"],
        bitmap_words,
    )
    digests = settle(
        same_prefix.select(
            "doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")
        )
    )
    groups = with_group_totals(
        digests, "digest", "doc_id", keep_id=("max", "doc_id"), group_size=("sum", "1")
    )

    return doc_keys.join(groups, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
    )


def _filter_duplicate_candidates(
    df: DataFrame, reference_df: DataFrame, keys: list[str], bitmap_words: int
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur more than once in ``reference_df``.

    Hash collisions let a few false positives through. They add work to the next stage but cannot
    change the final result.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * bitmap_words}L)"
    bitmap_columns = {
        "word": F.expr(f"{bit_index} DIV 64"),
        "bit": F.expr(f"shiftleft(1L, int({bit_index} % 64))"),
    }
    duplicate_keys = reference_df.groupBy(*keys).count().filter("count > 1")
    bitmap = (
        duplicate_keys.withColumns(bitmap_columns)
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    return (
        df.withColumns(bitmap_columns)
        .join(F.broadcast(bitmap), "word")
        .filter("bits & bit != 0")
        .select(*df.columns)
    )
