"""Predefined queries, each applying one operator to a full table and returning results for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.dataframes import with_columns, repartition_for_parsing
from tickloom.llm.exact_dedup import find_exact_duplicates, text_digest
from tickloom.llm.fingerprints import fingerprint_texts, fit_entropy_ranks
from tickloom.llm.frames import deduplicate_by_id, settle
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.mixing import cyclic_source_weights, compute_source_mix
from tickloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tickloom.llm.periodic_runs import collapse_runs
from tickloom.llm.piece_models import PieceModel
from tickloom.llm.pii import detect_pii
from tickloom.llm.quality import classify_quality
from tickloom.llm.sentence_pieces import encode_texts
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.suffix_dedup import remove_duplicate_substrings
from tickloom.llm.tables import (
    read_documents,
    read_embeddings,
    read_pages,
    read_trusted_ids,
)
from tickloom.llm.tokenizing import WordEncoder, tokenizer_path
from tickloom.llm.whitening import fit_whitening, identity_error, whiten

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: PII kinds that get their own count column.
BASE_KINDS = ("email", "ip", "card", "phone")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the row retained from that group, and its text digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    digests = deduplicate_by_id(docs).select(
        "doc_id", text_digest(F.col("text")).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detect_pii(
        repartition_for_parsing(read_documents(spark, data_dir), "doc_id")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_template.format(f'filter(spans, span -> span.kind IN {BASE_KINDS})')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir), count_links=False)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words removed from each document as repeated passages, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        repartition_for_parsing(docs, "doc_id"),
        WordEncoder(tokenizer_path(TOKENIZER, tokenizer_dir)),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by :func:`packing_layout`, including their token ids."""
    pieces = tokenize_into_pieces(
        repartition_for_parsing(docs, "doc_id"),
        WordEncoder(tokenizer_path(TOKENIZER, tokenizer_dir)),
    )
    return assemble_sequences(pack_pieces(pieces))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout for packing all documents into 2,048-token sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(
        repartition_for_parsing(read_pages(spark, data_dir), "page_id")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it is kept."""
    return classify_quality(
        repartition_for_parsing(read_documents(spark, data_dir), "doc_id"),
        read_trusted_ids(spark, data_dir),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix sized at 150% of the corpus."""
    mix = compute_source_mix(
        read_documents(spark, data_dir), cyclic_source_weights(SOURCE_WEIGHTS)
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes each document duplicates from earlier documents, and a digest of the remainder."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity digest of each document."""
    docs = repartition_for_parsing(read_documents(spark, data_dir), "doc_id")
    return fingerprint_texts(docs, fit_entropy_ranks(docs))


def summarize_periodic_runs(collapsed: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (earliest on ties), and digests of its runs and collapsed text."""
    longest_run = "array_min(transform(runs, run -> struct(-run.length AS brevity, run.start, run.period, run.length)))"
    run_lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return with_columns(collapsed, longest=longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        *(f"longest.{name}" for name in ("start", "length", "period")),
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's runs of at least four consecutive repeats, with a digest of the collapsed text."""
    return summarize_periodic_runs(
        collapse_runs(
            repartition_for_parsing(read_documents(spark, data_dir), "doc_id")
        )
    )


def embedding_whitening(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Return each vector's whitened coordinate per leading component, and the covariance's deviation from identity."""
    vectors = read_embeddings(spark, data_dir)
    model = fit_whitening(vectors, n_components)
    whitened = settle(whiten(vectors, model))
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        "whitened",
        F.get(F.lit(list(model.explained)).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(whitened, len(model.explained))).alias("identity_error"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel.read(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = repartition_for_parsing(read_documents(spark, data_dir), "doc_id")
    return encode_texts(docs, model, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
