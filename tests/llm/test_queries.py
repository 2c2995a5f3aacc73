"""Tests for the built-in queries on sample and empty tables."""

from __future__ import annotations

import html
import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import collect_by_id
from tests.llm.test_mixing import assert_valid_mix
from tests.llm.test_packing import reference_packing
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import DataDirectory, assert_rows_equal
from tickloom.llm import queries, queries_sql
from tickloom.llm.__main__ import main


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in sample.sql("SELECT doc_id, text FROM documents").to_pylist()
    }


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join", "substring_dedup"])
def test_queries_match_reference_sql(spark, sample_root, name):
    data = DataDirectory(sample_root / "sf0.001")
    expected = data.sql(getattr(queries_sql, name.upper())).to_pylist()
    assert_rows_equal(getattr(queries, name)(spark, data.dir), expected, ["doc_id"])


def test_personal_data(spark, sample, texts):
    actual = collect_by_id(queries.personal_data(spark, sample.dir))
    for doc_id, text in texts.items():
        spans = reference_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        row = actual[doc_id]
        assert row[:-1] == (
            doc_id,
            *map(counts.__getitem__, queries.BASE_KINDS),
            sha256(serialized_spans.encode()).hexdigest(),
        )
        extra_kind_prefixes = ("embedded_card:", "secret:")
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith(extra_kind_prefixes)
            )
            == serialized_spans
        )
        assert row.spans.count("secret:") == len(
            re.findall('token = "[0-9a-f]{40}"', text)
        )


def test_suffix_dedup_matches_reference_and_scans_input_once(spark, sample, texts):
    result_df = queries.suffix_dedup(spark, sample.dir)
    assert collect_by_id(result_df) == {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(runs),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, runs, deduped_bytes in reference_suffix_dedup(
            texts
        ).values()
    }
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_sequence_packing(spark, sample, texts):
    rows = queries.sequence_packing(spark, sample.dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_packing(list(texts.items()))
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 2


def test_html_extraction(spark, sample):
    actual = collect_by_id(queries.html_extraction(spark, sample.dir), "page_id")
    for page in sample.sql("SELECT * FROM pages").to_pylist():
        article = re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_source_mixing(spark, sample):
    rows = queries.source_mixing(spark, sample.dir).collect()
    assert_valid_mix(rows)
    assert all(row.taken == row.copies * row.size for row in rows)


def test_cli_runs_query_and_writes_output(spark, sample, texts, workspace):
    main(["document_fingerprints", "--data", sample.dir, "--output", workspace], spark)
    assert collect_by_id(spark.read.parquet(workspace)).keys() == texts.keys()


@pytest.fixture(scope="module")
def empty_dir(spark, sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample.dir}/{table}").limit(0).write.parquet(
            str(data_dir / table)
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["personal_data", "substring_dedup", "suffix_dedup", "document_fingerprints"],
)
def test_standalone_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
