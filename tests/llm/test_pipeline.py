"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    texts_by_id,
    fold_case,
    make_documents_df,
    make_edge_case_rows,
    words_of,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import reference_packing
from tests.support import DataDirectory
from tickloom.sources.tables import write_table


def _assert_stages_consistent(outputs: list[list]) -> None:
    filtered, exact_deduped, near_deduped, mixed = (
        [(row.doc_id, row.text) for row in rows] for rows in outputs[:4]
    )
    assert all(words_of(text) for _, text in filtered)
    assert sorted(doc_id for doc_id, _ in exact_deduped) == sorted(
        {fold_case(text): doc_id for doc_id, text in sorted(filtered)}.values()
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        {row[2] for row in brute_force_jaccard_join(dict(exact_deduped)).values()}
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(row[:4] for row in outputs[4]) == Counter(
        piece[:4] for piece in reference_packing(mixed)
    )


def test_pipeline_end_to_end_on_sample_corpus(spark, sample_root, workspace):
    data = DataDirectory(sample_root / "sf0.001")
    packed_df = corpus_pipeline.run(spark, data.dir, workspace)
    stage_dfs = [
        spark.read.parquet(f"{workspace}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    outputs = [df.collect() for df in [*stage_dfs, packed_df]]
    _assert_stages_consistent(outputs)
    retained_ids = {row.doc_id for row in outputs[0]}
    label_matches = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in data.sql("SELECT * FROM labels").to_pylist()
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
    sequences = {
        row.sequence_id: row.ids
        for row in corpus_pipeline.write_sequences(spark, workspace).collect()
    }
    for row in outputs[4]:
        assert (
            zlib.crc32(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            )
            == row.ids_crc32
        )


def test_stages_preserve_extra_columns_for_edge_case_rows(spark, workspace):
    rows = make_edge_case_rows()
    labels = [
        (doc_id, [1, 0, None][n % 3], None)
        for n, doc_id in enumerate(texts_by_id(rows))
    ]
    labels = spark.createDataFrame(
        [*labels, labels[0], (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    write_table(labels, f"{workspace}/labels.parquet")
    docs_df = make_documents_df(spark, rows)
    outputs = []
    expected_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == expected_columns
        docs_df = write_table(stage(spark, docs_df, workspace), f"{workspace}/{name}")
        outputs.append(docs_df.collect())
    _assert_stages_consistent(outputs)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample, name, stage):
    assert stage(spark, make_documents_df(spark, []), sample.dir).collect() == []
