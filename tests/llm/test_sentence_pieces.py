"""Test the backtracking encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, make_documents_df, make_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.piece_models import PieceModel
from tickloom.llm.sentence_pieces import (
    BacktrackingTokenizer,
    PieceDecoder,
    PieceEncoder,
    decode_ids,
    encode_texts,
)
from tickloom.llm.tokenizing import tokenizer_path

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = PieceModel.read(MODEL_PATH)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)


def assert_matches_sentencepiece(texts: list[str]) -> None:
    ids = ENCODER(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(REFERENCE_PROCESSOR.encode, texts))
    assert DECODER(ids).to_pylist() == list(
        map(REFERENCE_PROCESSOR.decode, ids.to_pylist())
    )


@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=5), st.integers(0, 5)),
    st.text("abcd", max_size=40),
)
def test_backtracking_matches_merging_with_tied_scores(scores, text):
    tokenizer = BacktrackingTokenizer({"a": 0, **scores})
    assert tokenizer.split(text) == tokenizer.merge(text)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\0▁ae<s>/.é😀")))
def test_encoding_arbitrary_text_matches_sentencepiece(texts):
    assert_matches_sentencepiece(texts)


def test_concatenated_pieces_and_long_runs_match_sentencepiece():
    rng = random.Random(1)
    pieces = [piece.text for piece in MODEL.pieces]
    concatenated = [
        "".join(rng.choices(pieces, k=6)).replace(" ", rng.choice(["", " "]))
        for _ in range(20_000)
    ]
    patterns = (" ", "-", "a", "ab", "=-", "\r")
    runs = [
        pattern * n + suffix
        for pattern in patterns
        for n in (*range(70), 5001)
        for suffix in ("", "x")
    ]
    assert_matches_sentencepiece([*pieces, *concatenated, *runs])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2)
            | st.integers(0, 300)
            | st.sampled_from([198, 172, 229, 153, 132])
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    assert DECODER(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(REFERENCE_PROCESSOR.decode, id_lists)
    )


def test_preserves_edge_case_rows(spark):
    docs_df = make_documents_df(spark, rows := make_edge_case_rows()).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    expected = [
        (
            doc_id,
            ids := REFERENCE_PROCESSOR.encode(text or ""),
            REFERENCE_PROCESSOR.decode(ids),
        )
        for doc_id, text, *_ in rows
    ]
    assert encode_texts(docs_df, MODEL, with_decoded=True).collect() == expected
    assert (
        decode_ids(
            encode_texts(docs_df, MODEL).selectExpr("*", "2 AS decoded"), MODEL
        ).collect()
        == expected
    )


def test_handles_invalid_utf8_and_invalid_ids(spark):
    # Synthetic inputs: text with an invalid UTF-8 byte, and token IDs that no encoder produces.
    encoded_df = encode_texts(
        spark.sql("SELECT string(X'61FF62') AS text, 1 AS doc_id"), MODEL
    )
    assert encoded_df.first().ids == REFERENCE_PROCESSOR.encode(b"a\xffb")
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 32_000],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids_df, MODEL).collect()] == [
        "",
        REFERENCE_PROCESSOR.decode([0, 0, 0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), MODEL), MODEL).collect()
        == []
    )


def test_rejects_unsupported_model_type(tmp_path):
    # Synthetic model: the same file with an appended trainer spec that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        MODEL_PATH.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="another method"):
        PieceModel.read(tmp_path / "other.model")


def test_query_matches_sentencepiece_on_sample_data(spark, sample):
    actual = collect_by_id(queries.sentence_pieces(spark, sample.dir))
    assert len(actual) == len(docs := sample.rows("documents"))
    for doc in docs:
        ids = REFERENCE_PROCESSOR.encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        )
        assert actual[doc["doc_id"]] == (doc["doc_id"], len(ids), *digests)
