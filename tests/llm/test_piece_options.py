"""Parity tests against SentencePiece for character map, whitespace, user-defined piece and byte fallback options."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tickloom.llm import queries
from tickloom.llm.piece_models import BYTE, USER_DEFINED, PieceModel
from tickloom.llm.piece_normalizing import parse_character_map
from tickloom.llm.sentence_pieces import PieceDecoder, PieceEncoder, encode_texts
from tickloom.llm.tokenizing import tokenizer_path

USER_DEFINED_PIECES = ("<sep>", "<sep>>", "sep>x", "▁<m>", "ﬁ!", "\t\t")
OPTIONS = {
    "squeezed": {"squeeze": True},
    "no leading space": {"leading": False},
    "squeezed without a leading space": {"squeeze": True, "leading": False},
    "no bytes": {"with_bytes": False},
    "own pieces": {"own": USER_DEFINED_PIECES},
    "case folding": {"rules": "nmt_nfkc_cf"},
    "all at once": {
        "rules": "nmt_nfkc",
        "squeeze": True,
        "with_bytes": False,
        "own": USER_DEFINED_PIECES,
    },
}
# Covers whitespace, control, combining and out-of-vocabulary characters, plus some that normalization replaces.
CHARACTERS = (
    " \n\t\0\x01\u200b\u3000▁aeAx<>!"
    + "ﬁ①Ａ¨\ufdfa"
    + "ｶﾞ\u0301\u0302\u0323\u1100\u1161"
    + "한😀🦩𐍈"
)
SNIPPETS = [*USER_DEFINED_PIECES, *CHARACTERS, "  ", " the", "<m>"]


def make_model_variant(
    rules: str | None = None,
    squeeze: bool = False,
    leading: bool = True,
    with_bytes: bool = True,
    own: Sequence = (),
) -> ModelProto:
    """Build a synthetic test model from the public vocabulary with the given options."""
    model = ModelProto.FromString(tokenizer_path(queries.PIECE_MODEL).read_bytes())
    if rules:
        normalizer_model = ModelProto.FromString(
            sentencepiece.SentencePieceNormalizer(
                rule_name=rules
            ).serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            normalizer_model.normalizer_spec.precompiled_charsmap
        )
    (
        model.normalizer_spec.remove_extra_whitespaces,
        model.normalizer_spec.add_dummy_prefix,
    ) = (squeeze, leading)
    model.trainer_spec.byte_fallback = with_bytes
    pieces = [piece for piece in model.pieces if with_bytes or piece.type != BYTE]
    pieces += [ModelProto.SentencePiece(piece=text, type=USER_DEFINED) for text in own]
    return ModelProto(
        pieces=pieces,
        trainer_spec=model.trainer_spec,
        normalizer_spec=model.normalizer_spec,
    )


@pytest.fixture
def load(tmp_path):
    def load_model_and_reference(
        **options,
    ) -> tuple[PieceModel, sentencepiece.SentencePieceProcessor]:
        (path := tmp_path / "variant.model").write_bytes(
            make_model_variant(**options).SerializeToString()
        )
        return PieceModel.read(path), sentencepiece.SentencePieceProcessor(
            model_file=str(path)
        )

    return load_model_and_reference


@pytest.mark.parametrize("name", OPTIONS)
def test_encode_and_decode_match_sentencepiece(load, name):
    (model, reference), rng = load(**OPTIONS[name]), random.Random(name)
    texts = ["".join(rng.choices(SNIPPETS, k=rng.randrange(9))) for _ in range(5000)]
    encoded = PieceEncoder(model)(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded, strict=True)
        if ids != reference.encode(text)
    ] == []

    edge_case_ids = [
        0,
        1,
        2,
        35,
        198,
        172,
        *map(reference.piece_to_id, ("▁", "▁▁", "▁the", "a", *USER_DEFINED_PIECES)),
    ]
    encoded += [rng.choices(edge_case_ids, k=rng.randrange(6)) for _ in range(5000)]
    decoded = PieceDecoder(model)(pa.array(encoded, pa.list_(pa.int32()))).to_pylist()
    assert [
        ids
        for ids, text in zip(encoded, decoded, strict=True)
        if text != reference.decode(ids)
    ] == []


def test_normalization_matches_sentencepiece_for_all_characters_and_rules(load):
    model, reference = load(**OPTIONS["all at once"])
    inputs = [
        *dict(parse_character_map(model.character_map)),
        *map(chr, [*range(0xD800), *range(0xE000, 0x30000)]),
    ]
    texts = ["".join(inputs[start : start + 50]) for start in range(0, len(inputs), 50)]
    encoded = PieceEncoder(model)(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded, strict=True)
        if ids != reference.encode(text)
    ] == []


def test_model_variant_encodes_edge_case_rows_on_spark(spark, load):
    (model, reference), rows = load(**OPTIONS["all at once"]), make_edge_case_rows()
    expected = [
        (doc_id, ids := reference.encode(text or ""), reference.decode(ids))
        for doc_id, text, *_ in rows
    ]
    assert (
        encode_texts(
            make_documents_df(spark, rows).coalesce(2), model, with_decoded=True
        ).collect()
        == expected
    )


def test_rejects_unreachable_piece_containing_plain_space(load):
    with pytest.raises(ValueError, match="plain spaces"):
        load(own=["a b"])
