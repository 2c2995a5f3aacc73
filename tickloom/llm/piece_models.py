"""Parse the vocabulary and options from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

#: Piece types, using the enum values of the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers for the parts of the model needed for encoding and decoding.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_MERGE_TYPE = 2
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Piece(NamedTuple):
    """A vocabulary entry. Merges that produce a piece with a higher ``score`` are applied first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. ``pieces`` is indexed by token id, with ``space_mark`` replaced by plain spaces.

    Normalization first applies the precompiled ``character_map``, if present. ``squeeze_spaces`` then collapses
    consecutive spaces and trims both ends, and ``leading_space`` prepends a space.
    """

    pieces: tuple[Piece, ...]
    leading_space: bool = True
    unknown_surface: str = " \N{DOUBLE QUESTION MARK} "
    space_mark: str = _SPACE_MARK
    squeeze_spaces: bool = False
    character_map: bytes = b""

    @property
    def unknown_id(self) -> int:
        """The id of the unknown token, used for out-of-vocabulary input."""
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )

    def texts_of(self, *kinds: int) -> list[str]:
        """Return the text of every piece of the given kinds."""
        return [piece.text for piece in self.pieces if piece.kind in kinds]

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Load a model from a local file. Raise ``ValueError`` if its encoding cannot be reproduced exactly."""
        fields = list(_parse_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_parse_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        model = cls(
            tuple(map(_parse_piece, entries)),
            leading_space=bool(normalizer.get(_LEADING_SPACE, True)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
        )
        replacements = model.character_map[
            4 + int.from_bytes(model.character_map[:4], "little") :
        ]
        unsupported = {
            "another method than merging": trainer.get(_MODEL_TYPE) != _MERGE_TYPE,
            "a character map for decoding": denormalizer.get(_CHARACTER_MAP),
            "a character map that puts in runs of spaces": model.squeeze_spaces
            and b"  " in replacements,
            "unmarked or trailing spaces": not normalizer.get(_MARK_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX),
            "plain spaces in pieces": any(b" " in entry[_TEXT] for entry in entries),
            "unused pieces": model.texts_of(UNUSED),
        }
        if used_features := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(
                f"{path} needs what is not supported: {', '.join(used_features)}."
            )
        return model


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(_SPACE_MARK, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. The low three bits of a tag are its wire type."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _read_varint(stream: BytesIO) -> int:
    continuation_bit, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if continuation_bit else low_bits
