"""SentencePiece normalization before tokenization: map characters, collapse spaces and add a leading space."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.piece_models import USER_DEFINED, PieceModel

_NEVER_MATCH_PATTERN = "(?!)"


class Normalizer:
    """Normalize an Arrow array of non-null texts for tokenization, using plain spaces for the model's space mark."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model

    def __call__(self, texts: pa.Array) -> pa.Array:
        model, texts = self._model, texts.cast(pa.string())
        was_empty = pc.equal(texts, "")
        if model.character_map:
            texts = pa.array(
                ("".join(self._mapped(text)) for text in texts.to_pylist()), pa.string()
            )
        if model.squeeze_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, model.space_mark, " ")
        if model.leading_space:
            texts = pc.binary_join_element_wise(
                "", texts, pc.if_else(was_empty, "", " ")
            )
        return pc.ascii_rtrim(texts, " ") if model.squeeze_spaces else texts

    def _mapped(self, text: str) -> Iterator[str]:
        """Yield segments left to right, preserving user-defined pieces and applying the longest matching rule elsewhere."""
        cursor = 0
        for match in self._places.finditer(text):
            if (start := match.start()) < cursor:
                continue
            yield text[cursor:start]
            prefixes = (
                text[start : start + length]
                for length in range(self._longest_rule, 0, -1)
            )
            source = match["piece"] or next(
                filter(self._rules.__contains__, prefixes), text[start]
            )
            yield match["piece"] or self._rules.get(source, source)
            cursor = start + len(source)
        yield text[cursor:]

    @cached_property
    def _rules(self) -> dict[str, str]:
        return dict(parse_character_map(self._model.character_map))

    @cached_property
    def _longest_rule(self) -> int:
        return max(map(len, self._rules), default=1)

    @cached_property
    def _places(self) -> re.Pattern[str]:
        """A regex matching the positions where a user-defined piece or a rule may start.

        Plain letters also start rules, but only before accents, so longer rules are screened on two characters.
        """
        model = self._model
        multi_char_sources = [source for source in self._rules if len(source) > 1]
        piece_pattern = longest_match_pattern(
            text.replace(" ", model.space_mark) for text in model.texts_of(USER_DEFINED)
        )
        single_char_pattern = _character_class(
            source for source in self._rules if len(source) == 1
        )
        prefix_pattern = "".join(
            _character_class(source[i] for source in multi_char_sources) for i in (0, 1)
        )
        return re.compile(
            f"(?=(?P<piece>{piece_pattern})|{single_char_pattern}|{prefix_pattern})"
        )


def longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``texts`` starting at a given position."""
    return (
        "|".join(map(re.escape, sorted(texts, key=len, reverse=True)))
        or _NEVER_MATCH_PATTERN
    )


def _character_class(characters: Iterable[str]) -> str:
    code_points = np.unique(np.fromiter(map(ord, characters), np.int64))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return (
        "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
        if len(code_points)
        else _NEVER_MATCH_PATTERN
    )


def parse_character_map(character_map: bytes) -> Iterator[tuple[str, str]]:
    """Yield the ``(source, replacement)`` pairs of a precompiled character map.

    The map consists of the byte size of a double-array trie, its 32-bit units, and the null-terminated replacements.
    A node's child for a given byte is the unit at index ``base ^ byte``. For a terminal node, the unit at ``base``
    stores the offset of the replacement.
    """
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).tolist()
    replacements = character_map[4 + trie_size :]

    def get_base(index: int) -> int:
        return index ^ units[index] >> 10 << (8 if units[index] & 1 << 9 else 0)

    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit < 1 << 31 and (byte := unit & 0xFF):
            children[index ^ byte].append(
                (bytes([byte]), get_base(index), unit & 1 << 8)
            )
    stack = [(b"", get_base(0), False)]
    while stack:
        source, base, is_terminal = stack.pop()
        if is_terminal:
            offset = units[base] % (1 << 31)
            yield source.decode(), replacements[
                offset : replacements.index(0, offset)
            ].decode()
        stack += [(source + byte, *child) for byte, *child in children[base]]
