"""Tokenization for the n-gram model. Words are identified by their hash, so no vocabulary has to be stored."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from tickloom.llm.texts import TextBatch, chunk_slices

# Splitting and hashing words takes ten times the memory of the text, so each block is processed in small chunks.
_CHUNK_BYTES = 512 << 10

# Character classes that define a word's shape. Any other ASCII byte belongs to class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    b"0123456789",
    b".?!",
    b",;:",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ],
    np.int32,
)
_BUCKET_BY_LENGTH = np.array([length.bit_length() for length in range(33)], np.int32)
_N_KINDS, _N_BANDS = len(_CHAR_CLASSES) + 1, 7

#: A token's low bits encode the word shape: the classes of its first byte and last two bytes, and its length bucket.
N_SHAPES = _N_KINDS**3 * _N_BANDS
SHAPE_MASK = (1 << N_SHAPES.bit_length()) - 1
#: Special tokens. They use shapes 0 to 2, which only empty words could otherwise have.
START = 0x5851F42D4C957800
END = 0x2545F4914F6CD801
STUTTER = 0x369DEA0F31A53802

# In an n-gram key, each token is rotated left by this many more bits than the token that follows it.
_ROTATION = 13
MAX_ORDER = 64 // _ROTATION + 1


def extract_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token of every word and the word count of each text.

    A word that equals the previous two words is replaced with the ``STUTTER`` token, since an n-gram
    model would otherwise assign high probability to endless repetition of a common word.
    """
    hashed_chunks = (
        _hash_words(column[chunk])
        for chunk in chunk_slices(column, _CHUNK_BYTES) or [slice(0)]
    )
    tokens, n_words = map(np.concatenate, zip(*hashed_chunks))
    is_repeat = np.append(False, tokens[1:] == tokens[:-1])
    is_repeat[sizes_to_offsets(n_words)[:-1][n_words > 0]] = False
    tokens[1:][is_repeat[1:] & is_repeat[:-1]] = STUTTER
    return tokens, n_words


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and shape packed into one integer, and the word count of each text."""
    texts = TextBatch(column)
    words = texts.words()
    last_positions = words.starts + words.lengths - 1
    shapes = _BUCKET_BY_LENGTH[np.minimum(words.lengths, len(_BUCKET_BY_LENGTH) - 1)]
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = shapes * _N_KINDS + _CHAR_CLASS_BY_BYTE[texts.data[positions]]
    return texts.hashes(words.starts, words.lengths).view(
        np.int64
    ) & ~SHAPE_MASK | shapes, np.diff(words.offsets)


def extract_ngrams(column: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each text's start token, words and end token, and each n-gram's text index.

    The n-grams are returned as one array per position, last token first. Texts are left-padded with start tokens.
    """
    tokens, n_words = extract_tokens(column)
    offsets = sizes_to_offsets(n_words + order + 1)
    padded = np.full(offsets[-1], START, np.int64)
    padded[concat_ranges(offsets[:-1] + order, n_words)] = tokens
    padded[offsets[1:] - 1] = END
    starts = concat_ranges(offsets[:-1], n_words + 2)
    return [padded[pos:][starts] for pos in reversed(range(order))], sizes_to_group_ids(
        n_words + 2
    ).astype(np.int32)


def ngram_suffix_keys(token_columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the 64-bit keys of the n-gram suffixes: the last token, then the last two tokens, and so on."""
    yield (keys := token_columns[0])
    for pos in range(1, len(token_columns)):
        tokens = token_columns[pos].view(np.uint64)
        bits = _ROTATION * pos
        yield (keys := keys ^ (tokens << bits | tokens >> 64 - bits).view(np.int64))


def ngram_key_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression for the same n-gram key from token columns, last token first. No columns yield 0."""
    rotated = (
        f"(shiftleft({name}, {_ROTATION * pos}) | shiftrightunsigned({name}, {64 - _ROTATION * pos}))"
        for pos, name in enumerate(columns[1:], 1)
    )
    return " ^ ".join([*columns[:1], *rotated]) or "0L"
