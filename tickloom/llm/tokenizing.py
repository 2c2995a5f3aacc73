"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.texts import list_column

_WORDS_PER_CALL = 1024
_MAX_CACHE_BYTES = 48 << 20
_SEPARATOR = "^"


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts without adding special tokens. The vocabulary file only has to exist on the driver."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids in the smallest dtype that fits the vocabulary. Nulls yield empty lists."""
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return list_column(
            np.fromiter(chain.from_iterable(ids), self._id_type),
            [len(text_ids) for text_ids in ids],
        )


class WordEncoder(TextEncoder):
    """A caching encoder for vocabularies that drop whitespace and never merge tokens across it.

    It returns the same ids as :class:`TextEncoder` several times faster by encoding each distinct word once.
    Each worker caches the first words it sees, which include the frequent ones, up to a fixed memory limit.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the chunk's distinct words, since there are fewer of them than cached words.
        word_indices = (
            pc.index_in(pa.chunked_array(self._words, pa.string()), words)
            .fill_null(-1)
            .to_numpy()
        )
        cached_ids = pa.chunked_array(
            self._ids, pa.list_(pa.from_numpy_dtype(self._id_type))
        ).filter(word_indices >= 0)
        positions = np.full(len(words), -1)
        positions[word_indices[word_indices >= 0]] = np.arange(len(cached_ids))
        new_words = words.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))

        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in batch_starts
        ]
        if (
            new_ids
            and sum(chunk.nbytes for chunk in self._words + self._ids)
            < _MAX_CACHE_BYTES
        ):
            self._words.append(pa.concat_arrays([new_words]))
            self._ids.append(pa.concat_arrays(new_ids))
        return (
            pa.chunked_array(cached_ids.chunks + new_ids, cached_ids.type)
            .combine_chunks()
            .take(positions)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one separator-delimited text, or individually if the separator is ambiguous."""
        separator_ids, ids = (
            text_ids.values.to_numpy()
            for text_ids in self._encode_each(
                [_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])]
            )
        )
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._encode_each(words)
        return list_column(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )
