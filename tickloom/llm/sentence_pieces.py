"""SentencePiece encoding and decoding for BPE models, producing the same ids as the reference library.

A token sequence is the BPE encoding of a text if and only if every adjacent pair, re-encoded from its characters,
yields the same two tokens. The encoder therefore never runs BPE merges over a whole text. It takes the longest
matching token, checks that it is compatible with the previous one, and backtracks to shorter tokens otherwise.
Dead-end positions are marked and never retried, which keeps the running time linear in the length of the text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    group_sums,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from tickloom.llm.frames import Arrays, map_chunks, broadcast_per_worker
from tickloom.llm.piece_models import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tickloom.llm.piece_normalizing import Normalizer, longest_match_pattern
from tickloom.llm.texts import binary_column, list_column
from tickloom.schemas import to_ddl

_CHUNK_BYTES = 1 << 20
_IDS_PER_CHUNK = 1 << 20
# Maximum number of entries in each per-worker LRU cache (segments and token pairs).
_MAX_CACHE_SIZE = 1 << 18
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Encode the ``text`` column to token ids, without truncation, BOS/EOS ids or a shuffle.

    Returns the columns in ``keep`` plus ``ids``. ``with_decoded`` also adds the decoded text, as :func:`decode_ids`
    would, but avoids a second Python worker per task.

    Null or empty text yields no ids, and invalid UTF-8 bytes are treated as the replacement character. Ties between
    merges go to the leftmost pair. Each input row produces one output row, including duplicate rows and rows with
    a null id. Other columns are ignored. Empty input returns no rows.
    """
    get_codecs = broadcast_per_worker(
        docs.sparkSession, (PieceEncoder(model), PieceDecoder(model))
    )

    def encode(chunk: pa.RecordBatch) -> Arrays:
        encoder, decoder = get_codecs()
        ids = encoder(chunk["text"])
        return {"kept": chunk["kept"], "ids": ids} | (
            {"decoded": decoder(ids)} if with_decoded else {}
        )

    df = docs.select(
        F.struct(*keep).alias("kept"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    new_columns = {"ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    return map_chunks(
        df, encode, to_ddl({"kept": df.dtypes[0][1], **new_columns}), _CHUNK_BYTES
    ).select("kept.*", *new_columns)


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column, replacing any existing column of that name.

    A null or empty list decodes to an empty string, and long lists are not truncated. Control ids produce no output,
    null or out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes the replacement
    character. All rows and other columns are preserved. Empty input returns no rows.
    """
    get_decoder = broadcast_per_worker(df.sparkSession, PieceDecoder(model))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder()(id_lists)

    return df.withColumn(
        "decoded", decode(F.coalesce("ids", F.array()).cast("array<int>"))
    )


class BacktrackingTokenizer:
    """Splits text into the tokens that BPE merging would produce. A single character is always a valid token."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        # Skip unreachable pieces: if a piece's own characters do not merge into it, it never appears in the output.
        tokens = {piece for piece in scores if self.merge(piece) == [piece]}
        for token in tokens:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._shorter = {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 1, -1)
                    if token[:end] in tokens
                ),
                token[0],
            )
            for token in tokens
            if len(token) > 1
        }
        self._fits = lru_cache(_MAX_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no pair is in the vocabulary."""
        parts = list(text)
        get_score = self._scores.get
        no_merge = -math.inf
        scores = [get_score(left + right, no_merge) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > no_merge:
            idx = scores.index(best_score)
            merged = parts[idx] = parts[idx] + parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + merged, no_merge)
            if idx < len(scores):
                scores[idx] = get_score(merged + parts[idx + 1], no_merge)
        return parts

    def split(self, text: str) -> list[str]:
        """Return the same tokens as :meth:`merge`, in linear time."""
        longest_match = [*text, None]
        # Matches are ordered by end position, so the last match for a given start is the longest.
        for end_idx, (end_offset, token) in self._automaton.iter(text):
            longest_match[end_idx - end_offset] = token
        dead_ends = bytearray(len(text) // 8 + 1)
        is_compatible = self._fits
        get_prefix_token = self._shorter.get
        tokens, pos, token = [], 0, longest_match[0]
        while token:
            end = pos + len(token)
            if not dead_ends[end >> 3] >> (end & 7) & 1 and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            while not (token := get_prefix_token(token)):
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)
        return tokens


class PieceEncoder:
    """Encodes an Arrow array of non-null texts into lists of token ids.

    No token can span two bytes that are never adjacent in any piece. Texts are split at those boundaries into
    *segments* (mostly words), and each distinct segment is encoded once. A user-defined piece is always a separate
    token. Out-of-vocabulary characters use byte fallback; if the model has no byte pieces, each run of such
    characters becomes a single unknown piece.
    """

    def __init__(self, model: PieceModel) -> None:
        if (n_byte_pieces := len(model.texts_of(BYTE))) not in (0, 256):
            raise ValueError("The model must have a piece for every byte or for none.")
        self._model = model
        self._normalize = Normalizer(model)
        self._unknown = None if n_byte_pieces else model.unknown_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        id_lists = self._cut(self._normalize(texts))
        if self._unknown is None:
            return id_lists
        ids = id_lists.flatten().to_numpy()
        sizes = id_lists.value_lengths().to_numpy()
        keep_mask = (ids != self._unknown) | run_start_mask(
            ids, sizes_to_group_ids(sizes)
        )
        return list_column(
            ids[keep_mask], group_sums(keep_mask, sizes_to_offsets(sizes))
        )

    def _cut(self, texts: pa.Array) -> pa.Array:
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_starts[-1])
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._never_neighbours.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_column(content, np.diff(boundaries)).dictionary_encode()
        packed = list(
            map(self._segment_ids, segments.dictionary.to_numpy(zero_copy_only=False))
        )
        lookup = list_column(
            np.frombuffer(b"".join(packed), np.int32),
            np.fromiter(map(len, packed), np.int64) // 4,
        )
        ids = lookup.take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_starts)), ids.values
        )

    @cached_property
    def _never_neighbours(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for text in self._model.texts_of(NORMAL, USER_DEFINED):
            for pair in pairwise(text.encode()):
                can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _segment_ids(self) -> Callable[[bytes], bytes]:
        """A cached function that encodes a segment to token ids, packed as 32-bit integers."""
        packed_ids = {
            piece: array("i", [piece_id]).tobytes()
            for piece_id, piece in enumerate(self._model.pieces)
        }
        token_ids = {
            piece.text: packed
            for piece, packed in packed_ids.items()
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        byte_ids = dict.fromkeys(
            range(256), array("i", [self._model.unknown_id]).tobytes()
        )
        byte_ids |= {
            _parse_byte_piece(piece.text)[0]: packed
            for piece, packed in packed_ids.items()
            if piece.kind == BYTE
        }
        split = BacktrackingTokenizer(
            {piece.text: piece.score for piece in packed_ids if piece.kind == NORMAL}
        ).split
        if user_defined := self._model.texts_of(USER_DEFINED):
            split = partial(
                _split_preserving_matches,
                re.compile(f"({longest_match_pattern(user_defined)})"),
                split,
            )

        @lru_cache(_MAX_CACHE_SIZE)
        def encode_segment(segment: bytes) -> bytes:
            tokens = split(segment.decode())
            return b"".join(
                [
                    token_ids.get(token) or b"".join(map(byte_ids.get, token.encode()))
                    for token in tokens
                ]
            )

        return encode_segment


class PieceDecoder:
    """Decodes an Arrow array of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown = model.unknown_id

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        bounds = [
            *np.flatnonzero(
                run_start_mask(id_lists.offsets.to_numpy()[:-1] // _IDS_PER_CHUNK)
            ),
            len(id_lists),
        ]
        texts = (
            text
            for start, end in pairwise(bounds)
            for text in self._decode(id_lists[start:end])
        )
        return pa.array(texts, pa.string())

    def _decode(self, id_lists: pa.Array) -> Iterator[str]:
        vocab_size = len(self._model.pieces)
        sizes = id_lists.value_lengths().to_numpy()
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self._unknown)
        offsets = sizes_to_offsets(sizes)
        is_control = self._is_control[ids]
        visible_pos = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        first_visible = visible_pos[np.searchsorted(visible_pos, offsets[:-1])]
        ids[
            concat_ranges(
                offsets[:-1], np.minimum(first_visible + 1 - offsets[:-1], sizes)
            )
        ] += vocab_size
        # A control piece ends a run of byte pieces, so each part between control pieces is UTF-8 decoded separately.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        joined = pc.binary_join(
            list_column(self._surfaces.take(ids), np.diff(boundaries)), b""
        )
        parts = list(map(_decode_utf8, joined.to_pylist()))
        return (
            "".join(parts[start:end])
            for start, end in pairwise(np.searchsorted(boundaries, offsets))
        )

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array([piece.kind == CONTROL for piece in self._model.pieces])

    @cached_property
    def _opens_text(self) -> np.ndarray:
        """Mask of the pieces after which a space is no longer treated as leading whitespace."""
        is_space = np.array([piece.text == " " for piece in self._model.pieces])
        return ~(self._is_control | is_space & self._model.squeeze_spaces)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface bytes of every piece, followed by the variants used at the start of a text."""
        model = self._model
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}
        return pa.array(
            (
                _parse_byte_piece(text)
                if kind == BYTE
                else special_surfaces.get(kind, text.removeprefix(prefix).encode())
            )
            for prefix in (
                "",
                " " if model.leading_space or model.squeeze_spaces else "",
            )
            for text, _, kind in model.pieces
        )


def _split_preserving_matches(
    whole: re.Pattern[str], split: Callable[[str], list[str]], text: str
) -> list[str]:
    """Keep each match of the pattern ``whole`` as one token, and tokenize the text in between with ``split``."""
    return [
        token
        for idx, part in enumerate(whole.split(text))
        for token in ([part] if idx % 2 else split(part))
    ]


def _parse_byte_piece(piece_text: str) -> bytes:
    """Parse a byte piece such as ``<0x0A>`` into the byte it represents."""
    return bytes.fromhex(piece_text[3:-1])


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
