"""Store a batch of texts in one contiguous byte array for vectorized processing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import splitmix64, sizes_to_offsets, run_start_mask

#: A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 64


class ByteBuffer:
    """A byte buffer that supports unaligned 8-byte reads at any offset."""

    def __init__(self, content: np.ndarray) -> None:
        self.size = len(content)
        self.data = np.concatenate((content, np.zeros(8, np.uint8)))
        self.eights = np.ndarray((self.size + 1,), "<u8", self.data, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian integer."""
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the full content of each span."""
        length_hashes = splitmix64(np.arange(_LONG_SPAN + 1, dtype=np.uint64), seed)
        hashes = splitmix64(
            length_hashes[np.minimum(lengths, _LONG_SPAN)] ^ self.read(starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending] ^ self.read(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : starts[span] + lengths[span]], seed
            )
        return hashes


class WordBatch(NamedTuple):
    """The word spans of a batch. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class TextBatch(ByteBuffer):
    """The concatenated UTF-8 bytes of several texts, each followed by one space. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.binary()).fill_null(b"")
        self.lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths + 1)[:-1]
        padded = pc.binary_join_element_wise(column, b"", b" ")
        super().__init__(
            np.frombuffer(
                padded.buffers()[2] or b"", np.uint8, int((self.lengths + 1).sum())
            )
        )

    def words(self) -> WordBatch:
        """Return the spans that match :data:`WORD_PATTERN`."""
        content = self.data[: self.size]
        in_word = (content != 0x20) & (content - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return WordBatch(
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, np.append(self.starts, self.size)),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1


def chunk_slices(column: pa.Array, n_bytes: int) -> list[slice]:
    """Return row slices that split a text column into chunks of about ``n_bytes`` each."""
    byte_offsets = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [
        *np.flatnonzero(run_start_mask(byte_offsets // n_bytes)).tolist(),
        len(column),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def binary_column(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``content`` into consecutive values of the given byte lengths."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(lengths)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def list_column(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
