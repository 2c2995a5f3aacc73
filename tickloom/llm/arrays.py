"""NumPy helpers for the work inside tasks: runs, ranges, hashes and compact payloads."""

from __future__ import annotations

import numpy as np
import zstandard

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the row before in any column."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return first


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each group of whole numbers or flags; 0 for an empty group."""
    return np.diff(sizes_to_offsets(values)[offsets])


def sort_groups(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each group in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows of one width, given by their ascending starts, into maximal runs ``[start, end)``."""
    opens = np.diff(starts, prepend=-width - 1) > width
    return starts[opens], starts[np.roll(opens, -1)] + width


def run_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flag the positions inside ascending runs that do not overlap."""
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in about log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (SplitMix64). Each seed gives an unrelated order."""
    mixed = values + np.uint64((seed + 1) * _HASH_MULTIPLIER % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes that depends on their order."""
    combined, covered = hashes, 1
    for bit in bin(width)[3:]:
        combined = (
            combined[:-covered] * np.uint64(pow(_HASH_MULTIPLIER, covered, 2**64))
            + combined[covered:]
        )
        covered *= 2
        if bit == "1":
            combined = combined[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[covered:]
            covered += 1
    return splitmix64(combined)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress whole numbers for a shuffle. Bytes of equal significance are coded together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    coded = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([values.dtype.str.encode(), *coded, stream.flush()])


def decompress_ints(payload: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given, as a flat array."""
    dtype = np.dtype(payload[:3].decode())
    planes = np.frombuffer(zstandard.decompress(payload[3:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def compress_sorted_ints(values: np.ndarray) -> bytes:
    """Compress ascending numbers as their differences."""
    return compress_ints(np.diff(values, prepend=values.dtype.type(0)))


def decompress_sorted_ints(payload: bytes) -> np.ndarray:
    """The numbers that :func:`pack_sorted` was given."""
    return np.cumsum(decompress_ints(payload))
