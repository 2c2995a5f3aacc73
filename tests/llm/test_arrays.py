"""Tests for the array helpers against plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tickloom.llm import arrays
from tickloom.llm.texts import TextBatch

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1f\0 😀", max_size=90), max_size=6))
def test_tokenizes_and_hashes_words(texts):
    batch = TextBatch(pa.array(["cut off", *texts], pa.string())[1:])
    words = batch.words()
    tokens = [
        bytes(batch.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
    hashes = batch.hashes(words.starts, words.lengths).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_hashes_depend_on_every_byte_of_long_words():
    batch = TextBatch(
        pa.array([" ".join("a" * pos + "b" + "a" * (99 - pos) for pos in range(100))])
    )
    assert len(set(batch.hashes(*batch.words()[:2]).tolist())) == 100


@property_test_settings
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 40))
def test_rolling_hashes_and_sliding_min_match_reference(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hashes(
        arrays.splitmix64(np.array(values, np.uint64)), width
    ).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert arrays.sliding_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@property_test_settings
@given(st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_merge_windows_returns_maximal_runs(starts, width):
    runs = arrays.merge_windows(np.array(sorted(starts), np.int64), width)
    assert set(np.flatnonzero(arrays.run_mask(*runs, 70))) == {
        start + offset for start in starts for offset in range(width)
    }
    assert (runs[0][1:] > runs[1][:-1]).all()


@property_test_settings
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_integer_compression_round_trips(values):
    sorted_values = np.array(sorted(values), np.uint64)
    assert arrays.decompress_sorted_ints(
        arrays.compress_sorted_ints(sorted_values)
    ).tolist() == sorted(values)
    for dtype in (np.uint8, np.uint32, np.int64):
        assert (
            arrays.decompress_ints(
                arrays.compress_ints(sorted_values.astype(dtype))
            ).tolist()
            == sorted_values.astype(dtype).tolist()
        )
