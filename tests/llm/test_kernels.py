"""Test the vectorized array helpers against pure Python equivalents."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deckspark.llm import packing
from deckspark.llm.words import (
    Lines,
    Words,
    counts_to_offsets,
    slice_batches,
    split_units,
)
from tests.llm.support import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00é🎲\xa0", max_size=40), min_size=1
)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_word_and_line_hashes_match_iff_strings_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    lines = [
        line for text in texts for line in (text or "").split("\n") if split_words(line)
    ]
    word_strings = [word for text in texts for word in split_words(text)]
    for strings, hashes in (word_strings, words.hashes), (lines, Lines(words).hashes):
        pairs = set(zip(strings, hashes.tolist(), strict=True))
        assert len(pairs) == len(set(strings)) == len(set(hashes.tolist()))


@settings(max_examples=100)
@given(TEXTS_STRATEGY)
def test_split_units_reconstruct_original_texts(texts):
    units, offsets = split_units(
        pa.array(texts, pa.string()), np.zeros((256, 256), bool)
    )
    parts = units.to_pylist()
    assert [parts[start:end] for start, end in zip(offsets, offsets[1:])] == [
        list(text or "") for text in texts
    ]


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 2**56 - 1))))
def test_pack_unpack_round_trip(runs):
    values = np.array(list(chain(*map(sorted, runs))), np.int64)
    offsets = counts_to_offsets(np.array([len(run) for run in runs], np.int64))
    for unpacked in (
        packing.unpack(packing.pack(values, offsets)),
        packing.unpack_deltas(packing.pack_deltas(values, offsets)),
    ):
        assert [array.tolist() for array in unpacked] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_slice_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    actual = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], limit=4)
    ]
    assert actual == [["aa", None, "bb"], ["c" * 9], ["d"]]
