"""Tokenize and hash the words and lines of an Arrow batch without creating Python strings."""

import ctypes
import string
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
SLICE_ROWS = 2**12

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_map(separators: str, lower: bool) -> bytes:
    from_chars = separators + string.ascii_uppercase * lower
    to_chars = " " * len(separators) + string.ascii_lowercase * lower
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Byte translation tables for text normalization. Each maps word separators to a space.
CASE_SENSITIVE_MAP = _build_byte_map(string.whitespace, lower=False)
LOWERCASE_MAP = _build_byte_map(string.whitespace, lower=True)
NO_PUNCTUATION_MAP = _build_byte_map(string.whitespace + string.punctuation, lower=True)


def release_unused_memory() -> None:
    """Return unused memory to the OS so long-lived Python workers don't starve the JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``limit`` bytes or list elements in ``column``."""
    release_unused_memory()
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        ends = np.cumsum(length_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                ends, (ends[start - 1] if start else 0) + limit, "right"
            )
            num_rows = int(np.clip(stop - start, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows
    release_unused_memory()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, treating nulls as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Segments may be empty."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def load_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Load up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = mix64(
        load_bytes(data, starts, lengths) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) >> 3
        chunk_offsets = counts_to_offsets(chunk_counts)
        byte_offsets = 8 * (
            np.arange(chunk_offsets[-1])
            - np.repeat(chunk_offsets[:-1] - 1, chunk_counts)
        )
        span_ids = np.repeat(long_spans, chunk_counts)
        chunks = load_bytes(
            data, starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks - byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
            chunk_offsets[:-1],
        )
    return hashes


def hash_windows(hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Combine the hashes at the given ascending ``positions`` within each full sliding window."""
    num_windows = max(len(hashes) - positions[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for position in positions:
        combined *= _HASH_MULTIPLIER
        combined += hashes[position : position + num_windows]
    return combined


class Words:
    """A tokenized batch of texts. Text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, byte_map: bytes = CASE_SENSITIVE_MAP):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "\n", ""
        )
        self.raw, self.byte_offsets = buffers(terminated)
        self.data = np.frombuffer(self.raw.tobytes().translate(byte_map), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != ord(" "), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of ``size`` words within a text."""
        hashes = hash_windows(self.hashes, range(size))
        starts = np.flatnonzero(self.text[: len(hashes)] == self.text[size - 1 :])
        return starts, hashes[starts]

    def bytes_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_offsets))


class Lines:
    """Non-blank lines: their ``text`` index, line ``number``, ``words`` count and ``hashes``.

    ``reach`` is the number of the last blank line directly after each line, or the line's own
    number if there is none.
    """

    def __init__(self, words: Words):
        ends = np.flatnonzero(words.raw == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        word_counts = np.diff(np.searchsorted(words.starts, starts))
        non_blank = np.flatnonzero(word_counts)
        line_offsets = np.searchsorted(starts, words.byte_offsets)
        self.text = np.searchsorted(line_offsets, non_blank, "right") - 1
        self.number = non_blank - line_offsets[self.text]
        next_non_blank = np.minimum(
            np.append(non_blank[1:], len(ends)), line_offsets[self.text + 1]
        )
        self.reach = self.number + next_non_blank - non_blank - 1
        self.words = word_counts[non_blank]
        self.hashes = span_hashes(words.raw, starts[non_blank], ends[non_blank])


def split_units(
    texts: pa.Array, no_split: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts between bytes ``a, b`` unless ``no_split[a, b]``, keeping UTF-8 characters whole.

    Returns the units, dictionary-encoded so that each distinct unit is processed once, and the
    offset of each text in the unit array.
    """
    data, offsets = buffers(texts)
    can_split = ~no_split
    can_split[:, 0x80:0xC0] = False
    is_boundary = np.ones(len(data) + 1, bool)
    for start in range(0, len(data) - 1, SLICE_BYTES):
        block = data[start : start + SLICE_BYTES + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(block)] = can_split.take(
            block[:-1] << 8 | block[1:]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    units = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return units.dictionary_encode(), np.searchsorted(boundaries, offsets)
