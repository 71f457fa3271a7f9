"""Varint-encode integer sequences as byte strings to avoid shuffling one row per word.

Values must be below 2**56 and are encoded as LEB128: seven bits per byte, with the continuation bit
set on all but the last byte.
"""

import numpy as np
import pyarrow as pa

from deckspark.llm.words import buffers, load_bytes, counts_to_offsets

# Three (mask, shift) steps that spread 56 bits over eight bytes. Bits outside the mask are shifted.
_SPREAD_STEPS = [
    (np.uint64(0x000000000FFFFFFF), np.uint64(4)),
    (np.uint64(0x00003FFF00003FFF), np.uint64(2)),
    (np.uint64(0x007F007F007F007F), np.uint64(1)),
]
_CONTINUATION_BITS = np.array(
    [int.from_bytes(b"\x80" * size, "little") for size in range(8)], np.uint64
)
_USED_BYTE_MASKS = np.array(
    [int.from_bytes(b"\x01" * size, "little") for size in range(1, 9)], "<u8"
)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` delimited by ``offsets`` as one byte string."""
    values = values.astype(np.uint64)
    extra_bytes = np.zeros(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        extra_bytes += values >= np.uint64(1 << bits)
    for mask, shift in _SPREAD_STEPS:
        values = (values & mask) | ((values & ~mask) << shift)
    values |= _CONTINUATION_BITS[extra_bytes]
    data = values.astype("<u8", copy=False).view(np.uint8)[
        _USED_BYTE_MASKS[extra_bytes].view(bool)
    ]
    byte_offsets = (counts_to_offsets(extra_bytes)[offsets] + offsets).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into values and offsets. Nulls decode as empty segments."""
    data, byte_offsets = buffers(packed)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    values = load_bytes(data & 0x7F, starts[:-1], np.diff(starts))
    for mask, shift in reversed(_SPREAD_STEPS):
        values = (values & mask) | ((values & ~mask) >> shift)
    return values.view(np.int64), np.searchsorted(starts, byte_offsets)


def pack_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` segments, each of which must be sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    segment_starts = offsets[offsets < len(values)]
    deltas[segment_starts] = values[segment_starts]
    return pack(deltas, offsets)


def unpack_deltas(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_deltas`` into values and offsets."""
    deltas, offsets = unpack(packed)
    prefix_sums = counts_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
