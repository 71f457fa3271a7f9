"""Parse SentencePiece model metadata that the library's Python API does not expose."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

# Field numbers and enum values from the public model format, a Protocol Buffers message.
_PIECES, _TRAINER_SPEC, _TYPE = 1, 2, 3
UNIGRAM, BPE = 1, 2
_USER_DEFINED = 4
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


class ModelMetadata(NamedTuple):
    """The model type (``kind``) and the IDs of its user-defined ``symbols``."""

    kind: int
    symbols: tuple[int, ...]


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    end = next(pos for pos in count(start) if data[pos] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(data[start:end])), end


def _iter_field_values(message: bytes, target_field: int) -> Iterator[int | bytes]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            (_FIXED_BYTES[wire_type], pos)
            if wire_type in _FIXED_BYTES
            else _read_varint(message, pos)
        )
        if wire_type != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        if field_number == target_field:
            yield value


def parse_model_metadata(model_bytes: bytes) -> ModelMetadata:
    """Extract the metadata from a serialized model, which is assumed to be valid."""
    model_types = [
        model_type
        for spec in _iter_field_values(model_bytes, _TRAINER_SPEC)
        for model_type in _iter_field_values(spec, _TYPE)
    ]
    pieces = enumerate(_iter_field_values(model_bytes, _PIECES))
    symbol_ids = (
        piece_id
        for piece_id, piece in pieces
        if _USER_DEFINED in _iter_field_values(piece, _TYPE)
    )
    return ModelMetadata([UNIGRAM, *model_types][-1], tuple(symbol_ids))
