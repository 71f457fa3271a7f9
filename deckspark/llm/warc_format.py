"""Read and write ``.warc.zst`` files per the IIPC's "Zstandard Compression for WARC Files".

A file may start with a skippable frame containing an optionally compressed dictionary. Each
subsequent Zstandard frame is one WARC record; other skippable frames contain no records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
VERSIONS = ("WARC/1.0", "WARC/1.1")
BLANK_LINE = b"\r\n\r\n"
# Spark can't store a larger value, and a frame that exceeds this may be a decompression bomb.
MAX_RECORD_BYTES = 2**31 - 2**20

_READ_BYTES = 2**13
_MAX_FRAME_HEADER_BYTES = 18
_FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)
_TIMESTAMP_PATTERN = r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32 for use in WARC headers."""
    return base64.b32encode(digest).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def _is_digest_mismatch(digest_header: str | None, data: bytes) -> bool:
    algorithm, _, expected = (digest_header or "").partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm.lower(), data).digest()
    return expected.upper().rstrip("=") not in (
        encode_base32(digest).rstrip("="),
        digest.hex().upper(),
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes | None, str | None]:
    """Parse a record into headers (with lowercase names), payload and first error code, if any."""
    header_bytes, separator, body = data.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        return {}, None, "bad_version"
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not separator or not all(name and colon for name, colon, _ in fields):
        return headers, None, "bad_header"
    if not all(map(headers.get, REQUIRED_HEADERS)):
        return headers, None, "missing_header"
    if not re.fullmatch(_TIMESTAMP_PATTERN, headers["warc-date"]):
        return headers, None, "bad_date"
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        return headers, None, "bad_length"

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        return headers, payload, "bad_digest"
    if headers["warc-type"] == "revisit":
        return headers, None, None
    if not is_partial and _is_digest_mismatch(
        headers.get("warc-payload-digest"), payload
    ):
        return headers, payload, "bad_digest"
    return headers, payload, None


def _decompress_frame(stream: BinaryIO, decompressor) -> bytes:
    """Decompress the frame at the current position, leaving the stream at the end of the frame."""
    decoder = decompressor.decompressobj()
    chunks = []
    size = 0
    while not decoder.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            raise EOFError
        chunks.append(decoder.decompress(compressed))
        size += len(chunks[-1])
        if size > MAX_RECORD_BYTES:
            raise zstandard.ZstdError("the frame is too large")
    stream.seek(-len(decoder.unused_data), 1)
    return b"".join(chunks)


def _find_next_frame(stream: BinaryIO, position: int, end: int) -> int:
    """Return the offset to resume from after corrupt data: the next magic number, or ``end``."""
    for start in range(position, end, _READ_BYTES):
        stream.seek(start)
        index = stream.read(_READ_BYTES + len(_FRAME_MAGIC_BYTES) - 1).find(
            _FRAME_MAGIC_BYTES
        )
        if index >= 0:
            return min(start + index, end)
    return end


def _find_frame_end(stream: BinaryIO, offset: int, end: int) -> int | None:
    """Find the end of the frame at ``offset`` using only headers; return None if it is invalid."""
    stream.seek(offset)
    header = stream.read(_MAX_FRAME_HEADER_BYTES).ljust(8, b"\0")
    magic, size = struct.unpack_from("<II", header)
    if magic in SKIPPABLE_MAGICS:
        return offset + 8 + size
    try:
        checksum_size = 4 * zstandard.get_frame_parameters(header).has_checksum
        offset += zstandard.frame_header_size(header)
    except zstandard.ZstdError:
        return None
    while offset + 3 <= end:
        stream.seek(offset)
        block_header = int.from_bytes(stream.read(3), "little")
        is_last = block_header & 1
        is_rle = block_header >> 1 & 3 == 1
        size = block_header >> 3
        offset += 3 + (1 if is_rle else size)
        if is_last:
            return offset + checksum_size
    return None


def split_frames(stream: BinaryIO, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Split a file into frame-aligned ranges of about ``split_bytes``, without decompressing."""
    start, offset, end = 0, 0, stream.seek(0, 2)
    while end - start > split_bytes and offset < end:
        if offset - start >= split_bytes:
            yield start, offset
            start = offset
        offset = _find_frame_end(stream, offset, end) or _find_next_frame(
            stream, offset + 1, end
        )
    yield start, end


def _load_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor | None:
    """Return a decompressor using the file's dictionary, if any, or None if it is corrupt."""
    default_decompressor = zstandard.ZstdDecompressor()
    stream.seek(0)
    magic, size, inner_magic = struct.unpack("<III", stream.read(12).ljust(12, b"\0"))
    if magic != DICTIONARY_MAGIC:
        return default_decompressor
    if 8 + size > stream.seek(0, 2):
        return None
    stream.seek(8)
    try:
        dictionary = (
            _decompress_frame(stream, default_decompressor)
            if inner_magic == FRAME_MAGIC
            else stream.read(size)
        )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except (EOFError, zstandard.ZstdError):
        return None


def read_frames(
    stream: BinaryIO, offset: int, end: int
) -> Iterator[tuple[int, int, bytes | None, str | None]]:
    """Yield the offset, compressed length, content and error code of each record in a byte range."""
    decompressor = _load_decompressor(stream)
    fallback = zstandard.ZstdDecompressor()
    while offset < end:
        stream.seek(offset)
        magic, size = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
        content = error_code = None
        try:
            if magic not in SKIPPABLE_MAGICS:
                stream.seek(offset)
                content, next_offset = (
                    _decompress_frame(stream, decompressor or fallback),
                    stream.tell(),
                )
            elif (next_offset := offset + 8 + size) > end:
                raise EOFError
        except (EOFError, zstandard.ZstdError) as error:
            # Skip past byte 8 of a skippable frame so a compressed dictionary isn't read as a record.
            next_offset = _find_next_frame(
                stream, offset + (9 if magic in SKIPPABLE_MAGICS else 1), end
            )
            error_code = "truncated" if isinstance(error, EOFError) else "bad_frame"
        if offset == 0 and decompressor is None:
            error_code = "bad_dictionary"
        if content is not None or error_code:
            yield offset, next_offset - offset, content, error_code
        offset = next_offset
