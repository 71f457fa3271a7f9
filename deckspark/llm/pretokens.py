r"""Pre-tokenize texts into the words within which a byte-level BPE tokenizer applies merges.

The words are the matches of the standard pre-tokenization regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed with vectorized operations on the bytes of a whole batch, without Python strings.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from deckspark.llm.words import buffers, run_starts

# English contraction suffixes, each of which forms one word with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


class CharacterClasses(NamedTuple):
    """Lookup table of code point ranges (``starts``) and their character classes (``kinds``)."""

    starts: np.ndarray
    kinds: np.ndarray

    def of_points(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point."""
        return self.kinds[np.searchsorted(self.starts, code_points, "right") - 1]

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of valid UTF-8, the class of the character it belongs to."""
        byte_classes = self.of_points(np.arange(256))[data]
        is_multibyte = data >= 0x80
        code_points = _code_points(data[is_multibyte].tobytes().decode())
        byte_classes[is_multibyte] = np.repeat(
            self.of_points(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_classes() -> CharacterClasses:
    """Build the character class table from the ``tokenizers`` package's definitions.

    Other packages use different Unicode versions and disagree on thousands of letters.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    class_ids = np.full(0x110000, _OTHER, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        class_ids[
            _code_points(Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars))
        ] = class_id
    starts = run_starts(class_ids)
    return CharacterClasses(starts, class_ids[starts])


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the byte spans of the special tokens in the texts, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = zip(offsets.tolist(), offsets[1:].tolist()) if pattern.pattern else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _word_start_mask(
    data: np.ndarray, byte_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word. No rule matches across ``hard_boundaries``."""
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run; a plain space attaches to the next word.
    space_ends = np.flatnonzero(
        (byte_classes == _SPACE) & is_start[1:] & ~hard_boundaries[1:]
    )
    is_multibyte = data[space_ends] >= 0x80
    is_start[
        space_ends
        - is_multibyte
        - (is_multibyte & (data[space_ends - 1] & 0xC0 == 0x80))
    ] = True
    is_start[space_ends[data[space_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def split_words(
    texts: pa.Array, classes: CharacterClasses, special_tokens: Iterable[bytes] = ()
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and each text's offset into them.

    Each occurrence of a special token is a single word, and the text on either side of it is
    split independently.
    """
    data, offsets = buffers(texts)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[special_spans] = True
    is_start = _word_start_mask(data, classes.of_bytes(data), hard_boundaries)
    for start, end in special_spans.tolist():
        is_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_start)
    arrow_buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, arrow_buffers
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, offsets)
