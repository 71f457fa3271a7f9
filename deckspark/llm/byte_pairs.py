"""Byte-level BPE encoding in a single traversal of a word trie, and the matching decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So
among the tokens that are suffixes of a word prefix, exactly one is compatible with the last token
of the preceding prefix. The last token of each prefix is enough to reconstruct a word's encoding.

Each task inserts the distinct words from a batch of texts into a trie and traverses it depth-first,
keeping the last tokens along the current path on a stack. Shared prefixes are encoded only once.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from deckspark.llm.corpus import with_computed_columns
from deckspark.llm.pretokens import (
    CharacterClasses,
    build_character_classes,
    split_words,
)
from deckspark.llm.words import buffers, counts_to_offsets

SLICE_BYTES = 2**22
MAX_CACHE_ENTRIES = 2**18

# Bytes that a tokenizer file represents as the Latin-1 character with the same code point.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PACKED_ID_DTYPE = np.dtype("<u4")


def _find_unsupported_settings(config: dict) -> list[str]:
    """Return the settings that would make the tokenizer's IDs differ from this implementation's."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "model type": model.get("type", "BPE") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in added_tokens)
            for name in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]


@dataclass(frozen=True)
class BytePairModel:
    """A BPE model: ``tokens`` maps IDs to bytes, and ``special`` maps special token bytes to IDs.

    ``merges`` has one row per rank, holding the IDs of the left, right and merged tokens.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: np.ndarray
    special: dict[bytes, int]
    classes: CharacterClasses

    @classmethod
    def load(cls, path: str) -> "BytePairModel":
        """Load a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{path} isn't plain byte-level BPE: {', '.join(unsupported)}"
            )

        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(remapped_bytes, 256)) | {
            byte: byte for byte in _PRINTABLE_BYTES
        }
        vocab = config["model"]["vocab"]
        if not all(chr(code_point) in vocab for code_point in byte_decoder):
            raise ValueError(f"{path} lacks the tokens of some bytes")
        added_tokens = config.get("added_tokens") or []
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        bytes_by_id = {token_id: text for text, token_id in special_tokens.items()}
        for text, token_id in vocab.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = text.translate(byte_decoder).encode("latin-1")

        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            tokens=[
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            byte_ids=[
                vocab[chr(code_point)]
                for code_point in sorted(byte_decoder, key=byte_decoder.get)
            ],
            merges=np.array(merges, np.int32).reshape(-1, 3),
            special=special_tokens,
            classes=build_character_classes(),
        )


class WordTrie(NamedTuple):
    """Trie nodes in depth-first order: parent depth, byte label and word index (-1 if nonterminal)."""

    parent_depths: np.ndarray
    labels: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "WordTrie":
        """Build a trie by inserting distinct, non-empty words in ascending order.

        Each word reuses its common prefix with the previous word and adds nodes for the rest.
        """
        sort_order = pc.sort_indices(words).to_numpy().astype(np.int64)
        data, offsets = buffers(words.take(sort_order))
        lengths = np.diff(offsets)
        positions = np.arange(len(data))
        word_starts = np.repeat(offsets[:-1], lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (positions - word_starts >= prev_lengths) | (
            data != data[positions - prev_lengths]
        )
        is_new_node = (
            np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= word_starts
        )
        word_indices = np.full(len(data), -1)
        word_indices[offsets[1:] - 1] = sort_order
        return cls(
            (positions - word_starts)[is_new_node],
            data[is_new_node],
            word_indices[is_new_node],
        )


class _BoundedCache(dict):
    """Memoize a single-argument function, clearing the cache at ``MAX_CACHE_ENTRIES`` entries."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def _build_compatibility_cache(model: BytePairModel) -> _BoundedCache:
    """Cache whether a token pair's bytes encode to that same pair; None means no left token."""
    pairs = map(tuple, model.merges[:, :2].tolist())
    get_rank = dict(zip(pairs, range(len(model.merges)))).get
    merged_ids = model.merges[:, 2].tolist()
    no_merge_rank = len(merged_ids)

    def apply_merges(data: bytes) -> list[int]:
        token_ids = [model.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(token_ids)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            del ranks[index], token_ids[index + 1]
            token_ids[index] = merged_ids[min_rank]
            if index > 0:
                ranks[index - 1] = get_rank(
                    (token_ids[index - 1], token_ids[index]), no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(
                    (token_ids[index], token_ids[index + 1]), no_merge_rank
                )
        return token_ids

    def is_compatible(pair: tuple[int | None, int]) -> bool:
        token_ids = [token_id for token_id in pair if token_id is not None]
        return (
            apply_merges(b"".join([model.tokens[token_id] for token_id in token_ids]))
            == token_ids
        )

    return _BoundedCache(is_compatible)


def _build_suffix_cache(model: BytePairModel) -> _BoundedCache:
    """Cache a path's longest suffix that is a proper token prefix, and the tokens ending the path."""
    vocab = {
        model.tokens[token_id]: token_id
        for token_id in [*model.byte_ids, *model.merges[:, 2].tolist()]
    }
    token_prefixes = {token[:end] for token in vocab for end in range(len(token))}

    def match_suffixes(path_suffix: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        suffixes = [path_suffix[start:] for start in range(len(path_suffix) + 1)]
        candidates = [
            (len(suffix), vocab[suffix]) for suffix in suffixes if suffix in vocab
        ]
        return next(filter(token_prefixes.__contains__, suffixes)), candidates

    return _BoundedCache(match_suffixes)


def _build_trie_walker(model: BytePairModel) -> Callable[[WordTrie], pa.ListArray]:
    suffix_cache = _build_suffix_cache(model)
    compatibility_cache = _build_compatibility_cache(model)
    token_lengths = list(map(len, model.tokens))
    single_bytes = [bytes([byte]) for byte in range(256)]

    def walk_trie(trie: WordTrie) -> pa.ListArray:
        """Return the token IDs of every word, ordered by word index."""
        stack_size = int(trie.parent_depths.max(initial=0)) + 2
        path_suffixes = [b""] * stack_size
        last_tokens = [None] * stack_size
        reversed_ids = []
        end_offsets = [0]
        is_terminal = trie.words >= 0
        nodes = zip(
            trie.parent_depths.tolist(), trie.labels.tobytes(), is_terminal.tobytes()
        )
        for parent_depth, byte, is_word_end in nodes:
            depth = parent_depth + 1
            path_suffixes[depth], candidates = suffix_cache[
                path_suffixes[parent_depth] + single_bytes[byte]
            ]
            for length, token_id in candidates:
                if compatibility_cache[last_tokens[depth - length], token_id]:
                    last_tokens[depth] = token_id
                    break
            if is_word_end:
                while depth:
                    reversed_ids.append(last_tokens[depth])
                    depth -= token_lengths[last_tokens[depth]]
                end_offsets.append(len(reversed_ids))
        ids = np.array(reversed_ids[::-1], np.int32)
        offsets = len(reversed_ids) - np.array(end_offsets[::-1])
        return pa.ListArray.from_arrays(offsets, ids).take(
            np.argsort(trie.words[is_terminal][::-1])
        )

    return walk_trie


def _build_encoder(
    model: BytePairModel, special_tokens: dict[bytes, int]
) -> Callable[[pa.Array], tuple]:
    walk_trie = _build_trie_walker(model)
    special_words = pa.array(special_tokens, pa.large_binary())
    special_ids = pa.array(
        [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
    )

    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        words, offsets = split_words(texts, model.classes, special_tokens)
        encodings = pa.concat_arrays(
            [special_ids, walk_trie(WordTrie.of(words.dictionary))]
        )
        regular_indices = pa.array(
            np.arange(len(special_tokens), len(encodings), dtype=np.int32)
        )
        encoding_indices = pc.coalesce(
            pc.index_in(words.dictionary, special_words), regular_indices
        )
        ids = encodings.take(encoding_indices.take(words.indices))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    return encode_batch


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    arrays = offsets * _PACKED_ID_DTYPE.itemsize, ids.astype(_PACKED_ID_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, arrays)]
    )


def _listed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, ids)


def _unpack_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), counts_to_offsets(lengths)
    data, offsets = buffers(column)
    counts, trailing_bytes = np.divmod(np.diff(offsets), _PACKED_ID_DTYPE.itemsize)
    if trailing_bytes.any():
        run_lengths = np.stack(
            [counts * _PACKED_ID_DTYPE.itemsize, trailing_bytes], axis=1
        ).ravel()
        data = data[np.repeat(np.tile([True, False], len(counts)), run_lengths)]
    return data.view(_PACKED_ID_DTYPE), counts_to_offsets(counts)


def encode(
    documents_df: DataFrame,
    model: BytePairModel,
    packed: bool = False,
    special_as_text: bool = False,
) -> DataFrame:
    """Replace each row's ``text`` with ``token_ids`` that match the output of ``tokenizers``.

    The IDs are an array or, with ``packed``, a binary of little-endian unsigned 32-bit integers
    that training loaders can memory-map. No tokens are added, and there is no truncation or
    padding. Special token strings are encoded as special tokens unless ``special_as_text`` is set,
    which prevents documents from injecting them.

    Null or empty text yields no IDs, text of any length is encoded in full, and invalid UTF-8 is
    treated as U+FFFD. Among equally ranked pairs, the leftmost merges first. All rows are preserved,
    including duplicates, and empty input yields empty output. An existing ``token_ids`` column is
    overwritten; all other columns pass through.
    """

    def build_kernel():
        encode_batch = _build_encoder(model, {} if special_as_text else model.special)
        return lambda texts: [(_pack_ids if packed else _listed)(*encode_batch(texts))]

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}"
    sanitized_df = documents_df.withColumn("text", make_valid_utf8("text"))
    return with_computed_columns(
        sanitized_df, "text", build_kernel, added_schema, SLICE_BYTES
    )


def decode(
    encoded_df: DataFrame, model: BytePairModel, skip_special: bool = False
) -> DataFrame:
    """Replace each row's ``token_ids``, in array or packed format, with the decoded ``text``.

    Null IDs, unknown IDs and a truncated final packed ID are skipped, as are special tokens when
    ``skip_special`` is set. Invalid byte sequences become U+FFFD, and a null list becomes an empty
    string. All rows are preserved, and empty input yields empty output. An existing ``text`` column
    is overwritten.
    """

    def build_kernel():
        skipped_ids = set(model.special.values() if skip_special else ())
        token_bytes = [
            b"" if token_id in skipped_ids else token
            for token_id, token in enumerate(model.tokens)
        ]
        lookup_table = pa.array([*token_bytes, b""], pa.large_binary())
        unknown_id = len(token_bytes)

        def decode_batch(column: pa.Array) -> list[pa.Array]:
            ids, offsets = _unpack_ids(column)
            data, byte_offsets = buffers(
                lookup_table.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
            )
            spans = pairwise(byte_offsets[offsets].tolist())
            texts = [str(data[start:end], "utf-8", "replace") for start, end in spans]
            return [pa.array(texts, pa.string())]

        return decode_batch

    return with_computed_columns(
        encoded_df, "token_ids", build_kernel, "text string", SLICE_BYTES // 4
    )
