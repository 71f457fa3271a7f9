"""Encode text with a SentencePiece vocabulary in a single Viterbi pass, and decode token IDs.

An Aho-Corasick automaton built from the pieces scans each text once. At each position, its output
links yield every piece that ends there, and each match relaxes the best score for that position.

This is sufficient for unigram models. BPE scores are merge ranks, so maximizing their sum does not
reproduce the segmentation the model was trained on. For BPE, two pieces may be adjacent only if
applying the merges preserves the boundary between them. This leaves exactly one valid path, which
is the model's own segmentation.

User-defined symbols, such as chat template markers, are matched atomically before the Viterbi pass.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, groupby
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from deckspark.llm.corpus import with_computed_columns
from deckspark.llm.piece_files import BPE, UNIGRAM, parse_model_metadata
from deckspark.llm.words import counts_to_offsets, split_units

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SLICE_BYTES = 2**21
MAX_CACHED_UNITS = 2**18
MAX_CACHED_UNIT_BYTES = 64
MAX_CACHED_PAIRS = 2**19

_NORMALIZATION_PROBE = " Ａ ﬁ\t\N{NO-BREAK SPACE}  b "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``pieces`` is indexed by ID and uses plain spaces. Byte and control IDs map to empty strings.
    """

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    prefix: str
    merge_ranks: bool
    symbols: tuple[int, ...] = ()

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file, rejecting models that cannot encode arbitrary text losslessly."""
        model_bytes = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_bytes)
        model_type, symbol_ids = parse_model_metadata(model_bytes)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        ids = range(processor.vocab_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix = processor.normalize("a").replace(SPACE_MARK, " ").removesuffix("a")
        preserves_text = (
            processor.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
            == prefix + _NORMALIZATION_PROBE
        )
        if not (preserves_text and all(map(processor.is_byte, byte_ids))):
            raise ValueError(f"{path} normalizes text or has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        raw_pieces = [
            (
                ""
                if any(check(piece_id) for check in special_checks)
                else processor.id_to_piece(piece_id)
            )
            for piece_id in ids
        ]
        scores = [processor.get_score(piece_id) for piece_id in ids]
        pieces = [piece.replace(SPACE_MARK, " ") for piece in raw_pieces]
        return cls(pieces, scores, byte_ids, prefix, model_type == BPE, symbol_ids)


class _MergeBoundaryChecker(dict):
    """Memoized check that BPE-merging the characters of two pieces yields those same two pieces.

    Keys are ``left_id * vocab_size + right_id``.
    """

    def __init__(self, model: PieceModel):
        self.pieces = model.pieces
        self.ranks = {
            piece: score for piece, score in zip(model.pieces, model.scores) if piece
        }

    def __missing__(self, key: int) -> bool:
        pair = [
            self.pieces[piece_id]
            for piece_id in divmod(key, len(self.pieces))
            if self.pieces[piece_id]
        ]
        parts = list("".join(pair))
        get_rank = self.ranks.get
        while scores := [
            get_rank(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]:
            merge_index = scores.index(max(scores))
            if scores[merge_index] == -inf:
                break
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[key] = parts == pair
        return self[key]


def _build_segmenter(model: PieceModel) -> Callable[[str], tuple[int, ...]]:
    automaton = ahocorasick.Automaton()
    vocab_size = len(model.pieces)
    for piece_id, (piece, score) in enumerate(zip(model.pieces, model.scores)):
        if piece:
            automaton.add_word(piece, (piece_id, len(piece), score))
    automaton.make_automaton()
    alphabet = {piece for piece in model.pieces if len(piece) == 1}
    is_unigram = not model.merge_ranks
    valid_boundary = _MergeBoundaryChecker(model)
    sentinel_id = model.byte_ids[0]

    def viterbi(text: str) -> list[int]:
        # Entry i is the best path ending at character i; the extra entry at -1 is the empty path.
        best_scores = [-inf] * len(text) + [0.0]
        last_ids = [sentinel_id] * (len(text) + 1)
        for end, (piece_id, length, score) in automaton.iter(text):
            total = best_scores[end - length] + score
            if total > best_scores[end] and (
                is_unigram
                or valid_boundary[last_ids[end - length] * vocab_size + piece_id]
            ):
                best_scores[end], last_ids[end] = total, piece_id
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last_ids[end])
            end -= len(model.pieces[last_ids[end]])
        return path[::-1]

    def segment(text: str) -> tuple[int, ...]:
        if alphabet.issuperset(text):
            return tuple(viterbi(text))
        ids = []
        for in_vocab, characters in groupby(text, alphabet.__contains__):
            chunk = "".join(characters)
            ids += (
                viterbi(chunk)
                if in_vocab
                else [model.byte_ids[byte] for byte in chunk.encode()]
            )
        return tuple(ids)

    symbol_to_id = {model.pieces[piece_id]: piece_id for piece_id in model.symbols}
    symbol_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(symbol_to_id, key=len)[::-1]))})"
    )

    def segment_with_symbols(text: str) -> tuple[int, ...]:
        parts = (
            [symbol_to_id[p]] if p in symbol_to_id else segment(p)
            for p in symbol_pattern.split(text)
        )
        return tuple(chain.from_iterable(parts))

    return segment_with_symbols if symbol_to_id else segment


class _UnitCache:
    """LRU cache of token IDs for short units, stored in Arrow arrays to save memory over tuples."""

    def __init__(
        self,
        segment: Callable[[str], tuple[int, ...]],
        capacity: int = MAX_CACHED_UNITS,
    ):
        self.segment, self.capacity = segment, capacity
        self.units = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def solve(self, units: pa.Array) -> pa.Array:
        """Return the token IDs for each of the distinct ``units``, segmenting only cache misses."""
        batch_indices = pc.index_in(self.units, units)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(units)), hits)
        new_ids = map(self.segment, units.take(misses).to_numpy(zero_copy_only=False))
        parts = [
            self.ids.filter(batch_indices.is_valid()),
            pa.array(new_ids, self.ids.type),
        ]
        ids = pa.concat_arrays(parts).take(np.argsort(np.append(hits, misses)))

        cacheable = pc.less_equal(pc.binary_length(units), MAX_CACHED_UNIT_BYTES)
        self.units, self.ids = (
            pa.concat_arrays(
                [current.filter(cacheable), cached.filter(batch_indices.is_null())]
            )[: self.capacity]
            for current, cached in ((units, self.units), (ids, self.ids))
        )
        return ids


def _build_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    """Build a batch encoder.

    Texts are split at boundaries that no piece can span, so each distinct unit is segmented once.
    """
    cache = _UnitCache(_build_segmenter(model))
    joinable_bytes = np.zeros((256, 256), bool)
    vocab_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in model.pieces), np.uint8
    )
    joinable_bytes[vocab_bytes[:-1], vocab_bytes[1:]] = True

    def encode_batch(texts: pa.Array) -> pa.Array:
        prefixes = pc.if_else(pc.equal(texts, ""), "", model.prefix)
        prefixed = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        units, offsets = split_units(prefixed, joinable_bytes)
        ids = cache.solve(units.dictionary).take(units.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets), ids.values, mask=texts.is_null()
        )

    return encode_batch


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = [piece.encode() for piece in model.pieces]
    for byte, piece_id in enumerate(model.byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    lookup_table = pa.array([*piece_bytes, "\N{REPLACEMENT CHARACTER}".encode()])

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        parts = lookup_table.take(
            np.where((ids < 0) | (ids > len(piece_bytes)), len(piece_bytes), ids)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts), b""
        ).to_pylist()
        texts = [
            data.decode(errors="replace").removeprefix(model.prefix) for data in joined
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_batch


def encode(documents: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``.

    Out-of-vocabulary characters use byte fallback, as does a literal U+2581, which the standard
    encoder would turn into a space. Null text yields null and empty text yields an empty array.
    Rows are encoded independently, without truncation. If ``verify`` is true, the IDs are decoded
    and ``round_trip`` indicates whether the result matches the input. Existing columns with these
    names are overwritten.

    BPE rank ties go to the leftmost merge, and unigram score ties go to the path with the longer
    last piece. Duplicate rows are preserved, and empty input returns no rows.
    """

    def build_batch_fn():
        encode_batch = _build_encoder(model)
        decode_batch = _build_decoder(model)

        def process_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode_batch(texts)
            if not verify:
                return [ids]
            return [
                ids,
                pc.equal(decode_batch(ids), texts.cast(pa.string())).fill_null(True),
            ]

        return process_batch

    output_schema = "token_ids array<int>" + ", round_trip boolean" * verify
    return with_computed_columns(
        documents, "text", build_batch_fn, output_schema, SLICE_BYTES
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row, replacing ``token_ids`` with ``text``. Null arrays yield null.

    Control IDs produce no output. Null or unknown IDs and invalid byte sequences become U+FFFD.
    All rows are preserved, an existing ``text`` column is overwritten, and empty input returns
    no rows.
    """

    def build_batch_fn():
        decode_batch = _build_decoder(model)
        return lambda id_lists: [decode_batch(id_lists)]

    return with_computed_columns(
        encoded_df, "token_ids", build_batch_fn, "text string", SLICE_BYTES // 4
    )
