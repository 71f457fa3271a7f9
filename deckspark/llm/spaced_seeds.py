"""Spaced seeds: hashes of selected words that tolerate substitutions at the other positions.

A seed (Ma, Tromp and Li, 2002) hashes only the words at the 1 positions of a fixed mask. The masks
are lossless: for any tolerated set of substitutions in a window, at least one mask avoids them all.

Both sides of a search are joined on ``key``, and most seeds have a single key. A high-frequency
(``crowded``) seed, such as a prompt template prefix shared by every item, would turn that into a
cross join of texts and items. It instead gets one key for each way of widening its mask to the
number of words a window must match, so only true matches are joined.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    when,
)

from deckspark.llm.words import (
    NO_PUNCTUATION_MAP,
    Words,
    hash_windows,
    mix64,
    slice_batches,
)

# Non-ASCII spaces, punctuation and invisible marks, which delimit words like their ASCII equivalents.
SEPARATOR_PATTERN = r"[^\P{P}\x00-\x7f]|[^\P{Z}\x00-\x7f]|[\x{2000}-\x{206f}]"
# Scripts written without spaces. Each of their characters is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)
LARGEST_SIEVE_BITS = 28

_SEED_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks that detect every aligned ``window`` of words with at most ``substitutions`` mismatches.

    A shorter item is treated as a single narrower window with the same mismatch ratio.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more words than substitutions"
            )
        for mask in self.masks:
            if (
                set(mask) - set("01")
                or mask[:1] + mask[-1:] != "11"
                or len(mask) > self.window
            ):
                raise ValueError(
                    f"{mask!r} isn't a mask from a 1 to a 1 that fits the window"
                )
        seeds = [
            set(_mask_positions(mask, offset))
            for mask, offset in self.placed(self.window)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def context(self) -> int:
        """The number of words spanned by all windows containing a seed's first word, centered on it."""
        return 2 * self.window - 1

    def tolerated(self, width: int) -> int:
        """Return the maximum number of substitutions in a window of the given width."""
        return self.substitutions * width // self.window

    def placed(self, width: int) -> list[tuple[str, int]]:
        """Return (mask, offset) pairs such that any tolerated substitutions leave one intact."""
        if width == self.window:
            return [
                (mask, offset)
                for mask in self.masks
                for offset in range(width - len(mask) + 1)
            ]
        n_blocks = self.tolerated(width) + 1
        return [
            ("1" * (width // n_blocks), block * (width // n_blocks))
            for block in range(n_blocks)
        ]

    def uses(self, widths: Sequence[int]) -> dict[str, list[tuple[int, int]]]:
        """Map each mask needed for the given window ``widths`` to its (width, offset) placements."""
        placements_by_mask = {}
        for width in widths:
            for mask, offset in self.placed(width):
                placements_by_mask.setdefault(mask, []).append((width, offset))
        return placements_by_mask


def _mask_positions(mask: str, offset: int = 0) -> list[int]:
    return [offset + position for position, bit in enumerate(mask) if bit == "1"]


class _WidenedMasks:
    """All variants of a mask, widened to ignore only as many words as the window tolerates."""

    def __init__(
        self, seeds: SpacedSeeds, mask: str, placements: list[tuple[int, int]]
    ):
        variants, factors = [], []
        for width, offset in placements:
            start = seeds.window - 1 - offset
            window_factors = np.zeros(seeds.context, np.uint64)
            position_ids = np.arange(width, dtype=np.uint64) + np.uint64(
                width << 16 | offset << 8
            )
            window_factors[start : start + width] = mix64(position_ids) | np.uint64(1)
            wildcards = sorted(set(range(width)) - set(_mask_positions(mask, offset)))
            for ignored in combinations(wildcards, seeds.tolerated(width)):
                variants.append((width, offset))
                factors.append(window_factors.copy())
                factors[-1][[start + position for position in ignored]] = 0
        self.widths, self.offsets = np.array(variants).T
        self._factors = np.array(factors).T

    def keys(self, around: np.ndarray) -> np.ndarray:
        """Return one join key per mask variant for each row of context word hashes."""
        return mix64(around @ self._factors)


def _tokenize(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        texts, f"{SEPARATOR_PATTERN}|({UNSPACED_SCRIPT_PATTERN})", r" \1 "
    )
    return Words(pc.utf8_lower(spaced), NO_PUNCTUATION_MAP)


def _seed_hashes(words: Words, mask: str) -> np.ndarray:
    return hash_windows(words.hashes, _mask_positions(mask)) + np.uint64(int(mask, 2))


def _iter_seeds_with_context(
    words: Words, starts: np.ndarray, mask: str, window: int
) -> Iterator[tuple]:
    """Yield chunks of seeds that lie within one text, with context zero-padded past its bounds."""
    starts = starts[words.text[starts] == words.text[starts + len(mask) - 1]]
    for chunk_start in range(0, len(starts), _SEED_BATCH_SIZE):
        chunk = starts[chunk_start : chunk_start + _SEED_BATCH_SIZE]
        text_idx = words.text[chunk, None]
        context_idx = chunk[:, None] + np.arange(1 - window, window)
        in_bounds = (words.offsets[text_idx] <= context_idx) & (
            context_idx < words.offsets[text_idx + 1]
        )
        yield chunk, words.hashes.take(context_idx, mode="clip") * in_bounds


def _rows(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, around: np.ndarray
) -> dict:
    text_idx = words.text[starts]
    passthrough = batch.drop_columns("text").take(text_idx)
    list_offsets = np.arange(len(around) + 1) * around.shape[1]
    return {
        **dict(zip(passthrough.column_names, passthrough.columns)),
        "word": starts - words.offsets[text_idx],
        "around": pa.ListArray.from_arrays(list_offsets, around.view(np.int64).ravel()),
    }


def _output_schema(texts: DataFrame, extra_fields: str) -> str:
    passthrough_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return f"{passthrough_fields}, word long, around array<long>, {extra_fields}"


def extract_item_seeds(items: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each ``text`` into one row per ``seed``, with its ``mask`` and single join ``key``.

    ``word`` is the seed's start position among the item's ``n_words``, and ``around`` holds the
    context word hashes centered on that position.
    """
    placements_by_mask = seeds.uses(range(1, seeds.window + 1))

    def extract_seeds(batches):
        for batch in slice_batches(batches, limit=2**17):
            words = _tokenize(batch["text"])
            word_counts = words.counts[words.text]
            positions = np.arange(len(word_counts)) - words.offsets[words.text]
            for mask, placements in placements_by_mask.items():
                hashes = _seed_hashes(words, mask)
                is_seed_start = (word_counts >= seeds.window) & (mask in seeds.masks)
                for width, offset in placements:
                    is_seed_start |= (word_counts == width) & (positions == offset)
                candidates = np.flatnonzero(is_seed_start[: len(hashes)])
                for starts, around in _iter_seeds_with_context(
                    words, candidates, mask, seeds.window
                ):
                    seed_columns = {
                        "n_words": word_counts[starts],
                        "mask": [mask] * len(starts),
                        "seed": hashes[starts].view(np.int64),
                        "key": mix64(hashes[starts]).view(np.int64),
                    }
                    yield pa.record_batch(
                        _rows(batch, words, starts, around) | seed_columns
                    )

    return items.mapInArrow(
        extract_seeds,
        _output_schema(items, "n_words long, mask string, seed long, key long"),
    )


def widen_seeds(frequent_seeds: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Expand ``extract_item_seeds`` rows to one ``key`` per widened mask that fits the item."""
    placements_by_mask = seeds.uses(range(1, seeds.window + 1))

    def expand_keys(batches):
        widened = {
            mask: _WidenedMasks(seeds, mask, placements)
            for mask, placements in placements_by_mask.items()
        }
        for batch in slice_batches(batches, "around", 2**13):
            for mask in batch["mask"].unique().to_pylist():
                mask_rows = batch.filter(pc.equal(batch["mask"], mask))
                variants = widened[mask]
                around = mask_rows["around"].flatten().to_numpy().view(np.uint64)
                keys = variants.keys(around.reshape(-1, seeds.context)).view(np.int64)
                n_words = mask_rows["n_words"].to_numpy()[:, None]
                window_start = mask_rows["word"].to_numpy()[:, None] - variants.offsets
                is_valid = (window_start >= 0) & (
                    window_start + variants.widths <= n_words
                )
                is_valid &= variants.widths == np.minimum(n_words, seeds.window)
                expanded = mask_rows.drop_columns("key").take(is_valid.nonzero()[0])
                yield expanded.append_column("key", pa.array(keys[is_valid]))

    return frequent_seeds.mapInArrow(expand_keys, frequent_seeds.schema)


def build_bloom_filter(index: DataFrame, size: int) -> np.ndarray:
    """Build a Bloom filter of an index's ``seed`` and ``key`` values, marking ``crowded`` seeds too.

    The filter is capped at 32 MB. If the index ``size`` is too large for that, the false positive
    rate rises, but there are never false negatives.
    """
    hash_bits = min(size.bit_length() + 9, LARGEST_SIEVE_BITS)
    frequent_marker = when(col("crowded"), bitwise_not("seed")).otherwise(col("seed"))
    values = index.select(explode(array("seed", "key", frequent_marker)).alias("value"))
    bit_idx = col("value").bitwiseAND(2**hash_bits - 1)
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    bitmap_words = values.groupBy(shiftright(bit_idx, 6)).agg(bit_or(bitmask)).toArrow()
    bloom_filter = np.zeros(2**hash_bits // 64, "<i8")
    bloom_filter[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
    return bloom_filter.view(np.uint8)


def extract_text_keys(
    texts: DataFrame, seeds: SpacedSeeds, widths: Sequence[int], bloom_filter: Broadcast
) -> DataFrame:
    """Explode each ``text`` into one row per join ``key`` that passes the Bloom filter.

    This is the text-side counterpart of ``extract_item_seeds``. Only the masks for the given
    window ``widths`` are applied.
    """
    placements_by_mask = seeds.uses(widths)

    def probe_filter(values: np.ndarray) -> np.ndarray:
        bit_idx = values.view(np.int64) & (8 * len(bloom_filter.value) - 1)
        candidates = np.flatnonzero(bloom_filter.value.take(bit_idx >> 3))
        return candidates[
            bloom_filter.value[bit_idx[candidates] >> 3] >> (bit_idx[candidates] & 7)
            & 1
            == 1
        ]

    def iter_candidate_keys(
        hashes: np.ndarray, around: np.ndarray, variants: _WidenedMasks
    ) -> Iterator[tuple]:
        """Yield chunks of (seed indices, keys) for the keys that pass the Bloom filter."""
        base_keys = mix64(hashes)
        frequent_idx = probe_filter(~hashes)
        keys = np.append(base_keys, variants.keys(around[frequent_idx]))
        seed_idx = np.append(
            np.arange(len(base_keys)), np.repeat(frequent_idx, len(variants.widths))
        )
        hits = probe_filter(keys)
        for chunk_start in range(0, len(hits), _SEED_BATCH_SIZE):
            chunk = hits[chunk_start : chunk_start + _SEED_BATCH_SIZE]
            yield seed_idx[chunk], keys[chunk].view(np.int64)

    def extract_keys(batches):
        widened = {
            mask: _WidenedMasks(seeds, mask, placements)
            for mask, placements in placements_by_mask.items()
        }
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            for mask, variants in widened.items():
                hashes = _seed_hashes(words, mask)
                for starts, around in _iter_seeds_with_context(
                    words, probe_filter(hashes), mask, seeds.window
                ):
                    for seed_idx, keys in iter_candidate_keys(
                        hashes[starts], around, variants
                    ):
                        columns = _rows(
                            batch, words, starts[seed_idx], around[seed_idx]
                        )
                        yield pa.record_batch(columns | {"key": keys})

    return texts.mapInArrow(extract_keys, _output_schema(texts, "key long"))
