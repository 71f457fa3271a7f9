"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run is a maximal span in which each word equals the word one period later, and which is at least
four periods long. Short periods are found by comparing the text with a shifted copy of itself.
Longer periods use string synchronizing sets (Kempa and Kociumaka, 2019), one per power-of-two
scale ``s``:

A position is selected if, among the ``s``-word windows starting up to ``s`` words later, the first
or the last has the minimum hash. Windows inside a run with a much shorter period are excluded;
otherwise every position in that run would be selected. Selection depends only on the next ``2s``
words (the context), so every period of a run selects the same relative positions, and at least
one. When a context recurs at a distance in ``(s, 2s]``, that distance becomes a candidate period,
which is verified by comparing the actual words in both directions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    transform,
    when,
)

from deckspark.llm.corpus import with_computed_columns
from deckspark.llm.words import SLICE_BYTES, Words, mix64, counts_to_offsets

MIN_REPEATS = 4
MIN_WORDS = 6
# Periods up to this power of two are found by direct comparison.
FIRST_SCALE = 8
RUN_FIELDS = ("start", "length", "period")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXCLUDED_SENTINEL = np.uint32(2**32 - 1)


def _concat_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the elements of sorted, non-overlapping spans."""
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    return data[np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))]


def _span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    arrow_buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *arrow_buffers)


def _encode_words(words: Words) -> np.ndarray:
    """Dictionary-encode words, adding a unique sentinel after each text so runs cannot cross it."""
    word_strings = _to_string_array(
        words.data[words.data != ord(" ")], counts_to_offsets(words.ends - words.starts)
    )
    word_ids = word_strings.dictionary_encode().indices.to_numpy()
    return np.insert(word_ids, words.offsets[1:], -1 - np.arange(len(words.counts)))


def _find_runs_with_period(symbols: np.ndarray, period: int) -> np.ndarray:
    """Return the runs with ``period`` as ``RUN_FIELDS`` rows; its multiples can match them too."""
    matches = symbols[period:] == symbols[:-period]
    starts, ends = (
        np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(-1, 2).T
    )
    runs = np.stack(
        [starts, ends - starts + period, np.full(len(starts), period)], axis=1
    )
    return runs[runs[:, 1] >= MIN_REPEATS * period]


def _double_window_hashes(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Combine hashes of ``scale``-symbol windows into hashes of windows twice as long."""
    combined = hashes * _HASH_MULTIPLIER
    combined[:-scale] += hashes[scale:]
    return mix64(combined)


def synchronising_places(
    hashes: np.ndarray, periodic: np.ndarray, scale: int
) -> np.ndarray:
    """Return the synchronizing set, given window hashes and a mask of highly periodic windows."""
    ranks = (hashes >> np.uint64(33)).astype(np.uint32)
    ranks[periodic] = _EXCLUDED_SENTINEL
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _EXCLUDED_SENTINEL)
    )


def _candidate_periods(
    places: np.ndarray, context_hashes: np.ndarray, scale: int
) -> list[tuple[int, int]]:
    """Return sorted (period, position) pairs for contexts next seen ``(scale, 2 * scale]`` later."""
    order = np.argsort(context_hashes, kind="stable")
    places = places[order]
    context_hashes = context_hashes[order]
    distances = np.diff(places)
    is_candidate = (
        (context_hashes[1:] == context_hashes[:-1])
        & (distances > scale)
        & (distances <= 2 * scale)
    )
    return sorted(
        zip(distances[is_candidate].tolist(), places[:-1][is_candidate].tolist())
    )


def _common_prefix_length(array: np.ndarray, other: np.ndarray) -> int:
    """Return the common prefix length of two arrays, in time proportional to that length."""
    matched, limit = 0, min(len(array), len(other))
    while matched < limit:
        end = min(4 * matched + 256, limit)
        mismatches = array[matched:end] != other[matched:end]
        if mismatches.any():
            return matched + int(mismatches.argmax())
        matched = end
    return limit


def _extend_candidates(
    symbols: np.ndarray, candidates: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Extend candidates in both directions into runs, skipping any the last extension covered."""
    covered_until = (0, 0)
    for period, pos in candidates:
        if (period, pos) < covered_until:
            continue
        forward = _common_prefix_length(symbols[pos:], symbols[pos + period :])
        backward = _common_prefix_length(
            symbols[:pos][::-1], symbols[: pos + period][::-1]
        )
        covered_until = (period, pos + forward)
        if backward + forward + period >= MIN_REPEATS * period:
            yield pos - backward, backward + forward + period, period


def find_runs(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return all runs as ``RUN_FIELDS`` rows, sorted by start and period.

    ``symbols`` holds the concatenated texts and ``counts`` the number of symbols in each.
    """
    runs = np.concatenate(
        [_find_runs_with_period(symbols, period + 1) for period in range(FIRST_SCALE)]
    )
    _, min_period_indices = np.unique(runs[:, :2], axis=0, return_index=True)
    runs = runs[min_period_indices]

    hashes = mix64(symbols.astype(np.uint64) + _HASH_MULTIPLIER)
    positions = np.arange(len(symbols))
    scale = 1
    while scale < FIRST_SCALE:
        hashes = _double_window_hashes(hashes, scale)
        scale = 2 * scale
    while (long_enough := counts > MIN_REPEATS * scale).any():
        keep_mask = np.repeat(long_enough, counts)
        hashes = hashes[keep_mask]
        positions = positions[keep_mask]
        counts = counts[long_enough]
        starts, lengths, _ = runs[
            (MIN_REPEATS * runs[:, 2] <= scale) & (runs[:, 1] >= scale)
        ].T
        periodic_spans = np.searchsorted(
            positions, [starts, starts + lengths - scale + 1]
        )
        selected = synchronising_places(
            hashes, _span_mask(len(positions), *periodic_spans), scale
        )
        hashes = _double_window_hashes(hashes, scale)
        new_runs = _extend_candidates(
            symbols, _candidate_periods(positions[selected], hashes[selected], scale)
        )
        runs = np.concatenate([runs, np.array(list(new_runs), np.int64).reshape(-1, 3)])
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _remove_words(words: Words, drop_mask: np.ndarray, keep_spacing: bool) -> pa.Array:
    """Return the texts without the words in ``drop_mask``, which must not mark a first word."""
    if keep_spacing:
        # Also remove the whitespace before each dropped word and the newline ``Words`` appends.
        text_ends = words.byte_offsets[1:]
        starts = np.sort(np.concatenate([[0], words.ends[drop_mask], text_ends]))[:-1]
        ends = np.sort(np.concatenate([words.ends[:-1][drop_mask[1:]], text_ends - 1]))
        data = words.raw
        span_offsets = np.searchsorted(starts, words.byte_offsets)
    else:
        starts = words.starts - 1
        ends = words.ends[~drop_mask]
        starts[words.offsets[:-1][words.counts > 0]] += 1
        data = words.data
        starts = starts[~drop_mask]
        span_offsets = counts_to_offsets(~drop_mask)[words.offsets]
    return _to_string_array(
        _concat_spans(data, starts, ends),
        counts_to_offsets(ends - starts)[span_offsets],
    )


def collapse_runs(
    documents: DataFrame,
    repeats: int = MIN_REPEATS,
    fewest_words: int = MIN_WORDS,
    keep_spacing: bool = True,
) -> DataFrame:
    """Collapse each run in ``text`` to its first period and record the original ``runs``.

    Words are split on ASCII whitespace and compared exactly. A run qualifies if it has at least
    ``repeats`` periods (which must be four or more) and at least ``fewest_words`` words. It is
    recorded with its zero-based ``start`` word index, its ``length`` in words and its smallest
    ``period``. Runs may overlap or nest, and are sorted by ``start``, then ``period``. A word is
    removed, along with the preceding whitespace, if it falls after the first period of any run.
    If ``keep_spacing`` is false, the remaining words are joined with single spaces.

    Null and empty texts are unchanged and have no runs. Long texts are not truncated. Rows are
    processed independently, duplicates are preserved, and empty input returns no rows. An existing
    ``runs`` column is overwritten; all other columns pass through.
    """
    if repeats < MIN_REPEATS:
        raise ValueError(f"runs of fewer than {MIN_REPEATS} periods could be missed")

    def collapse_batch(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        runs = find_runs(_encode_words(words), words.counts + 1)
        meets_threshold = runs[:, 1] >= np.maximum(repeats * runs[:, 2], fewest_words)
        positions, lengths, periods = runs[meets_threshold].T
        text_indices = (
            np.searchsorted(counts_to_offsets(words.counts + 1), positions, "right") - 1
        )
        run_starts = positions - text_indices
        drop_mask = _span_mask(
            len(words.starts), run_starts + periods, run_starts + lengths
        )
        collapsed_texts = pc.if_else(
            texts.is_valid(), _remove_words(words, drop_mask, keep_spacing), None
        )
        field_values = run_starts - words.offsets[text_indices], lengths, periods
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        run_lists = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(field_values, RUN_FIELDS)
        )
        return [collapsed_texts, run_lists]

    run_schema = ", ".join(f"{name}: long" for name in RUN_FIELDS)
    output_schema = f"text string, runs array<struct<{run_schema}>>"
    return with_computed_columns(
        documents, "text", lambda: collapse_batch, output_schema, SLICE_BYTES
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_ratio, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarize each ``collapse_runs`` row with its run count, most repeated run and checksums.

    ``runs_sha256`` hashes one ``start,length,period`` line per run. ``collapsed_sha256`` hashes
    the collapsed text, treating null as an empty string.
    """

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[name] for name in RUN_FIELDS)), lit("\n"))

    best_run_df = collapsed_df.select(
        "doc_id", "runs", "text", most_repeated_run(col("runs")).alias("best")
    )
    return best_run_df.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(coalesce("text", lit("")), 256).alias("collapsed_sha256"),
    )
