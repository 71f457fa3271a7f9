"""Deduplicate repeated runs of lines by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of each window as a
fingerprint. Here a window is a minimal run of lines that meets the removal threshold, so every
removable run contains a full window and shares a fingerprint with each of its duplicates.

Each occurrence of a fingerprint is joined only to the first occurrence, and the match is extended
in both directions. A boilerplate line may have different neighbors at its first occurrence, so
windows not covered by that match are then joined to the first occurrence of the same window. No run
is missed, and a line that appears in a third of all documents costs only one row per document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    nullif,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deckspark.llm.corpus import MAX_ID, ROW_KEY_COLUMNS, with_row_keys, row_keys
from deckspark.llm.words import (
    Lines,
    Words,
    counts_to_offsets,
    run_starts,
    slice_batches,
)
from deckspark.plans.joins import attach, join_sparse_lookup
from deckspark.plans.staging import (
    with_columns_evaluated_once,
    materialize,
    materialize_lookup,
    release,
    repartition_small_input,
)
from deckspark.session import low_resource_usage

MIN_LINES = 3
MIN_WORDS = 50

_POSITIONS_SCHEMA = (
    "fingerprint long, id_key long, text_key long, line int,"
    " hashes array<long>, words array<int>, numbers array<int>, reaches array<int>,"
    " windows array<struct<before: int, after: int>>"
)


def _find_minimal_windows(
    lines: Lines, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive bounds of the shortest qualifying runs that start or end at each line."""
    line_indices = np.arange(len(lines.text))
    word_offsets = counts_to_offsets(lines.words)
    last_by_words = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
    first_by_words = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1
    )
    first = np.concatenate(
        [line_indices, np.maximum(first_by_words, line_indices - min_lines + 1)]
    )
    last = np.concatenate(
        [np.minimum(last_by_words, line_indices + min_lines - 1), line_indices]
    )
    is_valid = (first >= 0) & (last < len(line_indices))
    is_valid[is_valid] = lines.text[first[is_valid]] == lines.text[last[is_valid]]
    return first[is_valid], last[is_valid]


def _winnow(batch: pa.RecordBatch, min_lines: int, min_words: int) -> pa.RecordBatch:
    """Return one row per fingerprint line, with its context and the windows that selected it."""
    lines = Lines(Words(batch["text"]))
    first, last = _find_minimal_windows(lines, min_lines, min_words)
    window_lines = np.minimum(first[:, None] + np.arange(min_lines), last[:, None])
    before = lines.hashes[window_lines].argmin(axis=1)
    shape = (len(lines.text) + 1, min_lines, min_lines)
    window_keys = np.ravel_multi_index(
        (first + before, before, last - first - before), shape
    )
    min_hash_lines, before, after = np.unravel_index(np.unique(window_keys), shape)
    group_starts = run_starts(min_hash_lines)
    selected = min_hash_lines[group_starts]

    context_lines = selected[:, None] + np.arange(1 - min_lines, min_lines)
    clipped = np.clip(context_lines, 0, len(lines.text) - 1)
    is_valid = (context_lines == clipped) & (
        lines.text[clipped] == lines.text[selected, None]
    )
    context_offsets = (
        np.arange(len(selected) + 1, dtype=np.int32) * context_lines.shape[1]
    )

    def gather_context(values: np.ndarray) -> pa.Array:
        context_values = pa.array(values[clipped].ravel(), mask=~is_valid.ravel())
        return pa.ListArray.from_arrays(context_offsets, context_values)

    extents = [before.astype(np.int32), after.astype(np.int32)]
    windows = pa.StructArray.from_arrays(extents, ["before", "after"])
    return pa.record_batch(
        {
            "fingerprint": lines.hashes[selected].view(np.int64),
            **{key: batch[key].take(lines.text[selected]) for key in ROW_KEY_COLUMNS},
            "line": lines.number[selected].astype(np.int32),
            "hashes": gather_context(lines.hashes.view(np.int64)),
            "words": gather_context(lines.words.astype(np.int32)),
            "numbers": gather_context(lines.number.astype(np.int32)),
            "reaches": gather_context(lines.reach.astype(np.int32)),
            "windows": pa.ListArray.from_arrays(
                np.append(group_starts, len(min_hash_lines)), windows
            ),
        }
    )


def _count_matching_lines(context_indices: range) -> Column:
    """Count consecutive lines along ``context_indices`` that match the first occurrence."""
    count = lit(len(context_indices))
    for step, index in reversed(list(enumerate(context_indices))):
        is_match = col("hashes")[index] == col("origin.hashes")[index]
        count = when(is_match, count).otherwise(step)
    return count


def _extend_matches(positions: DataFrame, min_lines: int) -> DataFrame:
    """Join repeated fingerprints to their first occurrence (``origin``) and extend both ways."""
    position = struct(*ROW_KEY_COLUMNS, "line", "hashes")
    first_occurrences = positions.groupBy("fingerprint").agg(
        F.min(position).alias("origin")
    )
    duplicates = attach(positions, first_occurrences, ["fingerprint"], "inner").filter(
        position > col("origin")
    )
    center = min_lines - 1
    return duplicates.withColumns(
        {
            "before": _count_matching_lines(range(center - 1, -1, -1)),
            "after": _count_matching_lines(range(center + 1, 2 * center + 1)),
        }
    )


def _slice_context(context_col: str, extent: Column, min_lines: int) -> Column:
    return F.slice(
        context_col,
        min_lines - extent["before"],
        extent["before"] + extent["after"] + 1,
    )


def find_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the spans (``first_line`` to ``last_line``) that repeat lines of ``source_doc_id``.

    Lines are split on LF, numbered from 0 and compared exactly. Lines with no words are not
    compared and are grouped with the preceding line. A run qualifies if it has at least
    ``min_lines`` lines or ``min_words`` words and also occurs earlier, either under a smaller
    ``doc_id`` or in the same text. Spans may overlap and cover exactly the lines of qualifying runs.

    Null ids sort last, and different texts with the same id are ordered by their hash,
    ``text_key``. Rows with the same id and text count as one document. Null and blank texts have
    no lines.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")

    def winnow_batches(batches):
        return (
            _winnow(batch, min_lines, min_words) for batch in slice_batches(batches)
        )

    with low_resource_usage(documents.sparkSession):
        texts = repartition_small_input(documents.select(*row_keys(), "text"))
        positions = materialize(texts.mapInArrow(winnow_batches, _POSITIONS_SCHEMA))
        fingerprint_counts = positions.groupBy("fingerprint").count()
        repeated_fingerprints = materialize_lookup(
            fingerprint_counts.filter(col("count") > 1).select("fingerprint")
        )
        candidates = attach(
            positions, repeated_fingerprints, ["fingerprint"], "left_semi"
        )
        matches = materialize(_extend_matches(candidates, min_lines))

        def is_uncovered(window: Column) -> Column:
            return (window["before"] > col("before")) | (window["after"] > col("after"))

        uncovered_windows = matches.select(
            *positions.columns, explode(F.filter("windows", is_uncovered))
        )
        window_hash = xxhash64(_slice_context("hashes", col("col"), min_lines))
        window_matches = _extend_matches(
            uncovered_windows.withColumn("fingerprint", window_hash), min_lines
        )

        word_counts = _slice_context("words", struct("before", "after"), min_lines)
        total_words = aggregate(
            word_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )
        all_matches = matches.unionByName(window_matches.drop("col"))
        spans = all_matches.filter(
            (size(word_counts) >= min_lines) | (total_words >= min_words)
        ).select(
            nullif("id_key", lit(MAX_ID)).alias("doc_id"),
            col("numbers")[min_lines - 1 - col("before")].alias("first_line"),
            col("reaches")[min_lines - 1 + col("after")].alias("last_line"),
            nullif("origin.id_key", lit(MAX_ID)).alias("source_doc_id"),
            *ROW_KEY_COLUMNS,
        )
        runs = materialize(spans.distinct())
    release(positions, repeated_fingerprints, matches)
    return runs


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_runs`` from each ``text``.

    The first occurrence of a run is kept. Unaffected texts, including nulls, and all other columns
    are returned unchanged. ``count_as`` names an output column for the number of removed lines, and
    ``drop_emptied`` drops rows that lost all their words. Empty input returns no rows.
    """
    runs = find_repeated_runs(documents, min_lines, min_words)
    line_numbers = array_distinct(
        flatten(collect_list(sequence("first_line", "last_line")))
    )
    per_text = runs.groupBy(ROW_KEY_COLUMNS).agg(line_numbers.alias("deleted"))
    deletions = materialize_lookup(per_text, 64 + 4 * size("deleted"))
    release(runs)

    has_deletions = col("deleted").isNotNull()
    df = join_sparse_lookup(with_row_keys(documents), deletions, ROW_KEY_COLUMNS)
    df = with_columns_evaluated_once(
        df, lines=when(has_deletions, split("row.text", "\n"))
    )
    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "deleted")
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda i: col("lines")[i]), "\n"
    )
    df = with_columns_evaluated_once(
        df, text=when(has_deletions, deduplicated_text).otherwise(col("row.text"))
    )
    if drop_emptied:
        df = df.filter(~has_deletions | col("text").rlike(r"\S"))
    updated_row = col("row").withField("text", col("text"))
    if count_as:
        deleted_count = when(has_deletions, size("deleted")).otherwise(0)
        updated_row = updated_row.withField(count_as, deleted_count.cast("long"))
    return df.select(updated_row.alias("row")).select("row.*")
