"""Detect near-duplicate documents with b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are deduplicated first. The Hamming join groups the rest into
candidates, using a radius that similar sets almost never exceed, and links within each group are
verified on the full shingle sets. Dissimilar pages that share boilerplate produce oversized join
buckets, so those buckets are split by rare shingles.
"""

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    explode,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from deckspark.llm.families import cluster_by_rare_items
from deckspark.llm.hamming import (
    CHUNK_SYMBOLS,
    LANE_BITS,
    SYMBOL_BITS,
    SignatureLayout,
    find_close_components,
    index,
)
from deckspark.llm.set_links import SETS_PER_BLOCK, similar_components
from deckspark.llm.words import (
    LOWERCASE_MAP,
    Words,
    hash_windows,
    mix64,
    counts_to_offsets,
    slice_batches,
    segment_sums,
)
from deckspark.plans.joins import attach, join_sparse_lookup
from deckspark.plans.staging import (
    repartition_for_write,
    materialize,
    materialize_lookup,
    release,
    repartition_small_input,
)
from deckspark.session import low_resource_usage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MISS_PROBABILITY = 1e-6
MAX_CHUNKS = 32

_CACHED_SHINGLES = 2**15


def choose_layout(
    percent: int, miss_probability: float = MISS_PROBABILITY
) -> SignatureLayout:
    """Return the cheapest layout missing a pair at the threshold with at most ``miss_probability``."""
    p_mismatch = (1 - percent / 100) * (1 - 2**-SYMBOL_BITS)
    for errors in range(CHUNK_SYMBOLS if 0 < percent <= 100 else 0):
        for chunks in range(1, MAX_CHUNKS + 1):
            layout = SignatureLayout(chunks, errors)
            missed_distances = range(layout.radius + 1, layout.symbols + 1)
            n = layout.symbols
            if (
                sum(
                    comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
                    for k in missed_distances
                )
                <= miss_probability
            ):
                return layout
    raise ValueError(f"no signature finds pairs that are {percent}% alike")


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, LOWERCASE_MAP)
    _, hashes = words.windows(shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, 0)
    short_indices = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_hashes = [
        hash_windows(words.hashes[words.offsets[text_index] :][:count], range(count))[0]
        for text_index, count in zip(short_indices, words.counts[short_indices])
    ]
    hashes = mix64(
        np.insert(
            hashes,
            counts_to_offsets(counts)[short_indices],
            np.array(short_hashes, np.uint64),
        )
    )
    counts[short_indices] = 1
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], counts_to_offsets(segment_sums(is_first, offsets))


def _compute_minhash_signatures(
    hashes: np.ndarray, starts: np.ndarray, layout: SignatureLayout
) -> np.ndarray:
    """Return the b-bit MinHash signature of each non-empty set, packed into chunks."""
    multipliers = (
        mix64(np.arange(1, layout.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((layout.symbols, len(starts)), np.uint32)
    values = hashes.astype(np.uint32)
    offsets = np.append(starts, len(hashes))
    block_starts = np.unique(
        np.searchsorted(starts, np.arange(0, len(hashes), _CACHED_SHINGLES))
    )
    for start, end in zip(block_starts, [*block_starts[1:], len(starts)]):
        block = values[offsets[start] : offsets[end]]
        local_starts = starts[start:end] - offsets[start]
        for row, multiplier in zip(min_hashes[:, start:end], multipliers):
            np.minimum.reduceat(block * multiplier, local_starts, out=row)
    symbols = (
        mix64(min_hashes.T.astype(np.uint64)) >> np.uint64(64 - SYMBOL_BITS)
    ).astype(np.int64)
    return (
        symbols.reshape(-1, CHUNK_SYMBOLS) << LANE_BITS * np.arange(CHUNK_SYMBOLS)
    ).sum(axis=1)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, layout: SignatureLayout
) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set checksum and MinHash signature."""

    def sketch_batches(batches):
        for batch in slice_batches(batches):
            hashes, offsets = _compute_shingle_sets(batch["text"], shingle_words)
            has_shingles = np.diff(offsets) > 0
            chunks = _compute_minhash_signatures(
                hashes, offsets[:-1][has_shingles], layout
            )
            signatures = pa.ListArray.from_arrays(
                counts_to_offsets(has_shingles) * layout.chunks, chunks
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "low": segment_sums(hashes.view(np.int64), offsets),
                    "high": segment_sums(mix64(hashes).view(np.int64), offsets),
                    "signature": signatures,
                }
            )

    schema = "doc_id long, n_shingles long, low long, high long, signature array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _attach_shingle_sets(
    texts: DataFrame, lookup: DataFrame, shingle_words: int
) -> DataFrame:
    """Join the shingle sets (``items``) of each ``node``'s texts to a lookup of long columns."""

    def shingle_batches(batches):
        for batch in slice_batches(batches):
            hashes, offsets = _compute_shingle_sets(batch["text"], shingle_words)
            items = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("items", items)

    candidates = join_sparse_lookup(
        texts.withColumnRenamed("doc_id", "node"), lookup, ["node"], "inner"
    )
    schema = "".join(f"{name} long, " for name in lookup.columns) + "items array<long>"
    shingle_sets = candidates.select(*lookup.columns, "text").mapInArrow(
        shingle_batches, schema
    )
    return shingle_sets.filter(size("items") > 0)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``percent``. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Every link is verified on the full sets of
    64-bit shingle hashes. The false negative rate is one in a million at the threshold and far
    lower for more similar pairs.

    Rows with no words or a null id are never linked and are kept. Rows sharing an id count as one
    document, linked through any of its texts. Texts are never truncated, other columns are ignored,
    and empty input returns no rows. ``block_sets`` bounds per-task memory and does not affect the
    result.
    """
    layout = choose_layout(percent)
    texts = documents.select(col("doc_id").cast("long"), "text")
    with low_resource_usage(documents.sparkSession):
        sketches = materialize(
            _compute_sketches(repartition_small_input(texts), shingle_words, layout)
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sketches = valid_sketches.groupBy("low", "high").agg(
            F.min("doc_id").alias("node"),
            F.max("doc_id").alias("last"),
            any_value("signature").alias("signature"),
        )
        distinct_sketches = materialize(repartition_for_write(distinct_sketches))

        def assign_buckets(nodes: DataFrame) -> DataFrame:
            return index(nodes.join(distinct_sketches, "node"), layout)

        def cluster_by_rare_shingles(nodes: DataFrame) -> DataFrame:
            node_lookup = materialize_lookup(nodes)
            shingle_sets = materialize(
                _attach_shingle_sets(texts, node_lookup, shingle_words)
            )
            clusters = cluster_by_rare_items(shingle_sets, percent)
            release(node_lookup, shingle_sets)
            return clusters

        candidate_groups = find_close_components(
            distinct_sketches, layout, families=cluster_by_rare_shingles
        )
        endpoints = explode(array("node", "root")).alias("node")
        members = candidate_groups.select(
            col("root").alias("group"), endpoints
        ).distinct()
        members = materialize_lookup(repartition_for_write(members))
        duplicated_sets = distinct_sketches.filter(col("node") < col("last")).select(
            "low", "high", "node"
        )
        exact_duplicates = attach(
            valid_sketches.select("low", "high", "doc_id"),
            duplicated_sets,
            ["low", "high"],
            "inner",
        )
        shingle_sets = _attach_shingle_sets(texts, members, shingle_words)
        exact_pairs = exact_duplicates.select("doc_id", "node")
        components = similar_components(
            shingle_sets, assign_buckets, exact_pairs, percent, block_sets
        )
    release(distinct_sketches, candidate_groups, members)

    shingle_counts = sketches.select("doc_id", "n_shingles")
    component_id = coalesce("root", "doc_id")
    return attach(
        shingle_counts, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, with all columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept, even
    duplicates.
    """
    labeled = find_near_duplicates(documents, shingle_words, percent).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = (
        labeled.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    duplicate_lookup = materialize_lookup(duplicate_ids.drop("count"))
    rows = documents.select(struct("*").alias("row"), col("doc_id").cast("long"))
    result = join_sparse_lookup(rows, duplicate_lookup, ["doc_id"], "left_anti")
    if not duplicate_lookup.filter("kept").isEmpty():
        dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(
            to_json("row")
        )
        repeated_id_rows = (
            join_sparse_lookup(rows, duplicate_lookup, ["doc_id"], "inner")
            .filter("kept")
            .drop("kept")
        )
        ranked = repeated_id_rows.withColumn("n", row_number().over(dedup_window))
        result = result.unionByName(ranked.filter(col("n") == 1).drop("n"))
    return result.select("row.*")
