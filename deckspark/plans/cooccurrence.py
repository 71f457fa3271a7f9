"""Count item co-occurrences without exploding each basket into one row per pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from deckspark.plans.joins import attach
from deckspark.plans.staging import combine_in_chunks

BASKETS_PER_CHUNK = 250_000
# Counting uses several times as much memory as the input baskets.
BYTES_PER_CHUNK = 2**24
PAIRS_PER_BATCH = 100_000
LONG_BASKET_THRESHOLD = 100


def prune_rare_items(
    baskets: DataFrame, key: str, items_col: str, min_baskets: int, spared: int = 0
) -> DataFrame:
    """Remove items found in fewer than ``min_baskets`` baskets from long ``items_col`` arrays.

    If the caller's result excludes such items anyway, this only saves the cost of pairing them.
    The first ``spared`` items of each basket, in name order, are always kept.
    """
    is_long = size(items_col) > LONG_BASKET_THRESHOLD
    item_counts = (
        baskets.select(explode(items_col).alias("item")).groupBy("item").count()
    )
    long_baskets = baskets.filter(is_long)
    items = long_baskets.select(
        key, posexplode(sort_array(items_col)).alias("place", "item")
    )
    retained_item = when(
        (col("count") >= min_baskets) | (col("place") < spared), col("item")
    )
    pruned = (
        attach(items, item_counts, ["item"])
        .groupBy(key)
        .agg(collect_list(retained_item).alias(items_col))
    )
    return baskets.filter(~is_long).unionByName(
        long_baskets.drop(items_col).join(pruned, key)
    )


def count_together(
    baskets: DataFrame, first: str, second: str | None = None
) -> DataFrame:
    """Count rows with a in array ``first`` and b in ``second``, as ``item_a, item_b, baskets``.

    Without ``second``, both items come from ``first`` and a sorts before b. The arrays must be
    non-null and contain distinct strings. This is a sparse matrix product using the "stripes"
    pattern: for one item at a time, a task counts co-occurrences over a whole chunk of baskets
    and emits only the partial sums.
    """

    def dictionary_encode(lists):
        items = pc.list_flatten(lists)
        vocab = pc.unique(items).sort()
        return vocab, pc.index_in(items, vocab).to_numpy()

    def count_chunk_pairs(chunk: pa.Table) -> Iterator[pa.Table]:
        vocab_a, items_a = dictionary_encode(chunk[first])
        vocab_b, items_b = (
            dictionary_encode(chunk[second]) if second else (vocab_a, items_a)
        )
        sizes = pc.list_value_length(chunk[second or first]).to_numpy()
        end_offsets = np.cumsum(sizes)
        rows_by_item = pc.list_parent_indices(chunk[first]).to_numpy()[
            np.argsort(items_a)
        ]
        buffer, num_buffered = [], 0
        for item, rows in enumerate(
            np.split(rows_by_item, np.cumsum(np.bincount(items_a))[:-1])
        ):
            row_sizes = sizes[rows]
            positions = np.repeat(
                end_offsets[rows] - np.cumsum(row_sizes), row_sizes
            ) + np.arange(row_sizes.sum())
            cooccurring = items_b[positions]
            if not second:
                cooccurring = cooccurring[cooccurring > item]
            paired_items, counts = np.unique(cooccurring, return_counts=True)
            buffer.append((np.full(len(paired_items), item), paired_items, counts))
            num_buffered += len(paired_items)
            if num_buffered >= PAIRS_PER_BATCH or item >= len(vocab_a) - 1:
                a, b, pair_counts = map(np.concatenate, zip(*buffer))
                pairs = {"item_a": vocab_a.take(a), "item_b": vocab_b.take(b)}
                yield pa.table({**pairs, "baskets": pair_counts})
                buffer, num_buffered = [], 0

    baskets = baskets.select(*filter(None, (first, second)))
    schema = "item_a string, item_b string, baskets bigint"
    partial_counts = combine_in_chunks(
        baskets, count_chunk_pairs, schema, BASKETS_PER_CHUNK, BYTES_PER_CHUNK
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )
