"""Cluster sets into families by their rare items (prefix filtering), never splitting a similar pair.

Items are ordered by frequency, rarest first. If two sets have similarity at least t, the suffix
starting at their rarest shared item covers at least a fraction t of each set. It is therefore enough
to link each set to one representative set for every item in its prefix. Boilerplate sorts last and
creates no edges, unless a text has almost no words of its own.

Sets are hash-partitioned into blocks and items into shards, both of fixed size. Each block sends
its partial aggregates to each shard as three arrays and receives the totals, so an item present in
every set is shuffled once per block rather than once per set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, xxhash64

from deckspark.llm.words import mix64, counts_to_offsets, run_starts
from deckspark.plans.components import connected_components

ITEMS_PER_BLOCK = 2**18

_ITEM_STATS_COLUMNS = ("items", "counts", "holders")
_ITEM_STATS_SCHEMA = "block long, " + ", ".join(
    f"{name} array<long>" for name in _ITEM_STATS_COLUMNS
)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _get_list_lengths(table: pa.Table) -> np.ndarray:
    return table["items"].combine_chunks().value_lengths().to_numpy().astype(np.int64)


def _to_list_arrays(
    offsets: np.ndarray, stats: tuple, indices: np.ndarray
) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets, values[indices])
        for name, values in zip(_ITEM_STATS_COLUMNS, stats)
    }


def _aggregate_items(
    items: np.ndarray, counts, set_ids: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """Return the distinct items with their total counts and minimum set ids, and the inverse index."""
    unique_items, first_indices, inverse = np.unique(
        items, return_index=True, return_inverse=True
    )
    totals = np.zeros(len(unique_items), np.int64)
    min_set_ids = set_ids[first_indices]
    np.add.at(totals, inverse, counts)
    np.minimum.at(min_set_ids, inverse, set_ids)
    return (unique_items, totals, min_set_ids), inverse


def _compute_block_stats(blocked_sets: DataFrame, num_shards: int) -> DataFrame:
    """Compute each item's frequency and minimum set id, with one row per ``block`` and ``shard``."""

    def aggregate_block(block: pa.Table) -> pa.Table:
        nodes = np.repeat(block["node"].to_numpy(), _get_list_lengths(block))
        stats, _ = _aggregate_items(_flatten_column(block, "items"), 1, nodes)
        shard_ids = (mix64(stats[0].astype(np.uint64)) % np.uint64(num_shards)).astype(
            np.int64
        )
        order = np.argsort(shard_ids)
        starts = run_starts(shard_ids[order])
        block_ids = np.full(len(starts), block["block"][0].as_py())
        list_columns = _to_list_arrays(np.append(starts, len(order)), stats, order)
        return pa.table(
            {"block": block_ids, **list_columns, "shard": shard_ids[order[starts]]}
        )

    return blocked_sets.groupBy("block").applyInArrow(
        aggregate_block, f"{_ITEM_STATS_SCHEMA}, shard long"
    )


def _merge_block_stats(block_stats: DataFrame) -> DataFrame:
    """Replace each row's per-block stats with global ones, dropping items found in only one set."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        stats, inverse = _aggregate_items(
            *(_flatten_column(shard, name) for name in _ITEM_STATS_COLUMNS)
        )
        is_shared = stats[1][inverse] > 1
        offsets = counts_to_offsets(is_shared)[
            counts_to_offsets(_get_list_lengths(shard))
        ]
        return pa.table(
            {
                "block": shard["block"],
                **_to_list_arrays(offsets, stats, inverse[is_shared]),
            }
        )

    return block_stats.groupBy("shard").applyInArrow(merge_shard, _ITEM_STATS_SCHEMA)


def _build_prefix_edges(
    blocked_sets: DataFrame, global_stats: DataFrame, threshold_pct: int
) -> DataFrame:
    """Link each ``node`` to the minimum set id (``holder``) of every shared item in its prefix."""

    def build_block_edges(block: pa.Table, stats: pa.Table) -> pa.Table:
        shared_items, counts, min_set_ids = (
            _flatten_column(stats, name) for name in _ITEM_STATS_COLUMNS
        )
        items = _flatten_column(block, "items")
        set_sizes = _get_list_lengths(block)
        is_shared = np.isin(items, shared_items)
        item_order = np.argsort(shared_items)
        stat_indices = item_order[
            np.searchsorted(shared_items[item_order], items[is_shared])
        ]
        row_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)[is_shared]
        # Break frequency ties by minimum set id, so that a prefix links to few distinct sets.
        stat_indices = stat_indices[
            np.lexsort(
                (
                    shared_items[stat_indices],
                    min_set_ids[stat_indices],
                    counts[stat_indices],
                    row_indices,
                )
            )
        ]
        suffix_lengths = np.searchsorted(row_indices, row_indices, "right") - np.arange(
            len(row_indices)
        )
        in_prefix = 100 * suffix_lengths >= threshold_pct * set_sizes[row_indices]
        nodes = block["node"].to_numpy()[row_indices[in_prefix]]
        edges = pa.table(
            {"node": nodes, "holder": min_set_ids[stat_indices[in_prefix]]}
        )
        return edges.group_by(edges.column_names, use_threads=False).aggregate([])

    cogrouped = blocked_sets.groupBy("block").cogroup(global_stats.groupBy("block"))
    return cogrouped.applyInArrow(build_block_edges, "node long, holder long")


def cluster_by_rare_items(
    sets: DataFrame, threshold_pct: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return ``connected_components`` that keep sets at least ``threshold_pct``% similar together.

    ``sets`` has ``node`` and ``items``, an array of distinct longs, and is scanned more than once.
    There are no pairwise comparisons, so the cost scales with the number of items.
    ``items_per_block`` bounds task memory and does not affect the result.
    """
    num_blocks = 1 + (sets.agg(F.sum(size("items"))).first()[0] or 0) // items_per_block
    block_id = pmod(xxhash64("node", "items"), lit(num_blocks)).alias("block")
    blocked_sets = sets.filter(size("items") > 0).select(block_id, "node", "items")
    return connected_components(
        _build_prefix_edges(
            blocked_sets,
            _merge_block_stats(_compute_block_stats(blocked_sets, num_blocks)),
            threshold_pct,
        )
    )
