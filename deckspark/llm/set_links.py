"""Link sets within candidate groups by exact Jaccard similarity, emitting only spanning edges.

A group that fits in one block is processed in a single task, so each set is shuffled there once.
Larger groups are first pruned of sets that provably have no match. The remaining sets are
hash-partitioned into blocks twice, which connects any dense core. Only sets outside the core are
compared further, and only against blocks containing a set that shares one of their buckets, so
neither cliques nor chains require an all-pairs comparison.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from deckspark.llm.words import run_starts
from deckspark.plans.components import connected_components
from deckspark.plans.joins import attach
from deckspark.plans.staging import (
    repartition_for_write,
    materialize,
    materialize_lookup,
    release,
)

SETS_PER_BLOCK = 1024
# When sizing blocks, a set has weight 1, plus 1 for every ITEMS_PER_SET items.
ITEMS_PER_SET = 512

_MAX_DENSE_CELLS = 2**22


def _intersection_sizes(sizes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the pairwise set intersection sizes as a strictly upper triangular matrix."""
    num_sets = len(sizes)
    order = np.argsort(items, kind="stable")
    items = items[order]
    set_ids = np.repeat(np.arange(num_sets), sizes)[order]
    item_counts = np.diff(run_starts(items), append=len(items))
    intersections = np.zeros((num_sets, num_sets), np.int32)

    is_frequent = item_counts > max(num_sets // 32, 8)
    dense_mask = np.repeat(is_frequent, item_counts)
    rows = set_ids[dense_mask]
    columns = np.repeat(np.arange(is_frequent.sum()), item_counts[is_frequent])
    chunk_width = _MAX_DENSE_CELLS // num_sets
    for first_col in range(0, is_frequent.sum(), chunk_width):
        start, end = np.searchsorted(columns, [first_col, first_col + chunk_width])
        incidence = np.zeros((num_sets, columns[end - 1] - first_col + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - first_col] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)

    indices, offset = np.flatnonzero(~dense_mask), 0
    while len(indices):
        offset += 1
        indices = indices[indices + offset < len(items)]
        indices = indices[items[indices] == items[indices + offset]]
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * num_sets + set_ids[indices + offset],
            np.int32(1),
        )
    return np.triu(intersections, 1)


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Compare all sets within each ``group, tile`` and link each to its component's first node."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        sets = tile["items"].combine_chunks()
        nodes = tile["node"].to_numpy()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        intersections = _intersection_sizes(sizes, sets.flatten().to_numpy())
        adjacency = (100 + percent) * intersections.astype(np.int64) >= percent * (
            sizes[:, None] + sizes
        )
        adjacency |= adjacency.T
        roots = np.arange(len(nodes))
        unvisited = adjacency.any(axis=0)
        while unvisited.any():
            start = unvisited.argmax()
            frontier = np.array([start])
            while len(frontier):
                roots[frontier], unvisited[frontier] = start, False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        non_root = nodes != nodes[roots]
        return pa.table({"node": nodes[non_root], "root": nodes[roots[non_root]]})

    projected_df = tiles.select("group", "tile", "node", "items")
    links_df = projected_df.groupBy("group", "tile").applyInArrow(
        find_spanning_edges, "node long, root long"
    )
    return repartition_for_write(links_df)


def _set_weight(block_sets: int) -> Column:
    return least(1 + floor(F.size("items") / ITEMS_PER_SET), lit(block_sets))


def _block_id(num_blocks_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("node", lit(salt)), col(num_blocks_col))


def _prune_unmatchable_sets(sets_df: DataFrame, percent: int) -> DataFrame:
    """Drop sets that have too many unique items to match any other set in their group."""
    sets_df = sets_df.withColumn("set", xxhash64("node", "items"))
    items_df = sets_df.select("group", "set", explode("items").alias("item"))
    item_counts_df = items_df.groupBy("group", "item").agg(
        F.min("set").alias("set"), count("*").alias("n")
    )
    unique_counts_df = (
        item_counts_df.filter(col("n") == 1)
        .groupBy("set")
        .agg(count("*").alias("private"))
    )
    min_sizes_df = sets_df.groupBy("group").agg(
        F.min(F.size("items")).alias("smallest")
    )
    stats_df = attach(
        sets_df.join(unique_counts_df, "set", "left"), min_sizes_df, ["group"]
    )
    size = F.size("items").cast("long")
    max_overlap = size - coalesce("private", lit(0))
    can_match = (100 + percent) * max_overlap >= percent * (
        size + greatest(max_overlap, "smallest")
    )
    return stats_df.filter(can_match).select("group", "node", "items", "blocks")


def _assign_blocks(
    sets_df: DataFrame, cores_df: DataFrame, block_sets: int
) -> DataFrame:
    """Assign each node a ``block``: negative in its group's largest component, otherwise >= 0."""
    nodes_df = sets_df.select("group", "node", _set_weight(block_sets).alias("weight"))
    nodes_df = nodes_df.join(cores_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components_df = nodes_df.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    groups_df = components_df.groupBy("group").agg(
        F.max(struct("weight", "root"))["root"].alias("core"),
        ceil(F.max("weight") / block_sets).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_sets).alias("outer"),
    )
    block = when(col("root") == col("core"), -1 - _block_id("inner")).otherwise(
        _block_id("outer")
    )
    unresolved_df = attach(
        nodes_df, groups_df.filter(col("outer") > 0), ["group"], "inner"
    )
    return unresolved_df.select("group", "node", block.alias("block"))


def _candidate_tiles(members_df: DataFrame) -> DataFrame:
    """List each node's ``tiles``, pairing its block with every block that shares one of its buckets.

    Pairs of two core blocks are skipped.
    """
    members_df = members_df.select("group", "key", "node", "block")
    own_block = col("block")
    bucket_blocks_df = members_df.groupBy("group", "key").agg(
        collect_set("block").alias("others")
    )
    grouped = attach(members_df, bucket_blocks_df, ["group", "key"]).groupBy(
        "node", "block"
    )
    neighbor_blocks = array_distinct(flatten(collect_set("others")))
    candidate_blocks = F.filter(
        neighbor_blocks, lambda other: greatest(own_block, other) >= 0
    )
    tiles = transform(
        candidate_blocks,
        lambda other: greatest(own_block, other) * 2**32 + least(own_block, other),
    )
    return grouped.agg(tiles.alias("tiles"))


def _large_group_links(
    sets_df: DataFrame, with_bucket_keys: Callable, percent: int, block_sets: int
) -> DataFrame:
    sets_df = materialize(
        repartition_for_write(_prune_unmatchable_sets(sets_df, percent))
    )
    initial_tiles = array(_block_id("blocks"), -1 - _block_id("blocks", 1))
    cores_df = connected_components(
        _tile_links(sets_df.withColumn("tile", explode(initial_tiles)), percent)
    )
    blocks_df = materialize(
        repartition_for_write(_assign_blocks(sets_df, cores_df, block_sets))
    )
    if blocks_df.isEmpty():
        release(sets_df, blocks_df)
        return cores_df
    tiles_df = _candidate_tiles(with_bucket_keys(blocks_df))
    tiled_sets_df = sets_df.join(tiles_df, "node").withColumn("tile", explode("tiles"))
    links_df = materialize(cores_df.union(_tile_links(tiled_sets_df, percent)))
    release(sets_df, cores_df, blocks_df)
    return links_df


def similar_components(
    sets_df: DataFrame,
    with_bucket_keys: Callable[[DataFrame], DataFrame],
    known_links_df: DataFrame,
    percent: int,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the connected components of same-group sets with Jaccard similarity >= ``percent``%.

    ``sets_df`` has the columns ``group``, ``node`` and ``items`` (a non-empty array of distinct
    longs). ``with_bucket_keys`` expands each row into one row per bucket ``key`` of its ``node``;
    similar nodes must share a key. ``known_links_df`` holds node pairs that need no verification.
    """
    sets_df = materialize(sets_df)
    num_blocks = ceil(F.sum(_set_weight(block_sets)) / block_sets).alias("blocks")
    large_groups_df = materialize_lookup(
        sets_df.groupBy("group").agg(num_blocks).filter(col("blocks") > 1)
    )
    small_group_sets_df, large_group_sets_df = (
        attach(sets_df, large_groups_df, ["group"], how)
        for how in ("left_anti", "inner")
    )
    staged_dfs = [sets_df, large_groups_df]
    links_df = _tile_links(small_group_sets_df.withColumn("tile", lit(0)), percent)
    if not large_groups_df.isEmpty():
        staged_dfs.append(
            _large_group_links(
                large_group_sets_df, with_bucket_keys, percent, block_sets
            )
        )
        links_df = links_df.union(staged_dfs[-1])
    components_df = connected_components(links_df.union(known_links_df))
    release(*staged_dfs)
    return components_df
