"""Build a trie of shared conversation prefixes to measure what a prefix cache would save.

Turns are hashed at scan time and dictionary-encoded, so no text is shuffled. The turn id sequences
are range-partitioned into sorted shards of bounded size, which also spreads out large groups of
identical conversations. Each shard builds a ternary search tree and aggregates its nodes.

Because the input is sorted, only nodes on the path to a shard's first or last conversation can also
appear in another shard. Spark merges only these boundary nodes; all others are already final.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from deckspark.llm.ternary_tree import ROOT, TernaryTree
from deckspark.llm.words import counts_to_offsets
from deckspark.plans.joins import attach
from deckspark.plans.staging import materialize, materialize_lookup, release
from deckspark.session import low_resource_usage

TURNS_PER_SHARD = 2**18
NODE_KEY = ("conv_id", "depth")
SUBTREE_STATS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# ``side`` marks whether a node is on the path to its shard's first or last conversation, or both.
_INNER, _FIRST, _LAST, _BOTH = range(4)
_SHARD_NODES_SCHEMA = (
    "shard long, side long, path binary, parent_path binary, tokens long, conv_id long, depth long,"
    " parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " conv_ids array<long>"
)
_DIGESTS_PER_BATCH = 2**14


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and in ``ends`` the conversations that terminate at each node.

    A node is keyed by ``depth`` and ``conv_id``, the smallest id among the conversations with that
    prefix. It has ``parent_conv_id`` (null for the root), ``n_convs`` and ``n_children``.
    ``n_leaves`` and ``saved_tokens`` cover its subtree, including the node itself. Each node saves
    the tokens of its last turn for all but one of its conversations.

    ``ends`` holds the node key and ``conv_ids`` in ascending order. A large group of identical
    conversations spans several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def _add_turn_ids(hashed_turns: DataFrame) -> DataFrame:
    """Dictionary-encode each row's ``digest`` as ``turn_id``, materializing the dictionary first.

    The join is salted to avoid skew: the dictionary has one entry per salt a turn occurs with, so
    a hot key, such as a greeting that opens a third of all conversations, spreads across all tasks.
    """
    num_salts = int(hashed_turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = hashed_turns.withColumn("salt", pmod(F.hash("conv_id", "turn"), num_salts))
    entries = salted.groupBy("digest").agg(collect_set("salt").alias("salts"))
    with_ids = entries.withColumn("turn_id", monotonically_increasing_id())
    dictionary = with_ids.select("digest", explode("salts").alias("salt"), "turn_id")
    return attach(
        salted, materialize_lookup(dictionary, 96), ["digest", "salt"], "inner"
    )


def _build_turn_sequences(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return one row per ``conv_id`` with its ordered ``turn_ids`` and their ``tokens``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    serialized = concat_ws(":", octet_length(role), role, text)
    hashed_turns = materialize(
        turns.filter(col("conv_id").isNotNull()).select(
            col("conv_id").cast("long"),
            "turn",
            unhex(sha2(serialized, 256)).alias("digest"),
            zeroifnull(tokens).cast("long").alias("tokens"),
        )
    )
    step = struct("turn", substring("digest", 1, 8).alias("tie"), "turn_id", "tokens")
    steps = _add_turn_ids(hashed_turns).select("conv_id", step.alias("step"))
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna()
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    grouped = steps.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    columns = col("steps.turn_id").alias("turn_ids"), col("steps.tokens").alias(
        "tokens"
    )
    sequences = materialize(grouped.select("conv_id", *columns))
    release(hashed_turns)
    return sequences


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's conversations into contiguous shards of about ``shard_turns`` turns."""

    def iter_slices():
        total = 0
        for batch in batches:
            offsets = total + counts_to_offsets(
                batch["turn_ids"].value_lengths().to_numpy() + 1
            )
            total, (shard_ids, starts) = offsets[-1], np.unique(
                offsets[:-1] // shard_turns, True
            )
            for shard_id, start, end in zip(
                shard_ids, starts, [*starts[1:], len(batch)]
            ):
                yield shard_id, batch[start:end]

    for _, shard_slices in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in shard_slices])


def _aggregate_subtrees(
    tree: TernaryTree, tokens: list, end_counts: list, min_ids: list
) -> dict[str, list]:
    """Compute subtree stats from the count and minimum id of conversations ending at each node."""
    n_convs, n_children, n_leaves, saved_tokens = end_counts, *(
        [0] * len(tokens) for _ in range(3)
    )
    for node in tree.bottom_up():
        parent = tree.parent[node]
        n_leaves[node] += not n_children[node]
        saved_tokens[node] += (n_convs[node] - 1) * tokens[node]
        min_ids[parent] = min(min_ids[parent], min_ids[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    n_leaves[ROOT] += not n_children[ROOT]
    parent_ids = [None, *(min_ids[parent] for parent in tree.parent[1:])]
    key_columns = {
        "conv_id": min_ids,
        "depth": tree.depth,
        "parent_conv_id": parent_ids,
    }
    return key_columns | dict(
        zip(SUBTREE_STATS, (n_convs, n_children, n_leaves, saved_tokens))
    )


def _find_boundary_nodes(tree: TernaryTree) -> tuple[np.ndarray, pa.Array]:
    """Return each node's side and, for boundary nodes, a shard-independent hash of its turn ids."""
    sides = np.full(len(tree.symbol), _INNER)
    paths = [None] * len(tree.symbol)
    for side, end_node in (_FIRST, tree.ends[0]), (_LAST, tree.ends[-1]):
        hasher = hashlib.sha256()
        for node in reversed(tree.path_to(end_node)):
            hasher.update(b"%d," % tree.symbol[node])
            sides[node], paths[node] = sides[node] | side, hasher.digest()
    return sides, pa.array(paths, pa.binary())


def _build_shard_trie(shard_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie for one shard, which must be sorted by ``turn_ids`` and then ``conv_id``."""
    runs = [
        (sequence, len(list(run)))
        for sequence, run in groupby(batch["turn_ids"].to_pylist())
    ]
    sequences, run_lengths = zip(*runs)
    tree = TernaryTree(sequences)
    run_offsets = counts_to_offsets(np.array(run_lengths))
    num_nodes = len(tree.symbol)
    depths = np.array(tree.depth)

    row_offsets = counts_to_offsets(batch["tokens"].value_lengths().to_numpy())
    token_indices = (row_offsets[run_offsets[tree.inserted_by]] + depths) * (depths > 0)
    tokens = np.append(0, batch["tokens"].flatten().to_numpy())[token_indices]
    end_counts = np.zeros(num_nodes, np.int64)
    min_ids = np.full(num_nodes, np.iinfo(np.int64).max)
    end_counts[tree.ends], min_ids[tree.ends] = (
        run_lengths,
        batch["conv_id"].to_numpy()[run_offsets[:-1]],
    )
    stats = _aggregate_subtrees(
        tree, tokens.tolist(), end_counts.tolist(), min_ids.tolist()
    )

    node_order = np.argsort(np.repeat(tree.ends, run_lengths), kind="stable")
    sides, paths = _find_boundary_nodes(tree)
    return pa.record_batch(
        {
            "shard": np.full(num_nodes, shard_id),
            "side": sides,
            "path": paths,
            "parent_path": paths.take(
                pa.array(np.array(tree.parent), mask=depths == 0)
            ),
            "tokens": tokens,
            **{name: pa.array(values, pa.int64()) for name, values in stats.items()},
            "conv_ids": pa.ListArray.from_arrays(
                counts_to_offsets(end_counts), batch["conv_id"].take(node_order)
            ),
        }
    )


def _merged(boundary: DataFrame) -> DataFrame:
    """Merge the shards' boundary nodes into one row per ``path``.

    Shards count their nodes independently, so plain sums are wrong when a node duplicates one in an
    earlier shard: its parent counts an extra child, and the tokens saved by its first conversation
    are missed. A shard's leaf also must not count if it is a duplicate or has children elsewhere.
    """
    path_stats = boundary.groupBy("path").agg(
        F.min("shard").alias("owner"), F.max("n_children").alias("most_children")
    )
    is_duplicate = col("shard") != col("owner")
    is_false_leaf = (col("n_children") == 0) & (
        is_duplicate | (col("most_children") > 0)
    )
    bottom_up = Window.partitionBy("shard").orderBy(desc("depth"))
    children_window = bottom_up.rangeBetween(-1, -1)
    subtree_window = bottom_up

    def sum_over_branch(value: Column, window: WindowSpec = subtree_window) -> Column:
        """Sum over the window on the node's own branch. A shard's boundary forks at most once."""
        total = F.sum(value).over(window)
        for side in _FIRST, _LAST:
            on_side = col("side") == side
            total = when(on_side, F.sum(when(on_side, value)).over(window)).otherwise(
                total
            )
        return zeroifnull(total)

    corrected = attach(boundary, path_stats, ["path"]).withColumns(
        {
            "n_children": col("n_children")
            - sum_over_branch(is_duplicate.cast("long"), children_window),
            "n_leaves": col("n_leaves") - sum_over_branch(is_false_leaf.cast("long")),
            "saved_tokens": col("saved_tokens")
            + sum_over_branch(is_duplicate.cast("long") * col("tokens")),
        }
    )
    sums = (F.sum(name).alias(name) for name in SUBTREE_STATS)
    return corrected.groupBy("path", "parent_path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the prefix trie of all conversations from rows of ``conv_id, turn, role, text``.

    Each node is a distinct prefix of turns, compared by role and text; the root is the empty prefix.
    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root.
    ``tokens`` gives a turn's size and must be the same for identical turns. It defaults to the
    text's length in UTF-8 bytes.

    A null role or text is treated as empty, and text is never truncated. Turns are ordered by
    ``turn``, nulls first, with ties broken by content hash; duplicate rows count as separate turns.
    Rows with a null ``conv_id`` and any extra columns are ignored. With no conversations, the trie
    is empty and has no root. ``shard_turns`` bounds task memory, apart from a single conversation's
    ids, and does not affect the result.
    """

    def build_shard_tries(batches):
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(_split_into_shards(batches, shard_turns)):
            yield _build_shard_trie(partition_id << 32 | shard_index, shard)

    with low_resource_usage(turns.sparkSession):
        token_count = octet_length("text") if tokens is None else tokens
        sequences = _build_turn_sequences(turns, conversations, token_count)
        sort_keys = ["turn_ids", "conv_id"]
        sorted_sequences = sequences.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shard_nodes = materialize(
            sorted_sequences.mapInArrow(build_shard_tries, _SHARD_NODES_SCHEMA)
        )
        inner = shard_nodes.filter(col("side") == _INNER)
        boundary = shard_nodes.filter(col("side") != _INNER)
        merged = materialize(_merged(boundary.drop("conv_ids")))
        # Key the lookup by shard so the root is not a hot key; most conversations branch off there.
        boundary_ids = attach(
            boundary.select("shard", "path"), merged.select("path", "conv_id"), ["path"]
        )
        id_lookup = materialize_lookup(boundary_ids, 96)
    release(sequences)

    parent_renames = {"path": "parent_path", "conv_id": "merged_parent"}
    parents = merged.select(*parent_renames).withColumnsRenamed(parent_renames)
    nodes = attach(
        inner, id_lookup.withColumnsRenamed(parent_renames), ["shard", "parent_path"]
    )
    nodes = nodes.unionByName(
        attach(merged, parents, ["parent_path"]), allowMissingColumns=True
    )
    parent_id = coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id")
    ends = inner.unionByName(
        attach(boundary.drop("conv_id"), id_lookup, ["shard", "path"])
    )
    return PrefixTrie(
        nodes.select(*NODE_KEY, parent_id, *SUBTREE_STATS),
        ends.filter(size("conv_ids") > 0).select(*NODE_KEY, "conv_ids"),
    )


def add_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the conversation ids ending at each node.

    The ids are hashed in ascending order, comma-separated. Rows are streamed through the hash, so
    a node's full id list is never held in memory.
    """

    def iter_rows(batches):
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in (*NODE_KEY, "ids")))

    def iter_digests(batches):
        for node_key, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            hasher = hashlib.sha256()
            for i, (_, _, ids) in enumerate(rows):
                hasher.update(("," * (i > 0) + ids).encode())
            yield dict(zip(NODE_KEY, node_key), ends_sha256=hasher.hexdigest())

    def hash_partition(batches):
        rows = iter_digests(batches)
        while batch := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    sorted_ends = trie.ends.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, col("conv_ids")[0]
    )
    serialized = sorted_ends.select(*NODE_KEY, array_join("conv_ids", ",").alias("ids"))
    digests = serialized.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    joined = trie.nodes.join(digests, list(NODE_KEY), "left")
    return joined.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
