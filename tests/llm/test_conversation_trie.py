"""Test the prefix trie against brute-force enumeration. All conversations here are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from math import ceil, log2

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from deckspark.llm import jobs
from deckspark.llm.conversation_trie import build_prefix_trie, add_end_digests
from deckspark.llm.corpus import TABLE_SCHEMAS
from deckspark.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.support import read_test_table, with_conflicting_columns
from tests.support import make_df, collect_row_counts


def reference_trie(conversations):
    """Return the expected ``add_end_digests`` rows, given (role, text) lists keyed by id."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = Counter()
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        stats = len(ids), len(children[node]), leaf_counts[node], saved_tokens[node]
        rows[
            ids[0], len(node), parent, *stats, sha256(terminal_ids.encode()).hexdigest()
        ] += 1
    return rows


def make_turns_df(spark, conversations):
    rows = [
        (n, 3 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, TABLE_SCHEMAS["conversations"], rows)


def test_median_insertion_keeps_tree_balanced():
    rng = random.Random(0)
    sequences = sorted(
        {(n // 50, rng.randrange(9), n) for n in range(5000)} | {(), (7,)}
    )
    tree = TernaryTree(sequences)
    for sequence, end_node in zip(sequences, tree.ends):
        node, sibling_hops = ROOT, 0
        for symbol in sequence:
            node = tree.equal[node]
            while tree.symbol[node] != symbol:
                node = (tree.lower if symbol < tree.symbol[node] else tree.higher)[node]
                sibling_hops += 1
        assert node == end_node and sibling_hops <= ceil(log2(len(sequences)))
    prefixes = {sequence[:depth] for sequence in sequences for depth in range(4)}
    assert sorted(tree.bottom_up()) == list(range(1, len(prefixes)))


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 2**18])
def test_nodes_are_independent_of_shard_size(spark, configure, shard_turns):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(shard_turns > 7).lower()}
    )
    rng = random.Random(shard_turns)
    turns = [
        ("user", "hi"),
        ("user", "héllo"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    turn_lists = [
        rng.choices(turns, [9, 3, 2, 1, 1], k=rng.randrange(7)) for _ in range(400)
    ]
    turn_lists += [turns[:3]] * 200
    conversations = dict(zip(rng.sample(range(-50, 5000), len(turn_lists)), turn_lists))
    conv_ids_df = make_df(
        spark, "conv_id bigint", [(n,) for n in [*conversations, None] * 2]
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, shard_turns=shard_turns
    )
    assert collect_row_counts(add_end_digests(trie)) == reference_trie(conversations)
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] <= shard_turns


def test_handles_edge_case_rows_and_very_long_conversation(spark):
    long_text = "x" * 300_000
    rows = [
        *[
            (1, 5, None, long_text),
            (1, None, "user", None),
            (2, 0, "user", ""),
            (2, 1, "", long_text),
        ],
        *[(3, 0, "user", "")] * 2,
        *[
            (4, 0, "a", "tie"),
            (4, 0, "b", "tie"),
            (5, 9, "b", "tie"),
            (5, 9, "a", "tie"),
        ],
        *((6, turn, "user", "again") for turn in range(5000)),
        (None, 0, "user", "no id"),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["conversations"], rows)
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["digest", "tokens", "salt"], lit("clashing"))
    )
    nodes_df = build_prefix_trie(turns_df, shard_turns=3).nodes
    assert nodes_df.count() == 5006
    assert set(collect_row_counts(nodes_df.filter("conv_id < 6"))) == {
        (1, 0, None, 6, 3, 4, 300_006),
        (1, 1, 1, 3, 2, 2, 300_000),
        (1, 2, 1, 2, 0, 1, 300_000),
        (3, 2, 1, 1, 0, 1, 0),
        (4, 1, 1, 2, 1, 1, 6),
        (4, 2, 4, 2, 0, 1, 3),
    }


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = make_turns_df(spark, {})
    conv_ids_df = make_df(spark, "conv_id bigint", [(10,), (9,)])
    assert add_end_digests(build_prefix_trie(empty_df)).count() == 0
    trie = build_prefix_trie(empty_df, conv_ids_df, shard_turns=1)
    assert collect_row_counts(add_end_digests(trie)) == reference_trie({9: [], 10: []})


def test_saved_tokens_uses_custom_token_count(spark):
    turns_df = make_turns_df(
        spark, {n: [("user", "one two three"), ("assistant", str(n))] for n in (1, 2)}
    )
    nodes_df = build_prefix_trie(turns_df, tokens=size(split("text", " "))).nodes
    assert nodes_df.filter("depth = 0").first().saved_tokens == 3


def test_dataset_nodes_match_reference(spark, data_folders):
    folder = data_folders["sf0.001"]
    conversations = defaultdict(list)
    for row in sorted(
        read_test_table(folder, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = Counter(row[:-1] for row in reference_trie(conversations))
    assert collect_row_counts(jobs.shared_prefixes(spark, folder)) == expected
