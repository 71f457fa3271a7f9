"""Tests for shared query patterns: correctness under key skew and expected physical plans."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, zeroifnull

from deckspark.cli import JOBS
from deckspark.plans import cooccurrence, joins, staging
from deckspark.plans.components import connected_components
from deckspark.plans.joins import attach, join_sparse_lookup
from deckspark.plans.ordered import (
    with_preceding_max,
    with_previous,
    with_preceding_sum,
)
from deckspark.plans.ranking import with_rank
from tests import expectations
from tests.support import make_df, collect_row_counts

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame: about 50% hot key, 25% null keys and mostly null values."""
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(30))]),
            turn,
            rng.randrange(-3, 9) if rng.random() < 0.04 else None,
        )
        for turn in range(600)
    ]
    return make_df(spark, "key string, turn int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_partitioned_running_aggregates_match_window_functions(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_df = with_previous(skewed, keys, ["turn"], "value", "found")
    assert collect_row_counts(previous_df) == collect_row_counts(
        skewed.select("*", last("value", True).over(preceding_window))
    )
    sum_df = with_preceding_sum(skewed, keys, ["turn"], col("value"), "found")
    assert collect_row_counts(sum_df) == collect_row_counts(
        skewed.select("*", zeroifnull(F.sum("value").over(preceding_window)))
    )
    max_df = with_preceding_max(skewed, keys, ["turn"], "value", "found")
    assert collect_row_counts(max_df) == collect_row_counts(
        skewed.select("*", F.max("value").over(preceding_window))
    )


def test_with_rank_matches_window_rank_on_ties(skewed):
    scores_df = skewed.filter("key IS NOT NULL").selectExpr(
        "key", "turn % 7 AS a", "turn % 11 AS b"
    )
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("a"), desc("b")))
    ranked_df = with_rank(scores_df, ["key"], ["a", "b"])
    assert collect_row_counts(ranked_df) == collect_row_counts(
        scores_df.select("*", rank)
    )


def test_skew_join_applies_with_upstream_and_downstream_aggregates(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    result_df = (
        attach(df, df.groupBy("key").count(), ["key"]).groupBy("key").sum("id", "count")
    )
    assert len(result_df.collect()) == 60_001
    assert "SortMergeJoin(skew=true)" in get_executed_plan(result_df)


@pytest.mark.parametrize("size", ["broadcast", "sieved", "shuffled"])
def test_sparse_join_matches_plain_join_for_every_strategy(
    spark, configure, monkeypatch, size
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # A Bloom filter this small produces many false positives.
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    if size != "broadcast":
        monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", -1)
    if size == "shuffled":
        monkeypatch.setattr(joins, "MOST_SIEVED_KEYS", 0)
    left_df = spark.range(400).selectExpr(
        "id", "int(nullif(id % 200, 0)) AS a", "id % 2 AS b"
    )
    right_df = spark.range(60).selectExpr(
        "nullif(id % 50 * 3, 0) AS a", "1L AS b", "id AS value"
    )
    lookup = staging.materialize_lookup(right_df)
    for how in ("left", "inner", "left_semi", "left_anti"):
        result_df = join_sparse_lookup(left_df, lookup, "ab", how)
        expected_df = left_df.join(right_df, ["a", "b"], how)
        assert result_df.columns[:3] == left_df.columns and len(
            result_df.columns
        ) == len(expected_df.columns)
        assert collect_row_counts(result_df) == collect_row_counts(
            expected_df, *result_df.columns
        )


def test_sparse_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", -1)
    join_inputs = []
    monkeypatch.setattr(joins, "attach", lambda df, *args: join_inputs.append(df) or df)
    lookup = staging.materialize_lookup(spark.range(0, 100_000, 100))
    join_sparse_lookup(spark.range(100_000), lookup, ["id"], "left_anti")
    assert 1000 <= join_inputs[0].count() <= 1020


def test_connected_components_of_chain_star_and_random_edges_across_partitions(
    spark, configure
):
    configure({**MANY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "5"})
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 500)),
        (998, 998),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)]
    expected = expectations.find_components(range(1000), edges)
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_row_counts(components_df) == {
        (n, min(component)): 1
        for n, component in expected.items()
        if n != min(component)
    }


def test_connected_components_with_edges_exceeding_combiner_limit(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99))]
    components_df = connected_components(
        make_df(spark, "a int, b int", edges), combiner_edges=10
    )
    assert collect_row_counts(components_df) == {
        (n, n // 50 * 50): 1 for n in (*range(1, 40), *range(51, 100))
    }


def test_counts_cooccurrences_across_multiple_chunks(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(cooccurrence, "BASKETS_PER_CHUNK", 20)
    rng = random.Random(3)
    items = ["a", "B", "", "é", "Ｚ", "🎲", "z"]
    rows = [([], [])] * 30
    rows += [
        tuple(rng.sample(items, rng.randrange(6)) for _ in "xy") for _ in range(90)
    ]
    baskets_df = make_df(spark, "x array<string>, y array<string>", rows).coalesce(1)
    within_counts = Counter((a, b) for x, _ in rows for a in x for b in x if a < b)
    cross_counts = Counter((a, b) for x, y in rows for a in x for b in y)
    for columns, expected in (("x", within_counts), ("xy", cross_counts)):
        counts_df = cooccurrence.count_together(baskets_df, *columns)
        assert collect_row_counts(counts_df) == {
            (*pair, count): 1 for pair, count in expected.items()
        }


def test_cooccurrence_bounds_chunk_bytes_for_wide_baskets(
    spark, configure, monkeypatch
):
    def combine_in_checked_chunks(df, combine, *limits):
        def combine_with_size_check(chunk):
            if chunk.nbytes > 20_000:
                raise MemoryError(f"a chunk of {chunk.nbytes} bytes")
            return combine(chunk)

        return staging.combine_in_chunks(df, combine_with_size_check, *limits)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(cooccurrence, "BYTES_PER_CHUNK", 10_000)
    monkeypatch.setattr(cooccurrence, "combine_in_chunks", combine_in_checked_chunks)
    pair = ["a" * 500, "b" * 500]
    baskets_df = make_df(spark, "x array<string>", [(pair,)] * 100).coalesce(1)
    assert collect_row_counts(cooccurrence.count_together(baskets_df, "x")) == {
        (*pair, 100): 1
    }


def test_pages_are_scanned_matched_and_decoded_once(spark, data_folders, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_executed_plan(JOBS["page_card_report"](spark, data_folders["sf0.001"]))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert (
        plan.count("regexp_extract_all(page") == plan.count("regexp_extract(page") == 2
    )


def test_top_cards_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, data_folders, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        JOBS["top_sideboard_cards"](spark, data_folders["sf0.001"])
    )
    assert "TakeOrderedAndProject" in plan and "player_name" not in plan
    assert "EqualTo(sideboard,1)" in plan and "GreaterThan(qty,0)" in plan


@pytest.mark.parametrize(
    "job", ["top_cards_per_tournament", "head_to_head", "page_sections"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_folders, job):
    plan_lines = get_executed_plan(
        JOBS[job](spark, data_folders["sf0.001"])
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_repartitions_to_one_file_per_core_only_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    df = session.range(0, 1000, 1, 5 * cores)
    session.conf.set("spark.sql.shuffle.partitions", cores)
    assert staging.repartition_for_write(df) is df
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    written_df = staging.materialize(staging.repartition_for_write(df))
    assert len(written_df.inputFiles()) == cores
    assert collect_row_counts(written_df) == collect_row_counts(df)
