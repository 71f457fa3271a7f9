"""Tests for player ID validation, ID assignment and distinct player counts."""

import pytest
from pyspark.sql.functions import col, lit, when

from deckspark.jobs import players as jobs
from deckspark.jobs import steps
from deckspark.operators import players
from deckspark.sources.tables import open_table
from tests.support import (
    make_df,
    make_line,
    make_timestamp,
    collect_row_counts,
    write_tables,
)


def make_usernames_df(spark, count):
    return make_df(
        spark, "username string", [(f"user{number}",) for number in range(count)]
    )


def test_only_null_ids_are_flagged_taken_when_registry_is_missing(spark, tmp_path):
    source = write_tables(
        tmp_path, id_candidates=[(5, "Ann", "a"), (5, "Ann", "a"), (None, "", "b")]
    )
    assert collect_row_counts(jobs.player_id_check(spark, source), "taken") == {
        (False,): 2,
        (True,): 1,
    }


def test_collisions_are_resolved_until_the_range_is_exactly_full(spark):
    registry_df = make_df(
        spark, "id_registry", [(100, "user0"), (101, None), (7, "far"), (None, "user1")]
    )
    reserved_df = make_df(spark, "player_id bigint", [(102,), (100,), (None,)])
    assigned_df = players.assign_player_ids(
        make_usernames_df(spark, 48), registry_df, reserved_df, range(100, 150)
    )
    assert collect_row_counts(assigned_df, "player_id", "is_new") == {
        (7, False): 1,
        (100, False): 1,
        **{(player_id, True): 1 for player_id in range(103, 150)},
    }


def test_preview_and_assignment_both_skip_ids_used_in_stored_lines(spark, tmp_path):
    candidate_id = (
        players.assign_player_ids(make_usernames_df(spark, 1)).first().player_id
    )
    conflicting_line = make_line("1", 0, "A", player_id=candidate_id)
    source = write_tables(
        tmp_path, id_candidates=[(None, "Ann", "user0")], deck_lines=[conflicting_line]
    )
    for job in steps.assign_player_ids, jobs.player_id_assign:
        assert collect_row_counts(job(spark, source)) == {
            ("user0", 1_000_000_001, True): 1
        }


def test_assignment_raises_when_id_range_is_exhausted(spark):
    registry_df = make_df(spark, "id_registry", [(100, "taken")])
    with pytest.raises(players.AssignmentError, match="are free"):
        players.assign_player_ids(
            make_usernames_df(spark, 10), registry_df, ids=range(100, 110)
        )


def test_assigns_ids_without_registry_and_verifies_uniqueness(spark):
    assigned_df = players.assign_player_ids(make_usernames_df(spark, 3))
    players.verify_assignment(assigned_df)
    assert assigned_df.filter("is_new").count() == 3
    with pytest.raises(players.AssignmentError, match="3 new players were given 1"):
        players.verify_assignment(assigned_df.withColumn("player_id", lit(5)))


def test_rerun_preserves_existing_ids(spark, tmp_path):
    lines = [make_line("1", 0, "A", player_username="bo")]
    output = str(tmp_path / "out")
    source = write_tables(
        tmp_path, id_registry=[(5, "ann")], id_candidates=[], deck_lines=lines
    )
    initial_assignments = set(
        collect_row_counts(
            jobs.player_id_assign(spark, source, output), "player_id", "username"
        )
    )
    write_tables(tmp_path, id_candidates=[(None, None, "cy")])
    rerun_df = jobs.player_id_assign(spark, source, output)
    assert (
        set(collect_row_counts(rerun_df.filter("NOT is_new"), "player_id", "username"))
        == initial_assignments
    )
    assert collect_row_counts(rerun_df.filter("is_new"), "username") == {("cy",): 1}
    registry_df = open_table(spark, f"{output}/id_registry").read()
    assert collect_row_counts(registry_df) == collect_row_counts(
        rerun_df, "player_id", "username"
    )


def test_estimates_beyond_sketch_size_are_accurate_and_ignore_order_and_duplicates(
    spark,
):
    lines_df = spark.range(120_000).select(
        lit("A").alias("card"),
        lit(1).alias("qty"),
        (col("id") % 100_000).cast("string").alias("player_username"),
        when(col("id") < 70_000, make_timestamp())
        .otherwise(make_timestamp(800))
        .alias("submitted_at"),
    )
    estimates = collect_row_counts(
        players.estimate_players_per_card(lines_df.coalesce(1)), "period", "players"
    )
    exact_counts = {"2024-01": 70_000, "2024-02": 50_000, "all": 100_000}
    assert dict(list(estimates)) == pytest.approx(exact_counts, rel=0.04)
    duplicated_df = lines_df.union(lines_df).repartition(7)
    assert (
        collect_row_counts(
            players.estimate_players_per_card(duplicated_df), "period", "players"
        )
        == estimates
    )


def test_name_history_deduplicates_before_sorting(spark, tmp_path, monkeypatch):
    original_with_previous = players.with_previous
    plans = []

    def spy_with_previous(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_with_previous(df, *args)

    monkeypatch.setattr(players, "with_previous", spy_with_previous)
    lines = [
        make_line("1", pos, "A", player_username="u", player_name=name)
        for pos, name in enumerate("CBBC")
    ]
    history_df = jobs.player_name_history(
        spark, write_tables(tmp_path, deck_lines=lines)
    )
    assert collect_row_counts(history_df, "player_name", "valid_to") == {("B", None): 1}
    scan_stage = plans[0].rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage
