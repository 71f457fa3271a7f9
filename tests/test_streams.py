"""Tests that streams match their batch results regardless of batching, duplicates and restarts."""

import os
import time

import pytest

from deckspark.cli import JOBS
from deckspark.sources import decklists
from deckspark.sources.tables import open_table
from deckspark.streaming import decks
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    make_line,
    make_timestamp,
    render_page,
    make_report,
    collect_row_counts,
    render_section,
    write_tables,
)

# Stream name -> (input tables, number of table writes per micro-batch).
STREAMS = {
    "stream_page_ingest": (["deck_pages"], 2),
    "stream_csv_card_totals": (["decklist_files"], 2),
    "stream_daily_top_cards": (["deck_lines"], 3),
    "stream_current_deck_texts": (["deck_lines"], 2),
    "stream_live_standings": (["match_reports"], 2),
    "stream_result_codes_hourly": (["match_reports"], 1),
    "stream_missing_decks": (["match_reports", "deck_lines"], 1),
}


def backdate(files, days=30):
    for file in files:
        os.utime(file, (time.time() - days * 86_400,) * 2)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_and_processes_month_old_files(
    spark, tmp_path, stop_at_write, name
):
    (input_names, writes_per_batch), tables = STREAMS[name], generate_edge_case_tables(
        seed=2
    )
    output = str(tmp_path / "out")

    def write_input_chunk(chunk_index):
        return write_tables(
            tmp_path, **{table: tables[table][chunk_index::3] for table in input_names}
        )

    write_input_chunk(0)
    with stop_at_write(2 * writes_per_batch):
        JOBS[name](spark, write_input_chunk(1), output, files_per_batch=1)
    existing_files = set(tmp_path.glob("*.parquet/*"))
    source = write_input_chunk(2)
    backdate(set(tmp_path.glob("*.parquet/*")) - existing_files)
    assert_matches_reference_sql(
        JOBS[name](spark, source, output, files_per_batch=1), source, name
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(spark, tmp_path):
    job = JOBS["stream_result_codes_hourly"]
    output = tmp_path / "out"
    first, second = (
        make_report(number, number, "Ann", "Bo", "Ann won") for number in (1, 2)
    )
    job(spark, write_tables(tmp_path, match_reports=[first]), str(output))
    for commit_file in output.glob("*/_checkpoint/commits/*"):
        commit_file.unlink()
    counts_df = job(
        spark, write_tables(tmp_path, match_reports=[first, second]), str(output)
    )
    assert collect_row_counts(counts_df, "reports", "tournament_count") == {(2, 1): 1}


def test_aggregated_decks_are_merged_without_explode(spark, tmp_path, monkeypatch):
    original_materialize = decks.materialized_for_block
    plans = []

    def materialize_spy(df, session):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, session)

    monkeypatch.setattr(decks, "materialized_for_block", materialize_spy)
    line_e, line_o, line_f = (
        make_line("1", pos, card, player_username="u") for pos, card in enumerate("EOF")
    )
    for lines in [line_e, line_o], [line_o, line_f]:
        source = write_tables(tmp_path, deck_lines=lines)
        texts_df = decks.stream_current_deck_texts(spark, source, str(tmp_path / "out"))
    assert collect_row_counts(texts_df, "deck_text") == {
        ("1 E\n1 F\n1 O\n\nSideboard\n",): 1
    }
    assert "Exchange" not in plans[0] and "explode" not in plans[1]


def test_daily_totals_shuffle_only_decks_with_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_distinct = dataframe_cls.distinct

    def distinct_spy(df):
        if "qty" in df.columns:
            row_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(dataframe_cls, "distinct", distinct_spy)
    lines = [make_line(str(deck_id), 0, "Elm", 2) for deck_id in (0, *range(50))]
    top_cards_df = decks.stream_daily_top_cards(
        spark, write_tables(tmp_path, deck_lines=lines)
    )
    assert collect_row_counts(top_cards_df, "card", "total") == {("Elm", 100): 1}
    assert row_counts == [2]


def test_correction_removes_players_left_without_a_match(spark, tmp_path):
    job = JOBS["stream_live_standings"]
    output = str(tmp_path / "out")
    job(
        spark,
        write_tables(
            tmp_path, match_reports=[make_report(1, 1, "Ann", "Bo", "Ann won")]
        ),
        output,
    )
    correction = make_report(2, 1, "Bo", "", "Bo was awarded a bye")
    standings_df = job(
        spark, write_tables(tmp_path, match_reports=[correction]), output
    )
    assert collect_row_counts(standings_df) == {("1", "Bo", 0, 0, 0, 1, 3, False): 1}


def test_late_arriving_deck_submitted_on_time_retracts_alert(spark, tmp_path):
    job = JOBS["stream_missing_decks"]
    output = str(tmp_path / "out")
    source = write_tables(
        tmp_path, match_reports=[make_report(1, 1, "Ann", "Bo", "")], deck_lines=[]
    )
    assert collect_row_counts(job(spark, source, output), "status") == {("missing",): 2}
    lines = [
        make_line(name, 0, "A", player_name=name, submitted_at=make_timestamp(hour))
        for hour, name in enumerate(["Ann", "Bo"])
    ]
    write_tables(tmp_path, deck_lines=lines)
    assert collect_row_counts(job(spark, source, output), "player", "status") == {
        ("Bo", "late"): 1
    }


@pytest.mark.parametrize("largest_whole_file", [10, decklists.LARGEST_WHOLE_FILE])
def test_stream_ingests_new_csv_files_from_directory(
    spark, tmp_path, monkeypatch, largest_whole_file
):
    monkeypatch.setattr(decklists, "LARGEST_WHOLE_FILE", largest_whole_file)
    job = JOBS["stream_csv_card_totals"]
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "Card,Sideboard,Companion,Player_Name\nA,0,0,x\nshort\n"
    )
    job(spark, str(input_dir), output)
    (input_dir / "b.csv").write_text(
        "Player_Name,Companion,Sideboard,Card\nx,0,1,A\nx,0,1,A\n"
    )
    (input_dir / "c.csv").touch()
    backdate([input_dir / "b.csv"])
    totals_df = job(spark, str(input_dir), output)
    assert sorted(collect_row_counts(totals_df)) == [
        ("all", "A", 3),
        ("main", "A", 1),
        ("sideboard", "A", 2),
    ]
    quarantine_df = open_table(spark, f"{output}/live_decklist_quarantine").read()
    expected = {("a.csv", "field_count"): 1, ("c.csv", "empty_file"): 1}
    assert collect_row_counts(quarantine_df, "file_name", "reason") == expected


def test_refetch_under_new_path_replaces_deck_and_late_page_is_ingested(
    spark, tmp_path
):
    job = JOBS["stream_page_ingest"]
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")

    def write_page(path, days_ago, *cards):
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_text(
            render_page(render_section("Main", 0, *((1, card) for card in cards)))
        )
        backdate([input_dir / path], days_ago)

    write_page("first/1.html", 1, "Old", "Older")
    job(spark, str(input_dir), output)
    write_page("second/1.html", 0, "New")
    write_page("second/2.html", 30, "Late")
    lines_df = job(spark, str(input_dir), output)
    assert collect_row_counts(lines_df, "deck_id", "card") == {
        ("1", "New"): 1,
        ("2", "Late"): 1,
    }
