"""Tests for result codes, match log upserts, point-in-time deck joins and ratings."""

import pytest

from deckspark.jobs import matches as jobs
from deckspark.operators import matches, ratings
from tests import expectations
from tests.support import (
    connect_duckdb,
    make_df,
    make_line,
    make_timestamp,
    make_report,
    collect_row_counts,
    write_tables,
)


def test_result_codes(spark):
    cases = [
        ("Ann", "Bo", "Ann won 2-1-0", 1),
        ("Ann", "Bo", "Bo won 2-0-0", 2),
        ("Ann", "Bo", "Ann and Bo 0-0-3", 3),
        ("Ann", "", "Ann was awarded a bye 0-0-3", 4),
        ("Ann", "", "Ann won 2-0-0", 1),
        ("Anna", "Ann", "Anna won 2-0-0", 2),
        ("A.n", "%", "Ann won 2-0-1", -9),
        ("Ann", "Bo", "1-1-1 Draw", -9),
        ("Ann", "Bo", "ann won 2-0-0", -9),
        ("Ann", "Bo", None, -9),
    ]
    df = make_df(
        spark, "player_1 string, player_2 string, result_text string, code int", cases
    )
    assert (
        matches.classify_results(df).filter("NOT result_code <=> code").collect() == []
    )


def test_match_log_upsert_keeps_latest_report_across_batches_and_interruptions(
    spark, tmp_path, stop_at_write
):
    output = str(tmp_path / "out")
    corrected = make_report(5, 1, "Ann", "Bo", "Bo won", hours=2)
    first_batch = [
        corrected,
        make_report(6, 2, "Cy", "Di", "Cy won"),
        make_report(9, 3, "Ed", "Flo", "Ed won"),
    ]
    late_batch = [
        corrected,
        make_report(7, 1, "Ann", "Bo", "Ann won", hours=1),
        make_report(8, 2, "Cy", "Di", ""),
    ]
    jobs.match_log_upsert(
        spark, write_tables(tmp_path / "1", match_reports=first_batch), output
    )
    late_source = write_tables(tmp_path / "2", match_reports=late_batch)
    with stop_at_write(2):
        jobs.match_log_upsert(spark, late_source, output)
    for _ in range(2):
        log_df = jobs.match_log_upsert(spark, late_source, output)
        assert collect_row_counts(log_df, "match_id", "result_code", "reports") == {
            (1, 2, 2): 1,
            (2, -9, 2): 1,
            (3, 1, 1): 1,
        }


def test_match_joins_latest_deck_as_of_match_time(spark, tmp_path):
    submission_hours = {"9": 1, "10": 1, "later": 3}
    lines = [
        make_line(d, 0, None, player_name="Ann", submitted_at=make_timestamp(h))
        for d, h in submission_hours.items()
    ]
    lines.append(
        make_line("elsewhere", 0, "A", player_name="Ann", tournament_number="2")
    )
    reports = [
        make_report(hour, hour, "Bo", "Ann", "Bo won", hour) for hour in range(4)
    ]
    match_decks_df = jobs.match_decks(
        spark, write_tables(tmp_path, deck_lines=lines, match_reports=reports)
    )
    assert sorted(
        collect_row_counts(match_decks_df, "match_id", "deck_1", "deck_2")
    ) == [
        (0, None, None),
        (1, None, "9"),
        (2, None, "9"),
        (3, None, "later"),
    ]


def test_elo_is_constant_within_a_month_and_across_inactive_months(spark, tmp_path):
    reports = [
        make_report(n, n, "Ann", "Bo", "Ann won", hours)
        for n, hours in enumerate([0, 1, 1500])
    ]
    history_df = jobs.player_elo_monthly(
        spark, write_tables(tmp_path, match_reports=reports)
    )
    monthly_ratings = [
        row.rating
        for row in history_df.filter("player = 'Ann'").sort("month_start").collect()
    ]
    assert monthly_ratings == pytest.approx([1532, 1532 + 32 / (1 + 10 ** (64 / 400))])


def test_player_strength_converges_with_dominant_player_and_repeated_pairings(
    spark, tmp_path
):
    pairings = [("Guest", f"p{n % 40}.") for n in range(400)]
    pairings += [("Ann", "Bo")] * 300 + [("Bo", "Ann")] * 200 + [("Ann", "Guest")]
    reports = [
        make_report(n, n, *pairing, f"{pairing[0]} won")
        for n, pairing in enumerate(pairings)
    ]
    source = write_tables(tmp_path, match_reports=reports)
    strengths = jobs.player_strength(spark, source).toArrow().to_pylist()
    expectations.player_strength(strengths, connect_duckdb(source))


def test_pairings_are_joined_once_regardless_of_iterations_and_partitions(
    spark, tmp_path, monkeypatch
):
    original_attach, join_calls = ratings.attach, []
    monkeypatch.setattr(
        ratings,
        "attach",
        lambda *args: join_calls.append(args) or original_attach(*args),
    )
    monkeypatch.setattr(ratings, "SIDES_PER_PART", 50)
    pairings = [("Guest", f"p{n}.")[:: 1 if n % 3 else -1] for n in range(30)]
    pairings += [(f"p{n}.", f"p{(n * n + 1) % 30}.") for n in range(30)]
    reports = [
        make_report(n, n, *pairing, f"{pairing[0]} won")
        for n, pairing in enumerate(pairings)
    ]
    source = write_tables(tmp_path, match_reports=reports)
    strengths = jobs.player_strength(spark, source).toArrow().to_pylist()
    expectations.player_strength(strengths, connect_duckdb(source))
    assert len(join_calls) == 2


def test_win_rate_error_accounts_for_skewed_tournament_sizes(spark, tmp_path):
    lines = [
        make_line(str(t), 0, "A", player_name="Ann", tournament_number=str(t))
        for t in range(40)
    ]
    games = [(0, n % 10 < 7) for n in range(300)]
    games += [(t, (t + n) % 5 < 2) for t in range(1, 40) for n in range(1 + t % 7)]
    reports = [
        make_report(
            n, n, "Ann", "Bo", "Ann won" if won else "Bo won", tournament=str(t)
        )
        for n, (t, won) in enumerate(games)
    ]
    labels = [(str(t), "Burn") for t in range(40)]
    source = write_tables(
        tmp_path, deck_lines=lines, match_reports=reports, deck_labels=labels
    )
    first_run, second_run = (
        jobs.archetype_win_rate_errors(spark, source).toArrow() for _ in range(2)
    )
    assert first_run == second_run
    expectations.archetype_win_rate_errors(
        first_run.to_pylist(), connect_duckdb(source)
    )
