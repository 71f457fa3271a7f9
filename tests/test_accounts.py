"""Test linking player names in match results to accounts. All players and results are synthetic."""

import random

from deckspark.jobs.matches import match_player_ids
from deckspark.sources.tables import open_table
from tests.support import (
    assert_matches_reference_sql,
    make_line,
    make_timestamp,
    make_report,
    collect_row_counts,
    write_tables,
)


def make_submission(username, player_name, hours, tournament):
    fields = {
        "player_username": username,
        "player_name": player_name,
        "tournament_number": tournament,
    }
    return make_line(
        f"{username} {player_name} {hours}",
        0,
        "Elm",
        submitted_at=make_timestamp(hours),
        **fields,
    )


def test_tracks_name_changes_and_quarantines_unresolved_seats(spark, tmp_path):
    lines = [
        *[
            make_submission("ann", "Ann", 0, "1"),
            make_submission("ann", "Annie", 10, "2"),
        ]
        * 2,
        make_submission("ann2", "Ann", 10, "2"),
        *(
            make_submission(username, "Guest", 0, "1")
            for username in ("g1", "g2", None)
        ),
    ]
    reports = [
        make_report(1, 1, "Ann", "Guest", "Ann won 2-0-0", -5, "1"),
        make_report(2, 2, "Ann", "Annie", "", 9, "3"),
        make_report(3, 3, "Ann", "Annie", "0-0-3 Draw", 10, "3"),
        make_report(4, 4, "Ann", "Annie", "0-0-3 Draw", 10, "1"),
        make_report(5, 5, "Annie", "", "Annie was awarded a bye", 99, "3"),
        make_report(6, 6, None, "", None, 0, "3"),
    ]
    registry = [(8, "ann"), (7, "ann"), (None, "ann2")]
    source = write_tables(
        tmp_path, deck_lines=lines, match_reports=reports, id_registry=registry
    )
    seats_df = match_player_ids(spark, source, f"{tmp_path}/out")
    assert sorted(
        collect_row_counts(seats_df.drop("tournament_number", "player")).elements()
    ) == [
        (1, 1, "tournament", 1, "ann", 7),
        (1, 2, "tournament", 2, None, None),
        (2, 1, "history", 1, "ann", 7),
        (2, 2, "none", 0, None, None),
        (3, 1, "history", 1, "ann2", None),
        (3, 2, "history", 1, "ann", 7),
        (4, 1, "tournament", 1, None, None),
        (4, 2, "history", 1, None, None),
        (5, 1, "history", 1, "ann", 7),
    ]
    unlinked_df = open_table(spark, f"{tmp_path}/out/unlinked_seats").read()
    expected_reasons = {
        (1, "namesakes"): 1,
        (2, "unknown_name"): 1,
        (4, "both_seats"): 2,
    }
    assert collect_row_counts(unlinked_df, "match_id", "reason") == expected_reasons
    linked_df = open_table(spark, f"{tmp_path}/out/linked_matches").read()
    columns = "result_code", "username_1", "player_id_1", "username_2", "player_id_2"
    assert linked_df.count() == 6
    assert collect_row_counts(linked_df.filter("match_id = 3"), *columns) == {
        (3, "ann2", None, "ann", 7): 1
    }


def test_frequently_reassigned_names_match_reference_interval_join(
    spark, tmp_path, configure
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    configure(no_coalesce_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    names = ["Guest"] * 4 + list("abcdefgh")
    lines = [
        make_submission(
            f"u{rng.randrange(12)}", rng.choice(names), rng.randrange(40), str(n % 30)
        )
        for n in range(150)
    ]
    reports = [
        make_report(
            n,
            n % 500,
            *rng.choices(names, k=2),
            "x",
            rng.randrange(-2, 45),
            str(n % 60),
        )
        for n in range(600)
    ]
    source = write_tables(
        tmp_path, deck_lines=lines, match_reports=reports, id_registry=[]
    )
    assert_matches_reference_sql(
        match_player_ids(spark, source), source, "match_player_ids"
    )
