"""Tests for cleaning tournament sheets and resolving their deck IDs to files and reports."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deckspark import folders
from deckspark.functions.text import to_integer
from deckspark.jobs import sheets as jobs
from deckspark.sources.sheets import read_sheet_tabs
from deckspark.sources.tables import open_table
from tests.support import (
    make_df,
    make_timestamp,
    render_page,
    collect_row_counts,
    render_section,
    make_tab,
    write_export,
    write_tables,
)


def make_standings_tab(sheet_id, *rows):
    return make_tab(sheet_id, 0, "Player Results", "ij", [("Player", "Points"), *rows])


def write_sheet_and_pages(folder, *deck_ids):
    """Write a sheet listing `deck_ids`, valid pages for decks 1 and 2, and an empty page for 3."""
    body = render_section("Main", 2, (2, "A")) + render_section(
        "Sideboard", 1, (1, "B")
    )
    pages = [
        (deck_id, make_timestamp(), render_page(body, number=deck_id))
        for deck_id in "12"
    ] + [("3", make_timestamp(), "")]
    rows = make_tab("s", 3, "Links", "m", [(deck_id,) for deck_id in deck_ids])
    return write_tables(folder, sheet_rows=rows, deck_pages=pages)


def test_to_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid_inputs = {
        " 21 ": 21,
        "+5": 5,
        "-0": 0,
        "007": 7,
        "\t3\r\n": 3,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "19.0",
        "DQ",
        "4x",
        "1 2",
        "+",
        "1e3",
        "٣",
        "\xa07",
        "\x017",
        "2147483648",
        "",
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", to_integer(df.text)).collect()) == expected


def test_blank_cell_does_not_shift_points_and_threshold_is_exclusive(spark, tmp_path):
    rows = [
        ("", None),
        ("Name", "Pts"),
        ("Ann", "21"),
        ("Bo", "18"),
        ("Cy", ""),
        ("Di", "19"),
    ]
    source = write_tables(
        tmp_path, sheet_rows=make_tab("s", 0, "Player Results", "ij", rows)
    )
    qualified_df = jobs.qualified_players(spark, source)
    assert sorted(collect_row_counts(qualified_df, "player", "points")) == [
        ("Ann", 21),
        ("Di", 19),
    ]
    assert jobs.qualified_players(spark, source, threshold=17).count() == 3


def test_deck_ids_come_from_the_last_tab_even_if_it_is_blank(spark, tmp_path):
    cell_values = ["Deck", "101", "", "#N/A", "N/A", "NA", "ERROR", "#REF!", "101"]
    rows = make_tab("s", 3, "Links", "m", [(text,) for text in cell_values])
    rows += make_tab("s", 1, "Old", "m", [("9",)])
    rows += make_tab("t", 0, "Links", "m", [("5",)]) + make_tab(
        "t", 1, "Notes", "a", [("hello",)]
    )
    ids_df = jobs.deck_id_list(spark, write_tables(tmp_path, sheet_rows=rows))
    assert [row[2] for row in sorted(collect_row_counts(ids_df))] == [
        "Deck",
        "101",
        "#REF!",
        "101",
    ]


@pytest.mark.parametrize("tasks_reach_the_store", [True, False])
def test_empty_last_export_gives_no_deck_ids(
    spark, tmp_path, monkeypatch, tasks_reach_the_store
):
    def raise_os_error(*_):
        raise OSError

    if not tasks_reach_the_store:
        monkeypatch.setattr(folders, "task_storage", raise_os_error)
    populated_sheet_ids = ["007", "a/b=c +%41", ""]
    empty_sheet_ids = ["zero bytes", "blank lines"]
    for sheet_id in populated_sheet_ids + empty_sheet_ids:
        write_export(tmp_path, sheet_id, 2, "Empty")
        write_export(tmp_path, sheet_id, 9, "Links", "m", [(f"of {sheet_id}",)])
    for sheet_id in empty_sheet_ids:
        write_export(tmp_path, sheet_id, 10, "")
    next(tmp_path.glob("sheet_id=blank*/tab_index=10/*/export.csv")).write_text(
        "\ufeff\r\n\n"
    )
    draft_dir = tmp_path / "sheet_id=007" / "tab_index=11" / "tab_name=Draft"
    draft_dir.mkdir(parents=True)
    (draft_dir / ".export.csv").touch()

    ids_df = jobs.deck_id_list(spark, str(tmp_path))
    assert collect_row_counts(ids_df) == {
        (sheet_id, 1, f"of {sheet_id}"): 1 for sheet_id in populated_sheet_ids
    }
    last_tabs_df = read_sheet_tabs(spark, str(tmp_path)).filter("tab_index > 9")
    assert collect_row_counts(last_tabs_df) == {
        (sheet_id, 10, ""): 1 for sheet_id in empty_sheet_ids
    }


def test_reloading_empty_export_deletes_sheet_standings(spark, tmp_path):
    output = str(tmp_path / "out")
    standings_rows = [("Player", "Points"), ("Ann", "9")]
    for rows, expected in (standings_rows, 1), ([], 0):
        source = write_export(tmp_path / "in", "s", 0, "Player Results", "ij", rows)
        assert jobs.standings_load(spark, source, output).count() == expected
    assert open_table(spark, f"{output}/standings_problems").read().count() == 0


def test_reloading_sheet_replaces_its_standings_and_errors(spark, tmp_path):
    output = str(tmp_path / "out")
    first_batch = make_standings_tab(
        "a", ("Ann", "DQ"), ("Bo", "3")
    ) + make_standings_tab("b", ("Cy", "6"))
    first_batch += make_standings_tab("c", ("Di", "x"))
    jobs.standings_load(
        spark, write_tables(tmp_path / "1", sheet_rows=first_batch), output
    )
    second_batch = make_standings_tab("a", ("Ann", "9")) + make_tab(
        "b", 0, "Renamed", "ij", [("Cy", "6")]
    )
    standings_df = jobs.standings_load(
        spark, write_tables(tmp_path / "2", sheet_rows=second_batch), output
    )
    assert collect_row_counts(standings_df, "player", "points") == {
        ("Ann", 9): 1,
        ("Di", None): 1,
    }
    errors_df = open_table(spark, f"{output}/standings_problems").read()
    assert collect_row_counts(errors_df, "sheet_id", "problem", "points_text") == {
        ("b", "no_standings_tab", None): 1,
        ("c", "unreadable_points", "x"): 1,
    }


def test_tournament_id_can_be_overridden_on_a_reload(spark, tmp_path):
    rows = [
        ("T", "R", "P1", "P2", "Result"),
        (" 7 ", "", "Ann", "", "Ann was awarded a bye"),
    ]
    source = write_tables(
        tmp_path, sheet_rows=make_tab("s", 2, "Results", "abcde", rows)
    )
    for override, expected in ((None, 7), (0, 0)):
        results_df = jobs.match_results_load(
            spark, source, str(tmp_path / "out"), override
        )
        assert collect_row_counts(results_df) == {
            ("s", 2, expected, None, "Ann", None, rows[1][4], 4): 1
        }


def test_csv_exports_preserve_row_order_and_work_as_sheet_job_input(spark, tmp_path):
    folder = tmp_path / "sheet_id=007" / "tab_index=0" / "tab_name=Player Results"
    folder.mkdir(parents=True)
    records = ["Player,Points", '"",', '" A,""x""\r\ny",21', "NA,3", "NA,3"]
    csv_text = (
        "\ufeff" + "\r\n".join("," * 8 + record for record in records) + "\r\n\r\n"
    )
    (folder / "export.csv").write_bytes(csv_text.encode())
    loaded_df = jobs.sheet_export_load(spark, str(tmp_path))
    assert sorted(
        collect_row_counts(
            loaded_df, "sheet_id", "row_order", "col_a", "col_i", "col_m"
        )
    ) == [
        ("007", row_order, None, player, None)
        for row_order, player in enumerate(["Player", ' A,"x"\r\ny', "NA", "NA"], 1)
    ]
    assert collect_row_counts(
        jobs.qualified_players(spark, str(tmp_path)), "points"
    ) == {(21,): 1}
