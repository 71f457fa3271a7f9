"""Test reading and writing decklist files and deck text. The malformed files are synthetic."""

import csv
import gzip
import io
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from deckspark import folders
from deckspark.functions.delimited import csv_fields, split_csv_records
from deckspark.operators import records
from deckspark.schemas import DECKLIST_COLUMNS
from deckspark.sources import decklists
from tests.support import make_df, make_line, collect_row_counts

HEADER = "Card,Sideboard,Companion,Player_Name\n"
SPECIAL_CHARS_STRATEGY = st.text(
    st.sampled_from(list("ab ,\"\n\r\t\\#'é🎲\u2028\x85\x00")), max_size=6
)


def read_written_files(folder, pattern):
    return sorted(file.read_bytes().decode() for file in folder.rglob(pattern))


@given(st.lists(st.lists(SPECIAL_CHARS_STRATEGY, min_size=2, max_size=4), min_size=30))
def test_csv_splitting_matches_csv_module(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    texts_df = make_df(
        spark,
        "text string",
        [(buffer.getvalue(),), ("\ufeff\n" + buffer.getvalue()[:-2],)],
    )
    for (actual,) in texts_df.select(
        transform(split_csv_records(texts_df.text), csv_fields)
    ).collect():
        assert actual == rows


def test_megabyte_field_is_not_truncated(spark):
    name = 'a "b",\n' * 200_000
    text = HEADER + 'A,0,0,"' + name.replace('"', '""') + '"'
    parsed_df = records.parse_decklist_files(
        make_df(spark, "decklist_files", [("f", text)])
    )
    assert collect_row_counts(
        records.get_accepted_records(parsed_df), "player_name"
    ) == {(name,): 1}


def test_gzip_file_with_large_uncompressed_size_is_read_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decklists, "LARGEST_WHOLE_FILE", 2000)
    monkeypatch.setattr(records, "LINES_PER_BLOCK", 100)
    (tmp_path / "5%.csv.gz").write_bytes(
        gzip.compress((HEADER + "Elm,0,0,Bo\n" * 299).encode())
    )
    chunks = decklists.read_decklist_files(spark, str(tmp_path)).collect()
    assert sorted(chunk.csv_text.count("Elm") for chunk in chunks) == [99, 100, 100]


def test_executor_io_matches_spark_io_without_driver_file_listing(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    monkeypatch.setattr(decklists, "RECORDS_PER_FILE", 3)
    cards = ["a b", 'c"', "d\r\ne", "", None, "#é,", "\t\\"]
    rows = [
        make_line("1", pos, card, tournament_number=number)
        for number in ("1", "a/b", None)
        for pos, card in enumerate(cards)
    ]

    def write_and_read(folder):
        decklists.write_decklists(
            make_df(spark, "deck_lines", rows), str(folder), "txt", True
        )
        files = sorted(
            (file.parent.name, file.read_bytes()) for file in folder.glob("*/*")
        )
        return files, decklists.read_written_decklists(spark, str(folder), "txt", True)

    files, actual_df = write_and_read(tmp_path / "tasks")
    assert len(files) == 9 and not any(
        file.endswith(".txt") for file in actual_df.inputFiles()
    )
    monkeypatch.setattr(folders, "is_open_to_tasks", lambda *_: False)
    expected_files, expected_df = write_and_read(tmp_path / "spark")
    assert files == expected_files and collect_row_counts(
        actual_df
    ) == collect_row_counts(expected_df)


def test_reader_keeps_malformed_records_and_skips_leftover_temp_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,Elm\n2,Owl,0,True,,,,,,surplus")
    (tmp_path / ".b.csv.draft").write_text("1,Lost,0,True,,,,,\n")
    actual_df = decklists.read_written_decklists(spark, str(tmp_path))
    assert collect_row_counts(actual_df, "qty", "card") == {
        (None, "Elm"): 1,
        (2, "Owl"): 1,
    }


def test_exported_file_can_be_edited_and_read_again(spark, tmp_path):
    decklists.write_decklists(
        make_df(spark, "deck_lines", [make_line("1", 0, "Ilsand")]), str(tmp_path)
    )
    (file,) = (tmp_path / "tournament=1").iterdir()
    file.write_text(file.read_text().replace("Ilsand", "Island"))
    actual_df = decklists.read_written_decklists(spark, str(tmp_path))
    assert collect_row_counts(actual_df, "card") == {("Island",): 1}


def test_writer_produces_exact_bytes_and_appends(spark, tmp_path):
    rows = [
        make_line(
            "1",
            1,
            "Owl, the Guide",
            1,
            companion=True,
            player_name=' A"',
            player_username="x\ry",
        ),
        make_line("1", 0, "Red Bolt", None, None, companion=None, player_name=""),
    ]
    deck_df = make_df(spark, "deck_lines", rows)
    for extension in (".CSV", "txt", "txt"):
        decklists.write_decklists(deck_df, str(tmp_path), extension)
    assert read_written_files(tmp_path / "tournament=1", "*.csv") == [
        ',Red Bolt,,,,,,1,\n1,"Owl, the Guide",0,True," A""",,,1,"x\ry"\n'
    ]
    assert read_written_files(tmp_path / "tournament=1", "*.txt") == 2 * [
        ' "Red Bolt"      1 \n1 "Owl, the Guide" 0 True " A"""   1 "x\ry"\n'
    ]


@pytest.mark.parametrize("extension", ["tsv", "", "..csv", "csv.gz"])
def test_rejects_unsupported_extensions(extension):
    with pytest.raises(ValueError, match="extension"):
        decklists.normalize_extension(extension)


@given(st.lists(st.tuples(SPECIAL_CHARS_STRATEGY, SPECIAL_CHARS_STRATEGY), min_size=40))
def test_special_characters_round_trip(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("files"))
    rows = [
        make_line("1", n, card, player_username=name)
        for n, (card, name) in enumerate(texts)
    ]
    expected = Counter((card or None, name or None) for card, name in texts)
    decklists.write_decklists(
        make_df(spark, "deck_lines", rows), folder, "csv", header=True
    )
    decklists.write_decklists(make_df(spark, "deck_lines", rows), folder, "txt")
    for actual_df in (
        decklists.read_decklists(spark, folder),
        decklists.read_written_decklists(spark, folder, "csv", header=True),
        decklists.read_written_decklists(spark, folder, "txt"),
    ):
        assert collect_row_counts(actual_df, "card", "player_username") == expected


@pytest.mark.parametrize("extension", ["csv", "txt"])
def test_delimiter_only_record_round_trips(spark, tmp_path, extension):
    blank_df = make_df(
        spark, "deck_lines", [{"deck_id": "1", "pos": 0, "tournament_number": ""}]
    )
    decklists.write_decklists(blank_df, str(tmp_path), extension)
    actual_df = decklists.read_written_decklists(spark, str(tmp_path), extension)
    assert collect_row_counts(actual_df) == {(None,) * len(DECKLIST_COLUMNS): 1}
