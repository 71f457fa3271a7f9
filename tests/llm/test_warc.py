"""Test writing and reading Zstandard WARC files. The pages and corrupt files are synthetic."""

import random
import struct

import duckdb
import pytest
import zstandard

from deckspark.definitions import build_sql
from deckspark.llm import jobs, warc, warc_format
from deckspark.llm.corpus import TABLE_SCHEMAS
from deckspark.plans import staging
from tests.llm.support import (
    generate_prose,
    parametrize_scales,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_equals_sql,
    connect_duckdb,
    make_df,
    collect_row_counts,
)

WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-02T03:04:05Z\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2048, [WARC_RECORD + generate_prose(n, 50).encode() for n in range(200)]
)
ZSTD_FRAME = zstandard.ZstdCompressor(
    dict_data=ZSTD_DICTIONARY, write_checksum=True
).compress(WARC_RECORD)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"", b"", None),
        (b"WARC/1.0", b"WARC/9.9", "bad_version"),
        (b"Note: folded", b"Note folded", "bad_header"),
        (b"WARC-Type", b"Other", "missing_header"),
        (b"2024-01-02T", b"yesterday", "bad_date"),
        (b"Length: 5", b"Length: 4", "bad_length"),
        (b"Length: 5", b"Length: +5", "bad_length"),
        (b"hello\r\n\r\n", b"hello", "bad_length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "bad_length"),
        (b"hello", b"jello", "bad_digest"),
    ],
)
def test_records_are_validated(old, new, fault):
    assert warc_format.parse_record(WARC_RECORD.replace(old, new))[2] == fault


@pytest.mark.parametrize("split_bytes", [1, warc.SPLIT_BYTES])
def test_recovers_valid_records_from_third_party_and_corrupt_archives(
    spark, tmp_path, split_bytes
):
    dict_frame = make_skippable_frame(0x184D2A5D, ZSTD_DICTIONARY.as_bytes())
    compressed_dict_frame = make_skippable_frame(
        0x184D2A5D, zstandard.compress(ZSTD_DICTIONARY.as_bytes())
    )
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        WARC_RECORD
    )
    files = {
        "plain dictionary": (
            dict_frame
            + ZSTD_FRAME
            + make_skippable_frame(0x184D2A50, b"x")
            + ZSTD_FRAME,
            [None, None],
        ),
        "packed+100%": (compressed_dict_frame + ZSTD_FRAME, [None]),
        "no dictionary": (unsized_frame * 2, [None, None]),
        "crawl é/segment=1/no dictionary": (unsized_frame, [None]),
        "lost dictionary": (ZSTD_FRAME, ["bad_frame"]),
        "broken dictionary": (
            compressed_dict_frame[:20] + bytes(len(compressed_dict_frame) - 20),
            ["bad_dictionary"],
        ),
        "flipped": (
            dict_frame + ZSTD_FRAME[:-1] + bytes([ZSTD_FRAME[-1] ^ 1]) + ZSTD_FRAME,
            ["bad_frame", None],
        ),
        "noise": (
            dict_frame + ZSTD_FRAME + b"noise" * 5000 + ZSTD_FRAME,
            [None, "bad_frame", None],
        ),
        "cut off": (dict_frame + ZSTD_FRAME + ZSTD_FRAME[:-9], [None, "truncated"]),
        "empty": (b"", []),
    }
    (tmp_path / "crawl é/segment=1").mkdir(parents=True)
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = (
        warc.read_archives(spark, str(tmp_path), None, split_bytes)
        .sort("offset")
        .collect()
    )
    for name, (_, expected_faults) in files.items():
        assert [
            row.fault for row in rows if row.archive == f"{name}.warc.zst"
        ] == expected_faults, name
    valid_records = {
        (bytes(row.payload), row.headers["note"]) for row in rows if row.fault is None
    }
    assert valid_records == {(b"hello", "folded line")}


def test_large_archive_is_split_across_tasks_at_frame_boundaries(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    blocks = [
        random_bytes(150_000) + ZSTD_FRAME + random_bytes(150_000),
        bytes(400_000),
        b"",
    ] * 6
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Date": "2024",
    }
    compress = zstandard.ZstdCompressor(
        dict_data=ZSTD_DICTIONARY, write_checksum=True
    ).compress
    frames = b"".join(
        compress(warc_format.serialize_record(headers, block)) for block in blocks
    )
    assert ZSTD_FRAME in frames
    dict_frame = warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())
    (tmp_path / "large.warc.zst").write_bytes(dict_frame + frames)
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=100_000)
    rows = sorted(
        records_df.selectExpr(
            "offset", "payload", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row.payload for row in rows] == blocks and len(
        {row.task for row in rows}
    ) >= 6


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    large_html = random.Random(0).randbytes(1_500_000).hex()
    rows = [
        (5, "http://a.example/\r\nWARC-Type: forged", "same é"),
        (3, None, "same é"),
        (None, "", "same é"),
        (7, "http://b.example/", None),
        (6, "http://b.example/", ""),
        (None, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n"),
        *[(8, "http://d.example/", large_html)] * 2,
        (8, "http://d.example/", large_html[::-1]),
    ]
    pages_df = with_conflicting_columns(make_df(spark, TABLE_SCHEMAS["pages"], rows))
    manifest_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=1000)
    (tmp_path / "left by a lost task.warc.zst").write_bytes(
        zstandard.compress(WARC_RECORD)
    )
    records_df = warc.read_archives(spark, str(tmp_path), manifest_df)
    assert manifest_df.count() >= 3
    payloads = {
        bytes(row.payload).decode()
        for row in records_df.dropna(subset="payload").collect()
    }
    assert payloads == {html or "" for _, _, html in rows}
    connection = duckdb.connect()
    connection.register("pages", make_arrow_table(TABLE_SCHEMAS["pages"], rows))
    assert_equals_sql(
        warc.build_page_index(records_df).toArrow(),
        connection,
        build_sql("archive_pages"),
    )
    revisits_df = warc.build_page_index(records_df.filter("payload IS NULL"))
    assert collect_row_counts(revisits_df, "fault") == {("no_original",): 3}


def test_task_retries_do_not_duplicate_pages(spark, tmp_path, monkeypatch):
    def materialize_with_simulated_retry(df):
        df.collect()
        return staging.materialize(df)

    monkeypatch.setattr(warc, "materialize", materialize_with_simulated_retry)
    monkeypatch.setattr(staging, "LARGEST_BROADCAST_BYTES", -1)
    rows = [(n, f"http://a.example/{n}", generate_prose(n % 30, 20)) for n in range(40)]
    warc.write_archives(make_df(spark, TABLE_SCHEMAS["pages"], rows), str(tmp_path))
    index_df = warc.build_page_index(warc.read_archives(spark, str(tmp_path)))
    expected = {(n, n - 30 if n >= 30 else None, None): 1 for n in range(40)}
    assert collect_row_counts(index_df, "page_id", "refers_to", "fault") == expected


def test_incremental_run_appends_only_new_or_changed_pages(spark, tmp_path):
    folder = str(tmp_path / "not there yet")
    initial_rows = [
        (n or None, f"http://a.example/{n}", generate_prose(n % 30, 20))
        for n in range(40)
    ]
    updated_rows = [
        *initial_rows,
        (50, "http://a.example/50", generate_prose(1, 20)),
        (2, None, "changed"),
    ]
    for rows, expected_count in (
        (initial_rows, 40),
        (initial_rows, 0),
        (updated_rows, 2),
    ):
        manifest_df = warc.write_archives(
            make_df(spark, TABLE_SCHEMAS["pages"], rows), folder
        )
        assert sum(row.n_records for row in manifest_df.collect()) == expected_count
    connection = duckdb.connect()
    connection.register("pages", make_arrow_table(TABLE_SCHEMAS["pages"], updated_rows))
    index_df = warc.build_page_index(warc.read_archives(spark, folder))
    assert_equals_sql(index_df.toArrow(), connection, build_sql("archive_pages"))


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest_df = warc.write_archives(
        make_df(spark, TABLE_SCHEMAS["pages"], []), str(tmp_path)
    )
    assert (
        warc.build_page_index(
            warc.read_archives(spark, str(tmp_path), manifest_df)
        ).count()
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


@parametrize_scales
def test_archived_sample_pages_match_reference_sql(
    spark, data_folders, tmp_path, scale
):
    folder = data_folders[scale]
    index_table = jobs.archive_pages(spark, folder, str(tmp_path)).toArrow()
    assert_equals_sql(index_table, connect_duckdb(folder), build_sql("archive_pages"))
    assert all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in tmp_path.iterdir()
    )
