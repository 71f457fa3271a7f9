"""Tests for versioned result tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from deckspark.plans import ranges, staging
from deckspark.sources import tables, warehouse
from deckspark.sources.tables import Table, open_table
from tests.support import make_deck, make_df, make_timestamp, collect_row_counts

SCHEMA = "deck string, pos int"


def test_upsert_replaces_all_rows_for_a_key_before_and_after_compaction(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA, ["deck"], changes_per_check=2)
    assert table.read().count() == 0
    steps = [
        ([("a", 0), ("a", 1), ("b", 0)], "", [("a", 0), ("a", 1), ("b", 0)]),
        ([("a", 5), ("c", 0), ("c", 0)], "", [("a", 5), ("b", 0), ("c", 0), ("c", 0)]),
        ([("a", 6)], "abc", [("a", 6)]),
        ([("b", 1)], "", [("a", 6), ("b", 1)]),
        ([], "a", [("b", 1)]),
    ]
    for rows, deleted_keys, expected in steps:
        table.upsert(
            make_df(spark, SCHEMA, rows),
            make_df(spark, "deck string", list(deleted_keys)),
        )
        assert (
            sorted(
                collect_row_counts(open_table(spark, str(tmp_path)).read()).elements()
            )
            == expected
        )
    assert sorted(collect_row_counts(table.read(before=3))) == steps[2][2]
    assert [Path(path).name[:9] for path in table.superseded()] == [
        f"v{n:08d}" for n in range(3)
    ]


def test_small_upserts_do_not_compact_large_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["deck", "pos"], changes_per_check=1)
    table.replace(spark.range(9000).selectExpr("md5(string(id)) AS deck", "0 AS pos"))
    for pos in range(3):
        table.upsert(make_df(spark, SCHEMA, [("new", pos)]))
    assert len(list(tmp_path.glob("*snapshot*"))) == 1
    keys_df = make_df(spark, "deck string", [("new",), ("absent",)])
    assert sorted(collect_row_counts(table.lookup(keys_df, before=3))) == [
        ("new", 0),
        ("new", 1),
    ]


def test_single_merge_does_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, monkeypatch
):
    original_attach, join_inputs = tables.attach, []
    monkeypatch.setattr(
        tables,
        "attach",
        lambda *args: join_inputs.append(args[0]) or original_attach(*args),
    )
    monkeypatch.setattr(tables, "BUCKET_BYTES", 10_000)
    table = Table(spark, str(tmp_path), SCHEMA, ["deck"])
    table.replace(spark.range(20_000).selectExpr("string(id) AS deck", "0 AS pos"))
    changes_df = make_df(spark, SCHEMA, [("1", 1), ("9999", 1), ("new", 1)])
    assert collect_row_counts(table.lookup(changes_df)) == {("1", 0): 1, ("9999", 0): 1}
    table.upsert(changes_df)
    assert collect_row_counts(table.read(), "pos") == {(0,): 19_998, (1,): 3}
    assert len(list(tmp_path.glob("*snapshot*"))) == 1
    assert max(df.count() for df in join_inputs) < 10


def test_ranges_spanning_multiple_slices_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(ranges, "KEYS_PER_TASK", 400)
    keys_df = spark.range(4000)
    range_index = ranges.get_range_index(
        keys_df.schema, ranges.compute_range_bounds(keys_df, 4)
    )
    range_sizes = collect_row_counts(keys_df.select(range_index.alias("range")))
    assert len(range_sizes) == 4 and max(range_sizes.values()) < 1200


def test_small_lookup_in_large_table_reads_only_matching_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 10_000)
    table = Table(spark, str(tmp_path), SCHEMA, ["deck"])
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS deck", "int(id) AS pos")
    )
    table.upsert(make_df(spark, SCHEMA, [("1", -1)]))
    table.upsert(make_df(spark, SCHEMA, [(str(n), -2) for n in range(9990, 10_010)]))
    table.upsert(make_df(spark, SCHEMA, []))
    result_df = table.lookup(
        make_df(spark, "deck string", [("1",), ("250",), ("9999",)])
    )
    assert set(collect_row_counts(result_df)) == {("1", -1), ("250", 250), ("9999", -2)}
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) <= 3
    assert len(list(tmp_path.glob("*snapshot*/_bucket=*"))) >= 12
    assert open_table(spark, str(tmp_path)).read().count() == 20_000


def test_lookup_with_more_keys_than_buckets_prunes_most_of_large_table(
    spark, tmp_path, monkeypatch
):
    # Tournament numbers increase over time from three to four digits; 250 is an ongoing league.
    def make_entrants(start, end, points_expr):
        number_expr = "if(id % 20 = 0, '250', string(id div 40 + 251)) AS number"
        return spark.range(start, end).selectExpr(
            number_expr, "md5(string(id)) AS player", points_expr
        )

    monkeypatch.setattr(tables, "BUCKET_BYTES", 30_000)
    key_columns = ["number", "player"]
    table = Table(
        spark, str(tmp_path), "number string, player string, points int", key_columns
    )
    table.replace(make_entrants(0, 50_000, "0 AS points"))
    table.upsert(make_entrants(50_000, 50_400, "0 AS points"))
    table.upsert(make_entrants(50_200, 50_600, "3 AS points"))
    result_df = table.lookup(
        make_entrants(49_800, 50_800, "0").union(make_entrants(7, 8, "0"))
    )
    assert collect_row_counts(result_df, "points") == {(0,): 401, (3,): 400}
    file_sizes = {
        file: file.stat().st_size for file in tmp_path.glob("*-of*/*/*.parquet")
    }
    bytes_read = sum(
        file_sizes[Path(urlparse(file).path)] for file in result_df.inputFiles()
    )
    assert 30 <= len({file.parent.name for file in file_sizes}) < 1000
    assert bytes_read < 0.2 * sum(file_sizes.values())


def test_bucketing_supports_mixed_key_types_and_few_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 300)
    schema = "day date, name string, at timestamp, n bigint"
    names = ["", 'a"\\\n', "Ｚ", "🎲"]
    rows = [
        (make_timestamp(n * 9).date(), names[n % 4], make_timestamp(n / 7), n)
        for n in range(6)
    ]
    table = Table(spark, str(tmp_path), schema, ["day", "name", "at", "n"])
    for batch in rows[:4], rows[3:5], rows[5:]:
        table.upsert(make_df(spark, schema, batch))
    assert len(list(tmp_path.glob("*snapshot*"))) == 2
    for row in rows[::2] + rows[-1:]:
        assert collect_row_counts(table.lookup(make_df(spark, schema, [row])), "n") == {
            row[-1:]: 1
        }


def test_expire_deletes_only_superseded_versions_written_by_same_instance(
    spark, tmp_path
):
    Table(spark, str(tmp_path), SCHEMA).replace(make_df(spark, SCHEMA, []))
    table = Table(spark, str(tmp_path), SCHEMA)
    for pos in range(4):
        table.replace(make_df(spark, SCHEMA, [("a", pos)]))
    table.expire(kept=1)
    assert sorted(int(version_dir.name[1:9]) for version_dir in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]


def test_warehouse_shuffles_lines_once_on_load_and_once_on_read(
    spark, tmp_path, monkeypatch
):
    original_attach = warehouse.attach
    shuffle_join_keys = []

    def attach_spy(df, lookup, on):
        if "pos" in df.columns and not staging.is_broadcast(lookup):
            shuffle_join_keys.append(on)
        return original_attach(df, lookup, on)

    monkeypatch.setattr(warehouse, "attach", attach_spy)
    lines = make_deck(
        "1", ["Elm", None], player_username="u", player_name="Ann"
    ) + make_deck("2", ["Elm"])
    store = warehouse.Warehouse(spark, str(tmp_path))
    lookup_dfs = (make_df(spark, name, []) for name in ("card_catalog", "tournaments"))
    store.load(make_df(spark, "deck_lines", lines), *lookup_dfs)
    actual = collect_row_counts(
        store.joined(), "card", "card_key", "account_key", "current_name"
    )
    assert actual == {
        ("Elm", 1, 1, "Ann"): 1,
        (None, 0, 1, "Ann"): 1,
        ("Elm", 1, 0, None): 1,
    }
    assert len(shuffle_join_keys) == 2


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path, stop_at_write):
    table = Table(spark, str(tmp_path), SCHEMA, ["deck"])
    table.upsert(make_df(spark, SCHEMA, [("a", 0)]), version=0)
    with stop_at_write(1):
        table.upsert(make_df(spark, SCHEMA, [("lost", 1)]), version=1)
    for pos in (2, 3):
        table.upsert(make_df(spark, SCHEMA, [("a", pos)]), version=1)
    table.replace(make_df(spark, SCHEMA, []), version=0)
    assert collect_row_counts(table.read()) == {("a", 2): 1}


def test_opening_an_unwritten_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))


def test_materialized_for_block_removes_only_its_own_directory(spark):
    with staging.materialized_for_block(spark.range(3), spark) as df:
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
