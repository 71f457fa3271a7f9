"""Tests that jobs scanning all card lines scale task count, not task size, as input grows."""

import pytest

from deckspark import session
from tests.support import make_deck, write_tables


@pytest.fixture
def six_files(tmp_path, monkeypatch, configure):
    """Write six single-deck files that Spark would read in one task, though a small task fits two."""
    for deck_id in range(6):
        source = write_tables(
            tmp_path / "in", deck_lines=make_deck(str(deck_id), "AB", player_name="Bo")
        )
    max_file_bytes = max(
        file.stat().st_size for file in tmp_path.glob("in/*/*.parquet")
    )
    monkeypatch.setattr(session, "SMALL_SCAN_BYTES", int(2.5 * max_file_bytes))
    configure({"spark.sql.files.minPartitionNum": "1"})
    return source


def test_small_tasks_only_lowers_size_settings_and_restores_config(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    original_conf = isolated_spark.conf.getAll
    with session.small_tasks(isolated_spark, 500 * session.SMALL_SCAN_BYTES):
        assert (
            int(isolated_spark.conf.get("spark.sql.files.maxPartitionBytes"))
            == session.SMALL_SCAN_BYTES
        )
        assert isolated_spark.conf.get("spark.sql.files.openCostInBytes") == "1k"
        assert (
            isolated_spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
            == "500"
        )
    assert isolated_spark.conf.getAll == original_conf
