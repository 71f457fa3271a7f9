"""Test the command-line interface."""

from pathlib import Path

import pytest

from deckspark import cli
from deckspark.sources.inputs import SchemaError
from deckspark.sources.tables import open_table
from tests.support import make_line, collect_row_counts, write_tables


def test_writes_result_for_job_without_output_tables(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path,
        deck_lines=[make_line("1", 0, "Elm", 4, 1), make_line("1", 1, "Oak", 9)],
    )
    cli.main(["top_cards", source, str(tmp_path), "--zone", "SB"])
    assert collect_row_counts(
        open_table(spark, f"{tmp_path}/results/top_cards").read()
    ) == {("Elm", 4): 1}
    assert "Elm" in capsys.readouterr().out


def test_missing_column_raises_schema_error(spark, tmp_path):
    spark.range(1).toDF("player_id").write.parquet(f"{tmp_path}/id_registry.parquet")
    with pytest.raises(SchemaError, match="id_registry.username"):
        cli.main(["registry_audit", str(tmp_path), str(tmp_path)])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in cli.JOBS if f"`{job}`" not in readme] == []
