"""Helpers for building test inputs and comparing results. All names and pages are synthetic."""

import csv
import html
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from deckspark.definitions import build_sql
from deckspark.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

AUTHOR_TEMPLATE = (
    '<span class="decklist-card-title-author">by '
    '<a href="/Profile/Index/{username}" target="_blank">{player}</a></span>'
)
TOURNAMENT_TEMPLATE = (
    '<div class="decklist-card-info-tournament mr-3">'
    '<a href="/Tournament/View/{number}">{name}</a></div>'
)


def make_timestamp(hours: float = 0) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts where missing columns are null."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    names = [name for name, _ in columns]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame. ``schema`` is either an input table name or a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables) -> str:
    """Append one Parquet file to each named table in a data folder and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def make_line(deck_id, pos, card, qty=1, sideboard=0, **overrides) -> dict:
    defaults = {
        "companion": False,
        "tournament_number": "1",
        "submitted_at": make_timestamp(),
    }
    fields = {
        "deck_id": deck_id,
        "pos": pos,
        "card": card,
        "qty": qty,
        "sideboard": sideboard,
    }
    return defaults | fields | overrides


def make_deck(deck_id, cards, side=(), **overrides) -> list[dict]:
    card_zones = [(card, 0) for card in cards] + [(card, 1) for card in side]
    return [
        make_line(deck_id, pos, card, 1, zone, **overrides)
        for pos, (card, zone) in enumerate(card_zones)
    ]


def make_report(
    report_id, match_id, player_1, player_2, result, hours=0, tournament="1"
) -> tuple:
    return (
        report_id,
        match_id,
        tournament,
        "1",
        player_1,
        player_2,
        result,
        make_timestamp(hours),
    )


def make_tab(sheet_id, tab_index, tab_name, column_letters, rows) -> list[dict]:
    """Build the rows of a spreadsheet tab, mapping cell values to ``column_letters``."""
    tab_fields = {"sheet_id": sheet_id, "tab_index": tab_index, "tab_name": tab_name}
    return [
        tab_fields
        | {"row_num": row_num}
        | {f"col_{letter}": text for letter, text in zip(column_letters, row)}
        for row_num, row in enumerate(rows, 1)
    ]


def write_export(
    folder: Path, sheet_id, tab_index, tab_name, column_letters="", rows=()
) -> str:
    """Write one tab as a CSV file in a partitioned export folder. No rows gives a zero-byte file."""
    encoded_id, encoded_name = (
        quote(text, "") or "__HIVE_DEFAULT_PARTITION__" for text in (sheet_id, tab_name)
    )
    partition_dir = Path(
        folder,
        f"sheet_id={encoded_id}",
        f"tab_index={tab_index}",
        f"tab_name={encoded_name}",
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    with open(partition_dir / "export.csv", "w", encoding="utf-8", newline="") as file:
        records = (dict(zip(column_letters, row)) for row in rows)
        csv.writer(file).writerows(
            [record.get(letter) for letter in "abcdefghijklm"] for record in records
        )
    return str(folder)


def render_cell(cell_type: str, content) -> str:
    return f'<td class="decklist-builder-{cell_type}-cell">{content}</td>'


def render_card_row(qty, card: str) -> str:
    link = f'<a href="/c" target="_blank">{html.escape(card)}</a>'
    return f"<tr>{render_cell('card-quantity', qty)}{render_cell('card-name', link)}</tr>\n"


def render_section(label: str, count, *lines: tuple) -> str:
    heading = f"<tr>{render_cell('section-label', label)}{render_cell('section-quantity', count)}</tr>\n"
    return heading + "".join(render_card_row(*line) for line in lines)


def render_page(
    body: str, player="Ann O'Neil", username="ann01", name="Spring Open", number="700"
) -> str:
    author = AUTHOR_TEMPLATE.format(
        player=html.escape(player), username=html.escape(username)
    )
    tournament = TOURNAMENT_TEMPLATE.format(name=html.escape(name), number=number)
    return f"<html><body>{author}\n{tournament}\n<table>{body}</table></body></html>"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def fetch_rows(connection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def assert_equals_sql(result: pa.Table, connection, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of ``sql``.

    Row order is ignored, duplicates are counted, and doubles are rounded to nine decimal places.
    """
    connection.register("actual", result)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual, expected = connection.sql("FROM actual"), connection.sql("FROM expected")
    columns = list(zip(expected.columns, map(str, expected.types)))
    assert list(zip(actual.columns, map(str, actual.types))) == columns
    select_list = ", ".join(
        f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in columns
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} LIMIT 3"
        extra_rows = fetch_rows(connection, diff_sql)
        assert not extra_rows, f"only in {left}: {extra_rows}"


def assert_matches_reference_sql(
    result_df: DataFrame, folder: str, query_name: str
) -> None:
    assert_equals_sql(
        result_df.toArrow(), connect_duckdb(folder), build_sql(query_name)
    )
