"""Read organisers' spreadsheets from the ``sheet_rows`` table or a folder of per-tab CSV exports."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
)

from deckspark import folders
from deckspark.functions.delimited import csv_fields, split_csv_records
from deckspark.functions.text import empty_to_null
from deckspark.operators import sheets
from deckspark.plans.staging import with_columns_evaluated_once
from deckspark.schemas import SHEET_CELLS
from deckspark.session import batched_listing
from deckspark.sources.documents import list_files
from deckspark.sources.inputs import has_table, create_empty_df, read_table

_EXPORT_SCHEMA = "value string, sheet_id string, tab_index int, tab_name string"
_BLANK_RECORD_PATTERN = r'\A(?:"")?(?:,(?:"")?)*+\z'
# Placeholder for a null or empty value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _read_tab_texts(spark: SparkSession, folder: str) -> DataFrame:
    visible_names = (
        name for name in folders.list_directory(spark, folder) if name[0] not in "_."
    )
    if folders.is_directory(spark, folder) and not any(visible_names):
        return create_empty_df(spark, _EXPORT_SCHEMA)
    with batched_listing(spark):
        return spark.read.schema(_EXPORT_SCHEMA).text(folder, wholetext=True)


def _read_export_rows(spark: SparkSession, folder: str, records: Column) -> DataFrame:
    """Explode each export's ``records`` array into rows of cells, numbered by array position.

    Numbering requires no shuffle, and filters on sheet or tab still get partition pruning.
    """
    records_df = _read_tab_texts(spark, folder).select(
        # Partition values can't be empty strings; Spark writes and reads them as null.
        coalesce("sheet_id", lit("")).alias("sheet_id"),
        "tab_index",
        coalesce("tab_name", lit("")).alias("tab_name"),
        posexplode(records).alias("index", "record"),
    )
    cells = (
        empty_to_null(get("fields", i)).alias(cell)
        for i, cell in enumerate(SHEET_CELLS)
    )
    return with_columns_evaluated_once(
        records_df, fields=csv_fields(col("record"))
    ).select(
        "sheet_id", "tab_index", "tab_name", (col("index") + 1).alias("row_num"), *cells
    )


def read_sheet_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read headerless CSV exports, one file per ``sheet_id=*/tab_index=*/tab_name=*/`` partition.

    Blank records are dropped, and ``row_order`` numbers the rest from 1 in file order.
    """
    non_blank_records = F.filter(
        split_csv_records(col("value")),
        lambda record: ~record.rlike(_BLANK_RECORD_PATTERN),
    )
    return _read_export_rows(spark, folder, non_blank_records).withColumnRenamed(
        "row_num", "row_order"
    )


def read_sheet_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read all rows of all tabs from a data folder's table or a folder of exports."""
    if has_table(spark, source, "sheet_rows"):
        return read_table(spark, source, "sheet_rows")
    return _read_export_rows(spark, source, split_csv_records(col("value")))


def _extract_partition_value(key: str) -> Column:
    """Extract the value of partition ``key`` from a file's ``name``, unescaped as Spark does."""

    @arrow_udf("string")
    def unescape(values: pa.Array) -> pa.Array:
        decoded = (unquote(value, encoding="latin-1") for value in values.to_pylist())
        return pa.array(
            ["" if text == _NULL_PARTITION_VALUE else text for text in decoded],
            pa.string(),
        )

    return unescape(regexp_extract("name", rf"(?:\A|/){key}=([^/]*)/", 1))


def read_sheet_tabs(spark: SparkSession, source: str) -> DataFrame:
    """Return ``sheet_id, tab_index, tab_name`` for every tab, including tabs with no rows.

    For a folder of exports, tabs are derived from the file paths alone, so no export is opened
    and a zero-byte file still counts as a tab. Hidden files are ignored.
    """
    if has_table(spark, source, "sheet_rows"):
        return (
            read_table(spark, source, "sheet_rows")
            .select(*sheets.TAB_KEY_COLUMNS, "tab_name")
            .distinct()
        )
    exports_df = list_files(spark, source).filter(~col("hidden"))
    tabs_df = with_columns_evaluated_once(
        exports_df,
        sheet_id=_extract_partition_value("sheet_id"),
        tab_index=_extract_partition_value("tab_index").try_cast("int"),
        tab_name=_extract_partition_value("tab_name"),
    )
    return tabs_df.select(*sheets.TAB_KEY_COLUMNS, "tab_name").dropna().distinct()


def read_standings_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw player and points cells from each sheet's standings tab."""
    return sheets.extract_standings_cells(read_sheet_rows(spark, source))


def read_deck_id_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw deck id cells from each sheet's last tab; an empty last tab yields no rows."""
    return sheets.extract_deck_id_cells(
        read_sheet_rows(spark, source), read_sheet_tabs(spark, source)
    )


def read_results_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the five raw match cells from each sheet's result tab."""
    return sheets.extract_result_cells(read_sheet_rows(spark, source))
