"""Corpus table schemas, readers, and row keys for joining per-row results back to their rows."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from deckspark.llm.words import slice_batches
from deckspark.plans.joins import join_sparse_lookup
from deckspark.plans.staging import materialize_lookup, repartition_small_input
from deckspark.sources.inputs import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "url_labels": "url string, blocked boolean",
}
ROW_KEY_COLUMNS = ["id_key", "text_key"]
MAX_ID = 2**63 - 1


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(source, table_name)
    )


def tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def get_resource(name: str) -> Traversable:
    """Return a file or directory bundled with this package."""
    return files(__package__) / "resources" / name


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal, so reading it needs no Python worker."""
    field_names = StructType.fromDDL(schema).names
    rows_json = lit(json.dumps([dict(zip(field_names, row)) for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def row_keys(*extra_columns: str) -> list[Column]:
    """Return two non-null key columns that identify documents even with null or duplicate ids.

    The keys sort by ``doc_id``, nulls last. Rows with the same id, text and ``extra_columns`` get
    the same keys.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id_key"),
        xxhash64("text", *extra_columns).alias("text_key"),
    ]


def with_row_keys(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``row_keys``, nesting the original columns in a ``row`` struct to avoid name clashes."""
    return documents.select(struct("*").alias("row"), *row_keys(*extra_columns))


def anti_join_documents(
    documents: DataFrame, excluded: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the documents whose ``row_keys`` are not in ``excluded``, keeping all columns."""
    keys = materialize_lookup(excluded.select(ROW_KEY_COLUMNS).distinct())
    return join_sparse_lookup(
        with_row_keys(documents, *extra_columns), keys, ROW_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def with_computed_columns(
    df: DataFrame,
    column: str,
    make_transform: Callable[[], Callable],
    output_ddl: str,
    slice_size: int,
) -> DataFrame:
    """Replace ``column`` with the columns in ``output_ddl``, overwriting any with the same name.

    ``make_transform`` is called once per task. It returns a function that maps a slice of the input
    column to the output arrays.
    """
    output_schema = StructType.fromDDL(output_ddl)
    df = repartition_small_input(
        df.drop(*(name for name in output_schema.names if name != column))
    )
    column_index = [name.lower() for name in df.columns].index(column)

    def transform_batches(batches):
        transform = make_transform()
        for batch in slice_batches(batches, column_index, slice_size):
            passthrough = batch.remove_column(column_index)
            yield pa.record_batch(
                passthrough.columns + transform(batch[column_index]),
                passthrough.column_names + output_schema.names,
            )

    # Only simple column names pass through Arrow, so temporarily rename the columns by position.
    renamed = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    result = renamed.mapInArrow(
        transform_batches,
        StructType([*renamed.drop(f"_{column_index}").schema, *output_schema]),
    )
    return result.toDF(*df.drop(column).columns, *output_schema.names)
