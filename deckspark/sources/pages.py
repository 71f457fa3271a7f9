"""Read stored deck pages from the ``deck_pages`` table or a folder of ``<deck id>.html`` files.

Store each fetch under a unique path in any subfolder, e.g. ``2024-05-01T09/123.html``. Streams
track files by path, so they don't detect a page that is overwritten in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from deckspark.plans.staging import repartition_small_input
from deckspark.sources.documents import load_texts, list_skipped_files
from deckspark.sources.inputs import (
    create_file_stream_reader,
    has_table,
    read_table,
    stream_table,
)

PAGE_EXTENSIONS = ("html", "htm")


def _documents_to_pages(documents_df: DataFrame) -> DataFrame:
    deck_id = regexp_extract("name", r"([^/]*)\.\w+\z", 1)
    pages_df = documents_df.withColumn("name", deck_id).drop("size", "split")
    column_mapping = {"name": "deck_id", "modified_at": "fetched_at", "text": "html"}
    return pages_df.withColumnsRenamed(column_mapping)


def with_skipped_pages(pages_df: DataFrame, source: str) -> DataFrame:
    """Prepare a batch of pages for parsing, adding a row for each empty or ``hidden`` file."""
    spark = pages_df.sparkSession
    if has_table(spark, source, "deck_pages"):
        return repartition_small_input(pages_df)
    skipped_df = _documents_to_pages(list_skipped_files(spark, source, PAGE_EXTENSIONS))
    return pages_df.unionByName(skipped_df, allowMissingColumns=True)


def read_deck_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read ``deck_id, fetched_at, html``, using a file's modification time as its fetch time."""
    if has_table(spark, source, "deck_pages"):
        return with_skipped_pages(read_table(spark, source, "deck_pages"), source)
    return with_skipped_pages(
        _documents_to_pages(load_texts(spark, spark.read, source, PAGE_EXTENSIONS)),
        source,
    )


def stream_deck_pages(spark: SparkSession, source: str, **options) -> DataFrame:
    """Stream deck pages. Pass each micro-batch to ``with_skipped_pages``."""
    if has_table(spark, source, "deck_pages"):
        return stream_table(spark, source, "deck_pages", **options)
    return _documents_to_pages(
        load_texts(
            spark, create_file_stream_reader(spark, **options), source, PAGE_EXTENSIONS
        )
    )
