"""Read folders of text files as one row per file or per line, and list the files Spark skips."""

import re
from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from deckspark import folders
from deckspark.session import batched_listing

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*(?://[^/]*)?"
# Matches file and folder names that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^=/]*(?:/|\Z))"


def _get_root_path(spark: SparkSession, source: str) -> str:
    return re.sub(
        _SCHEME_AND_HOST_PATTERN, "", folders.qualify_path(spark, source)
    ).rstrip("/")


def load_texts(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    source: str,
    extensions: Sequence[str],
    whole_text: bool = True,
) -> DataFrame:
    """Load one UTF-8 file, or a folder's files with the given extensions (case-insensitive).

    Each row holds the ``text`` of an entire file if ``whole_text`` is set, or of one line
    otherwise. It also has the file's ``name`` relative to ``source``, its ``size`` and
    ``modified_at``, and the offset of the ``split`` that the row was read from. Use
    ``list_skipped_files`` to find the files that produce no rows.
    """
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    if folders.is_directory(spark, source):
        extension_globs = (
            "".join(f"[{c}{c.upper()}]" for c in ext) for ext in extensions
        )
        pattern = f"*.{{{','.join(extension_globs)}}}"
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        name = substr(path, lit(len(_get_root_path(spark, source)) + 2))
    else:
        name = substring_index(path, "/", -1)
    with batched_listing(spark):
        text_df = reader.text(source, wholetext=whole_text, lineSep="\n")
    return text_df.select(
        name.alias("name"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("text"),
    )


def list_files(
    spark: SparkSession,
    source: str,
    suffixes: Sequence[str] = ("",),
    only_unread: bool = False,
) -> DataFrame:
    """Return ``name, modified_at, hidden`` for the files under ``source``, including empty ones.

    A file is ``hidden`` if a component of its path starts with ``_`` or ``.``. With
    ``only_unread``, only hidden and empty files are listed. Subfolders are listed in parallel on
    the executors. A file system that only Spark can access is listed sequentially on the driver.
    """
    suffixes = tuple(suffixes)
    schema = pa.schema(
        {"name": pa.string(), "millis": pa.int64(), "hidden": pa.bool_()}
    )

    def build_file_batch(files, root: str) -> pa.RecordBatch:
        rows = []
        for path, size, mtime_ms in files:
            name = path[len(root) + 1 :] or path.rpartition("/")[2]
            is_hidden = re.search(_HIDDEN_PATH_PATTERN, name) is not None
            if name.lower().endswith(suffixes) and (
                is_hidden or size == 0 or not only_unread
            ):
                rows.append({"name": name, "millis": mtime_ms, "hidden": is_hidden})
        return pa.RecordBatch.from_pylist(rows, schema)

    def list_root_and_subfolders(batches):
        for _ in batches:
            is_file = file_system.get_file_info(root).is_file
            entries = [] if is_file else file_system.get_file_info(FileSelector(root))
            yield pa.record_batch(
                {"path": [root, *(e.path for e in entries if not e.is_file)]}
            )

    def list_files_in_paths(batches):
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            entries = [file_system.get_file_info(path)]
            if not entries[0].is_file:
                entries = file_system.get_file_info(
                    FileSelector(path, recursive=path != root)
                )
            yield build_file_batch(
                ((e.path, e.size, e.mtime_ns // 10**6) for e in entries if e.is_file),
                root,
            )

    try:
        file_system, root = folders.task_storage(spark, source)
    except OSError:
        batch = build_file_batch(
            folders.list_files_recursive(spark, source), _get_root_path(spark, source)
        )
        files_df = spark.createDataFrame(pa.Table.from_batches([batch]))
    else:
        paths_df = spark.range(0, 1, 1, 1).mapInArrow(
            list_root_and_subfolders, "path string"
        )
        repartitioned_df = paths_df.repartition(spark.sparkContext.defaultParallelism)
        files_df = repartitioned_df.mapInArrow(
            list_files_in_paths, "name string, millis long, hidden boolean"
        )
    return files_df.select(
        "name", timestamp_millis("millis").alias("modified_at"), "hidden"
    )


def list_skipped_files(
    spark: SparkSession, source: str, extensions: Sequence[str]
) -> DataFrame:
    """List the empty and hidden files that ``load_texts`` skips, in the ``list_files`` schema.

    Hidden files are usually drafts or backups, so they are reported but not read.
    """
    return list_files(
        spark, source, [f".{ext}" for ext in extensions], only_unread=True
    )
