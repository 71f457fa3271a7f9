"""Read decklist CSV files with headers, and write comma- or space-delimited decklist files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    sha1,
    when,
)

from deckspark import folders
from deckspark.functions.delimited import quote_field
from deckspark.functions.text import empty_to_null
from deckspark.operators.lines import expand_copies
from deckspark.operators.records import (
    RECORD_POSITION_COLUMNS,
    get_accepted_records,
    parse_decklist_files,
    group_lines_into_parts,
)
from deckspark.plans.staging import repartition_small_input
from deckspark.schemas import DECKLIST_COLUMNS, DECKLIST_LAYOUT, DECKLIST_RECORD_SCHEMA
from deckspark.session import batched_listing
from deckspark.sources.documents import load_texts, list_skipped_files
from deckspark.sources.inputs import (
    create_file_stream_reader,
    has_table,
    read_table,
    stream_table,
)
from deckspark.sources.text_files import append_lines, read_delimited

# Field separator for each file extension.
SEPARATORS = {"csv": ",", "txt": " "}

# Quoted line breaks make a file expensive to split across tasks, so file sizes are capped.
RECORDS_PER_FILE = 500_000
RECORDS_PER_GZIP_FILE = 100_000
LARGEST_WHOLE_FILE = 64 * 2**20
# Assumed compression ratio, used to estimate the uncompressed size of a gzip file.
GZIP_RATIO = 32

_CSV_EXTENSIONS = ("csv", "csv.gz")
_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9_-]{1,100}\z"
_NULL_TOURNAMENT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RECORD_ORDER = (
    "deck_id",
    "pos",
    *RECORD_POSITION_COLUMNS,
    "copy_no",
    "player_name",
    "sideboard",
    "card",
)
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    # Defaults to NUL, which the writer would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On a local file system, Hadoop writes a hidden checksum file next to each file. That doubles
# the file count and makes a file unreadable once it is edited. Other file systems are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _is_small_file(name: str) -> Column:
    compression_ratio = when(lower(name).endswith(".gz"), GZIP_RATIO).otherwise(1)
    return col("size") * compression_ratio <= LARGEST_WHOLE_FILE


def _load_files_and_lines(
    spark: SparkSession, reader: Callable, source: str
) -> DataFrame:
    """Load one row per small CSV file and one row per line of large ones, gzipped or not."""
    files_df, lines_df = (
        load_texts(spark, reader(), source, _CSV_EXTENSIONS, whole_text)
        for whole_text in (True, False)
    )
    return files_df.filter(_is_small_file("name")).union(
        lines_df.filter(~_is_small_file("name"))
    )


def as_decklist_files(df: DataFrame, source: str) -> DataFrame:
    """Convert a batch read from ``source`` to ``file_name, csv_text`` rows.

    A file larger than ``LARGEST_WHOLE_FILE`` is read by multiple tasks and returned as several
    parts, each starting with the file's header. Empty and ``hidden`` files get a row with null
    text.
    """
    if "csv_text" in df.columns:
        return repartition_small_input(df)
    df = df.withColumnRenamed("name", "file_name")
    is_small = _is_small_file("file_name")
    skipped_df = list_skipped_files(df.sparkSession, source, _CSV_EXTENSIONS)
    skipped_df = skipped_df.withColumnRenamed("name", "file_name")
    files_df = df.filter(is_small).select("file_name", col("text").alias("csv_text"))
    files_df = files_df.unionByName(
        skipped_df.drop("modified_at"), allowMissingColumns=True
    )
    lines_df = df.filter(~is_small)
    if lines_df.isEmpty():
        return files_df
    position = monotonically_increasing_id().alias("at")
    numbered_df = lines_df.select("file_name", "split", position, "text")
    return files_df.unionByName(
        group_lines_into_parts(numbered_df), allowMissingColumns=True
    )


def read_decklist_files(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV file, a folder of them or a data folder's table via ``as_decklist_files``."""
    if has_table(spark, source, "decklist_files"):
        return as_decklist_files(read_table(spark, source, "decklist_files"), source)
    return as_decklist_files(
        _load_files_and_lines(spark, lambda: spark.read, source), source
    )


def stream_decklist_files(spark: SparkSession, source: str, **options) -> DataFrame:
    """Stream new CSV files. Pass each micro-batch to ``as_decklist_files``."""
    if has_table(spark, source, "decklist_files"):
        return stream_table(spark, source, "decklist_files", **options)
    return _load_files_and_lines(
        spark, lambda: create_file_stream_reader(spark, **options), source
    )


def read_decklists(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid records of decklist files as typed columns, matched by header name."""
    return get_accepted_records(
        parse_decklist_files(read_decklist_files(spark, source))
    )


def normalize_extension(extension: str) -> str:
    """Normalize an extension to ``csv`` or ``txt``, ignoring case and a leading dot."""
    file_format = extension.lower().removeprefix(".")
    if file_format not in SEPARATORS:
        raise ValueError(
            f"extension must be one of {sorted(SEPARATORS)}, not {extension!r}"
        )
    return file_format


def _sort_for_write(df: DataFrame) -> DataFrame:
    sort_columns = (name for name in _RECORD_ORDER if name in df.columns)
    return df.sortWithinPartitions("tournament", *sort_columns)


def _serialize_record(separator: str) -> Column:
    fields = (
        (
            quote_field(col(name), separator)
            if dtype == "string"
            else col(name).cast("string")
        )
        for name, _, dtype in DECKLIST_LAYOUT
    )
    record = concat_ws(separator, *(coalesce(field, lit("")) for field in fields))
    return make_valid_utf8(concat(record, lit("\n")))


def partition_by_tournament(df: DataFrame) -> DataFrame:
    """Add the ``tournament`` partition column, repartition by it and sort within partitions.

    Partitions are rebalanced by runtime size, so a small tournament produces one file and a large
    league is split across many tasks.
    """
    number = col("tournament_number")
    partition_value = when(
        number.rlike(_SAFE_PARTITION_VALUE_PATTERN), number
    ).otherwise(sha1(number))
    return _sort_for_write(
        df.withColumn("tournament", partition_value).hint("rebalance", "tournament")
    )


def write_partitioned_decklists(
    df: DataFrame,
    path: str,
    extension: str = "csv",
    header: bool = False,
    copies_col: str | None = None,
    gzipped: bool = False,
) -> None:
    """Write ``partition_by_tournament`` output like ``write_decklists``, without reshuffling."""
    file_format = normalize_extension(extension)
    companion_text = when(col("companion"), "True").when(~col("companion"), "False")
    df = df.withColumn("companion", companion_text)
    separator = SEPARATORS[file_format]
    records_per_file = RECORDS_PER_GZIP_FILE if gzipped else RECORDS_PER_FILE

    def maybe_expand_copies(lines_df: DataFrame) -> DataFrame:
        return expand_copies(lines_df, copies_col) if copies_col else lines_df

    if folders.is_open_to_tasks(df.sparkSession, path):
        subfolder = concat(
            lit("tournament="), coalesce("tournament", lit(_NULL_TOURNAMENT_PARTITION))
        )
        lines_df = maybe_expand_copies(
            df.withColumns(
                {"subfolder": subfolder, "line": _serialize_record(separator)}
            )
        )
        header_line = (
            separator.join(title for _, title, _ in DECKLIST_LAYOUT) + "\n"
            if header
            else ""
        )
        append_lines(
            lines_df,
            path,
            f".{file_format}.gz" if gzipped else f".{file_format}",
            header_line,
            records_per_file,
        )
        return
    (
        _sort_for_write(maybe_expand_copies(df))
        .select(
            "tournament",
            *(col(name).alias(title) for name, title, _ in DECKLIST_LAYOUT),
        )
        .write.mode("append")
        .partitionBy("tournament")
        .options(**_CSV_DIALECT_OPTIONS, **_NO_CHECKSUM_OPTIONS)
        .options(extension=file_format, maxRecordsPerFile=records_per_file)
        .csv(
            path, sep=separator, header=header, compression="gzip" if gzipped else None
        )
    )


def write_decklists(
    df: DataFrame,
    path: str,
    extension: str = "csv",
    header: bool = False,
    copies_col: str | None = None,
    gzipped: bool = False,
) -> None:
    """Append the nine decklist columns to files in ``path/tournament=<number>/``.

    The rows are shuffled once. If ``copies_col`` is given, each row is then repeated as many times
    as that column specifies. CSV output written with ``header`` can be read back by
    ``read_decklists``, even if it is ``gzipped``.
    """
    write_partitioned_decklists(
        partition_by_tournament(df), path, extension, header, copies_col, gzipped
    )


def read_written_decklists(
    spark: SparkSession, path: str, extension: str = "csv", header: bool = False
) -> DataFrame:
    """Read the uncompressed output of ``write_decklists``, converting empty strings to null."""
    file_format = normalize_extension(extension)
    if folders.is_directory(spark, path) and folders.is_open_to_tasks(spark, path):
        raw_df = read_delimited(
            spark,
            path,
            f".{file_format}",
            DECKLIST_COLUMNS,
            SEPARATORS[file_format],
            header,
        )
        return raw_df.withColumns(
            {
                name: empty_to_null(col(name)).try_cast(dtype)
                for name, _, dtype in DECKLIST_LAYOUT
            }
        )
    with batched_listing(spark):
        records_df = (
            spark.read.schema(DECKLIST_RECORD_SCHEMA)
            .options(
                **_CSV_DIALECT_OPTIONS,
                recursiveFileLookup=True,
                pathGlobFilter=f"*.{file_format}",
            )
            .csv(path, sep=SEPARATORS[file_format], header=header, multiLine=True)
        )
    string_columns = (name for name, _, dtype in DECKLIST_LAYOUT if dtype == "string")
    return records_df.withColumns(
        {name: empty_to_null(col(name)) for name in string_columns}
    )
