"""Read and validate input tables, stored as ``<name>.parquet`` files or folders in a data folder."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from deckspark import folders
from deckspark.schemas import TABLE_SCHEMAS
from deckspark.session import small_tasks

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"


class SchemaError(ValueError):
    """Raised when an input table or column is missing, or a column has the wrong type."""


def table_path(source: str, name: str) -> str:
    """Return the path of the table ``name`` in the data folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether ``source`` is a data folder containing the table ``name``."""
    return folders.is_directory(spark, source) and folders.exists(
        spark, table_path(source, name)
    )


def use_small_tasks(*table_names: str) -> Callable[[Callable], Callable]:
    """Decorate a job to run in ``small_tasks``, sized for the given tables found in its source."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark: SparkSession, source: str, *args, **options) -> DataFrame:
            paths = (
                table_path(source, name)
                for name in table_names
                if has_table(spark, source, name)
            )
            with small_tasks(
                spark, sum(folders.get_total_size(spark, path) for path in paths)
            ):
                return job(spark, source, *args, **options)

        return wrapper

    return decorator


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: str, *table_names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, source, name) for name in table_names]


def read_registry(spark: SparkSession, source: str) -> DataFrame:
    """Read the player id registry, or return an empty DataFrame if the table is missing."""
    if has_table(spark, source, "id_registry"):
        return read_table(spark, source, "id_registry")
    return create_empty_df(spark, TABLE_SCHEMAS["id_registry"])


def create_file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create the reader used by all streams, which picks up new paths regardless of file age."""
    return spark.readStream.options(maxFileAge=UNLIMITED_FILE_AGE, **options)


def stream_table(spark: SparkSession, source: str, name: str, **options) -> DataFrame:
    """Stream an input table as files are added to it, passing ``options`` to the file source."""
    path = table_path(source, name)
    if not folders.is_directory(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        create_file_stream_reader(spark, **options)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )


def validate_tables(spark: SparkSession, source: str, *table_names: str) -> None:
    """Raise a single ``SchemaError`` listing every missing table and missing or mistyped column."""
    errors = []
    for name in table_names:
        if not has_table(spark, source, name):
            errors.append(f"{name} is missing")
            continue
        actual_types = dict(spark.read.parquet(table_path(source, name)).dtypes)
        for field in StructType.fromDDL(TABLE_SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError(f"in {source}: {'; '.join(errors)}")
