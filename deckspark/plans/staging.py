"""Utilities for controlling materialization, expression evaluation and partitioning."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.types import StructType

from deckspark import folders

LARGEST_BROADCAST_BYTES = 32 * 2**20
FILES_PER_CORE = 4

_TEMP_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, folders.TemporaryDirectory] = (
    WeakKeyDictionary()
)
_BROADCAST_LOOKUPS: WeakSet[DataFrame] = WeakSet()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deckspark-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, deleted when the application exits."""
    return folders.TemporaryDirectory(spark, _get_checkpoint_dir(spark)).path


def _write_and_read_back(
    rows: DataFrame, spark: SparkSession, empty_folder: str
) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder)
    return spark.read.schema(rows.schema).parquet(empty_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing to Parquet in the checkpoint directory and reading it back.

    The data survives executor loss and gives the optimizer accurate size statistics. Without
    them, size estimates for iterative joins would grow without bound.
    """
    spark = rows.sparkSession
    temp_dir = folders.TemporaryDirectory(spark, _get_checkpoint_dir(spark))
    materialized_df = _write_and_read_back(rows, spark, temp_dir.path)
    _TEMP_FOLDER_BY_DF[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards."""
    for df in dfs:
        _TEMP_FOLDER_BY_DF.pop(df).remove()


@contextmanager
def materialized_for_block(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for use in ``spark`` and delete the files on exit.

    This keeps streaming jobs from accumulating temporary files.
    """
    temp_dir = folders.TemporaryDirectory(spark, _get_checkpoint_dir(spark))
    try:
        yield _write_and_read_back(rows, spark, temp_dir.path)
    finally:
        temp_dir.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_lookup(rows: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint if it is small enough.

    Measuring the size before the join is planned avoids shuffling the other side. A larger
    lookup falls back to a shuffle join, with the same result.
    """
    lookup_df, metrics = materialize_with_metrics(
        rows, size=F.sum(lit(row_bytes).cast("long"))
    )
    if (metrics["size"] or 0) > LARGEST_BROADCAST_BYTES:
        return lookup_df
    broadcast_df = broadcast(lookup_df)
    _TEMP_FOLDER_BY_DF[broadcast_df] = _TEMP_FOLDER_BY_DF.pop(lookup_df)
    _BROADCAST_LOOKUPS.add(broadcast_df)
    return broadcast_df


def is_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether ``materialize_lookup`` marked this DataFrame for broadcast."""
    return lookup_df in _BROADCAST_LOOKUPS


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections don't recompute them.

    Catalyst inlines an expression into each filter that it pushes below a projection, but
    pushes nothing into a generator.
    """
    fields = (expr.alias(name) for name, expr in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def combine_in_chunks(
    rows: DataFrame,
    combine: Callable[[pa.Table], pa.Table | Iterable[pa.Table]],
    schema: StructType | str,
    chunk_rows: int,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Pre-aggregate each partition by applying ``combine`` to chunks of about ``chunk_rows`` rows.

    Chunks larger than an Arrow batch aggregate better, and capping their size bounds task memory.
    Pass a nested function, which is serialized with the job, so that executors don't need to
    import it. It may yield a large result as several tables. A chunk of wide rows is flushed
    early, at about ``chunk_bytes``.
    """

    def iter_chunks(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            byte_limit_reached = (
                chunk_bytes and sum(b.nbytes for b in buffer) >= chunk_bytes
            )
            if byte_limit_reached or sum(map(len, buffer)) >= chunk_rows:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    def combine_partition(batches):
        for chunk in iter_chunks(batches):
            result = combine(pa.Table.from_batches(chunk))
            for table in [result] if isinstance(result, pa.Table) else result:
                yield from table.to_batches(max_chunksize=100_000)

    return rows.mapInArrow(combine_partition, schema)


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition an input whose scan would leave most cores idle; large inputs aren't shuffled."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.isStreaming or 2 * documents.rdd.getNumPartitions() >= num_cores:
        return documents
    return documents.repartition(num_cores)


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition a small shuffle result to write one file per core, not per shuffle partition.

    The shuffle partition count is tuned for a job's largest table, and with one tiny file per
    partition the per-file overhead dominates reads and writes. The input is returned unchanged
    if the shuffle partition count is already low.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        <= FILES_PER_CORE * num_cores
    ):
        return rows
    return rows.repartition(num_cores)
