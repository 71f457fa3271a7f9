"""Running aggregates per key that avoid sending all of a key's rows to one task.

A plain window sorts each key in a single task, which creates stragglers on hot keys such as a
league or the name ``Guest``. Here rows are range-partitioned by key and sort order, so a hot key
spans as many evenly sized partitions as it needs. The window runs within each partition, and the
key's aggregate over earlier partitions is joined in from a summary of at most two rows per
partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from deckspark.plans.staging import materialize


def _preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    partition_agg: Column,
    running_agg: Callable[[str], Column],
) -> DataFrame:
    """Aggregate a key's preceding rows in this partition (``_near``) and earlier ones (``_far``)."""
    # Range bounds are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    key = struct(lit(0).alias("_any"), *keys)
    key_summary = struct(key.alias("_key"), "_summary")
    # Only the first and last keys of a partition can span other partitions.
    boundary_summaries = (
        partitioned.groupBy("_slice", *keys)
        .agg(partition_agg.alias("_summary"))
        .groupBy("_slice")
        .agg(
            array(min_by(key_summary, key), max_by(key_summary, key)).alias("_ends"),
            least(count("*"), lit(2)).cast("int").alias("_keys"),
        )
        .select("_slice", inline(F.slice("_ends", 1, col("_keys"))))
    )
    partition_prefixes = boundary_summaries.select(
        "_slice",
        "_key",
        running_agg("_summary")
        .over(_preceding_rows_window(["_key"], ["_slice"]))
        .alias("_far"),
    )
    return (
        partitioned.withColumn(
            "_near",
            running_agg(value).over(_preceding_rows_window(["_slice", *keys], order)),
        )
        .withColumn("_key", key)
        .join(broadcast(partition_prefixes), ["_slice", "_key"], "left")
        .drop("_slice", "_key")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` in the key's preceding rows, or null if none.

    ``order`` is ascending and should be unique within a key. This works as a lag or, over a
    union of two tables, as an as-of join.
    """
    last_non_null = max_by(value, when(col(value).isNotNull(), struct(*order)))
    scanned = _prefix_scan(
        rows, keys, order, value, last_non_null, lambda column: last(column, True)
    )
    return scanned.withColumn(name, coalesce("_near", "_far")).drop("_near", "_far")


def with_preceding_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's preceding rows, or 0 for the first row."""
    scanned = _prefix_scan(
        rows.withColumn("_term", value), keys, order, "_term", F.sum("_term"), F.sum
    )
    total = coalesce("_near", lit(0)) + coalesce("_far", lit(0))
    return scanned.withColumn(name, total).drop("_term", "_near", "_far")


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the maximum non-null ``value`` in the key's preceding rows, or null if none."""
    scanned = _prefix_scan(rows, keys, order, value, F.max(value), F.max)
    return scanned.withColumn(name, greatest("_near", "_far")).drop("_near", "_far")


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``: the row's 0-based index within its key."""
    return with_preceding_sum(rows, keys, order, lit(1), name)
