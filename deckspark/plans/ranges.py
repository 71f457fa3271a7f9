"""Compute persistable bounds for evenly sized key ranges, and look up the range of a key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

KEYS_PER_TASK = 1_000_000


def compute_range_bounds(keys: DataFrame, num_ranges: int) -> list[str]:
    """Return the lower bound of every range except the first, as JSON objects in ascending order.

    With too few distinct keys, the leading ranges are empty. With no keys, there are no bounds.
    """
    if num_ranges == 1:
        return []
    # A range may hold more keys than one task should sort, so it can span several partitions.
    num_partitions = num_ranges * (1 + keys.count() // (num_ranges * KEYS_PER_TASK))
    by_partition = keys.repartitionByRange(num_partitions, *keys.columns).groupBy(
        spark_partition_id()
    )
    min_keys = by_partition.agg(F.min(struct(*keys.columns)).alias("key"))
    sorted_keys = sort_array(collect_list("key"))
    (bounds,) = min_keys.agg(transform(sorted_keys, lambda key: to_json(key))).first()
    bounds = bounds[:: ceil(len(bounds) / num_ranges) or 1]
    return bounds[:1] * (num_ranges - len(bounds)) + bounds[1:]


def get_range_index(key: StructType, bounds: Sequence[str]) -> Column:
    """Binary search ``bounds`` from ``compute_range_bounds`` to count those <= the row's ``key``."""
    key_type = (
        f"struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in key)}>"
    )
    row_key = struct(*key.names).cast(key_type)
    bounds_array = from_json(lit(f"[{','.join(bounds)}]"), f"array<{key_type}>")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= row_key, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
