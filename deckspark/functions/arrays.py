"""Grouping and aggregation within array columns, without a shuffle or hash table."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return get(transform(array(value), body), 0)


def map_runs(
    items: Column,
    is_equal: Callable[[Column, Column], Column],
    map_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``map_fn(start, length)`` to each run of consecutive equal items (0-based start)."""

    def mark_run_start(item: Column, index: Column) -> Column:
        return when((index == 0) | ~is_equal(item, get(items, index - 1)), index)

    def map_all_runs(starts: Column) -> Column:
        def map_run(start: Column, run_index: Column) -> Column:
            return map_fn(
                start, coalesce(get(starts, run_index + 1), size(items)) - start
            )

        return transform(starts, map_run)

    return let(F.filter(transform(items, mark_run_start), isnotnull), map_all_runs)


def sum_copies(entries: Column, keys: Sequence[str]) -> Column:
    """Sort an array of structs and sum ``copies`` by ``keys``, which must be the leading fields."""

    def keys_equal(left: Column, right: Column) -> Column:
        return reduce(
            and_, (left[key].eqNullSafe(right[key]) for key in reversed(keys))
        )

    def merge_runs(sorted_entries: Column) -> Column:
        def sum_run(start: Column, length: Column) -> Column:
            first = get(sorted_entries, start)
            run = F.slice(sorted_entries, start + 1, length)
            copies = aggregate(
                run, lit(0).cast("bigint"), lambda acc, x: acc + x["copies"]
            )
            copies = when(length == 1, first["copies"]).otherwise(copies)
            return struct(
                *(first[key].alias(key) for key in keys), copies.alias("copies")
            )

        return map_runs(sorted_entries, keys_equal, sum_run)

    return let(sort_array(entries), merge_runs)
