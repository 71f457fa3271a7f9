"""Skew-tolerant lookup joins, and Bloom filters that let most rows skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from deckspark.plans.staging import is_broadcast, materialize, materialize_lookup

# Maximum number of 64-bit words (one per row) in a Bloom filter, which bounds its broadcast size.
SIEVE_WORDS = 2**20
# With more keys than bits, a Bloom filter would reject too few rows to justify a second scan.
MOST_SIEVED_KEYS = 64 * SIEVE_WORDS

_KEY_HASH = "_key_hash"
_BLOOM_KEY = "_sieve_key"


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows``, which may have skewed keys, to a lookup with few rows per key.

    No broadcast is forced: Spark broadcasts the lookup if its measured size is small, and
    otherwise splits the skewed partitions of ``rows`` across tasks. Splitting requires that both
    sides come directly from a shuffle and that nothing downstream reuses the partitioning, which
    does not hold for the most common lookup, an aggregate by the join key. Adding a hash of the
    key to the join keys gives the join its own shuffles, so skew splitting always applies.
    """
    key_hash = F.hash(*(col(name).cast("string") for name in on))
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [*on, _KEY_HASH], how
    )
    left_cols = rows.columns
    return joined.select(
        *left_cols,
        *(name for name in joined.columns if name not in (*left_cols, _KEY_HASH))
    )


def _get_bloom_word_and_bit(key: str) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), SIEVE_WORDS), bit


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the values of ``key``, as a DataFrame of bounded size."""
    word, bit = _get_bloom_word_and_bit(key)
    return keys.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, without a shuffle.

    The plan is the same at any size: a more saturated filter only yields more false positives.
    """
    word, bit = _get_bloom_word_and_bit(key)
    joined = rows.join(broadcast(bloom_filter), word == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(bit) != 0
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join wide ``rows`` to a ``materialize_lookup`` result that matches only some of them.

    If the lookup is broadcast, no rows are shuffled. Otherwise only rows that pass a Bloom filter
    of its keys are shuffled, or all rows if it has too many keys for a filter. All three
    strategies return the same result.
    """
    if is_broadcast(lookup):
        joined = rows.join(lookup, list(on), how)
        return joined.select(*rows.columns, *joined.drop(*rows.columns).columns)
    if lookup.count() > MOST_SIEVED_KEYS:
        return attach(rows, lookup, on, how)
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    bloom_filter = build_bloom_filter(
        lookup.select(key_hash.alias(_BLOOM_KEY)), _BLOOM_KEY
    )
    candidates, unmatched = split_by_bloom_filter(
        rows.withColumn(_BLOOM_KEY, key_hash), bloom_filter, _BLOOM_KEY
    )
    joined = attach(candidates.drop(_BLOOM_KEY), lookup, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched.drop(_BLOOM_KEY), allowMissingColumns=True)


def semi_join_wide_rows(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join wide ``rows`` to ``lookup`` on ``key``, shuffling very few of them.

    A small key set is broadcast. A larger one is resolved on the key column alone: a Bloom filter
    of the key set rejects most non-matches, an anti-join on the rest finds the false positives,
    and those go into a second Bloom filter. A row that passes only the first filter is a definite
    match and needs no shuffle. Only rows that pass both filters are joined.
    """
    row_bytes = 32 + octet_length(col(key).cast("string"))
    keys = materialize_lookup(lookup.select(key).dropna().distinct(), row_bytes)
    if is_broadcast(keys):
        return rows.join(keys, key, "left_semi").select(rows.columns)
    candidates, _ = split_by_bloom_filter(
        rows, materialize(build_bloom_filter(keys, key)), key
    )
    false_positive_filter = materialize(
        build_bloom_filter(
            attach(candidates.select(key), keys, [key], "left_anti"), key
        )
    )
    if false_positive_filter.isEmpty():
        return candidates
    unconfirmed, confirmed = split_by_bloom_filter(
        candidates, false_positive_filter, key
    )
    # Use an inner join because Catalyst would push a semi-join below the Bloom filters.
    return confirmed.unionByName(attach(unconfirmed, keys, [key], "inner"))
