"""Frequent itemset mining for packages: sets of cards shared by many main decks of a format.

The search is level-wise (Apriori) over bitmaps. Decks are packed into blocks with one bitmap per
frequent card, and a package's deck count is the popcount of the AND of its cards' bitmaps. Deck
subsets are never enumerated, so a list of hundreds of cards costs the same as any other. FP-growth
is unsuitable: it can't cap itemsets at four cards, and one popular list has a million subsets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from deckspark.operators.lines import collect_main_sets, with_format
from deckspark.plans.joins import attach
from deckspark.plans.staging import materialize

MIN_DECKS = 5
MIN_SUPPORT_DENOMINATOR = 20
PACKAGE_SIZES = range(3, 5)

_BITMAP_COLUMNS = [f"word_{index}" for index in range(16)]
_DECKS_PER_SHARD = 100_000
_BLOCK_KEY = ("game_format", "shard", "block")


def _card_sets_by_format(lines: DataFrame, tournaments: DataFrame) -> DataFrame:
    return (
        with_format(collect_main_sets(lines, "tournament_number"), tournaments)
        .select("game_format", "deck_id", explode("cards").alias("card"))
        .groupBy("game_format", "deck_id")
        .agg(collect_set("card").alias("cards"))
    )


def _num_shards() -> Column:
    return ceil(col("field") / _DECKS_PER_SHARD)


def _build_bitmaps(
    card_sets: DataFrame, format_sizes: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per block of decks, mapping each frequent item to a bitmap of its decks."""
    shard = pmod(xxhash64("deck_id"), _num_shards())
    deck_index = (
        row_number().over(Window.partitionBy("game_format", "shard").orderBy("deck_id"))
        - 1
    )
    word_index = shiftright("seat", 6)
    card_bits = (
        attach(card_sets, format_sizes, ["game_format"])
        .withColumn("shard", shard)
        .withColumn("seat", deck_index)
        .select(
            "game_format",
            "shard",
            floor(word_index / len(_BITMAP_COLUMNS)).alias("block"),
            (word_index % len(_BITMAP_COLUMNS)).alias("word"),
            expr("shiftleft(1L, seat % 64)").alias("bit"),
            explode("cards").alias("card"),
        )
    )
    words = (
        bit_or(when(col("word") == index, col("bit")).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        attach(card_bits, items, ["game_format", "card"], "inner")
        .groupBy(*_BLOCK_KEY, "item")
        .agg(struct(*words).alias("bitmap"))
        .groupBy(*_BLOCK_KEY)
        .agg(map_from_entries(collect_list(struct("item", "bitmap"))).alias("bitmaps"))
        .select("game_format", "shard", "bitmaps")
    )


def _item_columns(size: int) -> list[str]:
    return [f"item_{index}" for index in range(size)]


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate sorted itemsets of ``size`` whose first and last ``size - 1`` items are frequent.

    This self-joins frequent itemsets, not decks, so its cost doesn't grow with the number of decks.
    """
    item_columns = _item_columns(size)
    prefixes = frequent.select("game_format", *item_columns[:-1])
    suffixes = prefixes.toDF("game_format", *item_columns[1:])
    candidates = prefixes.join(suffixes, ["game_format", *item_columns[1:-1]])
    return candidates.filter(col(item_columns[0]) < col(item_columns[-1]))


def _build_tiles(
    bitmaps: DataFrame, candidates: DataFrame, format_sizes: DataFrame
) -> DataFrame:
    """Join each candidate to every block of its format, partitioned by shard and salt (``lane``).

    A large format has many shards of decks. For a format with few, the candidates are salted
    across lanes so that the join stays parallel even when the bitmaps are small.
    """
    parallelism = bitmaps.sparkSession.sparkContext.defaultParallelism
    num_salts = ceil(2 * parallelism / _num_shards())
    join_keys = ["game_format", "shard", "lane"]

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), count - 1))

    blocks = attach(bitmaps, format_sizes, ["game_format"]).withColumn(
        "lane", explode_range(num_salts)
    )
    probes = attach(candidates, format_sizes, ["game_format"]).withColumn(
        "shard", explode_range(_num_shards())
    )
    probes = probes.withColumn("lane", pmod(xxhash64(*candidates.columns), num_salts))
    blocks, probes = (
        df.drop("field").repartition(2 * parallelism, *join_keys)
        for df in (blocks, probes)
    )
    return blocks.join(probes, join_keys)


def _count_support(
    bitmaps: DataFrame, candidates: DataFrame, format_sizes: DataFrame, size: int
) -> DataFrame:
    """Count the decks containing each candidate, partially aggregating within the join tasks."""
    item_columns = _item_columns(size)
    item_bitmaps = {
        f"held_{name}": try_element_at("bitmaps", col(name)) for name in item_columns
    }
    intersections = (
        " & ".join(f"{bitmap}.{word}" for bitmap in item_bitmaps)
        for word in _BITMAP_COLUMNS
    )
    deck_count = expr(" + ".join(f"bit_count({bits})" for bits in intersections))
    return (
        _build_tiles(bitmaps, candidates, format_sizes)
        .withColumns(item_bitmaps)
        .groupBy("game_format", *item_columns)
        .agg(F.sum(deck_count).alias("decks"))
    )


def find_frequent_packages(
    lines: DataFrame,
    tournaments: DataFrame,
    min_decks: int = MIN_DECKS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
    sizes: range = PACKAGE_SIZES,
) -> DataFrame:
    """Find packages in at least ``min_decks`` and ``1 / support_denominator`` of a format's main decks."""
    card_sets = materialize(_card_sets_by_format(lines, tournaments))
    format_sizes = materialize(
        card_sets.groupBy("game_format").agg(F.count("*").alias("field"))
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        deck_count = col("decks")
        is_frequent = (deck_count >= min_decks) & (
            deck_count * support_denominator >= col("field")
        )
        return attach(counts, format_sizes, ["game_format"]).filter(is_frequent)

    cards = card_sets.select("game_format", explode("cards").alias("card"))
    frequent_cards = filter_frequent(
        cards.groupBy("game_format", "card").agg(F.count("*").alias("decks"))
    )
    # The window is small: a format has at most support_denominator * mean set size frequent cards.
    item_id = row_number().over(Window.partitionBy("game_format").orderBy("card"))
    items = materialize(
        frequent_cards.select("game_format", "card", item_id.alias("item"))
    )
    bitmaps = materialize(_build_bitmaps(card_sets, format_sizes, items))

    frequent = items.withColumnRenamed("item", "item_0")
    package_dfs = []
    for size in range(2, sizes.stop):
        counts = _count_support(
            bitmaps, _generate_candidates(frequent, size), format_sizes, size
        )
        frequent = materialize(filter_frequent(counts))
        if size in sizes:
            package_dfs.append(
                frequent.withColumn("items", array(*_item_columns(size))).drop(
                    *_item_columns(size)
                )
            )

    card_names = items.groupBy("game_format").agg(
        sort_array(collect_list("card")).alias("names")
    )
    return attach(
        reduce(lambda a, b: a.unionByName(b), package_dfs), card_names, ["game_format"]
    ).select(
        "game_format",
        transform("items", lambda index: element_at("names", index)).alias("cards"),
        "decks",
        (col("decks") / col("field")).alias("support"),
    )
