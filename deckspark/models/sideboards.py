"""Sideboard recommendations from association rules (main-deck card -> sideboard card)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from deckspark.functions.zones import MAIN, SIDEBOARD
from deckspark.operators.lines import listed_lines
from deckspark.plans.cooccurrence import count_together, prune_rare_items
from deckspark.plans.joins import attach
from deckspark.plans.ranking import top_k_per_group

NUM_SUGGESTIONS = 5

# Pseudo-count added to the confidence denominator to down-weight rules for rare main-deck cards.
_SMOOTHING_DECKS = 8


def deck_zones(lines: DataFrame) -> DataFrame:
    """Return each deck's distinct ``main`` and ``side`` cards and earliest timestamp, ``since``."""

    def collect_zone_cards(zone: int) -> Column:
        return collect_set(when(col("sideboard") == zone, col("card")))

    return (
        listed_lines(lines)
        .groupBy("deck_id")
        .agg(
            collect_zone_cards(MAIN).alias("main"),
            collect_zone_cards(SIDEBOARD).alias("side"),
            F.min("submitted_at").alias("since"),
        )
    )


def most_common_side_cards(decks: DataFrame, k: int = NUM_SUGGESTIONS) -> list[str]:
    """Return the ``k`` most common sideboard cards, used as baseline and cold-start fallback."""
    counts = decks.select(explode("side").alias("card")).groupBy("card").count()
    return [row["card"] for row in counts.orderBy(desc("count"), "card").take(k)]


def fit_rules(decks: DataFrame, k: int = NUM_SUGGESTIONS) -> DataFrame:
    """Return the top ``k`` rules by confidence per main card, as ``main_card, card, confidence``.

    A suggestion is scored by its highest-confidence rule, so no other rule could reach a deck's
    top ``k``. A card found in only one sideboard can rank only through the name tie-break, so it
    is pruned unless it is among that sideboard's first ``k`` by name.
    """
    main_counts = (
        decks.select(explode("main").alias("main_card")).groupBy("main_card").count()
    )
    pruned = prune_rare_items(decks, "deck_id", "side", min_baskets=2, spared=k)
    pair_counts = count_together(pruned, "main", "side").toDF(
        "main_card", "card", "decks"
    )
    confidence = col("decks") / (col("count") + _SMOOTHING_DECKS)
    rules = attach(pair_counts, main_counts, ["main_card"]).withColumn(
        "confidence", confidence
    )
    top_rules = top_k_per_group(rules, ["main_card"], [desc("confidence"), "card"], k)
    return top_rules.select("main_card", "card", "confidence")


def suggest_side_cards(
    decks: DataFrame, rules: DataFrame, fallback: list[str], k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Suggest ``k`` distinct cards per deck from ``main`` only, as ``deck_id, place, card``."""
    main_cards = decks.select("deck_id", explode("main").alias("main_card"))
    ranked = sort_array(
        collect_list(struct((-col("confidence")).alias("doubt"), "card"))
    )
    candidates = concat(
        array_compact(ranked["card"]), lit(fallback).cast("array<string>")
    )
    return (
        attach(main_cards, rules, ["main_card"])
        .groupBy("deck_id", "card")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("deck_id")
        .agg(F.slice(array_distinct(candidates), 1, k).alias("cards"))
        .select("deck_id", posexplode("cards").alias("at", "card"))
        .select("deck_id", (col("at") + 1).alias("place"), "card")
    )


def hit_rates(
    suggestions: DataFrame, decks: DataFrame, baseline: list[str]
) -> DataFrame:
    """Count the suggestions found in the actual sideboards, compared with a fixed ``baseline``."""

    def count_hits(cards: Column) -> Column:
        return zeroifnull(F.sum(size(array_intersect(cards, "side"))))

    suggestions_by_deck = suggestions.groupBy("deck_id").agg(
        collect_list("card").alias("offered")
    )
    totals = suggestions_by_deck.join(decks, "deck_id").agg(
        zeroifnull(F.sum(size("offered"))).alias("suggestions"),
        count_hits(col("offered")).alias("hits"),
        count_hits(lit(baseline).cast("array<string>")).alias("baseline_hits"),
    )
    return totals.withColumn("hit_rate", try_divide("hits", "suggestions"))
