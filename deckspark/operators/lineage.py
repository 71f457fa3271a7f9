"""Deck lineage: exact duplicates, one-card variants and changes between a player's decks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_append,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from deckspark.operators.lines import (
    ZONE_AND_CARD,
    deck_cards,
    listed_lines,
    collect_main_sets,
)
from deckspark.plans.components import components_by_shared_key
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_previous
from deckspark.plans.staging import materialize

_HASH_HALVES = ("high", "low")


def find_identical_decks(lines: DataFrame) -> DataFrame:
    """Return decks that have exact duplicates, each with the earliest deck in its group.

    Decks are grouped by the SHA-256 of their sorted contents, so card lists are shuffled only once.
    """
    content_hash = sha2(to_json("cards"), 256).alias("content")
    decks = deck_cards(listed_lines(lines), ZONE_AND_CARD)
    decks = materialize(decks.select("deck_id", "since", content_hash))
    groups = decks.groupBy("content").agg(
        F.min(struct("since", "deck_id"))["deck_id"].alias("first_deck_id"),
        count("*").alias("group_size"),
    )
    duplicates = attach(
        decks, groups.filter(col("group_size") > 1), ["content"], "inner"
    )
    return duplicates.select("deck_id", "first_deck_id", "group_size")


def _card_hash(half: str, card: Column) -> Column:
    return xxhash64(lit(half), card)


def _card_set_hash(half: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        "cards", zero, lambda acc, card: acc.bitwiseXOR(_card_hash(half, card))
    )


def find_deck_families(lines: DataFrame) -> DataFrame:
    """Group decks into connected components, linking main decks that differ by one card.

    Two card sets are within one change if and only if they are equal after dropping at most one
    card from each. A set's 128-bit fingerprint is the XOR of its card hashes, so dropping a card
    takes one more XOR. Each set emits one key per card, which avoids pairwise comparison.
    """
    fingerprint = {half: _card_set_hash(half) for half in _HASH_HALVES}
    decks = materialize(collect_main_sets(lines).withColumns(fingerprint))
    distinct_sets = materialize(
        decks.groupBy(*_HASH_HALVES).agg(
            F.min("deck_id").alias("list_id"),
            count("*").alias("decks"),
            any_value("cards").alias("cards"),
        )
    )
    dropped_card = col("left_out")
    null_card = lit(None).cast("string")
    keys = distinct_sets.withColumn(
        "left_out", explode(array_append("cards", null_card))
    )
    for half in _HASH_HALVES:
        dropped_hash = when(
            dropped_card.isNotNull(), _card_hash(half, dropped_card)
        ).otherwise(0)
        keys = keys.withColumn(half, col(half).bitwiseXOR(dropped_hash))
    components = components_by_shared_key(
        keys.select("list_id", *_HASH_HALVES), "list_id", list(_HASH_HALVES)
    )

    members = distinct_sets.join(components, "list_id", "left").select(
        *_HASH_HALVES, "decks", coalesce("root", "list_id").alias("family_id")
    )
    family_sizes = members.groupBy("family_id").agg(F.sum("decks").alias("family_size"))
    families = attach(decks, attach(members, family_sizes, ["family_id"]), _HASH_HALVES)
    return families.select("deck_id", "family_id", "family_size")


def deck_changes(lines: DataFrame) -> DataFrame:
    """Count copies kept, added and removed between an account's successive decks, ignoring zone."""
    account_key = ["player_username"]
    account_lines = listed_lines(lines).filter(col("player_username").isNotNull())
    decks = deck_cards(account_lines, ["card"], per=account_key).select(
        *account_key, "deck_id", "since", struct("deck_id", "cards").alias("new")
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)

    shared_copies = map_zip_with(
        map_from_entries("old.cards"),
        map_from_entries("new.cards"),
        lambda _, old, new: least(zeroifnull(old), zeroifnull(new)),
    )
    return (
        with_previous(decks, account_key, ["since", "deck_id"], "new", "old")
        .filter(col("old").isNotNull())
        .withColumn("kept", sum_array(map_values(shared_copies)))
        .select(
            *account_key,
            "deck_id",
            col("old.deck_id").alias("previous_deck_id"),
            "kept",
            (sum_array(col("new.cards.copies")) - col("kept")).alias("added"),
            (sum_array(col("old.cards.copies")) - col("kept")).alias("removed"),
        )
    )
