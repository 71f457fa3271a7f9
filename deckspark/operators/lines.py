"""Reshape stored card lines to the grain a job needs: line, physical copy, deck card or deck."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from deckspark.functions.arrays import sum_copies
from deckspark.functions.zones import is_main_or_sideboard, is_main_card, is_played
from deckspark.plans.joins import attach, build_bloom_filter, split_by_bloom_filter
from deckspark.plans.staging import with_columns_evaluated_once, materialize

UNKNOWN_FORMAT = "unknown"
ZONE_AND_CARD = ("sideboard", "card")

# Limits on the copies exploded from one row, and on a deck's unaggregated lines held in memory.
COPIES_PER_CHUNK = 10_000
MAX_COLLECTED_POSITIONS = 1_000


def deduplicate_lines(
    lines: DataFrame, *columns: str, read_once: bool = False
) -> DataFrame:
    """Deduplicate lines, returning ``deck_id, pos`` and the given columns (all by default).

    Few decks are delivered twice, so shuffling every line would cost far more than the downstream
    reports. A first pass finds the decks with more rows than positions, shuffling only a count
    and a bitmask per deck. A Bloom filter of their ids lets the other lines skip the shuffle. The
    filter is materialized for reuse unless ``read_once`` says the result is only read once.
    """
    if columns:
        lines = lines.select("deck_id", "pos", *columns)
    num_positions = expr("bit_count(bit_or(shiftleft(1L, pos & 63)))")
    decks_with_duplicates = (
        lines.groupBy("deck_id", shiftright("pos", 6))
        .agg((count("*") > num_positions).alias("has_repeats"))
        .filter("has_repeats")
    )
    bloom_filter = build_bloom_filter(decks_with_duplicates, "deck_id")
    maybe_duplicated, unique = split_by_bloom_filter(
        lines, bloom_filter if read_once else materialize(bloom_filter), "deck_id"
    )
    return unique.unionByName(maybe_duplicated.distinct())


def played_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated lines that hold copies of a card, including the zone columns."""
    played = lines.filter(is_played())
    return deduplicate_lines(played, "qty", "card", "sideboard", "companion", *columns)


def listed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that add copies to a main deck or sideboard, without deduplicating."""
    return lines.filter(is_played() & is_main_or_sideboard())


def deck_cards(
    lines: DataFrame, card_keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per deck and ``per``, with sorted ``cards`` and earliest timestamp ``since``.

    ``cards`` holds structs of the ``card_keys`` columns and their summed ``copies``, counting
    duplicate lines once. This takes a single shuffle of one row per deck: tasks collect a deck's
    lines into a set, which also deduplicates them. The set stays small because lines beyond
    ``MAX_COLLECTED_POSITIONS`` are pre-aggregated; Parquet statistics let the scan skip that
    branch where no deck is that long.
    """
    deck_keys = ["deck_id", *per]
    first_submitted_at = F.min("submitted_at")
    is_within_limit = col("pos").between(0, MAX_COLLECTED_POSITIONS - 1)
    head = lines.filter(is_within_limit).select(
        *deck_keys, *card_keys, col("qty").alias("copies"), "pos", "submitted_at"
    )
    tail = (
        lines.filter(~is_within_limit)
        .select(*deck_keys, *card_keys, "qty", "pos", "submitted_at")
        .distinct()
        .groupBy(*deck_keys, *card_keys)
        .agg(F.sum("qty").alias("copies"), first_submitted_at.alias("submitted_at"))
    )
    collected = (
        head.unionByName(tail, allowMissingColumns=True)
        .groupBy(*deck_keys)
        .agg(
            collect_set(struct(*card_keys, "copies", "pos")).alias("lines"),
            first_submitted_at.alias("since"),
        )
    )
    return with_columns_evaluated_once(
        collected, cards=sum_copies(col("lines"), card_keys)
    ).drop("lines")


def collect_main_sets(lines: DataFrame, *keys: str) -> DataFrame:
    """Return each deck's sorted, distinct main-deck ``cards``, omitting decks that have none."""
    cards = sort_array(collect_set("card")).alias("cards")
    return lines.filter(is_main_card()).groupBy("deck_id", *keys).agg(cards)


def expand_copies(lines: DataFrame, qty_column: str = "qty") -> DataFrame:
    """Explode lines to one row per copy, with a zero-based ``copy_no``; drop non-positive qty.

    Every copy keeps its line's qty, so count the rows rather than summing it. Lines are exploded
    without a shuffle, except that a very large qty is chunked and repartitioned to avoid skew.
    """
    qty, offset = col(qty_column), col("_first")
    small_lines = lines.filter(qty.between(1, COPIES_PER_CHUNK)).withColumn(
        "_first", lit(0)
    )
    chunks = (
        lines.filter(qty > COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(0), qty - 1, lit(COPIES_PER_CHUNK))))
        .repartition(lines.sparkSession.sparkContext.defaultParallelism)
    )
    copy_numbers = sequence(
        offset, offset + least(qty - offset, lit(COPIES_PER_CHUNK)) - 1
    )
    return (
        small_lines.unionByName(chunks)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_first")
    )


def attach_deck_metadata(
    lines: DataFrame, metadata: DataFrame, keys: Sequence[str] = ("deck_id",)
) -> DataFrame:
    """Left join each deck's player and tournament columns onto its lines."""
    return attach(lines, metadata, keys)


def with_format(df: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add the tournament's ``game_format``, defaulting to ``unknown`` if it is missing."""
    formats = tournaments.select("tournament_number", "game_format")
    return attach(df, formats, ["tournament_number"]).fillna(
        UNKNOWN_FORMAT, ["game_format"]
    )


def filter_newer_decks(
    incoming: DataFrame, stored: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return incoming rows whose deck is not stored yet or has an older ``timestamp_column``."""
    latest = stored.groupBy("deck_id").agg(F.max(timestamp_column).alias("_stored"))
    is_newer = col("_stored").isNull() | (col(timestamp_column) > col("_stored"))
    return attach(incoming, latest, ["deck_id"]).filter(is_newer).drop("_stored")
