"""Reconstruct decks and their card lines from CSV records that have no deck id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)

from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_previous, with_preceding_sum
from deckspark.plans.staging import materialize

DECK_OWNER_COLUMNS = ("player_name", "player_username", "tournament_number")
CARD_LINE_COLUMNS = ("qty", "card", "sideboard", "companion")
DECK_KEY_COLUMNS = ("file_name", "deck_no")

# One running sum packs both counters: decks in the high 32 bits, lines in the low 32 bits.
_DECK_NO_MULTIPLIER = 2**32


def _build_numbered_lines(runs: DataFrame) -> DataFrame:
    """Return one row per card line, with sequential ``deck_no`` and ``line_no`` within each file."""
    file_key, order = ["file_name"], ["record_no"]
    values = struct(
        struct(*DECK_OWNER_COLUMNS).alias("owner"),
        struct(*CARD_LINE_COLUMNS).alias("line"),
    )
    records = materialize(
        runs.select(*file_key, *order, "repeats", values.alias("now"))
    )
    is_new_deck = ~col("now.owner").eqNullSafe(col("was.owner"))
    is_new_line = ~col("now").eqNullSafe(col("was"))
    increment = is_new_deck.cast("long") * _DECK_NO_MULTIPLIER + is_new_line.cast(
        "long"
    )
    increments = (
        with_previous(records, file_key, order, "now", "was")
        .withColumn("step", increment)
        .drop("was")
    )
    running_total = col("before") + col("step")
    lines = (
        with_preceding_sum(increments, file_key, order, col("step"), "before")
        .groupBy(
            *file_key,
            shiftright(running_total, 32).cast("int").alias("deck_no"),
            (running_total % _DECK_NO_MULTIPLIER).alias("line_no"),
            "now",
        )
        .agg(F.sum("repeats").alias("records"))
        .select(*DECK_KEY_COLUMNS, "line_no", "records", "now.owner.*", "now.line.*")
    )
    unit_qty = greatest("qty", lit(1))
    rounded_qty = col("records") + pmod(-col("records"), unit_qty)
    return lines.withColumn("qty", rounded_qty).drop("records")


def _find_repeated_decks(lines: DataFrame) -> DataFrame:
    """Find decks that repeat one sequence of lines, with the largest repeat count as ``pastes``.

    The repeat count must divide the frequency of the deck's least frequent line (``rarest``),
    so most decks can skip the check.
    """
    candidate_counts = F.filter(
        sequence(lit(2).cast("long"), "rarest"),
        lambda n: (col("rarest") % n == 0) & (col("lines") % n == 0),
    )
    candidate_lines = lines.filter(col("rarest") > 1)
    line = struct(*CARD_LINE_COLUMNS)
    candidates = candidate_lines.filter(col("pos") == 0).select(
        *DECK_KEY_COLUMNS, explode(candidate_counts).alias("pastes")
    )
    return (
        attach(candidate_lines, candidates, DECK_KEY_COLUMNS, "inner")
        .groupBy(*DECK_KEY_COLUMNS, "pastes", expr("pos % (lines div pastes)"))
        .agg((F.min(line) == F.max(line)).alias("agrees"))
        .groupBy(*DECK_KEY_COLUMNS, "pastes")
        .agg(bool_and("agrees").alias("fits"))
        .filter("fits")
        .groupBy(*DECK_KEY_COLUMNS)
        .agg(F.max("pastes").cast("int").alias("pastes"))
    )


def recover_decks(runs: DataFrame) -> DataFrame:
    """Reconstruct the card lines of each file's decks from its accepted runs of records.

    Consecutive records with the same player, account and tournament form a deck, and consecutive
    identical records form a line. A line's ``qty`` is its record count rounded up to a multiple of
    the records' Qty, so files with one record per line and one per copy give the same result.
    A deck pasted several times in a row is deduplicated, with its repeat count in ``pastes``.
    Comparisons are null-safe.
    """
    lines = materialize(_build_numbered_lines(runs))
    deck_stats = (
        lines.groupBy(*DECK_KEY_COLUMNS, *CARD_LINE_COLUMNS)
        .agg(count("*").alias("times"), F.min("line_no").alias("first"))
        .groupBy(*DECK_KEY_COLUMNS)
        .agg(
            F.sum("times").alias("lines"),
            F.min("times").alias("rarest"),
            F.min("first").alias("first"),
        )
    )
    pos = (col("line_no") - col("first")).cast("int")
    indexed_lines = attach(lines, materialize(deck_stats), DECK_KEY_COLUMNS).withColumn(
        "pos", pos
    )
    return (
        attach(indexed_lines, _find_repeated_decks(indexed_lines), DECK_KEY_COLUMNS)
        .fillna(1, ["pastes"])
        .filter(expr("pos < lines div pastes"))
        .select(
            *DECK_KEY_COLUMNS, "pos", *CARD_LINE_COLUMNS, *DECK_OWNER_COLUMNS, "pastes"
        )
    )
