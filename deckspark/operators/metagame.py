"""What the field plays: cards, companions and archetypes by format and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    rank,
    sequence,
    struct,
    when,
    zeroifnull,
)

from deckspark.functions.arrays import sum_copies
from deckspark.functions.periods import utc_month, utc_week
from deckspark.functions.zones import MAIN, is_played
from deckspark.operators.lines import (
    ZONE_AND_CARD,
    deck_cards,
    listed_lines,
    collect_main_sets,
    with_format,
)
from deckspark.operators.sheets import with_qualified_flag
from deckspark.plans.cooccurrence import count_together, prune_rare_items
from deckspark.plans.joins import attach
from deckspark.plans.ranking import top_k_per_group
from deckspark.plans.staging import materialize, materialize_with_metrics

MAIN_DECK_SIZE = 60
SIDEBOARD_SIZE = 15
MIN_DECKS_TOGETHER = 5
NO_COMPANION = "(none)"

_METAGAME_KEY = ("game_format", "month_start")


def _card_usage(
    cards: DataFrame, field: str, by: Sequence[str], *sums: Column
) -> DataFrame:
    """``decks`` per ``field`` and ``by``, and their ``share`` of the field's decks.

    ``cards`` has a row per deck and ``by``, numbered within the deck by ``at``. Each deck has
    one first row, so counting those gives the field's size without a second pass.
    """
    firsts = count_if(col("at") == 0).alias("firsts")
    counts = materialize(
        cards.groupBy(field, *by).agg(count("*").alias("decks"), *sums, firsts)
    )
    sizes = counts.groupBy(field).agg(F.sum("firsts").alias("size"))
    shares = attach(counts, sizes, [field]).withColumn(
        "share", col("decks") / col("size")
    )
    return shares.drop("firsts", "size")


def play_rates(lines: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per format, zone and card: the share of decks playing it, and their mean copies."""
    entries = deck_cards(listed_lines(lines), ZONE_AND_CARD, per=["tournament_number"])
    # A deck whose lines name several tournaments of one format is still one deck.
    merged = sum_copies(flatten("parts"), ZONE_AND_CARD)
    whole = when(F.size("parts") == 1, get("parts", 0)).otherwise(merged)
    cards = (
        with_format(entries, tournaments)
        .groupBy("deck_id", "game_format")
        .agg(collect_list("cards").alias("parts"))
        .select("game_format", posexplode(whole).alias("at", "entry"))
        .select("game_format", "at", "entry.*")
    )
    usage = _card_usage(
        cards, "game_format", ZONE_AND_CARD, F.sum("copies").alias("copies")
    )
    rates = {"mean_copies": col("copies") / col("decks"), "play_rate": col("share")}
    return usage.withColumns(rates).drop("share")


def card_shares(lines: DataFrame, period: Column) -> DataFrame:
    """``period, card, decks, share``: how many of a period's decks play a card in any zone."""
    cards = (
        lines.filter(is_played())
        .groupBy("deck_id", period.alias("period"))
        .agg(collect_set("card").alias("cards"))
        .select("period", posexplode("cards").alias("at", "card"))
    )
    return _card_usage(cards, "period", ["card"])


def weekly_trends(lines: DataFrame) -> DataFrame:
    """Each card's share of a week's decks beside the calendar week before.

    A card that vanished shows once more, with 0. After a week without decks there is nothing
    to compare with, so the previous share is null.
    """
    shares = card_shares(lines, utc_week("submitted_at")).withColumnRenamed(
        "period", "week_start"
    )
    carried = shares.select(
        date_add("week_start", 7).alias("week_start"),
        "card",
        col("share").alias("before"),
    )
    both = shares.join(carried, ["week_start", "card"], "full")
    weeks = both.groupBy("week_start").agg(
        (count("share") > 0).alias("is_played"),
        (count("before") > 0).alias("has_before"),
    )
    share = zeroifnull("share")
    previous = when(col("has_before"), zeroifnull("before"))
    return attach(both, weeks.filter("is_played"), ["week_start"], "inner").select(
        "week_start",
        "card",
        zeroifnull("decks").alias("decks"),
        share.alias("share"),
        previous.alias("previous_share"),
        (share - previous).alias("share_change"),
    )


def _with_metagame_share(counts: DataFrame) -> DataFrame:
    """The window runs over counts, one row per companion or archetype, not over decks."""
    field = F.sum("decks").over(Window.partitionBy(*_METAGAME_KEY))
    return counts.withColumn("share", col("decks") / field)


def companion_share(lines: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per format and month, the decks using each companion or none."""
    entries = lines.groupBy(
        "deck_id", "tournament_number", utc_month("submitted_at").alias("month_start")
    ).agg(collect_set(when(col("companion"), col("card"))).alias("companions"))
    chosen = coalesce(F.min(array_min("companions")), lit(NO_COMPANION))
    return _with_metagame_share(
        with_format(entries, tournaments)
        .groupBy(*_METAGAME_KEY, "deck_id")
        .agg(chosen.alias("companion_card"))
        .groupBy(*_METAGAME_KEY, "companion_card")
        .agg(count("*").alias("decks"))
    )


def archetype_share(
    lines: DataFrame, labels: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Per format and month, each archetype's labelled decks, players, share and place."""
    month = utc_month("submitted_at").alias("month_start")
    entries = lines.select(
        "deck_id", "tournament_number", "player_username", month
    ).distinct()
    counts = (
        with_format(attach(entries, labels, ["deck_id"], "inner"), tournaments)
        .groupBy(*_METAGAME_KEY, "archetype")
        .agg(
            count_distinct("deck_id").alias("decks"),
            count_distinct("player_username").alias("players"),
        )
    )
    place = rank().over(Window.partitionBy(*_METAGAME_KEY).orderBy(desc("decks")))
    return _with_metagame_share(counts).withColumn("place", place)


def consensus_decklists(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Each archetype's typical main deck and sideboard.

    The first, second, third ... copy of each card compete for the zone's places, backed by the
    number of labelled decks that play at least so many.
    """
    zone = ["archetype", "sideboard"]
    size = when(col("sideboard") == MAIN, MAIN_DECK_SIZE).otherwise(SIDEBOARD_SIZE)
    slots = (
        deck_cards(listed_lines(lines), ZONE_AND_CARD)
        .join(labels, "deck_id")
        .select("archetype", inline("cards"))
        .groupBy(*zone, "card", least("copies", size).alias("copies"))
        .count()
        .withColumn("nth", explode(sequence(lit(1), "copies")))
        .groupBy(*zone, "card", "nth")
        .agg(F.sum("count").alias("support"))
    )
    return (
        top_k_per_group(slots, zone, [desc("support"), "card", "nth"], MAIN_DECK_SIZE)
        .filter(col("place") <= size)
        .groupBy(*zone, "card")
        .agg(count("*").cast("int").alias("copies"), F.max("support").alias("decks"))
    )


def card_pairs(lines: DataFrame, min_decks: int = MIN_DECKS_TOGETHER) -> DataFrame:
    """Pairs of cards that at least ``min_decks`` main decks share, and their lift over chance.

    A card in fewer decks is in no such pair. Long lists lose those cards before they are paired.
    """
    sets, counted = materialize_with_metrics(collect_main_sets(lines), decks=count("*"))
    singles = sets.select(explode("cards").alias("card")).groupBy("card").count()
    baskets = prune_rare_items(sets, "deck_id", "cards", min_decks)
    pairs = count_together(baskets, "cards").toDF("card_a", "card_b", "decks")
    pairs = pairs.filter(col("decks") >= min_decks)
    for side in "ab":
        pairs = attach(
            pairs, singles.toDF(f"card_{side}", f"decks_{side}"), [f"card_{side}"]
        )
    by_chance = col("decks_a").cast("double") * col("decks_b")
    return pairs.withColumn("lift", col("decks") * float(counted["decks"]) / by_chance)


def qualified_card_usage(
    lines: DataFrame, ids: DataFrame, standings: DataFrame
) -> DataFrame:
    """For each card, the sheets' entries playing it and those whose player made the cut."""
    cards = (
        lines.filter((col("qty") > 0) & ~col("companion"))
        .groupBy("deck_id", col("player_name").alias("player"), "card")
        .agg(F.sum("qty").alias("copies"))
        .groupBy("deck_id", "player")
        .agg(collect_list(struct("card", "copies")).alias("cards"))
    )
    entries = attach(
        ids.select("sheet_id", "deck_id").distinct(), cards, ["deck_id"], "inner"
    )
    return (
        with_qualified_flag(entries, standings)
        .select("qualified", inline("cards"))
        .groupBy("card")
        .agg(
            count("*").alias("entries"),
            count_if("qualified").alias("qualified_entries"),
            F.sum(col("copies") * col("qualified").cast("int")).alias(
                "qualified_copies"
            ),
        )
        .withColumn("conversion", col("qualified_entries") / col("entries"))
    )
