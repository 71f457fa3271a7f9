"""Jobs that compute card statistics across the stored decks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deckspark.operators import audits, metagame, packages, reports
from deckspark.operators.lines import played_lines
from deckspark.sources.inputs import read_table, read_tables

SELECTORS = ("All", "Main deck", "SB", "sideboard", "Companions", "top")


def card_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count each card's deck lines, and its copies overall and per zone."""
    return reports.card_totals(read_table(spark, source, "deck_lines"))


def most_played_by_selector(
    spark: SparkSession,
    source: str,
    selectors: Sequence[str] = SELECTORS,
    k: int = reports.TOP_CARDS,
) -> DataFrame:
    """Rank the most played cards for each free-text zone selector, such as ``SB``."""
    lines = played_lines(read_table(spark, source, "deck_lines"))
    return reports.get_rankings_for_selectors(
        reports.rank_cards_by_zone(lines, k, "qty"), selectors
    )


def top_cards_per_tournament(
    spark: SparkSession, source: str, k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played cards per tournament and zone."""
    lines = played_lines(read_table(spark, source, "deck_lines"), "tournament_number")
    return reports.rank_cards_by_zone(lines, k, "qty", by=["tournament_number"])


def card_play_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each card's share of decks and number of copies played, per format."""
    return metagame.play_rates(*read_tables(spark, source, "deck_lines", "tournaments"))


def card_trends_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly trends in each card's share of decks."""
    return metagame.weekly_trends(read_table(spark, source, "deck_lines"))


def companion_share(spark: SparkSession, source: str) -> DataFrame:
    """Count the decks using each companion, or no companion, per format and month."""
    return metagame.companion_share(
        *read_tables(spark, source, "deck_lines", "tournaments")
    )


def card_pairs(
    spark: SparkSession, source: str, min_decks: int = metagame.MIN_DECKS_TOGETHER
) -> DataFrame:
    """Find card pairs that co-occur in main decks and compute their lift."""
    return metagame.card_pairs(read_table(spark, source, "deck_lines"), min_decks)


def frequent_card_packages(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of three or four main-deck cards per format (minimum support 0.05)."""
    return packages.find_frequent_packages(
        *read_tables(spark, source, "deck_lines", "tournaments")
    )


def card_name_repair(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the catalog name for each misspelled card, so that its counts can be merged."""
    return audits.card_name_repairs(
        *read_tables(spark, source, "deck_lines", "card_catalog")
    )


def repaired_card_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute card totals with misspellings merged into their catalog names."""
    return reports.merge_misspelled_totals(
        card_totals(spark, source), card_name_repair(spark, source)
    )
