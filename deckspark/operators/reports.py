"""Reports on the most played cards.

The counting functions take a ``weight``. None counts rows, for data with one row per physical
card. A column name such as ``qty`` sums that column, which avoids exploding lines to count them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from deckspark.functions.zones import ZONES, in_zone, parse_zone
from deckspark.operators.lines import deduplicate_lines
from deckspark.plans.ranking import top_k_per_group

# Default row limits for rankings, listings by name and previews.
TOP_CARDS = 10
CARDS_BY_NAME = 15
PREVIEW_ROWS = 10


def get_row_weight(weight: str | None) -> Column:
    """Return the number of cards a row represents."""
    return col(weight) if weight else lit(1)


def _filter_countable_rows(rows: DataFrame, weight: str | None) -> DataFrame:
    return rows.filter(col("card").isNotNull() & (get_row_weight(weight) > 0))


def _get_ranking_order() -> list[Column]:
    return [desc("total"), asc("card")]


def filter_zone(rows: DataFrame, zone: str) -> DataFrame:
    """Filter to a zone given as free text, such as ``main``, ``SB`` or ``Companions``."""
    return rows.filter(in_zone(parse_zone(zone)))


def count_cards(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``card, total`` for every non-null card."""
    return (
        _filter_countable_rows(rows, weight)
        .groupBy("card")
        .agg(F.sum(get_row_weight(weight)).alias("total"))
    )


def top_cards(
    rows: DataFrame, zone: str = "all", k: int = TOP_CARDS, weight: str | None = None
) -> DataFrame:
    """Return the ``k`` most played cards in a zone, breaking ties by ascending name."""
    return (
        count_cards(filter_zone(rows, zone), weight)
        .orderBy(*_get_ranking_order())
        .limit(k)
    )


def top_main_cards(
    rows: DataFrame, k: int = TOP_CARDS, weight: str | None = None
) -> DataFrame:
    """Return the most played main-deck cards, including companion lines."""
    return top_cards(rows, "main", k, weight)


def top_sideboard_cards(
    rows: DataFrame, k: int = TOP_CARDS, weight: str | None = None
) -> DataFrame:
    """Return the most played sideboard cards."""
    return top_cards(rows, "sideboard", k, weight)


def top_companions(
    rows: DataFrame, k: int = TOP_CARDS, weight: str | None = None
) -> DataFrame:
    """Return the most played companions."""
    return top_cards(rows, "companion", k, weight)


def compute_zone_totals(
    rows: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``zone, card, total`` for all four zones with a single scan and aggregation."""
    zone_sums = (
        F.sum(when(in_zone(zone), get_row_weight(weight))).alias(zone) for zone in ZONES
    )
    return (
        _filter_countable_rows(rows, weight)
        .groupBy(*by, "card")
        .agg(*zone_sums)
        .unpivot([*by, "card"], list(ZONES), "zone", "total")
        .filter(col("total").isNotNull())
        .select(*by, "zone", "card", "total")
    )


def rank_totals(totals: DataFrame, by: Sequence[str], k: int = TOP_CARDS) -> DataFrame:
    """Return the top ``k`` card totals in each group, with a 1-based ``place``."""
    ranked = top_k_per_group(totals, by, _get_ranking_order(), k)
    return ranked.select(*by, "place", "card", "total")


def rank_cards_by_zone(
    rows: DataFrame,
    k: int = TOP_CARDS,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` most played cards per zone for each ``by`` group."""
    return rank_totals(compute_zone_totals(rows, weight, by), [*by, "zone"], k)


def get_rankings_for_selectors(
    rankings: DataFrame, selectors: Sequence[str]
) -> DataFrame:
    """Pair each free-text selector with the ranking of the zone it refers to."""
    selector_cols = (
        when(col("zone") == parse_zone(text), text) for text in dict.fromkeys(selectors)
    )
    return rankings.select(
        explode(array_compact(array(*selector_cols))).alias("selector"), "*"
    )


def count_cards_by_name(
    rows: DataFrame,
    descending: bool = False,
    k: int = CARDS_BY_NAME,
    weight: str | None = None,
) -> DataFrame:
    """Return the counts of the first or last ``k`` cards in name order."""
    return count_cards(rows, weight).orderBy("card", ascending=not descending).limit(k)


def count_first_and_last_cards_by_name(
    rows: DataFrame, k: int = CARDS_BY_NAME, weight: str | None = None
) -> DataFrame:
    """Union ``count_cards_by_name`` in both sort directions, with a 1-based ``place`` in each."""

    def count_in_direction(direction: str) -> DataFrame:
        descending = direction == "desc"
        sorted_cards = sort_array(
            collect_list(struct("card", "total")), asc=not descending
        )
        return (
            count_cards_by_name(rows, descending, k, weight)
            .agg(sorted_cards.alias("cards"))
            .select(
                lit(direction).alias("direction"),
                posexplode("cards").alias("at", "entry"),
            )
            .select("direction", (col("at") + 1).alias("place"), "entry.*")
        )

    return count_in_direction("asc").unionByName(count_in_direction("desc"))


def preview_rows(
    rows: DataFrame, order_by: Sequence[str | Column], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, since a table has no inherent row order."""
    return rows.orderBy(*order_by).limit(n)


def card_totals(lines: DataFrame) -> DataFrame:
    """Count each card's stored lines and its copies, overall and per zone."""

    def sum_copies(zone: str) -> Column:
        return F.sum(when(in_zone(zone) & (col("qty") > 0), col("qty")).otherwise(0))

    non_null_lines = lines.filter(col("card").isNotNull())
    return (
        deduplicate_lines(non_null_lines, "qty", "card", "sideboard", "companion")
        .groupBy("card")
        .agg(
            count("*").alias("line_count"),
            sum_copies("all").alias("copies"),
            sum_copies("main").alias("main_copies"),
            sum_copies("sideboard").alias("sideboard_copies"),
            sum_copies("companion").alias("companion_copies"),
        )
    )


def merge_misspelled_totals(totals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge each misspelled card's ``card_totals`` row into that of its ``suggestion``."""
    sums = (F.sum(name).alias(name) for name in totals.columns if name != "card")
    return (
        totals.join(corrections.select("card", "suggestion"), "card", "left")
        .groupBy(coalesce("suggestion", "card").alias("card"))
        .agg(count("*").alias("spellings"), *sums)
    )
