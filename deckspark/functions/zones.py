"""Predicates for filtering card lines by validity and deck zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

MAIN = 0
SIDEBOARD = 1

# Maps each report zone to the keywords that select it. Earlier zones take precedence.
ZONE_KEYWORDS = {
    "all": ("all",),
    "main": ("main",),
    "sideboard": ("board", "sb"),
    "companion": ("comp",),
}
ZONES = tuple(ZONE_KEYWORDS)


def parse_zone(selector: str) -> str:
    """Parse a zone from free text such as ``Main deck`` or ``SB``, defaulting to ``all``."""
    text = selector.lower()
    matching_zones = (
        zone
        for zone, words in ZONE_KEYWORDS.items()
        if any(word in text for word in words)
    )
    return next(matching_zones, "all")


def in_zone(zone: str) -> Column:
    """Return whether a line is in a report zone. Zones overlap: a companion is also in ``main``."""
    return {
        "all": lit(True),
        "main": col("sideboard") == MAIN,
        "sideboard": col("sideboard") == SIDEBOARD,
        "companion": col("companion"),
    }[zone]


def is_played() -> Column:
    """Return whether a line has a non-null card and a positive quantity."""
    return col("card").isNotNull() & (col("qty") > 0)


def is_main_or_sideboard() -> Column:
    """Return whether a line belongs to the main deck or sideboard.

    The companion line is excluded because its card is also listed in the sideboard.
    """
    return ~col("companion") & col("sideboard").isin(MAIN, SIDEBOARD)


def is_main_card() -> Column:
    """Return whether a line adds at least one copy of a card to the main deck."""
    return is_played() & ~col("companion") & (col("sideboard") == MAIN)
