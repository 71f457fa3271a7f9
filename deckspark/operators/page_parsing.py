"""Parse and validate deck pages.

Parsing is a projection and needs no shuffle, so downstream steps shuffle only the few values
extracted from each page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from deckspark.functions import markup
from deckspark.functions.text import empty_to_null, to_integer
from deckspark.plans.staging import with_columns_evaluated_once

# The markup of a deck page: element classes, link targets and section labels.
CARD_CELL = "decklist-builder-card-name-cell"
QUANTITY_CELL = "decklist-builder-card-quantity-cell"
LABEL_CELL = "decklist-builder-section-label-cell"
COUNT_CELL = "decklist-builder-section-quantity-cell"
AUTHOR_CLASS = "decklist-card-title-author"
TOURNAMENT_CLASS = "decklist-card-info-tournament mr-3"
USERNAME_HREF_PATTERN = r"(?s)Index/(.*)"
TOURNAMENT_HREF_PATTERN = r"/Tournament/View/([0-9]+)"
COMPANION_LABEL = "Companion"
SIDEBOARD_LABEL = "Sideboard"

FETCH_KEY = ("deck_id", "fetched_at")
PLAYER_COLUMNS = ("player_name", "player_username")
TOURNAMENT_COLUMNS = ("tournament_name", "tournament_number")


def _filter_cells(kind: str) -> Column:
    return F.filter("cells", lambda cell: cell["kind"] == kind)


def _cell_value(kind: Column, content: Column) -> Column:
    """Return the link content of a card cell, or the full content of any other cell."""
    return when(kind == CARD_CELL, markup.extract_link_content(content)).otherwise(
        content
    )


def _parse_cell(text: Column, at: Column) -> Column:
    """Build a struct of a decoded cell's index, kind, text and number (quantities and counts only)."""
    kind = get("kinds", at)
    number = when(kind == QUANTITY_CELL, to_integer(text)).when(
        kind == COUNT_CELL, regexp_extract(text, r"\A[0-9]+", 0).try_cast("int")
    )
    return struct(
        at.alias("at"), kind.alias("kind"), text.alias("text"), number.alias("number")
    )


def _parse_section(label: Column, index: Column) -> Column:
    """Build a struct of a label, the count at its index and the total quantity up to the next label."""

    def add_quantity(total: Column, cell: Column) -> Column:
        return total + when(cell["kind"] == QUANTITY_CELL, cell["number"]).otherwise(0)

    end = coalesce(get("labels", index + 1)["at"], size("cells"))
    section_cells = F.slice("cells", label["at"] + 1, end - label["at"])
    listed_qty = aggregate(section_cells, lit(0).cast("bigint"), add_quantity)
    return struct(
        label["text"].alias("label"),
        get("counts", index).alias("section_qty"),
        listed_qty.alias("listed_qty"),
    )


def _with_links(pages: DataFrame) -> DataFrame:
    """Add ``page`` (HTML without comments or scripts) and ``links`` (raw header link texts and targets)."""
    page = col("page")
    pages = with_columns_evaluated_once(
        pages, page=markup.strip_comments_and_scripts(coalesce("html", lit("")))
    )
    pages = with_columns_evaluated_once(
        pages,
        author=markup.extract_element_through_link(
            page, markup.has_class_pattern(AUTHOR_CLASS)
        ),
        event=markup.extract_element_through_link(
            page, markup.exact_class_pattern(TOURNAMENT_CLASS)
        ),
    )
    links = concat(
        markup.extract_enclosed_link(col("author")),
        markup.extract_enclosed_link(col("event")),
    )
    return pages.withColumn("links", links)


def _header_columns() -> dict[str, Column]:
    """Return the player and tournament columns derived from ``header``, the decoded ``links``."""
    player_name, player_href, tournament_name, tournament_href = (
        get("header", i) for i in range(4)
    )
    return {
        "player_name": empty_to_null(player_name),
        "player_username": empty_to_null(
            regexp_extract(player_href, USERNAME_HREF_PATTERN, 1)
        ),
        "tournament_name": empty_to_null(tournament_name),
        "tournament_number": empty_to_null(
            regexp_extract(tournament_href, TOURNAMENT_HREF_PATTERN, 1)
        ),
    }


def _reject_reason() -> Column:
    def any_null(column_names: Sequence[str]) -> Column:
        return exists(array(*column_names), isnull)

    num_labels = size("labels")
    has_missing_count = (size("counts") < num_labels) | exists(
        F.slice("counts", 1, num_labels), isnull
    )
    return (
        when(col("hidden"), "hidden_file")
        .when(col("is_blank"), "no_html")
        .when(any_null(PLAYER_COLUMNS), "no_player")
        .when(any_null(TOURNAMENT_COLUMNS), "no_tournament")
        .when(array_contains("cards", ""), "bad_card")
        .when(exists("quantities", isnull), "bad_quantity")
        .when((num_labels == 0) | has_missing_count, "bad_section")
        .when((size("cards") == 0) | (size("quantities") == 0), "no_cards")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page row into header values, ``cards``, ``quantities``, ``sections`` and ``reason``.

    ``reason`` is null for a usable page and otherwise names the first failed check. ``html`` is
    retained only for rejected pages. Comments and scripts are ignored, entities are decoded, and
    text is not trimmed.
    """
    cell_classes = "|".join((CARD_CELL, QUANTITY_CELL, LABEL_CELL, COUNT_CELL))
    kinds, contents = markup.extract_table_cells(col("page"), f"({cell_classes})")
    texts = transform(zip_with("kinds", contents, _cell_value), markup.without_tags)

    if "hidden" not in pages.columns:
        pages = pages.withColumn("hidden", lit(False))
    parsed = pages.withColumn("is_blank", coalesce("html", lit("")) == "")
    parsed = with_columns_evaluated_once(_with_links(parsed), kinds=kinds)
    parsed = with_columns_evaluated_once(parsed, texts=texts)
    parsed = with_columns_evaluated_once(
        parsed,
        header=markup.decode_entities(col("links")),
        cells=transform(markup.decode_entities(col("texts")), _parse_cell),
    )
    parsed = with_columns_evaluated_once(
        parsed,
        **_header_columns(),
        cards=_filter_cells(CARD_CELL)["text"],
        quantities=_filter_cells(QUANTITY_CELL)["number"],
        labels=_filter_cells(LABEL_CELL),
        counts=_filter_cells(COUNT_CELL)["number"],
    )
    return parsed.withColumn("reason", _reject_reason()).select(
        *FETCH_KEY,
        *PLAYER_COLUMNS,
        *TOURNAMENT_COLUMNS,
        "cards",
        "quantities",
        transform("labels", _parse_section).alias("sections"),
        "reason",
        when(col("reason").isNotNull(), col("html")).alias("html"),
    )


def extract_headers(pages: DataFrame) -> DataFrame:
    """Extract the player and tournament of each distinct fetch, usable or not; missing values are null."""
    headers = with_columns_evaluated_once(
        _with_links(pages), header=markup.decode_entities(col("links"))
    )
    return (
        headers.withColumns(_header_columns())
        .select(*FETCH_KEY, *PLAYER_COLUMNS, *TOURNAMENT_COLUMNS)
        .distinct()
    )
