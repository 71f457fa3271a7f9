"""Build card lines from deck pages: select fetches, flag zones and report missing pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_entries,
    map_zip_with,
    max_by,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from deckspark.operators.lines import deduplicate_lines, filter_newer_decks
from deckspark.operators.page_parsing import (
    COMPANION_LABEL,
    FETCH_KEY,
    PLAYER_COLUMNS,
    TOURNAMENT_COLUMNS,
    extract_headers,
    parse_pages,
)
from deckspark.operators.players import registered_ids
from deckspark.plans.joins import (
    attach,
    join_sparse_lookup,
    semi_join_wide_rows,
    build_bloom_filter,
    split_by_bloom_filter,
)
from deckspark.plans.ordered import with_previous
from deckspark.plans.ranking import latest_per_group
from deckspark.plans.staging import materialize, materialize_lookup
from deckspark.schemas import LINE_COLUMNS

DECK_URL_PREFIX = "https://decks.example/Decklist/View/"


def extract_players(pages: DataFrame) -> DataFrame:
    """Extract the display name and username from each fetch's first author element."""
    return extract_headers(pages).select(*FETCH_KEY, *PLAYER_COLUMNS)


def extract_tournaments(pages: DataFrame) -> DataFrame:
    """Extract the name and number from each fetch's first tournament element."""
    return extract_headers(pages).select(*FETCH_KEY, *TOURNAMENT_COLUMNS)


def rejected_fetches(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected fetches with their reason and HTML."""
    rejected = parsed.filter(col("reason").isNotNull()).select(
        *FETCH_KEY, "reason", "html"
    )
    return rejected.dropDuplicates(list(FETCH_KEY))


def usable_fetches(parsed: DataFrame) -> DataFrame:
    """Return the usable fetches, deduplicated by fetch key."""
    return (
        parsed.filter(col("reason").isNull())
        .drop("reason", "html")
        .dropDuplicates(list(FETCH_KEY))
    )


def latest_usable_fetches(parsed: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each deck."""
    usable = parsed.filter(col("reason").isNull()).drop("reason", "html")
    return latest_per_group(usable, ["deck_id"], ["fetched_at"])


def zip_cells_padded(fetches: DataFrame) -> DataFrame:
    """Zip quantity and card cells into rows, padding the shorter array with nulls."""
    zipped = arrays_zip("quantities", "cards")
    pairs = fetches.select("*", posexplode(zipped).alias("pos", "pair"))
    cell_columns = {"qty": col("pair.quantities"), "card": col("pair.cards")}
    return pairs.withColumns(cell_columns).drop(
        "pair", "quantities", "cards", "sections"
    )


def is_paired() -> Column:
    return col("qty").isNotNull() & col("card").isNotNull()


def _sideboard_flag(keys: Sequence[str]) -> Column:
    reverse_window = Window.partitionBy(*keys).orderBy(desc("pos"))
    copies_after = F.sum("qty").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (coalesce(copies_after, lit(0)) < col("last_count")).cast("int")


def _companion_flag() -> Column:
    return (col("pos") == 0) & coalesce("has_companion", lit(False))


def build_card_lines(fetches: DataFrame) -> DataFrame:
    """Explode distinct usable fetches into card lines with sideboard and companion flags.

    Other columns are preserved. A quantity without a card still counts towards the sideboard
    before it is dropped.
    """
    helper_columns = {
        "last_count": try_element_at("sections", lit(-1))["section_qty"],
        "has_companion": array_contains("sections.label", COMPANION_LABEL),
    }
    flag_columns = {
        "sideboard": _sideboard_flag(FETCH_KEY),
        "companion": _companion_flag(),
    }
    lines = zip_cells_padded(fetches.withColumns(helper_columns)).withColumns(
        flag_columns
    )
    return lines.filter(is_paired()).drop(*helper_columns)


def explode_sections(fetches: DataFrame) -> DataFrame:
    """Return one row per section heading, with its declared count and total listed copies."""
    sections = fetches.select(
        *FETCH_KEY, posexplode("sections").alias("section_pos", "section")
    )
    return sections.select(*FETCH_KEY, "section_pos", "section.*")


def zip_cells_truncated(fetches: DataFrame) -> DataFrame:
    """Return unflagged ``pos, qty, card`` rows for each fetch, truncated to the shorter array."""
    return (
        zip_cells_padded(fetches)
        .filter(is_paired())
        .select(*FETCH_KEY, "pos", "qty", "card")
    )


def extract_card_lines(pages: DataFrame) -> DataFrame:
    """Extract the card lines of every usable fetch, without zone flags."""
    return zip_cells_truncated(usable_fetches(parse_pages(pages)))


def extract_sections(pages: DataFrame) -> DataFrame:
    """Extract the section headings of every usable fetch."""
    return explode_sections(usable_fetches(parse_pages(pages)))


def flag_sideboard(
    lines: DataFrame, sections: DataFrame, keys: Sequence[str] = FETCH_KEY
) -> DataFrame:
    """Add ``sideboard``: 1 if the following lines total fewer copies than the last section declares.

    The last section is treated as the sideboard regardless of its label, and a line that spans
    the boundary is flagged in full. ``keys`` identify a single page.
    """
    last_counts = sections.groupBy(*keys).agg(
        max_by("section_qty", "section_pos").alias("last_count")
    )
    flagged = attach(lines, last_counts, keys).withColumn(
        "sideboard", _sideboard_flag(keys)
    )
    return flagged.drop("last_count")


def flag_companion(
    lines: DataFrame, sections: DataFrame, keys: Sequence[str] = FETCH_KEY
) -> DataFrame:
    """Add ``companion``: true on the first line of a page that has a ``Companion`` section."""
    companion_lookup = sections.groupBy(*keys).agg(
        bool_or(col("label") == COMPANION_LABEL).alias("has_companion")
    )
    flagged = attach(lines, companion_lookup, keys).withColumn(
        "companion", _companion_flag()
    )
    return flagged.drop("has_companion")


def current_decklists(
    parsed: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return the card lines of each deck's latest usable fetch, with ``fetched_at`` and registry ids."""
    # Join ids before exploding pages into lines, to avoid shuffling the exploded rows.
    if registry is None:
        parsed = parsed.withColumn("player_id", lit(None).cast("bigint"))
    else:
        player_ids = registered_ids(registry).withColumnRenamed(
            "username", "player_username"
        )
        parsed = attach(parsed, player_ids, ["player_username"])
    return build_card_lines(latest_usable_fetches(parsed)).select(
        *LINE_COLUMNS, "fetched_at"
    )


def build_decklists(pages: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Build card lines with sideboard, companion, player and tournament in one scan of the pages."""
    return current_decklists(parse_pages(pages), registry).drop("fetched_at")


def pages_for_ids(ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page rows of the listed decks; duplicate ids do not duplicate rows.

    Matching uses only the ids, so the HTML is not shuffled.
    """
    return semi_join_wide_rows(pages, ids, "deck_id")


def parse_listed_pages(ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Apply ``parse_pages`` to the listed decks, joining parsed values rather than raw pages.

    A Bloom filter drops most other pages first. An inner join is used because Catalyst would
    push a semi-join below the parsing.
    """
    deck_ids = ids.select("deck_id").distinct()
    candidate_pages, _ = split_by_bloom_filter(
        pages, build_bloom_filter(deck_ids, "deck_id"), "deck_id"
    )
    return attach(parse_pages(candidate_pages), deck_ids, ["deck_id"], "inner")


def with_deck_urls(ids: DataFrame, base_url: str = DECK_URL_PREFIX) -> DataFrame:
    """Add each deck's page ``url``."""
    return ids.withColumn("url", concat(lit(base_url), "deck_id"))


def decks_without_page(ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return listed decks whose page is ``missing`` or always ``rejected``, with their sheet count."""
    sheet_counts = ids.groupBy("deck_id").agg(
        count_distinct("sheet_id").alias("sheets")
    )
    fetched = parsed.groupBy("deck_id").agg(
        bool_or(col("reason").isNull()).alias("usable")
    )
    status = when(col("usable").isNull(), "missing").when(~col("usable"), "rejected")
    decks = sheet_counts.join(fetched, "deck_id", "left").withColumn("status", status)
    return decks.filter(col("status").isNotNull()).select("deck_id", "status", "sheets")


def revision_diffs(pages: DataFrame) -> DataFrame:
    """Return the cards whose quantity changed between a deck's consecutive usable fetches."""
    refetch_flags = pages.groupBy("deck_id").agg(
        (F.min("fetched_at") < F.max("fetched_at")).alias("again")
    )
    lines = build_card_lines(
        usable_fetches(parse_listed_pages(refetch_flags.filter("again"), pages))
    )

    counted_qty = when((col("qty") > 0) & ~col("companion"), col("qty"))
    entry = when(
        col("copies").isNotNull(), struct(struct("sideboard", "card"), "copies")
    )
    revisions = (
        lines.groupBy(*FETCH_KEY, "sideboard", "card")
        .agg(F.sum(counted_qty).alias("copies"))
        .groupBy(*FETCH_KEY)
        .agg(map_from_entries(collect_list(entry)).alias("content"))
        .select(*FETCH_KEY, struct("fetched_at", "content").alias("new"))
    )
    qty_pairs = map_zip_with(
        "old.content",
        "new.content",
        lambda _, old, new: struct(
            zeroifnull(old).alias("old_qty"), zeroifnull(new).alias("new_qty")
        ),
    )
    return (
        with_previous(revisions, ["deck_id"], ["fetched_at"], "new", "old")
        .select(
            *FETCH_KEY,
            col("old.fetched_at").alias("previous_fetched_at"),
            explode(qty_pairs)
        )
        .select(*FETCH_KEY, "previous_fetched_at", "key.*", "value.*")
        .filter(col("old_qty") != col("new_qty"))
    )


def upsert_newer_pages(
    stored: DataFrame, parsed: DataFrame, registry: DataFrame
) -> DataFrame:
    """Deduplicate the stored lines and upsert each deck that has a newer usable page."""
    fetches = parsed.drop("html").withColumn("submitted_at", col("fetched_at"))
    updates = materialize(
        current_decklists(filter_newer_decks(fetches, stored, "submitted_at"), registry)
    )
    updated_ids = materialize_lookup(
        updates.select("deck_id", lit(True).alias("paged")).distinct(), 64
    )
    # Use an outer join because Catalyst would push an anti-join below the Bloom filter.
    flagged = join_sparse_lookup(
        deduplicate_lines(stored.select(*LINE_COLUMNS)), updated_ids, ["deck_id"]
    )
    unchanged = flagged.filter(col("paged").isNull()).drop("paged")
    return unchanged.unionByName(updates.select(*LINE_COLUMNS))
