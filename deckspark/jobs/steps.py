"""Jobs that run individual operators on the stored tables to inspect one step in isolation."""

from pyspark.sql import DataFrame, SparkSession

from deckspark.jobs.sheets import deck_id_list
from deckspark.operators import exports, lines, matches, pages, players, reports, sheets
from deckspark.operators.page_parsing import (
    FETCH_KEY,
    PLAYER_COLUMNS,
    TOURNAMENT_COLUMNS,
    parse_pages,
)
from deckspark.plans.staging import materialize, create_scratch_folder
from deckspark.schemas import LINE_COLUMNS
from deckspark.sources import deck_texts, decklists
from deckspark.sources.inputs import (
    use_small_tasks,
    read_registry,
    read_table,
    read_tables,
)
from deckspark.sources.pages import read_deck_pages
from deckspark.sources.sheets import read_results_sheet, read_standings_sheet


def _stored(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "deck_lines").select(*LINE_COLUMNS)


def _read_played_lines(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return lines.played_lines(_stored(spark, source), *columns)


def _read_usable_fetches(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        pages.usable_fetches(parse_pages(read_deck_pages(spark, source)))
    )


def drop_blanks(spark: SparkSession, source: str) -> DataFrame:
    """Drop standings rows with a blank player or blank points."""
    return sheets.drop_blanks(read_standings_sheet(spark, source), ["player", "points"])


def drop_header(spark: SparkSession, source: str) -> DataFrame:
    """Drop blank standings rows, then drop each tab's first remaining row as its header."""
    return sheets.drop_header(drop_blanks(spark, source))


def standings(spark: SparkSession, source: str) -> DataFrame:
    """Return the parsed standings alongside the raw points text."""
    return sheets.parse_standings(read_standings_sheet(spark, source))


def match_results(spark: SparkSession, source: str) -> DataFrame:
    """Return the sheets' parsed match results without writing them to a table."""
    return sheets.parse_match_results(read_results_sheet(spark, source))


def classify_results(spark: SparkSession, source: str) -> DataFrame:
    """Assign a result code to every distinct match report, including corrected ones."""
    return matches.classify_results(
        read_table(spark, source, "match_reports").distinct()
    )


def deck_urls(
    spark: SparkSession, source: str, base_url: str = pages.DECK_URL_PREFIX
) -> DataFrame:
    """Build the page URL for every deck ID listed in a sheet."""
    return pages.with_deck_urls(deck_id_list(spark, source), base_url)


def pages_for_ids(spark: SparkSession, source: str) -> DataFrame:
    """Look up the stored pages for the deck IDs listed in the sheets."""
    return pages.pages_for_ids(
        deck_id_list(spark, source), read_deck_pages(spark, source)
    )


def extract_players(spark: SparkSession, source: str) -> DataFrame:
    """Extract the player's name and username from every fetch."""
    return pages.extract_players(read_deck_pages(spark, source))


def extract_tournaments(spark: SparkSession, source: str) -> DataFrame:
    """Extract the tournament's name and ID from every fetch."""
    return pages.extract_tournaments(read_deck_pages(spark, source))


def extract_card_lines(spark: SparkSession, source: str) -> DataFrame:
    """Extract the quantities and cards from every valid fetch, including superseded ones."""
    return pages.extract_card_lines(read_deck_pages(spark, source))


def extract_sections(spark: SparkSession, source: str) -> DataFrame:
    """Extract the section headings from every valid fetch, including superseded ones."""
    return pages.extract_sections(read_deck_pages(spark, source))


def flag_sideboard(spark: SparkSession, source: str) -> DataFrame:
    """Flag sideboard cards among the quantity-card pairs of every valid fetch."""
    fetches_df = _read_usable_fetches(spark, source)
    cells_df = pages.zip_cells_padded(fetches_df).select(
        *FETCH_KEY, "pos", "qty", "card"
    )
    return pages.flag_sideboard(cells_df, pages.explode_sections(fetches_df)).filter(
        pages.is_paired()
    )


def flag_companion(spark: SparkSession, source: str) -> DataFrame:
    """Flag the companion among the quantity-card pairs of every valid fetch."""
    fetches_df = _read_usable_fetches(spark, source)
    return pages.flag_companion(
        pages.zip_cells_truncated(fetches_df), pages.explode_sections(fetches_df)
    )


def build_decklists(spark: SparkSession, source: str) -> DataFrame:
    """Return the card lines of each deck's latest valid page without writing them."""
    return pages.build_decklists(
        read_deck_pages(spark, source), read_registry(spark, source)
    )


def attach_deck_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Join each fetch's player and tournament columns to its card lines."""
    fetches_df = _read_usable_fetches(spark, source)
    headers_df = fetches_df.select(*FETCH_KEY, *PLAYER_COLUMNS, *TOURNAMENT_COLUMNS)
    return lines.attach_deck_metadata(
        pages.zip_cells_truncated(fetches_df), headers_df, FETCH_KEY
    )


def page_card_report(
    spark: SparkSession, source: str, k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played cards per zone directly from the pages, without writing any output."""
    return reports.rank_cards_by_zone(
        pages.build_decklists(read_deck_pages(spark, source)), k, "qty"
    )


def filter_zone(spark: SparkSession, source: str, zone: str = "sideboard") -> DataFrame:
    """Deduplicate the stored lines and filter them to one zone."""
    return reports.filter_zone(lines.deduplicate_lines(_stored(spark, source)), zone)


def card_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the copies of each card in the stored lines."""
    return reports.count_cards(_read_played_lines(spark, source), "qty")


def top_cards(
    spark: SparkSession, source: str, zone: str = "all", k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played cards in the stored lines."""
    return reports.top_cards(_read_played_lines(spark, source), zone, k, "qty")


def top_main_cards(
    spark: SparkSession, source: str, k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played main deck cards in the stored lines."""
    return reports.top_main_cards(_read_played_lines(spark, source), k, "qty")


def top_sideboard_cards(
    spark: SparkSession, source: str, k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played sideboard cards in the stored lines."""
    return reports.top_sideboard_cards(_read_played_lines(spark, source), k, "qty")


def top_companions(
    spark: SparkSession, source: str, k: int = reports.TOP_CARDS
) -> DataFrame:
    """Rank the most played companions in the stored lines."""
    return reports.top_companions(_read_played_lines(spark, source), k, "qty")


def preview_rows(
    spark: SparkSession, source: str, n: int = reports.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` stored rows ordered by deck and position, including duplicates."""
    return reports.preview_rows(_stored(spark, source), ["deck_id", "pos"], n)


def export_rows(
    spark: SparkSession, source: str, player: str | None = None
) -> DataFrame:
    """Return the deduplicated stored lines that an export would include."""
    return exports.export_rows(lines.deduplicate_lines(_stored(spark, source)), player)


def distinct_players(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct display names in the stored lines."""
    return exports.distinct_players(_stored(spark, source))


def deck_file_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each display name's export file name, before collisions get a numeric suffix."""
    return exports.deck_file_names(distinct_players(spark, source))


@use_small_tasks("decklist_files")
def compress_decks(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the one-row-per-copy CSV records into counts per player, zone and card."""
    return materialize(exports.compress_decks(decklists.read_decklists(spark, source)))


@use_small_tasks("decklist_files")
def render_deck_texts(spark: SparkSession, source: str) -> DataFrame:
    """Render the aggregated decks from the CSV files as one text per player."""
    return materialize(exports.render_deck_texts(compress_decks(spark, source)))


@use_small_tasks("deck_lines")
def write_deck_texts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each display name's stored decks to a file in ``deck_texts``, and read them back."""
    output_dir = f"{output or create_scratch_folder(spark)}/deck_texts"
    texts_df = materialize(
        exports.texts_by_player(_read_played_lines(spark, source, "player_name"), "qty")
    )
    deck_texts.write_deck_texts(texts_df, output_dir)
    return deck_texts.read_deck_texts(texts_df, output_dir)


def write_decklists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rewrite the CSV records with the standard header, and read them back."""
    output_dir = f"{output or create_scratch_folder(spark)}/tidy_decklists"
    decklists.write_decklists(
        decklists.read_decklists(spark, source), output_dir, header=True
    )
    return decklists.read_written_decklists(spark, output_dir, header=True)


def assign_player_ids(spark: SparkSession, source: str) -> DataFrame:
    """Preview the IDs that ``player_id_assign`` would assign, without registering them."""
    candidates_df, lines_df = read_tables(spark, source, "id_candidates", "deck_lines")
    return players.assign_all_player_ids(
        candidates_df, lines_df, read_registry(spark, source)
    )
