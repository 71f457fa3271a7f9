"""Jobs that process stored deck pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deckspark.operators import audits, pages
from deckspark.operators.lines import deduplicate_lines, filter_newer_decks
from deckspark.operators.page_parsing import extract_headers, parse_pages
from deckspark.plans.staging import materialize, create_scratch_folder
from deckspark.schemas import CARD_LINE_SCHEMA
from deckspark.sources.inputs import use_small_tasks, read_registry, read_table
from deckspark.sources.pages import read_deck_pages
from deckspark.sources.tables import Table, overwrite_table


def _read_parsed_pages(spark: SparkSession, source: str) -> DataFrame:
    return parse_pages(read_deck_pages(spark, source))


def deck_page_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse each deck's latest valid page into card lines.

    Writes the lines to ``card_lines`` and invalid fetches, with their rejection reasons, to
    ``page_quarantine``. Pages are parsed once and reused for both outputs.
    """
    output = output or create_scratch_folder(spark)
    parsed_df = materialize(_read_parsed_pages(spark, source))
    overwrite_table(pages.rejected_fetches(parsed_df), f"{output}/page_quarantine")
    lines_df = pages.current_decklists(parsed_df, read_registry(spark, source))
    return overwrite_table(lines_df.drop("fetched_at"), f"{output}/card_lines")


def page_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each invalid fetch with its first error, and write the pages to ``page_quarantine``."""
    output = output or create_scratch_folder(spark)
    rejected_df = pages.rejected_fetches(_read_parsed_pages(spark, source))
    return overwrite_table(rejected_df, f"{output}/page_quarantine").drop("html")


def page_headers(spark: SparkSession, source: str) -> DataFrame:
    """Extract the player and tournament from every fetch, even if its card list is invalid."""
    return extract_headers(read_deck_pages(spark, source))


def page_sections(spark: SparkSession, source: str) -> DataFrame:
    """Return each deck's section headings with their declared and actual card counts."""
    return pages.explode_sections(
        pages.latest_usable_fetches(_read_parsed_pages(spark, source))
    ).drop("fetched_at")


def zone_flag_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find decks whose page layout makes their sideboard or companion flags unreliable."""
    return audits.zone_flag_issues(
        pages.latest_usable_fetches(_read_parsed_pages(spark, source))
    )


def deck_revision_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes between consecutive fetches of each deck page."""
    return pages.revision_diffs(read_deck_pages(spark, source))


@use_small_tasks("deck_lines", "deck_pages")
def deck_lines_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert parsed pages into ``merged_lines``, replacing an entire deck if its page is newer.

    The first run seeds the table from the stored lines. The upsert is idempotent and writes only
    new and replaced decks, in a single atomic write.
    """
    output = output or create_scratch_folder(spark)
    schema = f"{CARD_LINE_SCHEMA}, as_of timestamp, origin string"
    target = Table(spark, f"{output}/merged_lines", schema, ["deck_id"])
    if target.next_version() == 0:
        stored_df = read_table(spark, source, "deck_lines").withColumnRenamed(
            "submitted_at", "as_of"
        )
        target.replace(deduplicate_lines(stored_df).withColumn("origin", lit("stored")))

    fetches_df = (
        _read_parsed_pages(spark, source)
        .drop("html")
        .withColumn("as_of", col("fetched_at"))
    )
    fetches_df = materialize(fetches_df)
    updates_df = filter_newer_decks(fetches_df, target.lookup(fetches_df), "as_of")
    lines_df = pages.current_decklists(updates_df, read_registry(spark, source))
    target.upsert(
        lines_df.withColumns({"as_of": col("fetched_at"), "origin": lit("page")})
    )
    return target.read()
