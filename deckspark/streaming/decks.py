"""Streaming jobs for deck pages, decklist files and submitted card lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_or,
    coalesce,
    col,
    collect_set,
    greatest,
    struct,
    zeroifnull,
)

from deckspark.functions.arrays import let, sum_copies
from deckspark.functions.periods import utc_date
from deckspark.functions.zones import is_played
from deckspark.operators import exports, pages, records, reports
from deckspark.operators.lines import (
    ZONE_AND_CARD,
    deduplicate_lines,
    filter_newer_decks,
)
from deckspark.operators.page_parsing import FETCH_KEY, parse_pages
from deckspark.plans.joins import attach
from deckspark.plans.ranking import latest_per_group
from deckspark.plans.staging import materialized_for_block, create_scratch_folder
from deckspark.schemas import CARD_LINE_SCHEMA
from deckspark.sources.decklists import as_decklist_files, stream_decklist_files
from deckspark.sources.inputs import use_small_tasks, stream_table
from deckspark.sources.pages import stream_deck_pages, with_skipped_pages
from deckspark.sources.tables import Table
from deckspark.streaming.runner import get_batch_limit_options, run_stream


def stream_page_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the card lines of each deck's latest valid page into ``live_card_lines``.

    A newer page replaces all of its deck's lines; invalid pages go to ``live_page_quarantine``.
    In a source folder, each fetch needs a unique path, such as ``<crawl>/<deck id>.html``.
    """
    output = output or create_scratch_folder(spark)
    schema = f"{CARD_LINE_SCHEMA}, fetched_at timestamp"
    table = Table(spark, f"{output}/live_card_lines", schema, ["deck_id"])
    quarantine_schema = (
        "deck_id string, fetched_at timestamp, reason string, html string"
    )
    quarantine_table = Table(
        spark, f"{output}/live_page_quarantine", quarantine_schema, FETCH_KEY
    )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_pages(with_skipped_pages(batch_df, source))

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.upsert(pages.rejected_fetches(parsed_df), version=batch_id)
        newer_df = filter_newer_decks(
            parsed_df, table.lookup(parsed_df, before=batch_id), "fetched_at"
        )
        table.upsert(pages.current_decklists(newer_df), version=batch_id)

    stream_df = stream_deck_pages(
        spark, source, **get_batch_limit_options(files_per_batch)
    )
    run_stream(stream_df, [table, quarantine_table], process_batch, every, parse_batch)
    return table.read().drop("player_id")


def stream_csv_card_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain card totals per zone in ``live_card_totals`` as CSV files land in a folder.

    Unreadable files and records go to ``live_decklist_quarantine``.
    """
    output = output or create_scratch_folder(spark)
    table = Table(
        spark, f"{output}/live_card_totals", "zone string, card string, total bigint"
    )
    quarantine_schema = (
        "file_name string, record_no bigint, reason string, record string"
    )
    quarantine_table = Table(
        spark, f"{output}/live_decklist_quarantine", quarantine_schema, ["file_name"]
    )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return records.parse_decklist_files(as_decklist_files(batch_df, source))

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.upsert(
            records.get_rejected_records(parsed_df), version=batch_id
        )
        batch_totals_df = reports.compute_zone_totals(
            records.get_accepted_runs(parsed_df), "repeats"
        )
        combined_df = table.read(before=batch_id).unionByName(batch_totals_df)
        table.replace(
            combined_df.groupBy("zone", "card").agg(F.sum("total").alias("total")),
            batch_id,
        )

    stream_df = stream_decklist_files(
        spark, source, **get_batch_limit_options(files_per_batch)
    )
    run_stream(stream_df, [table, quarantine_table], process_batch, every, parse_batch)
    return table.read()


@use_small_tasks("deck_lines")
def stream_daily_top_cards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each day's most played cards in ``daily_top_cards``, updating days for late data.

    To deduplicate across batches, ``counted_positions`` tracks counted lines as a bitmask per deck.
    Totals only increase, so only a day's previous top cards and the updated cards are re-ranked.
    """
    output = output or create_scratch_folder(spark)
    day_key = ["submitted_on"]
    schema = "submitted_on date, place int, card string, total bigint"
    table = Table(spark, f"{output}/daily_top_cards", schema, day_key)
    card_key = [*day_key, "card"]
    block_key = ["deck_id", "block"]
    totals_table = Table(
        spark,
        f"{output}/daily_card_totals",
        schema.replace("place int, ", ""),
        card_key,
    )
    masks_schema = "deck_id string, block int, mask bigint"
    masks_table = Table(spark, f"{output}/counted_positions", masks_schema, block_key)

    def update_top_cards(updated_totals_df: DataFrame, batch_id: int) -> None:
        previous_top_df = table.lookup(updated_totals_df, before=batch_id).drop("place")
        candidates_df = (
            previous_top_df.unionByName(updated_totals_df)
            .groupBy(card_key)
            .agg(F.max("total").alias("total"))
        )
        table.upsert(reports.rank_totals(candidates_df, day_key), version=batch_id)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        stored_masks_df = masks_table.lookup(lines_df, before=batch_id)
        is_new = zeroifnull("mask").bitwiseAND(col("bit")) == 0
        new_lines_df = attach(
            deduplicate_lines(lines_df, read_once=True), stored_masks_df, block_key
        ).filter(is_new)
        new_lines_df = new_lines_df.select(*card_key, col("qty").alias("total"))
        combined_df = totals_table.lookup(lines_df, before=batch_id).unionByName(
            new_lines_df
        )
        totals_df = combined_df.groupBy(card_key).agg(F.sum("total").alias("total"))
        with materialized_for_block(totals_df, spark) as updated_totals_df:
            totals_table.upsert(updated_totals_df, version=batch_id)
            update_top_cards(updated_totals_df, batch_id)
        masks_df = stored_masks_df.unionByName(
            lines_df.select(*block_key, col("bit").alias("mask"))
        )
        masks_table.upsert(
            masks_df.groupBy(block_key).agg(bit_or("mask").alias("mask")),
            version=batch_id,
        )

    stream_df = (
        stream_table(
            spark, source, "deck_lines", **get_batch_limit_options(files_per_batch)
        )
        .filter(is_played())
        .withColumn("submitted_on", utc_date("submitted_at"))
        .selectExpr(
            *card_key,
            "qty",
            "deck_id",
            "pos",
            "pos >> 6 AS block",
            "1L << (pos & 63) AS bit",
        )
    )
    run_stream(stream_df, [table, totals_table, masks_table], process_batch, every)
    return table.read()


@use_small_tasks("deck_lines")
def stream_current_deck_texts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each account's latest deck as upload text in ``current_deck_texts``.

    A deck's lines may span several batches, and a late line can make an older deck the latest.
    Lines therefore accumulate in the ``deck_contents`` table; each batch reads only its own decks.
    """
    output = output or create_scratch_folder(spark)
    account_key = ["player_username"]
    order_columns = ["submitted_at", "deck_id"]
    schema = "player_username string, deck_id string, submitted_at timestamp, deck_text string"
    table = Table(spark, f"{output}/current_deck_texts", schema, account_key)
    deck_key = ["deck_id", *account_key]
    lines_ddl = (
        "lines array<struct<sideboard: int, card: string, copies: int, pos: int>>"
    )
    contents_schema = schema.replace("deck_text string", lines_ddl)
    contents_table = Table(spark, f"{output}/deck_contents", contents_schema, deck_key)

    def collect_deck_lines(batch_df: DataFrame) -> DataFrame:
        max_submitted_at = F.max("submitted_at").alias("submitted_at")
        return batch_df.groupBy(deck_key).agg(
            max_submitted_at, collect_set("line").alias("lines")
        )

    def process_batch(decks_df: DataFrame, batch_id: int) -> None:
        stored_df = contents_table.lookup(decks_df, before=batch_id)
        stored_df = stored_df.select(
            *deck_key, struct("submitted_at", "lines").alias("stored")
        )
        merged_df = decks_df.join(stored_df, deck_key, "left").select(
            *deck_key,
            greatest("submitted_at", "stored.submitted_at").alias("submitted_at"),
            coalesce(array_union("lines", "stored.lines"), "lines").alias("lines"),
        )
        with materialized_for_block(merged_df, spark) as updated_decks_df:
            contents_table.upsert(updated_decks_df, version=batch_id)
            update_deck_texts(updated_decks_df, batch_id)

    def update_deck_texts(updated_decks_df: DataFrame, batch_id: int) -> None:
        current_df = table.lookup(updated_decks_df, before=batch_id)
        current_df = current_df.select(
            *account_key, struct(*order_columns).alias("shown")
        )
        deck_text = let(sum_copies(col("lines"), ZONE_AND_CARD), exports.deck_text)
        latest_df = (
            latest_per_group(updated_decks_df, account_key, order_columns)
            .join(current_df, account_key, "left")
            .filter(col("shown").isNull() | (struct(*order_columns) >= col("shown")))
        )
        table.upsert(latest_df.withColumn("deck_text", deck_text), version=batch_id)

    line_struct = struct(*ZONE_AND_CARD, col("qty").alias("copies"), "pos")
    stream_df = (
        stream_table(
            spark, source, "deck_lines", **get_batch_limit_options(files_per_batch)
        )
        .filter(col("player_username").isNotNull())
        .transform(exports.blank_unexported, "qty")
        .select(*deck_key, "submitted_at", line_struct.alias("line"))
    )
    run_stream(
        stream_df, [table, contents_table], process_batch, every, collect_deck_lines
    )
    return table.read()
