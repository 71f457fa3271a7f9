"""Streaming jobs for match reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, when

from deckspark.functions.periods import utc_hour
from deckspark.functions.text import is_non_empty
from deckspark.operators.matches import (
    ENTRANT_KEY,
    RECORD_COLUMNS,
    classify_results,
    current_matches,
    scoring_sides,
    sum_columns,
    with_points,
)
from deckspark.plans.staging import materialized_for_block, create_scratch_folder
from deckspark.schemas import TABLE_SCHEMAS
from deckspark.sources.inputs import stream_table
from deckspark.sources.tables import Table
from deckspark.streaming.runner import get_batch_limit_options, run_stream


def stream_live_standings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain points and qualification in ``live_standings`` as results and corrections arrive.

    ``live_matches`` stores the result currently counted for each match. A batch retracts the old
    results of the affected matches and adds the new ones, so only their players are rewritten.
    Players whose record drops to all zeros are deleted.
    """
    output = output or create_scratch_folder(spark)
    matches_schema = f"{TABLE_SCHEMAS['match_reports']}, result_code int"
    matches_table = Table(spark, f"{output}/live_matches", matches_schema, ["match_id"])
    schema = (
        "tournament_number string, player string, wins bigint, losses bigint, draws bigint, "
        "byes bigint, points bigint, qualified boolean"
    )
    standings_table = Table(spark, f"{output}/live_standings", schema, ENTRANT_KEY)

    def compute_deltas(matches_df: DataFrame, sign: int) -> DataFrame:
        signed_columns = ((col(name) * sign).alias(name) for name in RECORD_COLUMNS)
        return scoring_sides(matches_df).select(*ENTRANT_KEY, *signed_columns)

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        combined_df = (
            standings_table.lookup(deltas_df, before=batch_id)
            .select(*deltas_df.columns)
            .union(deltas_df)
        )
        records_df = (
            combined_df.groupBy(*ENTRANT_KEY)
            .agg(*sum_columns(RECORD_COLUMNS))
            .filter(greatest(*RECORD_COLUMNS) > 0)
        )
        standings_table.upsert(
            with_points(records_df), cleared=deltas_df, version=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_for_block(
            matches_table.lookup(batch_df, before=batch_id), spark
        ) as previous_df:
            updated_df = current_matches(batch_df.unionByName(previous_df))
            matches_table.upsert(updated_df, version=batch_id)
            apply_deltas(
                compute_deltas(updated_df, 1).union(compute_deltas(previous_df, -1)),
                batch_id,
            )

    reports_df = stream_table(
        spark, source, "match_reports", **get_batch_limit_options(files_per_batch)
    )
    run_stream(
        reports_df,
        [standings_table, matches_table],
        process_batch,
        every,
        current_matches,
    )
    return standings_table.read()


def stream_result_codes_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count reports by hour and result code in ``hourly_result_codes`` to detect new formats.

    Both counts are distinct counts. Each report is exploded into one row for its id and one for
    its tournament. The stream is then deduplicated, so per-batch counts can simply be summed.
    """
    output = output or create_scratch_folder(spark)
    group_columns = ["hour_start", "result_code"]
    count_columns = ["reports", "tournament_count"]
    schema = (
        "hour_start timestamp, result_code int, reports bigint, tournament_count bigint"
    )
    table = Table(spark, f"{output}/hourly_result_codes", schema)

    def aggregate_counts(deduplicated_df: DataFrame) -> DataFrame:
        return deduplicated_df.groupBy(*group_columns).agg(
            count("report_id").alias("reports"),
            count("tournament_number").alias("tournament_count"),
        )

    def process_batch(batch_counts_df: DataFrame, batch_id: int) -> None:
        combined_df = table.read(before=batch_id).unionByName(batch_counts_df)
        table.replace(
            combined_df.groupBy(*group_columns).agg(*sum_columns(count_columns)),
            batch_id,
        )

    reports_df = stream_table(
        spark, source, "match_reports", **get_batch_limit_options(files_per_batch)
    )
    exploded_df = (
        classify_results(reports_df)
        .withColumn("of_report", explode(lit([True, False])))
        .select(
            utc_hour("reported_at").alias("hour_start"),
            "result_code",
            when(col("of_report"), col("report_id")).alias("report_id"),
            when(~col("of_report"), col("tournament_number")).alias(
                "tournament_number"
            ),
        )
    )
    run_stream(
        exploded_df.dropDuplicates(), [table], process_batch, every, aggregate_counts
    )
    return table.read()


def stream_missing_decks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts in ``missing_deck_alerts`` for players who had a result before any deck.

    A stream-stream join would keep every row in state, so this aggregates the union of both
    streams instead, keeping two timestamps per entrant. A deck submitted on time clears its alert.
    """
    output = output or create_scratch_folder(spark)
    schema = (
        "tournament_number string, player string, first_result_at timestamp, "
        "first_deck_at timestamp, status string"
    )
    table = Table(spark, f"{output}/missing_deck_alerts", schema, ENTRANT_KEY)

    def process_batch(entrants_df: DataFrame, batch_id: int) -> None:
        deck_at = col("first_deck_at")
        result_at = col("first_result_at")
        status = when(deck_at.isNull(), "missing").when(deck_at > result_at, "late")
        active_entrants_df = entrants_df.filter(result_at.isNotNull()).withColumn(
            "status", status
        )
        table.upsert(
            active_entrants_df.dropna(subset="status"),
            cleared=active_entrants_df,
            version=batch_id,
        )

    options = get_batch_limit_options(files_per_batch)
    player_col = explode(array("player_1", "player_2"))
    results_df = stream_table(spark, source, "match_reports", **options).select(
        "tournament_number", player_col.alias("player"), "reported_at"
    )
    decks_df = stream_table(spark, source, "deck_lines", **options).select(
        "tournament_number", col("player_name").alias("player"), "submitted_at"
    )
    first_timestamps_df = (
        results_df.unionByName(decks_df, allowMissingColumns=True)
        .filter(is_non_empty(col("player")))
        .groupBy(*ENTRANT_KEY)
        .agg(
            F.min("reported_at").alias("first_result_at"),
            F.min("submitted_at").alias("first_deck_at"),
        )
    )
    run_stream(first_timestamps_df, [table], process_batch, every)
    return table.read()
