"""Jobs that process the match results feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckspark.operators import accounts, audits, matches, ratings, win_rates
from deckspark.plans.staging import materialize, release, create_scratch_folder
from deckspark.schemas import TABLE_SCHEMAS
from deckspark.sources.inputs import read_registry, read_table, read_tables
from deckspark.sources.tables import Table, overwrite_table


def _read_current_matches(spark: SparkSession, source: str) -> DataFrame:
    return matches.current_matches(read_table(spark, source, "match_reports"))


def match_log_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a batch of reports into ``match_log``, which has one row and result code per match.

    The latest report takes precedence regardless of arrival order. Report ids are upserted into
    ``seen_reports`` first and per-match report counts are recomputed from that table, so the job is
    idempotent and a batch can be replayed after a failure at any point.
    """
    output = output or create_scratch_folder(spark)
    schema = f"{TABLE_SCHEMAS['match_reports']}, result_code int, reports bigint"
    match_log = Table(spark, f"{output}/match_log", schema, ["match_id"])
    report_key = ["match_id", "report_id"]
    seen_reports = Table(
        spark, f"{output}/seen_reports", "match_id bigint, report_id bigint", report_key
    )
    batch_df = read_table(spark, source, "match_reports")

    seen_reports.upsert(batch_df.select(*report_key).distinct())
    report_counts = (
        seen_reports.lookup(batch_df.select("match_id")).groupBy("match_id").count()
    )
    existing_df = match_log.lookup(batch_df).select(*batch_df.columns)
    merged_df = matches.current_matches(batch_df.unionByName(existing_df)).join(
        report_counts, "match_id"
    )
    match_log.upsert(merged_df.withColumn("reports", col("count")))
    text_columns = ("round_name", "player_1", "player_2", "result_text")
    return match_log.read().select(
        "match_id",
        "tournament_number",
        *text_columns,
        "result_code",
        "reported_at",
        "reports",
    )


def doubtful_results(spark: SparkSession, source: str) -> DataFrame:
    """List for review the matches whose result is unparsed or may credit the wrong player."""
    return audits.doubtful_results(_read_current_matches(spark, source))


def result_code_repair(spark: SparkSession, source: str) -> DataFrame:
    """Suggest fixes for results miscoded due to name substrings, case or unintentional draws."""
    return audits.recoded_results(_read_current_matches(spark, source))


def tournament_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each tournament's size and show any missing calendar entry, decks or results."""
    tables = read_tables(spark, source, "tournaments", "deck_lines", "match_reports")
    return audits.tournament_overview(*tables)


def tournament_standings(spark: SparkSession, source: str) -> DataFrame:
    """Rank each tournament's players by points, breaking ties by their opponents' points."""
    return matches.tournament_standings(_read_current_matches(spark, source))


def player_career_records(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's lifetime match and game records and longest winning streak."""
    return matches.career_records(_read_current_matches(spark, source))


def head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Compute the head-to-head record for each pair of players who have played each other."""
    return matches.head_to_head(_read_current_matches(spark, source))


def match_decks(spark: SparkSession, source: str) -> DataFrame:
    """Join each match to both players' submitted decks as of the time of the match."""
    matches_with_decks = matches.match_decks(
        _read_current_matches(spark, source), read_table(spark, source, "deck_lines")
    )
    return matches_with_decks.select(
        "match_id",
        "tournament_number",
        "player_1",
        "player_2",
        "deck_1",
        "deck_2",
        "result_code",
    )


def match_player_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve the display names in match results to accounts and their registry ids.

    Writes matches with result codes and both players' usernames and ids to ``linked_matches``, and
    seats with no matching account, with the reason, to ``unlinked_seats``. Returns all seats.
    """
    output = output or create_scratch_folder(spark)
    matches_df = materialize(_read_current_matches(spark, source))
    lines = read_table(spark, source, "deck_lines")
    seats = materialize(
        accounts.link_seats(matches_df, lines, read_registry(spark, source))
    )
    overwrite_table(
        accounts.with_both_accounts(matches_df, seats), f"{output}/linked_matches"
    )
    overwrite_table(accounts.unlinked_seats(seats), f"{output}/unlinked_seats")
    release(matches_df)
    return seats


def card_win_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the win rate of the decks containing each main-deck card."""
    lines = read_table(spark, source, "deck_lines")
    return win_rates.compute_card_win_rates(_read_current_matches(spark, source), lines)


def archetype_matchups(spark: SparkSession, source: str) -> DataFrame:
    """Compute matchup results for each pair of archetypes."""
    tables = read_tables(spark, source, "deck_lines", "deck_labels")
    return win_rates.compute_archetype_matchups(
        _read_current_matches(spark, source), *tables
    )


def archetype_win_rate_errors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the uncertainty of each archetype's win rate with a tournament-level bootstrap."""
    tables = read_tables(spark, source, "deck_lines", "deck_labels")
    return win_rates.bootstrap_archetype_win_rates(
        _read_current_matches(spark, source), *tables
    )


def player_elo_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly Elo rating history of all players."""
    return ratings.compute_monthly_elo(_read_current_matches(spark, source))


def player_strength(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each player's opponent-adjusted strength jointly from all results."""
    return ratings.compute_player_strength(_read_current_matches(spark, source))


def approx_round_pace(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the time between a player's consecutive results, per format."""
    return matches.round_pace(
        _read_current_matches(spark, source), read_table(spark, source, "tournaments")
    )
