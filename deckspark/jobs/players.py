"""Jobs that manage and analyze player IDs and accounts."""

from pyspark.sql import DataFrame, SparkSession

from deckspark.operators import audits, players
from deckspark.operators.lines import deduplicate_lines
from deckspark.plans.staging import create_scratch_folder
from deckspark.schemas import TABLE_SCHEMAS
from deckspark.sources.inputs import read_registry, read_table, read_tables
from deckspark.sources.tables import Table, overwrite_table


def _read_accounts(spark: SparkSession, source: str) -> DataFrame:
    return players.extract_accounts(read_table(spark, source, "deck_lines"))


def player_id_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each candidate player ID is taken, treating a missing registry as empty."""
    candidates_df = read_table(spark, source, "id_candidates")
    return players.check_player_ids(candidates_df, read_registry(spark, source))


def player_id_assign(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign a unique ID to each username without one and add it to the output ``id_registry``.

    The source registry is never modified. IDs written to the output by earlier runs count as
    registered, so they are stable across reruns. If the IDs are exhausted, nothing is written.
    """
    output = output or create_scratch_folder(spark)
    target = Table(spark, f"{output}/id_registry", TABLE_SCHEMAS["id_registry"])
    registry_df = read_registry(spark, source).unionByName(target.read())
    candidates_df, lines_df = read_tables(spark, source, "id_candidates", "deck_lines")
    assigned_df = players.assign_all_player_ids(candidates_df, lines_df, registry_df)
    players.verify_assignment(assigned_df)
    target.replace(
        registry_df.unionByName(assigned_df.filter("is_new").drop("is_new")).distinct()
    )
    return assigned_df


def player_id_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill missing player IDs from the registry and write the lines to ``backfilled_lines``."""
    output = output or create_scratch_folder(spark)
    lines_df = deduplicate_lines(read_table(spark, source, "deck_lines"))
    backfilled_df = players.backfill_player_ids(lines_df, read_registry(spark, source))
    written_df = overwrite_table(backfilled_df, f"{output}/backfilled_lines")
    return written_df.select(
        "deck_id", "pos", "player_username", "player_id", "id_source"
    )


def registry_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the registry for gaps, duplicates, shared IDs, double registrations and invalid IDs."""
    return audits.registry_issues(read_registry(spark, source))


def player_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group usernames that are connected by shared IDs and may belong to the same person."""
    accounts_df = read_registry(spark, source).unionByName(
        _read_accounts(spark, source)
    )
    return players.find_identity_groups(accounts_df)


def player_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each account's display name history, since results identify players only by name."""
    return players.build_name_history(read_table(spark, source, "deck_lines"))


def player_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention for each monthly cohort of new players."""
    return players.retention(read_table(spark, source, "deck_lines"))


def approx_players_per_card(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct players who used each card, per month and overall."""
    return players.estimate_players_per_card(read_table(spark, source, "deck_lines"))
