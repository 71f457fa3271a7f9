"""Jobs that process the organisers' tournament sheets."""

from pyspark.sql import DataFrame, SparkSession

from deckspark.functions.results import POINTS_CUTOFF
from deckspark.operators import sheets
from deckspark.plans.staging import create_scratch_folder
from deckspark.sources.sheets import (
    read_deck_id_sheet,
    read_results_sheet,
    read_sheet_exports,
    read_sheet_rows,
    read_sheet_tabs,
    read_standings_sheet,
)
from deckspark.sources.tables import overwrite_table, upsert_table


def _read_standings(spark: SparkSession, source: str) -> DataFrame:
    return sheets.parse_standings(read_standings_sheet(spark, source))


def _read_match_results(
    spark: SparkSession, source: str, tournament_id: int | None = None
) -> DataFrame:
    return sheets.parse_match_results(read_results_sheet(spark, source), tournament_id)


def sheet_export_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a folder of per-tab CSV exports into ``sheet_exports``, keeping each tab's row order."""
    output = output or create_scratch_folder(spark)
    return overwrite_table(read_sheet_exports(spark, source), f"{output}/sheet_exports")


def standings_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean each sheet's standings and upsert them into the ``standings`` table.

    Missing standings tabs and rows with unparseable points are recorded in ``standings_problems``.
    Reloading a sheet replaces its rows in both tables, even if all its exports are now empty.
    """
    output = output or create_scratch_folder(spark)
    tabs_df = read_sheet_tabs(spark, source)
    key_columns = ["sheet_id"]
    errors_df = sheets.find_standings_errors(read_sheet_rows(spark, source), tabs_df)
    upsert_table(errors_df, f"{output}/standings_problems", key_columns, tabs_df)
    standings_df = _read_standings(spark, source).drop("points_text")
    return upsert_table(standings_df, f"{output}/standings", key_columns, tabs_df)


def qualified_players(
    spark: SparkSession, source: str, threshold: int = POINTS_CUTOFF
) -> DataFrame:
    """Return each sheet's players with more than ``threshold`` points."""
    return sheets.filter_qualified_players(_read_standings(spark, source), threshold)


def deck_id_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the deck IDs on each sheet's last tab, excluding blanks and formula errors."""
    return sheets.clean_deck_ids(read_deck_id_sheet(spark, source))


def match_results_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tournament_id: int | None = None,
) -> DataFrame:
    """Parse free-text results into result codes and upsert them into ``match_results``.

    ``tournament_id`` overrides the value in the sheets. Reloading a sheet replaces its rows.
    """
    output = output or create_scratch_folder(spark)
    matches_df = _read_match_results(spark, source, tournament_id)
    tabs_df = read_sheet_tabs(spark, source)
    return upsert_table(matches_df, f"{output}/match_results", ["sheet_id"], tabs_df)


def result_code_tally(spark: SparkSession, source: str) -> DataFrame:
    """Count each sheet's wins by seat, draws, byes and unparseable results."""
    return sheets.count_results_by_code(_read_match_results(spark, source))


def standings_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the points entered in each sheet against that sheet's match results."""
    return sheets.reconcile_points(
        _read_standings(spark, source), _read_match_results(spark, source)
    )


def sheet_deck_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often each deck name in the sheets was played and how often it qualified."""
    return sheets.compute_deck_conversion(read_sheet_rows(spark, source))


def sheet_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank players by total points across all sheets."""
    return sheets.build_leaderboard(_read_standings(spark, source))
