"""Parse standings, deck ids and match results from manually maintained tournament sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from deckspark.functions import results
from deckspark.functions.text import empty_to_null, folded, is_non_empty, to_integer
from deckspark.operators.matches import classify_results
from deckspark.plans.joins import attach
from deckspark.plans.ranking import with_rank

# Tournament sheet layout: tab names or indexes, and each tab's column-to-field mapping.
STANDINGS_TAB = "Player Results"
STANDINGS_CELLS = {"col_i": "player", "col_j": "points"}
DECK_NAMES_TAB = "Deck Breakdown"
DECK_NAME_CELLS = {"col_a": "player", "col_b": "deck_name"}
RESULTS_TAB_INDEX = 2
RESULT_CELLS = {
    "col_a": "tournament_id",
    "col_b": "round_name",
    "col_c": "player_1",
    "col_d": "player_2",
    "col_e": "result_text",
}
DECK_ID_CELLS = {"col_m": "deck_id"}

# Error values that a failed spreadsheet formula produces instead of a deck id.
ERROR_MARKERS = ("#N/A", "N/A", "NA", "ERROR")

TAB_KEY_COLUMNS = ("sheet_id", "tab_index")


def _select_named_cells(rows: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return rows.select(*TAB_KEY_COLUMNS, "row_num", *column_mapping).withColumnsRenamed(
        column_mapping
    )


def extract_standings_cells(rows: DataFrame) -> DataFrame:
    """Extract the raw ``player, points`` cells from each standings tab."""
    return _select_named_cells(
        rows.filter(col("tab_name") == STANDINGS_TAB), STANDINGS_CELLS
    )


def extract_result_cells(rows: DataFrame) -> DataFrame:
    """Extract the raw tournament, round, player and result cells from each results tab."""
    return _select_named_cells(
        rows.filter(col("tab_index") == RESULTS_TAB_INDEX), RESULT_CELLS
    )


def extract_deck_id_cells(rows: DataFrame, tabs: DataFrame | None = None) -> DataFrame:
    """Extract the raw ``deck_id`` cells from each sheet's last tab, regardless of its name.

    Pass ``tabs`` if any tab may be empty; otherwise the last non-empty tab is used.
    """
    tabs = rows if tabs is None else tabs
    last_tabs = tabs.groupBy("sheet_id").agg(F.max("tab_index").alias("tab_index"))
    return attach(
        _select_named_cells(rows, DECK_ID_CELLS),
        last_tabs,
        TAB_KEY_COLUMNS,
        "left_semi",
    )


def drop_blanks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a blank in any of ``columns``. Dropping whole rows keeps cells aligned."""
    for name in columns:
        rows = rows.filter(is_non_empty(col(name)))
    return rows


def drop_header(rows: DataFrame, keys: Sequence[str] = TAB_KEY_COLUMNS) -> DataFrame:
    """Drop each tab's first row by ``row_num``, regardless of its contents."""
    headers = rows.groupBy(*keys).agg(F.min("row_num").alias("row_num"))
    return rows.join(headers, [*keys, "row_num"], "left_anti")


def clean_deck_ids(cells: DataFrame) -> DataFrame:
    """Drop blank deck ids and error markers. Headers, duplicates and whitespace are preserved."""
    ids = drop_blanks(cells, ["deck_id"]).filter(~col("deck_id").isin(*ERROR_MARKERS))
    return ids.select("sheet_id", "row_num", "deck_id")


def parse_standings(cells: DataFrame) -> DataFrame:
    """Parse standings into typed columns, in sheet order. Non-integer points become null.

    ``points_text`` holds the raw value, and ``results`` holds the points cast to bigint.
    """
    points = to_integer(col("points"))
    return drop_header(drop_blanks(cells, ["player", "points"])).select(
        *TAB_KEY_COLUMNS,
        "row_num",
        "player",
        points.alias("points"),
        points.cast("bigint").alias("results"),
        col("points").alias("points_text"),
    )


def find_standings_errors(rows: DataFrame, tabs: DataFrame | None = None) -> DataFrame:
    """Find sheets with no standings tab in ``tabs``, and standings rows with unparseable points."""
    tabs = rows if tabs is None else tabs
    missing_tab_errors = (
        tabs.groupBy("sheet_id")
        .agg(bool_or(col("tab_name") == STANDINGS_TAB).alias("has_tab"))
        .filter(~col("has_tab"))
        .select("sheet_id", lit("no_standings_tab").alias("problem"))
    )
    parse_errors = (
        parse_standings(extract_standings_cells(rows))
        .filter(col("points").isNull())
        .select(*TAB_KEY_COLUMNS, "row_num", "player", "points_text")
        .withColumn("problem", lit("unreadable_points"))
    )
    return parse_errors.unionByName(missing_tab_errors, allowMissingColumns=True)


def filter_qualified_players(
    standings: DataFrame, threshold: int = results.POINTS_CUTOFF
) -> DataFrame:
    """Return the standings rows with strictly more points than ``threshold``."""
    return standings.filter(col("points") > threshold).select(
        *TAB_KEY_COLUMNS, "row_num", "player", "points"
    )


def with_qualified_flag(entries: DataFrame, standings: DataFrame) -> DataFrame:
    """Add ``qualified``: whether ``player`` exceeds the points cutoff in that sheet's standings."""
    qualified_players = (
        filter_qualified_players(standings).select("sheet_id", "player").distinct()
    )
    flagged = attach(
        entries,
        qualified_players.withColumn("qualified", lit(True)),
        ["sheet_id", "player"],
    )
    return flagged.fillna(False, ["qualified"])


def parse_match_results(
    cells: DataFrame, tournament_id: int | None = None
) -> DataFrame:
    """Parse matches and add result codes. Only the result is required, as a bye has no opponent."""
    matches = classify_results(drop_header(drop_blanks(cells, ["result_text"])))
    parsed_id = to_integer(col("tournament_id"))
    return matches.select(
        "sheet_id",
        "row_num",
        coalesce(lit(tournament_id).cast("int"), parsed_id).alias("tournament_id"),
        empty_to_null(col("round_name")).alias("round_name"),
        "player_1",
        "player_2",
        "result_text",
        "result_code",
    )


def count_results_by_code(matches: DataFrame) -> DataFrame:
    """Count each sheet's matches by result code."""
    codes = {
        "player_1_wins": results.PLAYER_1_WON,
        "player_2_wins": results.PLAYER_2_WON,
        "draws": results.DRAW,
        "byes": results.BYE,
        "left_over": results.UNPARSED,
    }
    counts = (
        count_if(col("result_code") == code).alias(name) for name, code in codes.items()
    )
    return matches.groupBy("sheet_id").agg(count("*").alias("matches"), *counts)


def reconcile_points(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each player's reported points with the points computed from the sheet's matches."""
    code = col("result_code")
    is_bye = (code == results.BYE) & col("player_2").isNull()
    win_conditions = {
        "player_1": (code == results.PLAYER_1_WON) | is_bye,
        "player_2": code == results.PLAYER_2_WON,
    }
    non_win_points = when(code == results.DRAW, results.DRAW_POINTS).otherwise(0)
    player_structs = (
        struct(
            col(player_col).alias("player"),
            when(is_winner, results.WIN_POINTS)
            .otherwise(non_win_points)
            .alias("earned"),
        )
        for player_col, is_winner in win_conditions.items()
    )
    match_points = (
        matches.drop("row_num", "tournament_id")
        .distinct()
        .select("sheet_id", inline(array(*player_structs)))
        .filter(col("player").isNotNull())
    )
    reported_points = col("typed_points")
    earned_points = col("earned_points")
    status = (
        when(reported_points.isNull(), "no_points")
        .when(earned_points.isNull(), "no_matches")
        .when(reported_points == earned_points, "equal")
        .otherwise("different")
    )
    return (
        standings.select("sheet_id", "player", "points")
        .unionByName(match_points, allowMissingColumns=True)
        .groupBy("sheet_id", "player")
        .agg(
            F.max("points").alias("typed_points"),
            F.sum("earned").alias("earned_points"),
        )
        .withColumn("status", status)
    )


def compute_deck_conversion(rows: DataFrame) -> DataFrame:
    """Compute entries, qualified entries and the conversion rate for each reported deck name."""
    cells = _select_named_cells(
        rows.filter(col("tab_name") == DECK_NAMES_TAB), DECK_NAME_CELLS
    )
    entries = (
        drop_header(drop_blanks(cells, ["player", "deck_name"]))
        .select("sheet_id", "player", folded(col("deck_name")).alias("deck_name"))
        .distinct()
    )
    return (
        with_qualified_flag(entries, parse_standings(extract_standings_cells(rows)))
        .groupBy("deck_name")
        .agg(count("*").alias("entries"), count_if("qualified").alias("qualified"))
        .withColumn("conversion", col("qualified") / col("entries"))
    )


def build_leaderboard(standings: DataFrame) -> DataFrame:
    """Rank players by total points across sheets, using their highest score in each sheet."""
    totals = (
        standings.filter(col("points").isNotNull())
        .groupBy("player", "sheet_id")
        .agg(F.max("points").alias("points"))
        .groupBy("player")
        .agg(
            count("*").alias("sheets"),
            F.sum("points").alias("total_points"),
            F.max("points").alias("best_points"),
            count_if(col("points") > results.POINTS_CUTOFF).alias("cuts"),
        )
    )
    return with_rank(totals, [], ["total_points"])
