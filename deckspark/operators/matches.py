"""Transformations of the result feed: current matches, standings, records and decks played.

A *duel* is a match between two different named players that ended in a win or a draw.
A *side* is a duel from one player's perspective.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_micros,
    when,
    zeroifnull,
)

from deckspark.functions import results
from deckspark.functions.text import empty_to_null
from deckspark.operators.lines import with_format
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_previous, with_preceding_sum
from deckspark.plans.ranking import latest_per_group, with_rank
from deckspark.plans.staging import materialize

OUTCOME_COLUMNS = ("wins", "losses", "draws")
RECORD_COLUMNS = (*OUTCOME_COLUMNS, "byes")
ENTRANT_KEY = ("tournament_number", "player")

MAX_ROUND_SECONDS = 4 * 3600
PACE_PERCENTILES = (50, 90, 99)


def classify_results(df: DataFrame) -> DataFrame:
    """Add ``result_code``, and convert empty player names and result texts to null."""
    cleaned_columns = {
        name: empty_to_null(col(name))
        for name in ("result_text", "player_1", "player_2")
    }
    code = results.result_code(*map(col, cleaned_columns))
    return df.withColumns(cleaned_columns).withColumn("result_code", code)


def current_matches(reports: DataFrame) -> DataFrame:
    """Return each match's latest report with ``result_code``; the highest ``report_id`` wins ties."""
    latest = latest_per_group(reports, ["match_id"], ["reported_at", "report_id"])
    return classify_results(latest).withColumn(
        "round_name", empty_to_null(col("round_name"))
    )


def is_duel() -> Column:
    """Return whether a match is a duel. Requires ``result_code``."""
    is_win_or_draw = col("result_code").isin(
        results.PLAYER_1_WON, results.PLAYER_2_WON, results.DRAW
    )
    return is_win_or_draw & (col("player_1") != col("player_2"))


def _is_bye() -> Column:
    has_only_player_1 = col("player_1").isNotNull() & col("player_2").isNull()
    return (col("result_code") == results.BYE) & has_only_player_1


def sum_columns(names: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def both_seats(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows with ``seat``, ``player``, ``opponent`` and 0/1 outcomes."""
    code = col("result_code")
    is_first_seat = col("seat") == 1

    def choose_by_seat(seat_1_value, seat_2_value) -> Column:
        return when(is_first_seat, seat_1_value).otherwise(seat_2_value)

    return matches.withColumn("seat", explode(lit([1, 2]))).withColumns(
        {
            "player": choose_by_seat(col("player_1"), col("player_2")),
            "opponent": choose_by_seat(col("player_2"), col("player_1")),
            "wins": (
                code == choose_by_seat(results.PLAYER_1_WON, results.PLAYER_2_WON)
            ).cast("int"),
            "losses": (
                code == choose_by_seat(results.PLAYER_2_WON, results.PLAYER_1_WON)
            ).cast("int"),
            "draws": (code == results.DRAW).cast("int"),
            "byes": (code == results.BYE).cast("int"),
        }
    )


def duel_sides(matches: DataFrame) -> DataFrame:
    """Return both sides of every duel."""
    return both_seats(matches.filter(is_duel()))


def scoring_sides(matches: DataFrame) -> DataFrame:
    """Return the rows that count toward standings: both sides of duels and one side of byes."""
    return both_seats(matches.filter(is_duel() | _is_bye())).filter(
        col("player").isNotNull()
    )


def with_points(records: DataFrame) -> DataFrame:
    """Add match ``points`` and ``qualified``, computed from counts of wins, draws and byes."""
    points = (col("wins") + col("byes")) * results.WIN_POINTS
    points += col("draws") * results.DRAW_POINTS
    return records.withColumns(
        {"points": points, "qualified": points > results.POINTS_CUTOFF}
    )


def tournament_standings(matches: DataFrame) -> DataFrame:
    """Rank each tournament's players by points, breaking ties by their opponents' points."""
    pairings = materialize(
        scoring_sides(matches)
        .groupBy(*ENTRANT_KEY, "opponent")
        .agg(*sum_columns(RECORD_COLUMNS))
    )
    opponent_points = with_points(
        pairings.groupBy(*ENTRANT_KEY).agg(*sum_columns(RECORD_COLUMNS))
    ).select(
        "tournament_number",
        col("player").alias("opponent"),
        col("points").alias("theirs"),
    )
    num_duels = col("wins") + col("losses") + col("draws")
    records = (
        attach(pairings, opponent_points, ["tournament_number", "opponent"])
        .groupBy(*ENTRANT_KEY)
        .agg(
            *sum_columns(RECORD_COLUMNS),
            F.sum(num_duels * zeroifnull("theirs")).alias("opponent_points"),
        )
    )
    score_columns = ["points", "opponent_points"]
    ranked = with_rank(with_points(records), ["tournament_number"], score_columns)
    return ranked.select(
        *ENTRANT_KEY,
        *RECORD_COLUMNS,
        *score_columns,
        col("place").cast("int"),
        "qualified",
    )


def career_records(matches: DataFrame) -> DataFrame:
    """Return each player's lifetime duel, game and tournament counts and longest winning streak."""
    winner_games, loser_games = map(
        zeroifnull, results.parse_game_score(col("result_text"))
    )
    won, lost = col("wins"), col("losses")
    count_columns = (*OUTCOME_COLUMNS, "games_won", "games_lost")
    sides = duel_sides(matches).select(
        *ENTRANT_KEY,
        "reported_at",
        "match_id",
        *OUTCOME_COLUMNS,
        (won * winner_games + lost * loser_games).alias("games_won"),
        (won * loser_games + lost * winner_games).alias("games_lost"),
    )
    # Gaps and islands: wins in the same streak have the same number of preceding losses and draws.
    sides = with_preceding_sum(
        sides, ["player"], ["reported_at", "match_id"], 1 - won, "streak"
    )
    careers = (
        sides.groupBy("player", "streak")
        .agg(*sum_columns(count_columns))
        .groupBy("player")
        .agg(*sum_columns(count_columns), F.max("wins").alias("longest_streak"))
    )
    tournament_counts = sides.groupBy("player").agg(
        count_distinct("tournament_number").alias("tournament_count")
    )
    return tournament_counts.join(careers, "player")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the record for each pair of players who have met, with ``player_a < player_b``."""
    return (
        duel_sides(matches)
        .filter(col("player") < col("opponent"))
        .groupBy(col("player").alias("player_a"), col("opponent").alias("player_b"))
        .agg(
            count("*").alias("matches"),
            F.sum("wins").alias("wins_a"),
            F.sum("losses").alias("wins_b"),
            F.sum("draws").alias("draws"),
            F.max("reported_at").alias("last_met"),
        )
    )


def with_deck_played(sides: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``deck_id``, the player's latest submission to the tournament as of ``reported_at``.

    This as-of join unions submissions and sides into one timeline and forward-fills the deck id,
    so the cost per player is the sum of their decks and matches rather than the product.
    """
    submissions = (
        lines.filter(col("player_name").isNotNull())
        .select(
            "tournament_number",
            col("player_name").alias("player"),
            col("submitted_at").alias("reported_at"),
            col("deck_id").alias("_submitted"),
        )
        .distinct()
    )
    timeline = sides.unionByName(submissions, allowMissingColumns=True)
    timeline = timeline.withColumn("_is_side", col("_submitted").isNull())
    order_by = ["reported_at", "_is_side", "_submitted", "match_id"]
    filled = with_previous(timeline, ENTRANT_KEY, order_by, "_submitted", "deck_id")
    return filled.filter("_is_side").drop("_is_side", "_submitted")


def match_decks(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every match with ``deck_1`` and ``deck_2``, null if no deck had been submitted yet."""
    sides = both_seats(matches).select(
        *ENTRANT_KEY, "reported_at", "match_id", "seat", "result_code"
    )
    seat_columns = (
        F.max(when(col("seat") == seat, col(source))).alias(f"{prefix}_{seat}")
        for prefix, source in (("player", "player"), ("deck", "deck_id"))
        for seat in (1, 2)
    )
    return (
        with_deck_played(sides, lines)
        .groupBy("match_id", "tournament_number", "result_code", "reported_at")
        .agg(*seat_columns)
    )


def round_pace(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return percentiles of the seconds between a player's successive duels, per format.

    The percentiles are approximate, from a mergeable sketch with a rank error of at most 0.01%.
    """
    reported_micros = unix_micros("reported_at").alias("at")
    duel_times = duel_sides(matches).select(*ENTRANT_KEY, "match_id", reported_micros)
    gaps = (
        with_previous(duel_times, ENTRANT_KEY, ["at", "match_id"], "at", "before")
        .select("tournament_number", ((col("at") - col("before")) / 1e6).alias("gap"))
        .filter((col("gap") > 0) & (col("gap") <= MAX_ROUND_SECONDS))
    )
    estimates = percentile_approx(
        "gap", [pct / 100 for pct in PACE_PERCENTILES], 10_000
    )
    gap_by_percentile = map_from_arrays(lit(list(PACE_PERCENTILES)), "estimates")
    return (
        with_format(gaps, tournaments)
        .groupBy("game_format")
        .agg(count("*").alias("gaps"), estimates.alias("estimates"))
        .select(
            "game_format",
            "gaps",
            explode(gap_by_percentile).alias("pct", "gap_seconds"),
        )
        .select("game_format", "pct", "gaps", "gap_seconds")
    )
