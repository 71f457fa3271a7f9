"""Parsing of free-text match results into result codes, and match point constants."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_extract, when

# Result codes, and the substrings that identify a bye and an intentional draw.
PLAYER_1_WON = 1
PLAYER_2_WON = 2
DRAW = 3
BYE = 4
UNPARSED = -9
BYE_MARKER = "was awarded"
DRAW_MARKER = "0-0-3"

# Match points. A player needs strictly more than POINTS_CUTOFF to make the cut.
WIN_POINTS = 3
DRAW_POINTS = 1
POINTS_CUTOFF = 18

_GAME_SCORE_PATTERN = r" won ([0-9])-([0-9])-[0-9]\z"
_WIN_PATTERN = r"(?s)\A(.+) won [0-9]-[0-9]-[0-9]\z"
_DRAW_PATTERN = r"\A([0-9])-\1-[0-9] draw\z"


def result_code(result: Column, player_1: Column, player_2: Column) -> Column:
    """Return the result code from the first literal, case-sensitive substring check that matches.

    Pass blank names as null, since every string contains the empty string. If one player's name is
    a substring of the other's, the wrong player may be credited; ``audits.doubtful_results`` lists
    those matches.
    """
    return (
        when(result.contains(BYE_MARKER), BYE)
        .when(result.contains(DRAW_MARKER), DRAW)
        .when(result.contains(player_2), PLAYER_2_WON)
        .when(result.contains(player_1), PLAYER_1_WON)
        .otherwise(UNPARSED)
    )


def strict_result_code(result: Column, player_1: Column, player_2: Column) -> Column:
    """Return the result code if the whole text matches a known format (ignoring case), else null.

    Unlike ``result_code``, this requires the winner to equal exactly one of the player names, and
    accepts any tied score as a draw.
    """
    text, name_1, name_2 = map(lower, (result, player_1, player_2))
    winner = regexp_extract(text, _WIN_PATTERN, 1)
    return (
        when(text.rlike(_DRAW_PATTERN), DRAW)
        .when(text == concat(name_1, lit(f" {BYE_MARKER} a bye")), BYE)
        .when(name_1 == name_2, None)
        .when(winner == name_1, PLAYER_1_WON)
        .when(winner == name_2, PLAYER_2_WON)
    )


def parse_game_score(result: Column) -> tuple[Column, Column]:
    """Parse the winner's games won and lost from a suffix like ``won 2-1-0``; nulls if absent."""
    won, lost = (
        regexp_extract(result, _GAME_SCORE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return won, lost
