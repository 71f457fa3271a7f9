"""Entity resolution from the display names in match results to accounts.

Results identify players only by display name, which is neither unique nor stable. A *seat* is one
named side of a match; its *candidates* are the accounts that it could resolve to.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from deckspark.operators.matches import ENTRANT_KEY, both_seats
from deckspark.operators.players import build_name_history, registered_ids
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_preceding_max, with_preceding_sum
from deckspark.plans.staging import materialize

SEAT_KEY = ("match_id", "seat")


def _count_accounts_by_name(lines: DataFrame) -> DataFrame:
    """Return the number of submitting accounts and the minimum username per tournament and name."""
    player = col("player_name").alias("player")
    entries = (
        lines.select("tournament_number", player, "player_username").dropna().distinct()
    )
    return entries.groupBy(*ENTRANT_KEY).agg(
        count("*").alias("candidates"), F.min("player_username").alias("username")
    )


def with_candidate_accounts(seats: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``candidates``, the count of accounts using the name then, and ``username`` if unique.

    Joining on the name would pair every ``Guest`` match with every account that ever used that
    name. Instead, validity intervals and seats are unioned into one timeline per name. A running
    sum of start and end events counts the open intervals. If exactly one is open, it is the one
    with the latest end among those started so far.
    """
    valid_to = col("valid_to")
    interval = struct(valid_to.isNull().alias("is_open"), valid_to, "player_username")
    player = col("player_name").alias("player")
    start_events = history.select(
        player, col("valid_from").alias("reported_at"), interval.alias("_begun")
    )
    end_events = history.filter(valid_to.isNotNull()).select(
        player, valid_to.alias("reported_at")
    )
    timeline = seats
    for events, delta in (start_events, 1), (end_events, -1):
        deltas = events.withColumn("_change", lit(delta))
        timeline = timeline.unionByName(deltas, allowMissingColumns=True)

    # Start and end events have a null match id, so they sort before seats with the same timestamp.
    order_by = ["reported_at", *SEAT_KEY]
    with_counts = with_preceding_sum(
        timeline, ["player"], order_by, col("_change"), "candidates"
    )
    with_interval = with_preceding_max(
        with_counts, ["player"], order_by, "_begun", "_lasting"
    )
    username = when(col("candidates") == 1, col("_lasting.player_username"))
    seat_rows = with_interval.filter(col("_change").isNull())
    return seat_rows.select(*seats.columns, "candidates", username.alias("username"))


def link_seats(matches: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every named seat with its ``basis``, ``candidates``, ``username`` and ``player_id``.

    Candidates are the accounts that submitted a deck under that name to the match's tournament at
    any time (basis ``tournament``). If there are none, they are the accounts using the name when
    the result was reported (basis ``history``); otherwise the basis is ``none``. A seat is linked
    only if it has exactly one candidate. Players cannot play themselves, so an account that matches
    both seats is linked to neither. ``player_id`` is the account's smallest registered id; ids are
    never generated.
    """
    submission_columns = [
        "tournament_number",
        "player_name",
        "player_username",
        "submitted_at",
    ]
    submissions = materialize(lines.select(submission_columns).dropna().distinct())
    seats = both_seats(matches).filter(col("player").isNotNull())
    seats = seats.select(*SEAT_KEY, *ENTRANT_KEY, "reported_at")
    seats_with_counts = materialize(
        attach(seats, _count_accounts_by_name(submissions), ENTRANT_KEY)
    )

    num_candidates = col("candidates")
    by_tournament = seats_with_counts.filter(num_candidates.isNotNull()).withColumn(
        "basis", lit("tournament")
    )
    unmatched = seats_with_counts.filter(num_candidates.isNull()).select(seats.columns)
    by_history = with_candidate_accounts(unmatched, build_name_history(submissions))
    by_history = by_history.withColumn(
        "basis", when(num_candidates > 0, "history").otherwise("none")
    )

    resolved = by_tournament.unionByName(by_history).withColumn(
        "username", when(num_candidates == 1, col("username"))
    )
    match_window = Window.partitionBy("match_id")
    is_same_account = (count("username").over(match_window) == 2) & (
        F.min("username").over(match_window) == F.max("username").over(match_window)
    )
    linked = resolved.withColumn("username", when(~is_same_account, col("username")))
    with_ids = attach(linked, registered_ids(registry), ["username"])
    return with_ids.select(
        *SEAT_KEY, *ENTRANT_KEY, "basis", "candidates", "username", "player_id"
    )


def with_both_accounts(matches: DataFrame, seats: DataFrame) -> DataFrame:
    """Add each seat's ``username`` and ``player_id`` from ``link_seats``, suffixed _1 and _2."""

    def pivot_seat(name: str, seat: int) -> Column:
        return F.max(when(col("seat") == seat, col(name))).alias(f"{name}_{seat}")

    seat_columns = (
        pivot_seat(name, seat) for seat in (1, 2) for name in ("username", "player_id")
    )
    return matches.join(
        seats.groupBy("match_id").agg(*seat_columns), "match_id", "left"
    )


def unlinked_seats(seats: DataFrame) -> DataFrame:
    """Return seats without an account, with a ``reason``: unknown_name, namesakes or both_seats."""
    num_candidates = col("candidates")
    reason = (
        when(num_candidates == 0, "unknown_name")
        .when(num_candidates > 1, "namesakes")
        .otherwise("both_seats")
    )
    unlinked = seats.filter(col("username").isNull())
    return unlinked.drop("username", "player_id").withColumn("reason", reason)
