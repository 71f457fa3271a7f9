"""Match win rates for cards and archetypes."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from deckspark.operators.lines import collect_main_sets
from deckspark.operators.matches import (
    ENTRANT_KEY,
    OUTCOME_COLUMNS,
    both_seats,
    duel_sides,
    is_duel,
    match_decks,
    sum_columns,
    with_deck_played,
)
from deckspark.plans.joins import attach
from deckspark.plans.staging import with_columns_evaluated_once

BOOTSTRAP_RESAMPLES = 400
MIN_TOURNAMENTS_FOR_ERROR = 30


def _with_win_rate(records: DataFrame) -> DataFrame:
    match_count = col("wins") + col("losses") + col("draws")
    return records.withColumn("win_rate", col("wins") / match_count)


def aggregate_deck_results(matches: DataFrame, lines: DataFrame, *by: str) -> DataFrame:
    """Sum wins, losses and draws in two-player matches, grouped by deck and ``by``."""
    sides = duel_sides(matches).select(
        *ENTRANT_KEY, "reported_at", "match_id", *OUTCOME_COLUMNS
    )
    sides_with_deck = with_deck_played(sides, lines).filter(col("deck_id").isNotNull())
    return sides_with_deck.groupBy("deck_id", *by).agg(*sum_columns(OUTCOME_COLUMNS))


def compute_card_win_rates(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each main-deck card's win rate, aggregating by deck before exploding to cards."""
    deck_results = aggregate_deck_results(matches, lines).join(
        collect_main_sets(lines), "deck_id"
    )
    card_results = deck_results.select(explode("cards").alias("card"), *OUTCOME_COLUMNS)
    return _with_win_rate(
        card_results.groupBy("card").agg(*sum_columns(OUTCOME_COLUMNS))
    )


def with_archetypes(
    matches: DataFrame, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``match_decks`` with ``archetype_1`` and ``archetype_2``, null for unlabeled decks."""
    decks = match_decks(matches, lines)
    for seat in (1, 2):
        seat_labels = labels.select("deck_id", "archetype").toDF(
            f"deck_{seat}", f"archetype_{seat}"
        )
        decks = attach(decks, seat_labels, [f"deck_{seat}"])
    return decks


def compute_archetype_matchups(
    matches: DataFrame, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute head-to-head results between archetypes, counting each match once per side."""
    duels = with_archetypes(matches.filter(is_duel()), lines, labels).select(
        col("archetype_1").alias("player_1"),
        col("archetype_2").alias("player_2"),
        "result_code",
    )
    sides = both_seats(duels.dropna()).withColumnRenamed("player", "archetype")
    return _with_win_rate(
        sides.groupBy("archetype", "opponent").agg(*sum_columns(OUTCOME_COLUMNS))
    )


def _poisson_weight(*seed_cols: str) -> Column:
    """Sample Poisson(1) from a hash, so the result is deterministic across runs and retries."""
    uniform = xxhash64(*seed_cols) / 2.0**64 + 0.5
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
    return sum((uniform > bound).cast("int") for bound in cdf)


def bootstrap_archetype_win_rates(
    matches: DataFrame,
    lines: DataFrame,
    labels: DataFrame,
    num_resamples: int = BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Compute each archetype's win rate, with a standard error from resampling whole tournaments.

    Uses the Poisson bootstrap: each tournament gets an independent weight in each resample, so
    every resample is a sum that supports map-side aggregation. Resample 0 is the original data.
    """
    match_count = col("wins") + col("losses") + col("draws")
    tournaments = (
        attach(
            aggregate_deck_results(matches, lines, "tournament_number"),
            labels,
            ["deck_id"],
            "inner",
        )
        .groupBy("archetype", "tournament_number")
        .agg(F.sum("wins").alias("wins"), F.sum(match_count).alias("played"))
        .withColumns(
            {"seed": xxhash64("archetype", "tournament_number"), "drawn": lit(1)}
        )
    )
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(_poisson_weight("seed", "resample"))
    resample_totals = (
        tournaments.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("weight", weight)
        .groupBy("archetype", "resample")
        .agg(
            *(
                F.sum(col("weight") * col(n)).alias(n)
                for n in ("wins", "played", "drawn")
            )
        )
        .withColumn("rate", try_divide("wins", "played"))
    )
    summary = resample_totals.groupBy("archetype").agg(
        F.max(when(is_original, col("played"))).alias("appearances"),
        F.max(when(is_original, col("drawn"))).alias("tournament_count"),
        F.max(when(is_original, col("rate"))).alias("win_rate"),
        # Sort so that floating-point rounding in the sums below doesn't depend on row order.
        sort_array(collect_list(when(~is_original, col("rate")))).alias("rates"),
    )

    def mean_over_rates(func) -> Column:
        total = aggregate("rates", lit(0.0), lambda acc, rate: acc + func(rate))
        return try_divide(total, size("rates"))

    summary_with_mean = with_columns_evaluated_once(
        summary, centre=mean_over_rates(lambda rate: rate)
    )
    std_error = sqrt(mean_over_rates(lambda rate: (rate - col("centre")) ** 2))
    has_min_tournaments = col("tournament_count") >= MIN_TOURNAMENTS_FOR_ERROR
    return summary_with_mean.withColumn(
        "std_error", when(has_min_tournaments, std_error)
    ).drop("rates", "centre")
