"""Forecast each card's share of next month's decks using exponential smoothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from deckspark.functions.periods import utc_month
from deckspark.operators.metagame import card_shares
from deckspark.plans.staging import materialize_with_metrics

# Candidate weights of a month relative to the next: 0 repeats the last month, 1 takes the mean.
DECAYS = tuple(step / 10 for step in range(11))


def _exponential_smoothing(decay: Column) -> Column:
    """Reduce a card's ``history`` to its final ``level`` and total absolute one-step ``error``."""

    def make_state(level: Column, weight: Column, error: Column) -> Column:
        return struct(
            level.alias("level"), weight.alias("weight"), error.alias("error")
        )

    def update_state(acc: Column, share: Column) -> Column:
        residual = share - acc["level"]
        weight = acc["weight"] * decay + 1
        error = acc["error"] + when(acc["weight"] > 0, F.abs(residual)).otherwise(0.0)
        return make_state(acc["level"] + residual / weight, weight, error)

    return aggregate("history", make_state(lit(0.0), lit(0.0), lit(0.0)), update_state)


def _select_best_decay(histories: DataFrame) -> float:
    """Return the decay with the lowest total backtest error across all cards."""
    # Decimal sums are exact, so the result doesn't depend on row order.
    total_error = F.sum(
        _exponential_smoothing(col("decay"))["error"].cast("decimal(28, 12)")
    )
    trials = histories.withColumn("decay", explode(lit(list(DECAYS))))
    errors = trials.groupBy("decay").agg(total_error.alias("error"))
    best = errors.orderBy("error", desc("decay")).first()
    return best["decay"] if best else 1.0


def forecast_card_shares(lines: DataFrame) -> DataFrame:
    """Forecast the latest month from the earlier ones, returning ``card, actual, forecast``."""
    shares, metrics = materialize_with_metrics(
        card_shares(lines, utc_month("submitted_at")), months=collect_set("period")
    )
    *history_months, target_month = sorted(metrics["months"]) or [None]

    def get_share(month: Column) -> Column:
        return coalesce(try_element_at("shares", month), lit(0.0))

    histories = (
        shares.groupBy("card")
        .agg(map_from_entries(collect_list(struct("period", "share"))).alias("shares"))
        .filter(array_min(map_keys("shares")) < target_month)
        .select(
            "card",
            get_share(lit(target_month).cast("date")).alias("actual"),
            transform(lit(history_months).cast("array<date>"), get_share).alias(
                "history"
            ),
        )
    )
    level = _exponential_smoothing(lit(_select_best_decay(histories)))["level"]
    forecast = least(greatest(level, lit(0.0)), lit(1.0))
    return histories.select("card", "actual", forecast.alias("forecast"))
