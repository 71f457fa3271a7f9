"""Predict match winners from the players' records and their decks.

Each side has three categorical features: player, archetype and archetype matchup. Each feature
value is target-encoded as its net wins per match, shrunk towards 0. A logistic regression without
an intercept is fitted on the differences between the sides' encodings, so swapping sides inverts
the odds. The model is a table with one row per feature value, so it scales to any number of players.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    exp,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from deckspark.functions import results
from deckspark.operators.matches import is_duel
from deckspark.operators.win_rates import with_archetypes
from deckspark.plans.joins import attach
from deckspark.plans.staging import materialize, materialize_with_metrics

# Smoothing prior per feature kind: pseudo-matches with no net wins that shrink the encoding.
PRIOR_MATCHES = {"player": 20, "archetype": 100, "matchup": 100}

_FEATURE_KEY = ("kind", "name", "against")
_REGULARIZATION = 5.0
_MAX_LOG_ODDS = 10.0


def decided_matches(
    matches: DataFrame, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return two-player matches, excluding draws, with both archetypes and ``player_1_won``."""
    decided = matches.filter(is_duel() & (col("result_code") != results.DRAW))
    player_1_won = col("result_code") == results.PLAYER_1_WON
    return with_archetypes(decided, lines, labels).withColumn(
        "player_1_won", player_1_won
    )


def _extract_match_features(matches: DataFrame) -> DataFrame:
    """Return a row per match and non-null feature; ``sign`` is 1 for player 1, -1 for player 2."""
    is_mirror = col("archetype_1").eqNullSafe(col("archetype_2"))
    features = []
    for seat, opponent_seat, sign in ((1, 2, 1), (2, 1, -1)):
        archetype = when(~is_mirror, col(f"archetype_{seat}"))
        for kind, name, against in (
            ("player", col(f"player_{seat}"), lit("")),
            ("archetype", archetype, lit("")),
            ("matchup", archetype, col(f"archetype_{opponent_seat}")),
        ):
            values = zip((lit(kind), name, against, lit(sign)), (*_FEATURE_KEY, "sign"))
            features.append(struct(*(value.alias(field) for value, field in values)))
    return matches.select("*", inline(array(*features))).dropna(
        subset=list(_FEATURE_KEY)
    )


def _seat_difference(kind: str, value: Column) -> Column:
    """Return player 1's value minus player 2's. A two-term sum doesn't depend on row order."""
    return zeroifnull(F.sum(when(col("kind") == kind, col("sign") * value)))


def _lookup_by_kind(values: dict) -> Column:
    return create_map(*(lit(part) for item in values.items() for part in item))[
        col("kind")
    ]


def fit_outcome_model(matches: DataFrame) -> DataFrame:
    """Fit each feature's contribution to its side's log odds, as ``kind, name, against, effect``."""
    net_win = when(col("player_1_won"), col("sign")).otherwise(-col("sign"))
    features = _extract_match_features(matches).select(
        "match_id", "player_1_won", *_FEATURE_KEY, "sign", net_win.alias("own")
    )
    feature_stats = materialize(
        features.groupBy(*_FEATURE_KEY).agg(
            F.sum("own").alias("net"),
            (count("*") + _lookup_by_kind(PRIOR_MATCHES)).alias("played"),
        )
    )
    # Leave-one-out encoding: exclude each match from its own features to avoid target leakage.
    encoding = (col("net") - col("own")) / (col("played") - 1)
    examples, metrics = materialize_with_metrics(
        attach(features, feature_stats, _FEATURE_KEY)
        .groupBy("match_id", col("player_1_won").cast("double").alias("label"))
        .agg(*(_seat_difference(kind, encoding).alias(kind) for kind in PRIOR_MATCHES)),
        matches=count("*"),
    )
    weights = dict.fromkeys(PRIOR_MATCHES, 0.0)
    if metrics["matches"]:
        assembler = VectorAssembler(inputCols=list(PRIOR_MATCHES), outputCol="features")
        regression = LogisticRegression(
            family="binomial",
            fitIntercept=False,
            regParam=_REGULARIZATION / metrics["matches"],
            tol=1e-4,
        )
        coefficients = regression.fit(assembler.transform(examples)).coefficients
        # Round for reproducibility: the last digits depend on task completion order.
        weights = {
            kind: round(float(weight), 3)
            for kind, weight in zip(PRIOR_MATCHES, coefficients)
        }
    effect = _lookup_by_kind(weights) * col("net") / col("played")
    return feature_stats.select(*_FEATURE_KEY, effect.alias("effect"))


def predict_outcomes(
    matches: DataFrame, model: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Predict the ``probability`` that player 1 wins from both players' names and archetypes."""
    log_odds = sum(_seat_difference(kind, col("effect")) for kind in PRIOR_MATCHES)
    clipped_log_odds = greatest(
        least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
    )
    effects_by_match = attach(
        _extract_match_features(matches), model, _FEATURE_KEY
    ).groupBy("match_id", *passthrough_cols)
    return effects_by_match.agg((1 / (1 + exp(-clipped_log_odds))).alias("probability"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the match count, mean squared error (Brier score; 0.25 for a coin flip) and accuracy."""
    won = col("player_1_won")
    probability = col("probability")
    return predictions.agg(
        count("*").alias("matches"),
        avg((probability - won.cast("int")) ** 2).alias("mean_squared_error"),
        avg(((probability > 0.5) == won).cast("int")).alias("accuracy"),
    )
