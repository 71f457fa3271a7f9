"""Player ratings from duels: monthly Elo and an all-time Bradley-Terry strength.

Both keep one row per player in Spark and join it to duels pre-aggregated by player pair.
Only the list of months and a few aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from deckspark.functions.periods import utc_month
from deckspark.operators.matches import duel_sides
from deckspark.plans.joins import attach
from deckspark.plans.staging import materialize, materialize_with_metrics, release

# Elo: the initial rating, the rating difference for ten-to-one odds, and the maximum rating
# change per duel and per month.
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
DUEL_K_FACTOR = 32.0
MONTH_K_FACTOR = 700.0

# Bradley-Terry prior: each player gets this many virtual wins and losses against strength 1.
PRIOR_WINS = 2.0
STRENGTH_TOLERANCE = 0.009
STEP_HISTORY_SIZE = 8
MAX_STEPS = 1000

# A side is a pairing from one player's perspective. Tasks process sides one part at a time.
SIDES_PER_PART = 2**20
_MIN_SIDES_PER_CORE = 2**14


class ConvergenceError(RuntimeError):
    """Raised when the strengths do not converge within the tolerance."""


def _aggregate_pairings(matches: DataFrame, *by: Column) -> DataFrame:
    """Aggregate by player pair, returning the number of ``duels`` and the first player's ``score``."""
    score = F.sum("wins") + F.sum("draws") / 2
    return (
        duel_sides(matches)
        .filter(col("player") < col("opponent"))
        .groupBy(*by, "player", "opponent")
        .agg(count("*").alias("duels"), score.alias("score"))
    )


def _explode_player_sides(
    pairings: DataFrame, **values: tuple[Column, Column]
) -> DataFrame:
    """Explode each pairing into two rows, taking columns from (player, opponent) tuples in ``values``."""
    values = {"player": (col("player"), col("opponent")), **values}
    sides = (
        struct(*(pair[i].alias(name) for name, pair in values.items())) for i in (0, 1)
    )
    return pairings.select(inline(array(*sides)))


def _join_player_ratings(pairings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join the player's rating as ``own`` and the opponent's as ``theirs``; null if unrated."""
    ratings = ratings.select("player", "rating")
    joined = attach(pairings, ratings.toDF("opponent", "theirs"), ["opponent"])
    return attach(joined, ratings.toDF("player", "own"), ["player"])


def _apply_monthly_elo_update(ratings: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return all ratings after one month; ``duels`` is null for players inactive that month."""
    rated_pairings = _join_player_ratings(pairings, ratings).fillna(
        INITIAL_RATING, ["own", "theirs"]
    )
    duels = col("duels")
    expected_score = duels / (1 + 10 ** ((col("theirs") - col("own")) / RATING_SCALE))
    residual = col("score") - expected_score
    residuals = _explode_player_sides(
        rated_pairings, duels=(duels, duels), surprise=(residual, -residual)
    )
    rating_delta = least(lit(DUEL_K_FACTOR), MONTH_K_FACTOR / F.sum("duels")) * F.sum(
        "surprise"
    )
    rating = coalesce(F.max("rating"), lit(INITIAL_RATING)) + zeroifnull(rating_delta)
    return (
        residuals.unionByName(
            ratings.select("player", "rating"), allowMissingColumns=True
        )
        .groupBy("player")
        .agg(F.sum("duels").alias("duels"), rating.alias("rating"))
    )


def compute_monthly_elo(matches: DataFrame) -> DataFrame:
    """Compute each player's Elo rating after every active month; ratings are fixed within a month."""
    by_month = _aggregate_pairings(
        matches, utc_month("reported_at").alias("month_start")
    )
    pairings, metrics = materialize_with_metrics(
        by_month.sortWithinPartitions("month_start"), months=collect_set("month_start")
    )
    ratings = pairings.select(
        "player", "month_start", "duels", lit(0.0).alias("rating")
    ).limit(0)
    history = [ratings]
    for month in sorted(metrics["months"]):
        ratings = materialize(
            _apply_monthly_elo_update(
                ratings, pairings.filter(col("month_start") == month)
            )
        )
        history.append(ratings.dropna().withColumn("month_start", lit(month)))
    return reduce(lambda acc, df: acc.unionByName(df), history)


def _build_pairing_sides(
    pairings: DataFrame, player_index: DataFrame, blocks: int
) -> DataFrame:
    """Return ``part, id, opponent, won, lost`` for both sides of each pairing, using ``player_index`` ids.

    Players are bucketed into ``blocks`` by id, and each block's sides form a part. To limit skew,
    the sides of a player with very many opponents are salted across additional parts.
    """
    num_salts = 1 + floor(2 * col("opponents") / SIDES_PER_PART)
    player_lookup = player_index.select(
        "player", struct("id", num_salts.alias("pieces"))
    )
    joined = attach(pairings, player_lookup.toDF("opponent", "theirs"), ["opponent"])
    joined = attach(joined, player_lookup.toDF("player", "own"), ["player"])
    player = col("own")
    opponent = col("theirs")
    won = col("score")
    lost = col("duels") - won
    sides = _explode_player_sides(
        joined,
        own=(player, opponent),
        theirs=(opponent, player),
        won=(won, lost),
        lost=(lost, won),
    )
    part = player["id"] % blocks + blocks * pmod(
        F.hash(opponent["id"]), player["pieces"]
    )
    return sides.select(
        part.alias("part"), "own.id", opponent["id"].alias("opponent"), "won", "lost"
    )


def _build_rating_requests(sides: DataFrame, blocks: int) -> DataFrame:
    """Return the sorted ``ids`` whose ratings each ``part`` needs from each ``block``."""
    required_ids = sides.select("part", explode(array("id", "opponent")).alias("id"))
    ids = sort_array(collect_set("id")).alias("ids")
    return required_ids.groupBy("part", (col("id") % blocks).alias("block")).agg(ids)


@contextmanager
def _cache_partitioned_by(
    rows: DataFrame, key: str, partitions: int
) -> Iterator[DataFrame]:
    """Cache ``rows`` partitioned by ``key`` within the context, so grouping by it needs no shuffle."""
    materialized = materialize(rows)
    cached = (
        materialized.repartition(partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
        release(materialized)


def _compute_gradient_terms(
    sides: DataFrame, requests: DataFrame, blocks: int, players: DataFrame
) -> DataFrame:
    """Compute each player's gradient terms: ``up`` from unexpected wins, ``down`` from unexpected losses.

    The sides are not shuffled. Each part receives every rating it needs once, in arrays without ids.
    """

    def lookup_ratings(block_requests, ratings):
        requested_ids = block_requests["ids"].combine_chunks()
        ratings = ratings.sort_by("id")
        indices = np.searchsorted(
            ratings["id"].to_numpy(), requested_ids.values.to_numpy()
        )
        rating_lists = pa.ListArray.from_arrays(
            requested_ids.offsets, ratings["rating"].to_numpy()[indices]
        )
        return pa.table(
            {
                "part": block_requests["part"],
                "block": block_requests["block"],
                "ratings": rating_lists,
            }
        )

    def compute_partial_gradients(part, part_ratings):
        all_ids = np.concatenate([part["id"].to_numpy(), part["opponent"].to_numpy()])
        ids, indices = np.unique(all_ids, return_inverse=True)
        rating = np.empty(len(ids))
        block_order = np.argsort(ids % blocks, kind="stable")
        rating[block_order] = pc.list_flatten(
            part_ratings.sort_by("block")["ratings"]
        ).to_numpy()
        player_idx, opponent_idx = np.split(indices, 2)
        rating_diff = rating[player_idx] - rating[opponent_idx]
        has_sides = np.bincount(player_idx, minlength=len(ids)) > 0
        up = np.bincount(
            player_idx, part["won"].to_numpy() / (1 + np.exp(rating_diff)), len(ids)
        )
        down = np.bincount(
            player_idx, part["lost"].to_numpy() / (1 + np.exp(-rating_diff)), len(ids)
        )
        return pa.table({"id": ids, "up": up, "down": down}).filter(has_sides)

    ratings = players.select("id", "rating", (col("id") % blocks).alias("block"))
    cogrouped = requests.groupBy("block").cogroup(ratings.groupBy("block"))
    responses = cogrouped.applyInArrow(
        lookup_ratings, "part long, block long, ratings array<double>"
    )
    return (
        sides.groupBy("part")
        .cogroup(responses.groupBy("part"))
        .applyInArrow(compute_partial_gradients, "id long, up double, down double")
        .groupBy("id")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    )


def _compute_strength_step(gradient_terms: DataFrame, players: DataFrame) -> DataFrame:
    """Add each player's ``step`` in log strength, and a ``bound`` on the remaining error.

    The step follows Newman, "Efficient Computation of Rankings from Pairwise Comparisons"
    (2023). The likelihood's curvature is a graph Laplacian plus the prior's diagonal, so the
    error in any log strength is at most the largest ratio of gradient to prior curvature.
    """

    def win_probability(player_rating: Column, opponent_rating: Column) -> Column:
        return 1 / (1 + exp(opponent_rating - player_rating))

    rating, prior_rating = col("rating"), lit(0.0)
    up = col("up") + PRIOR_WINS * win_probability(prior_rating, rating)
    down = col("down") + PRIOR_WINS * win_probability(rating, prior_rating)
    curvature = (
        2
        * PRIOR_WINS
        * win_probability(rating, prior_rating)
        * win_probability(prior_rating, rating)
    )
    step_columns = {
        "step": log(up) - log(down),
        "bound": try_divide(F.abs(up - down), curvature),
    }
    return (
        gradient_terms.join(players, "id").withColumns(step_columns).drop("up", "down")
    )


def _compute_anderson_weights(products: np.ndarray) -> np.ndarray:
    """Return Anderson mixing weights, which sum to 1 and minimize the norm of the combined steps."""
    norms = np.sqrt(np.diag(products))
    scaled = products / np.outer(norms, norms) + 1e-9 * np.eye(len(norms))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return weights / weights.sum()


def _iterate_until_converged(
    players: DataFrame, gradient_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate from equal ratings until the ``strength`` of every ``id`` is within ``tolerance``.

    Anderson mixing of the last few steps halves the iteration count. It needs only the steps'
    inner products, which are aggregated while each step is materialized.
    """
    empty_array = array().cast("array<double>")
    players = players.withColumns(
        {"rating": lit(0.0), "steps": empty_array, "targets": empty_array}
    )

    def prepend_to_history(column_name: str, value: Column) -> Column:
        return F.slice(array_prepend(column_name, value), 1, STEP_HISTORY_SIZE)

    step = col("step")
    history_columns = {
        "steps": prepend_to_history("steps", step),
        "targets": prepend_to_history("targets", col("rating") + step),
    }
    weighted_step = step * (col("duels") + 2 * PRIOR_WINS)
    inner_products = (
        F.sum(weighted_step * get("steps", lag)) for lag in range(STEP_HISTORY_SIZE)
    )
    metric_exprs = {"bound": F.max("bound"), "products": array(*inner_products)}
    products, materialized = np.empty((0, 0)), []
    for _ in range(MAX_STEPS):
        updated = _compute_strength_step(gradient_fn(players), players).withColumns(
            history_columns
        )
        players, metrics = materialize_with_metrics(updated, **metric_exprs)
        release(*materialized)
        materialized = [players]
        if (metrics["bound"] or 0) <= tolerance:
            return players.select("id", exp("rating").alias("strength"))
        products = np.pad(products, (1, 0))[:STEP_HISTORY_SIZE, :STEP_HISTORY_SIZE]
        products[0, :] = products[:, 0] = metrics["products"][: len(products)]
        weights = enumerate(_compute_anderson_weights(products).tolist())
        players = players.withColumn(
            "rating", sum(w * get("targets", k) for k, w in weights)
        )
    raise ConvergenceError(f"strengths are still up to {metrics['bound']:.1%} off")


def compute_player_strength(
    matches: DataFrame, tolerance: float = STRENGTH_TOLERANCE
) -> DataFrame:
    """Fit Bradley-Terry strengths to all duels, within a relative ``tolerance``.

    Each iteration is one pass over the pairings, which are indexed and partitioned only once.
    """
    pairings, metrics = materialize_with_metrics(
        _aggregate_pairings(matches), sides=2 * count("*")
    )
    player_index = materialize(
        _explode_player_sides(pairings, duels=(col("duels"), col("duels")))
        .groupBy("player")
        .agg(F.sum("duels").alias("duels"), count("*").alias("opponents"))
        .withColumn("id", monotonically_increasing_id())
    )
    num_cores = matches.sparkSession.sparkContext.defaultParallelism
    num_sides = metrics["sides"]
    blocks = max(
        1 + num_sides // SIDES_PER_PART,
        min(num_cores, num_sides // _MIN_SIDES_PER_CORE),
    )
    with (
        _cache_partitioned_by(
            _build_pairing_sides(pairings, player_index, blocks), "part", blocks
        ) as sides,
        _cache_partitioned_by(
            _build_rating_requests(sides, blocks), "block", blocks
        ) as requests,
    ):
        gradient_fn = partial(_compute_gradient_terms, sides, requests, blocks)
        strengths = _iterate_until_converged(
            player_index.select("id", "duels"), gradient_fn, tolerance
        )
    release(pairings)
    return player_index.join(strengths, "id").select("player", "duels", "strength")
