"""Player id assignment, identity resolution and account history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    lit,
    md5,
    months_between,
    pmod,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from deckspark.functions.periods import utc_month
from deckspark.functions.zones import is_played
from deckspark.plans.components import components_by_shared_key
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_row_index, with_previous
from deckspark.plans.ranking import top_k_per_group
from deckspark.plans.staging import materialize, materialize_with_metrics

# Player ids run from 1,000,000,001 to 1,999,999,999.
PLAYER_ID_RANGE = range(1_000_000_001, 2_000_000_000)

# Sketches of 8,192 hashes have a standard error of 1.1%.
SKETCH_BITS = 13


class AssignmentError(RuntimeError):
    """Raised when not every player can be assigned a unique id."""


def registered_ids(registry: DataFrame) -> DataFrame:
    """Return ``username, player_id`` with the smallest id of each registered username."""
    valid_entries = registry.filter(
        col("username").isNotNull() & col("player_id").isNotNull()
    )
    return valid_entries.groupBy("username").agg(F.min("player_id").alias("player_id"))


def extract_accounts(lines: DataFrame) -> DataFrame:
    """Select ``player_id, username`` from every stored line, matching the registry schema."""
    return lines.select("player_id", col("player_username").alias("username"))


def check_player_ids(
    candidates: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Prepend a ``taken`` column that is true if the candidate's ``new_id`` is null or registered."""
    is_null_id = col("new_id").isNull()
    if registry is None:
        return candidates.select(is_null_id.alias("taken"), "*")
    used_ids = registry.select(
        col("player_id").alias("new_id"), lit(True).alias("_used")
    )
    joined = attach(candidates, used_ids.distinct(), ["new_id"])
    return joined.select(
        (is_null_id | col("_used").isNotNull()).alias("taken"), *candidates.columns
    )


def _hashed_id(ids: range) -> Column:
    digest = conv(substring(md5("username"), 1, 15), 16, 10).cast("bigint")
    return pmod(digest, lit(len(ids))) + ids.start


def _assign_lowest_free_ids(
    waiting: DataFrame, wanted: int, taken_ids: DataFrame, ids: range
) -> DataFrame:
    """Assign the lowest free ids to the usernames in ``waiting``, whose row count is ``wanted``."""
    # Only taken ids are skipped, so this subrange has enough free ids if the full range does.
    end = min(ids.stop, ids.start + wanted + taken_ids.count())
    candidate_ids = waiting.sparkSession.range(ids.start, end).toDF("player_id")
    free_ids = with_row_index(
        candidate_ids.join(taken_ids, "player_id", "left_anti"),
        [],
        ["player_id"],
        "turn",
    )
    available = free_ids.count()
    if available < wanted:
        raise AssignmentError(
            f"{wanted} players still need an id, but {available} are free"
        )
    return (
        with_row_index(waiting, [], ["username"], "turn")
        .join(free_ids, "turn")
        .drop("turn")
    )


def assign_player_ids(
    players: DataFrame,
    registry: DataFrame | None = None,
    reserved: DataFrame | None = None,
    ids: range = PLAYER_ID_RANGE,
) -> DataFrame:
    """Return ``username, player_id, is_new`` for every username in ``players`` or the registry.

    Registered usernames keep their smallest id. New ids are derived from a hash of the username,
    so assignment is deterministic. If a hashed id collides with a registered id, a ``reserved``
    id or that of a username that sorts earlier, one of the lowest free ids is used instead. This
    needs no retries however dense the range is, and fails only when the range is exhausted.
    """
    if registry is None:
        registry = players.select("username").withColumn(
            "player_id", lit(None).cast("bigint")
        )
    used_ids = registry.select("player_id")
    if reserved is not None:
        used_ids = used_ids.unionByName(reserved.select("player_id"))
    used_ids = used_ids.dropna().distinct()

    all_players = (
        registry.unionByName(players.select("username"), allowMissingColumns=True)
        .filter(col("username").isNotNull())
        .groupBy("username")
        .agg(F.min("player_id").alias("registered"))
    )
    is_new = col("registered").isNull()
    hash_assignments = (
        all_players.filter(is_new)
        .groupBy(_hashed_id(ids).alias("player_id"))
        .agg(F.min("username").alias("username"))
        .join(used_ids, "player_id", "left_anti")
    )
    assignments = all_players.join(hash_assignments, "username", "left").select(
        "username",
        coalesce("registered", "player_id").alias("player_id"),
        is_new.alias("is_new"),
    )
    has_id = col("player_id").isNotNull()
    assignments, counts = materialize_with_metrics(
        assignments, waiting=count_if(~has_id)
    )
    if not counts["waiting"]:
        return assignments

    assigned = assignments.filter(has_id)
    taken_ids = used_ids.unionByName(assigned.filter("is_new").select("player_id"))
    unassigned = assignments.filter(~has_id).drop("player_id")
    return assigned.unionByName(
        _assign_lowest_free_ids(unassigned, counts["waiting"], taken_ids, ids)
    )


def assign_all_player_ids(
    candidates: DataFrame, lines: DataFrame, registry: DataFrame
) -> DataFrame:
    """Run ``assign_player_ids`` on the usernames of both tables, reserving the ids in ``lines``."""
    accounts = materialize(extract_accounts(lines).distinct())
    usernames = candidates.select("username").unionByName(accounts.select("username"))
    return assign_player_ids(usernames, registry, reserved=accounts)


def verify_assignment(assigned: DataFrame) -> None:
    """Raise ``AssignmentError`` unless all new players have distinct, non-null ids."""
    counts = assigned.filter("is_new").agg(count("*"), count_distinct("player_id"))
    num_players, num_ids = counts.first()
    if num_players != num_ids:
        raise AssignmentError(
            f"{num_players} new players were given {num_ids} different ids"
        )


def backfill_player_ids(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill null ``player_id`` values from the registry and record each id's origin in ``id_source``."""
    player_ids = registered_ids(registry).withColumnRenamed(
        "username", "player_username"
    )
    has_id = col("player_id").isNotNull()
    backfilled = attach(
        lines.filter(~has_id).drop("player_id"), player_ids, ["player_username"]
    )
    backfilled = backfilled.withColumn(
        "id_source", when(has_id, "registry").otherwise("none")
    )
    return (
        lines.filter(has_id)
        .withColumn("id_source", lit("stored"))
        .unionByName(backfilled)
    )


def find_identity_groups(accounts: DataFrame) -> DataFrame:
    """Group the usernames of ``player_id, username`` pairs into connected components by shared id."""
    pairs = materialize(accounts.filter(col("username").isNotNull()).distinct())
    roots = components_by_shared_key(pairs.dropna(), "username", ["player_id"])
    members = (
        pairs.groupBy("username")
        .agg(F.min("player_id").alias("player_id"))
        .join(roots, "username", "left")
        .select(
            "username",
            coalesce("root", "username").alias("group_username"),
            "player_id",
        )
    )
    groups = members.groupBy("group_username").agg(
        count("*").alias("group_size"), F.min("player_id").alias("group_player_id")
    )
    return attach(members, groups, ["group_username"]).drop("player_id")


def build_name_history(lines: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of display names; an account's current row has null ``valid_to``."""
    account_key = ["player_username"]
    observations = (
        lines.filter(
            col("player_username").isNotNull() & col("player_name").isNotNull()
        )
        .select(*account_key, col("submitted_at").alias("valid_from"), "player_name")
        .distinct()
    )
    # Avoid min() on strings: Catalyst would drop the distinct and sort every line instead.
    names = top_k_per_group(
        observations, [*account_key, "valid_from"], ["player_name"], 1
    ).drop("place")
    changes = (
        with_previous(names, account_key, ["valid_from"], "player_name", "former")
        .filter(~col("player_name").eqNullSafe(col("former")))
        .withColumn("age", -unix_micros("valid_from"))
    )
    periods = with_previous(changes, account_key, ["age"], "valid_from", "valid_to")
    return periods.select(*account_key, "valid_from", "valid_to", "player_name")


def retention(lines: DataFrame) -> DataFrame:
    """Compute cohort retention: how many of each month's new accounts submit a deck N months later."""
    monthly_activity = (
        lines.filter(col("player_username").isNotNull())
        .select("player_username", utc_month("submitted_at").alias("month"))
        .distinct()
        .groupBy("player_username")
        .agg(
            F.min("month").alias("cohort_month"), collect_list("month").alias("months")
        )
        .select("cohort_month", explode("months").alias("month"))
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    counts = monthly_activity.groupBy("cohort_month", months_later).agg(
        count("*").alias("players")
    )
    # A cohort has one row per calendar month, and its first month includes every member.
    cohort_size = F.max("players").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", col("players") / cohort_size)


def estimate_players_per_card(
    lines: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct accounts per card and ``period`` (a month as ``YYYY-MM``, or ``all``).

    Theta sketches keep the ``2 ** sketch_bits`` smallest hashes. They are exact below that many
    players and unaffected by row order or duplicates. They are also mergeable, so the all-time
    estimate comes from the monthly sketches without a second pass.
    """
    sketch = theta_sketch_agg(xxhash64("player_username"), sketch_bits)
    return (
        lines.filter(is_played() & col("player_username").isNotNull())
        .groupBy("card", utc_month("submitted_at").alias("month"))
        .agg(sketch.alias("sketch"))
        .withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("card", "period")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
                "players"
            )
        )
    )
