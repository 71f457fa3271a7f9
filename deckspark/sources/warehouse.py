"""A star schema of card lines, with stable surrogate keys for cards, accounts and tournaments."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    octet_length,
    struct,
    to_json,
    unix_micros,
    when,
)

from deckspark.operators.lines import deduplicate_lines
from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_row_index
from deckspark.plans.staging import (
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    release,
)
from deckspark.sources.tables import Table

NULL_KEY = 0
LINE_FACT_SCHEMA = "deck_id string, pos int, qty int, sideboard int, companion boolean, submitted_at timestamp"
# Each schema lists the surrogate key first and the natural key second.
DIMENSION_SCHEMAS = {
    "cards": "card_key bigint, card string, card_type string",
    "accounts": "account_key bigint, player_username string, current_name string, "
    "named_at timestamp",
    "tournaments": "tournament_key bigint, tournament_number string, game_format string",
}


class DanglingKeyError(RuntimeError):
    """Raised when a line references a card, account or tournament missing from its dimension."""


def _assign_surrogate_keys(values: DataFrame, table: Table) -> DataFrame:
    """Assign keys to distinct values, reusing stored keys and numbering new ones after the max."""
    surrogate_key, natural_key = table.schema.names[:2]
    stored_df = table.read()
    max_key = stored_df.agg(F.max(surrogate_key)).first()[0] or NULL_KEY
    joined_df = materialize(
        values.dropna(subset=natural_key).join(
            stored_df.select(surrogate_key, natural_key), natural_key, "left"
        )
    )
    new_df = with_row_index(
        joined_df.filter(col(surrogate_key).isNull()).drop(surrogate_key),
        [],
        [natural_key],
        surrogate_key,
    )
    unknown_member_df = table.spark.range(NULL_KEY, NULL_KEY + 1, 1, 1).toDF(
        surrogate_key
    )
    existing_df = joined_df.dropna(subset=surrogate_key).unionByName(
        unknown_member_df, allowMissingColumns=True
    )
    return existing_df.unionByName(
        new_df.withColumn(surrogate_key, col(surrogate_key) + max_key + 1)
    )


def _materialize_card_lookup(cards: DataFrame) -> DataFrame:
    return materialize_lookup(cards, 32 + octet_length(to_json(struct("*"))))


def _join_dimensions(
    lines: DataFrame, cards: DataFrame, accounts: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Join ``lines`` to each dimension on its first column, shuffling the lines only once.

    Accounts and tournaments grow with the fact table, so they are first joined to the distinct
    (account, tournament) pairs, about one per deck. The card dimension is small, and is broadcast
    if ``_materialize_card_lookup`` found it small enough.
    """
    card_key, account_key, tournament_key = (
        df.columns[:1] for df in (cards, accounts, tournaments)
    )
    pairs_df = lines.select(*account_key, *tournament_key).distinct()
    pairs_df = attach(
        attach(pairs_df, accounts, account_key), tournaments, tournament_key
    )
    return attach(
        attach(lines, pairs_df.hint("shuffle_hash"), account_key + tournament_key),
        cards,
        card_key,
    )


class Warehouse:
    """The ``lines`` fact table and its ``cards``, ``accounts`` and ``tournaments`` dimensions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.dimensions = {
            name: Table(spark, f"{folder}/{name}", schema, schema.split()[:1])
            for name, schema in DIMENSION_SCHEMAS.items()
        }
        foreign_keys_ddl = ", ".join(
            f"{table.key[0]} bigint" for table in self.dimensions.values()
        )
        self.lines = Table(
            spark,
            f"{folder}/lines",
            f"{LINE_FACT_SCHEMA}, {foreign_keys_ddl}",
            ["deck_id", "pos"],
        )

    def load(
        self, batch_df: DataFrame, catalog_df: DataFrame, calendar_df: DataFrame
    ) -> None:
        """Load a batch of stored card lines. Idempotent, including after an interrupted load.

        Dimensions are written first. The facts are written only if all their foreign keys resolve.
        """

        def build_dimension_rows(
            natural_key: str, lookup_df: DataFrame, attribute: str
        ) -> DataFrame:
            values = batch_df.select(natural_key).distinct()
            return values.join(
                lookup_df.select(natural_key, attribute), natural_key, "left"
            )

        def upsert_dimension(table: Table, values: DataFrame) -> None:
            table.upsert(_assign_surrogate_keys(values, table))

        dimension_updates = (
            build_dimension_rows("card", catalog_df, "card_type"),
            self._current_names(batch_df),
            build_dimension_rows("tournament_number", calendar_df, "game_format"),
        )
        with ThreadPoolExecutor(len(dimension_updates)) as pool:
            list(
                pool.map(upsert_dimension, self.dimensions.values(), dimension_updates)
            )

        lines = deduplicate_lines(batch_df)
        lookups = []
        has_dangling_key = lit(False)
        for table in self.dimensions.values():
            surrogate_key, natural_key = table.schema.names[:2]
            join_key = struct(natural_key).alias(f"_{natural_key}")
            lines = lines.select("*", join_key)
            lookups.append(table.read().select(join_key, surrogate_key))
            has_dangling_key |= col(surrogate_key).isNull()
        cards = _materialize_card_lookup(lookups[0])
        facts_df, metrics = materialize_with_metrics(
            _join_dimensions(lines, cards, *lookups[1:]).select(
                self.lines.schema.names
            ),
            dangling=count_if(has_dangling_key),
        )
        if metrics["dangling"]:
            raise DanglingKeyError(
                f"{metrics['dangling']} lines have a key that no table holds"
            )
        self.lines.upsert(facts_df)
        release(facts_df, cards)

    def joined(self) -> DataFrame:
        """Return all lines denormalized with their card, account and tournament columns."""
        cards, accounts, tournaments = (
            table.read() for table in self.dimensions.values()
        )
        lines = _join_dimensions(
            self.lines.read(), _materialize_card_lookup(cards), accounts, tournaments
        )
        fact_columns = self.lines.schema.names[: -len(self.dimensions)]
        columns = fact_columns + cards.columns + accounts.columns + tournaments.columns
        return lines.select(columns).drop("named_at")

    def _current_names(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest name of each account in the batch, considering its stored name too."""
        columns = self.dimensions["accounts"].schema.names[1:]
        # min() over structs uses a sort-based aggregate, so pre-aggregate to one row per name.
        grouped_by_name = batch_df.groupBy("player_username", "player_name")
        batch_names_df = grouped_by_name.agg(F.max("submitted_at")).toDF(*columns)
        stored_names_df = self.dimensions["accounts"].read().select(columns)
        sort_key = struct(-unix_micros("named_at"), "current_name", "named_at")
        latest = F.min(when(col("current_name").isNotNull(), sort_key)).alias("latest")
        return (
            batch_names_df.withColumn("arrived", lit(True))
            .unionByName(stored_names_df, allowMissingColumns=True)
            .groupBy("player_username")
            .agg(latest, bool_or("arrived").alias("arrived"))
            .filter("arrived")
            .select("player_username", "latest.current_name", "latest.named_at")
        )
