"""Top-k selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from deckspark.plans.joins import attach
from deckspark.plans.ordered import with_preceding_sum
from deckspark.plans.staging import materialize


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``place``.

    Spark applies the limit in each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per group: the one with the greatest ``order`` values."""
    return top_k_per_group(rows, keys, [desc(name) for name in order], 1).drop("place")


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``: 1 plus the number of higher-scoring rows in the group, so ties share a rank.

    Ranks come from a running sum over a histogram of the non-null scores, so neither a large
    group nor a large tie is sorted in a single task.
    """
    rows = materialize(rows)
    negated_scores = {f"_minus_{name}": -col(name) for name in score_cols}
    histogram = rows.groupBy(*keys, *score_cols).count().withColumns(negated_scores)
    ranks = with_preceding_sum(
        histogram, keys, list(negated_scores), col("count"), "_ahead"
    )
    ranks = ranks.select(*keys, *score_cols, (col("_ahead") + 1).alias("place"))
    return attach(rows, ranks, [*keys, *score_cols])
