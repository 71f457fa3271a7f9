"""Substitute cards: cards with similar co-occurrence patterns that rarely share a deck."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
)

from deckspark.operators.lines import collect_main_sets
from deckspark.operators.metagame import card_pairs
from deckspark.plans.joins import attach
from deckspark.plans.ranking import top_k_per_group

NUM_SUBSTITUTES = 5
MIN_DECKS_TOGETHER = 3

_RESULT_SCHEMA = (
    "card string, place int, substitute string, card_type string, "
    "similarity double, overlap double, score double"
)


def find_card_substitutes(
    lines: DataFrame, catalog: DataFrame, k: int = NUM_SUBSTITUTES
) -> DataFrame:
    """Return the top ``k`` same-type substitutes for each catalog card played in main decks.

    Each card is represented by its vector of positive pointwise mutual information (PPMI) with
    every other card. ``similarity`` is the cosine similarity of two vectors, ``overlap`` is the
    share of the rarer card's decks that also play the other, and ``score`` is
    ``similarity * (1 - overlap)``.

    Co-occurrence counting is distributed. Only the cosine similarities run in one task per card
    type, on a matrix bounded by the catalog size regardless of the number of decks.
    """

    def rank_substitutes(pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = pdf.pivot(
            index="card", columns="beside", values=["affinity", "overlap"]
        )
        cards = pivoted.index
        ppmi = pivoted["affinity"].fillna(0).to_numpy()
        overlap = pivoted["overlap"].reindex(columns=cards).fillna(0).to_numpy()
        normalized = ppmi / np.linalg.norm(ppmi, axis=1, keepdims=True).clip(min=1e-12)
        similarity = (normalized @ normalized.T).round(9)
        score = similarity * (1 - overlap)
        np.fill_diagonal(score, 0)
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :k]
        rows, ranks = np.nonzero(np.take_along_axis(score, top_indices, axis=1) > 0)
        columns = top_indices[rows, ranks]
        return pd.DataFrame(
            {
                "card": cards[rows],
                "place": ranks + 1,
                "substitute": cards[columns],
                "card_type": pdf["card_type"].iloc[0],
                "similarity": similarity[rows, columns],
                "overlap": overlap[rows, columns],
                "score": score[rows, columns],
            }
        )

    pairs = card_pairs(
        attach(lines, catalog, ["card"], "left_semi"), MIN_DECKS_TOGETHER
    )
    directed_pairs = (
        struct(col(f"card_{src}").alias("card"), col(f"card_{dst}").alias("beside"))
        for src, dst in ("ab", "ba")
    )
    features = pairs.select(
        inline(array(*directed_pairs)),
        greatest(log("lift"), lit(0.0)).alias("affinity"),
        (col("decks") / least("decks_a", "decks_b")).alias("overlap"),
    )
    features_with_type = attach(features, catalog.select("card", "card_type"), ["card"])
    return features_with_type.groupBy("card_type").applyInPandas(
        rank_substitutes, _RESULT_SCHEMA
    )


def most_common_by_type(
    lines: DataFrame, catalog: DataFrame, k: int = NUM_SUBSTITUTES
) -> DataFrame:
    """Return the baseline: per catalog card, the top ``k`` others of its type by main-deck count."""
    card_types = catalog.select("card", "card_type")
    deck_counts = (
        collect_main_sets(lines)
        .select(explode("cards").alias("card"))
        .groupBy("card")
        .count()
    )
    order_by = [desc("count"), "substitute"]
    catalog_counts = deck_counts.join(card_types, "card").withColumnRenamed(
        "card", "substitute"
    )
    top_by_type = top_k_per_group(catalog_counts, ["card_type"], order_by, k + 1).drop(
        "place"
    )
    candidates = card_types.join(top_by_type, "card_type").where(
        col("card") != col("substitute")
    )
    return top_k_per_group(candidates, ["card"], order_by, k).select(
        "card", "place", "substitute"
    )


def swap_hit_rates(
    suggestions: DataFrame, baseline: DataFrame, swaps: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count distinct swaps per card type, and how many the suggestions and baseline each predict."""
    swap_pairs = swaps.select(
        "swap_id", col("card_out").alias("card"), col("card_in").alias("substitute")
    )
    swap_pairs = swap_pairs.where(col("card") != col("substitute")).distinct()
    swap_pairs = attach(
        swap_pairs, catalog.select("card", "card_type"), ["card"], "inner"
    )
    join_keys = ["card", "substitute"]
    predictions_by_metric = {"hits": suggestions, "baseline_hits": baseline}
    for metric, predictions in predictions_by_metric.items():
        swap_pairs = attach(
            swap_pairs,
            predictions.select(*join_keys, lit(True).alias(metric)),
            join_keys,
        )
    hit_counts = (count(metric).alias(metric) for metric in predictions_by_metric)
    return swap_pairs.groupBy("card_type").agg(count("*").alias("swaps"), *hit_counts)
