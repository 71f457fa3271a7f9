"""Supervised classification and unsupervised clustering of deck archetypes."""

from datetime import datetime

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
    when,
)

from deckspark.models.k_means import BinaryKMeans
from deckspark.operators.lines import (
    ZONE_AND_CARD,
    deck_cards,
    listed_lines,
    collect_main_sets,
)
from deckspark.plans.joins import attach
from deckspark.plans.ranking import top_k_per_group
from deckspark.plans.staging import materialize, materialize_with_metrics

NUM_CLUSTERS = 50
CARDS_PER_CLUSTER = 5

# Feature hashing keeps the model size fixed however many misspelled card names the data has.
_CLASSIFIER_FEATURES = 2**14
_CLUSTER_FEATURES = 2**12
# A card's weight is this factor times log(1 + copies), so a mistyped quantity can't dominate.
_TOKENS_PER_LOG_COPY = 3
_SMOOTHING = 0.02
_SEEDS_PER_CLUSTER = 5
# Convergence tolerance: k-means runs until no centre moves further than this, with no iteration cap.
_CENTRE_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1
_LISTS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


def build_deck_features(lines: DataFrame) -> DataFrame:
    """Return each deck's weighted zone-and-card ``tokens`` and earliest timestamp, ``since``."""

    def to_tokens(entry: Column) -> Column:
        token = concat(entry["sideboard"].cast("string"), entry["card"])
        weight = F.round(_TOKENS_PER_LOG_COPY * log1p(entry["copies"]))
        return array_repeat(token, weight.cast("int"))

    tokens = flatten(transform("cards", to_tokens)).alias("tokens")
    return deck_cards(listed_lines(lines), ZONE_AND_CARD).select(
        "deck_id", tokens, "since"
    )


def with_split(
    decks: DataFrame, labels: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Add the ``archetype`` label and ``split``: train, test (holdout period) or unlabelled."""
    split = (
        when(col("archetype").isNull(), "unlabelled")
        .when(col("since") < holdout_start, "train")
        .otherwise("test")
    )
    return decks.join(labels, "deck_id", "left").withColumn("split", split)


def fit_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a single-pass naive Bayes classifier that predicts ``archetype`` from ``tokens``."""
    indexer = StringIndexer(
        inputCol="archetype", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_CLASSIFIER_FEATURES
        ),
        NaiveBayes(smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted",
            labels=indexer_model.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(examples))


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the train and test split sizes and the accuracy on the test split."""
    is_test = col("split") == "test"
    is_correct = col("predicted").eqNullSafe(col("archetype"))
    return predictions.agg(
        count_if(col("split") == "train").alias("train_decks"),
        count_if(is_test).alias("test_decks"),
        avg(when(is_test, is_correct.cast("int"))).alias("accuracy"),
    )


def _merge_similar_centres(
    centres: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> list[int]:
    """Return each centre's cluster ID after merging with Ward linkage on cosine distance."""
    sizes = np.maximum(sizes, 1.0)
    indices = np.arange(len(centres))
    dot_products = centres @ centres.T * np.outer(sizes, sizes)
    cluster_ids = indices.copy()
    for _ in range(len(centres) - num_clusters):
        norms = np.sqrt(np.diag(dot_products))
        is_active = cluster_ids == indices
        cost = (1 - dot_products / np.outer(norms, norms)) / np.add.outer(
            1 / sizes, 1 / sizes
        )
        cost[~np.triu(np.outer(is_active, is_active), 1)] = np.inf
        target, source = np.unravel_index(cost.round(9).argmin(), cost.shape)
        dot_products[target, :] += dot_products[source, :]
        dot_products[:, target] += dot_products[:, source]
        sizes[target] += sizes[source]
        cluster_ids[cluster_ids == source] = target
    return np.unique(cluster_ids, return_inverse=True)[1].tolist()


def _with_clusters(decks: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by over-clustering distinct decklists with k-means and merging centres.

    Variants of one dominant decklist attract most of the initial centres. With only
    ``num_clusters`` centres, they would be split across many clusters and all other archetypes
    lumped together.
    """
    hashing_tf = HashingTF(
        inputCol="cards",
        outputCol="features",
        numFeatures=_CLUSTER_FEATURES,
        binary=True,
    )
    decks = hashing_tf.transform(decks)
    points = decks.groupBy("features").agg(F.min("deck_id").alias("deck_id"))
    points, metrics = materialize_with_metrics(points, lists=count("*"))
    k = min(num_clusters * _SEEDS_PER_CLUSTER, metrics["lists"])
    if k < 2:
        return decks.withColumn("cluster_id", lit(0))
    # Initial centres are sampled by partition and row position, so make both depend only on the
    # data. Features are binary, so the per-cluster sums are exact in any order.
    num_partitions = _MIN_PARTITIONS + metrics["lists"] // _LISTS_PER_PARTITION
    points = points.repartition(num_partitions, "deck_id").sortWithinPartitions(
        "deck_id"
    )
    # With fewer decklists than features, Spark picks a solver that breaks ties differently.
    estimator_cls = KMeans if metrics["lists"] < _CLUSTER_FEATURES else BinaryKMeans
    k_means = estimator_cls(
        k=k,
        initMode="random",
        seed=1,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
    )
    model = k_means.fit(points)
    centres = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)
    centre_to_cluster = lit(_merge_similar_centres(centres, sizes, num_clusters))
    return model.transform(decks).withColumn(
        "cluster_id", get(centre_to_cluster, "prediction")
    )


def cluster_decks(lines: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster main decks with k-means and describe each cluster by its most played cards."""
    decks = materialize(
        _with_clusters(materialize(collect_main_sets(lines)), num_clusters).drop(
            "features"
        )
    )
    cluster_key = ["cluster_id"]
    grouped_cards = decks.select(*cluster_key, explode("cards").alias("card")).groupBy(
        *cluster_key, "card"
    )
    top_cards = top_k_per_group(
        grouped_cards.count(), cluster_key, [desc("count"), "card"], CARDS_PER_CLUSTER
    )
    cluster_summaries = top_cards.groupBy(*cluster_key).agg(
        sort_array(collect_list(struct("place", "card")))["card"].alias("top_cards")
    )
    return attach(decks.select("deck_id", *cluster_key), cluster_summaries, cluster_key)
