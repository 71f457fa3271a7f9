"""Test that k-means with stable-point pruning matches Spark ML's KMeans with fewer comparisons."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF

from deckspark.jobs import learning
from deckspark.models import k_means
from tests.support import make_deck, collect_row_counts, write_tables

KMEANS_OPTIONS = {
    "k": 12,
    "initMode": "random",
    "seed": 1,
    "maxIter": 1000,
    "tol": 1e-4,
    "solver": "row",
}
LARGE_INPUT_OVERRIDES = {
    "_FEWEST_POINTS_PER_TASK": 500,
    "_POINTS_PER_STEP": 64,
    "_CHAINED_FILINGS": 2,
    "_TALLIES_TO_DRIVER": 1,
}


def generate_card_lists(count):
    """Generate variants of four archetypes with many distance ties, plus a few long random lists."""
    rng = random.Random(1)
    cards = [f"{archetype}{number}" for archetype in "ABCD" for number in range(20)]
    return [
        (
            rng.sample(cards[n % 4 * 20 :][:20], rng.randint(6, 9))
            if n % 200
            else rng.sample(cards, rng.randint(33, 80))
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def points(spark):
    decks_df = spark.createDataFrame(
        enumerate(generate_card_lists(1500)), "id int, cards array<string>"
    )
    hashing_tf = HashingTF(
        inputCol="cards", outputCol="features", numFeatures=256, binary=True
    )
    features_df = (
        hashing_tf.transform(decks_df)
        .repartition(3, "id")
        .sortWithinPartitions("id")
        .cache()
    )
    yield features_df
    features_df.unpersist()


@pytest.fixture(scope="module")
def plain(points):
    return KMeans(**KMEANS_OPTIONS).fit(points)


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_INPUT_OVERRIDES], ids=["one task", "several tasks"]
)
def test_centroids_and_assignments_match_spark_kmeans(
    points, plain, sizes, monkeypatch
):
    for name, size in sizes.items():
        monkeypatch.setattr(k_means, name, size)
    model = k_means.BinaryKMeans(**KMEANS_OPTIONS).fit(points)
    assert np.array_equal(model.clusterCenters(), plain.clusterCenters())
    assert model.summary[:2] == (plain.summary.numIter, plain.summary.clusterSizes)
    actual, expected = (
        collect_row_counts(m.transform(points), "id", "prediction")
        for m in (model, plain)
    )
    assert actual == expected


def test_clustering_avoids_shuffles_and_prunes_comparisons(
    spark, tmp_path, monkeypatch
):
    original_fit = KMeans.fit
    models = []
    sc = spark.sparkContext
    monkeypatch.setattr(
        KMeans, "fit", lambda *args: models.append(original_fit(*args)) or models[-1]
    )
    lines = [
        row
        for n, cards in enumerate(generate_card_lists(8000))
        for row in make_deck(str(n), cards)
    ]
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        learning.archetype_clusters(spark, write_tables(tmp_path, deck_lines=lines), 4)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    summary = models[0].summary
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
    ]
    # stageIds includes skipped stages, so count only stages with completed tasks.
    stages_per_job = (
        filter(None, map(tracker.getStageInfo, job.stageIds)) for job in jobs
    )
    num_shuffle_jobs = sum(
        sum(stage.numCompletedTasks > 0 for stage in stages) > 1
        for stages in stages_per_job
    )
    assert len(jobs) > summary.numIter and num_shuffle_jobs == 0
    # Points are assigned once per iteration, and once more to compute the cluster sizes.
    assert (
        summary.comparedPoints < (summary.numIter + 1) * sum(summary.clusterSizes) / 2
    )
