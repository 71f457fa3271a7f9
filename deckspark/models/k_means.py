"""K-means for sparse binary vectors, with triangle-inequality pruning.

Larger datasets need more iterations to converge, and in most of them the centres barely move.
Points are therefore indexed by nearest centre, along with their margins: how much further away the
other centres are. By the triangle inequality, a point can only switch centres if the two centres'
combined drift since indexing reaches that margin. Each iteration compares only those candidate
points and centres, and reports the reassignments.

The summation order matches Spark's ``KMeans(solver="row")``, because rounding breaks ties between
equidistant centres. Both therefore produce the same centres in the same number of iterations.
"""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    monotonically_increasing_id,
    unwrap_udt,
)

from deckspark.plans.staging import combine_in_chunks

# Pickle this module by value so executors don't need deckspark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEWEST_POINTS_PER_TASK = 20_000
_POINTS_PER_BLOCK = 500_000
_BYTES_PER_BLOCK = 2**25
_POINTS_PER_STEP = 4096
_VALUES_PER_CHUNK = 2**15
_MIN_BLOCK_WIDTH = 32
# Reindexing recomputes distances to centres whose margin may be within this; others keep their bounds.
_NEAR_THRESHOLD = 0.5
# Well above any floating-point error in a bound.
_ROUNDING_TOLERANCE = 1e-5
# Approximate cost of reindexing, in passes that compare every point with its candidate centres.
_REINDEX_COST = 2
# Rebuild the index from scratch after this many incremental builds to keep the RDD lineage short.
_CHAINED_FILINGS = 16
# With more partitions than this, partial counts are pre-aggregated on the executors.
_TALLIES_TO_DRIVER = 64


class _Centres:
    """The centres for one iteration, with an extra zero-valued feature for padding entries."""

    def __init__(self, centres: np.ndarray):
        self.count, self.padding = centres.shape
        self.by_feature = np.pad(centres, ((0, 0), (0, 1))).T.copy()
        self.norms = np.sqrt(np.square(self.by_feature).sum(axis=0))

    def squared_distances(
        self, points: np.ndarray, centre_ids: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from each row of feature indices to the given centres."""
        indices = points.T.astype(np.intp, order="C")
        lengths = np.count_nonzero(indices != self.padding, axis=0)
        indices = indices[: max(1, lengths.max())]
        is_used = np.zeros(self.padding + 1, bool)
        is_used[indices] = True
        used_features = np.flatnonzero(is_used)
        index_map = np.empty(len(is_used), np.intp)
        index_map[used_features] = np.arange(len(used_features))
        table = self.by_feature[used_features].take(centre_ids, axis=1)
        indices = index_map[indices]
        dots = np.empty((len(points), len(centre_ids)))
        for rows in _slices(
            0, len(points), 1 + _VALUES_PER_CHUNK // (len(indices) * len(centre_ids))
        ):
            table.take(indices[:, rows], axis=0).sum(axis=0, out=dots[rows])
        dots *= -2
        dots += np.add.outer(
            np.square(np.sqrt(lengths)), np.square(self.norms[centre_ids])
        )
        return np.maximum(dots, 0, out=dots)


class _PointBlock(NamedTuple):
    """Points of similar length, sorted by assigned cluster (the nearest centre at index time)."""

    points: np.ndarray
    # Start offset of each cluster's points, followed by the end offset of the last cluster.
    starts: np.ndarray
    # Per cluster and centre, a lower bound on the margin to that centre over the cluster's points.
    leads: np.ndarray
    # The second-nearest centre of each point.
    seconds: np.ndarray | None = None
    # Row 0: margin to that centre, ascending per cluster. Row 1: lower bound for all other centres.
    gaps: np.ndarray | None = None


class _ClusterCounts(NamedTuple):
    """Sparse centre-by-feature count matrix, whose last column holds the point counts."""

    cells: np.ndarray
    counts: np.ndarray
    compared: int


def _slices(start: int, end: int, step: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + step, end)) for offset in range(start, end, step)
    )


def _feature_indices(features_col: str) -> Column:
    return unwrap_udt(col(features_col))["indices"].alias("numbers")


def _pad_by_length(
    lists: pa.ListArray, padding: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket lists by length to limit padding, yielding each bucket's row indices and matrix."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    buckets = np.ceil(np.log2(np.maximum(lengths, _MIN_BLOCK_WIDTH)))
    for in_bucket in (buckets == bucket for bucket in np.unique(buckets)):
        has_value = (
            np.arange(max(1, lengths[in_bucket].max())) < lengths[in_bucket, None]
        )
        points = np.full(has_value.shape, padding, np.min_scalar_type(padding))
        points[has_value] = values[np.repeat(in_bucket, lengths)]
        yield np.flatnonzero(in_bucket), points


def _build_unindexed_blocks(
    points: DataFrame, num_points: int, k: int, num_features: int
) -> RDD:
    """Pack points into blocks whose bounds prune no centres, partitioned into full task waves."""
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(num_points / (num_cores * _POINTS_PER_BLOCK))
    num_tasks = min(
        num_waves * num_cores, math.ceil(num_points / _FEWEST_POINTS_PER_TASK)
    )

    def pack_chunk(chunk: pa.Table) -> Iterator[pa.Table]:
        for rows, matrix in _pad_by_length(
            chunk.column(0).combine_chunks(), num_features
        ):
            yield pa.table({"size": [len(rows)], "points": [matrix.tobytes()]})

    def to_block(row) -> _PointBlock:
        matrix = np.frombuffer(row.points, np.min_scalar_type(num_features)).reshape(
            row.size, -1
        )
        return _PointBlock(matrix, np.array([0] + [row.size] * k), np.zeros((k, k)))

    schema = "size long, points binary"
    limits = (_POINTS_PER_BLOCK, _BYTES_PER_BLOCK)
    return combine_in_chunks(
        points.repartition(num_tasks), pack_chunk, schema, *limits
    ).rdd.map(to_block)


def _reindex_block(
    block: _PointBlock, centres: _Centres, drift: np.ndarray
) -> _PointBlock:
    """Reindex a block against centres that have moved by ``drift`` since it was last indexed."""
    labels = np.empty(len(block.points), np.min_scalar_type(centres.count))
    second_labels = np.empty_like(labels)
    point_margins = np.empty((2, len(labels)), np.float32)
    cluster_margins = np.full_like(block.leads, np.inf)
    for cluster, bounds in enumerate(block.leads - np.add.outer(drift, drift)):
        candidates = np.flatnonzero(bounds <= _NEAR_THRESHOLD)
        pruned_bound = bounds[bounds > _NEAR_THRESHOLD].min(initial=np.inf)
        for rows in _slices(*block.starts[cluster : cluster + 2], _POINTS_PER_STEP):
            sq_dists = centres.squared_distances(block.points[rows], candidates)
            row_ids = np.arange(len(sq_dists))
            nearest = sq_dists.argmin(axis=1)
            margins = np.sqrt(sq_dists)
            margins -= margins[row_ids, nearest][:, None]
            labels[rows] = candidates[nearest]
            order = np.argsort(labels[rows], kind="stable")
            unique_labels, group_starts = np.unique(
                labels[rows][order], return_index=True
            )
            min_margins = np.tile(bounds, (len(unique_labels), 1))
            min_margins[:, candidates] = np.minimum.reduceat(
                margins.take(order, axis=0), group_starts
            )
            cluster_margins[unique_labels] = np.minimum(
                cluster_margins[unique_labels], min_margins
            )
            margins[row_ids, nearest] = pruned_bound
            second_nearest = margins.argmin(axis=1)
            second_labels[rows], point_margins[0, rows] = (
                candidates[second_nearest],
                margins[row_ids, second_nearest],
            )
            margins[row_ids, second_nearest] = pruned_bound
            point_margins[1, rows] = margins[row_ids, margins.argmin(axis=1)]
    order = np.argsort(point_margins[0])
    order = order[np.argsort(labels[order], kind="stable")]
    starts = np.searchsorted(labels[order], np.arange(centres.count + 1))
    points = block.points.take(order, axis=0)
    return _PointBlock(
        points,
        starts,
        cluster_margins,
        second_labels[order],
        point_margins.take(order, axis=1),
    )


def _to_sparse_counts(counts: np.ndarray, num_compared: int) -> _ClusterCounts:
    cells = np.flatnonzero(counts != 0)
    return _ClusterCounts(
        cells.astype(np.min_scalar_type(counts.size)),
        counts.ravel()[cells],
        num_compared,
    )


def _members(
    blocks: Iterator[_PointBlock], k: int, num_features: int
) -> Iterator[_ClusterCounts]:
    """Yield a partition's feature and point counts by assigned cluster."""
    counts = np.zeros((k, num_features + 1), np.int32)
    for block in blocks:
        for cluster, points in enumerate(np.split(block.points, block.starts[1:-1])):
            counts[cluster, :-1] += np.bincount(points.ravel(), minlength=num_features)[
                :num_features
            ]
            counts[cluster, -1] += len(points)
    yield _to_sparse_counts(counts, int(counts[:, -1].sum()))


def _reassignment_candidates(
    block: _PointBlock, drift: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each cluster with batches of points that may be reassigned and the candidate centres."""
    pair_drift = np.add.outer(drift, drift) + _ROUNDING_TOLERANCE
    np.fill_diagonal(pair_drift, 0)
    is_candidate = block.leads <= pair_drift
    for cluster in np.flatnonzero(
        (is_candidate & (pair_drift > _ROUNDING_TOLERANCE)).any(axis=1)
    ):
        candidates, (start, end) = (
            np.flatnonzero(is_candidate[cluster]),
            block.starts[cluster : cluster + 2],
        )
        max_drift = pair_drift[cluster, candidates].max()
        rows = slice(
            start, start + np.searchsorted(block.gaps[0, start:end], max_drift, "right")
        )
        second_margins, other_margins = block.gaps[:, rows]
        may_move = (second_margins <= pair_drift[cluster].take(block.seconds[rows])) | (
            other_margins <= max_drift
        )
        points = block.points[rows][may_move]
        for chunk in _slices(0, len(points), _POINTS_PER_STEP):
            yield cluster, points[chunk], candidates


def _reassignment_deltas(
    blocks: Iterator[_PointBlock], centres: _Centres, drift: np.ndarray
) -> Iterator[_ClusterCounts]:
    """Yield the change in cluster counts caused by points reassigned since the last indexing."""
    counts = np.zeros((centres.count, centres.padding + 1), np.int32)
    size_deltas = np.zeros(centres.count, np.int64)
    num_compared = 0
    for block in blocks:
        for cluster, points, candidates in _reassignment_candidates(block, drift):
            nearest = candidates[
                centres.squared_distances(points, candidates).argmin(axis=1)
            ]
            moved_points = points[nearest != cluster]
            new_clusters = nearest[nearest != cluster]
            np.add.at(counts, (new_clusters[:, None], moved_points), np.int32(1))
            np.add.at(counts[cluster], moved_points.ravel(), np.int32(-1))
            np.add.at(size_deltas, new_clusters, 1)
            size_deltas[cluster] -= len(moved_points)
            num_compared += len(points)
    counts[:, -1] = size_deltas
    yield _to_sparse_counts(counts, num_compared)


class _PointIndex:
    """An index of all points, cached on the executors and rebuilt when that is cheaper than reuse."""

    def __init__(self, unindexed_blocks: RDD, num_points: int):
        self.unfiled = self.shelves = unindexed_blocks.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.count, self.chain = num_points, []
        self.filed_by = self.filed_counts = None
        self.compared = self.compared_when_filed = 0

    def counts(self, centres: np.ndarray) -> np.ndarray:
        """Return, per centre, the vector sum of its nearest points followed by their count."""
        if self.filed_by is None:
            return self._file(centres, np.zeros(len(centres)))
        drift = np.linalg.norm(centres - self.filed_by, axis=1)
        should_reindex = (
            self.compared - self.compared_when_filed > _REINDEX_COST * self.count
        )
        if should_reindex or np.median(drift) > _NEAR_THRESHOLD:
            return self._file(centres, drift)
        bc_centres = self.shelves.context.broadcast(centres)
        deltas = self.shelves.mapPartitions(
            lambda blocks: _reassignment_deltas(
                blocks, _Centres(bc_centres.value), drift
            )
        )
        counts = self.filed_counts + self._total(deltas, *centres.shape)
        bc_centres.destroy()
        return counts

    def release(self) -> None:
        """Unpersist the cached blocks and destroy the broadcast centres used to index them."""
        self.shelves.unpersist()
        self.unfiled.unpersist()
        for bc_centres in self.chain:
            bc_centres.destroy()

    def _file(self, centres: np.ndarray, drift: np.ndarray) -> np.ndarray:
        bc_centres = self.shelves.context.broadcast(centres)
        shape = centres.shape
        previous_blocks = self.shelves
        is_full_rebuild = len(self.chain) == _CHAINED_FILINGS

        def reindex_partition(blocks: Iterator[_PointBlock]) -> Iterator[_PointBlock]:
            current_centres = _Centres(bc_centres.value)
            return (_reindex_block(block, current_centres, drift) for block in blocks)

        self.shelves = (
            self.unfiled if is_full_rebuild else previous_blocks
        ).mapPartitions(reindex_partition)
        self.shelves.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        partial_counts = self.shelves.mapPartitions(
            lambda blocks: _members(blocks, *shape)
        )
        self.filed_by, self.filed_counts = centres, self._total(partial_counts, *shape)
        self.compared_when_filed = self.compared
        if previous_blocks is not self.unfiled:
            previous_blocks.unpersist()
        while is_full_rebuild and self.chain:
            self.chain.pop().destroy()
        self.chain.append(bc_centres)
        return self.filed_counts

    def _total(self, tallies: RDD, k: int, num_features: int) -> np.ndarray:
        def sum_counts(partials: Iterator[_ClusterCounts]) -> tuple[np.ndarray, int]:
            counts = np.zeros((k, num_features + 1), np.int64)
            num_compared = 0
            for partial in partials:
                counts.ravel()[partial.cells] += partial.counts
                num_compared += partial.compared
            return counts, num_compared

        if tallies.getNumPartitions() > _TALLIES_TO_DRIVER:
            keyed = tallies.mapPartitionsWithIndex(
                lambda partition_id, partials: ((partition_id, p) for p in partials)
            )
            repartitioned = keyed.partitionBy(
                math.isqrt(_TALLIES_TO_DRIVER), int
            ).values()
            tallies = repartitioned.mapPartitions(
                lambda partials: [_to_sparse_counts(*sum_counts(partials))]
            )
        counts, num_compared = sum_counts(tallies.collect())
        self.compared += num_compared
        return counts


class TrainingSummary(NamedTuple):
    """The iteration count, cluster sizes and total points compared for a training run."""

    numIter: int
    clusterSizes: list[int]
    comparedPoints: int


class BinaryKMeansModel(Model, HasFeaturesCol, HasPredictionCol, HasMaxIter):
    """A fitted k-means model that assigns each row the index of its nearest centre."""

    def __init__(self, centres: np.ndarray, summary: TrainingSummary):
        super().__init__()
        self._centres, self.summary = centres, summary

    def clusterCenters(self) -> list[np.ndarray]:
        """Return the centres, ordered by cluster index."""
        return list(self._centres)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bc_centres = dataset.sparkSession.sparkContext.broadcast(self._centres)

        @arrow_udf("int")
        def predict_cluster(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            centres = _Centres(bc_centres.value)
            for lists in batches:
                predictions = np.empty(len(lists), np.int32)
                for rows, points in _pad_by_length(lists, centres.padding):
                    for chunk in _slices(0, len(rows), _POINTS_PER_STEP):
                        sq_dists = centres.squared_distances(
                            points[chunk], np.arange(centres.count)
                        )
                        predictions[rows[chunk]] = sq_dists.argmin(axis=1)
                yield pa.array(predictions)

        points = _feature_indices(self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), predict_cluster(points))


class BinaryKMeans(KMeans):
    """Euclidean ``KMeans`` with random initialization for distinct, unweighted sparse binary vectors.

    The features column's metadata must include the vector size, as ``HashingTF`` output does, and
    the input must have deterministic partitioning and row order.
    """

    def _seeds(self, points: DataFrame, num_features: int) -> tuple[np.ndarray, int]:
        """Return the initial centres that ``KMeans`` would pick, and the total point count.

        ``KMeans`` samples by position only, so it is given row IDs to cache instead of the vectors.
        """
        points_with_ids = points.select(
            monotonically_increasing_id().alias("row"), "numbers"
        )
        id_vectors = points_with_ids.select(
            array_to_vector(array("row")).alias(self.getFeaturesCol())
        )
        init_estimator = self.copy(
            {self.maxIter: 0, self.initMode: "random", self.solver: "row"}
        )
        init_model = KMeans._fit(init_estimator, id_vectors)
        sampled_ids = [int(row_id) for (row_id,) in init_model.clusterCenters()]
        initial_centres = np.zeros((len(sampled_ids), num_features))
        for row_id, indices in points_with_ids.filter(
            col("row").isin(sampled_ids)
        ).collect():
            initial_centres[sampled_ids.index(row_id), indices] = 1
        return initial_centres, sum(init_model.summary.clusterSizes)

    def _fit(self, dataset: DataFrame) -> BinaryKMeansModel:
        features_field = dataset.schema[self.getFeaturesCol()]
        points = dataset.select(_feature_indices(features_field.name))
        centres, num_points = self._seeds(
            points, features_field.metadata["ml_attr"]["num_attrs"]
        )
        index = _PointIndex(
            _build_unindexed_blocks(points, num_points, *centres.shape), num_points
        )
        try:
            counts, iterations, has_converged = index.counts(centres), 0, False
            while iterations < self.getMaxIter() and not has_converged:
                sums, sizes = counts[:, :-1], counts[:, -1]
                means = sums * (1 / np.maximum(sizes, 1))[:, None]
                means[sizes == 0] = centres[sizes == 0]
                has_converged = (
                    np.square(means - centres).sum(axis=1).max() <= self.getTol() ** 2
                )
                centres, counts, iterations = means, index.counts(means), iterations + 1
        finally:
            index.release()
        summary = TrainingSummary(iterations, counts[:, -1].tolist(), index.compared)
        return self._copyValues(BinaryKMeansModel(centres, summary))
