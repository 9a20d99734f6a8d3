"""K-means clustering of embeddings in integer arithmetic, so that results do not depend on partitioning.

Each iteration of Lloyd's algorithm is one scan: tasks assign their vectors and emit one partial sum per cluster.
Nearest-centroid search uses the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware", 2003).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import seeded_digest
from nearloci.workspace import materialize

# Limit on clusters times dimensions, since the centroids are collected to the driver and broadcast.
MAX_CENTROID_VALUES = 1 << 22
# Target number of elements in a task's working arrays.
VALUES_AT_ONCE = 1 << 18
CACHE_BLOCK_VALUES = 1 << 15

_MAX_DISTANCE = np.iinfo(np.int64).max


class SortedCentroidIndex:
    """Nearest-centroid index with one sorted list of centroids per dimension."""

    def __init__(self, centroids: np.ndarray):
        self._shape = centroids.shape
        self._largest = int(np.abs(centroids).max(initial=0))
        sorted_ids = np.argsort(centroids.T, axis=1, kind="stable")
        self._values = np.take_along_axis(centroids.T, sorted_ids, axis=1)
        self._numbers = np.pad(sorted_ids, ((0, 0), (1, 1))).ravel()
        self._by_type = {
            dtype: (
                centroids.astype(dtype),
                _concat_with_sentinels(self._values, dtype),
            )
            for dtype in (np.int32, np.int64)
        }

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, the squared distance to it, and the number of distances computed.

        Each sorted list is scanned outward from the vector's coordinate, computing the exact distance to every centroid
        visited. An unvisited centroid lies beyond the frontier of every list, so the sum of the squared frontier gaps
        is a lower bound on its distance. The search stops when that bound strictly exceeds the best distance; at
        equality a centroid with a lower index could still tie. Uses 32-bit arithmetic when no sum can overflow.
        """
        n_centroids, n_dimensions = self._shape
        max_gap = self._largest + int(np.abs(vectors).max(initial=0))
        dtype = np.int32 if n_dimensions * max_gap**2 < 2**31 else np.int64
        (centroids, values), vectors = self._by_type[dtype], vectors.astype(dtype)

        distances = np.full(len(vectors) * n_centroids, _MAX_DISTANCE)
        best_distances = np.full(len(vectors), _MAX_DISTANCE)
        active_rows = np.arange(len(vectors))
        n_measured = np.zeros(len(vectors), np.int64)
        upper_cursors = np.column_stack(
            [
                sorted_values.searchsorted(coords)
                for sorted_values, coords in zip(self._values, vectors.T)
            ]
        )
        upper_cursors += np.arange(n_dimensions) * (n_centroids + 2) + 1

        for n_steps in range(n_centroids):
            coords = vectors[active_rows]
            gap_below = coords - values.take(upper_cursors - n_steps - 1)
            gap_above = values.take(upper_cursors) - coords
            threshold = _squared_norms(np.minimum(gap_below, gap_above))
            is_active = (threshold <= best_distances[active_rows]) & (
                n_measured[active_rows] < n_centroids
            )
            active_rows = active_rows[is_active]
            upper_cursors = upper_cursors[is_active]
            advance_upper = (gap_above < gap_below)[is_active]
            if not len(active_rows):
                break
            candidates = (
                self._numbers.take(upper_cursors - ~advance_upper * (n_steps + 1))
                + active_rows[:, None] * n_centroids
            ).ravel()
            upper_cursors += advance_upper

            # Several lists may reach the same centroid in one step. To deduplicate, each candidate writes a unique
            # marker to its distance cell, and only the one whose marker is not overwritten is evaluated.
            candidates = candidates.compress(
                distances.take(candidates) == _MAX_DISTANCE
            )
            distances[candidates] = markers = np.arange(len(candidates))
            candidates = candidates.compress(distances.take(candidates) == markers)
            rows = candidates // n_centroids
            distances[candidates] = _squared_distances(
                vectors, rows, centroids, candidates - rows * n_centroids
            )
            np.minimum.at(best_distances, rows, distances[candidates])
            n_measured += np.bincount(rows, minlength=len(vectors))

        return (
            distances.reshape(len(vectors), n_centroids).argmin(axis=1),
            best_distances,
            n_measured,
        )


def _concat_with_sentinels(sorted_lists: np.ndarray, kind: type) -> np.ndarray:
    """Concatenate the lists, padding both ends of each with sentinels too extreme for the search to select."""
    sentinel = np.iinfo(kind).max // 2
    return np.pad(
        sorted_lists.astype(kind),
        ((0, 0), (1, 1)),
        constant_values=(-sentinel, sentinel),
    ).ravel()


def _squared_distances(
    vectors: np.ndarray,
    rows: np.ndarray,
    centroids: np.ndarray,
    centroid_ids: np.ndarray,
) -> np.ndarray:
    """Compute the squared distance for each (vector, centroid) index pair, in cache-sized blocks."""
    distances = np.empty(len(rows), np.int64)
    pairs_per_block = CACHE_BLOCK_VALUES // vectors.shape[1] + 1
    for start in range(0, len(rows), pairs_per_block):
        block = slice(start, start + pairs_per_block)
        distances[block] = _squared_norms(
            vectors.take(rows[block], axis=0)
            - centroids.take(centroid_ids[block], axis=0)
        )
    return distances


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def quantize(embeddings: DataFrame, n_dimensions: int, scale: float = 256) -> DataFrame:
    """Quantize each valid ``embedding`` to the integers ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. Null ids and
    duplicate rows are kept, and other columns are ignored. Raises an error if a component is so large that squared
    distances could overflow 64 bits.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == n_dimensions) & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    max_abs = F.greatest(F.array_max(components), -F.array_min(components))
    vector = F.when(
        max_abs * abs(scale) < (2**60 / n_dimensions) ** 0.5,
        F.transform(components, lambda x: F.floor(x * scale)),
    ).otherwise(
        F.raise_error(
            F.format_string(
                "Embedding %s is too large; choose a smaller scale.", "vec_id"
            )
        )
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def fit_centroids(
    vectors: DataFrame, n_clusters: int, n_rounds: int, seed: int = 0
) -> np.ndarray:
    """Fit centroids, one per row, in up to ``n_rounds`` full passes over the materialized output of :func:`quantize`.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``SEED:ID``, with duplicate ids ordered by
    vector. Each iteration updates a centroid to the mean of its vectors, rounded down; empty clusters are unchanged.
    Returns fewer centroids if there are fewer vectors than clusters, and none for empty input.
    """
    n_dimensions = max((len(row.vector) for row in vectors.take(1)), default=0)
    if n_clusters < 1 or n_clusters * n_dimensions > MAX_CENTROID_VALUES:
        raise ValueError(
            f"There must be a centroid, and at most {MAX_CENTROID_VALUES} values in all of them."
        )
    initial_vectors = (
        vectors.orderBy(seeded_digest(seed, "vec_id"), "vector")
        .limit(n_clusters)
        .toArrow()
    )
    centroids = _to_matrix(
        initial_vectors["vector"].combine_chunks(), n_dimensions
    ).copy()
    for _ in range(n_rounds if len(centroids) else 0):
        partial_sums = _cluster_sums(vectors, centroids).selectExpr(
            "cluster", "n", "posexplode(sums) AS (dimension, total)"
        )
        totals = (
            partial_sums.groupBy("cluster", "dimension")
            .agg(F.sum("total"), F.sum("n"))
            .toArrow()
        )
        clusters, dimensions, sums, counts = (
            column.to_numpy() for column in totals.columns
        )
        if np.array_equal(centroids[clusters, dimensions], sums // counts):
            break
        centroids[clusters, dimensions] = sums // counts
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the ``cluster``, squared centroid ``distance`` and ``n_measured`` for each row of :func:`quantize`.

    Ties go to the centroid with the lower index. ``n_measured`` is the number of distances computed for the row.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, (clusters, distances, n_measured) in _assign_batches(
            batches, broadcast_centroids.value
        ):
            columns = [
                ids,
                clusters.astype(np.int32),
                distances,
                n_measured.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, ["vec_id", "cluster", "distance", "n_measured"]
            )

    return vectors.mapInArrow(
        assign_partition, "vec_id long, cluster int, distance long, n_measured int"
    )


def cluster_embeddings(
    embeddings: DataFrame,
    n_dimensions: int,
    n_clusters: int,
    n_rounds: int,
    seed: int = 0,
    scale: float = 256,
) -> tuple[DataFrame, DataFrame]:
    """Cluster a DataFrame with ``vec_id`` and ``embedding`` columns.

    See :func:`quantize` for the handling of nulls, duplicate rows and other columns, and :func:`assign_clusters` for
    tie-breaking. Input without valid vectors produces two empty DataFrames. Each task emits one partial aggregate per
    cluster, regardless of cluster size.

    Returns:
        The output of :func:`assign_clusters`, and one row per ``cluster`` with its ``centroid``, ``size`` and
        ``inertia`` (the sum of squared distances).
    """
    vectors = materialize(quantize(embeddings, n_dimensions, scale))
    centroids = fit_centroids(vectors, n_clusters, n_rounds, seed)
    assignments = materialize(assign_clusters(vectors, centroids))
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = embeddings.sparkSession.createDataFrame(centroid_table).join(
        F.broadcast(cluster_stats), "cluster", "left"
    )
    return assignments, materialize(clusters.fillna({"size": 0, "inertia": 0}))


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Compute the vector count ``n`` and component ``sums`` for each cluster present in each partition."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_centroids.value)
        counts = np.zeros(len(broadcast_centroids.value), np.int64)
        for _, block, (clusters, _, _) in _assign_batches(
            batches, broadcast_centroids.value
        ):
            np.add.at(sums, clusters, block)
            counts += np.bincount(clusters, minlength=len(counts))
        nonempty_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_ids, counts[nonempty_ids], _to_list_array(sums[nonempty_ids])],
            ["cluster", "n", "sums"],
        )

    return vectors.mapInArrow(
        aggregate_partition, "cluster long, n long, sums array<long>"
    )


def _assign_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, tuple]]:
    """Yield a partition's ids, vectors and :meth:`SortedCentroidIndex.nearest` results in blocks of bounded size."""
    index = SortedCentroidIndex(centroids)
    rows_per_block = VALUES_AT_ONCE // max(*centroids.shape, 1) + 1
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            rows = batch.slice(start, rows_per_block)
            block = _to_matrix(rows["vector"], centroids.shape[1])
            yield rows["vec_id"], block, index.nearest(block)


def _to_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dimensions)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.array(list(matrix), pa.list_(pa.int64()))
