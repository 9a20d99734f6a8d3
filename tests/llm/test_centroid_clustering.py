import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from nearloci.llm import centroid_clustering
from nearloci.llm.centroid_clustering import (
    SortedCentroidIndex,
    cluster_embeddings,
    quantize,
)
from tests.llm.corpus import (
    make_embeddings_df,
    make_edge_case_vectors,
    with_clashing_columns,
)
from tests.support import to_multiset


def naive_nearest_centroid(vector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def naive_kmeans(rows, n_dimensions, n_clusters, n_rounds, seed):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == n_dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    digests = (
        hashlib.sha256(f"{seed}:{'' if vec_id is None else vec_id}".encode()).digest()
        for vec_id, _ in valid_rows
    )
    centroids = [
        vector
        for _, vector in sorted(zip(digests, (vector for _, vector in valid_rows)))[
            :n_clusters
        ]
    ]
    for _ in range(n_rounds):
        clusters = [[] for _ in centroids]
        for _, vector in valid_rows:
            clusters[naive_nearest_centroid(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*cluster)] or old
            for cluster, old in zip(clusters, centroids)
        ]
    return [
        (vec_id, *naive_nearest_centroid(vector, centroids))
        for vec_id, vector in valid_rows
    ], centroids


@settings(deadline=None)
@given(data=st.data(), n_dimensions=st.integers(1, 4))
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    data, n_dimensions
):
    points = st.lists(
        st.lists(st.integers(-3, 3), min_size=n_dimensions, max_size=n_dimensions),
        min_size=1,
    )
    vectors = data.draw(points)
    centroids = data.draw(points)
    nearest, distances, _ = SortedCentroidIndex(np.array(centroids)).nearest(
        np.array(vectors)
    )
    assert list(zip(nearest, distances)) == [
        naive_nearest_centroid(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize("largest", [2896, 2897, 2**27 - 1])
def test_distances_are_exact_across_int32_overflow_boundary(largest):
    centroids = np.array(
        [[largest] * 64, [largest] * 63 + [largest - 1], [largest] * 64]
    )
    vectors = np.array([[-largest] * 64, [largest] * 64, [largest, -largest] * 32])
    nearest, distances, _ = SortedCentroidIndex(centroids).nearest(vectors)
    assert list(zip(nearest, distances)) == [
        naive_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]


def test_search_continues_when_threshold_equals_best_distance():
    nearest, distances, n_measured = SortedCentroidIndex(
        np.array([[2], [-2], [9], [-9]])
    ).nearest(np.array([[0]]))
    assert (nearest[0], distances[0], n_measured[0]) == (0, 4, 2)


def test_threshold_prunes_most_centroids_in_low_dimensions():
    rng = np.random.default_rng(1)
    centroids, vectors = rng.integers(-1000, 1000, (2, 500, 2))
    nearest, _, n_measured = SortedCentroidIndex(centroids).nearest(vectors)
    assert (
        nearest == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert n_measured.mean() < len(centroids) / 10


@pytest.mark.parametrize(("n_clusters", "n_rounds"), [(7, 3), (500, 1)])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, n_clusters, n_rounds):
    monkeypatch.setattr(centroid_clustering, "VALUES_AT_ONCE", 64)
    rows = make_edge_case_vectors(3)
    assignments, clusters = cluster_embeddings(
        with_clashing_columns(make_embeddings_df(spark, rows)),
        3,
        n_clusters,
        n_rounds,
        5,
    )
    expected, centroids = naive_kmeans(rows, 3, n_clusters, n_rounds, 5)
    assert to_multiset(assignments.drop("n_measured")) == to_multiset(expected)
    distances = [
        [row[2] for row in expected if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    assert to_multiset(clusters) == to_multiset(
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    )


def test_input_without_valid_vectors_returns_no_clusters(spark):
    assert all(
        df.isEmpty()
        for df in cluster_embeddings(make_embeddings_df(spark, [(1, None)]), 3, 4, 2)
    )
    assert all(
        df.isEmpty()
        for df in cluster_embeddings(make_embeddings_df(spark, []), 3, 4, 2)
    )


def test_quantize_raises_on_component_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="Embedding 8 is too large"):
        quantize(make_embeddings_df(spark, [(8, [1.0, -1e30])]), 2).collect()
