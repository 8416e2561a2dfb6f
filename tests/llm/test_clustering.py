import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from portalworks.llm.clustering import cluster_vectors, fit_centroids
from portalworks.llm.orchard import NeighbourLists
from portalworks.llm.queries import embedding_clusters
from portalworks.llm.vectors import quantise_embeddings, squared_norms
from tests.llm.support import make_embeddings_df, with_edge_case_vectors


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(vectors, num_clusters, num_iterations):
    """Run Lloyd's algorithm on Python integers with a brute-force nearest-centroid search."""
    centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"1:{vec_id}"))[
            :num_clusters
        ]
    ]

    def find_nearest(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, c)), cluster_id)
            for cluster_id, c in enumerate(centroids)
        )

    for _ in range(num_iterations):
        clusters = {}
        for vector in vectors.values():
            clusters.setdefault(find_nearest(vector)[1], []).append(vector)
        for cluster_id, members in clusters.items():
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = {vec_id: find_nearest(vector) for vec_id, vector in vectors.items()}
    inertias = [
        sum(distance for distance, label in assignments.values() if label == cluster_id)
        for cluster_id in range(num_clusters)
    ]
    return sorted(
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            centroids[cluster_id],
        )
        for vec_id, (distance, cluster_id) in assignments.items()
    )


@pytest.mark.parametrize(
    "dimensions, spread", [(1, 4), (2, 3), (3, 50), (16, 2), (4, 10**8)]
)
def test_search_returns_nearest_centroid_with_lowest_index(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    centroids, vectors = (
        rng.integers(-spread, spread + 1, (count, dimensions)) for count in (25, 3000)
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    result = NeighbourLists(centroids).nearest(vectors)
    assert result.centroids.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_centroid_at_exactly_twice_the_distance_is_not_pruned():
    assert NeighbourLists(np.array([[2], [0]])).nearest(
        np.array([[1]])
    ).centroids.tolist() == [0]


def test_search_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (200, 4))
    vectors = centroids[rng.integers(200, size=2000)] + rng.integers(-20, 20, (2000, 4))
    assert NeighbourLists(centroids).nearest(vectors).measured < 0.25 * 200 * 2000


def test_sample_corpus_matches_python_reference(spark, corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = [
        (*row[:-1], sha256(",".join(map(str, row[-1]))))
        for row in reference_kmeans(vectors, 16, 3)
    ]
    assert (
        sorted(map(tuple, embedding_clusters(spark, corpus_dir).collect())) == expected
    )


def test_handles_invalid_rows_duplicates_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = {
        vec_id: [0, -1] if vec_id % 3 else rng.integers(-3, 3, 2).tolist()
        for vec_id in range(-20, 100)
    }
    rows = [
        *with_edge_case_vectors(vectors),
        (500, []),
        (501, [1.0]),
        (502, [1.0, 2.0, 3.0]),
    ]
    result_df = cluster_vectors(
        quantise_embeddings(make_embeddings_df(spark, rows), scale=1, dimensions=2),
        clusters=7,
        rounds=3,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_kmeans(vectors, 7, 3)


def test_means_are_floored_and_empty_cluster_keeps_its_centroid(spark):
    vectors_df = quantise_embeddings(
        make_embeddings_df(spark, {1: [-0.01, 0.6], 2: [0.0, 1.0]}), scale=2
    )
    assert fit_centroids(
        vectors_df, np.array([[0, 0], [90, 90]]), rounds=1
    ).tolist() == [[-1, 1], [90, 90]]


@pytest.mark.parametrize(
    "vectors", [{}, {5: [1, 2]}, {5: [1, 2], 6: [1, 2], 7: [0, 9]}]
)
def test_fewer_vectors_than_clusters(spark, vectors):
    result_df = cluster_vectors(
        quantise_embeddings(make_embeddings_df(spark, vectors), scale=1, dimensions=2),
        clusters=16,
        rounds=3,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_kmeans(vectors, 16, 3)
    assert result_df.columns == [
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid",
    ]


def test_squared_norms_are_exact_within_64_bits_and_raise_on_overflow():
    assert squared_norms(np.array([[3_000_000_001, 1, 0, 0]])).tolist() == [
        3_000_000_001**2 + 1
    ]
    with pytest.raises(OverflowError):
        squared_norms(np.array([[3_000_000_001, 3_000_000_001]]))
