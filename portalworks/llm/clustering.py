"""K-means clustering of integer vectors, using Lloyd's algorithm with Orchard's nearest-centroid search.

Operators take ``vec_id`` and ``vector`` columns, as produced by ``quantise_embeddings``. Vectors are never
shuffled: centroids are broadcast, and each task returns one partial sum per cluster regardless of its size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import summarise
from portalworks.llm.orchard import NearestCentroids, NeighbourLists
from portalworks.llm.scratch import stored
from portalworks.llm.tasks import map_partitions
from portalworks.llm.vectors import to_matrix

# At this limit, the broadcast neighbour lists take 64 MB.
MAX_CENTROIDS = 2048
_SEARCH_BATCH_SIZE = 4096
_ASSIGNMENT_SCHEMA = "vec_id LONG, cluster INT, distance LONG"


def init_centroids(vectors: DataFrame, n_centroids: int, seed: int = 1) -> np.ndarray:
    """Sample up to ``n_centroids`` vectors deterministically, in ascending order of the SHA-256 of 'seed:vec_id'."""
    if not 0 < n_centroids <= MAX_CENTROIDS:
        raise ValueError(f"The number of centroids must be from 1 to {MAX_CENTROIDS}")
    hashed = vectors.selectExpr(
        "vector", f"sha2(concat('{seed}:', vec_id), 256) AS draw"
    )
    sample = hashed.orderBy("draw").limit(n_centroids).collect()
    return (
        np.array([row.vector for row in sample], np.int64)
        if sample
        else np.zeros((0, 0), np.int64)
    )


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Run up to ``rounds`` Lloyd iterations, setting each centroid to the exact floor of its cluster's mean.

    Ties go to the lowest centroid index, and the centroid of an empty cluster is left unchanged.
    """
    for _ in range(rounds if len(centroids) else 0):
        new_centroids = centroids.copy()
        for cluster, dim, total, size in _component_sums(vectors, centroids).collect():
            new_centroids[cluster, dim] = int(total) // size
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each ``vec_id`` with its nearest centroid's index as ``cluster`` and the squared ``distance`` to it.

    Ties go to the lowest index. The result is empty if there are no vectors or no centroids.
    """
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA)
    neighbours_broadcast = vectors.sparkSession.sparkContext.broadcast(
        NeighbourLists(centroids)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]):
        for batch, _, nearest in _find_nearest_centroids(
            batches, neighbours_broadcast.value
        ):
            yield {
                "vec_id": batch["vec_id"],
                "cluster": nearest.centroids,
                "distance": nearest.distances,
            }

    return map_partitions(
        vectors.select("vec_id", "vector"), assign_partition, _ASSIGNMENT_SCHEMA
    )


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, seed: int = 1
) -> DataFrame:
    """Run k-means and return each vector's assignment, ``centroid``, ``cluster_inertia`` and the total ``inertia``.

    Inertia is the sum of squared distances. Duplicate vectors count separately. Empty input returns no rows.
    """
    centroids = fit_centroids(vectors, init_centroids(vectors, clusters, seed), rounds)
    assignments = stored(assign_clusters(vectors, centroids))
    inertias = dict(
        summarise(assignments, "cluster", inertia="sum(distance)").collect()
    )
    summary = {
        "cluster": pa.array(inertias.keys(), pa.int32()),
        "cluster_inertia": pa.array(inertias.values(), pa.int64()),
        "inertia": pa.array([sum(inertias.values())] * len(inertias), pa.int64()),
        "centroid": pa.array(
            [centroids[cluster] for cluster in inertias], pa.list_(pa.int64())
        ),
    }
    enriched = assignments.join(
        F.broadcast(vectors.sparkSession.createDataFrame(pa.table(summary))), "cluster"
    )
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def _find_nearest_centroids(
    batches: Iterator[pa.RecordBatch], neighbour_lists: NeighbourLists
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    for batch in batches:
        for start in range(0, len(batch), _SEARCH_BATCH_SIZE):
            chunk = batch.slice(start, _SEARCH_BATCH_SIZE)
            matrix = to_matrix(chunk["vector"], neighbour_lists.centroids.shape[1])
            yield chunk, matrix, neighbour_lists.nearest(matrix)


def _component_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the component ``total`` and cluster ``size`` per non-empty ``cluster`` and dimension (``place``)."""
    neighbours_broadcast = vectors.sparkSession.sparkContext.broadcast(
        NeighbourLists(centroids)
    )
    shape = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]):
        totals = np.zeros(shape, np.int64)
        sizes = np.zeros(shape[0], np.int64)
        for _, matrix, nearest in _find_nearest_centroids(
            batches, neighbours_broadcast.value
        ):
            np.add.at(totals, nearest.centroids, matrix)
            sizes += np.bincount(nearest.centroids, minlength=len(sizes))
        clusters, dims = np.nonzero(np.broadcast_to(sizes[:, None], shape))
        yield {
            "cluster": clusters,
            "place": dims,
            "total": totals[clusters, dims],
            "size": sizes[clusters],
        }

    partial_sums = map_partitions(
        vectors.select("vector"),
        sum_partition,
        "cluster INT, place INT, total LONG, size LONG",
    )
    return summarise(
        partial_sums,
        "cluster",
        "place",
        total="sum(CAST(total AS DECIMAL(28, 0)))",
        size="sum(size)",
    )
