import numpy as np
import pytest

from portalworks.llm.annuli import (
    NO_ID,
    NO_SCORE,
    Annuli,
    TopKRanking,
    distances,
    search_annuli,
    lengths,
)
from portalworks.llm.queries import nearest_embeddings
from portalworks.llm.vector_search import build_index, search
from portalworks.llm.vectors import quantise_embeddings
from tests.llm.support import (
    make_embeddings_df,
    run_reference_sql,
    with_edge_case_vectors,
)


def brute_force_knn(vectors, queries, k, exclude_own_id):
    results = []
    for query_id, query in queries.items():
        candidates = (
            (vec_id, vector)
            for vec_id, vector in vectors.items()
            if not exclude_own_id or vec_id != query_id
        )
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def table(spark, rows):
    return quantise_embeddings(make_embeddings_df(spark, rows), scale=1)


def make_clustered_vectors(count, clusters=12, dimensions=6):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(clusters, dimensions))
    centroids = np.rint(1000 * centroids / lengths(centroids)[:, None])
    return centroids, (
        centroids[np.arange(count) % clusters]
        + rng.integers(-9, 10, (count, dimensions))
    ).astype(int)


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    actual = sorted(map(tuple, nearest_embeddings(spark, corpus_dir).collect()))
    assert actual == run_reference_sql("nearest_embeddings", corpus_dir, "embeddings")


@pytest.mark.parametrize("kind", ["ties", "clusters", "lengths", "copies"])
def test_search_matches_brute_force_across_distributions(spark, kind):
    rng = np.random.default_rng(1)
    matrix = {
        "ties": rng.integers(-1, 2, (900, 3)),
        "clusters": make_clustered_vectors(900)[1],
        "lengths": rng.integers(-9, 10, (900, 4)) * 10 ** rng.integers(0, 9, (900, 1))
        + 1,
        "copies": np.where(
            np.arange(900)[:, None] % 2, rng.integers(-50, 50, (900, 5)), 40
        ),
    }[kind]
    vectors = dict(enumerate(matrix.tolist(), -300))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0}
    index = build_index(
        table(spark, with_edge_case_vectors(vectors)), annulus_size=32, shard_size=20
    )
    result_df = search(
        index, table(spark, queries), k=6, exclude_own_id=True, lot_size=40
    )
    assert index.layout.shards_per_stretch > 1
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, queries, 6, True
    )


def test_duplicate_vectors_are_balanced_across_shards(spark):
    index = build_index(
        table(spark, dict.fromkeys(range(3000), [3, 4])),
        annulus_size=64,
        shard_size=300,
    )
    sizes = (
        index.annuli.selectExpr("shard", "octet_length(ids) DIV 8 AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert (
        sum(size for _, size in sizes) == 3000 and max(size for _, size in sizes) < 600
    )


@pytest.mark.parametrize(
    "vectors", [{}, {0: [1]}, {0: [], 1: [2, -1], 2: [0, 0, 5], 3: [-4], 4: [2, -1]}]
)
def test_handles_small_index_with_mixed_dimensions(spark, vectors):
    queries = {0: [1, 1], 8: [], 9: [-1, 0, 2, 7]}
    result_df = search(build_index(table(spark, vectors)), table(spark, queries), k=20)
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, queries, 20, False
    )


def test_empty_queries_return_no_rows(spark):
    result_df = search(build_index(table(spark, {1: [1]})), table(spark, {}), k=3)
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]


def test_bounds_prune_most_candidates_for_clustered_vectors():
    pivots, vectors = make_clustered_vectors(2400)
    pivot_dists = distances(vectors, pivots)
    ids = np.arange(len(vectors))
    groups = np.split(
        np.lexsort((pivot_dists.min(axis=1), pivot_dists.argmin(axis=1))), 48
    )
    annulus_stats = [
        (
            pivot_dists[group[0]].argmin(),
            pivot_dists[group[0]].min(),
            pivot_dists[group[-1]].min(),
            lengths(vectors[group]).max(),
            group.min(),
        )
        for group in groups
    ]
    queries = vectors[::12][:50]
    ranking = TopKRanking(5, np.full(50, NO_SCORE), np.full(50, NO_ID))
    members = [(ids[group], vectors[group]) for group in groups]
    num_scored = search_annuli(
        ranking,
        queries,
        None,
        Annuli(*map(np.array, zip(*annulus_stats))),
        members,
        pivots,
    )
    assert (
        ranking.ids.tolist()
        == np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5].tolist()
    )
    assert num_scored < 0.15 * len(queries) * len(vectors)
