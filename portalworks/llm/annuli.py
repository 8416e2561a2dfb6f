"""Score bounds and per-partition top-k search for a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Vectors with consecutive keys
form an annulus. By the triangle inequality, the distance between a query and a vector is at least the
difference between their distances to the pivot. Since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, this gives
an upper bound on the query's inner product with any vector in the annulus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from portalworks.llm.arrays import sizes_to_offsets
from portalworks.llm.vectors import select_exact_dtype

# Sentinels for an empty top-k slot, which ranks below every real entry.
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Bounds are computed in floating point and widened by this relative tolerance, well above any rounding error.
_BOUND_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Per-annulus statistics: pivot, minimum and maximum distance to it, maximum vector norm and minimum id."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    least_id: np.ndarray

    def score_bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        unique_pivots, inverse = np.unique(self.pivot, return_inverse=True)
        pivot_distances = distances(queries, pivots[unique_pivots])[:, inverse]
        min_distances = np.maximum(
            0, np.maximum(pivot_distances - self.outer, self.inner - pivot_distances)
        )
        query_norms = lengths(queries)[:, None]
        bounds = np.minimum(
            (query_norms**2 + self.longest**2 - min_distances**2) / 2,
            query_norms * self.longest,
        )
        return np.floor(
            bounds + _BOUND_TOLERANCE * (query_norms + self.longest + self.outer) ** 2
        )


class TopKRanking:
    """Running top-``k`` scores and ids per query, best first, with the threshold a new candidate must beat."""

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self.bar_scores = threshold_scores.copy()
        self.bar_ids = threshold_ids.copy()
        self.scores, self.ids = (
            np.full((len(threshold_ids), k), sentinel) for sentinel in (NO_SCORE, NO_ID)
        )

    def admits(
        self,
        scores: np.ndarray,
        ids: np.ndarray,
        query_indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a mask of the ``scores`` (one row per query, one column per id) that beat the threshold."""
        threshold = self.bar_scores[query_indices, None]
        return (scores > threshold) | (
            (scores == threshold) & (ids < self.bar_ids[query_indices, None])
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one candidate score and id per entry of ``query_indices``, which may contain duplicates."""
        k = self.ids.shape[1]
        updated, candidate_counts = np.unique(query_indices, return_counts=True)
        scores = np.append(scores, self.scores[updated])
        ids = np.append(ids, self.ids[updated])
        order = np.lexsort(
            (ids, -scores, np.append(query_indices, np.repeat(updated, k)))
        )
        top_k = order[sizes_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        full = updated[self.scores[updated, -1] != NO_SCORE]
        self.bar_scores[full], self.bar_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between vectors and pivots."""
    squared_distances = (
        lengths(vectors)[:, None] ** 2
        + lengths(pivots) ** 2
        - 2 * (vectors.astype(np.float64) @ pivots.T)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def search_annuli(
    ranking: TopKRanking,
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    annuli: Annuli,
    members: Sequence[tuple[np.ndarray, np.ndarray]],
    pivots: np.ndarray,
) -> int:
    """Update the ranking for a batch of nearby queries with each annulus's ``members``, given as (ids, vectors).

    Annuli are visited most promising first. Each query skips those pruned by its score bound, and the
    search stops early once all remaining annuli are pruned for every query. A query never matches its
    entry in ``excluded_ids``. Returns the number of scores computed.
    """
    bounds = annuli.score_bounds(queries, pivots)
    pivot_distances = distances(queries.mean(axis=0, keepdims=True), pivots)[
        0, annuli.pivot
    ]
    order = np.lexsort((annuli.least_id, -bounds.mean(axis=0), pivot_distances))
    max_remaining_bounds = np.maximum.accumulate(bounds[:, order[::-1]], axis=1)[
        :, ::-1
    ]
    n_scored = 0
    for step, annulus in enumerate(order):
        if (max_remaining_bounds[:, step] < ranking.bar_scores).all():
            break
        active_indices = np.flatnonzero(
            ranking.admits(bounds[:, [annulus]], annuli.least_id[[annulus]])
        )
        if len(active_indices):
            ids, vectors = members[annulus]
            _score_candidates(
                ranking,
                active_indices,
                queries[active_indices],
                excluded_ids,
                ids,
                vectors,
            )
            n_scored += len(active_indices) * len(ids)
    return n_scored


def _score_candidates(
    ranking: TopKRanking,
    active_indices: np.ndarray,
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> None:
    dtype = select_exact_dtype(queries, vectors)
    k = ranking.ids.shape[1]
    scores = queries.astype(dtype) @ vectors.astype(dtype).T
    thresholds = ranking.bar_scores[active_indices]
    if len(ids) > k and (thresholds == NO_SCORE).any():
        # Keep the top k + 1, since one of them may be the excluded id.
        thresholds = np.maximum(
            thresholds, np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype(np.int64)
        )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds.astype(dtype)[:, None]), len(ids)
    )
    query_indices = active_indices[rows]
    scores = scores[rows, columns].astype(np.int64)
    ids = ids[columns]
    accepted = ranking.admits(scores[:, None], ids[:, None], query_indices)[:, 0]
    if excluded_ids is not None:
        accepted &= ids != excluded_ids[query_indices]
    ranking.offer(query_indices[accepted], scores[accepted], ids[accepted])
