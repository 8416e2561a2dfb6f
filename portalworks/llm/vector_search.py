"""Exact top-k inner product search over a pivot-distance index.

Indexed vectors and queries are DataFrames of ``vec_id`` and an integer ``vector``, as returned by
``quantise_embeddings``. Shorter vectors are treated as zero-padded.

The index is range-partitioned by sort key, and each key range is hash-partitioned by id into enough
shards for each to fit in one task's memory. A query first searches the shard its own key maps to. The
k-th score found there becomes its pruning threshold, and it then probes only the shards whose upper
bounds reach that threshold. How clustered the vectors are affects the work saved, but never the results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import with_columns, summarise
from portalworks.llm.annuli import (
    NO_ID,
    NO_SCORE,
    Annuli,
    TopKRanking,
    distances,
    search_annuli,
    lengths,
)
from portalworks.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    pack,
    ranges,
    run_offsets,
    unpack,
)
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.tasks import map_cogroups, map_groups, map_batches
from portalworks.llm.vectors import to_matrix

MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 32
_SAMPLES_PER_KEY_RANGE = 16
_KMEANS_ITERATIONS = 4
_QUERIES_PER_EXPANSION = 512
# A batch of this size holds 4096 rows, so its matrix of distances to all pivots takes at most 32 MB.
_KEY_BATCH_BYTES = 64 << 10
_KEYED_VECTOR_SCHEMA = (
    "vec_id LONG, vector BINARY, width BYTE, pivot INT, distance DOUBLE, shard LONG"
)
_ANNULUS_SCHEMA = """shard LONG, pivot INT, inner DOUBLE, outer DOUBLE, longest DOUBLE, least_id LONG,
    ids BINARY, vectors BINARY, width BYTE"""
_NEIGHBOURS_SCHEMA = "ids ARRAY<LONG>, scores ARRAY<LONG>"


@dataclass(frozen=True)
class IndexLayout:
    """The index partitioning: pivots, key range boundaries (``fences``) and the number of shards per key range."""

    pivots: np.ndarray
    fences: np.ndarray
    shards_per_stretch: int

    def keyed(self, batch: pa.RecordBatch) -> dict[str, object]:
        ids = batch["vec_id"].to_numpy()
        matrix = to_matrix(batch["vector"], self.pivots.shape[1])
        keys = _compute_sort_keys(ids, matrix, self.pivots)
        range_ids = np.searchsorted(self.fences, keys, side="right")
        shard_ids = range_ids * self.shards_per_stretch + (
            keys["draw"] % self.shards_per_stretch
        ).astype(np.int64)
        vectors, widths = _pack_vectors(matrix, np.arange(len(ids) + 1))
        return {
            "vec_id": ids,
            "vector": vectors,
            "width": widths,
            "pivot": keys["pivot"],
            "distance": keys["distance"],
            "shard": shard_ids,
        }


@dataclass(frozen=True)
class PivotIndex:
    """A vector index. ``outline`` has one bounding annulus per key range and pivot; ``stretches`` holds their key range ids."""

    layout: IndexLayout
    annuli: DataFrame
    outline: Annuli
    stretches: np.ndarray


def build_index(
    vectors: DataFrame, *, annulus_size: int = 512, shard_size: int = 1 << 17
) -> PivotIndex:
    """Build an index over all vectors. Empty input produces an index that returns no results.

    Pivots and key range boundaries are fitted on a sample of ``SAMPLES_PER_PIVOT`` rows for each of at most
    ``MAX_PIVOTS`` pivots, which also bounds the data collected or broadcast. Sort keys end with a hash of
    the id, so even duplicate vectors are spread over shards of at most about ``shard_size`` rows.
    """
    vectors = vectors.select("vec_id", "vector")
    layout = _fit_layout(vectors, annulus_size, shard_size)

    def split_into_annuli(shard: pa.Table):
        shard = shard.sort_by(
            [(name, "ascending") for name in ("pivot", "distance", "vec_id")]
        )
        pivot_ids, pivot_distances, ids = (
            shard[name].to_numpy() for name in ("pivot", "distance", "vec_id")
        )
        matrix = _unpack_vectors(
            shard["vector"], shard["width"], layout.pivots.shape[1]
        )
        starts = np.flatnonzero(
            ranges(0, np.diff(run_offsets(pivot_ids))) % annulus_size == 0
        )
        offsets = np.append(starts, len(ids))
        packed, widths = _pack_vectors(matrix, offsets)
        return {
            "shard": shard["shard"].take(starts),
            "pivot": pivot_ids[starts],
            "inner": pivot_distances[starts],
            "outer": pivot_distances[offsets[1:] - 1],
            "longest": np.maximum.reduceat(lengths(matrix), starts),
            "least_id": np.minimum.reduceat(ids, starts),
            "ids": pack(ids, offsets),
            "vectors": packed,
            "width": widths,
        }

    annuli = stored(
        map_groups(
            map_batches(vectors, layout.keyed, _KEYED_VECTOR_SCHEMA, _KEY_BATCH_BYTES),
            ["shard"],
            split_into_annuli,
            _ANNULUS_SCHEMA,
        )
    )
    range_bounds = (
        summarise(
            with_columns(annuli, stretch=f"shard DIV {layout.shards_per_stretch}"),
            "stretch",
            "pivot",
            inner="min(`inner`)",
            outer="max(`outer`)",
            longest="max(longest)",
            least_id="min(least_id)",
        )
        .toArrow()
        .sort_by("stretch")
    )
    return PivotIndex(
        layout, annuli, _to_annuli(range_bounds), range_bounds["stretch"].to_numpy()
    )


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    lot_size: int = 1 << 16,
) -> DataFrame:
    """Return the rank, vec_id and score of the top ``k`` indexed vectors by inner product for each ``query_id``.

    Ties go to the smaller id, and all vectors are returned if there are fewer than ``k``. With ``exclude_own_id``,
    a query never matches the vector with its own id. Empty input returns no rows. Each task handles one
    shard and at most about ``lot_size`` queries, however many queries probe that shard.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    layout = index.layout
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (layout.pivots, index.outline, index.stretches)
    )

    def search_primary_shard(tile_queries: pa.Table, shard: pa.Table):
        pivots, range_bounds, range_ids = index_broadcast.value
        results = []
        for batch, matrix, ranking in _search_shard(
            tile_queries, shard, pivots, k, exclude_own_id
        ):
            is_candidate = ranking.admits(
                range_bounds.score_bounds(matrix, pivots), range_bounds.least_id
            )
            thresholds = {"bar_score": ranking.bar_scores, "bar_id": ranking.bar_ids}
            query_columns = {
                name: batch[name]
                for name in ("vec_id", "vector", "width", "pivot", "distance", "shard")
            }
            results.append(
                query_columns
                | thresholds
                | _ranking_to_arrow(ranking)
                | {"stretches": _list_candidate_ranges(is_candidate, range_ids)}
            )
        return _concat_batches(results)

    def search_candidate_shard(tile_queries: pa.Table, shard: pa.Table):
        rankings = _search_shard(
            tile_queries, shard, index_broadcast.value[0], k, exclude_own_id
        )
        return _concat_batches(
            [
                {"vec_id": batch["vec_id"]} | _ranking_to_arrow(ranking)
                for batch, _, ranking in rankings
            ]
        )

    with Scratch(queries.sparkSession) as scratch:
        keyed_queries = scratch.table(
            map_batches(
                queries.select("vec_id", "vector"),
                layout.keyed,
                _KEYED_VECTOR_SCHEMA,
                _KEY_BATCH_BYTES,
            )
        )
        primary_probes = with_columns(
            keyed_queries, bar_score=f"{NO_SCORE}L", bar_id=f"{NO_ID}L"
        )
        schema = f"{_KEYED_VECTOR_SCHEMA}, bar_score LONG, bar_id LONG, {_NEIGHBOURS_SCHEMA}, stretches ARRAY<LONG>"
        primary_results = scratch.table(
            map_cogroups(
                *_assign_tiles(primary_probes, index.annuli, lot_size),
                "tile",
                search_primary_shard,
                schema,
            )
        )

        shards_per_range = layout.shards_per_stretch
        shards_expr = f"flatten(transform(stretches, it -> sequence(it * {shards_per_range}, (it + 1) * {shards_per_range} - 1)))"
        candidate_probes = primary_results.selectExpr(
            "* EXCEPT (shard, ids, scores, stretches)",
            f"explode(array_remove({shards_expr}, shard)) AS shard",
        )
        candidate_results = map_cogroups(
            *_assign_tiles(candidate_probes, index.annuli, lot_size),
            "tile",
            search_candidate_shard,
            f"vec_id LONG, {_NEIGHBOURS_SCHEMA}",
        )
        neighbours = candidate_results.unionByName(
            primary_results.select(candidate_results.columns)
        ).selectExpr(
            "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return stored(
            neighbours.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
                f"rank <= {k}"
            )
        )


def _fit_layout(vectors: DataFrame, annulus_size: int, shard_size: int) -> IndexLayout:
    n_vectors, dimensions = summarise(
        vectors, count="count(*)", dimensions="greatest(max(size(vector)), 1)"
    ).first()
    n_pivots = min(MAX_PIVOTS, max(8, n_vectors // (2 * annulus_size)))
    sample_size = n_pivots * SAMPLES_PER_PIVOT
    sample = (
        vectors.filter(f"pmod(xxhash64(vec_id), {max(n_vectors, 1)}) < {sample_size}")
        .limit(sample_size)
        .toArrow()
    )
    sample = sample.take(
        np.argsort(splitmix64(sample["vec_id"].to_numpy().view(np.uint64)))
    )
    ids = sample["vec_id"].to_numpy()
    matrix = to_matrix(sample["vector"], dimensions)
    pivots = _fit_pivots(matrix, n_pivots)

    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_vectors // (8 * annulus_size),
    )
    n_shards = max(1, parallelism, math.ceil(n_vectors / shard_size))
    n_ranges = max(1, min(n_shards, len(ids) // _SAMPLES_PER_KEY_RANGE))
    boundaries = np.sort(_compute_sort_keys(ids, matrix, pivots))[
        np.arange(1, n_ranges) * len(ids) // n_ranges
    ]
    return IndexLayout(pivots, boundaries, math.ceil(n_shards / n_ranges))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the sample's centroids after farthest-point initialisation and a few k-means iterations."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    points = sample.astype(np.float64)
    seed_indices = []
    min_sq_distances = np.full(len(sample), np.inf)
    sq_norms = lengths(points) ** 2
    while len(seed_indices) < n_pivots and min_sq_distances.max() > 0.5:
        seed_indices.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms
            + sq_norms[seed_indices[-1]]
            - 2 * (points @ points[seed_indices[-1]]),
        )
    pivots = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                distances(chunk, pivots).argmin(axis=1)
                for chunk in np.array_split(points, 8)
            ]
        )
        order = np.argsort(assignments, kind="stable")
        offsets = run_offsets(assignments[order])
        pivots = np.rint(
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return pivots


def _compute_sort_keys(
    ids: np.ndarray, matrix: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    pivot_distances = distances(matrix, pivots)
    columns = [
        pivot_distances.argmin(axis=1),
        pivot_distances.min(axis=1),
        splitmix64(ids.view(np.uint64)),
    ]
    return np.rec.fromarrays(columns, names=["pivot", "distance", "draw"]).view(
        np.ndarray
    )


def _pack_vectors(
    matrix: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Pack each group of rows as binary in the narrowest integer dtype, and return the values with their dtype widths."""
    downcast = matrix.astype(
        np.min_scalar_type(min(int(matrix.min()), -1 - int(matrix.max())))
    )
    return pack(downcast.ravel(), offsets * matrix.shape[1]), np.full(
        len(offsets) - 1, downcast.itemsize
    )


def _unpack_vectors(
    vectors: pa.ChunkedArray, widths: pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Decode a column with one packed vector per row into a matrix."""
    widths = widths.to_numpy()
    matrix = np.empty((len(widths), dimensions), f"i{widths.max()}")
    for width in np.unique(widths):
        matrix[widths == width] = unpack(vectors.filter(widths == width), f"i{width}")[
            0
        ].reshape(-1, dimensions)
    return matrix


def _to_annuli(annuli: pa.Table) -> Annuli:
    return Annuli(*(annuli[name].to_numpy() for name in Annuli._fields))


def _assign_tiles(
    probes: DataFrame, annuli: DataFrame, lot_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each probe a ``tile`` (a salted shard key) and replicate each shard's annuli to all of its tiles."""
    tile_counts = summarise(probes, "shard", lots=f"ceil(count(*) / {lot_size})")
    tiles = F.expr(
        "explode(transform(sequence(0, lots - 1), lot -> shiftleft(shard, 32) + lot))"
    )
    return (
        with_columns(
            probes.join(tile_counts, "shard"),
            tile="shiftleft(shard, 32) + pmod(xxhash64(vec_id), lots)",
        ),
        annuli.join(tile_counts.select("shard", tiles.alias("tile")), "shard"),
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, pivots: np.ndarray, k: int, exclude_own_id: bool
):
    """Search the shard in batches of queries with adjacent keys, yielding each batch, its vectors and its top-k ranking."""
    annuli = _to_annuli(shard)
    dimensions = pivots.shape[1]
    members = [
        (
            np.frombuffer(ids, np.int64),
            np.frombuffer(vectors, f"i{width}").reshape(-1, dimensions),
        )
        for ids, vectors, width in zip(
            *(shard[name].to_pylist() for name in ("ids", "vectors", "width"))
        )
    ]
    queries = queries.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    for start in range(0, len(queries), _QUERIES_PER_EXPANSION):
        batch = queries.slice(start, _QUERIES_PER_EXPANSION)
        matrix = _unpack_vectors(batch["vector"], batch["width"], dimensions)
        ranking = TopKRanking(
            k, batch["bar_score"].to_numpy(), batch["bar_id"].to_numpy()
        )
        search_annuli(
            ranking,
            matrix,
            batch["vec_id"].to_numpy() if exclude_own_id else None,
            annuli,
            members,
            pivots,
        )
        yield batch, matrix, ranking


def _ranking_to_arrow(ranking: TopKRanking) -> dict[str, pa.Array]:
    has_score = ranking.scores != NO_SCORE
    offsets = sizes_to_offsets(has_score.sum(axis=1))
    return {
        "ids": pa.ListArray.from_arrays(offsets, ranking.ids[has_score]),
        "scores": pa.ListArray.from_arrays(offsets, ranking.scores[has_score]),
    }


def _list_candidate_ranges(is_candidate: np.ndarray, range_ids: np.ndarray) -> pa.Array:
    """For each query, list the key ranges with at least one bounding annulus that was not pruned."""
    query_indices, annulus_indices = np.nonzero(is_candidate)
    run_starts = run_offsets(query_indices, range_ids[annulus_indices])[:-1]
    offsets = np.searchsorted(
        query_indices[run_starts], np.arange(len(is_candidate) + 1)
    )
    return pa.ListArray.from_arrays(offsets, range_ids[annulus_indices[run_starts]])


def _concat_batches(batches: list[dict[str, object]]) -> dict[str, pa.ChunkedArray]:
    if not batches:
        return {}
    table = pa.concat_tables(map(pa.table, batches))
    return dict(zip(table.column_names, table.columns))
