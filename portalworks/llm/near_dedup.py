"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts are joined by an edge if their sketches share an LSH band and their weighted Jaccard similarity
meets the threshold. Duplicate clusters (``class_id``) are the connected components of this graph, computed
without materializing every pair in a bucket:

1. Identical texts are collapsed to one representative.
2. Each bucket member is compared with the bucket's pivot, the member with the highest centrality.
3. If a bucket still spans several components, members outside the largest one are compared with all
   other members, in tiles of bounded size. Bucket sizes are not capped, so no cross-component edge is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.frames import with_columns, summarise
from portalworks.llm.corpus import (
    broadcast_if_small,
    select_unique_texts,
    find_duplicate_ids,
    exclude_documents,
)
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.shingle_weights import WeightedText, map_weighted_texts
from portalworks.llm.tasks import map_groups, map_batches
from portalworks.llm.weighted_minhash import WeightedMinHashSampler, Vector
from portalworks.operators.components import connected_components

_EDGE_SCHEMA = "a LONG, b LONG"
# A tile's cost is quadratic in its member count, so even a short text counts as at least this many shingles.
_MIN_TASK_LOAD = 1000


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings. By default, a pair at the threshold becomes a candidate with probability 0.99995."""

    words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    shingles_per_tile: int = 1_000_000

    def reached_by(self, similarity):
        """Return whether ``similarity`` meets the threshold (inclusive), allowing for floating-point error."""
        return similarity >= self.threshold - 1e-9


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (the smallest id in its cluster) and ``kept`` (true for that id).

    Shingling ignores case and whitespace differences. Document frequencies count a group of duplicates
    roughly once, so the group's size has little effect on the weights. A text shorter than one shingle
    matches only texts with the same words; null, empty and blank texts form one cluster.
    Rows with a null id are dropped, duplicate ids are counted once, and empty input returns no rows.
    """
    texts = select_unique_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        exact_duplicates = broadcast_if_small(find_duplicate_ids(texts, scratch))
        sketches = _compute_sketches(
            texts.join(exact_duplicates, "doc_id", "left_anti"), config, scratch
        )
        members = _bucket_members(sketches, config, scratch)
        pivot_edges = scratch.table(_find_pivot_edges(members, sketches, config))
        clusters = _label_components(pivot_edges, scratch)
        cross_edges = scratch.table(
            _find_cross_component_edges(members, clusters, sketches, config, scratch)
        )
        if not cross_edges.isEmpty():
            clusters = _label_components(pivot_edges.union(cross_edges), scratch)

        doc_nodes = texts.join(exact_duplicates, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(original_id, doc_id) AS node"
        )
        result = doc_nodes.join(clusters, "node", "left").selectExpr(
            "doc_id", "coalesce(class_id, node) AS class_id"
        )
        return with_columns(stored(result), kept="doc_id = class_id")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, config).filter("NOT kept")
    )


def _compute_sketches(
    texts: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Compute the LSH ``buckets`` and weighted ``vector`` of each text that could have a near-duplicate.

    ``centrality`` is the fraction of a text's weight in shingles that also occur in other texts.
    It is an upper bound on the text's similarity to any other.
    """
    sampler = WeightedMinHashSampler(config.bands, config.rows)

    def sketch_block(block: Iterator[WeightedText]):
        rows = []
        for doc_id, shingles, weights, shared in block:
            vector = Vector(weights.sum(), shingles[shared], weights[shared])
            if config.reached_by(centrality := vector.weights.sum() / vector.total):
                load = max(len(vector.elements), _MIN_TASK_LOAD)
                rows.append(
                    (
                        doc_id,
                        centrality,
                        load,
                        sampler.bands(shingles, weights),
                        vector.to_row(),
                    )
                )
        column_names = ("doc_id", "centrality", "load", "buckets", "vector")
        return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}

    schema = f"doc_id LONG, centrality DOUBLE, load LONG, buckets ARRAY<LONG>, vector {Vector.SCHEMA}"
    with Scratch(texts.sparkSession) as weights_scratch:
        return scratch.table(
            map_weighted_texts(
                texts, config.words, sketch_block, schema, weights_scratch
            )
        )


def _bucket_members(
    sketches: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of each ``bucket``, excluding its ``pivot`` and those whose weights rule out a match.

    A text's ``reach`` is the largest total weight another text can have and still meet the threshold, assuming
    it contains all of this text's shared weight. In a very large group of duplicates, this bound prunes
    most of the texts that differ too much.
    """
    reach_expr = f"vector.total * (centrality * {1 + 1 / config.threshold + 1e-6}D - 1)"
    members = sketches.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "centrality",
        "load",
        "vector.total",
        f"{reach_expr} AS reach",
    )
    bucket_stats = summarise(
        members,
        "bucket",
        pivot="min(struct(-centrality, doc_id)).doc_id",
        size="count(*)",
        least_total="min(total)",
        most_reach="max(reach)",
    )
    members = members.join(scratch.table(bucket_stats.filter("size > 1")), "bucket")
    candidates = members.filter(
        "doc_id != pivot AND reach >= least_total AND total <= most_reach"
    )
    return scratch.table(candidates.select("bucket", "doc_id", "load", "pivot", "size"))


def _find_pivot_edges(
    members: DataFrame, sketches: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch):
        similarities = map(
            Vector.similarity,
            *(Vector.from_column(batch[f"{side}_vector"]) for side in "ab"),
        )
        is_match = config.reached_by(np.fromiter(similarities, float))
        return {side: batch[side].filter(is_match) for side in "ab"}

    pairs = members.selectExpr("doc_id AS a", "pivot AS b").distinct()
    for side in "ab":
        pairs = pairs.join(
            sketches.selectExpr(f"doc_id AS {side}", f"vector AS {side}_vector"), side
        )
    return map_batches(pairs, verify_pairs, _EDGE_SCHEMA)


def _find_cross_component_edges(
    members: DataFrame,
    clusters: DataFrame,
    sketches: DataFrame,
    config: NearDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find the additional edges needed to connect every near-duplicate pair within a bucket.

    Members outside a bucket's largest component are hash-partitioned into the first (outer) parts, and members
    of that component into the remaining (inner) parts. A tile is a pair of parts, at least one of them outer.
    A small bucket is a single tile.
    """
    labelled = members.filter("size > 2").join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = scratch.table(
        labelled.selectExpr(
            "bucket", "doc_id", "load", "coalesce(class_id, doc_id) AS label"
        )
    )
    component_loads = summarise(labelled, "bucket", "label", load="sum(load)")
    bucket_loads = summarise(
        component_loads, "bucket", largest="max(struct(load, label))", total="sum(load)"
    )
    shingles_per_part = config.shingles_per_tile / 2
    partition_plan = bucket_loads.filter("total > largest.load").selectExpr(
        "bucket",
        "largest.label AS inside",
        f"total <= {2 * shingles_per_part} AS small",
        f"if(small, 1, ceil((total - largest.load) / {shingles_per_part})) AS outer_parts",
        f"if(small, 0, ceil(largest.load / {shingles_per_part})) AS inner_parts",
    )
    partitioned = with_columns(
        labelled.join(scratch.table(partition_plan), "bucket"),
        part="""if(small OR label != inside,
            pmod(xxhash64(doc_id), outer_parts), outer_parts + pmod(xxhash64(doc_id), inner_parts))""",
    )
    partner_parts_expr = (
        "sequence(0, int(outer_parts + if(part < outer_parts, inner_parts, 0)) - 1)"
    )
    replicated = partitioned.selectExpr(
        "bucket",
        "doc_id",
        "label",
        "int(part) AS part",
        f"explode({partner_parts_expr}) AS partner",
    )
    tiles = with_columns(
        replicated, row="least(part, partner)", column="greatest(part, partner)"
    )
    tiles = tiles.join(sketches.select("doc_id", "vector"), "doc_id")
    return map_groups(
        tiles,
        ["bucket", "row", "column"],
        lambda tile: _find_spanning_edges(tile, config),
        _EDGE_SCHEMA,
    )


def _find_spanning_edges(tile: pa.Table, config: NearDedupConfig):
    """Return a tile's verified edges, skipping pairs that are already connected or ruled out by their weights."""
    doc_ids, labels, parts = (
        tile[name].to_numpy().copy() for name in ("doc_id", "label", "part")
    )
    vectors = Vector.from_column(tile["vector"])
    total_weights, shared_weights = np.array(
        [(vector.total, vector.weights.sum()) for vector in vectors]
    ).T
    is_pending = parts == tile["column"][0].as_py()
    edges = {"a": [], "b": []}
    for i in np.flatnonzero(parts == tile["row"][0].as_py()):
        is_pending[i] = False
        max_overlap = np.minimum(shared_weights, shared_weights[i])
        is_candidate = config.reached_by(
            max_overlap / (total_weights + total_weights[i] - max_overlap)
        )
        for j in np.flatnonzero(is_pending & is_candidate & (labels != labels[i])):
            if labels[j] != labels[i] and config.reached_by(
                vectors[i].similarity(vectors[j])
            ):
                labels[labels == labels[j]] = labels[i]
                edges["a"].append(doc_ids[i])
                edges["b"].append(doc_ids[j])
    return edges


def _label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` in ``edges``, with the smallest node of its connected component as ``class_id``."""
    components = scratch.table(connected_components(edges))
    min_nodes = scratch.table(summarise(components, "component", class_id="min(node)"))
    return components.join(min_nodes, "component").select("node", "class_id")
