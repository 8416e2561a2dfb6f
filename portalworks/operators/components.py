"""Connected components of an edge list, computed by iterative graph contraction."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from portalworks.frames import summarise
from portalworks.session import checkpointed, checkpoint_with_metrics

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given edges in columns ``a`` and ``b``.

    In each iteration, tasks merge the nodes connected within a bounded chunk of edges. The edges are
    then rewritten between the merged nodes and self-loops are dropped. Leaders are chosen by hash, so
    even a chain scattered across chunks shrinks by a constant factor per iteration. No task ever needs
    all edges of one node or one component.
    """
    mappings = []
    node_type = edges.schema["a"].dataType.simpleString()
    merge_chunks = _make_chunk_merger(links_per_chunk)
    edges, metrics = checkpoint_with_metrics(edges.filter("a != b"), links="count(*)")
    while not mappings or metrics["links"]:
        # Fuller chunks merge more nodes per iteration; a single chunk resolves all remaining components.
        n_chunks = max(1, math.ceil(metrics["links"] / links_per_chunk))
        ranked = edges.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({endpoint}, {len(mappings)}) AS {endpoint}_rank"
                for endpoint in "ab"
            ),
        )
        local_leaders = ranked.repartition(n_chunks).mapInArrow(
            merge_chunks, f"node {node_type}, leader {node_type}, rank BIGINT"
        )
        if n_chunks == 1:
            mappings.append(checkpointed(local_leaders.drop("rank")))
            break
        leaders = checkpointed(
            summarise(local_leaders, "node", leader="min(struct(rank, leader)).leader")
        )
        mappings.append(leaders)
        for endpoint in "ab":
            edges = edges.join(
                leaders.selectExpr(
                    f"node AS {endpoint}", f"leader AS {endpoint}_leader"
                ),
                endpoint,
            )
        contracted = edges.filter("a_leader != b_leader")
        contracted = contracted.selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        edges, metrics = checkpoint_with_metrics(
            contracted.distinct(), links="count(*)"
        )

    components = mappings.pop().selectExpr("node", "leader AS component")
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.selectExpr("node AS leader", "component"), "leader", "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _make_chunk_merger(links_per_chunk: int) -> Callable[[Iterator], Iterator]:
    """Build the per-partition merge function. It is self-contained so executors need not import this package."""

    def find_leaders(batches):
        import numpy as np
        import pyarrow as pa

        chunk = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices.to_numpy()] = np.concatenate(
            [chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(2, -1)
        parent = np.arange(len(ranks))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        )

    def merge_chunks(batches):
        pending = []
        for batch in batches:
            for start in range(0, len(batch), links_per_chunk):
                pending.append(batch.slice(start, links_per_chunk))
                if sum(map(len, pending)) >= links_per_chunk:
                    yield find_leaders(pending)
                    pending = []
        if pending:
            yield find_leaders(pending)

    return merge_chunks
