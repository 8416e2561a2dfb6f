"""Exchange clustering: find word classes that maximise the corpus likelihood under a class bigram model.

Following Uszkoreit and Brants (2008), each step reassigns a subset of the words while the classes of
their neighbours stay fixed. Bigrams and class assignments are Spark tables, and reassignment runs on
the executors. Only the totals per class pair are collected and sent to every task.

Class assignments are stored by ``span`` (a range of consecutive unit IDs), and each span is split
round-robin into shards. A tile holds one shard's neighbour counts within one span, so no task needs the
whole vocabulary. Counts are additive, so a very frequent word can be spread over many tiles and tasks.
"""

import math
import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.frames import summarise
from portalworks.llm.arrays import pack, ranges, run_offsets, unpack
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_batches,
    split_batches,
)

PARTS_PER_SWEEP = 3
_TILE_KEY = ("span", "shard", "other_span")
_TOKENS_PER_SHARD = 1 << 19
_BYTES_PER_TILE = 16 << 20
_TILES_PER_TASK = 12
_MOST_TILES = 1 << 31
# A unit's index in its shard, a direction bit and the neighbour's index in its span must fit in 32 bits.
_UNITS_PER_SPAN = 1 << 20
_UNITS_PER_SHARD = 1 << 11
_HEADER = struct.Struct("<BQ")


class Tiling(NamedTuple):
    """Tile layout: the number of ``units``, the span ``width`` and the number of ``shards`` per span."""

    units: int
    width: int
    shards: int

    PIECES = "tile LONG, cells BINARY, counts BINARY"

    @classmethod
    def sized(cls, units: int, tokens: int) -> Self:
        width = min(units, _UNITS_PER_SPAN)
        target_shards = math.ceil(
            max(tokens / _TOKENS_PER_SHARD, width / _UNITS_PER_SHARD)
        )
        return cls(
            units,
            width,
            min(target_shards, width, _MOST_TILES // math.ceil(units / width) ** 2),
        )

    @property
    def shape(self) -> tuple[int, int, int]:
        n_spans = math.ceil(self.units / self.width)
        return n_spans, self.shards, n_spans

    def pieces(self, units: np.ndarray, codes: np.ndarray) -> Columns:
        """Count the bigrams of the circular sequence ``units[codes]`` in both directions, one row per tile."""
        spans, index_in_span = np.divmod(units, self.width)
        index_in_shard, shards = np.divmod(index_in_span, self.shards)
        unit_keys = (
            np.ravel_multi_index((spans, shards, 0), self.shape) << 32
            | 2 * index_in_shard * self.width
        )[codes]
        neighbour_keys = (spans << 32 | index_in_span)[codes]
        bigram_keys = [
            unit_keys + np.roll(neighbour_keys, -1),
            unit_keys + self.width + np.roll(neighbour_keys, 1),
        ]
        keys, counts = np.unique(np.concatenate(bigram_keys), return_counts=True)
        # Nearly all counts fit in one byte; larger ones are split across several entries.
        repeats = -(-counts // 255)
        keys = np.repeat(keys, repeats)
        counts = np.minimum(255, np.repeat(counts, repeats) - 255 * ranges(0, repeats))
        offsets = run_offsets(keys >> 32)
        return {
            "tile": keys[offsets[:-1]] >> 32,
            "cells": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint8), offsets),
        }


def fit_word_classes(
    pieces: DataFrame, tiling: Tiling, n_classes: int, sweeps: int, scratch: Scratch
) -> DataFrame:
    """Assign a ``class`` to each ``unit``, given the partial bigram counts from ``Tiling.pieces``.

    Unit 0 is the text boundary and is always the only member of class 0. Returns the clustering with
    the highest likelihood across all steps; ties go to the earliest.
    """
    spark, (units, width, shards), steps = (
        pieces.sparkSession,
        tiling,
        sweeps * PARTS_PER_SWEEP,
    )
    classes = spark.range(units).selectExpr(
        "id AS unit", f"if(id = 0, 0, 1 + (id - 1) % {n_classes - 1}) AS class"
    )
    with Scratch(spark) as fit_scratch:
        tiles, spans, history = (
            fit_scratch.table(_build_tiles(pieces, tiling)),
            fit_scratch.table(_group_classes_by_span(classes, width)),
            [],
        )
        for step in range(steps + 1):
            with Scratch(spark) as step_scratch:
                part = (1 + step) % PARTS_PER_SWEEP
                contexts = step_scratch.table(
                    _compute_class_contexts(tiles, spans, tiling, n_classes, part)
                )
                totals = _aggregate_totals(contexts, n_classes)
                history.append((log_likelihood(totals), spans))
                if step < steps:
                    spans = fit_scratch.table(
                        _group_classes_by_span(
                            _update_class_assignments(contexts, totals, width, shards),
                            width,
                        )
                    )
        best_spans = max(history, key=lambda clustering: clustering[0])[1]
        return scratch.table(
            _explode_unit_classes(best_spans, width).filter(f"unit < {units}")
        )


def reassign_classes(
    contexts: np.ndarray,
    classes: np.ndarray,
    totals: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Greedily reassign each candidate unit to the class with the largest likelihood gain.

    A unit's context vector holds its successor counts per class, followed by its predecessor counts.
    ``totals`` sums the contexts per class over all units, not just those passed in. Ties go to the
    lowest class ID. A unit with no neighbours keeps its class.
    """
    # Append a row for each class's total count and a column for each context's total count.
    classes = classes.copy()
    totals = np.vstack([totals.T, totals.sum(axis=1)]).copy(order="C")
    contexts = np.column_stack([contexts[candidates], contexts[candidates].sum(axis=1)])
    terms = _x_log_x(totals)
    for unit, context in zip(candidates.tolist(), contexts):
        nonzero = context.nonzero()[0]
        current = classes[unit]
        counts = context[nonzero]
        base_totals = totals[nonzero]
        base_terms = terms[nonzero]
        base_totals[:, current] -= counts
        base_terms[:, current] = _x_log_x(base_totals[:, current])
        new_totals = base_totals + counts[:, None]
        new_terms = new_totals * np.log(new_totals)
        gains = new_terms - base_terms
        if (
            len(nonzero)
            and (best := 1 + (gains[:-1].sum(axis=0) - gains[-1])[1:].argmax())
            != current
        ):
            totals[nonzero, current], terms[nonzero, current] = (
                base_totals[:, current],
                base_terms[:, current],
            )
            totals[nonzero, best], terms[nonzero, best], classes[unit] = (
                new_totals[:, best],
                new_terms[:, best],
                best,
            )
    return classes


def log_likelihood(totals: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    pairs = np.hsplit(totals, 2)[0]
    return (
        _x_log_x(pairs).sum()
        - _x_log_x(pairs.sum(axis=0)).sum()
        - _x_log_x(pairs.sum(axis=1)).sum()
    )


def _build_tiles(pieces: DataFrame, tiling: Tiling) -> DataFrame:
    """Merge partial counts into tiles, which hold a successor list and a predecessor list per unit."""

    def merge_pieces(buffered: list[pa.RecordBatch]) -> Columns:
        table = pa.Table.from_batches(buffered)
        entries = np.sort(
            unpack(table["cells"], np.uint32)[0].astype(np.uint64) << 32
            | unpack(table["counts"])[0]
        )
        starts = run_offsets(entries >> 32)[:-1]
        list_ids, neighbours = np.divmod(
            (entries[starts] >> 32).astype(np.int64), tiling.width
        )
        return dict(
            zip(_TILE_KEY, np.unravel_index(table["tile"][:1].to_numpy(), tiling.shape))
        ) | {
            "sizes": _compress_ints(np.bincount(list_ids)),
            "others": _compress_ints(neighbours),
            "counts": _compress_ints(np.add.reduceat(entries & 0xFFFFFFFF, starts)),
        }

    def merge_partition(batches: Iterator[pa.RecordBatch]):
        buffered, buffered_bytes = [], 0
        for batch in split_batches(batches):
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                if buffered and (
                    buffered_bytes >= _BYTES_PER_TILE
                    or batch["tile"][start] != buffered[0]["tile"][0]
                ):
                    yield merge_pieces(buffered)
                    buffered, buffered_bytes = [], 0
                buffered.append(batch[start:end])
                buffered_bytes += buffered[-1].nbytes
        if buffered:
            yield merge_pieces(buffered)

    schema = "span LONG, shard LONG, other_span LONG, sizes BINARY, others BINARY, counts BINARY"
    return map_partitions(
        pieces.hint("rebalance", "tile").sortWithinPartitions("tile"),
        merge_partition,
        schema,
    )


def _group_classes_by_span(classes: DataFrame, width: int) -> DataFrame:
    """Pack each ``span``'s ``classes`` into one row. Units in a shard with no neighbours default to class 1."""

    def pack_span(group: pa.Table):
        units = group["unit"].to_numpy()
        assignments = np.ones(width, np.int32)
        assignments[units % width] = group["class"].to_numpy()
        return {"span": group["span"][:1], "classes": _compress_ints(assignments)}

    with_span = classes.selectExpr("*", f"unit DIV {width} AS span")
    return map_groups(with_span, ["span"], pack_span, "span LONG, classes BINARY")


def _explode_unit_classes(spans: DataFrame, width: int) -> DataFrame:
    def unpack_span(batch: pa.RecordBatch):
        units = batch["span"][0].as_py() * width + np.arange(width)
        return {"unit": units, "class": _decompress_ints(batch["classes"])}

    return map_batches(spans, unpack_span, "unit LONG, class INT", limit=1)


def _compute_class_contexts(
    tiles: DataFrame, spans: DataFrame, tiling: Tiling, n_classes: int, part: int
) -> DataFrame:
    """Return each tile's shard ``classes``, ``totals`` and sparse contexts (``cells``, ``sums``) for one ``part``."""

    def sum_by_class(tile: pa.RecordBatch):
        sizes, neighbours, counts, classes, neighbour_classes = (
            _decompress_ints(tile[name])
            for name in ("sizes", "others", "counts", "classes", "other_classes")
        )
        shard = tile["shard"][0].as_py()
        classes = classes[shard :: tiling.shards]
        flat_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
        flat_indices += neighbour_classes.take(neighbours)
        sums = np.bincount(flat_indices, counts, len(classes) * 2 * n_classes).reshape(
            len(classes), -1
        )
        totals = np.eye(n_classes)[classes].T @ sums
        sums[(np.arange(len(classes)) + shard) % PARTS_PER_SWEEP != part] = 0
        cells = np.flatnonzero(sums > 0)
        return {
            "span": tile["span"],
            "shard": tile["shard"],
            "classes": _compress_ints(classes),
            "cells": _compress_ints(cells),
            "sums": _compress_ints(sums.take(cells)),
            "totals": _compress_ints(totals.ravel()),
        }

    neighbour_spans = spans.selectExpr("span AS other_span", "classes AS other_classes")
    tiles_with_classes = tiles.join(spans, "span").join(neighbour_spans, "other_span")
    n_tasks = max(
        tiles.sparkSession.sparkContext.defaultParallelism,
        math.prod(tiling.shape) // _TILES_PER_TASK + 1,
    )
    schema = "span LONG, shard LONG, classes BINARY, cells BINARY, sums BINARY, totals BINARY"
    return map_batches(
        tiles_with_classes.coalesce(n_tasks), sum_by_class, schema, limit=1
    )


def _aggregate_totals(contexts: DataFrame, n_classes: int) -> np.ndarray:
    n_cells = 2 * n_classes**2

    def sum_partition(batches: Iterator[pa.RecordBatch]):
        batch_sums = (
            _decompress_ints(batch["totals"]).reshape(-1, n_cells).sum(axis=0)
            for batch in batches
        )
        totals = sum(batch_sums, np.zeros(n_cells))
        yield {"cell": np.flatnonzero(totals), "total": totals[totals > 0]}

    partial_sums = map_partitions(
        contexts.select("totals"), sum_partition, "cell LONG, total DOUBLE"
    )
    summed = summarise(partial_sums, "cell", total="sum(total)").toArrow()
    return np.bincount(
        summed["cell"].to_numpy(), summed["total"].to_numpy(), n_cells
    ).reshape(n_classes, -1)


def _update_class_assignments(
    contexts: DataFrame, totals: np.ndarray, width: int, shards: int
) -> DataFrame:
    """Reassign the units that have a non-empty context and return the ``class`` of each ``unit``."""

    def reassign_shard(tiles: pa.Table):
        span = tiles["span"][0].as_py()
        shard = tiles["shard"][0].as_py()
        classes = _decompress_ints(tiles["classes"][:1]).astype(np.int32)
        cells = _decompress_ints(tiles["cells"])
        sums = _decompress_ints(tiles["sums"])
        unit_contexts = np.bincount(
            cells, sums, len(classes) * totals.shape[1]
        ).reshape(len(classes), -1)
        units = span * width + np.arange(len(classes)) * shards + shard
        candidates = np.flatnonzero(unit_contexts.any(axis=1) & (units > 0))
        return {
            "unit": units,
            "class": reassign_classes(unit_contexts, classes, totals, candidates),
        }

    return map_groups(
        contexts.drop("totals"),
        ["span", "shard"],
        reassign_shard,
        "unit LONG, class INT",
    )


def _compress_ints(numbers: np.ndarray) -> pa.Array:
    """Compress non-negative integers into one small binary value, since Spark buffers many rows in memory."""
    downcast = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return pa.array(
        [
            _HEADER.pack(downcast.itemsize, downcast.nbytes)
            + pa.compress(downcast, "zstd", asbytes=True)
        ]
    )


def _decompress_ints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress and concatenate all rows of a column. The resulting dtype may be as narrow as uint8."""

    def decompress_value(value: bytes) -> np.ndarray:
        itemsize, nbytes = _HEADER.unpack_from(value)
        return np.frombuffer(
            pa.decompress(value[_HEADER.size :], nbytes, "zstd", asbytes=True),
            f"u{itemsize}",
        )

    return np.concatenate(list(map(decompress_value, column.to_pylist())))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
