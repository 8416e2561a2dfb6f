"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A byte is removed if it lies in a window of ``length`` bytes whose suffix has a previous factor that long.
A single suffix array would be many times the size of the corpus, so it is built in independent partitions:

1. Each window is assigned an anchor that depends only on its content; see ``anchors``.
2. Suffixes with different anchors cannot share a full window, so those with a unique anchor are
   skipped. The rest are shuffled, in contiguous runs, to their anchor's suffix array.
3. Skewed anchors with too many suffixes for one array are salted. The first occurrences within each salt
   are repartitioned by window content, merging thousands of salts per pass, until only one salt remains.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.frames import summarise, union_all
from portalworks.llm.anchors import find_shared_runs
from portalworks.llm.arrays import (
    chunk_offsets,
    ngram_hashes,
    splitmix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    ranges,
    run_offsets,
    unpack,
)
from portalworks.llm.corpus import select_unique_texts
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from portalworks.llm.tasks import map_partitions, map_batches, split_batches

SUFFIXES_PER_ARRAY = 1 << 17
_SEGMENT_BATCH_SIZE = 1 << 13
# Small anchor groups are sorted together, in batches of up to about this many suffixes.
_SORT_BATCH_SIZE = 1 << 14
# Partition keys of one suffix array. Within an anchor, slice is derived from content and salt from position.
_SUFFIX_ARRAY_KEYS = ("anchor", "slice", "salt")
_SEGMENT_SCHEMA = """anchor LONG, slice INT, slices INT, salt INT, salts INT,
    doc_id LONG, start LONG, bytes BINARY, windows BINARY"""


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, *, suffixes_per_array: int = SUFFIXES_PER_ARRAY
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` bytes that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap, but matches never cross document boundaries.

    Returns one row per document with ``n_bytes``, the maximal ``removed`` spans, ``n_removed`` and the
    ``kept`` bytes. A span boundary can split a multibyte character, so decode ``kept`` leniently.
    Null texts are treated as empty, texts shorter than ``length`` are unchanged, rows with a null id
    are dropped, and duplicate ids are processed once.
    """
    texts = select_unique_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        segments = _extract_segments(
            texts, find_shared_runs(texts, length, suffixes_per_array, scratch), length
        )
        span_dfs = []
        salt_fan_in = max(2, suffixes_per_array // length)
        while not span_dfs or not segments.isEmpty():
            pass_results = scratch.table(_find_factors(segments, length, salt_fan_in))
            span_dfs.append(pass_results.filter("end IS NOT NULL"))
            segments = pass_results.filter("end IS NULL").drop("end")
        spans = stored(
            summarise(
                union_all(span_dfs), "doc_id", spans="collect_list(struct(start, end))"
            )
        )
    schema = "doc_id LONG, n_bytes LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY"
    return map_batches(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one segment per candidate run, with the ``bytes`` it covers and the offsets of its ``windows`` in them."""

    def build_segments(batches: Iterator[pa.RecordBatch]):
        for batch in split_batches(batches):
            data, offsets = unpack(batch["text"])
            runs, row_indices = batch["runs"].flatten(), offsets_to_row_indices(
                sizes_to_offsets(batch["runs"].value_lengths().to_numpy())
            )
            for chunk_start in range(0, len(runs), _SEGMENT_BATCH_SIZE):
                chunk = slice(chunk_start, chunk_start + _SEGMENT_BATCH_SIZE)
                anchor, n_salts, start, n_windows = (
                    field.to_numpy() for field in runs[chunk].flatten()
                )
                doc_id = batch["doc_id"].to_numpy()[row_indices[chunk]]
                n_bytes = n_windows + length - 1
                yield {
                    "anchor": anchor,
                    "slice": np.zeros_like(n_salts),
                    "slices": n_salts,
                    "salt": splitmix64(
                        splitmix64(doc_id.view(np.uint64)) + start.astype(np.uint64)
                    ).view(np.int64)
                    % n_salts,
                    "salts": n_salts,
                    "doc_id": doc_id,
                    "start": start,
                    "bytes": pack(
                        data[ranges(offsets[row_indices[chunk]] + start, n_bytes)],
                        sizes_to_offsets(n_bytes),
                    ),
                    "windows": pack(
                        ranges(0, n_windows).astype(np.uint8),
                        sizes_to_offsets(n_windows),
                    ),
                }

    runs_by_doc = summarise(
        candidates, "doc_id", runs="collect_list(struct(anchor, salts, start, size))"
    )
    return map_partitions(
        texts.join(runs_by_doc, "doc_id"), build_segments, _SEGMENT_SCHEMA
    )


def _find_factors(segments: DataFrame, length: int, salt_fan_in: int) -> DataFrame:
    """Run one LPF pass. Rows with a non-null ``end`` are repeated spans; the rest are segments for the next pass."""

    def find_repeats(batches: Iterator[pa.RecordBatch]):
        for table in _rebatch_by_group(batches):
            data, offsets = unpack(table["bytes"])
            window_starts, window_offsets = unpack(table["windows"])
            segment_indices = offsets_to_row_indices(window_offsets)
            doc_id, start, n_salts = (
                table[name].to_numpy() for name in ("doc_id", "start", "salts")
            )
            suffix_starts = offsets[segment_indices] + window_starts
            start = start[segment_indices] + window_starts
            positions = (
                np.unique(doc_id, return_inverse=True)[1][segment_indices] << 32 | start
            )

            order, lcp = sort_suffixes(data, suffix_starts, length)
            is_repeated = np.empty(len(order), bool)
            is_repeated[order] = (
                longest_previous_factors(positions[order], lcp, length) >= length
            )

            matches = np.flatnonzero(is_repeated)
            span_offsets = run_offsets(positions[matches] - np.arange(len(matches)))
            first_windows = matches[span_offsets[:-1]]
            last_windows = matches[span_offsets[1:] - 1]
            null_columns = dict.fromkeys(
                table.column_names, pa.nulls(len(first_windows))
            )
            yield null_columns | {
                "doc_id": doc_id[segment_indices[first_windows]],
                "start": start[first_windows],
                "end": start[last_windows] + length,
            }

            if len(
                unresolved := np.flatnonzero(
                    ~is_repeated & (n_salts[segment_indices] > 1)
                )
            ):
                hashes = ngram_hashes(data, length).view(np.int64)[
                    suffix_starts[unresolved]
                ]
                yield _build_next_pass_segments(
                    table,
                    segment_indices[unresolved],
                    window_starts[unresolved],
                    hashes,
                    salt_fan_in,
                )

    sorted_segments = segments.repartition(*_SUFFIX_ARRAY_KEYS).sortWithinPartitions(
        *_SUFFIX_ARRAY_KEYS
    )
    return map_partitions(sorted_segments, find_repeats, f"{_SEGMENT_SCHEMA}, end LONG")


def _build_next_pass_segments(
    segments: pa.Table,
    segment_indices: np.ndarray,
    window_starts: np.ndarray,
    hashes: np.ndarray,
    salt_fan_in: int,
) -> dict:
    """Group the given windows by segment and hash slice, and return one segment row per group with its salts merged."""
    slice_ids = hashes % segments["slices"].to_numpy()[segment_indices]
    order = np.lexsort((slice_ids, segment_indices))
    offsets = run_offsets(segment_indices[order], slice_ids[order])
    rows = segments.take(segment_indices[order[offsets[:-1]]])
    return dict(zip(rows.column_names, rows.columns)) | {
        "slice": slice_ids[order[offsets[:-1]]],
        "salt": rows["salt"].to_numpy() // salt_fan_in,
        "salts": -(-rows["salts"].to_numpy() // salt_fan_in),
        "windows": pack(window_starts[order], offsets),
        "end": pa.nulls(len(rows)),
    }


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted segments into small tables, keeping all segments of a suffix array in the same table."""
    carryover = []
    for batch in split_batches(batches):
        rows = pa.concat_tables([*carryover, pa.table(batch)])
        group_offsets = run_offsets(
            *(rows[name].to_numpy() for name in _SUFFIX_ARRAY_KEYS)
        )
        bounds = group_offsets[
            chunk_offsets(
                np.diff(unpack(rows["windows"])[1][group_offsets]), _SORT_BATCH_SIZE
            )
        ]
        yield from (rows[start:end] for start, end in pairwise(bounds[:-1]))
        carryover = [rows[bounds[-2] :]]
    yield from carryover


def _remove_spans(batch: pa.RecordBatch):
    data, offsets = unpack(batch["text"])
    row_indices = offsets_to_row_indices(
        sizes_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        np.sort(row_indices << 32 | field.to_numpy())
        for field in batch["spans"].flatten().flatten()
    )
    # Merge overlapping spans: with starts and ends sorted separately, a gap is a start beyond the previous end.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    row_indices, starts, ends = (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]] & 0xFFFFFFFF,
        ends[is_boundary[1:]] & 0xFFFFFFFF,
    )

    span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "kept": pack(
            np.delete(data, ranges(offsets[row_indices] + starts, ends - starts)),
            offsets - cumulative_removed,
        ),
    }
