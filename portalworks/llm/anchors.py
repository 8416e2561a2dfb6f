"""Find candidate duplicate windows in a corpus without shuffling any text.

A window's anchor is its minimizer: the minimum hash of its n-grams. Identical windows have the same
anchor, and adjacent windows usually do too, so a run of windows is encoded as one small entry. Entries
are packed and shuffled to the task that owns their anchor range, which keeps those with a repeated anchor.
An anchor that is hot within a batch sends only its total to that task, so repeated passages don't cause skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.llm.arrays import ngram_hashes, pack, ranges, run_offsets, unpack
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import map_groups, map_batches

# Bytes of input text per anchor range, which gives each range about half a million runs.
TEXT_BYTES_PER_RANGE = 16 << 20
# Capped so that a window's offset within its run fits in a byte.
MAX_RUN_LENGTH = 256
_DENSE_RUN_THRESHOLD = 4
_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_ENTRY_DTYPES = {
    "anchor": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "size": np.int32,
}
# The ``start`` value marking an entry as a hot anchor's total rather than a run.
_TOTAL_SENTINEL = -1


def find_shared_runs(
    texts: DataFrame, window_length: int, windows_per_salt: int, scratch: Scratch
) -> DataFrame:
    """Return the runs of ``size`` windows whose ``anchor`` occurs more than once, with the ``salts`` count it needs."""
    n_ranges = (
        1
        + texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        // TEXT_BYTES_PER_RANGE
    )

    def filter_shared_runs(packed_runs: pa.Table):
        entries = {
            name: unpack(packed_runs[name], dtype)[0]
            for name, dtype in _ENTRY_DTYPES.items()
        }
        if packed_runs["range"][0].as_py() < 0:
            return entries | {"salts": pa.nulls(len(entries["anchor"]))}
        codes = _factorize(entries["anchor"])
        is_total = entries["start"] == _TOTAL_SENTINEL
        keep_mask = (np.bincount(codes)[codes] > 1) & ~is_total
        keep_mask[
            np.flatnonzero(is_total)[np.unique(codes[is_total], return_index=True)[1]]
        ] = True
        salts = np.ceil(np.bincount(codes, entries["size"]) / windows_per_salt).astype(
            np.int64
        )
        return {name: values[keep_mask] for name, values in entries.items()} | {
            "salts": salts[codes[keep_mask]]
        }

    schema = f"range LONG, {', '.join(f'{name} BINARY' for name in _ENTRY_DTYPES)}"
    packed_runs = map_batches(
        texts, lambda batch: _pack_runs(batch, window_length, n_ranges), schema
    )
    schema = "anchor LONG, doc_id LONG, start INT, size INT, salts LONG"
    candidates = scratch.table(
        map_groups(packed_runs, ["range"], filter_shared_runs, schema)
    )
    totals = candidates.filter(f"start = {_TOTAL_SENTINEL}").select("anchor", "salts")
    hot_runs = candidates.filter("salts IS NULL").drop("salts").join(totals, "anchor")
    return candidates.filter(
        f"salts IS NOT NULL AND start != {_TOTAL_SENTINEL}"
    ).unionByName(hot_runs)


def _pack_runs(batch: pa.RecordBatch, window_length: int, n_ranges: int):
    """Pack runs into one row per anchor range, plus one with a batch-specific negative key for hot-anchor runs."""
    data, offsets = unpack(batch["text"])
    chunks = (
        _find_anchored_runs(data, offsets, chunk_start, window_length)
        for chunk_start in range(0, len(data) + 1, _WINDOW_BATCH_SIZE)
    )
    rows, start, size, anchor, anchor_repeats = map(np.concatenate, zip(*chunks))
    doc_ids = batch["doc_id"].to_numpy()
    codes = _factorize(anchor)
    is_hot = anchor_repeats | (np.bincount(codes)[codes] >= _DENSE_RUN_THRESHOLD)
    hot_anchors, hot_codes = np.unique(anchor[is_hot], return_inverse=True)
    entries = {
        "anchor": np.append(anchor, hot_anchors),
        "doc_id": np.append(doc_ids[rows], np.zeros_like(hot_anchors)),
        "start": np.append(start, np.full_like(hot_anchors, _TOTAL_SENTINEL)),
        "size": np.append(size, np.bincount(hot_codes, size[is_hot])),
    }
    range_ids = np.append(
        np.where(is_hot, -1 - doc_ids[0] % 2**62, anchor % n_ranges),
        hot_anchors % n_ranges,
    )
    order = np.argsort(range_ids, kind="stable")
    bounds = run_offsets(range_ids[order])
    packed = {
        name: pack(entries[name][order].astype(dtype), bounds)
        for name, dtype in _ENTRY_DTYPES.items()
    }
    return packed | {"range": range_ids[order[bounds[:-1]]]}


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, window_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, size and anchor of each run in a chunk, and whether the anchor repeats within the run."""
    ngram_length = max(1, window_length // 3)
    hashes = ngram_hashes(
        data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window_length - 1],
        ngram_length,
    )
    # Store the position in the low bits, so the sliding minimum also locates the leftmost minimum hash.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_length - ngram_length + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    positions = (minima & _POSITION_MASK).view(np.int64)
    anchors = hashes[positions].view(np.int64)

    # Also split runs where a document's windows begin or end, so windows spanning two documents can be dropped.
    doc_bounds = np.concatenate([offsets, offsets - window_length + 1]) - chunk_start
    bounds = _split_long_runs(
        np.union1d(
            run_offsets(anchors),
            doc_bounds[(doc_bounds > 0) & (doc_bounds < len(anchors))],
        )
    )
    starts, ends = bounds[:-1], bounds[1:]
    rows = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
    within_doc = chunk_start + starts + window_length <= offsets[rows + 1]
    rows = rows[within_doc]
    starts = starts[within_doc]
    ends = ends[within_doc]
    return (
        rows,
        chunk_start + starts - offsets[rows],
        ends - starts,
        anchors[starts],
        positions[starts] != positions[ends - 1],
    )


def _split_long_runs(bounds: np.ndarray) -> np.ndarray:
    n_splits = -(-np.diff(bounds) // MAX_RUN_LENGTH)
    return np.append(
        np.repeat(bounds[:-1], n_splits) + ranges(0, n_splits) * MAX_RUN_LENGTH,
        bounds[-1],
    )
