"""TF-IDF weights for word shingles, using corpus-wide document frequencies.

There are about as many distinct shingles as words, so the frequency table is too large to broadcast.
Instead, texts are stored in small blocks. Each block pre-aggregates its shingle counts, shuffles them
by hash range, and gets back global counts only for the few shingles that occur in more than one text.
This limits skew: a shingle that occurs in a third of all texts costs just one entry per block.

A large cluster of near-duplicates would inflate the frequencies of its own shingles, lowering the similarity
between its members. Texts that a coarse MinHash pass flags as likely duplicates are therefore not counted.
"""

from collections.abc import Callable, Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portalworks.frames import summarise
from portalworks.llm.arrays import (
    ngram_hashes,
    splitmix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    run_offsets,
    unpack,
)
from portalworks.llm.corpus import broadcast_if_small
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_batches,
)
from portalworks.llm.words import hash_words, split_words

# Bytes of input text per hash range. For prose, this is under a million shingles.
TEXT_BYTES_PER_RANGE = 4 << 20
_BLOCK_BYTES = 4 << 20
# Two texts collide in some LSH band with probability 0.98 at a Jaccard similarity of 0.8, and 0.06 at 0.3.
_ROUGH_BANDS, _ROUGH_ROWS = 8, 4


class WeightedText(NamedTuple):
    """A text's sorted distinct ``shingles``, their ``weights``, and a mask of those ``shared`` with other texts."""

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def map_weighted_texts(
    texts: DataFrame,
    shingle_size: int,
    func: Callable[[Iterator[WeightedText]], Columns],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``func`` to each block of texts, with shingle weights ``tf * (1 + ln((1 + n_texts) / (1 + doc_freq)))``.

    Texts returned by ``find_likely_duplicates`` are excluded from ``n_texts`` and ``doc_freq``,
    but ``doc_freq`` is always at least 1.
    """

    def assign_block(batch: pa.RecordBatch):
        block_ids = pa.repeat(batch["doc_id"][0], len(batch))
        return dict(
            zip(batch.column_names, batch.columns),
            block=block_ids,
            size=pc.binary_length(batch["text"]),
        )

    duplicates = broadcast_if_small(
        find_likely_duplicates(texts, shingle_size, scratch).selectExpr(
            "doc_id", "TRUE AS is_later"
        )
    )
    flagged_texts = texts.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "text", "is_later IS NULL AS counted"
    )
    block_schema = "block LONG, doc_id LONG, text STRING, counted BOOLEAN, size LONG"
    blocks = scratch.table(
        map_batches(flagged_texts, assign_block, block_schema, _BLOCK_BYTES)
    )
    n_texts, total_bytes = blocks.selectExpr(
        "count_if(counted)", "coalesce(sum(size), 0)"
    ).first()
    frequencies = scratch.table(
        _count_shared_shingles(
            blocks, shingle_size, 1 + total_bytes // TEXT_BYTES_PER_RANGE
        )
    )

    def compute_weights(
        block: pa.Table, block_freqs: pa.Table
    ) -> Iterator[WeightedText]:
        shared_shingles, first_indices = np.unique(
            unpack(block_freqs["shingles"], np.uint64)[0], return_index=True
        )
        # Append a sentinel so that searchsorted never returns an out-of-bounds index.
        shared_shingles = np.append(shared_shingles, np.uint64(2**64 - 1))
        counts = np.append(unpack(block_freqs["counts"], np.int64)[0][first_indices], 1)
        for doc_id, (shingles, tf) in zip(
            block["doc_id"].to_pylist(), shingle_sets(block["text"], shingle_size)
        ):
            indices = np.searchsorted(shared_shingles, shingles)
            is_shared = shared_shingles[indices] == shingles
            doc_freq = np.maximum(1, counts[indices] * is_shared)
            yield WeightedText(
                doc_id,
                shingles,
                tf * (1 + np.log((1 + n_texts) / (1 + doc_freq))),
                is_shared,
            )

    return map_cogroups(
        blocks,
        frequencies,
        "block",
        lambda block, block_freqs: func(compute_weights(block, block_freqs)),
        schema,
    )


def find_likely_duplicates(
    texts: DataFrame, shingle_size: int, scratch: Scratch
) -> DataFrame:
    """Return the ``doc_id`` of each text that shares an unweighted MinHash band with a text with a smaller id.

    Each MinHash value is the text's first shingle hash at or after a fixed point on the hash ring.
    """
    signature_size = _ROUGH_BANDS * _ROUGH_ROWS
    ring_points = np.arange(signature_size, dtype=np.uint64) * (2**64 // signature_size)

    def compute_lsh_buckets(batch: pa.RecordBatch):
        doc_shingles = shingle_sets(batch["text"], shingle_size)
        signatures = np.stack(
            [
                shingles.take(np.searchsorted(shingles, ring_points), mode="wrap")
                for shingles, _ in doc_shingles
            ]
        )
        buckets = (
            splitmix64(signatures + ring_points)
            .reshape(-1, _ROUGH_ROWS, _ROUGH_BANDS)
            .sum(axis=1)
            .view(np.int64)
        )
        offsets = sizes_to_offsets(np.full(len(batch), _ROUGH_BANDS))
        return {
            "doc_id": batch["doc_id"],
            "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
        }

    sketches = scratch.table(
        map_batches(
            texts, compute_lsh_buckets, "doc_id LONG, buckets ARRAY<LONG>", _BLOCK_BYTES
        )
    )
    doc_buckets = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = scratch.table(
        summarise(doc_buckets, "bucket", first="min(doc_id)", size="count(*)").filter(
            "size > 1"
        )
    )
    return scratch.table(
        doc_buckets.join(shared_buckets, "bucket")
        .filter("doc_id != first")
        .select("doc_id")
        .distinct()
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct shingle hashes of each text, along with their term frequencies.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words is one shingle.
    """
    vocabulary, codes, offsets = split_words(
        pc.utf8_lower(pa.chunked_array(texts).combine_chunks())
    )
    # Pad each text with zeros so that short texts still produce a full shingle.
    hashes = ngram_hashes(
        np.insert(
            hash_words(vocabulary)[codes], np.repeat(offsets[1:], shingle_size), 0
        ),
        shingle_size,
    )
    for start, end in pairwise(
        (offsets + shingle_size * np.arange(len(offsets))).tolist()
    ):
        shingles = np.sort(hashes[start : max(start + 1, end - 2 * shingle_size + 1)])
        run_bounds = run_offsets(shingles)
        yield shingles[run_bounds[:-1]], np.diff(run_bounds)


def _count_shared_shingles(
    blocks: DataFrame, shingle_size: int, n_ranges: int
) -> DataFrame:
    """Return each block's ``shingles`` that occur in multiple texts, with their ``counts`` over ``counted`` texts."""

    def count_per_block(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["block"].to_numpy())):
                doc_shingles = [
                    shingles
                    for shingles, _ in shingle_sets(
                        batch["text"][start:end], shingle_size
                    )
                ]
                shingles, doc_counts = np.unique(
                    np.concatenate(doc_shingles), return_counts=True
                )
                excluded = np.concatenate(
                    [
                        shingles[:0],
                        *compress(
                            doc_shingles, ~batch["counted"][start:end].to_numpy(False)
                        ),
                    ]
                )
                included_counts = doc_counts - np.bincount(
                    np.searchsorted(shingles, excluded), minlength=len(shingles)
                )
                # The lowest bit flags shingles that occur in multiple texts within this block.
                encoded_counts = 2 * included_counts + (doc_counts > 1)
                range_ids = (shingles >> 32) * n_ranges >> 32
                offsets = run_offsets(range_ids)
                yield {
                    "range": range_ids[offsets[:-1]],
                    "block": pa.repeat(batch["block"][start], len(offsets) - 1),
                    "shingles": pack(shingles, offsets),
                    "counts": pack(encoded_counts.astype(np.int32), offsets),
                }

    def merge_counts(partial_counts: pa.Table):
        shingles, offsets = unpack(partial_counts["shingles"], np.uint64)
        shingle_codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        encoded_counts = unpack(partial_counts["counts"], np.int32)[0]
        counts = np.bincount(shingle_codes, encoded_counts >> 1).astype(np.int64)[
            shingle_codes
        ]
        shared_indices = np.flatnonzero(
            (np.bincount(shingle_codes, 1 + (encoded_counts & 1)) > 1)[shingle_codes]
        )
        row_indices = offsets_to_row_indices(offsets)[shared_indices]
        offsets = run_offsets(row_indices)
        return {
            "block": partial_counts["block"].take(row_indices[offsets[:-1]]),
            "shingles": pack(shingles[shared_indices], offsets),
            "counts": pack(counts[shared_indices], offsets),
        }

    schema = "block LONG, shingles BINARY, counts BINARY"
    partial_counts = map_partitions(
        blocks.select("block", "text", "counted"),
        count_per_block,
        f"range LONG, {schema}",
    )
    return map_groups(partial_counts, ["range"], merge_counts, schema)
