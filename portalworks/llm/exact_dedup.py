"""Exact deduplication that shuffles only candidate duplicates.

The first pass over the text hashes builds a Bloom filter of the bits that were set more than once.
The second pass probes it: a hash with any bit missing is guaranteed to be unique and skips the shuffle.
The remaining rows are grouped by their full SHA-256 digest, so false positives do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import summarise, union_all
from portalworks.llm.arrays import pack, run_offsets, unpack
from portalworks.llm.corpus import select_unique_texts, exclude_documents
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.tasks import map_groups, map_partitions, map_batches, split_batches
from portalworks.session import run_in_parallel

BITS_PER_DOCUMENT = 16
BITS_PER_HASH = 6
MAX_FILTER_BYTES = 64 << 20
_SEGMENT_WORDS = 1 << 14
# Capped because each builder task shuffles two full-size filters to the merge stage.
_MAX_BUILDER_TASKS = 16


def find_exact_duplicates(
    docs: DataFrame, *, most_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    Each group keeps the document with the longest original text, breaking ties by smallest id.
    Rows with a null id are dropped and duplicate ids are counted once.

    If the corpus needs a filter larger than ``most_filter_bytes``, the hashes are partitioned into
    shards with one filter each, which keeps the false positive rate near 0.4% at any scale.
    """
    texts = select_unique_texts(docs)
    filter_bytes = max(8, texts.count() * BITS_PER_DOCUMENT // 8)
    n_shards = math.ceil(filter_bytes / most_filter_bytes)
    words = math.ceil(filter_bytes / n_shards / 8)
    digests = texts.select(
        "doc_id",
        F.length("text").alias("length"),
        F.unhex(F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""), 256)).alias(
            "digest"
        ),
    ).withColumn("shard", F.pmod(F.hash("digest"), F.lit(n_shards)))
    with Scratch(docs.sparkSession) as scratch:
        digests = scratch.table(digests, "shard")
        shard_jobs = (
            partial(screen, digests.filter(F.col("shard") == shard), words)
            for shard in range(n_shards)
        )
        flagged = union_all(run_in_parallel(docs.sparkSession, *shard_jobs, at_once=4))

    unique = flagged.filter("NOT suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    candidates = flagged.filter("suspect")
    # Materialize before the join so that Spark can split the skewed partition of a very large group.
    groups = stored(
        summarise(
            candidates,
            "digest",
            keep_id="min(struct(-length, doc_id)).doc_id",
            group_size="count(*)",
        )
    )
    return unique.unionByName(candidates.join(groups, "digest")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, preserving all columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def screen(digests: DataFrame, words: int) -> DataFrame:
    """Build and probe a Bloom filter of ``words`` 64-bit words, flagging candidate duplicates as ``suspect``."""
    filter_broadcast = digests.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(digests, words)
    )

    def probe_filter(batch: pa.RecordBatch):
        word_idx, mask = _filter_bits(batch["digest"], words)
        return dict(
            zip(batch.column_names, batch.columns),
            suspect=filter_broadcast.value[word_idx] & mask == mask,
        )

    rows = digests.select("doc_id", "length", "digest")
    flagged = stored(
        map_batches(
            rows,
            probe_filter,
            "doc_id LONG, length INT, digest BINARY, suspect BOOLEAN",
        )
    )
    filter_broadcast.destroy()
    return flagged


def _build_duplicate_filter(digests: DataFrame, words: int) -> np.ndarray:
    """Return a filter of the bits set by two or more rows, built per partition and then merged by segment."""
    segment_bounds = np.append(np.arange(0, words, _SEGMENT_WORDS), words)

    def build_partial_filters(batches: Iterator[pa.RecordBatch]):
        seen_once, seen_twice = np.zeros((2, words), np.uint64)
        for batch in split_batches(batches):
            _insert_into_filters(
                seen_once, seen_twice, *_filter_bits(batch["digest"], words)
            )
        yield {
            "segment": np.arange(len(segment_bounds) - 1),
            "once": pack(seen_once, segment_bounds),
            "twice": pack(seen_twice, segment_bounds),
        }

    def merge_segment(partials: pa.Table):
        seen_once, seen_twice = (
            unpack(partials[name], np.uint64)[0].reshape(len(partials), -1)
            for name in ("once", "twice")
        )
        overlaps = seen_once[1:] & np.bitwise_or.accumulate(seen_once)[:-1]
        return {
            "segment": partials["segment"][:1],
            "bits": [np.bitwise_or.reduce([*seen_twice, *overlaps]).tobytes()],
        }

    hashes = digests.select("digest").coalesce(_MAX_BUILDER_TASKS)
    partial_filters = map_partitions(
        hashes, build_partial_filters, "segment INT, once BINARY, twice BINARY"
    )
    duplicate_filter = np.zeros(words, np.uint64)
    for segment, bits in map_groups(
        partial_filters, ["segment"], merge_segment, "segment INT, bits BINARY"
    ).collect():
        duplicate_filter[segment_bounds[segment] : segment_bounds[segment + 1]] = (
            np.frombuffer(bits, np.uint64)
        )
    return duplicate_filter


def _insert_into_filters(
    seen_once: np.ndarray,
    seen_twice: np.ndarray,
    word_idx: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Insert a batch into both filters in place.

    Every bit is set in ``seen_once``. It is also set in ``seen_twice`` if an earlier batch or an identical
    entry in this batch already set it.
    """
    order = np.lexsort((mask, word_idx))
    word_idx, mask = word_idx[order], mask[order]
    repeated_bits = mask.copy()
    run_starts = run_offsets(word_idx, mask)[:-1]
    repeated_bits[run_starts] &= seen_once[word_idx[run_starts]]
    np.bitwise_or.at(seen_twice, word_idx, repeated_bits)
    np.bitwise_or.at(seen_once, word_idx, mask)


def _filter_bits(digests: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's word index and bit mask. All its bits share a word, so a probe is one memory read."""
    digest_words = unpack(digests, np.uint64)[0].reshape(-1, 4)
    bit_positions = (
        digest_words[:, 1, None] >> (6 * np.arange(BITS_PER_HASH, dtype=np.uint64))
    ) & 63
    return digest_words[:, 0] % words, np.bitwise_or.reduce(
        np.uint64(1) << bit_positions, axis=1
    )
