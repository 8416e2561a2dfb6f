"""Best-fit packing of documents into training sequences, without splitting any document that fits in one."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalworks.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    ranges,
)
from portalworks.llm.bin_plans import Bins, plan_bins
from portalworks.llm.corpus import select_unique_texts
from portalworks.llm.scratch import stored
from portalworks.llm.tasks import map_batches
from portalworks.llm.tokenizing import SharedTokenizer

# PIECES_PER_SALT full-length chunks take a few hundred megabytes, including their token ids.
LEAST_SALTS, PIECES_PER_SALT = 32, 50_000
_SLOT_SCHEMA = "length LONG, first_rank LONG, places LONG, each LONG, first_sequence LONG, first_offset LONG, fixed BOOLEAN"


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = 2048,
    *,
    with_ids: bool = True,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Assign each document chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Returns the columns of ``chunk_documents``, these two, and ``fixed``, which is true if the dominance
    reduction chose the sequence. If ``with_ids`` is false, the token ids are never shuffled.

    Packing is global. Only the histogram of chunk lengths (at most ``capacity`` values) is collected
    to the driver, and the resulting plan maps the n-th chunk of each length to a slot. Chunks of equal
    length are assigned in an order that depends only on their ids. An empty or null text yields one chunk
    containing the end-of-text token. Rows with a null id are dropped and duplicate ids are deduplicated.
    """
    chunks = chunk_documents(docs, tokenizer, capacity)
    chunks = stored(chunks if with_ids else chunks.drop("ids"))
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        length_counts[length] = count
    # Safe to broadcast: the plan has only a few rows per length, regardless of the number of chunks.
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(
            list(_slots(*plan_bins(length_counts))), _SLOT_SCHEMA
        )
    )
    ranked = _rank_within_length(
        chunks, salts=max(LEAST_SALTS, math.ceil(length_counts.max() / pieces_per_salt))
    )
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < first_rank + places")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
            "fixed",
        )
    )


def chunk_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens. The last chunk may be shorter.

    ``piece`` is the zero-based chunk index and ``start`` is the chunk's token offset in the document.
    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and ``ids_crc32`` is their checksum.
    """

    def chunk_batch(batch: pa.RecordBatch):
        ids, offsets = tokenizer.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_indices = offsets_to_row_indices(sizes_to_offsets(chunk_counts))
        chunk_indices = ranges(0, chunk_counts)
        bounds = np.append(offsets[doc_indices] + chunk_indices * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(bounds),
            "ids": pack(ids.astype("<u4", copy=False), bounds),
        }

    schema = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    return map_batches(
        select_unique_texts(docs), chunk_batch, schema, tokenizer.SLICE_BYTES
    ).withColumn("ids_crc32", F.crc32("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _slots(fixed_bins: list[Bins], best_fit_bins: list[Bins]) -> Iterator[tuple]:
    """Yield the packing plan as ``_SLOT_SCHEMA`` rows that map rank ranges of each chunk length to sequences."""
    next_rank, sequence_id = Counter(), 0
    for index, group in enumerate(fixed_bins + best_fit_bins):
        offset = 0
        for length, per_bin in group.items:
            yield length, next_rank[
                length
            ], per_bin * group.number, per_bin, sequence_id, offset, index < len(
                fixed_bins
            )
            next_rank[length] += per_bin * group.number
            offset += per_bin * length
        sequence_id += group.number


def _rank_within_length(chunks: DataFrame, salts: int) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length. Salting spreads skewed lengths across tasks."""
    salted = chunks.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    base_ranks = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    return salted.join(base_ranks, ["length", "salt"]).withColumn(
        "rank", F.col("base") + row_number - 1
    )
