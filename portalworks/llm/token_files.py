"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each shard stores documents in ascending id order, in three files of little-endian integers:

- ``NAME.bin``: token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``NAME.idx``: each document's start offset in ``NAME.bin``, followed by the final end offset, as uint64;
- ``NAME.doc``: document ids, as int64.

The manifest records each shard's ``base``, the total number of tokens in all preceding shards.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portalworks.files import Folder
from portalworks.llm import shards
from portalworks.llm.arrays import chunk_offsets, pack
from portalworks.llm.corpus import select_unique_texts
from portalworks.llm.tasks import SLICE_BYTES, map_partitions, split_batches
from portalworks.llm.tokenizing import SharedTokenizer

TOKENS_PER_SHARD = 1 << 29
_MANIFEST_SCHEMA = (
    "name STRING, dtype STRING, first_doc_id LONG, n_docs LONG, n_tokens LONG"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    path: str,
    *,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize all documents and write them to a new directory in ascending id order.

    Each task writes one range of ids. Offsets are relative to their shard, so tasks run independently;
    the base offsets are a prefix sum over the manifest, which has one row per shard.
    An empty or null text is encoded as just the end id, rows with a null id are dropped, duplicate ids
    are written once, and empty input produces an empty manifest.
    """
    uri = Folder(docs.sparkSession, path).uri
    dtype = "<u2" if tokenizer.greatest_id < 1 << 16 else "<u4"

    def write_shard(
        first_batch: pa.RecordBatch, remaining_batches: Iterator[pa.RecordBatch]
    ):
        name = shards.new_shard_name()
        n_docs = 0
        n_tokens = 0
        with ExitStack() as stack:
            token_file, index_file, doc_id_file = (
                stack.enter_context(shards.create_shard(f"{uri}/{name}.{extension}"))
                for extension in ("bin", "idx", "doc")
            )
            index_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], remaining_batches):
                ids, offsets = tokenizer.encode(batch["text"])
                token_file.write(ids.astype(dtype))
                index_file.write((n_tokens + offsets[1:]).astype("<u8"))
                doc_id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
                if n_tokens >= tokens_per_shard:
                    break
        first_doc_id = first_batch["doc_id"][:1]
        return {
            "name": [name],
            "dtype": [dtype],
            "first_doc_id": first_doc_id,
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }

    def write_partition(batches: Iterator[pa.RecordBatch]):
        remaining_batches = split_batches(batches, tokenizer.SLICE_BYTES)
        return (
            write_shard(first_batch, remaining_batches)
            for first_batch in remaining_batches
        )

    manifest = map_partitions(
        select_unique_texts(docs).orderBy("doc_id"), write_partition, _MANIFEST_SCHEMA
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    shards.write_manifest(manifest.withColumn("base", base_offset), uri)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and token ``ids`` widened to 32 bits."""
    uri = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{uri}/{entry['name']}", entry["dtype"])
            for start_doc, end_doc in pairwise(
                chunk_offsets(np.diff(shard.offsets), SLICE_BYTES // 4)
            ):
                offsets = shard.offsets[start_doc : end_doc + 1]
                yield {
                    "doc_id": shard.doc_ids[start_doc:end_doc],
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(
                        shard.tokens(start_doc, end_doc).astype("<u4"),
                        offsets - offsets[0],
                    ),
                }

    manifest = shards.distribute_shards(shards.read_manifest(spark, uri))
    return map_partitions(
        manifest, read_partition, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


class TokenShard:
    """Random-access reader for the documents of one shard. ``uri`` is the shard's path without a file extension."""

    def __init__(self, uri: str, dtype: str) -> None:
        self._dtype = np.dtype(dtype)
        self._tokens = shards.open_shard(f"{uri}.bin")
        self.offsets = np.frombuffer(
            shards.open_shard(f"{uri}.idx").read_buffer(), "<i8"
        )
        self.doc_ids = np.frombuffer(
            shards.open_shard(f"{uri}.doc").read_buffer(), "<i8"
        )
        if (
            len(self.offsets) != len(self.doc_ids) + 1
            or self.offsets[-1] * self._dtype.itemsize != self._tokens.size()
        ):
            raise ValueError(f"The files of {uri} don't agree in length.")

    def tokens(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at indices ``[start_doc, end_doc)``, as a view if memory-mapped."""
        start_byte, end_byte = (
            int(self.offsets[index]) * self._dtype.itemsize
            for index in (start_doc, end_doc)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._dtype
        )
