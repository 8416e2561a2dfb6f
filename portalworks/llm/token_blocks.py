"""Texts stored as dictionary-encoded blocks, for lookups against a vocabulary of any size.

Each text is tokenized once and never shuffled in raw form. Each block builds a local dictionary of its
distinct words and shuffles them packed into one row per hash range. This limits skew: a word that makes
up a third of all tokens costs just one entry per block, and nothing is broadcast.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portalworks.frames import with_columns, summarise
from portalworks.llm.arrays import sizes_to_offsets, pack, run_offsets, unpack
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    split_batches,
)
from portalworks.llm.words import TokenizedTexts, hash_words, split_words

# End-of-text marker. Words are never empty, so it cannot collide with one.
END = ""
BLOCK_BYTES = 4 << 20
# Upper limits on the input text and the vocabulary entries per hash range.
TEXT_BYTES_PER_RANGE = 8 << 20
WORDS_PER_RANGE = 1 << 19

_HASH_BITS = 31


class TokenBlock(NamedTuple):
    """The tokens of text ``i`` are ``codes[offsets[i] : offsets[i + 1]]``, as indices into ``symbols`` and ``counts``."""

    doc_ids: pa.ChunkedArray
    offsets: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray | None


class TokenBlocks:
    """Tokenized texts with unique ids. Each text becomes its ASCII-lowercased words followed by ``END``."""

    def __init__(
        self, texts: DataFrame, scratch: Scratch, vocabulary_size: int = 0
    ) -> None:
        total_bytes = (
            summarise(texts, size="coalesce(sum(octet_length(text) + 1), 0)")
            .first()
            .size
        )
        self.ranges = n_ranges = 1 + max(
            total_bytes // TEXT_BYTES_PER_RANGE, vocabulary_size // WORDS_PER_RANGE
        )
        block_bytes = BLOCK_BYTES

        def build_blocks(batches: Iterator[pa.RecordBatch]):
            for batch in split_batches(batches, block_bytes):
                yield from _build_block_rows(batch, n_ranges)

        schema = "is_text BOOLEAN, block LONG, key LONG, numbers BINARY, words STRING"
        block_rows = scratch.table(
            map_partitions(texts, build_blocks, schema), "is_text"
        )
        self._scratch = scratch
        self._texts = block_rows.filter("is_text").selectExpr(
            "block", "key AS doc_id", "numbers AS codes"
        )
        self._packs = block_rows.filter("NOT is_text").selectExpr(
            "block", "key AS range", "words", "numbers AS uses"
        )

    def vocabulary(self) -> DataFrame:
        """Return each distinct ``word`` with its ``count`` and ``draw``, the truncated hash that determines its range."""

        def count_words(packed_words: pa.Table):
            words, codes, _ = _unpack_words(packed_words)
            counts = np.bincount(
                codes, unpack(packed_words["uses"], np.uint32)[0]
            ).astype(np.int64)
            return {
                "word": words,
                "draw": _truncated_word_hashes(words),
                "count": counts,
            }

        return map_groups(
            self._packs.drop("block"),
            ["range"],
            count_words,
            "word STRING, draw INT, count LONG",
        )

    def map_blocks(
        self,
        vocabulary: DataFrame,
        fallback_symbols: Callable[[pa.Array], np.ndarray],
        func: Callable[[TokenBlock], Columns],
        schema: str,
    ) -> DataFrame:
        """Look up each word's ``symbol`` and optional ``count`` in ``vocabulary``, then apply ``func`` to each block.

        Out-of-vocabulary words have a count of 0. Words without a symbol get one from ``fallback_symbols``.
        """
        has_counts = "count" in vocabulary.columns

        def look_up_words(packed_words: pa.Table, range_vocabulary: pa.Table):
            if not len(packed_words):
                return {}
            words, codes, offsets = _unpack_words(packed_words)
            matches = range_vocabulary.drop_columns("word").take(
                pc.index_in(words, range_vocabulary["word"].combine_chunks())
            )
            symbols = pc.coalesce(
                matches["symbol"], pa.array(fallback_symbols(words), pa.int64())
            )
            counts = matches["count"].fill_null(0).to_numpy() if has_counts else None
            return {
                "block": packed_words["block"],
                "range": packed_words["range"],
                "symbols": pack(symbols.cast(pa.uint32()).to_numpy()[codes], offsets),
                "counts": (
                    pack(counts[codes], offsets)
                    if has_counts
                    else pa.nulls(len(packed_words), pa.binary())
                ),
            }

        def process_block(texts: pa.Table, lookups: pa.Table):
            codes, offsets = unpack(texts["codes"], np.uint32)
            lookups = lookups.sort_by("range")
            symbols = unpack(lookups["symbols"], np.uint32)[0].astype(np.int64)
            counts = unpack(lookups["counts"], np.int64)[0] if has_counts else None
            return func(TokenBlock(texts["doc_id"], offsets, codes, symbols, counts))

        keyed_vocabulary = with_columns(
            vocabulary,
            range=f"shiftright(draw * {self.ranges}L, {_HASH_BITS})",
            symbol="bigint(symbol)",
        )
        lookup_schema = "block LONG, range LONG, symbols BINARY, counts BINARY"
        lookups = map_cogroups(
            self._packs.drop("uses"),
            keyed_vocabulary.drop("draw"),
            "range",
            look_up_words,
            lookup_schema,
        )
        return map_cogroups(
            self._texts, self._scratch.table(lookups), "block", process_block, schema
        )


def _build_block_rows(batch: pa.RecordBatch, n_ranges: int) -> Iterator[Columns]:
    """Yield one row per text with its codes, and one row per hash range with its words and their counts."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
    codes = np.insert(codes, offsets[1:], len(vocabulary))
    offsets = offsets + np.arange(len(offsets))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([END])])
    range_ids = _truncated_word_hashes(vocabulary) * n_ranges >> _HASH_BITS
    order = np.argsort(range_ids.astype(np.min_scalar_type(n_ranges)), kind="stable")
    # Reassign codes in range order so that they are implicit in the packed words and the lookup results.
    new_codes = np.empty(len(order), np.uint32)
    range_offsets = run_offsets(range_ids[order])
    new_codes[order] = np.arange(len(order))
    joined_words = pc.binary_join(
        pa.ListArray.from_arrays(range_offsets, vocabulary.take(order)), "\n"
    )
    for is_text, keys, packed_values, words in (
        (
            True,
            batch["doc_id"],
            pack(new_codes[codes], offsets),
            pa.nulls(len(batch), pa.string()),
        ),
        (
            False,
            range_ids[order[range_offsets[:-1]]],
            pack(np.bincount(codes).astype(np.uint32)[order], range_offsets),
            joined_words,
        ),
    ):
        constant_columns = {
            "is_text": pa.repeat(is_text, len(keys)),
            "block": pa.repeat(batch["doc_id"][0], len(keys)),
        }
        yield constant_columns | {"key": keys, "numbers": packed_values, "words": words}


def _truncated_word_hashes(words: pa.Array) -> np.ndarray:
    return (hash_words(words) >> (64 - _HASH_BITS)).astype(np.int64)


def _unpack_words(packed_words: pa.Table) -> TokenizedTexts:
    word_lists = pc.split_pattern(packed_words["words"], "\n").combine_chunks()
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(word_lists.value_lengths().to_numpy()),
    )
