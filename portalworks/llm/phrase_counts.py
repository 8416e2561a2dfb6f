"""Exact counts of all frequent phrases in a corpus, by language.

Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, and then into
words at spaces and tabs. A phrase is a sequence of consecutive words within one segment.

Unigrams and bigrams are counted first. A longer phrase can be frequent only if all its bigrams are, so a
second pass counts only phrases whose bigrams are in a bitmap of the frequent ones. False positives cost
time but don't affect the counts. Tasks pre-aggregate their phrases and pack them into one row per bucket, so
the most common phrase takes no more shuffle space than one that occurs once in each slice of text.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from portalworks.frames import summarise
from portalworks.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    run_offsets,
    unpack,
)
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import map_groups, map_partitions, map_batches, split_batches
from portalworks.llm.words import hash_words

# Segment delimiters, and delimiters that only end a word.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"
# Bitmap size per frequent bigram, capped at 32 MB in total.
_BITS_PER_PAIR, _MOST_BITS = 32, 1 << 28
_SLICE_BYTES = 4 << 20

_LETTER, _WORD_END, _PIECE_END = range(3)
_BYTE_FLAGS = np.uint8(
    [
        _PIECE_END * (byte in PIECE_ENDS) + _WORD_END * (byte in WORD_ENDS)
        for byte in range(256)
    ]
)


class _Tokens(NamedTuple):
    """Words encoded as ``codes`` into ``vocabulary``. ``joined`` marks words in the same segment as the next word."""

    vocabulary: pa.Array
    codes: np.ndarray
    joined: np.ndarray


def find_frequent_phrases(
    texts: DataFrame,
    scratch: Scratch,
    least_count: int,
    max_words: int,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` words whose ``count`` is at least ``least_count``.

    Every word in a phrase has a trailing space. The count of the empty phrase is the total word count.
    Phrases are hashed into one bucket per ``bucket_bytes`` of text, and each bucket is aggregated by one task.
    """
    total_bytes = (
        summarise(texts, size="coalesce(sum(octet_length(text)), 0)").first().size
    )
    buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    short_phrases = scratch.table(
        _count_phrases(texts, range(3), None, buckets, least_count)
    )
    if max_words <= 2:
        return short_phrases
    bigram_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_bigram_bitmap(short_phrases.filter("length = 2"))
    )
    return short_phrases.union(
        scratch.table(
            _count_phrases(
                texts, range(3, max_words + 1), bigram_bitmap, buckets, least_count
            )
        )
    )


def _count_phrases(
    texts: DataFrame,
    lengths: range,
    bigram_bitmap: Broadcast | None,
    buckets: int,
    least_count: int,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]):
        for lang, lang_texts in _split_by_language(batches):
            tokens = _tokens(lang_texts)
            hashes = _word_hashes(tokens.vocabulary, pa.array([lang]))
            if bigram_bitmap:
                tokens = _split_at_rare_bigrams(tokens, hashes, bigram_bitmap.value)
            for words, counts in _count_distinct_phrases(tokens, lengths):
                partial_counts = _packs(
                    tokens.vocabulary, hashes, words, counts, buckets
                )
                num_rows = len(partial_counts["bucket"])
                yield {
                    "lang": pa.repeat(lang, num_rows),
                    "length": np.full(num_rows, len(words)),
                } | partial_counts

    def merge_counts(partial_counts: pa.Table):
        counts, offsets = unpack(partial_counts["counts"], np.uint32)
        langs = partial_counts["lang"].combine_chunks().dictionary_encode()
        row_indices = offsets_to_row_indices(offsets)
        phrases = (
            pc.split_pattern(partial_counts["phrases"], "\n")
            .combine_chunks()
            .flatten()
            .dictionary_encode()
        )
        keys = (
            phrases.indices.to_numpy()
            + len(phrases.dictionary)
            * langs.indices.to_numpy().astype(np.int64)[row_indices]
        )
        order = np.argsort(keys)
        starts = run_offsets(keys[order])[:-1]
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        frequent_indices = order[starts[totals >= least_count]]
        return {
            "lang": partial_counts["lang"].take(row_indices[frequent_indices]),
            "phrase": phrases.take(frequent_indices).dictionary_decode(),
            "length": partial_counts["length"].take(row_indices[frequent_indices]),
            "count": totals[totals >= least_count],
        }

    schema = "lang STRING, length INT, bucket LONG, phrases STRING, counts BINARY"
    partial_counts = map_partitions(
        texts.select("lang", "text"), count_partition, schema
    )
    return map_groups(
        partial_counts,
        ["bucket"],
        merge_counts,
        "lang STRING, phrase STRING, length INT, count LONG",
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(lang, texts)`` slices that each contain a single language."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(langs, kind="stable")
        for row_indices in np.split(order, run_offsets(langs[order])[1:-1]):
            for lang_batch in split_batches([batch.take(row_indices)], _SLICE_BYTES):
                yield lang_batch["lang"][0].as_py(), lang_batch["text"]


def _tokens(texts: pa.Array) -> _Tokens:
    data, offsets = unpack(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], PIECE_ENDS[0])
    byte_flags = _BYTE_FLAGS[data]
    is_letter = byte_flags == _LETTER
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    words = (
        pack(data[is_letter], sizes_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_flags == _PIECE_END))
    ] = True
    return _Tokens(words.dictionary, words.indices.to_numpy(), ~is_segment_start[1:])


def _count_distinct_phrases(
    tokens: _Tokens, lengths: range
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For each length that occurs, yield the distinct phrases (one code array per word position) and their counts."""
    starts = np.arange(len(tokens.codes))
    prefixes = np.zeros(len(tokens.codes), np.int64)
    words, counts = [], np.array([len(starts)])
    for length in range(lengths.stop):
        if length > 1:
            can_extend = tokens.joined[starts + length - 2]
            starts = starts[can_extend]
            prefixes = prefixes[can_extend]
            keys = prefixes * len(tokens.vocabulary) + tokens.codes[starts + length - 1]
            unique_keys, prefixes, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            prefix_ids, last_codes = np.divmod(unique_keys, len(tokens.vocabulary))
            words = [*(codes[prefix_ids] for codes in words), last_codes]
        elif length == 1:
            prefixes = tokens.codes.astype(np.int64)
            counts = np.bincount(tokens.codes)
            words = [np.arange(len(tokens.vocabulary))]
        if not len(starts):
            return
        if length in lengths:
            yield words, counts


def _word_hashes(words: pa.Array, langs: pa.Array) -> np.ndarray:
    return hash_words(words) ^ hash_words(langs)


def _phrase_hashes(word_hashes: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(1, np.uint64)
    for next_hashes in word_hashes:
        hashes = splitmix64(hashes + next_hashes)
    return hashes


def _packs(
    vocabulary: pa.Array,
    hashes: np.ndarray,
    words: list[np.ndarray],
    counts: np.ndarray,
    buckets: int,
):
    """Return one row per non-empty hash ``bucket``, with its newline-delimited phrases and their packed counts."""
    bucket_ids = (_phrase_hashes([hashes[codes] for codes in words]) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    decoded_words = (vocabulary.take(codes[order]) for codes in words)
    phrases = pc.binary_join_element_wise(
        *decoded_words, pa.repeat("", len(order)), " "
    )
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "phrases": pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n"),
        "counts": pack(counts[order].astype(np.uint32), offsets),
    }


def _build_bigram_bitmap(pairs: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit cells with one bit set for each bigram's hash."""
    num_cells = 1 + min(_BITS_PER_PAIR * pairs.count(), _MOST_BITS) // 64

    def compute_bit_masks(batch: pa.RecordBatch):
        words = pc.split_pattern(batch["phrase"], " ")
        hashes = _phrase_hashes(
            [
                _word_hashes(pc.list_element(words, index), batch["lang"])
                for index in range(2)
            ]
        )
        return {
            "cell": (hashes >> 6) % num_cells,
            "bits": (np.uint64(1) << (hashes & 63)).view(np.int64),
        }

    bit_masks = map_batches(
        pairs.select("lang", "phrase"), compute_bit_masks, "cell INT, bits LONG"
    )
    nonzero_cells = summarise(bit_masks, "cell", bits="bit_or(bits)").toArrow()
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _split_at_rare_bigrams(
    tokens: _Tokens, word_hashes: np.ndarray, bigram_bitmap: np.ndarray
) -> _Tokens:
    token_hashes = word_hashes[tokens.codes]
    hashes = _phrase_hashes([token_hashes, np.roll(token_hashes, -1)])
    may_be_frequent = (
        bigram_bitmap[(hashes >> 6) % len(bigram_bitmap)] >> (hashes & 63)
    ) & 1
    return tokens._replace(joined=tokens.joined & may_be_frequent.astype(bool))
