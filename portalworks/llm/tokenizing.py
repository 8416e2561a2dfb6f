"""Tokenization with a ``tokenizers`` library file, caching token ids so each distinct word is encoded only once."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from portalworks.llm.arrays import pack, unpack

MOST_REMEMBERED_WORDS = 1_500_000
_ENCODE_BATCH_SIZE = 256
# Letter-only words are concatenated and encoded in bulk, with this digit as a delimiter after each word.
_PLAIN_WORD, _WORD_END = r"^ ?\pL+$", "7"

_BLANK, _LINE_BREAK, _MARK, _LETTER, _WORD_START = (1 << bit for bit in range(5))
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t\n\r")] |= _BLANK
_BYTE_CLASSES[list(b"\n")] |= _LINE_BREAK
# Punctuation, excluding characters used in contractions and special token names.
_BYTE_CLASSES[list(b'.,;:!?"()#$%&*+=@~^')] |= _MARK
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= _LETTER | _WORD_START
# In UTF-8, non-ASCII whitespace starts with one of the four excluded lead bytes.
_BYTE_CLASSES[
    [byte for byte in range(0xC2, 256) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)]
] |= _WORD_START
# Contains every kind of word boundary, to detect tokenizers that merge across any of them.
_PROBE_TEXT = "It's one of the U.S. words,and  then.\n\nÉté à 12 h,\r\n\tin the.com  x.\" Ende.\nA .b,, f(x)!? of the\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer that executors can use without access to the tokenizer file."""

    # Each encode call scans the whole word cache, so pass about this much text to amortize the cost.
    SLICE_BYTES = 4 << 20

    definition: Broadcast
    end_id: int
    greatest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "SharedTokenizer":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(tokenizer.to_str()), end_id, max_token_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. The only special token added is ``end_id``, after each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class WordEncoder:
    """Encodes texts word by word with a cache, which is many times faster on natural-language text.

    The ids match whole-text encoding because texts are split only where pre-tokenizers split anyway.
    Falls back to whole-text encoding if the tokenizer is found to merge across those boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._word_end = tokenizer.encode(_WORD_END, add_special_tokens=False).ids
        probe = pa.array([_PROBE_TEXT])
        self.by_words = np.array_equal(
            self._encode_by_words(probe)[0], self._encode_each(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.by_words:
            return self._encode_by_words(texts)
        ids = self._encode_each(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pack(data, boundaries).view(pa.string()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, encoding and caching any that are not yet cached."""
        if (
            len(self._words) > MOST_REMEMBERED_WORDS
            or self._words.nbytes > 32 * MOST_REMEMBERED_WORDS
        ):
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Look up the cached words in the input, rather than the reverse, to build the smaller hash table.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_plain(words.take(plain_misses)),
                self._encode_each(words.take(other_misses)),
            ]
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(misses)]),
            ids,
        )
        return ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        joined_words = [
            _WORD_END.join([*chunk, ""])
            for chunk in batched(words.to_numpy(zero_copy_only=False), 64)
        ]
        ids = (
            self._encode_each(pa.array(joined_words, pa.string())).flatten().to_numpy()
        )
        delimiter_indices = np.flatnonzero(np.isin(ids, self._word_end))
        if len(self._word_end) != 1 or len(delimiter_indices) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
            np.delete(ids, delimiter_indices),
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode_batch = self._tokenizer.encode_batch_fast
        id_arrays = [self._ids[:0]]
        for batch in batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE):
            id_arrays.append(
                pa.array(
                    [
                        encoding.ids
                        for encoding in encode_batch(batch, add_special_tokens=False)
                    ],
                    self._ids.type,
                )
            )
        return pa.concat_arrays(id_arrays)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits fall at text boundaries, before the whitespace character that precedes a word, between
    a newline and a word, and between a letter and punctuation.
    """
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary[offsets] = True
    word_follows = (next_class & _WORD_START > 0) & ~is_boundary[1:-1]
    is_boundary[:-2] |= (prev_class & _BLANK > 0) & word_follows
    is_boundary[1:-1] |= ((prev_class & _LINE_BREAK > 0) & word_follows) | (
        (prev_class & _LETTER > 0) & (next_class & _MARK > 0)
    )
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(Tokenizer.from_str(definition))
