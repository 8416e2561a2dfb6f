"""Dictionary-encoded tokenization, so that per-word work runs once per batch rather than once per occurrence."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from portalworks.llm.arrays import sizes_to_offsets


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
