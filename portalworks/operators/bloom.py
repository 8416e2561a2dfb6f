"""A Bloom filter made of built-in expressions, for key sets that are too large to broadcast.

A key sets four bits of one 64-bit word. The words are stored in pages, so that a broadcast holds
little but the bits, and testing a row is one hash and one lookup in generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.sql import quote_column_list, quoted

MAX_FILTER_BYTES = 64 << 20
# With so many keys in a word, one absent key in two hundred passes.
_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 1024


def bloom_filter_rows(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """All rows whose key occurs in ``keys``, and a few others. The rows are not shuffled.

    The filter never exceeds ``MOST_FILTER_BYTES``; beyond 33 million keys it only lets more others pass.
    """
    wanted = math.ceil(key_count / _KEYS_PER_WORD / _WORDS_PER_PAGE)
    words = (
        max(1, min(wanted, MAX_FILTER_BYTES // 8 // _WORDS_PER_PAGE)) * _WORDS_PER_PAGE
    )
    word = f"pmod(shiftrightunsigned(_hash, 24), {words})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )

    # Equal values of different types have different hashes.
    alike = ", ".join(
        f"try_cast({quoted(name)} AS {rows.schema[name].dataType.simpleString()})"
        for name in on
    )
    marks = select_with_aliases(
        select_with_aliases(keys, _hash=f"xxhash64({alike})"), word=word, bits=bits
    )
    blank = rows.sparkSession.range(words).selectExpr("id AS word", "0L AS bits")
    filled = with_columns(
        summarise(marks.union(blank), "word", bits="bit_or(bits)"),
        _page=f"word DIV {_WORDS_PER_PAGE}",
    )
    pages = summarise(
        filled, "_page", _words="sort_array(collect_list(struct(word, bits))).bits"
    )
    passes = f"_page = {word} DIV {_WORDS_PER_PAGE} AND (({bits}) & ~_words[int({word} % {_WORDS_PER_PAGE})]) = 0"
    hashed = with_columns(rows, _hash=f"xxhash64({quote_column_list(on)})")
    return hashed.join(F.broadcast(pages), F.expr(passes), "left_semi").drop("_hash")
