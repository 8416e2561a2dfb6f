"""Collocation mining: find phrases whose words occur together far more often than apart.

Counts are laid out as in disk-based language model estimation (Heafield et al., 2013): two sorted
streams, one in prefix order and one in suffix order (sorted by reversed words). Each stream interleaves
phrases of all lengths. The most recent phrase of each shorter length is a prefix of the current one,
and its extensions follow immediately after it. A single merge pass therefore gives every phrase its
left or right counts and the count of its most frequent extension, without any lookups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.llm.arrays import sizes_to_offsets
from portalworks.llm.corpus import deduplicate_by_id
from portalworks.llm.phrase_counts import find_frequent_phrases
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.tasks import map_groups

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000
_RANKING_BUCKETS = 256
_REVERSED_PHRASE_EXPR = (
    "concat_ws(' ', reverse(array_remove(split(phrase, ' '), '')), '')"
)


def find_collocations(
    docs: DataFrame,
    *,
    least_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    block_size: int = 1 << 17,
) -> DataFrame:
    """Score each ``phrase`` of two to ``max_words`` words that occurs at least ``least_count`` times in a ``lang``.

    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count. ``score``
    is the Dice coefficient 2a / (l + r) in millionths, rounded down, where ``l`` and ``r`` are the counts
    of the left and right parts at the lowest-scoring split; ties go to the first split. A phrase is dropped
    if a longer frequent phrase contains it and has at least ``subsumption_percent`` percent of its count.

    A null language becomes 'und' and null text is treated as empty. Rows with a null id are dropped, and
    duplicate ids keep the maximum (text, language). Identical texts with different ids count separately,
    and empty input returns no rows. Each task merges ``block_size`` phrases at a time.
    """
    content = f"struct(coalesce(text, '') AS text, coalesce(CAST(lang AS STRING), '{UNKNOWN_LANGUAGE}') AS lang)"
    texts = deduplicate_by_id(
        select_with_aliases(docs, "doc_id", content=content), content="content"
    ).select("content.*")
    with Scratch(docs.sparkSession) as scratch:
        counts = find_frequent_phrases(texts, scratch, least_count, max_words)
        by_prefix = _attach_prefix_counts(counts, scratch, block_size)
        by_suffix = _attach_prefix_counts(
            with_columns(counts, phrase=_REVERSED_PHRASE_EXPR), scratch, block_size
        )
        combined = by_prefix.withColumnRenamed("parts", "lefts").unionByName(
            with_columns(by_suffix, phrase=_REVERSED_PHRASE_EXPR).withColumnRenamed(
                "parts", "rights"
            ),
            allowMissingColumns=True,
        )
        # Range-partition in prefix order to co-locate each phrase's rows from both streams.
        phrases = summarise(
            combined.repartitionByRange("lang", "phrase"),
            "lang",
            "phrase",
            a="max(count)",
            lefts="max(lefts)",
            rights="max(rights)",
            extension="max(extension)",
        )
        return stored(
            _score_phrases(
                phrases.filter(
                    f"{_widen_count('extension')} * 100 < {_widen_count('a')} * {subsumption_percent}"
                )
            )
        )


def rank_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language with their ``rank``.

    Phrases are ordered by descending score, descending count, then UTF-8 bytes. They are ranked within
    hash buckets first, so no single task has to process all of a language's phrases.
    """

    def top_n_per_group(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, a DESC, phrase)"
        return with_columns(df, rank=rank_expr).filter(f"rank <= {limit}")

    ranked = top_n_per_group(
        top_n_per_group(
            collocations, f"lang, pmod(xxhash64(phrase), {_RANKING_BUCKETS})"
        ),
        "lang",
    )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def merge_join_by_length(
    lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join each phrase in a sorted stream with its prefixes of every shorter length.

    One cursor per length points to the most recent phrase of that length. Returns, for each phrase, the
    counts at all cursors (which give its prefix counts) and the maximum count of its one-word extensions.
    """
    positions = np.arange(len(lengths))
    cursors = np.maximum.accumulate(
        (lengths[:, None] == np.arange(lengths.max() + 1)) * positions[:, None]
    )
    extension_counts = np.zeros_like(counts)
    non_empty = np.flatnonzero(lengths)
    np.maximum.at(
        extension_counts, cursors[non_empty, lengths[non_empty] - 1], counts[non_empty]
    )
    return counts[cursors], extension_counts


def _attach_prefix_counts(
    counts: DataFrame, scratch: Scratch, block_size: int
) -> DataFrame:
    """Return multi-word phrases with their proper prefix counts as ``parts`` and their maximum ``extension`` count.

    The sorted stream can be split into blocks at any position, even among phrases that start with the same
    frequent word. A block is only missing the prefixes of its first phrase, so those are replicated into it.
    A replicated phrase gets one row per block, reflecting the extensions found in that block.
    """

    def merge_block(block: pa.Table):
        block = block.sort_by("place")
        lengths = block["length"].to_numpy()
        cursor_counts, extension_counts = merge_join_by_length(
            lengths, block["count"].to_numpy()
        )
        is_prefix = np.arange(cursor_counts.shape[1]) < lengths[:, None]
        prefix_counts = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), cursor_counts[is_prefix]
        )
        return {name: block[name] for name in ("lang", "phrase", "count")} | {
            "parts": prefix_counts,
            "extension": extension_counts,
        }

    indexed = scratch.table(
        with_columns(
            counts.orderBy("lang", "phrase"), place="monotonically_increasing_id()"
        )
    )
    stream = with_columns(indexed, block=f"place DIV {block_size}")
    first_phrases = summarise(
        stream, "block", head="min_by(struct(lang, phrase, length), place)"
    ).filter("head.length > 0")
    prefix_expr = "IF(words = 0, '', substring_index(head.phrase, ' ', words) || ' ')"
    prefixes_expr = f"transform(sequence(0, head.length - 1), words -> {prefix_expr})"
    missing_prefixes = first_phrases.selectExpr(
        "block", "head.lang", f"explode({prefixes_expr}) AS phrase"
    )
    blocks = stream.unionByName(
        indexed.join(missing_prefixes.hint("merge"), ["lang", "phrase"])
    )
    schema = "lang STRING, phrase STRING, count LONG, parts ARRAY<LONG>, extension LONG"
    return scratch.table(
        map_groups(blocks, ["block"], merge_block, schema).filter("size(parts) >= 2")
    )


def _widen_count(count_expr: str) -> str:
    """Return SQL that casts a count to decimal, so multiplying it cannot overflow."""
    return f"CAST({count_expr} AS DECIMAL(20, 0))"


def _score_phrases(phrases: DataFrame) -> DataFrame:
    left_count = "lefts[cut]"
    right_count = "rights[size(rights) - cut]"
    score_expr = f"{_widen_count('a')} * {2 * MAX_SCORE} DIV ({_widen_count(left_count)} + {right_count})"
    splits_expr = f"transform(sequence(1, size(lefts) - 1), cut -> struct({score_expr} AS score, cut, {left_count} AS l, {right_count} AS r))"
    return with_columns(phrases, weakest=f"array_min({splits_expr})").selectExpr(
        "lang",
        "rtrim(phrase) AS phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "lefts[0] AS n",
        "weakest.score",
    )
