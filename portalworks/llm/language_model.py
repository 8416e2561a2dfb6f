"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A word's probability is P(class | preceding classes) * P(word | class). Texts are tokenized on ASCII
whitespace, with A-Z lowercased and one end token appended to each text.

Exact counts for all words are kept in a vocabulary table that grows with the corpus. Frequent words are
clustered individually, with no cap on their number. Rare words have too little context for that, so they
are hashed into buckets by suffix and each bucket is clustered as a whole. This also assigns a class to
out-of-vocabulary words. A "unit" is either a frequent word or a suffix bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portalworks.frames import with_columns, summarise
from portalworks.functions.sql import literal
from portalworks.llm.arrays import pack, ranges, unpack
from portalworks.llm.corpus import select_unique_texts
from portalworks.llm.scratch import Scratch, freeing_shuffles, stored
from portalworks.llm.tasks import map_groups, map_batches
from portalworks.llm.token_blocks import END, TokenBlock, TokenBlocks
from portalworks.llm.word_classes import Tiling, fit_word_classes
from portalworks.llm.words import hash_words

SUFFIX_CHARS = 3
_NUMBERING_BATCH_SIZE = 1 << 20
_RANGES_PER_COUNT_TASK = 8


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram model.

    ``transitions`` and ``class_sizes`` (the denominators of the word probabilities) are stored as log10 values.
    ``vocabulary`` contains each training ``word`` with its ``count`` and ``class``. Out-of-vocabulary
    words are mapped by suffix to one of the ``ending_classes``.
    """

    vocabulary: DataFrame
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray
    n_tokens: int
    n_distinct: int


def train_class_model(
    docs: DataFrame,
    *,
    order: int = 3,
    n_classes: int = 64,
    sweeps: int = 4,
    min_word_count: int = 30,
    ending_units: int = 1024,
    prior_count: float = 1000.0,
) -> ClassModel:
    """Train a model on the full corpus by counting words, clustering them and counting class n-grams.

    P(word | class) is (count + 1) / (tokens + distinct words + 1), which reserves probability mass for
    unknown words. Transitions of each order are smoothed with ``prior_count`` pseudo-counts from the
    next lower order. The model depends only on the texts, not on partitioning or block boundaries.

    A null or empty text contributes only the end token. Rows with a null id are dropped and duplicate
    ids are counted once. Empty input produces a model with an empty vocabulary.
    """
    with Scratch(docs.sparkSession) as scratch:
        blocks = TokenBlocks(select_unique_texts(docs), scratch)
        words = scratch.table(blocks.vocabulary())
        is_frequent = f"count >= {min_word_count} OR word = {literal(END)}"
        frequent_words = scratch.table(_assign_word_ids(words.filter(is_frequent)))
        rare_words = words.filter(f"NOT ({is_frequent})")
        first_suffix_unit = (
            summarise(frequent_words, units="coalesce(max(symbol), 0) + 1")
            .first()
            .units
        )
        n_tokens, n_distinct = summarise(
            words, tokens="coalesce(sum(count), 0)", distinct="count(*)"
        ).first()
        tiling = Tiling.sized(first_suffix_unit + ending_units, n_tokens)

        def extract_bigrams(block: TokenBlock):
            # Every text ends with unit 0, so that unit also precedes the first word of each text.
            return tiling.pieces(block.symbols, block.codes)

        to_suffix_units = partial(
            by_ending, first_suffix_unit + np.arange(ending_units)
        )
        bigrams = blocks.map_blocks(
            frequent_words.unionByName(rare_words, True).drop("count"),
            to_suffix_units,
            extract_bigrams,
            Tiling.PIECES,
        )
        classes = fit_word_classes(bigrams, tiling, n_classes, sweeps, scratch)

        suffix_classes = (
            classes.filter(f"unit >= {first_suffix_unit}")
            .toArrow()
            .sort_by("unit")["class"]
            .to_numpy()
        )
        clustered_words = (
            frequent_words.withColumnRenamed("symbol", "unit")
            .join(classes, "unit")
            .drop("unit")
        )
        vocabulary = stored(
            clustered_words.unionByName(_classify_by_suffix(rare_words, suffix_classes))
        )
        transitions = _smooth_counts(
            _count_class_ngrams(blocks, vocabulary, suffix_classes, n_classes, order),
            prior_count,
        )

    class_sizes = np.ones(n_classes)
    # The end token is the only member of class 0, so that class reserves no mass for unknown words.
    for class_id, size in summarise(
        vocabulary, "class", size="sum(count + int(class > 0))"
    ).collect():
        class_sizes[class_id] += size
    return ClassModel(
        vocabulary,
        suffix_classes,
        np.log10(transitions),
        np.log10(class_sizes),
        n_tokens,
        n_distinct,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each document's ``score`` (the log10 probability of its full text) and ``perplexity``.

    ``base_score`` is a baseline score from a unigram model with add-one smoothing. ``n_known`` is how many
    of the ``n_tokens`` were seen in training. Null or empty texts and null or duplicate ids are handled
    as in ``train_class_model``.
    """
    transitions_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.transitions - model.class_sizes
    )

    def score_block(block: TokenBlock):
        transition_scores = transitions_broadcast.value
        starts = block.offsets[:-1]
        return {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat((block.counts > 0)[block.codes], starts),
            "counts": np.add.reduceat(np.log10(block.counts + 1)[block.codes], starts),
            "steps": np.add.reduceat(
                transition_scores.ravel()[
                    _grams(block, len(transition_scores), transition_scores.ndim)
                ],
                starts,
            ),
        }

    with Scratch(docs.sparkSession) as scratch:
        blocks = TokenBlocks(select_unique_texts(docs), scratch, model.n_distinct)
        known_words = model.vocabulary.withColumnRenamed("class", "symbol")
        classify_unknown = partial(by_ending, model.ending_classes)
        schema = "doc_id LONG, n_tokens LONG, n_known LONG, counts DOUBLE, steps DOUBLE"
        return stored(
            blocks.map_blocks(known_words, classify_unknown, score_block, schema)
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"counts - n_tokens * log10({model.n_tokens + model.n_distinct + 1}) AS base_score",
            "counts + steps AS score",
            "pow(10, -(counts + steps) / n_tokens) AS perplexity",
        )


def by_ending(values: np.ndarray, words: pa.Array) -> np.ndarray:
    """Map each word to an element of ``values`` by hashing its suffix."""
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
    return values[hash_words(suffixes.dictionary) % len(values)][
        suffixes.indices.to_numpy()
    ]


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Add a ``symbol`` id: 0 for the end token, then roughly by descending count. Ids may have gaps."""
    n_partitions = 1 + words.count() // _NUMBERING_BATCH_SIZE
    rank_expr = f"row_number() OVER (PARTITION BY draw % {n_partitions} ORDER BY word = {literal(END)}, count DESC, word) - 1L"
    return with_columns(
        words,
        symbol=f"IF(word = {literal(END)}, 0, 1 + ({rank_expr}) * {n_partitions} + draw % {n_partitions})",
    )


def _classify_by_suffix(words: DataFrame, classes: np.ndarray) -> DataFrame:
    def classify(batch: pa.RecordBatch):
        return dict(zip(batch.column_names, batch.columns)) | {
            "class": by_ending(classes, batch["word"])
        }

    return map_batches(words, classify, "word STRING, draw INT, count LONG, class INT")


def _grams(block: TokenBlock, base: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each token as an integer in the given base, zero-padded at the start of a text."""
    symbols = block.symbols[block.codes]
    positions = ranges(0, np.diff(block.offsets))
    return sum(
        np.roll(symbols, lag) * (positions >= lag) * base**lag for lag in range(order)
    )


def _count_class_ngrams(
    blocks: TokenBlocks,
    vocabulary: DataFrame,
    suffix_classes: np.ndarray,
    n_classes: int,
    order: int,
) -> np.ndarray:
    """Return the class n-gram counts as a dense array with one axis per n-gram position."""

    def count_ngrams(block: TokenBlock):
        ngrams, counts = np.unique(
            _grams(block, n_classes, order).astype(np.uint32), return_counts=True
        )
        packed = {
            "grams": pack(ngrams, [0, len(ngrams)]),
            "counts": pack(counts.astype(np.uint32), [0, len(ngrams)]),
        }
        return {"block": block.doc_ids[:1]} | packed

    def merge_counts(group: pa.Table):
        counts = np.bincount(
            *(unpack(group[name], np.uint32)[0] for name in ("grams", "counts"))
        )
        return {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}

    known_words = vocabulary.selectExpr("word", "draw", "class AS symbol")
    classify_unknown = partial(by_ending, suffix_classes)
    block_counts = blocks.map_blocks(
        known_words,
        classify_unknown,
        count_ngrams,
        "block LONG, grams BINARY, counts BINARY",
    )
    bucketed = with_columns(
        block_counts,
        group=f"pmod(xxhash64(block), {1 + blocks.ranges // _RANGES_PER_COUNT_TASK})",
    )
    partial_counts = map_groups(
        bucketed, ["group"], merge_counts, "gram LONG, count DOUBLE"
    )
    with freeing_shuffles(vocabulary.sparkSession):
        totals = summarise(partial_counts, "gram", count="sum(count)").toArrow()
    return np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), n_classes**order
    ).reshape([n_classes] * order)


def _smooth_counts(counts: np.ndarray, prior_count: float) -> np.ndarray:
    """Return P(last axis | preceding axes), recursively smoothed towards the next lower-order distribution."""
    if counts.ndim == 1:
        return (counts + 1) / (counts + 1).sum()
    lower_order_probs = _smooth_counts(counts.sum(axis=0), prior_count)
    return (counts + prior_count * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + prior_count
    )
