"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Some groups appear mostly in abusive examples in labelled data, so a naive classifier learns to flag
neutral mentions too. Following Garg et al. (2019), each identity term in a labelled sentence is
swapped for its alternatives, and any change in the score is penalised.

The model is a logistic regression on words and word prefixes, scaled by their log-count ratios
(Wang and Manning, 2012). Because it is linear, the change in its logit equals the logit ``z`` of the
difference between the two feature vectors. Passing that difference to the solver with both labels adds
``log cosh(z / 2)``, a smoothed absolute value, to the loss, so Spark's built-in solver can fit the regularised model.

A text's score is the maximum over its passages, so harmless text cannot dilute abuse. To calibrate for
this, each labelled document, clean or toxic, is represented by its most suspicious passage.
"""

import math
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portalworks.frames import summarise
from portalworks.llm.arrays import sizes_to_offsets, offsets_to_row_indices, ranges
from portalworks.llm.corpus import select_unique_texts, select_texts, exclude_documents
from portalworks.llm.identity_terms import IdentityTermSwapper
from portalworks.llm.scratch import Scratch
from portalworks.llm.tasks import map_partitions, map_batches, split_batches
from portalworks.llm.words import TokenizedTexts, hash_words, split_words

PREFIX_LENGTHS = (3, 4, 5, 6)
# Critical value of the G-test at p = 0.001.
MIN_FEATURE_SIGNIFICANCE = 10.83
# Consecutive passages overlap by 50%.
PASSAGE_WORDS = 200
_BIAS_VALUE = 5.0
# Scaling a difference up and its weight down narrows the smooth region of the loss, where small changes are barely penalised.
_SHARPNESS = 8.0
_EXAMPLES_PER_TASK = 25_000


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Features:
    """The sorted ``hashes`` of the selected words and prefixes, and the ``scales`` applied to their values."""

    hashes: np.ndarray
    scales: np.ndarray

    def of(self, tokens: TokenizedTexts) -> CooMatrix:
        """Return one feature row per passage or sentence. Values grow with the square root of the relative term frequency."""
        term_hashes = _hash_words_and_prefixes(tokens.vocabulary)
        feature_ids = (
            pc.index_in(term_hashes.ravel(), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        rows, columns, counts = _count_features(
            tokens, feature_ids.reshape(term_hashes.shape)
        )
        return CooMatrix(
            rows,
            columns,
            self.scales[columns]
            * np.sqrt(300 * counts / (np.diff(tokens.offsets)[rows] + 50)),
        )

    def of_most_suspicious(self, tokens: TokenizedTexts) -> CooMatrix:
        """Return the feature row with the largest sum among each text's passages. Ties go to the first passage."""
        passages, offsets = _passages(tokens)
        (rows, columns, values), text_indices = self.of(
            passages
        ), offsets_to_row_indices(offsets)
        top_passages = np.lexsort(
            (-np.bincount(rows, values, len(text_indices)), text_indices)
        )[offsets[:-1]]
        mask = top_passages[text_indices[rows]] == rows
        return CooMatrix(text_indices[rows[mask]], columns[mask], values[mask])


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        passages, offsets = _passages(_tokenize_words(texts))
        rows, columns, values = self.features.of(passages)
        logits = self.bias + np.bincount(
            rows, values * self.weights[columns], offsets[-1]
        )
        return np.exp(-np.logaddexp(0, -np.maximum.reduceat(logits, offsets[:-1])))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    counterfactual_weight: float = 4.0,
    swapper: IdentityTermSwapper | None = None,
    ridge: float = 1.0,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are used, sampled by id hash. This bounds the size of both the
    broadcast and the model, which includes every feature significantly associated with the label.
    Null labels are ignored, and an id with both labels is treated as toxic. If either class has no
    examples, the result is a constant model that predicts the smoothed fraction of toxic examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = summarise(valid_labels, "doc_id", label="max(toxic)")
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, valid_labels.count())))
    sampled_labels = (
        valid_labels.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(
            select_unique_texts(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .hint("rebalance")
        )
        n_examples, n_toxic = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if n_toxic in (0, n_examples):
            empty_features = Features(np.empty(0, np.int64), np.empty(0))
            return ToxicityModel(
                empty_features,
                np.empty(0),
                math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1)),
            )
        features = _select_features(examples, scratch)
        training_df = scratch.table(
            _build_training_rows(
                examples,
                features,
                swapper or IdentityTermSwapper(),
                counterfactual_weight,
            )
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=ridge / training_df.selectExpr("sum(weight)").first()[0],
            fitIntercept=False,
            standardization=False,
            maxIter=80,
        )
        weights = estimator.fit(
            training_df.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        ).coefficients.toArray()
    return ToxicityModel(features, weights[:-1], weights[-1] * _BIAS_VALUE)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that any passage of its full text is toxic.

    Null and empty texts score the same as a text with no known features. Rows are scored
    independently, without a shuffle; null and duplicate ids are passed through.
    """

    def score_batch(batch: pa.RecordBatch):
        return {"doc_id": batch["doc_id"], "score": model.probabilities(batch["text"])}

    return map_batches(select_texts(docs), score_batch, "doc_id LONG, score DOUBLE")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )


def _select_features(examples: DataFrame, scratch: Scratch) -> Features:
    """Select the features that are significantly over-represented in toxic documents.

    Each distinct word in a document contributes the square root of its count. A stem with many forms
    therefore becomes significant after only a few examples, while one heavily repeated word adds little.
    Features associated with clean text are excluded: they mostly indicate language or topic, and
    would let harmless words offset abuse.
    """

    def count_terms(batch: pa.RecordBatch):
        tokens = _tokenize_words(batch["text"])
        vocab_size = len(tokens.vocabulary)
        rows, codes, word_counts = _count_features(tokens, np.arange(vocab_size)[None])
        label_counts = np.bincount(
            2 * codes + batch["label"].to_numpy()[rows],
            np.sqrt(word_counts),
            2 * vocab_size,
        )
        hashes, inverse = np.unique(
            _hash_words_and_prefixes(tokens.vocabulary), return_inverse=True
        )
        clean, toxic = (
            np.bincount(inverse.ravel(), np.tile(label_counts[label::2], len(inverse)))
            for label in (0, 1)
        )
        return {"hash": hashes, "clean": clean, "toxic": toxic}

    counts = map_batches(examples, count_terms, "hash LONG, clean DOUBLE, toxic DOUBLE")
    counts = scratch.table(
        summarise(counts, "hash", clean="sum(clean)", toxic="sum(toxic)")
    )
    toxic_prior = counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)"
    ).first()[0]
    classes = ((F.col("toxic"), toxic_prior), (F.col("clean"), 1 - toxic_prior))
    g_statistic = sum(
        2
        * observed
        * F.log(F.greatest(observed, F.lit(1)) / F.expr("toxic + clean") / prior)
        for observed, prior in classes
    )
    log_ratio = F.log1p(F.col("toxic") / toxic_prior) - F.log1p(
        F.col("clean") / (1 - toxic_prior)
    )
    significant = counts.filter(
        (g_statistic > MIN_FEATURE_SIGNIFICANCE) & (log_ratio > 0)
    )
    selected = (
        significant.select("hash", log_ratio.alias("scale")).toArrow().sort_by("hash")
    )
    return Features(selected["hash"].to_numpy(), selected["scale"].to_numpy())


def _build_training_rows(
    examples: DataFrame,
    features: Features,
    swapper: IdentityTermSwapper,
    pair_weight: float,
) -> DataFrame:
    """Build training rows from the examples, with a trailing bias feature, and from their counterfactual pair differences."""
    n_features = len(features.hashes) + 1

    def to_training_batch(matrix: CooMatrix, labels, weights: np.ndarray):
        offsets = pa.array(
            np.searchsorted(matrix.rows, np.arange(len(weights) + 1)), pa.int32()
        )
        vectors = {
            "type": np.zeros(len(weights), np.int8),
            "size": np.full(len(weights), n_features, np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, matrix.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, matrix.values),
        }
        labels = np.broadcast_to(labels, len(weights)).astype(float)
        return {
            "features": pa.record_batch(vectors).to_struct_array(),
            "label": labels,
            "weight": weights,
        }

    def featurise_partition(batches):
        for batch in split_batches(batches):
            tokens = _tokenize_words(batch["text"])
            n_rows = len(batch)
            bias = CooMatrix(
                np.arange(n_rows),
                np.full(n_rows, n_features - 1),
                np.full(n_rows, _BIAS_VALUE),
            )
            yield to_training_batch(
                _sum_sparse_matrices(features.of_most_suspicious(tokens), bias),
                batch["label"].to_numpy(),
                np.ones(n_rows),
            )
            # An all-zero row only adds a constant to the loss, and stops the solver from dropping the bias as a constant feature.
            yield to_training_batch(
                CooMatrix(*np.empty((3, 0))), 0, np.array([float(n_rows)])
            )

            is_identity_term = pc.is_in(
                tokens.vocabulary, pa.array(swapper.terms, pa.string())
            ).to_numpy(False)
            identity_rows = np.unique(
                offsets_to_row_indices(tokens.offsets)[is_identity_term[tokens.codes]]
            )
            pairs = chain.from_iterable(
                map(swapper.pairs, batch["text"].take(identity_rows).to_pylist())
            )
            for pair_batch in batched(pairs if pair_weight else (), 2000):
                sentences, variants, variant_weights = zip(*pair_batch)
                original, swapped = (
                    features.of(_tokenize_words(pa.array(texts)))
                    for texts in (sentences, variants)
                )
                delta = _sum_sparse_matrices(
                    original, swapped._replace(values=-swapped.values)
                )
                delta = delta._replace(values=delta.values * _SHARPNESS)
                for label in (0, 1):
                    yield to_training_batch(
                        delta,
                        label,
                        np.array(variant_weights) * pair_weight / 2 / _SHARPNESS,
                    )

    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "double")
        .add("weight", "double")
    )
    return map_partitions(examples, featurise_partition, schema)


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    raw_tokens = split_words(texts)
    subtokens = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    sizes = np.diff(subtokens.offsets)[raw_tokens.codes]
    return TokenizedTexts(
        subtokens.vocabulary,
        subtokens.codes[ranges(subtokens.offsets[raw_tokens.codes], sizes)],
        sizes_to_offsets(sizes)[raw_tokens.offsets],
    )


def _passages(tokens: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into overlapping passages and return them with per-text offsets. An empty text yields one passage."""
    lengths = np.diff(tokens.offsets)
    stride = PASSAGE_WORDS // 2
    offsets = sizes_to_offsets(np.maximum(1, (lengths - 1) // stride))
    text_indices = offsets_to_row_indices(offsets)
    starts = ranges(0, np.diff(offsets)) * stride
    sizes = np.minimum(PASSAGE_WORDS, lengths[text_indices] - starts)
    codes = tokens.codes[ranges(tokens.offsets[text_indices] + starts, sizes)]
    return TokenizedTexts(tokens.vocabulary, codes, sizes_to_offsets(sizes)), offsets


def _hash_words_and_prefixes(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix of hashes with one row for whole words and one row per prefix length."""
    hashes = [hash_words(vocabulary)]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes.append(
            hash_words(prefixes.dictionary)[prefixes.indices.to_numpy()] + length
        )
    return np.stack(hashes).view(np.int64)


def _count_features(tokens: TokenizedTexts, feature_ids: np.ndarray) -> CooMatrix:
    """Count feature occurrences per text. ``feature_ids`` maps each word and prefix to its feature index, or -1 if none."""
    has_feature = (feature_ids >= 0).any(axis=0)[tokens.codes]
    columns = feature_ids[:, tokens.codes[has_feature]]
    keys, counts = np.unique(
        (offsets_to_row_indices(tokens.offsets)[has_feature] << 32 | columns)[
            columns >= 0
        ],
        return_counts=True,
    )
    return CooMatrix(keys >> 32, keys & 0xFFFFFFFF, counts)


def _sum_sparse_matrices(*matrices: CooMatrix) -> CooMatrix:
    rows, columns, values = map(np.concatenate, zip(*matrices))
    keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
    sums = np.bincount(inverse, values, len(keys)).astype(float)
    return CooMatrix(
        keys[sums != 0] >> 32, keys[sums != 0] & 0xFFFFFFFF, sums[sums != 0]
    )
