import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from portalworks.llm import token_blocks, word_classes
from portalworks.llm.language_model import by_ending, score_texts, train_class_model
from portalworks.llm.queries import language_model_scores
from tests.llm.support import collect_by_id, make_documents_df, with_edge_case_rows

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "bird", "fish", "cow"],
    ["runs", "sleeps", "eats", "sings"],
]


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def make_class_lookup(model):
    """Return a function that maps words to class IDs, using the suffix class for out-of-vocabulary words."""
    class_by_word = dict(model.vocabulary.select("word", "class").collect())
    return lambda words: list(
        map(
            class_by_word.get,
            words,
            by_ending(model.ending_classes, pa.array(words)).tolist(),
        )
    )


def assert_base_scores(scores, texts, counts):
    denominator = counts.total() + len(counts) + 1
    assert set(scores) == set(texts)
    for doc_id, text in texts.items():
        token_counts, row = [counts[token] for token in tokens(text)], scores[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts)
        )


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(
            rng.choice(word_class) for word_class in WORD_CLASSES * rng.randint(1, 5)
        )
        for doc_id in range(400)
    }
    return texts | {
        400: None,
        401: "",
        402: "the Émeu\x0bRUNS",
        403: "a " + "x" * 500 + " eats",
    }


@pytest.fixture(scope="module")
def model(spark, sentences):
    docs_df = make_documents_df(spark, with_edge_case_rows(sentences))
    return train_class_model(docs_df, n_classes=4, ending_units=8, prior_count=2)


def test_exchange_clustering_recovers_parts_of_speech(model):
    assert sorted(
        tuple(set(class_ids))
        for class_ids in map(make_class_lookup(model), WORD_CLASSES)
    ) == [(1,), (2,), (3,)]


def test_reassignment_matches_brute_force_and_breaks_ties_by_lowest_class_id():
    def class_totals(classes):
        return np.array(
            [
                contexts[np.array(classes) == class_id].sum(axis=0)
                for class_id in range(4)
            ],
            float,
        )

    def log_likelihood(classes):
        return sum(
            count * math.log(count / row.sum())
            for row in class_totals(classes)
            for count in row
            if count
        )

    rng = np.random.default_rng(1)
    for _ in range(20):
        contexts, initial_classes = rng.poisson(2, (12, 8)), np.array(
            [0, *rng.integers(1, 4, 11)]
        )
        expected = initial_classes.tolist()
        for unit in range(1, 12):
            expected[unit] = max(
                (1, 2, 3),
                key=lambda class_id: log_likelihood(
                    [*expected[:unit], class_id, *expected[unit + 1 :]]
                ),
            )
        assert (
            word_classes.reassign_classes(
                contexts,
                initial_classes,
                class_totals(initial_classes),
                np.arange(1, 12),
            ).tolist()
            == expected
        )
    contexts, initial_classes = np.ones((2, 8)), np.array([0, 3])
    assert word_classes.reassign_classes(
        contexts, initial_classes, class_totals(initial_classes), np.array([1])
    ).tolist() == [0, 1]


def test_scores_do_not_depend_on_partitions_blocks_or_ranges(
    spark, sentences, model, monkeypatch
):
    expected = collect_by_id(score_texts(make_documents_df(spark, sentences), model))
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(token_blocks, "TEXT_BYTES_PER_RANGE", 1000)
    docs_df = make_documents_df(spark, sentences, partitions=5)
    assert (
        collect_by_id(
            score_texts(
                docs_df,
                train_class_model(docs_df, n_classes=4, ending_units=8, prior_count=2),
            )
        )
        == expected
    )


def test_scores_match_reference_formula_for_learned_classes(spark, sentences, model):
    lookup_classes = make_class_lookup(model)
    counts = Counter(token for text in sentences.values() for token in tokens(text))
    class_totals, ngram_counts = Counter(), Counter()
    for word, class_id in zip(counts, lookup_classes(list(counts))):
        class_totals[class_id] += counts[word] + 1
    for text in sentences.values():
        class_seq = (0, 0, *lookup_classes(tokens(text)))
        ngram_counts.update(
            class_seq[end - size : end]
            for end in range(3, len(class_seq) + 1)
            for size in (1, 2, 3)
        )

    def transition_prob(ngram):
        total = sum(ngram_counts[*ngram[:-1], class_id] for class_id in range(4))
        return (
            (ngram_counts[ngram] + 2 * transition_prob(ngram[1:])) / (total + 2)
            if ngram[1:]
            else (ngram_counts[ngram] + 1) / (total + 4)
        )

    texts = {
        1: "The cat sings",
        2: "sings cat the",
        3: None,
        4: " \n",
        5: "a cow eats " * 30_000,
    }
    texts[6] = "Émeu émeu Émeu unheard of " + "x" * 500
    scores = collect_by_id(
        score_texts(make_documents_df(spark, with_edge_case_rows(texts)), model)
    )
    assert_base_scores(scores, texts, counts)
    for doc_id, text in texts.items():
        class_seq = (0, 0, *lookup_classes(tokens(text)))
        word_trigram_counts = Counter(
            (word, class_seq[pos : pos + 3]) for pos, word in enumerate(tokens(text))
        )
        expected = sum(
            occurrences
            * math.log10(
                transition_prob(ngram)
                * ((counts[word] + 1) / (class_totals[ngram[2]] + 1) if word else 1)
            )
            for (word, ngram), occurrences in word_trigram_counts.items()
        )
        assert scores[doc_id].score == pytest.approx(expected)
    assert scores[1].perplexity * 10 < scores[2].perplexity
    assert np.allclose((10**model.transitions).sum(axis=-1), 1)


@pytest.mark.parametrize("units_per_span", [10_000, 2500])
def test_large_vocabulary_is_clustered_by_context(spark, monkeypatch, units_per_span):
    monkeypatch.setattr(word_classes, "_UNITS_PER_SPAN", units_per_span)
    # The synthetic words share a suffix, so only context distinguishes the two groups. Two words are very long.
    words = [f"{i}ing" for i in range(5000)] + ["x" * 99 + "ing", "y" * 99 + "ing"]
    templates = ["{} sleeps", "the {}"]
    texts = {i: templates[i % 2].format(word) for i, word in enumerate(words)}
    docs_df = make_documents_df(spark, enumerate([*texts.values()] * 30))
    model = train_class_model(docs_df, n_classes=16)
    swapped_texts = {
        -1 - i: templates[1 - i % 2].format(word) for i, word in enumerate(words)
    }
    scores = collect_by_id(
        score_texts(make_documents_df(spark, texts | swapped_texts), model)
    )
    assert sum(
        scores[doc_id].score > scores[-1 - doc_id].score for doc_id in texts
    ) == len(words)

    class_by_word = dict(model.vocabulary.select("word", "class").collect())
    assert {class_by_word[word] for word in words[::2]}.isdisjoint(
        class_by_word[word] for word in words[1::2]
    )
    counts = Counter(token for text in texts.values() for token in tokens(text) * 30)
    class_totals = Counter()
    for word, count in counts.items():
        class_totals[class_by_word[word]] += count + 1
    for doc_id, text in texts.items():
        class_seq = (0, 0, *map(class_by_word.get, tokens(text)))
        transition_score = sum(
            model.transitions[class_seq[pos : pos + 3]] for pos in range(3)
        )
        emission_score = sum(
            math.log10((counts[word] + 1) / (class_totals[class_by_word[word]] + 1))
            for word in text.split()
        )
        assert scores[doc_id].score == pytest.approx(transition_score + emission_score)


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = train_class_model(make_documents_df(spark, []))
    scores = collect_by_id(
        score_texts(make_documents_df(spark, {1: "two words"}), model)
    )
    assert_base_scores(scores, {1: "two words"}, Counter())
    assert -math.inf < scores[1].score < 0
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus
):
    scores = collect_by_id(language_model_scores(spark, corpus_dir))
    counts = Counter(
        token
        for doc_id, text in corpus.items()
        if not scores[doc_id].held_out
        for token in tokens(text)
    )
    assert_base_scores(scores, corpus, counts)
    assert {row.train_tokens for row in scores.values()} == {counts.total()}
    assert (
        np.mean([row.score > row.base_score for row in scores.values() if row.held_out])
        > 0.9
    )
