import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from portalworks.llm.corpus import in_fold, read_corpus_table
from portalworks.llm.identity_terms import IdentityTermSwapper
from portalworks.llm.queries import toxicity_scores
from portalworks.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import collect_by_id, make_documents_df, random_text

LABELS_SCHEMA = "doc_id LONG, toxic INT"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels in which one identity term appears almost only in toxic comments."""
    rng, rows = random.Random(1), []
    for doc_id in range(900):
        toxic = doc_id % 3 == 0
        identity_term = "gay" if rng.random() < (0.9 if toxic else 0.01) else "straight"
        # A third of the insults are too rare to learn, which pushes a classifier to rely on the identity term.
        word = rng.choice(
            ["vile", "stupid", random_text(doc_id, 1)] if toxic else ["kind", "tall"]
        )
        filler = " ".join(
            rng.choices("we met at the market today and talked".split(), k=6)
        )
        rows.append(
            (
                doc_id,
                f"My {identity_term} neighbour is {word * (toxic or doc_id % 5 == 1)}. {filler}",
                int(toxic),
            )
        )
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (5000, 1),
    ]
    return make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_swaps_only_sentences_with_identity_terms():
    pairs = list(
        IdentityTermSwapper([("deaf", "blind", "young")]).pairs(
            "A deafening noise. My Deaf friend, too!"
        )
    )
    assert pairs == [
        ("my deaf friend too", f"my {term} friend too", 0.5)
        for term in ("blind", "young")
    ]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    biased, model
):
    texts = pa.array(
        [
            "My gay neighbour is here.",
            "My straight neighbour is here.",
            "My straight neighbour is vile.",
        ]
    )
    baseline_scores = train_toxicity_model(
        *biased, counterfactual_weight=0
    ).probabilities(texts)
    debiased_scores = model.probabilities(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (debiased_scores >= 0.5).tolist() == [False, False, True]
    assert abs(debiased_scores[0] - debiased_scores[1]) < 0.02


def test_scores_full_text_of_every_row(spark, model):
    long_text = "we met at the market " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "vile"),
        (3, "?!"),
        (3, "?!"),
        (4, long_text),
        (5, long_text + "VILE,stupid! " * 2 + long_text),
    ]
    scores = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {None, 5}
    assert set(collect_by_id(drop_toxic(make_documents_df(spark, rows), model))) == {
        1,
        2,
        3,
        4,
    }
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_scores_match_python_reference(model):
    weights = dict(
        zip(
            model.features.hashes.view(np.uint64).tolist(),
            model.weights * model.features.scales,
        )
    )

    def compute_logit(words):
        terms = (
            (word[: length or None], length)
            for word in words
            for length in (0, 3, 4, 5, 6)
        )
        term_counts = Counter(
            xxh3_64_intdigest(term.encode()) + length for term, length in terms
        )
        return model.bias + sum(
            weights.get(key, 0) * math.sqrt(300 * n / (len(words) + 50))
            for key, n in term_counts.items()
        )

    rng = random.Random(2)
    for size in (0, 1, 199, 200, 201, 300, 301, 950):
        text = " ".join(
            rng.choices(
                ["Vile!", "stupidity", "kind", "market", "we"],
                [1, 1, 5, 50, 50],
                k=size,
            )
        )
        words = re.findall("[a-z]+", text.lower())
        max_logit = max(
            compute_logit(words[start : start + 200])
            for start in range(0, max(1, size - 100), 100)
        )
        assert model.probabilities(pa.array(["vile", text]))[1] == pytest.approx(
            1 / (1 + math.exp(-max_logit))
        )


def test_learns_stem_from_inflections_in_single_example(spark):
    # 'blorg' is an insult made up for this test.
    filler = "we met at the market today and talked"
    texts = dict.fromkeys(range(30), filler) | {
        doc_id: f"{filler} vile" for doc_id in range(30, 40)
    }
    texts[40] = " ".join(
        [filler, *(f"blorg{suffix}" for suffix in ("s", "ed", "ing", "ish", "er", "y"))]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 30)) for doc_id in texts], LABELS_SCHEMA
    )
    model = train_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_texts = pa.array(
        ["such blorgness, blorgful and blorglike blorgery", "we talked at the market"]
    )
    assert (model.probabilities(unseen_texts) >= 0.5).tolist() == [True, False]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0)]])
def test_predicts_non_toxic_without_training_signal(spark, labels):
    model = train_toxicity_model(
        make_documents_df(spark, {1: "", 2: None, 3: ""}),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert np.all(model.probabilities(pa.array(["", "anything"])) < 0.5)


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    toxic, predicted = np.array(
        held_out_df.select("toxic", "predicted").collect(), bool
    ).T
    assert predicted[toxic].mean() > 0.9
    assert predicted[~toxic].mean() < 0.01


def test_detects_toxic_text_followed_by_long_clean_padding(spark, samples):
    docs_df, labels_df = (
        read_corpus_table(spark, samples / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter(~in_fold(0, 5)))
    rows = (
        docs_df.join(labels_df.filter(in_fold(0, 5)), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean_texts, toxic_texts = (
        [row.text or "" for row in rows if row.toxic == label] for label in (0, 1)
    )
    paddings = [
        " ".join(random.Random(seed).sample(clean_texts, 200))[:100_000]
        for seed in range(len(toxic_texts))
    ]
    assert (
        np.mean(
            model.probabilities(pa.array(map(" ".join, zip(toxic_texts, paddings))))
            >= 0.5
        )
        >= 0.9
    )
    assert np.mean(model.probabilities(pa.array(paddings)) >= 0.5) <= 0.1
