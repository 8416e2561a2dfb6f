import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from portalworks.llm.corpus import select_unique_texts
from portalworks.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from portalworks.llm.queries import near_copies
from portalworks.llm.scratch import Scratch
from portalworks.llm.shingle_weights import find_likely_duplicates
from portalworks.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def get_uncounted_ids(spark, texts):
    with Scratch(spark) as scratch:
        return set(
            collect_by_id(
                find_likely_duplicates(
                    select_unique_texts(make_documents_df(spark, texts)), 5, scratch
                )
            )
        )


def reference_components(texts, uncounted_ids):
    """Map each document ID to the smallest ID in its connected component, using all-pairs weighted Jaccard similarity."""
    shingles = {}
    for text in texts.values():
        words = tuple((text or "").lower().encode().split())
        shingles[text or ""] = Counter(
            hash(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
    counted_texts = {
        text or "" for doc_id, text in texts.items() if doc_id not in uncounted_ids
    }
    doc_frequencies = Counter(
        shingle for text in counted_texts for shingle in shingles[text]
    )
    for weights in shingles.values():
        for shingle in weights:
            weights[shingle] *= 1 + math.log(
                (1 + len(counted_texts)) / (1 + max(1, doc_frequencies[shingle]))
            )
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        x = shingles[texts[a] or ""]
        y = shingles[texts[b] or ""]
        if (
            not x.keys().isdisjoint(y.keys())
            and (x & y).total() >= (0.8 - 1e-9) * (x | y).total()
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


def collect_class_ids(df):
    return {doc_id: row.class_id for doc_id, row in collect_by_id(df).items()}


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = WeightedMinHashSampler(bands=4000, rows=1)
    elements = rng.integers(0, 2**64, 600, np.uint64)
    weights = rng.uniform(0.1, 20, 600)
    for other_weights in (
        weights * 0.8,
        weights * rng.uniform(0.2, 3, 600),
        np.where(np.arange(600) < 5, 900, weights),
    ):
        collision_rate = np.mean(
            sampler.samples(elements, weights)
            == sampler.samples(elements, other_weights)
        )
        similarity = (
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum()
        )
        assert collision_rate == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("shingles_per_tile", [1_000_000, 16_000])
def test_clusters_near_similarity_threshold_match_brute_force(spark, shingles_per_tile):
    rng, texts = random.Random(2), {}
    for seed in range(3):
        variants = [random_text(seed, 200)]
        for _ in range(50):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 4))
            )
        texts |= {rng.getrandbits(40): text for text in rng.sample(variants[1:], 40)}
    expected = reference_components(texts, get_uncounted_ids(spark, texts))
    assert 10 < len(set(expected.values())) < 100
    config = NearDedupConfig(shingles_per_tile=shingles_per_tile)
    assert (
        collect_class_ids(find_near_duplicates(make_documents_df(spark, texts), config))
        == expected
    )


def test_deduplicates_clusters_of_any_size_and_ignores_shared_boilerplate(spark):
    rng = random.Random(4)
    footer = random_text("footer", 40)
    sizes = (10, 1000, 10_000)
    unique_texts = {
        doc_id: f"{random_text(doc_id, 120)} {footer}" for doc_id in range(2000)
    }
    originals = {size: random_text(f"family {size}", 300) for size in sizes}
    near_dups = {
        size * 100_000 + n: apply_random_edits(originals[size], rng, 2)
        for size in sizes
        for n in range(size)
    }
    retained_counts = Counter(
        doc_id // 100_000
        for doc_id in collect_by_id(
            drop_near_duplicates(make_documents_df(spark, unique_texts | near_dups))
        )
    )
    assert retained_counts == {0: len(unique_texts)} | dict.fromkeys(sizes, 1)
    assert len(get_uncounted_ids(spark, unique_texts)) < len(unique_texts) / 5


def test_handles_empty_short_and_very_long_texts(spark):
    long_text = random_text(1, 150_000)
    texts = {
        1: "one two",
        2: "ONE\n two",
        3: "two one",
        4: None,
        5: "",
        6: " ",
        7: "one",
    }
    texts |= {
        8: long_text,
        9: apply_random_edits(long_text, random.Random(3), 300),
        10: long_text[: len(long_text) // 2] + random_text(2, 75_000),
    }
    docs_df = make_documents_df(spark, with_edge_case_rows(texts))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert set(collect_by_id(deduped_df)) == {1, 3, 4, 7, 8, 10}
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_all_pairs_reference(spark, corpus_dir, corpus):
    assert collect_class_ids(near_copies(spark, corpus_dir)) == reference_components(
        corpus, get_uncounted_ids(spark, corpus)
    )
