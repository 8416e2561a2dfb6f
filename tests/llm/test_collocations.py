import random
import re
from collections import Counter

import numpy as np
import pytest

from portalworks.frames import with_columns
from portalworks.llm import phrase_counts
from portalworks.llm.collocations import (
    _score_phrases,
    find_collocations,
    merge_join_by_length,
    rank_collocations,
)
from portalworks.llm.queries import top_collocations
from portalworks.llm.scratch import Scratch
from tests.llm.support import make_documents_df, run_reference_sql, with_edge_case_rows

LANGS = ("en", None, "und", "")


def make_corpus_df(spark, rows):
    """Build a documents DataFrame whose `lang` column is derived from `doc_id`."""
    return with_columns(
        make_documents_df(spark, rows),
        lang="array('en', NULL, 'und', '')[int(doc_id % 4)]",
        phrase="1",
        a="2",
    )


def reference_ngram_counts(texts):
    counts = Counter()
    for doc_id, text in texts.items():
        lang = "und" if LANGS[doc_id % 4] is None else LANGS[doc_id % 4]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(5)
            )
            counts.update(
                (lang, words[start:end]) for start, end in spans if end <= len(words)
            )
    return counts


def reference_collocations(texts, min_count):
    counts = reference_ngram_counts(texts)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - subsumed:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left, right = min(
            (2000000 * phrase_count // sum(pair), split, *pair)
            for split, pair in enumerate(split_counts)
        )
        yield lang, " ".join(words), phrase_count, left, right, counts[lang, ()], score


@pytest.fixture(scope="module")
def texts():
    """Synthetic texts from a small vocabulary in which some words are prefixes of others or contain control characters."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "ab",
        "a\x01",
        "a\x1f",
        "É",
        "é",
        "😀",
        "￿",
        "x\xa0y",
        "new york city hall",
        "san josé",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", " ? "]
    generated = {
        doc_id: "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        ).rstrip()
        for doc_id in range(120)
    }
    return generated | {
        200: None,
        201: "",
        202: " .\t",
        203: "la " * 40_000,
        204: generated[0],
    }


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql("top_collocations", corpus_dir, "documents")
    assert (
        expected
        and sorted(map(tuple, top_collocations(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("block_size", [7, 1 << 17])
def test_matches_brute_force_for_any_block_size(spark, texts, block_size):
    result_df = find_collocations(
        make_corpus_df(spark, with_edge_case_rows(texts)),
        least_count=3,
        block_size=block_size,
    )
    expected = sorted(
        reference_collocations(texts, 3),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    expected_ranked = [
        (lang, rank, *row[1:])
        for lang in ("", "en", "und")
        for rank, row in enumerate([row for row in expected if row[0] == lang][:150], 1)
    ]
    assert (
        sorted(map(tuple, rank_collocations(result_df, 150).collect()))
        == expected_ranked
    )


def test_counts_are_exact_with_many_buckets_and_saturated_bitmap(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "_MOST_BITS", 64)
    docs_df = make_corpus_df(spark, texts).selectExpr(
        "coalesce(lang, 'und') AS lang", "coalesce(text, '') AS text"
    )
    with Scratch(spark) as scratch:
        actual = phrase_counts.find_frequent_phrases(
            docs_df, scratch, 4, 4, bucket_bytes=5000
        ).collect()
    expected = (
        (lang, "".join(f"{word} " for word in words), len(words), count)
        for (lang, words), count in reference_ngram_counts(texts).items()
        if count >= 4
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_merge_join_returns_prefix_and_extension_counts():
    # Input phrases in sorted order: the empty phrase, a, a b, a b c, a c, b.
    prefix_counts, extension_counts = merge_join_by_length(
        np.array([0, 1, 2, 3, 2, 1]), np.array([99, 9, 4, 3, 5, 8])
    )
    assert prefix_counts[3, :3].tolist() == [99, 9, 4] and prefix_counts[
        4, :2
    ].tolist() == [99, 9]
    assert extension_counts.tolist() == [9, 5, 3, 0, 0, 0]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left = 2**62
    right = 2**63 - 1
    phrase_df = spark.sql(
        f"SELECT 'en' lang, 'a b ' phrase, {phrase_count} a, array(0, {left}) lefts, array(0, {right}) rights"
    )
    assert _score_phrases(phrase_df).first().score == 2000000 * phrase_count // (
        left + right
    )


@pytest.mark.parametrize(
    "rows", [{}, {1: None, 2: "", 3: "..."}, {1: "too rare to count"}]
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    result_df = rank_collocations(find_collocations(make_corpus_df(spark, rows)), 10)
    assert result_df.isEmpty() and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
