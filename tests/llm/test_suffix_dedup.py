import hashlib
import random
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest

from portalworks.llm.queries import repeated_passages
from portalworks.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from portalworks.llm.suffix_dedup import remove_repeated_spans
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def reference_suffix_dedup(texts, window_size):
    """Return the retained bytes and removed span count per document ID, using a set of all sliding windows."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
            seen.add(data[start : start + window_size])
        results[doc_id] = bytes(compress(data, keep_mask)), sum(
            not is_kept for is_kept, _ in groupby(keep_mask)
        )
    return results


def assert_dedup_matches_reference(spark, texts, window_size, **options):
    actual = collect_by_id(
        remove_repeated_spans(
            make_documents_df(spark, with_edge_case_rows(texts)), window_size, **options
        )
    )
    assert {
        doc_id: (row.kept, len(row.removed)) for doc_id, row in actual.items()
    } == reference_suffix_dedup(texts, window_size)
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in actual.values())


def test_longest_previous_factors_match_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        data, starts = bytes(rng.choices(b"ab\xff", [5, 2, 1], k=70)), np.array(
            rng.sample(range(59), 59)
        )
        order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, 12)
        expected = [
            max(
                (
                    len(commonprefix([data[earlier:], data[start : start + 12]]))
                    for earlier in range(start)
                ),
                default=0,
            )
            for start in starts[order]
        ]
        assert longest_previous_factors(starts[order], lcp).tolist() == expected


@pytest.mark.parametrize(
    "length, suffixes_per_array", [(12, 100_000), (12, 20), (2, 50)]
)
def test_dense_repeats_match_reference(spark, length, suffixes_per_array):
    rng = random.Random(length)
    texts = {
        rng.getrandbits(62) - 2**61: "".join(rng.choices("aé", k=rng.randint(0, 90)))
        for _ in range(60)
    }
    assert_dedup_matches_reference(
        spark, texts, length, suffixes_per_array=suffixes_per_array
    )


def test_handles_boundaries_overlaps_and_very_long_texts(spark):
    passage = random_text(1, 60).encode("ascii", "ignore").decode()
    long_text = random_text(2, 60_000)
    texts = {
        1: passage[:60],
        2: passage[60:150],
        3: passage[:150],
        4: f"<{passage[:99]}>",
        5: f"[{passage[:100]}]",
    }
    texts |= {
        6: None,
        7: "",
        8: "z" * 100,
        9: "y" * 101,
        10: "ab" * 40_000,
        11: long_text + long_text[1000:200_000],
        12: long_text,
    }
    assert_dedup_matches_reference(spark, texts, 100)


def test_deduplicates_frequent_line_across_many_suffix_arrays(spark):
    line = random_text(0, 12)
    texts = {
        doc_id: f"{random_text(doc_id, 20)} {line} {random_text(1000 + doc_id % 40, 9)}"
        for doc_id in range(1, 300)
    }
    assert_dedup_matches_reference(spark, texts, 100, suffixes_per_array=300)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    actual = collect_by_id(repeated_passages(spark, corpus_dir))
    for doc_id, (retained, span_count) in reference_suffix_dedup(corpus, 100).items():
        size = len(corpus[doc_id].encode())
        assert tuple(actual[doc_id]) == (
            doc_id,
            size,
            size - len(retained),
            span_count,
            hashlib.sha256(retained).hexdigest(),
        )
