import hashlib
import random
from collections import defaultdict

import pytest

from portalworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    screen,
)
from portalworks.llm.queries import exact_copies
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    run_reference_sql,
    with_edge_case_rows,
)

LONG_TEXT = random_text(1, 200_000)
TEXTS = {
    9: "a b",
    8: "a\tb",
    7: "ab",
    6: "a b",
    5: "A b",
    4: None,
    3: "",
    2: "\x0b\x0c",
    10: LONG_TEXT,
    11: LONG_TEXT + "x",
}


@pytest.mark.parametrize("most_filter_bytes", [1 << 20, 8])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, most_filter_bytes):
    result = collect_by_id(
        find_exact_duplicates(
            make_documents_df(spark, with_edge_case_rows(TEXTS)),
            most_filter_bytes=most_filter_bytes,
        )
    )
    expected_keep_ids = {9: 8, 8: 8, 7: 8, 6: 6, 5: 5, 4: 2, 3: 2, 2: 2, 10: 10, 11: 11}
    assert {doc_id: row.keep_id for doc_id, row in result.items()} == expected_keep_ids
    assert tuple(result[7]) == (7, 8, 3, False, hashlib.sha256(b"ab").hexdigest())


@pytest.mark.parametrize("size", [0, 500])
def test_random_texts_match_python_reference(spark, size):
    rng = random.Random(1)
    ids_by_digest = defaultdict(list)
    expected = {}
    texts = {
        doc_id: "".join(rng.choices("a😀 \t\x0b\xa0\x1c", k=rng.randint(0, 7)))
        for doc_id in range(size)
    }
    for doc_id, text in texts.items():
        ids_by_digest[
            hashlib.sha256(b"".join(text.encode().split())).hexdigest()
        ].append(doc_id)
    for digest, doc_ids in ids_by_digest.items():
        keep_id = max(doc_ids, key=lambda doc_id: len(texts[doc_id]))
        expected |= {
            doc_id: (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        }
    assert (
        collect_by_id(find_exact_duplicates(make_documents_df(spark, texts)))
        == expected
    )


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    # A third of the rows share one text, and every hundredth row has a duplicate in another partition.
    content_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN id % 15000 ELSE id END"
    )
    digest_expr = f"unhex(sha2(string({content_expr}), 256)) AS digest"
    digests_df = spark.range(0, 30_000, 1, 7).selectExpr(
        "id AS doc_id", "0 AS length", digest_expr
    )
    candidate_ids = {
        row.doc_id for row in screen(digests_df, words=7500).filter("suspect").collect()
    }
    duplicate_ids = {
        doc_id for doc_id in range(30_000) if doc_id % 3 == 0 or doc_id % 100 == 1
    }
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 100


def test_drop_exact_duplicates_preserves_schema(spark):
    docs_df = make_documents_df(spark, with_edge_case_rows(TEXTS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert {doc_id: row.text for doc_id, row in collect_by_id(deduped_df).items()} == {
        n: TEXTS[n] for n in (2, 5, 6, 8, 10, 11)
    }


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    actual = sorted(map(tuple, exact_copies(spark, corpus_dir).collect()))
    assert actual == run_reference_sql("exact_copies", corpus_dir, "documents")
