import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from portalworks.llm import decontamination, passage_search
from portalworks.llm.decontamination import (
    LeakCriteria,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from portalworks.llm.passage_search import PassageIndex
from portalworks.llm.passage_sieve import PassagePrefilter, sample_qgrams
from portalworks.llm.queries import benchmark_leaks
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = {
    1: random_text(1, 12),
    2: random_text(2, 80),
    3: "so short",
    4: None,
    5: "",
}
TEXTS = {
    10: f"{random_text(10, 50)} {BENCHMARK_ITEMS[1]} {random_text(11, 50)}",
    11: BENCHMARK_ITEMS[1].replace("ß", "s").upper().replace(" ", " ,\n"),
    12: BENCHMARK_ITEMS[1][:20] + "xq" + BENCHMARK_ITEMS[1][21:],
    13: f"{random_text(13, 300_000)} 🙂 {BENCHMARK_ITEMS[2][150:320]}",
    14: f"{random_text(14, 20)} {BENCHMARK_ITEMS[1][:35]}",
    15: f"{BENCHMARK_ITEMS[1][35:]} so short",
    16: None,
    17: "",
}


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id LONG, text STRING")


def reference_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, using unbanded dynamic programming."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        next_row = [row[0] + 1]
        for pos, text_char in enumerate(text):
            next_row.append(
                min(
                    row[pos] + (text_char != passage_char),
                    row[pos + 1] + 1,
                    next_row[-1] + 1,
                )
            )
        row = next_row
    return min(row)


@pytest.mark.parametrize("error_rate, q", [(0.1, 8), (0.25, 3), (0.0, 5)])
def test_qgram_filter_and_banded_alignment_find_all_matches(monkeypatch, error_rate, q):
    monkeypatch.setattr(passage_search, "_MOST_HITS", 20)
    rng = random.Random(q)
    for _ in range(150):
        passages = [rng.choices([1, 2, 3], k=rng.randint(4, 50)) for _ in range(4)]
        text = list(rng.choice(passages))
        for _ in range(rng.randint(0, 7)):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                [1, 2, 4], k=rng.randint(0, 1)
            )
        text[:0] = rng.choices([1, 2, 3], k=rng.choice([0, 20]))
        text += rng.choices([1, 4], k=rng.choice([0, 9]))
        matches = (
            PassageIndex(list(map(np.array, passages)), error_rate, q)
            .search(np.array(text, np.uint32))
            .T.tolist()
        )
        distances = {
            passage_id: reference_edit_distance(passage, text)
            for passage_id, passage in enumerate(passages)
        }
        expected = {
            passage_id: edits
            for passage_id, edits in distances.items()
            if edits <= len(passages[passage_id]) * error_rate + 1e-9
        }
        assert {
            passage_id: edits for passage_id, edits, *_ in sorted(matches, reverse=True)
        } == expected


def test_qgram_filter_returns_no_candidates_for_unrelated_text():
    def to_code_points(text):
        return np.array(list(map(ord, text)), np.uint32)

    index = PassageIndex(
        [to_code_points(random_text(seed, 16)) for seed in range(200)], 0.1, 8
    )
    assert len(index.candidates(to_code_points(random_text(1000, 50_000)))[0]) == 0


@pytest.mark.parametrize("passages_per_block", [1000, 4])
def test_finds_edited_and_partial_leaks_with_offsets(spark, passages_per_block):
    docs_df = make_documents_df(spark, with_edge_case_rows(TEXTS))
    benchmark_df = make_benchmark_df(spark, [*BENCHMARK_ITEMS.items()] * 2)
    leaks = find_leaks(
        docs_df, benchmark_df, LeakCriteria(passages_per_block=passages_per_block)
    ).collect()
    assert {(row.doc_id, row.item_id) for row in leaks} == {
        (10, 1),
        (11, 1),
        (12, 1),
        (13, 2),
        (15, 3),
    }
    leaks_by_id = {row.doc_id: row for row in leaks}
    assert (leaks_by_id[10].edits, leaks_by_id[12].edits) == (0, 2)
    assert TEXTS[10][leaks_by_id[10].start : leaks_by_id[10].end] == BENCHMARK_ITEMS[1]
    assert TEXTS[13][leaks_by_id[13].start : leaks_by_id[13].end] in BENCHMARK_ITEMS[2]


def test_finds_passage_at_any_offset_in_benchmark_item(spark):
    item = random_text(3, 80).replace(" ", "")
    verbatim = [item[start : start + 100] for start in range(len(item) - 99)]
    # Corrupt each passage with the maximum of ten allowed edits, then with one more.
    at_limit = [
        "".join("x" if pos % 10 == 5 else char for pos, char in enumerate(text))
        for text in verbatim
    ]
    over_limit = [f"{text[:50]}x{text[51:]}" for text in at_limit]
    docs_df = make_documents_df(spark, enumerate(verbatim + at_limit + over_limit))
    report = collect_by_id(
        flag_contamination(docs_df, make_benchmark_df(spark, [(1, item)]))
    )
    assert [report[doc_id].edits for doc_id in sorted(report)] == [
        n for n in (0, 10, None) for _ in verbatim
    ]


def test_short_items_require_full_match_and_report_prefers_longest_then_lowest_id(
    spark,
):
    items = {
        5: "What is the capital of Peru?",
        4: "WHAT is the capital of Peru",
        3: "秘鲁的首都",
        2: "Peru",
        1: "x",
        0: "?",
    }
    texts = [
        "So what is the capital of Peru?",
        "请问秘鲁的首都在哪",
        "What is the capitol of Peru",
        "Perugia's box",
        "x",
    ]
    report = collect_by_id(
        flag_contamination(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, items.items()),
        )
    )
    assert [report[doc_id][2:] for doc_id in range(5)] == [
        (3, 4, 0, 27),
        (1, 3, 0, 5),
        (1, 2, 0, 4),
        (0, None, None, None),
        (1, 1, 0, 1),
    ]


@pytest.mark.parametrize("passages_per_block", [1000, 2])
def test_leaks_match_brute_force_alignment_of_all_windows(spark, passages_per_block):
    def normalise(text):
        return re.sub("[ ,]+", " ", text.lower())

    rng, expected = random.Random(5), {}
    items = {item_id: random_text(item_id, rng.randint(6, 10)) for item_id in range(3)}
    texts = {}
    for doc_id in range(24):
        # Corrupt a benchmark item with random edits.
        text = list(rng.choice(items)[rng.choice([0, 6]) :])
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xA, ", k=rng.randint(0, 1)
            )
        texts[doc_id] = f"so {''.join(text)} then"
        for item_id, item in items.items():
            windows = [
                item[start : start + 40] for start in range(max(1, len(item) - 39))
            ]
            if (
                edits := min(
                    reference_edit_distance(window, normalise(texts[doc_id]))
                    for window in windows
                )
            ) <= len(windows[0]) / 10:
                expected[doc_id, item_id] = edits
    criteria = LeakCriteria(
        passage_chars=40, exact_chars=10, passages_per_block=passages_per_block
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items.items()),
        criteria,
    )
    assert {
        row[:2]: row[2]
        for row in leaks_df.groupBy("doc_id", "item_id").min("edits").collect()
    } == expected
    assert 5 < len(expected) < len(texts)


def test_windowed_search_matches_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        passage = rng.choices([1, 2, 3], k=rng.randint(20, 45))
        text = passage[rng.randint(0, len(passage) - 20) :][:22]
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                [1, 2, 4], k=rng.randint(0, 1)
            )
        min_distance = min(
            reference_edit_distance(passage[start : start + 20], text)
            for start in range(len(passage) - 19)
        )
        edits = PassageIndex([np.array(passage)], 0.1, 4, window=20).search(
            np.array(text, np.uint32)
        )[1]
        assert min(edits, default=None) == (min_distance if min_distance <= 2 else None)


@pytest.mark.parametrize("window, error_rate", [(20, 0.1), (30, 0.3), (12, 0.0)])
def test_prefilter_has_no_false_negatives(monkeypatch, window, error_rate):
    monkeypatch.setattr(passage_search, "_MOST_HITS", 5)
    rng, num_matches = random.Random(window), 0
    for _ in range(200):
        section = rng.choices(range(1, 20), k=rng.randint(1, 45))
        length = min(window, len(section))
        max_edits = int(length * error_rate)
        text = section[rng.randint(0, len(section) - length) :][:length]
        for _ in range(rng.randint(max_edits, max_edits + 2)):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = [20] * rng.randint(0, 1)
        windows = (
            section[start : start + length]
            for start in range(len(section) - length + 1)
        )
        if any(
            reference_edit_distance(passage, text) <= max_edits for passage in windows
        ):
            samples = sample_qgrams(np.array(section), length, max_edits, 8)
            prefilter = PassagePrefilter(
                pa.Table.from_pylist([samples]), window, int(window * error_rate)
            )
            assert prefilter.candidates(
                np.array([21] * rng.randint(0, 9) + text, np.uint32)
            ).size
            num_matches += 1
    assert num_matches > 50


def test_prefilter_rejects_short_shared_phrase():
    item, unrelated = (
        np.array(list(map(ord, random_text(seed, 150))), np.uint32) for seed in (1, 2)
    )
    prefilter = PassagePrefilter(
        pa.Table.from_pylist([sample_qgrams(item, 100, 10, 8)]), 100, 10
    )
    with_phrase, with_passage = (
        np.concatenate([unrelated, item[200 : 200 + length], unrelated])
        for length in (35, 100)
    )
    assert (
        not prefilter.candidates(with_phrase).size
        and prefilter.candidates(with_passage).size
    )


def test_multi_block_benchmark_finds_same_leaks_in_single_scan(spark, monkeypatch):
    rng = random.Random(6)
    items = [(n, random_text(100 + n, rng.choice([7, 30, 400]))) for n in range(12)] + [
        (None, "Peru"),
        (12, "秘鲁的首都"),
    ]
    # A region boundary inside one of these long words can look like a whole-word match for a short item.
    texts = {
        100: "".join(f"Peru {'peru' * n} " for n in range(60, 120)),
        101: "perux" * 200,
    }
    texts |= {102: "请问秘鲁的首都在哪", 103: None}
    for doc_id in range(60):
        item = rng.choice(items)[1]
        # Corrupt an excerpt of the item with random edits.
        leak = list(item[rng.randint(0, max(0, len(item) - 150)) :][:300])
        for _ in range(rng.randint(0, len(leak) // 7)):
            pos = rng.randrange(len(leak))
            leak[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xA, ", k=rng.randint(0, 1)
            )
        prefix, suffix = (
            random_text(doc_id + seed, rng.choice([0, 3000])) for seed in (200, 300)
        )
        texts[doc_id] = f"{prefix} {''.join(leak)} {suffix}".strip()
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    expected = set(find_leaks(docs_df, benchmark_df).collect())
    assert len({row.doc_id for row in expected}) > 40

    original_regions = decontamination._regions
    chars_per_scan = []

    def spy_regions(*args):
        regions_df = original_regions(*args)
        chars_per_scan.append(regions_df.selectExpr("sum(length(text))").first()[0])
        return regions_df

    monkeypatch.setattr(decontamination, "_regions", spy_regions)
    assert (
        set(
            find_leaks(
                docs_df, benchmark_df, LeakCriteria(passages_per_block=40)
            ).collect()
        )
        == expected
    )
    assert (
        len(chars_per_scan) == 1
        and chars_per_scan[0] < sum(len(text or "") for text in texts.values()) / 5
    )
    low_memory_criteria = LeakCriteria(
        passages_per_block=60, samples_per_scan=600, region_bytes_per_task=20_000
    )
    assert (
        set(find_leaks(docs_df, benchmark_df, low_memory_criteria).collect())
        == expected
    )
    assert len(chars_per_scan) > 2
    assert (
        find_leaks(
            make_documents_df(spark, []), benchmark_df, low_memory_criteria
        ).collect()
        == []
    )


def test_keeps_clean_documents_and_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, with_edge_case_rows(TEXTS))
    assert set(
        collect_by_id(
            drop_contaminated(
                docs_df, make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[1])])
            )
        )
    ) == {13, 14, 15, 16, 17}
    assert [
        row.contaminated
        for row in flag_contamination(docs_df, make_benchmark_df(spark, [])).collect()
    ] == [False] * len(TEXTS)
    assert (
        flag_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        ).collect()
        == []
    )


def test_sample_corpus_is_consistent_with_substring_search(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    report = collect_by_id(benchmark_leaks(spark, corpus_dir))
    verbatim_ids = {
        doc_id for doc_id, text in corpus.items() if any(item in text for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in report.items() if row.contaminated}
    assert set(report) == set(corpus) and verbatim_ids and verbatim_ids <= flagged_ids
    for doc_id in flagged_ids - verbatim_ids:
        words = items[report[doc_id].item_id].lower().split()
        assert sum(word in corpus[doc_id].lower() for word in words) > len(words) / 2
