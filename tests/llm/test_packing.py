import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from portalworks.llm.bin_plans import best_fit_decreasing, fix_dominant_bins, plan_bins
from portalworks.llm.packing import assemble_sequences, pack_documents
from portalworks.llm.queries import packed_sequences
from portalworks.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path
from tests.llm.support import make_documents_df, random_text, with_edge_case_rows


def histogram(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1)


def count_bins(bins):
    return sum(group.number for group in bins)


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using bitmask dynamic programming over all item orders."""
    best = {0: (0, capacity)}
    for mask in range(1 << len(sizes)):
        num_bins, fill = best[mask]
        for i, size in enumerate(sizes):
            if not mask >> i & 1:
                candidate = (
                    (num_bins, fill + size)
                    if fill + size <= capacity
                    else (num_bins + 1, size)
                )
                best[mask | 1 << i] = min(best.get(mask | 1 << i, candidate), candidate)
    return best[(1 << len(sizes)) - 1][0]


def assert_valid_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(1), Counter()
    for _ in range(600):
        sizes = [
            rng.randint(rng.choice([1, 6, 8]), rng.choice([14, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        counts = histogram(sizes, 30)
        fixed_bins = fix_dominant_bins(counts)
        remaining_sizes = np.repeat(np.arange(31), counts).tolist()
        assert count_bins(fixed_bins) + optimal_bin_count(
            remaining_sizes, 30
        ) == optimal_bin_count(sizes, 30), sizes
        assert all(group.room >= 0 for group in fixed_bins)
        items_per_bin.update(
            sum(count for _, count in group.items) for group in fixed_bins
        )
    assert set(items_per_bin) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        sizes, residual_capacities = (
            rng.choices(range(1, rng.randint(3, 41)), k=120),
            [],
        )
        for size in sorted(sizes, reverse=True):
            residual = min(
                (residual for residual in residual_capacities if residual >= size),
                default=40,
            )
            if residual < 40:
                residual_capacities.remove(residual)
            residual_capacities.append(residual - size)
        bins = best_fit_decreasing(histogram(sizes, 40))
        assert sorted(
            group.room for group in bins for _ in range(group.number)
        ) == sorted(residual_capacities)


def test_bin_plan_stays_small_for_billions_of_chunks():
    counts = (
        np.random.default_rng(3).random(2049) * 1e8 * np.exp(-np.arange(2049) / 400)
    ).astype(np.int64)
    counts[0] = 0
    bins = sum(plan_bins(counts), [])
    assert sum(len(group.items) for group in bins) < 50_000
    assert (
        sum(count * group.number for group in bins for _, count in group.items)
        == counts.sum()
    )


def test_packs_and_assembles_edge_case_documents_with_skewed_lengths(spark, tokenizer):
    texts = {
        1: random_text(1, 3000),
        2: None,
        3: "",
        -4: " \n",
        5: "a " * 31,
        6: "a " * 32,
    }
    texts |= {
        doc_id: "the same three" if doc_id % 2 else random_text(doc_id, doc_id % 9)
        for doc_id in range(10, 200)
    }
    packed_df = pack_documents(
        make_documents_df(spark, with_edge_case_rows(texts)),
        tokenizer,
        32,
        pieces_per_salt=5,
    )
    rows = packed_df.collect()
    assert_valid_packing(rows, texts, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, corpus_dir, corpus):
    rows = packed_sequences(spark, corpus_dir).collect()
    sequence_lengths = assert_valid_packing(rows, corpus, 2048)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
    assert {row.fixed for row in rows} == {True, False}
