import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from portalworks.llm import tokenizing
from portalworks.llm.queries import token_file_contents
from portalworks.llm.shards import read_manifest
from portalworks.llm.token_files import read_token_files, write_token_files
from portalworks.llm.tokenizing import (
    SharedTokenizer,
    WordEncoder,
    resolve_tokenizer_path,
)
from tests.llm.support import make_documents_df, random_text, with_edge_case_rows


def reference_token_rows(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    offset = 0
    for doc_id in sorted(texts):
        ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )


@pytest.mark.parametrize(
    "name, prefix",
    [("byte_bpe_50k", False), ("word_bpe_49k", False), ("byte_bpe_50k", True)],
)
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name, prefix):
    monkeypatch.setattr(tokenizing, "MOST_REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
    rng = random.Random(1)
    if prefix:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer)
    assert encoder.by_words != prefix
    fragments = [
        *"    \n\n\r\t.,.,!(=\u0338'sé7Σİß中🙂\0\x1c\x85 ́ 　﻿",
        "The",
        "ll",
        "'t",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_shards_store_documents_in_id_order(spark, tokenizer, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {
        doc_id * 37 % 101 - 50: random_text(doc_id, doc_id) for doc_id in range(101)
    }
    texts |= {2**62: None, 77: random_text(0, 90_000)}
    output_dir = tmp_path / "a folder"
    write_token_files(
        make_documents_df(spark, with_edge_case_rows(texts)),
        tokenizer,
        str(output_dir),
        tokens_per_shard=1000,
    )
    # Simulate an orphaned file left by a failed write attempt.
    (output_dir / "shard-000000-lost.bin").write_bytes(b"torn")
    expected = list(reference_token_rows(texts))
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )

    manifest = read_manifest(spark, str(output_dir)).orderBy("base").collect()
    token_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.bin", shard.dtype, "r")
            for shard in manifest
        ]
    )
    assert len(manifest) > 8 and token_ids.itemsize == 2
    assert token_ids.astype("<u4").tobytes() == b"".join(row[3] for row in expected)

    (output_dir / f"{manifest[0].name}.bin").write_bytes(b"torn")
    with pytest.raises(PythonException, match="don't agree in length"):
        read_token_files(spark, str(output_dir)).collect()


def test_large_ids_use_32_bits_and_empty_input_returns_no_rows(
    spark, tokenizer, tmp_path
):
    large_id_tokenizer = SharedTokenizer.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    write_token_files(
        make_documents_df(spark, {1: ""}), large_id_tokenizer, str(tmp_path / "wide")
    )
    assert read_token_files(spark, str(tmp_path / "wide")).first().ids == (
        70_000
    ).to_bytes(4, "little")
    write_token_files(make_documents_df(spark, []), tokenizer, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_sample_corpus_matches_reference_encoding(spark, corpus_dir, corpus):
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_token_rows(corpus)]
    assert (
        sorted(map(tuple, token_file_contents(spark, corpus_dir).collect())) == expected
    )
