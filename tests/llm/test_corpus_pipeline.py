from collections import Counter
from itertools import batched
from tempfile import mkdtemp

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from portalworks.llm import corpus, scratch
from portalworks.llm.scratch import stored
from portalworks.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def write_corpus(spark, output_dir, document_rows, label_rows, benchmark_rows):
    make_documents_df(spark, document_rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(label_rows, "doc_id LONG, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id LONG, text STRING").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    # Synthetic toxic documents; the last one is unlabelled.
    toxic = {
        doc_id: f"{random_text(doc_id, 40)} you wretched numbskull"
        for doc_id in range(100, 121)
    }
    clean = {doc_id: random_text(doc_id, 300) for doc_id in range(1, 60)} | {
        60: None,
        61: random_text(61, 50_000),
    }
    exact_dups = {200: clean[1].replace(" ", ""), 201: ""}
    near_dups = {300: clean[2] + " more"}
    leaked = {400: f"{random_text(400, 50)} {random_text(999, 30)}"}
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(1, 50), *range(100, 120)]
    ]
    write_corpus(
        spark,
        tmp_path,
        with_edge_case_rows(clean | toxic | exact_dups | near_dups | leaked),
        labels,
        [(1, random_text(999, 30))],
    )

    docs_df = source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_by_stage = [
        clean | exact_dups | near_dups | leaked,
        clean | near_dups | leaked,
        clean | leaked,
        clean,
    ]
    for (stage_name, stage), expected_texts in zip(
        corpus_pipeline.STAGES, expected_by_stage
    ):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        assert {
            doc_id: row.text for doc_id, row in collect_by_id(docs_df).items()
        } == expected_texts, stage_name

    chunks = Counter()
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("word_bpe_49k.json", None))
    )
    for row in corpus_pipeline.packing(spark, docs_df, str(tmp_path)).collect():
        assert len(row.ids) <= 4 * 2048
        chunks.update(
            zip(
                row.doc_ids,
                map(
                    tuple,
                    np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)),
                ),
            )
        )
    encoded = {
        doc_id: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in clean.items()
    }
    assert chunks == Counter(
        (doc_id, chunk)
        for doc_id, token_ids in encoded.items()
        for chunk in batched(token_ids, 2048)
    )


def test_pipeline_handles_empty_corpus_and_keeps_only_final_table(
    spark, tmp_path, monkeypatch
):
    write_corpus(spark, tmp_path, [], [], [])
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda _: mkdtemp(prefix="scratch", dir=tmp_path)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("scratch*/*"))) == 1


def test_exclude_documents_skips_broadcast_above_id_limit(spark, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", 1)
    result_df = corpus.exclude_documents(
        make_documents_df(spark, {1: "a", 2: "b", 3: "c"}),
        make_documents_df(spark, {1: "", 3: ""}),
    )
    assert set(collect_by_id(result_df)) == {2}
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
