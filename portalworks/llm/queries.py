"""Queries that run each operator on a full table in a corpus directory, using production settings.

Results are compact reports, with hashes and counts in place of the texts, spans and ids that the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.llm.clustering import cluster_vectors
from portalworks.llm.collocations import find_collocations, rank_collocations
from portalworks.llm.corpus import in_fold, read_corpus_table
from portalworks.llm.decontamination import flag_contamination
from portalworks.llm.exact_dedup import find_exact_duplicates
from portalworks.llm.language_model import score_texts, train_class_model
from portalworks.llm.near_dedup import find_near_duplicates
from portalworks.llm.packing import assemble_sequences, pack_documents
from portalworks.llm.pii import detect_pii
from portalworks.llm.suffix_dedup import remove_repeated_spans
from portalworks.llm.token_files import read_token_files, write_token_files
from portalworks.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path
from portalworks.llm.toxicity import score_toxicity, train_toxicity_model
from portalworks.llm.vector_search import build_index, search
from portalworks.llm.vectors import quantise_embeddings
from portalworks.llm.warc import (
    build_page_index,
    read_records,
    write_pages,
    list_committed_archives,
)
from portalworks.session import scratch_folder

# PII types that are reported regardless of context.
HIGH_CONFIDENCE_PII_TYPES = ("email", "ip", "card", "phone")


def _tokenize_and_pack(
    docs: DataFrame, tokenizer_dir: str | None, with_ids: bool
) -> DataFrame:
    tokenizer = SharedTokenizer.load(
        docs.sparkSession,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=0,
    )
    return pack_documents(docs, tokenizer, capacity=2048, with_ids=with_ids)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 2048 token ``ids``, with the ``doc_ids`` and ``lengths`` of their chunks."""
    return assemble_sequences(_tokenize_and_pack(docs, tokenizer_dir, with_ids=True))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents using best-fit packing and return the sequence and offset of each chunk."""
    return _tokenize_and_pack(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir, with_ids=False
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, with a fifth of the labels held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark passage."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based trigram model, with a seventh of them held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "perplexity",
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 bytes or more and report on the remaining text of each document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in HIGH_CONFIDENCE_PII_TYPES
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {HIGH_CONFIDENCE_PII_TYPES})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return a summary row per document."""
    output_dir = output_dir or scratch_folder(spark)
    tokenizer = SharedTokenizer.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, output_dir
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return an index of the pages."""
    output_dir = output_dir or scratch_folder(spark)
    write_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return build_page_index(read_records(list_committed_archives(spark, output_dir)))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 16 clusters."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64, dimensions=64
    )
    return cluster_vectors(vectors, clusters=16, rounds=3).selectExpr(
        "* EXCEPT (centroid)", "sha2(array_join(centroid, ','), 256) AS centroid_sha256"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, ranked by cohesion."""
    return rank_collocations(
        find_collocations(read_corpus_table(spark, data_dir, "documents")), limit=2000
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product of every twentieth embedding, excluding itself."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return search(
        build_index(vectors),
        vectors.filter("vec_id % 20 = 0"),
        k=20,
        exclude_own_id=True,
    )
