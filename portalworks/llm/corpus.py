"""Shared helpers for reading, normalising, deduplicating and filtering document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.frames import summarise
from portalworks.llm.scratch import Scratch, stored

# A broadcast hash table of this many 64-bit ids takes a few tens of megabytes.
MOST_BROADCAST_IDS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate on it, keeping the row with the maximum ``content``.

    Ids are almost always unique already, and checking that first shuffles only the ids, not the content.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if (
        rows.select(F.col(key).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return rows
    keyed_rows = rows.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    return (
        keyed_rows.groupBy("id")
        .agg(F.max_by("row", F.struct(f"row.{content}")).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` deduplicated to exactly one row per id."""
    return deduplicate_by_id(select_texts(docs))


def find_duplicate_ids(
    rows: DataFrame, scratch: Scratch, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Map each exact duplicate to ``original_id``, the smallest id with that content. Content is never shuffled."""
    digests = scratch.table(
        rows.select(key, F.unhex(F.sha2(content, 256)).alias("digest"))
    )
    groups = summarise(digests, "digest", original_id=f"min({key})", size="count(*)")
    duplicates = digests.join(scratch.table(groups.filter("size > 1")), "digest")
    return scratch.table(
        duplicates.filter(f"{key} != original_id").select(key, "original_id")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialised table of fixed-width rows and add a broadcast hint if it is small enough."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    ids = broadcast_if_small(stored(rejected.select("doc_id").distinct())).alias(
        "rejected"
    )
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(ids, F.expr("docs.doc_id = rejected.doc_id"), "left_anti")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold`` out of ``n_folds``, based only on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
