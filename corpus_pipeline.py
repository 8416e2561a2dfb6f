"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last filters documents
without changing their schema or text. Null text is treated as empty, rows without a ``doc_id`` are
dropped, rows are deduplicated by ``doc_id``, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from portalworks.llm.corpus import read_corpus_table
from portalworks.llm.decontamination import drop_contaminated
from portalworks.llm.exact_dedup import drop_exact_duplicates
from portalworks.llm.near_dedup import drop_near_duplicates
from portalworks.llm.queries import training_sequences
from portalworks.llm.scratch import Scratch, temporary_results
from portalworks.llm.toxicity import drop_toxic, train_toxicity_model
from portalworks.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it flags as toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token IDs into training sequences."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    A stage's output is deleted once the next stage finishes, so only the sequences remain in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        with previous_scratch, temporary_results(spark):
            current_scratch = Scratch(spark)
            docs = current_scratch.table(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


if __name__ == "__main__":
    arguments = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    arguments.add_argument("corpus", help="folder of the input tables")
    arguments.add_argument("output", help="new Parquet folder for the sequences")
    options = arguments.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
