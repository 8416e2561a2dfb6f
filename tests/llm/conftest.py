import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample document texts keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
