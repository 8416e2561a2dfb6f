"""Small test corpora and shared helpers. All texts in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa

from portalworks.statements import load_sql

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "count",
    "digest",
    "length",
    "score",
    "kept",
    "id",
    "row",
    "label",
    "block",
    "start",
    "class_id",
)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs or a dict, adding extra columns with clashing names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    table = pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_edge_case_rows(texts):
    """Return the rows of `texts` plus three that must not affect results: a null ID, a duplicate and a null-text duplicate."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    return [*texts.items(), (None, text), (doc_id, text), (doc_id, None)]


def random_text(seed, num_words):
    """Generate a text of random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdefgiklmnoprstuzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_sql(query_name, data_dir, table_name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return sorted(connection.sql(load_sql(query_name)).fetchall())


def make_embeddings_df(spark, rows, partitions=3):
    """Build a DataFrame from (vec_id, embedding) pairs or a dict, adding extra columns with clashing names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in (*CLASHING_COLUMNS, "vector", "cluster", "shard")
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def with_edge_case_vectors(vectors):
    """Return the rows of `vectors` plus duplicate-ID and invalid rows that must not affect results."""
    vec_id, vector = next(iter(vectors.items()))
    invalid_vectors = (
        [bad_value, *vector[1:]]
        for bad_value in (None, float("nan"), float("inf"), -float("inf"))
    )
    smaller_vector = [vector[0] - 1, *vector[1:]]
    invalid_rows = [
        (None, vector),
        (10**9, None),
        *enumerate(invalid_vectors, 10**9 + 1),
    ]
    return [
        *vectors.items(),
        (vec_id, vector),
        (vec_id, smaller_vector),
        (vec_id, None),
        *invalid_rows,
    ]
