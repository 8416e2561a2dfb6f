"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portalworks.sources.tables import SCHEMAS

JSON_COLUMNS = ("geometry", "details", "json_value")


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing dict keys become null."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, schema, *rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_input_file(data_dir, table, *rows):
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def list_data_files(table):
    """Map each of a table's data files to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(table.root).rglob("part-*")}


def query(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def _normalize_value(name, value):
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if name in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected dicts, ignoring row order, JSON formatting and float rounding."""
    expected = list(expected)
    assert all(row.keys() == set(actual.columns) for row in expected[:1])
    actual_counts, expected_counts = (
        Counter(
            tuple((name, _normalize_value(name, row[name])) for name in actual.columns)
            for row in rows
        )
        for rows in (actual.toArrow().to_pylist(), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"
