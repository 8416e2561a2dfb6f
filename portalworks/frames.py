"""Common DataFrame helpers that take column expressions as SQL strings."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.functions.sql import literal, quoted


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the existing columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``with_columns``, but block predicate pushdown for expensive expressions that are filtered on next.

    Spark would otherwise inline the expression into every filter that references it. It cannot push such
    a filter below a generator, so the values are computed in a generator that yields a single row.
    """
    temp_columns = {name: f"_once_{index}" for index, name in enumerate(expressions)}
    stacked_df = rows.selectExpr(
        "*",
        f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(temp_columns.values())})",
    )
    return with_columns(stacked_df, **temp_columns).drop(*temp_columns.values())


def select_with_aliases(
    rows: DataFrame, /, *keep: str, **expressions: str
) -> DataFrame:
    """Select the ``keep`` columns followed by aliased expressions. Fields of a null struct evaluate to null."""
    return rows.selectExpr(
        *keep,
        *(
            f"{expression} AS {quoted(name)}"
            for name, expression in expressions.items()
        ),
    )


def summarise(rows: DataFrame, /, *by: str, **aggregates: str) -> DataFrame:
    """Group by the ``by`` columns and compute the named SQL aggregates."""
    agg_columns = (
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in aggregates.items()
    )
    return rows.groupBy(*map(quoted, by)).agg(*agg_columns)


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small run-report DataFrame, for example with one row per load."""
    json_literal = literal(json.dumps(list(rows), default=str))
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline(from_json({json_literal}, {literal(f'ARRAY<STRUCT<{schema}>>')}))"
    )
