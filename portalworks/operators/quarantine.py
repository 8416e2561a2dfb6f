"""Flag invalid rows for quarantine while keeping them in the same DataFrame as valid rows.

Readers and checks never drop a row. They record validation errors in a ``_problems`` column,
which is null for valid rows, and an unreadable file becomes a single invalid row. A load then
writes the table and the quarantine in the same pass, so no source is parsed twice.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import with_columns_no_pushdown
from portalworks.functions.sql import collect_matching_cases, literal, quote_column_list

PROBLEMS = "_problems"
RAW_VALUES = "_raw_values"
ORIGIN = "_origin"
QUARANTINE_COLUMNS = (PROBLEMS, RAW_VALUES, ORIGIN)

BAD_CONFIG = "bad_config"
UNDECODABLE = "undecodable"
ABSENT = "absent"
UNREADABLE = "unreadable"
BROKEN_LINE = "broken_line"
MISSING_COLUMN = "missing_column"
BAD_VALUE = "bad_value"
MISSING_KEY = "missing_key"
REPEATED_KEY = "repeated_key"


def problem(reason: str, column_name: str = "NULL", raw_value: str = "NULL") -> str:
    """Build one ``_problems`` entry; ``column_name`` and ``raw_value`` are SQL expressions."""
    return (
        f"named_struct('reason', {literal(reason)},"
        f" 'column_name', CAST({column_name} AS STRING), 'raw_value', CAST({raw_value} AS STRING))"
    )


def flag_problems(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Flag rows with every matching problem; ``checks`` maps each ``problem`` to its failure condition."""
    if not checks:
        return df
    any_failed = " OR ".join(f"({condition})" for condition in checks.values())
    return set_problems(
        df, f"CASE WHEN {any_failed} THEN {collect_matching_cases(checks)} END"
    )


def set_problems(df: DataFrame, problems_expr: str) -> DataFrame:
    """Set ``_problems`` from an expression, except on rows that failed an earlier check."""
    if PROBLEMS in df.columns:
        problems_expr = f"coalesce({PROBLEMS}, {problems_expr})"
    return df.withColumn(PROBLEMS, F.expr(problems_expr))


def select_with_quarantine_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``selectExpr``, preserving any quarantine columns."""
    return df.selectExpr(
        *columns, *(name for name in QUARANTINE_COLUMNS if name in df.columns)
    )


def drop_position_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the source position columns, preserving them as JSON in ``_origin`` for rejected rows."""
    if columns and PROBLEMS in df.columns:
        df = df.selectExpr(
            "*",
            f"IF({PROBLEMS} IS NULL, NULL, to_json(struct({quote_column_list(columns)}))) AS {ORIGIN}",
        )
    return df.drop(*columns)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows as they would be published, without the quarantine columns."""
    if PROBLEMS not in df.columns:
        return df
    return (
        with_columns_no_pushdown(df, _is_good=f"{PROBLEMS} IS NULL")
        .filter("_is_good")
        .drop("_is_good", *QUARANTINE_COLUMNS)
    )


def fail_on_file_errors(
    df: DataFrame, path_column: str, record_number_column: str
) -> DataFrame:
    """Fail the query on any file-level error row, identified by a null ``record_number_column``."""
    return df.filter(
        f"IF({record_number_column} IS NULL, raise_error(concat({path_column}, ': ', to_json({PROBLEMS}))), TRUE)"
    )


def explode_problems(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per problem, with ``keep_columns``, reason, column_name and raw_value."""
    # With a plain inline, Spark would infer a filter that re-evaluates every upstream check.
    return df.selectExpr(*keep_columns, f"inline_outer({PROBLEMS})").filter(
        "reason IS NOT NULL"
    )
