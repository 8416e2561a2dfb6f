"""Parse CSV files stored in a table, one ``body`` per row, each with its own header.

Spark's CSV source reads from paths and applies one header to all files. Landed files vary in
their columns and column order, so each body is parsed with built-in SQL expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalworks.fields import Field
from portalworks.frames import with_columns, select_with_aliases
from portalworks.functions.csv_text import (
    column_index,
    split_csv_fields,
    split_csv_records,
    parse_csv_header,
)
from portalworks.functions.geometry import (
    GEOMETRY_COLUMN,
    LATITUDE_NAMES,
    LONGITUDE_NAMES,
    find_last_matching_column,
    coalesce_geometry,
)
from portalworks.functions.sql import literal, quoted
from portalworks.operators.quarantine import (
    MISSING_COLUMN,
    PROBLEMS,
    UNREADABLE,
    flag_problems,
    problem,
)
from portalworks.sources.records import FILE_CONTENT_COLUMNS, explode_records

_OUTER_WHITESPACE_PATTERN = literal(r"(?U)\A\s+|\s+\z")


def split_csv(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``header`` and the raw ``records``, which are null for an unreadable file."""
    split_df = with_columns(files_df, body=split_csv_records("body"))
    return with_columns(
        split_df,
        header=parse_csv_header("get(body, 0)"),
        records="slice(body, 2, array_size(body))",
    ).drop("body")


def read_csv(
    files_df: DataFrame,
    fields: Sequence[Field],
    number: str = "record_no",
    *,
    trim_names: bool = False,
) -> DataFrame:
    """Return one row per CSV record, with the declared columns as raw strings, matched by exact header name.

    File metadata columns are passed through to every row. A file that is unreadable or is missing a
    declared column yields a single row with validation errors instead of its records. Only a declared
    ``geometry`` column is optional; if absent, it is derived from the coordinate columns. With
    ``trim_names``, leading and trailing whitespace is ignored when matching names.
    """
    passthrough_columns = [
        quoted(name) for name in files_df.columns if name not in FILE_CONTENT_COLUMNS
    ]
    name_exprs = [
        literal(field.source_name.strip() if trim_names else field.source_name)
        for field in fields
    ]
    checks = {problem(UNREADABLE): "records IS NULL"} | {
        problem(
            MISSING_COLUMN, name
        ): f"records IS NOT NULL AND NOT array_contains(header, {name})"
        for name in name_exprs
        if name != literal(GEOMETRY_COLUMN)
    }
    column_exprs = {
        field.name: f"get(record, _places[{index}])"
        for index, field in enumerate(fields)
    }
    if GEOMETRY_COLUMN in column_exprs:
        longitude, latitude = (
            f"get(record, _places[{len(name_exprs) + offset}])" for offset in (0, 1)
        )
        name_exprs += [
            find_last_matching_column("header", LONGITUDE_NAMES),
            find_last_matching_column("header", LATITUDE_NAMES),
        ]
        column_exprs[GEOMETRY_COLUMN] = coalesce_geometry(
            column_exprs[GEOMETRY_COLUMN], longitude, latitude
        )
    indices_expr = f"transform(array({', '.join(name_exprs)}), wanted -> {column_index('header', 'wanted')})"

    def parse_files(df: DataFrame) -> DataFrame:
        split_df = split_csv(df)
        if trim_names:
            split_df = with_columns(
                split_df,
                header=f"transform(header, name -> regexp_replace(name, {_OUTER_WHITESPACE_PATTERN}, ''))",
            )
        return flag_problems(split_df, checks).selectExpr(
            *passthrough_columns, PROBLEMS, "records", f"{indices_expr} AS _places"
        )

    records_df = with_columns(
        explode_records(files_df, parse_files, number),
        record=split_csv_fields("record"),
    )
    return select_with_aliases(
        records_df,
        *passthrough_columns,
        quoted(number),
        **column_exprs,
        **{PROBLEMS: PROBLEMS},
    )
