"""Cast raw text columns to their declared types and validate the values."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, types

from portalworks.fields import SPARK_TYPES, Field, declared_type
from portalworks.frames import with_columns
from portalworks.functions import dates, values
from portalworks.functions.sql import literal, quote_column_list, quoted
from portalworks.operators.project import require_columns
from portalworks.operators.quarantine import (
    BAD_VALUE,
    MISSING_KEY,
    PROBLEMS,
    QUARANTINE_COLUMNS,
    RAW_VALUES,
    flag_problems,
    problem,
)

_READERS = {
    "text": values.read_text,
    "int": values.read_int,
    "float": values.read_float,
    "json": values.read_json,
}


class BadValuePolicy(Enum):
    """How to handle a row with a value that cannot be cast to its declared type."""

    QUARANTINE = "quarantine"
    NULL = "null"
    FAIL = "fail"


def parse_field(raw_expr: str, field: Field) -> str:
    """Build an expression that parses raw text as the field's type, yielding null if it is missing or invalid."""
    if field.parsed_as:
        return values.parse_json(raw_expr, field.parsed_as)
    if field.type in _READERS:
        return _READERS[field.type](raw_expr)
    timestamp = (
        dates.parse_timestamp_any_format(raw_expr)
        if field.pattern is None
        else dates.parse_timestamp(raw_expr, field.pattern)
    )
    return f"CAST({timestamp} AS {SPARK_TYPES[field.type]})"


def cast_and_validate(
    df: DataFrame,
    fields: Sequence[Field],
    on_bad_value: BadValuePolicy = BadValuePolicy.QUARANTINE,
    *,
    null_text: str | None = None,
    zero_as_null: bool = False,
) -> DataFrame:
    """Cast the columns named by ``fields`` to their declared types, preserving all rows and other columns.

    Missing and invalid values become null. By default, a row's invalid values are also listed in
    ``_problems`` and its raw text is saved in ``_raw_values``, so that the load quarantines it.

    Two options provide backward compatibility with legacy exports: ``null_text`` replaces nulls in
    text columns, and ``zero_as_null`` converts numeric zeros to null.
    """
    require_columns(df, (field.name for field in fields))
    column_names = [name for name in df.columns if name not in QUARANTINE_COLUMNS]
    raw = _cast_to_string(df, fields)
    aliases = {field: f"_typed_{index}" for index, field in enumerate(fields)}
    typed = raw.selectExpr(
        "*",
        *(
            f"{parse_field(quoted(field.name), field)} AS {aliases[field]}"
            for field in fields
        ),
    )
    checks = {
        problem(
            BAD_VALUE, literal(field.name), quoted(field.name)
        ): f"{quoted(field.name)} != '' AND {alias} IS NULL"
        for field, alias in aliases.items()
        if field.type != "text" and on_bad_value is not BadValuePolicy.NULL
    }
    checked = flag_problems(typed, checks)

    output_exprs = {
        field.name: _apply_null_options(alias, field, null_text, zero_as_null)
        for field, alias in aliases.items()
    }
    columns = [
        f"{output_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in column_names
    ]
    if PROBLEMS not in checked.columns:
        return checked.selectExpr(*columns)
    if on_bad_value is BadValuePolicy.FAIL:
        error_expr = f"raise_error(concat('Cannot load a row: ', to_json({PROBLEMS})))"
        return checked.filter(f"IF({PROBLEMS} IS NULL, TRUE, {error_expr})").selectExpr(
            *columns
        )
    raw_values = f"to_json(struct({quote_column_list(field.name for field in fields)}))"
    return checked.selectExpr(
        *columns,
        PROBLEMS,
        f"IF({PROBLEMS} IS NULL, NULL, {raw_values}) AS {RAW_VALUES}",
    )


def flag_missing_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag typed rows that have a null in any key column."""
    return flag_problems(
        df,
        {
            problem(MISSING_KEY, literal(name)): f"{quoted(name)} IS NULL"
            for name in key
        },
    )


def _cast_to_string(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Convert declared non-string columns to strings, so that the same validation rules apply to all input."""
    data_types = {field.name: df.schema[field.name].dataType for field in fields}
    casts = {
        name: (
            f"to_json({quoted(name)})"
            if declared_type(data_type) == "json"
            else f"CAST({quoted(name)} AS STRING)"
        )
        for name, data_type in data_types.items()
        if not isinstance(data_type, types.StringType)
    }
    return with_columns(df, **casts) if casts else df


def _apply_null_options(
    value: str, field: Field, null_text: str | None, zero_as_null: bool
) -> str:
    if field.type == "text" and null_text is not None:
        return f"IF({quoted(field.name)} IS NULL, {literal(null_text)}, {value})"
    if field.type in ("int", "float") and zero_as_null:
        return f"nullif({value}, 0)"
    return value
