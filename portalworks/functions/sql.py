"""Helpers for safely quoting identifiers and literals in SQL expressions."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

# Spark substitutes ${name} variables before parsing, so that brace is escaped along with control characters.
_UNICODE_ESCAPE_REGEX = re.compile(r"[\x00-\x1f\x7f-\x9f]|(?<=\$)\{")


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain spaces, dots or punctuation."""
    return "`" + name.replace("`", "``") + "`"


def quote_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Datetimes become TIMESTAMP_NTZ and non-string iterables become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return (
            "'"
            + _UNICODE_ESCAPE_REGEX.sub(
                lambda match: f"\\u{ord(match[0]):04x}", escaped
            )
            + "'"
        )
    if isinstance(value, int):
        return str(value).upper()
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"array({', '.join(map(literal, value))})"


def full_match_regex(regex: str) -> str:
    """Build an RLIKE literal anchored to the whole string, avoiding '$' because it allows a trailing newline."""
    return literal(rf"\A{regex}\z")


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Check whether the value is in ``allowed``; false for null. This form supports predicate pushdown."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "FALSE"


def map_lookup(value: str, mapping: Mapping[object, object]) -> str:
    """Look up the value in ``mapping``; null if absent."""
    entries = ", ".join(
        f"{literal(key)}, {literal(result)}" for key, result in mapping.items()
    )
    return f"map({entries})[{value}]" if mapping else "NULL"


def size_or_zero(array: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def is_subset(array: str, allowed: Iterable[object]) -> str:
    """Check whether every element is in ``allowed``; true for a null or empty array."""
    return f"({size_or_zero(f'array_except({array}, {literal(allowed)})')} = 0)"


def collect_matching_cases(cases: Mapping[str, str]) -> str:
    """Given a value-to-condition mapping, build an array of the values whose condition is true, in order."""
    return (
        "concat("
        + ", ".join(
            f"IF({condition}, array({value}), array())"
            for value, condition in cases.items()
        )
        + ")"
    )
