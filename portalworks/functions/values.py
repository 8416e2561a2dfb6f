"""SQL expressions for parsing raw strings as text, numbers and JSON. Missing or invalid values become null."""

from portalworks.functions.sql import literal, full_match_regex

_INT_REGEX = full_match_regex(" *+[+-]?[0-9]++ *+")
_FLOAT_REGEX = full_match_regex(
    r" *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_null_or_empty(text: str) -> str:
    """Check whether a string is null or empty. Whitespace-only strings are not empty."""
    return f"(coalesce({text}, '') = '')"


def empty_to_null(text: str) -> str:
    return f"nullif({text}, '')"


def nan_to_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def read_text(text: str) -> str:
    """Replace NUL characters with spaces because downstream databases reject them; null if empty."""
    return f"CASE WHEN {text} != '' THEN replace({text}, {literal(chr(0))}, ' ') END"


def read_int(text: str) -> str:
    """Parse an optionally signed 64-bit integer. Values are never rounded, so '12.0' is invalid."""
    return f"CASE WHEN {text} RLIKE {_INT_REGEX} THEN try_cast({text} AS BIGINT) END"


def read_float(text: str) -> str:
    """Parse a finite decimal number. A plain Spark cast would also accept 'NaN', '1d' and '0x1p3'."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE {_FLOAT_REGEX} AND abs({number}) < double('inf') THEN {number} END"


def is_valid_json(text: str) -> str:
    """Check whether a string is exactly one well-formed JSON value.

    Spark stops parsing after the first value and ignores trailing content, so the string is wrapped
    in an object whose last key is only reached if the entire input parses.
    """
    wrapped_json = f"""concat('{{"value":', {text}, ',"end":true}}')"""
    return (
        f"coalesce(from_json({wrapped_json}, 'end BOOLEAN', {_STRICT_JSON_OPTIONS}).end"
        f" AND json_array_length(concat('[', {text}, ']')) = 1, FALSE)"
    )


def read_json(text: str) -> str:
    """Return the string unchanged if it is well-formed JSON, otherwise null."""
    return f"CASE WHEN {is_valid_json(text)} THEN {text} END"


def parse_json(text: str, data_type: str = "variant") -> str:
    """Parse well-formed JSON as a VARIANT, which preserves all nested values and types, or as a given Spark type.

    With an explicit type, fields outside the schema are dropped and a type mismatch makes the result null.
    """
    if data_type.lower() == "variant":
        return f"try_parse_json({read_json(text)})"
    wrapped_json = f"""concat('{{"value":', {read_json(text)}, '}}')"""
    schema = literal(f"value {data_type}, unfit STRING")
    options = "map('columnNameOfCorruptRecord', 'unfit')"
    parsed = f"from_json({wrapped_json}, {schema}, {options})"
    return f"transform(array({parsed}), it -> IF(it.unfit IS NULL, it.value, NULL))[0]"
