"""SQL expressions for parsing JSON text into maps of raw string values.

Keeping values as strings means a type mismatch in one field never invalidates the rest of the record.
Numbers and booleans are kept as their source text, and nested values as JSON.
"""

from portalworks.functions.sql import literal, quoted
from portalworks.functions.text import trim_ascii
from portalworks.functions.values import is_valid_json

RECORD_TYPE = "MAP<STRING, STRING>"
FEATURE_TYPE = f"STRUCT<properties: {RECORD_TYPE}, geometry: STRING>"
FEATURES_PATH = "$.features"

# Spark parses decimals as doubles, so 1.50 would become 1.5 and 1e3 would become 1000.0. The few affected
# numbers are escaped as strings prefixed with a Unicode noncharacter, which ``unescape_json_value`` removes.
_NUMBER_SENTINEL = chr(0xFDD0)
# A number with a fraction or an exponent, or negative zero.
_DECIMAL_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=[\s,}])"
)
# Decimals that round-trip through a Java double: in [0.001, 1e7), at most 15 digits, no redundant zeros.
_LOSSLESS_DECIMAL_PATTERN = (
    r"-?(?![\d.]{17})(?:[1-9]\d{0,6}|0(?!\.000))\.(?:0|\d*[1-9])[\s,}]"
)
_LOSSY_DECIMAL_PATTERN = rf"(?=[-\d])(?!{_LOSSLESS_DECIMAL_PATTERN}){_DECIMAL_PATTERN}"
# A cheap precheck lets most files skip the exact search, which has to scan past every string literal.
_LOSSY_PRECHECK_REGEX = literal(rf":\s*+{_LOSSY_DECIMAL_PATTERN}")
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LOSSY_DECIMAL_REGEX = literal(
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_DECIMAL_PATTERN}))*+:\s*+)({_LOSSY_DECIMAL_PATTERN})'
)
_SENTINEL_REGEX = literal(rf'\A{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"')

_PATH_PREFIX_REGEX = literal(r"\A\$?\.?")
_PATH_INDEX_REGEX = literal(r"\.(\d{1,9})(?![^.])")
_OBJECT_START_REGEX = literal(r"\A\s*\{")


def _escape_lossy_decimals(text: str) -> str:
    escaped = f"""regexp_replace({text}, {_NEXT_LOSSY_DECIMAL_REGEX}, '$1"{_NUMBER_SENTINEL}$2"')"""
    return f"IF({text} RLIKE {_LOSSY_PRECHECK_REGEX}, {escaped}, {text})"


def unescape_json_value(value: str) -> str:
    """Remove sentinels from a parsed value, restoring numbers to their source formatting."""
    return f"IF(contains({value}, '{_NUMBER_SENTINEL}'), regexp_replace({value}, {_SENTINEL_REGEX}, '$1'), {value})"


def get_record_value(record: str, key: str) -> str:
    """Return the unescaped value for a key in a parsed record; null if absent."""
    return unescape_json_value(f"{record}[{key}]")


def extract_json_path(document: str, path: str) -> str:
    """Extract the JSON at a dotted path such as '$.data.1'. A null path selects the root.

    The result is null if the document is malformed or the path does not exist.
    """
    normalized_path = f"regexp_replace(regexp_replace({path}, {_PATH_PREFIX_REGEX}, '.'), {_PATH_INDEX_REGEX}, '[$1]')"
    # A wildcard path keeps the quotes around strings, so a string that looks like an array isn't mistaken for one.
    nested = f"get_json_object(concat('[', {_escape_lossy_decimals(document)}, ']'), concat('$[*]', {normalized_path}))"
    extracted = f"IF(coalesce({path}, '') IN ('', '$'), {_escape_lossy_decimals(document)}, {nested})"
    return f"CASE WHEN {is_valid_json(document)} THEN {trim_ascii(extracted)} END"


def is_json_array(fragment: str) -> str:
    """Check whether a fragment returned by ``extract_json_path`` is an array."""
    return f"(startswith({fragment}, '[') IS TRUE)"


def parse_json_array(fragment: str, element_type: str) -> str:
    """Parse a fragment from ``extract_json_path``; null unless it is an array. Non-object elements become null."""
    parsed_array = f"from_json({fragment}, 'ARRAY<{element_type}>')"
    parsed_element = f"IF(entry RLIKE {_OBJECT_START_REGEX}, from_json(entry, '{element_type}'), NULL)"
    per_element_fallback = (
        f"transform(from_json({fragment}, 'ARRAY<STRING>'), entry -> {parsed_element})"
    )
    return f"CASE WHEN {is_json_array(fragment)} THEN coalesce({parsed_array}, {per_element_fallback}) END"


def parse_json_record(text: str) -> str:
    """Parse a string into a record map; null unless it is exactly one JSON object."""
    is_object = f"{text} RLIKE {_OBJECT_START_REGEX} AND {is_valid_json(text)}"
    return f"CASE WHEN {is_object} THEN from_json({_escape_lossy_decimals(text)}, '{RECORD_TYPE}') END"


def get_json_boolean(text: str, key: str) -> str:
    """Return the JSON boolean for a key in an object; null for other types, including the string "true"."""
    return f"from_json({text}, {literal(f'{quoted(key)} BOOLEAN')}).{quoted(key)}"
