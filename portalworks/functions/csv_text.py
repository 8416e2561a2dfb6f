"""SQL expressions for parsing CSV text into records and fields.

The dialect is comma-delimited, with double quotes escaped by doubling, line breaks allowed in quoted
fields, LF or CRLF line endings and an optional BOM. Blank lines are skipped, and the last occurrence
of a duplicate header name is used.
"""

from portalworks.functions.sql import literal

BYTE_ORDER_MARK = chr(0xFEFF)

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
# A quote starts a quoted field only at the beginning of the field; elsewhere it is a literal character.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?+'
RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n|\z))++'
_RECORD_REGEX = literal(RECORD_PATTERN)
_FIELD_REGEX = literal(rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)")
# Inside a quoted field, matches an escaped quote, or the closing quote and any trailing text.
_INNER_QUOTE_REGEX = literal(r'(?s)"(?:(")|(.*+))')


def _strip_bom(content: str) -> str:
    return f"IF(startswith({content}, '{BYTE_ORDER_MARK}'), substr({content}, 2), {content})"


def split_csv_records(content: str) -> str:
    """Split CSV content into raw records, header first; null if the content is null or empty."""
    return f"CASE WHEN {content} != '' THEN regexp_extract_all({_strip_bom(content)}, {_RECORD_REGEX}, 0) END"


def extract_csv_header(content: str) -> str:
    """Return the first raw record without scanning the rest; null if there is none."""
    return f"regexp_substr({_strip_bom(content)}, {_RECORD_REGEX})"


def csv_record_count(content: str) -> str:
    """Count the records, excluding the header; null if the content is null or empty."""
    return f"CASE WHEN {content} != '' THEN greatest(array_size({split_csv_records(content)}) - 1L, 0L) END"


def split_csv_fields(record: str) -> str:
    """Split a record into an array of unquoted field values."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), {_FIELD_REGEX}, 1)"
    unquoted = f"""IF(startswith(cell, '"'), regexp_replace(substr(cell, 2), {_INNER_QUOTE_REGEX}, '$1$2'), cell)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, cell -> {unquoted}), split({record}, ','))"""


def parse_csv_header(line: str) -> str:
    """Parse a header line into an array of column names; empty if the line is null."""
    return f"coalesce({split_csv_fields(line)}, array())"


def column_index(header: str, name: str) -> str:
    """Return the zero-based index of the last occurrence of a name in the header; null if absent."""
    return f"CAST(array_size({header}) - nullif(array_position(reverse({header}), {name}), 0) AS INT)"
