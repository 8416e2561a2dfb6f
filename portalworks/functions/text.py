"""SQL expressions for cleaning, joining, splitting and hashing strings."""

import string
from collections.abc import Iterable, Mapping

from portalworks.functions.sql import literal, full_match_regex

# Replacements for artifacts from web forms and mis-decoded Windows text, applied in order.
CLEANUP_REPLACEMENTS = {"\x00": " ", "\n": " ", "<br />": "", "&amp;": "&", "\x92": "'"}

_WORD_BOUNDARY = r"(?U)[-_\s]|(?<=[a-z0-9])(?=[A-Z])|(?=[A-Z][a-z])"


def replace_all(text: str, replacements: Mapping[str, str]) -> str:
    """Apply literal replacements in order, each in a single pass."""
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def trim_ascii(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(string.whitespace)})"


def clean_text(text: str) -> str:
    """Apply all ``CLEANUP_REPLACEMENTS``, then trim."""
    return trim_ascii(replace_all(text, CLEANUP_REPLACEMENTS))


def replace_newlines(text: str) -> str:
    return replace_all(text, {"\n": " "})


def decode_ampersands(text: str) -> str:
    return replace_all(text, {"&amp;": "&"})


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, which is sufficient for keyword comparisons."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def equals_ignore_case(text: str, *candidates: str) -> str:
    """Check whether a string equals any of the ``candidates``, ignoring case; false for null."""
    alternation = "|".join(map(regex_text, candidates))
    return f"coalesce({text} RLIKE {full_match_regex(f'(?iu:{alternation})')}, FALSE)"


def regex_text(value: str) -> str:
    """Escape ``value`` so that it matches literally. Returns a regex, not a SQL expression."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in value)


def is_true(flag: str) -> str:
    """Check whether a string flag equals 'true', ignoring case."""
    return equals_ignore_case(flag, "true")


def join_array(array: str, separator: str = ",") -> str:
    """Join an array's non-null elements; an empty string for a null or empty array."""
    return f"concat_ws({literal(separator)}, {array})"


def join_non_empty(parts: Iterable[str], separator: str) -> str:
    """Join the parts that are neither null nor empty, such as the components of an address."""
    concat_args = ", ".join(f"nullif({part}, '')" for part in parts)
    return f"concat_ws({literal(separator)}, {concat_args})"


def key_text(*parts: str) -> str:
    """Join key parts with '_'; null if any part is null, so parts never shift position."""
    return "concat(" + ", '_', ".join(parts) + ")"


def surrogate_key(*parts: str) -> str:
    """Build a deterministic surrogate key: the MD5 hex digest of ``key_text``."""
    return f"md5({key_text(*parts)})"


def path_segment(path: str, index: int) -> str:
    """Return the '/'-separated segment at a 1-based index (from the end if negative); null if out of range."""
    return f"try_element_at(split({path}, '/'), {index})"


def split_column_name(name: str) -> str:
    """Split a snake_case, kebab-case, camelCase or space-separated column name into lowercase words."""
    words = f"array_remove(split(coalesce({name}, ''), {literal(_WORD_BOUNDARY)}), '')"
    return f"transform({words}, piece -> lower(piece))"
