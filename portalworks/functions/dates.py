"""SQL expressions for parsing dates and times with strftime formats into timezone-naive timestamps.

Spark's datetime patterns differ from strftime in ways that affect results (two-digit years, the
session time zone, errors instead of nulls). Each format is therefore compiled to a regex that
validates the whole string and rewrites it in ISO order, and a cast then validates the calendar date.
'/' and '-' are interchangeable, matching is case-insensitive and input is not trimmed.
"""

import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from portalworks.functions.sql import literal, full_match_regex
from portalworks.functions.text import ascii_lower, replace_all
from portalworks.functions.values import read_int

ISO_DATE_FORMAT = "%Y-%m-%d"
ISO_DATETIME_FORMAT = "%Y-%m-%dT%H:%M:%S"
EPOCH_FORMAT = "epoch"
LOCAL_TIMEZONE = "America/New_York"

# Fallback formats, tried in order when a column does not declare one.
KNOWN_FORMATS = (
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d",
    "%d-%b-%Y",
    "%d-%b-%y",
    "%b-%d-%Y",
    "%m-%d-%y",
    "%m-%d-%Y",
    "%d-%m-%y",
    "%d-%m-%Y",
    "%Y%m%d%H%M%S",
    "%m-%d-%Y %I:%M:%S %p",
    "%d%m%Y",
    "%d%b%Y",
    "%Y-%b-%d",
    "%b %d, %Y",
    "%Y-%m-%d %H:%M %p",
    "%Y%m%d",
)

MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    name[:3].lower(): str(number) for number, name in enumerate(MONTHS, 1)
}

# Regex for each format token. '0?' marks an optional leading zero.
_DIRECTIVE_PATTERNS = {
    "-": "[-/]",
    "%Y": "(?<Y>(?!0000)[0-9]{4})",
    "%y": "(?<y>[0-9]{2})",
    "%m": "(?<m>1[0-2]|0?[1-9])",
    "%b": f"(?<b>{'|'.join(_MONTH_NUMBERS)})",
    "%d": "(?<d>3[01]|[12][0-9]|0?[1-9])",
    "%H": "(?<H>2[0-3]|1[0-9]|0?[0-9])",
    "%I": "(?<I>1[0-2]|0?[1-9])",
    "%M": "(?<M>[1-5][0-9]|0?[0-9])",
    "%S": "(?<S>[1-5][0-9]|0?[0-9])",
    "%f": "[0-9]{1,6}",
    "%p": "[ap]m",
}
# The rest of the format is matched literally, quoted between \Q and \E.
_REGEX_REPLACEMENTS = {"/": "-"} | {
    token: rf"\E{regex}\Q" for token, regex in _DIRECTIVE_PATTERNS.items()
}
_REGEX_START, _REGEX_END = r"\A(?i)\Q", r"\E\z"
_NUMERIC_FORMAT_PATTERN = "^(?:%[YymdHIMSf])+$"
_UNSUPPORTED_FORMAT_PATTERN = r"(?s)\\|%(?![YymbdHIMSfp])|(%.).*\1"

# The six ISO timestamp components: the capture group for each directive, and a default if the format has none.
# '~' marks a two-digit year and '@' marks an hour on the 12-hour clock.
_ISO_PARTS = (
    ({"%Y": "${Y}", "%y": "~${y}"}, "1900"),
    ({"%m": "-${m}", "%b": "-${b}"}, "-1"),
    ({"%d": "-${d}"}, "-1"),
    ({"%H": " ${H}", "%I": " @${I}"}, " 0"),
    ({"%M": ":${M}"}, ":0"),
    ({"%S": ":${S}"}, ":0"),
)
_ISO_FORMATS = (ISO_DATE_FORMAT, ISO_DATETIME_FORMAT, "%Y-%m-%d %H:%M:%S")
_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}[-/]\d\d?[-/]\d\d?(?:[Tt ]\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?)?"
)


def _parse_with_regex(
    text: str, regex: str, template: str, directives: str, is_12_hour: str = "TRUE"
) -> str:
    """Parse a string that matches ``regex``; ``directives`` lists the strftime directives to handle."""
    iso_text = f"regexp_replace({text}, {regex}, {template})"
    if "%y" in directives:
        iso_text = (
            f"replace(regexp_replace({iso_text}, '~(?=69|[7-9])', '19'), '~', '20')"
        )
    if "%b" in directives:
        iso_text = replace_all(ascii_lower(iso_text), _MONTH_NUMBERS)
    if "%I" not in directives:
        return f"try_cast({iso_text} AS TIMESTAMP_NTZ)"
    am_timestamp = (
        f"try_cast({replace_all(iso_text, {'@12': '0', '@': ''})} AS TIMESTAMP_NTZ)"
    )
    return f"timestampadd(HOUR, IF({is_12_hour} AND {text} RLIKE '(?i)pm', 12, 0), {am_timestamp})"


def parse_timestamp(text: str, fmt: str) -> str:
    """Parse a string with the given format, truncating to whole seconds; null if parsing fails."""
    if fmt == EPOCH_FORMAT:
        return parse_epoch_millis(text)
    if re.search(_UNSUPPORTED_FORMAT_PATTERN, fmt):
        raise ValueError(f"Unsupported date pattern: {fmt!r}")
    regex_body = fmt
    for token, replacement in _REGEX_REPLACEMENTS.items():
        regex_body = regex_body.replace(token, replacement)
    if re.match(_NUMERIC_FORMAT_PATTERN, fmt):
        regex_body = regex_body.replace("0?", "0")
    regex = literal(_REGEX_START + regex_body + _REGEX_END)
    template = "".join(
        next(
            (group for directive, group in groups.items() if directive in fmt), default
        )
        for groups, default in _ISO_PARTS
    )
    when_clauses = f"WHEN {text} RLIKE {regex} THEN {_parse_with_regex(text, regex, literal(template), fmt)}"
    if fmt in _ISO_FORMATS:
        # Fast path: the common zero-padded form needs no reordering and parses several times faster.
        padded_regex = re.sub("%.", r"\\d\\d", fmt.replace("%Y", r"(?!0000)\d\d\d\d"))
        when_clauses = f"WHEN {text} RLIKE {full_match_regex(padded_regex)} THEN try_cast({text} AS TIMESTAMP_NTZ) {when_clauses}"
    return f"CASE {when_clauses} END"


def compile_time_format(fmt: str) -> str:
    """Compile a column of format strings into a struct for ``parse_timestamp_dynamic``.

    An unsupported format matches nothing, so one invalid declaration cannot fail the whole job.
    """
    regex_body = f"replace({replace_all(fmt, _REGEX_REPLACEMENTS)}, '0?', IF({fmt} RLIKE {literal(_NUMERIC_FORMAT_PATTERN)}, '0', '0?'))"
    regex = f"concat({literal(_REGEX_START)}, {regex_body}, {literal(_REGEX_END)})"
    template_parts = ", ".join(
        "CASE "
        + " ".join(
            f"WHEN contains({fmt}, '{directive}') THEN {literal(group)}"
            for directive, group in groups.items()
        )
        + f" ELSE {literal(default)} END"
        for groups, default in _ISO_PARTS
    )
    return f"""named_struct(
        'epoch', {fmt} = '{EPOCH_FORMAT}',
        'regex', IF({fmt} RLIKE {literal(_UNSUPPORTED_FORMAT_PATTERN)}, '(?!)', {regex}),
        'template', concat({template_parts}),
        'twelve_hour', contains({fmt}, '%I') AND NOT contains({fmt}, '%H'))"""


def parse_timestamp_dynamic(text: str, compiled_fmt: str) -> str:
    """Like ``parse_timestamp``, but with a per-row format from ``compile_time_format``."""
    timestamp = _parse_with_regex(
        text,
        f"{compiled_fmt}.regex",
        f"{compiled_fmt}.template",
        "%y%b%I",
        f"{compiled_fmt}.twelve_hour",
    )
    return f"CASE WHEN {compiled_fmt}.epoch THEN {parse_epoch_millis(text)} WHEN {text} RLIKE {compiled_fmt}.regex THEN {timestamp} END"


def parse_timestamp_any_format(text: str) -> str:
    """Parse a string with the first matching format in ``KNOWN_FORMATS``, so '01-02-20' is in January."""
    return f"coalesce({', '.join(parse_timestamp(text, fmt) for fmt in KNOWN_FORMATS)})"


def parse_epoch_millis(text: str, timezone: str = LOCAL_TIMEZONE) -> str:
    """Convert Unix epoch milliseconds to local time in ``timezone``; null outside the years 1 to 9999."""
    min_millis, max_millis = (
        (bound.replace(tzinfo=ZoneInfo(timezone)) - datetime.fromtimestamp(0, UTC))
        // timedelta(milliseconds=1)
        for bound in (datetime.min, datetime.max)
    )
    millis = f"try_cast({text} AS BIGINT)"
    local_seconds = f"unix_seconds(from_utc_timestamp(timestamp_millis({millis}), {literal(timezone)}))"
    return (
        f"CASE WHEN ({read_int(text)}) >= {min_millis} AND {millis} <= {max_millis}"
        f" THEN TIMESTAMP_NTZ'1970-01-01' + {local_seconds} * INTERVAL 1 SECOND END"
    )


def parse_iso_timestamp(text: str) -> str:
    """Parse a catalogue timestamp (an ISO date with an optional time), preserving fractional seconds."""
    normalized = replace_all(text, {"/": "-", "t": "T"})
    return f"CASE WHEN {text} RLIKE {full_match_regex(_ISO_TIMESTAMP_PATTERN)} THEN try_cast({normalized} AS TIMESTAMP_NTZ) END"


def parse_timestamp_ignoring_offset(text: str) -> str:
    """Parse a timestamp like '2025-02-02T06:36:43.809-0500', discarding the milliseconds and UTC offset."""
    return parse_timestamp(f"left({text}, length({text}) - 9)", ISO_DATETIME_FORMAT)


def age_in_days(timestamp: str, as_of: datetime) -> str:
    """Return the days from ``timestamp`` to ``as_of``, rounded down; negative if ``timestamp`` is later."""
    return f"CAST(floor(CAST({literal(as_of)} - ({timestamp}) AS DECIMAL(20, 6)) / 86400) AS INT)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, as stored in the catalogue."""
    return f"replace(CAST({timestamp} AS STRING), ' ', 'T')"


def format_compact_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyyMMddHHmmss, avoiding ``date_format`` because it applies the session time zone."""
    return f"left(regexp_replace(CAST({timestamp} AS STRING), '[^0-9]', ''), 14)"
