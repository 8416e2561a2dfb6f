"""Value-by-value reference implementation of the parsing rules, using Python's csv, json and strptime."""

import csv
import io
import json
import math
import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.support import read_table_rows

INVALID = object()

csv.field_size_limit(1 << 30)


def read(text, data_type="text", pattern=None):
    """Cast text to the declared type. Return None if it is missing, or INVALID if the cast fails."""
    if isinstance(text, (dict, list)):
        text = as_json(text)
    if isinstance(text, bool):
        text = json.dumps(text)
    if not text:
        return None
    try:
        return _PARSERS[data_type](str(text), pattern)
    except (ValueError, OverflowError):
        return INVALID


def _require(condition):
    if not condition:
        raise ValueError


def _parse_int(text, _=None):
    _require(set(text) <= set(" +-0123456789") and -(2**63) <= int(text) < 2**63)
    return int(text)


def _parse_float(text, _):
    _require(set(text) <= set(" +-.eE0123456789") and math.isfinite(float(text)))
    return float(text)


def _parse_timestamp(text, pattern):
    if pattern == "epoch":
        instant = datetime.fromtimestamp(0, UTC) + timedelta(
            milliseconds=_parse_int(text)
        )
        return instant.astimezone(ZoneInfo("America/New_York")).replace(
            tzinfo=None, microsecond=0
        )
    # strptime alone would also accept non-ASCII digits, repeated whitespace and unpadded compact dates.
    _require(text.isascii() and re.findall(r"\s", text) == re.findall(r"\s", pattern))
    if re.fullmatch("(%[YymdHMS])+", pattern):
        _require(len(text) == len(pattern.replace("%Y", "YYYY")))
    return datetime.strptime(text.replace("/", "-"), pattern.replace("/", "-")).replace(
        microsecond=0
    )


def _validate_json(text, _):
    parse_json(text)
    return text


_PARSERS = {
    "text": lambda text, _: text.replace("\x00", " "),
    "int": _parse_int,
    "float": _parse_float,
    "date": lambda text, pattern: _parse_timestamp(text, pattern).date(),
    "timestamp": _parse_timestamp,
    "json": _validate_json,
}
TYPES = tuple(_PARSERS)


class Number(str):
    """A JSON number that preserves its source text."""


def parse_json(text):
    return json.loads(
        text,
        parse_int=Number,
        parse_float=Number,
        parse_constant=lambda _: _require(False),
    )


def as_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{as_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def as_object(value):
    return value if isinstance(value, dict) else {}


def parse_json_records(body, path=None):
    """Return the records of the JSON array at a dotted path, or None if the body is malformed or has no such array."""
    try:
        node = parse_json(body)
        for segment in filter(None, (path or "").removeprefix("$").split(".")):
            node = node[int(segment) if segment.isdigit() else segment]
    except (ValueError, TypeError, LookupError):
        return None
    return list(map(as_object, node)) if isinstance(node, list) else None


def parse_csv(body):
    """Parse a CSV body into its header and a list of record dicts."""
    lines = [
        line
        for line in csv.reader(
            io.StringIO((body or "").removeprefix("\ufeff"), newline="")
        )
        if line
    ]
    header = lines[0] if lines else []
    return header, [
        dict(zip(header, line + [None] * len(header))) for line in lines[1:]
    ]


def read_feed_files(data_dir, feed):
    return [
        file
        for file in read_table_rows(data_dir, "landed_files")
        if file["feed"] == feed
    ]


def cast_record(record, columns):
    """Cast a record using ``{name: source or (source, type, pattern)}``. Return None if any value is invalid."""
    specs = {
        name: (spec,) if isinstance(spec, str) else spec
        for name, spec in columns.items()
    }
    row = {
        name: read(record.get(source), *cast_args)
        for name, (source, *cast_args) in specs.items()
    }
    return None if INVALID in row.values() else row


def csv_rows(files, **columns):
    """Yield the valid records from CSV files whose header contains every source column."""
    for file in files:
        header, records = parse_csv(file["body"])
        if all(
            (spec if isinstance(spec, str) else spec[0]) in header
            for spec in columns.values()
        ):
            for record_no, record in enumerate(records, 1):
                if row := cast_record(record, columns):
                    yield {"path": file["path"], "record_no": record_no} | row


def iter_json_records(files, path=None):
    for file in files:
        for record_no, record in enumerate(
            parse_json_records(file["body"], path) or [], 1
        ):
            yield file["path"], record_no, record


def make_point(longitude, latitude, always=False):
    if always or None not in (longitude, latitude):
        return json.dumps({"type": "Point", "coordinates": [longitude, latitude]})
    return None
