"""Readers for JSON, GeoJSON and JSON Lines files stored in a table, one file ``body`` per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalworks.fields import Field
from portalworks.frames import with_columns, select_with_aliases
from portalworks.functions.geometry import (
    GEOMETRY_COLUMN,
    LATITUDE_NAMES,
    LONGITUDE_NAMES,
    find_last_matching_column,
    coalesce_geometry,
)
from portalworks.functions.json_text import (
    FEATURE_TYPE,
    FEATURES_PATH,
    RECORD_TYPE,
    extract_json_path,
    parse_json_record,
    parse_json_array,
    get_record_value,
    unescape_json_value,
)
from portalworks.functions.sql import literal, quoted
from portalworks.functions.text import trim_ascii
from portalworks.operators.quarantine import (
    BROKEN_LINE,
    MISSING_COLUMN,
    UNREADABLE,
    flag_problems,
    problem,
)
from portalworks.sources.records import FILE_CONTENT_COLUMNS, explode_records
from portalworks.sources.row_filters import filter_features


def _split_json_records(
    files_df: DataFrame, json_path: str | None, element_type: str
) -> DataFrame:
    arrays_df = with_columns(
        files_df, body=extract_json_path("body", literal(json_path or "$"))
    )
    parsed_df = with_columns(arrays_df, records=parse_json_array("body", element_type))
    return flag_problems(parsed_df, {problem(UNREADABLE): "records IS NULL"})


def _extract_fields(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace ``record`` with the declared fields, building a declared but missing geometry from coordinates."""
    column_exprs = {
        field.name: get_record_value("record", literal(field.source_name))
        for field in fields
    }
    if GEOMETRY_COLUMN in column_exprs:
        x, y = (
            get_record_value(
                "record", find_last_matching_column("map_keys(record)", candidates)
            )
            for candidates in (LONGITUDE_NAMES, LATITUDE_NAMES)
        )
        records_df = with_columns(records_df, _x=x, _y=y)
        column_exprs[GEOMETRY_COLUMN] = coalesce_geometry(
            column_exprs[GEOMETRY_COLUMN], "_x", "_y"
        )
    return select_with_aliases(records_df, "*", **column_exprs).drop(
        "record", "_x", "_y"
    )


def read_json(
    files_df: DataFrame,
    fields: Sequence[Field],
    json_path: str | None = None,
    number: str = "record_no",
    *,
    in_every_record: Sequence[str] = (),
    in_some_record: Sequence[str] = (),
) -> DataFrame:
    """Return one row per element of the array at ``json_path``, with the declared fields as raw strings.

    Other file-level columns are copied to every row. A missing key is read as null, unless it is
    required ``in_every_record`` or ``in_some_record`` of each file, in which case the record or file
    is flagged for quarantine. Unreadable files are flagged too.
    """
    file_checks = {
        problem(
            MISSING_COLUMN, key
        ): f"NOT exists(records, record -> map_contains_key(record, {key}) IS TRUE)"
        for key in map(literal, in_some_record)
    }
    records_df = explode_records(
        files_df,
        lambda df: flag_problems(
            _split_json_records(df, json_path, RECORD_TYPE), file_checks
        ),
        number,
    )
    return _extract_fields(
        _flag_missing_keys(records_df, "record", in_every_record), fields
    )


def _flag_missing_keys(
    df: DataFrame, map_column: str, keys: Sequence[str]
) -> DataFrame:
    missing_key_template = f"map_contains_key({map_column}, %s) IS NOT TRUE"
    return flag_problems(
        df,
        {
            problem(MISSING_COLUMN, key): missing_key_template % key
            for key in map(literal, keys)
        },
    )


def read_features(
    files_df: DataFrame,
    fields: Sequence[Field],
    where: str | None = None,
    number: str = "feature_no",
    *,
    filter_fields: Sequence[Field] = (),
    in_every_record: Sequence[str] = (),
) -> DataFrame:
    """Return one row per feature in GeoJSON files or landed feature service pages.

    Each row has the declared properties as raw strings, all ``properties`` as a map, and the ``geometry``
    as JSON or null. ``where`` is a predicate for ``filter_features``, such as "ward = '7'", and
    ``filter_fields`` supplies the types of any unpublished properties it references.
    """
    features_df = explode_records(
        files_df,
        lambda df: _split_json_records(df, FEATURES_PATH, FEATURE_TYPE),
        number,
    )
    if where:
        features_df = filter_features(features_df, where, [*fields, *filter_fields])
    features_df = _flag_missing_keys(features_df, "record.properties", in_every_record)
    column_exprs = {
        field.name: get_record_value("record.properties", literal(field.source_name))
        for field in fields
    }
    column_exprs |= {
        "properties": "record.properties",
        GEOMETRY_COLUMN: unescape_json_value("record.geometry"),
    }
    return select_with_aliases(features_df, "*", **column_exprs).drop("record")


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one ``line`` per row, with a 1-based ``line_no``."""
    passthrough_columns = [
        quoted(name) for name in files_df.columns if name not in FILE_CONTENT_COLUMNS
    ]
    lines_df = files_df.selectExpr(
        *passthrough_columns, r"posexplode(split(body, '\n')) AS (_index, line)"
    )
    return lines_df.selectExpr(*passthrough_columns, "_index + 1 AS line_no", "line")


def read_json_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract the declared fields from each ``line`` as raw strings.

    Blank lines are dropped. Any other line that is not a single JSON object is flagged for quarantine.
    """
    parsed_df = with_columns(
        lines_df.filter(f"{trim_ascii('line')} != ''"), record=parse_json_record("line")
    )
    flagged_df = flag_problems(
        parsed_df, {problem(BROKEN_LINE, raw_value="line"): "record IS NULL"}
    )
    return _extract_fields(flagged_df, fields)
