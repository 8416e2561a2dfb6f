"""Dispatch each declared resource to the appropriate reader."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.operators.project import project, with_point_geometry
from portalworks.operators.quarantine import QUARANTINE_COLUMNS, fail_on_file_errors
from portalworks.sources.csv_files import read_csv
from portalworks.sources.datasets import Resource
from portalworks.sources.folders import (
    SCAN_POSITION,
    landed_folder,
    largest_file,
    scan_csv,
    scan_lines,
    without_glob,
)
from portalworks.sources.json_files import read_features, read_json, read_json_lines
from portalworks.sources.large_files import (
    can_read_ranges,
    read_large_files,
    require_same_header,
)
from portalworks.sources.records import LARGE_FILE_BYTES
from portalworks.sources.registry import SourceRegistry
from portalworks.sources.templates import PERIOD_COLUMN, matching_files, template_glob

WORKBOOK_FORMATS = ("xls", "xlsx")


def get_landing_path(resource: Resource) -> str:
    """Return the expected path of a resource's source, relative to the landing directory.

    A URL maps to its host and path. A workbook lands as one CSV file per sheet, named
    ``<workbook>.<sheet>.csv``, and a feature service as a directory of pages.
    """
    parsed_url = urlsplit(resource.url)
    path = f"{parsed_url.netloc}{parsed_url.path}".strip("/")
    return (
        f"{path}.{resource.sheet}.csv" if resource.format in WORKBOOK_FORMATS else path
    )


def require_unique_landing_path(url: str, declared_urls: Iterable[str]) -> None:
    """Raise if a URL differs from another only in its query string, since both would read the same file."""
    parsed_url = urlsplit(url)
    for other_url in map(urlsplit, declared_urls):
        if (other_url.netloc, other_url.path) == (
            parsed_url.netloc,
            parsed_url.path,
        ) and other_url.query != parsed_url.query:
            raise ValueError(
                f"{url} and {other_url.geturl()} would land as the same file"
            )


def read_resource(
    spark: SparkSession, resource: Resource, landing_dir: str, registry: SourceRegistry
) -> DataFrame:
    """Read a resource's declared columns without casting, preceded by any applicable ``SCAN_POSITION`` columns.

    A file that is empty, unreadable or missing a column fails the read instead of being quarantined,
    so a corrupt download can never empty a table.
    """
    fields = resource.fields
    if resource.custom_reader:
        df = registry[resource.custom_reader].read(spark, landing_dir)
        if GEOMETRY_COLUMN not in df.columns and any(
            field.source_name == GEOMETRY_COLUMN for field in fields
        ):
            df = with_point_geometry(df)
    else:
        # Use temporary aliases so columns named 'path', 'line' or 'record' don't collide with the readers' own.
        fields_by_alias = {
            f.name if f.name in (GEOMETRY_COLUMN, PERIOD_COLUMN) else f"_{i}": f
            for i, f in enumerate(fields)
        }
        aliased_fields = [
            replace(f, name=alias, source=f.source_name)
            for alias, f in fields_by_alias.items()
            if alias != PERIOD_COLUMN
        ]
        path = without_glob(f"{landing_dir}/{get_landing_path(resource)}")
        df = _read_files(spark, resource, path, aliased_fields)
        fields = [
            replace(field, source=alias) for alias, field in fields_by_alias.items()
        ]
    return project(
        df,
        fields,
        keep=[
            name for name in (*SCAN_POSITION, *QUARANTINE_COLUMNS) if name in df.columns
        ],
    )


def _read_files(
    spark: SparkSession, resource: Resource, path: str, fields: Sequence[Field]
) -> DataFrame:
    file_format = (
        "geojson"
        if resource.feature_service
        else "csv" if resource.format in WORKBOOK_FORMATS else resource.format
    )
    pattern = template_glob(path) if resource.multi else path
    largest = largest_file(spark, pattern)
    if file_format == "jsonl":
        return read_json_lines(scan_lines(spark, pattern), fields)
    has_shared_header = file_format == "csv" and not resource.multi
    allows_range_reads = not has_shared_header or resource.quoted_line_breaks
    if (
        largest.size_bytes > LARGE_FILE_BYTES
        and allows_range_reads
        and can_read_ranges(largest.path)
    ):
        if has_shared_header and largest.files > 1:
            require_same_header(spark, pattern)
        format_options = {
            "csv": {"trim_names": has_shared_header},
            "geojson": {"where": resource.where},
        }.get(file_format, {})
        common_options = {
            "encoding": resource.encoding,
            "record_path": resource.record_path,
            "number": "_line",
        }
        df = read_large_files(
            spark, pattern, file_format, fields, **common_options, **format_options
        )
        if resource.multi:
            df = matching_files(df, [get_landing_path(resource)])
        return fail_on_file_errors(
            df.withColumnRenamed("path", "_file"), "_file", "_line"
        )
    if has_shared_header:
        return scan_csv(
            spark,
            path,
            fields,
            resource.encoding,
            quoted_line_breaks=resource.quoted_line_breaks,
        )

    files_df = landed_folder(spark, pattern, resource.encoding)
    if resource.multi:
        files_df = matching_files(files_df, [get_landing_path(resource)])
    files_df = files_df.withColumnRenamed("path", "_file")
    if file_format == "geojson":
        df = read_features(files_df, fields, resource.where, number="_line")
    elif file_format == "json":
        df = read_json(files_df, fields, resource.record_path, number="_line")
    elif file_format == "csv":
        df = read_csv(files_df, fields, number="_line")
    else:
        raise ValueError(f"There is no reader for the format {resource.format!r}")
    return fail_on_file_errors(df, "_file", "_line")
