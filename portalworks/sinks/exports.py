"""Export stored tables to downloadable file formats."""

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from portalworks.fields import declared_type
from portalworks.frames import with_columns
from portalworks.functions.sql import quoted
from portalworks.session import run_in_parallel
from portalworks.sinks.loads import publish
from portalworks.sinks.table import Table

EXPORT_FORMATS = ("csv", "json", "parquet")


def export_table(
    table: Table, formats: Sequence[str] = EXPORT_FORMATS, *, force: bool = False
) -> dict[str, Table]:
    """Refresh a table's exports, one per format, under the table's root directory.

    Each export is itself a table, so it is replaced atomically and its version records when it was
    written. Up-to-date exports are skipped unless ``force`` is set.
    """
    version = table.current()
    df = table.read(version)
    exports = {
        fmt: Table(table.spark, f"{table.root}/exports/{fmt}", table.fields, format=fmt)
        for fmt in formats
    }
    # Data files are immutable, so a hash of the file list identifies the content when there is no fingerprint.
    fingerprint = (
        version.rows.fingerprint
        or hashlib.sha256(repr(version.rows).encode()).hexdigest()
    )
    stale_exports = [
        export
        for export in exports.values()
        if force or export.current().bookmarks.get("copy_of") != fingerprint
    ]
    publish_export = partial(publish, force=True, bookmarks={"copy_of": fingerprint})
    run_in_parallel(
        table.spark,
        *(
            partial(
                publish_export,
                export,
                _serialize_nested_columns(df) if export.format == "csv" else df,
            )
            for export in stale_exports
        ),
    )
    return exports


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings."""
    nested_columns = (
        column.name for column in df.schema if declared_type(column.dataType) == "json"
    )
    return with_columns(
        df, **{name: f"to_json({quoted(name)})" for name in nested_columns}
    )
