"""Table write modes: full overwrite, append and partition overwrite.

Every load accepts rows that may have failed validation, routes those to the table's quarantine,
commits atomically, and returns the new version as its load report. If a load fails or is
interrupted, readers still see the previous version's data.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from portalworks.functions.sql import literal, quoted
from portalworks.operators.periods import list_delivery_dates
from portalworks.operators.quarantine import PROBLEMS, select_with_quarantine_columns
from portalworks.sinks.table import (
    Content,
    LoadBatch,
    MetricExprs,
    Table,
    Version,
    checkpoint_and_profile,
    get_published_schema,
)

# State that a load persists with the table for later runs to read.
Bookmarks = Mapping[str, object] | None


class LoadFailed(RuntimeError):
    """A load did not complete. The table's data is unchanged, and the run is logged as 'failed'."""


def summarize_error(error: BaseException) -> str:
    """Return a one-line error message, without any JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else f"{type(error).__name__}: {error}"
    )
    return message.partition("\n")[0]


@contextmanager
def loading(table: Table) -> Iterator[Version]:
    """Yield the base version for a load. On error, commit a 'failed' version with rows and fields unchanged."""
    base = table.current()
    try:
        yield base
    except Exception as error:
        table.commit(
            table.current(),
            "failed",
            LoadBatch(figures={"error": summarize_error(error)}),
        )
        raise LoadFailed(
            f"The load of {table.root} failed; its rows are unchanged"
        ) from error


def publish(
    table: Table,
    rows: DataFrame,
    *,
    force: bool = False,
    figures: MetricExprs = None,
    bookmarks: Bookmarks = None,
) -> Version:
    """Overwrite the table's rows, skipping the write if they are unchanged.

    The resulting action is 'created', 'replaced' or 'unchanged'. Change detection checkpoints the rows
    to compare fingerprints; pass ``force`` to skip that step when they are known to differ.
    """
    with loading(table) as base:
        bookmarks = {**base.bookmarks, **(bookmarks or {})}
        if base.rows.fingerprint and _has_same_layout(table, base) and not force:
            rows, profile = checkpoint_and_profile(rows, figures)
            if profile.rows.fingerprint == base.rows.fingerprint:
                rejects = _refresh_quarantine(
                    table, rows, profile.rejects, base.rejects
                )
                return table.commit(
                    base, "unchanged", profile, rejects=rejects, bookmarks=bookmarks
                )
        staged = table.stage(rows, figures)
        action = "replaced" if base.exists else "created"
        return table.commit(
            base,
            action,
            staged,
            rows=staged.rows,
            rejects=staged.rejects,
            bookmarks=bookmarks,
        )


def _refresh_quarantine(
    table: Table, rows: DataFrame, incoming_rejects: Content, stored_rejects: Content
) -> Content:
    """Return the quarantine for a load with unchanged valid rows, rewriting it only if the rejects differ."""
    if incoming_rejects.fingerprint == stored_rejects.fingerprint:
        return stored_rejects
    return (
        table.stage(rows.filter(f"{PROBLEMS} IS NOT NULL")).rejects
        if incoming_rejects.row_count
        else incoming_rejects
    )


def publish_and_read(
    table: Table, rows: DataFrame, *, figures: MetricExprs = None
) -> DataFrame:
    """Publish the rows and read back the committed version."""
    return table.read(publish(table, rows, figures=figures))


def append(
    table: Table,
    rows: DataFrame,
    *,
    figures: MetricExprs = None,
    bookmarks: Bookmarks = None,
    gathered: bool = False,
) -> Version:
    """Append rows in a new folder, without reading or rewriting existing data. ``compact`` merges these folders."""
    with loading(table) as base:
        staged = table.stage(
            align_to_stored_schema(table, base, rows),
            figures,
            fingerprinted=False,
            gathered=gathered,
        )
        return commit_incremental_load(
            table, base, "appended", staged, base.rows.plus(staged.rows), bookmarks
        )


def commit_incremental_load(
    table: Table,
    base: Version,
    action: str,
    batch: LoadBatch,
    rows: Content,
    bookmarks: Bookmarks = None,
) -> Version:
    """Commit ``rows`` as the table's content and append the batch's rejects to its quarantine."""
    return table.commit(
        base,
        action if base.exists else "created",
        batch,
        rows=rows,
        rejects=base.rejects.plus(batch.rejects),
        bookmarks={**base.bookmarks, **(bookmarks or {})},
    )


def replace_partitions(
    table: Table,
    rows: DataFrame,
    values: Iterable[object],
    *,
    figures: MetricExprs = None,
) -> Version:
    """Overwrite the partitions whose first partition column is in ``values``.

    Input rows for other partitions are ignored, and those partitions' files are left untouched.
    """
    partition_column = table.partition_by[0]
    values = list(values)
    predicate = (
        f"{quoted(partition_column)} IN ({', '.join(map(literal, values)) or 'NULL'})"
    )
    if PROBLEMS in rows.columns:
        predicate += (
            f" OR ({PROBLEMS} IS NOT NULL AND {quoted(partition_column)} IS NULL)"
        )
    with loading(table) as base:
        staged = table.stage(
            align_to_stored_schema(table, base, rows).filter(predicate),
            figures,
            fingerprinted=False,
        )
        _, retained = split_partitions(table, base, values)
        return commit_incremental_load(
            table, base, "replaced", staged, retained.plus(staged.rows)
        )


def split_partitions(
    table: Table, version: Version, values: Iterable[object]
) -> tuple[Content, Content]:
    """Split a version's content into partitions whose first partition column is in ``values``, and the rest."""
    target_values = set(map(str, values))
    matched = []
    unmatched = []
    for value, folder in table.partitions(version):
        (matched if value in target_values else unmatched).append(folder)
    return tuple(
        Content(version.rows.schema, folders, None if folders else 0)
        for folders in (matched, unmatched)
    )


def get_pending_days(table: Table, feed: DataFrame, day_column: str) -> list[date]:
    """Return the feed's dates on or after the table's ``day_column`` bookmark, oldest first.

    The bookmarked day is included because it may have been loaded before all of its data arrived.
    """
    last_loaded_day = table.current().bookmarks.get(day_column)
    return list_delivery_dates(
        (
            feed.filter(f"{quoted(day_column)} >= DATE'{last_loaded_day}'")
            if last_loaded_day
            else feed
        ),
        day_column,
    )


def truncate(table: Table) -> Version:
    """Remove all rows, preserving the schema and field notes, and verify the result."""
    original_dtypes = table.read().dtypes
    base = table.current()
    version = table.commit(
        base,
        "truncated",
        rows=Content(base.rows.schema),
        rejects=Content(base.rejects.schema),
    )
    truncated_df = table.read()
    if truncated_df.dtypes != original_dtypes or not truncated_df.isEmpty():
        raise LoadFailed(f"{table.root} is not an empty table with its former columns")
    return version


def compact(table: Table) -> Version:
    """Compact the small files of the table and its quarantine into fewer, well-sized files."""
    with loading(table) as base:
        table = table.described_by(base)
        rows, rejects = table.read(base), base.rejects
        staged = table.stage(
            table.in_buckets(rows)
            if table.buckets
            else rows.hint("rebalance", *table.partition_by)
        )
        if len(rejects.folders) > 1:
            rejects = (
                replace(table, buckets=0)
                .stage(table.quarantine(base).hint("rebalance"))
                .rejects
            )
        return table.commit(
            base, "compacted", staged, rows=staged.rows, rejects=rejects
        )


def restore(table: Table, version_number: int) -> Version:
    """Roll back to the rows and field definitions of an earlier version."""
    return table.commit(
        replace(table.version(version_number), number=table.current().number),
        "restored",
    )


def matches_schema_and_key(table: Table, base: Version, rows: DataFrame) -> bool:
    """Return whether ``rows`` match the stored schema, ignoring column order, and the table's key is unchanged."""
    stored_schema = StructType.fromJson(base.rows.schema)
    return _column_signatures(stored_schema) == _column_signatures(
        get_published_schema(rows)
    ) and list(table.key) == list(base.key)


def align_to_stored_schema(table: Table, base: Version, rows: DataFrame) -> DataFrame:
    """Reorder columns to match the stored schema. Raise ``ValueError`` if the schema, key or layout differs."""
    if not base.exists:
        return rows
    stored_schema = StructType.fromJson(base.rows.schema)
    if not matches_schema_and_key(table, base, rows):
        incoming_columns = _column_signatures(get_published_schema(rows))
        raise ValueError(
            f"The table has {_column_signatures(stored_schema)} keyed by {base.key}, not {incoming_columns} keyed by {table.key}"
        )
    if not _has_same_layout(table, base):
        raise ValueError(
            f"The table is {base.format} in {base.buckets} buckets, partitioned by {base.partition_by}"
        )
    return select_with_quarantine_columns(rows, *map(quoted, stored_schema.names))


def _column_signatures(schema: StructType) -> list[str]:
    return sorted(column.simpleString() for column in schema)


def _has_same_layout(table: Table, base: Version) -> bool:
    table_layout, stored_layout = (
        (source.format, list(source.partition_by), source.buckets)
        for source in (table, base)
    )
    return table_layout == stored_layout
