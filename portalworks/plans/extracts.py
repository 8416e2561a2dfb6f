"""Daily full extracts of the permits: loading them in turn, backing them up and comparing them."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import with_columns, create_report_df, union_all
from portalworks.functions.sql import is_in, literal, map_lookup
from portalworks.operators.clean import flag_missing_keys
from portalworks.operators.diff import (
    FINDING_SCHEMA,
    compare_tables,
    keyed_diff,
    row_diff,
)
from portalworks.operators.fingerprint import compute_fingerprints
from portalworks.operators.periods import filter_by_delivery_date, list_delivery_dates
from portalworks.operators.quarantine import drop_position_columns
from portalworks.plans.permits import (
    LINE_ID,
    PERMIT_FIELDS,
    PERMIT_KEY,
    read_permits,
    typed_permits,
)
from portalworks.session import run_in_parallel
from portalworks.sinks.exports import export_table
from portalworks.sinks.loads import LoadFailed, get_pending_days, publish
from portalworks.sinks.merges import upsert_days
from portalworks.sinks.snapshots import take_snapshot
from portalworks.sinks.table import Store, Table

log = logging.getLogger(__name__)

EXTRACT_DATE_COLUMN = "extract_date"
LATEST_LINE_ORDER = (EXTRACT_DATE_COLUMN, "row_id")
HAS_KEY = "permit_num != '' AND revision_num != ''"

_LOAD_LOG_SCHEMA = "extract_date DATE, action STRING, rows_read BIGINT, rows_rejected BIGINT, rows_stored BIGINT"
_COMPARISON_LOG_SCHEMA = """extract_date DATE, needs_update BOOLEAN, rows_differ BOOLEAN,
    added ARRAY<STRING>, removed ARRAY<STRING>, retyped ARRAY<STRING>"""
_BACKUP_LOG_SCHEMA = """extract_date DATE, snapshot_id STRING, first_seen DATE, written BOOLEAN,
    row_count BIGINT, column_count INT"""


def change_aware_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    export_formats: Sequence[str] = ("csv",),
) -> DataFrame:
    """Load each new extract in turn, writing table and downloads only if it changed, and log each run."""
    table = Store(spark, store_dir).table("current_permits", PERMIT_FIELDS)
    permits, runs = read_permits(spark, data_dir), []
    lines = typed_permits(permits)
    for day in get_pending_days(table, permits, EXTRACT_DATE_COLUMN):
        run = publish(
            table,
            drop_position_columns(
                filter_by_delivery_date(lines, EXTRACT_DATE_COLUMN, day), *LINE_ID
            ),
            bookmarks={EXTRACT_DATE_COLUMN: day},
        )
        export_table(table, export_formats)
        runs.append(
            {
                "extract_date": day,
                "action": run.action,
                "rows_read": run.rows_read,
                "rows_rejected": run.rows_rejected,
                "rows_stored": run.rows.row_count,
            }
        )
    return create_report_df(spark, runs, _LOAD_LOG_SCHEMA)


def overwrite_with_new_extracts(table: Table, permits: DataFrame) -> list[date]:
    """Replace the table by each new extract in turn, and return the days whose load failed.

    After a failure the table still has the last good extract, and later ones are tried.
    """
    failed = []
    for day in get_pending_days(table, permits, EXTRACT_DATE_COLUMN):
        try:
            publish(
                table,
                filter_by_delivery_date(permits, EXTRACT_DATE_COLUMN, day),
                force=True,
                bookmarks={EXTRACT_DATE_COLUMN: day},
            )
        except LoadFailed:
            log.error(
                "The extract of %s was not loaded; %s keeps its previous rows",
                day,
                table.root,
            )
            failed.append(day)
    return failed


def permit_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each new extract in turn into one table by permit and revision; nothing is ever deleted."""
    table = Store(spark, store_dir).table(
        "merged_permits", PERMIT_FIELDS, key=PERMIT_KEY
    )
    permits = read_permits(spark, data_dir)
    lines = flag_missing_keys(typed_permits(permits), PERMIT_KEY)
    upsert_days(
        table,
        lines,
        EXTRACT_DATE_COLUMN,
        get_pending_days(table, permits, EXTRACT_DATE_COLUMN),
        LATEST_LINE_ORDER,
    )
    merged = table.read_or_empty(lines)
    return merged.selectExpr(
        *PERMIT_KEY,
        *LINE_ID,
        "status",
        "units",
        "roof_area",
        "applied",
        "issued",
        "edited",
    )


def content_addressed_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Back up each extract's raw text under a name derived from its content, each content once."""
    backups = Store(spark, store_dir).substore("permit_backups")
    report, first_seen = [], {}
    permits = read_permits(spark, data_dir)
    # One pass fingerprints all extracts, and yields a row for each day.
    per_extract = compute_fingerprints(
        permits, by=[EXTRACT_DATE_COLUMN], ignore=["row_id"]
    )
    for day, _, content_id in sorted(per_extract.collect()):
        snapshot = take_snapshot(
            backups,
            filter_by_delivery_date(permits, EXTRACT_DATE_COLUMN, day).drop(*LINE_ID),
            known_id=content_id,
        )
        stored = snapshot.table.read()
        report.append(
            {
                "extract_date": day,
                "snapshot_id": snapshot.id,
                "first_seen": first_seen.setdefault(snapshot.id, day),
                "written": snapshot.written,
                "row_count": stored.count(),
                "column_count": len(stored.columns),
            }
        )
    return create_report_df(spark, report, _BACKUP_LOG_SCHEMA)


def _align_consecutive_extracts(permits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every extract but the last under the date of the next one, and every extract but the first."""
    following = dict(pairwise(list_delivery_dates(permits, EXTRACT_DATE_COLUMN)))
    earlier = permits.filter(is_in(EXTRACT_DATE_COLUMN, following))
    later = permits.filter(is_in(EXTRACT_DATE_COLUMN, following.values()))
    return (
        with_columns(earlier, extract_date=map_lookup(EXTRACT_DATE_COLUMN, following)),
        later,
    )


def extract_keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permits that each extract added, removed or changed, with the columns that changed."""
    earlier, later = _align_consecutive_extracts(read_permits(spark, data_dir))
    return keyed_diff(
        earlier.filter(HAS_KEY),
        later.filter(HAS_KEY),
        [EXTRACT_DATE_COLUMN, *PERMIT_KEY],
        order="row_id",
    )


def extract_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that each extract added or removed, without relying on a key."""
    earlier, later = _align_consecutive_extracts(
        read_permits(spark, data_dir).drop("row_id")
    )
    return row_diff(earlier, later).selectExpr(
        "extract_date", "change", "copies", *(f.name for f in PERMIT_FIELDS)
    )


def compare_consecutive_extracts(
    store: Store, extracts: Mapping[date, DataFrame]
) -> DataFrame:
    """The findings of ``compare_tables`` for each extract against the one before, whatever columns each has.

    The table ``extract_comparisons`` says for each whether the one before ``needs_update``, and why.
    """
    days, spark = sorted(extracts), store.spark
    pairs = (
        partial(compare_tables, extracts[before], extracts[day])
        for before, day in pairwise(days)
    )
    comparisons = dict(zip(days[1:], run_in_parallel(spark, *pairs)))
    verdicts = ("needs_update", "rows_differ", "added", "removed", "retyped")
    lines = (
        {EXTRACT_DATE_COLUMN: day} | {name: getattr(found, name) for name in verdicts}
        for day, found in comparisons.items()
    )
    publish(
        store.table("extract_comparisons"),
        create_report_df(spark, lines, _COMPARISON_LOG_SCHEMA),
    )
    findings = (
        with_columns(found.findings(), extract_date=literal(day))
        for day, found in comparisons.items()
    )
    return union_all(
        [
            create_report_df(
                spark, [], f"{EXTRACT_DATE_COLUMN} DATE, {FINDING_SCHEMA}"
            ),
            *findings,
        ],
        allow_missing=True,
    )
