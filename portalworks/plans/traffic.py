"""Jobs for web traffic reports, which land at page_views/SITE/CADENCE/PERIOD/FILE."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns, with_columns_no_pushdown, summarise
from portalworks.functions.sql import literal
from portalworks.functions.text import path_segment
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.joins import join_aggregated
from portalworks.operators.periods import (
    list_completed_periods,
    period_begin,
    period_end,
)
from portalworks.operators.quarantine import PROBLEMS, select_with_quarantine_columns
from portalworks.plans import AS_OF
from portalworks.sinks.loads import append
from portalworks.sinks.table import Store, Table
from portalworks.sources.csv_files import read_csv
from portalworks.sources.tables import read_feed

PAGE_VIEW_FIELDS = (
    Field("page_url", source="Page URL", notes="Address of the page"),
    Field("sessions", "float", "Sessions", notes="Visits that included the page"),
    Field("users", "float", "Users", notes="Different visitors"),
    Field("views", "float", "Views", notes="Times the page was shown"),
    Field(
        "bounce_rate",
        "float",
        "Bounce Rate %",
        notes="Percentage of visits that ended at once",
    ),
)

# Exclusive start dates: the day before each archive's first period begins.
ARCHIVE_START_DATES = {
    "weekly": date(2018, 12, 30),
    "monthly": date(2018, 12, 31),
    "yearly": date(2018, 12, 31),
}

_SERIES_KEY = ("site", "cadence")


def parse_report_paths(files: DataFrame) -> DataFrame:
    """Parse the site, cadence and period bounds from each file path. Invalid periods get null bounds."""
    with_segments = with_columns(
        files,
        site=path_segment("path", 2),
        cadence=path_segment("path", 3),
        period=path_segment("path", 4),
    )
    with_period_end = with_columns_no_pushdown(
        with_segments, period_end=period_end("cadence", "period")
    ).drop("period")
    return with_columns(
        with_period_end, period_begin=period_begin("cadence", "period_end")
    )


def archive_page_view_periods(
    archive: Table, files: DataFrame, run_date: date
) -> list[str]:
    """Append the completed periods after each site and cadence's high watermark, and return their labels.

    A period counts as archived even if all its rows were quarantined, so it is not loaded twice.
    """
    pending_files = parse_report_paths(files).filter(
        f"period_end < {literal(run_date)}"
    )
    if archive.exists():
        quarantined = parse_report_paths(archive.quarantine().select("path"))
        processed = archive.read().unionByName(quarantined, allowMissingColumns=True)
        watermarks = summarise(
            processed, *_SERIES_KEY, archived_until="max(period_end)"
        )
        pending_files = join_aggregated(pending_files, watermarks, _SERIES_KEY).filter(
            "archived_until IS NULL OR period_end > archived_until"
        )
    page_views = select_with_quarantine_columns(
        cast_and_validate(read_csv(pending_files, PAGE_VIEW_FIELDS), PAGE_VIEW_FIELDS),
        "path",
        "record_no",
        *_SERIES_KEY,
        "period_begin",
        "period_end",
        *(field.name for field in PAGE_VIEW_FIELDS),
        f"{literal(run_date)} AS loaded_on",
    )
    if archive.exists() and page_views.isEmpty():
        return []
    # The collected set stays small: it grows with the number of periods, not the number of sites.
    periods_expr = f"sort_array(collect_set(IF({PROBLEMS} IS NULL, concat(cadence, ' to ', period_end), NULL)))"
    rebalanced = page_views.hint("rebalance", *archive.partition_by)
    return append(archive, rebalanced, figures={"periods": periods_expr}).figures[
        "periods"
    ]


def page_views_archive_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (datetime(2026, 6, 1), AS_OF),
) -> DataFrame:
    """Append newly completed weekly, monthly and yearly periods to the traffic archive at each run time."""
    archive = Store(spark, store_dir).table(
        "page_views", PAGE_VIEW_FIELDS, partition_by=["cadence", "period_end"]
    )
    for run_time in run_times:
        archive_page_view_periods(
            archive, read_feed(spark, data_dir, "page_views"), run_time.date()
        )
    return archive.read()


def missing_report_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the periods to backfill: completed weeks, months and years after each site's latest report."""
    watermark_entries = ", ".join(
        f"'{cadence}', coalesce(max(IF(cadence = '{cadence}', period_end, NULL)), {literal(start)})"
        for cadence, start in ARCHIVE_START_DATES.items()
    )
    reports = parse_report_paths(read_feed(spark, data_dir, "page_views")).filter(
        "site IS NOT NULL"
    )
    site_watermarks = summarise(reports, "site", latest=f"map({watermark_entries})")
    return list_completed_periods(
        site_watermarks.selectExpr(
            "site", "explode_outer(latest) AS (cadence, loaded_until)"
        ),
        as_of.date(),
    )
