"""Portal usage jobs that attribute API calls and downloads to datasets."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.dates import parse_timestamp
from portalworks.functions.sql import literal
from portalworks.functions.text import path_segment
from portalworks.functions.values import empty_to_null
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.joins import join_aggregated
from portalworks.operators.nested import concat_struct_arrays, unnest
from portalworks.operators.periods import high_water_mark, last_completed_month
from portalworks.operators.quarantine import select_with_quarantine_columns
from portalworks.plans import AS_OF
from portalworks.plans.catalogue import read_public_packages
from portalworks.sinks.loads import append, publish, replace_partitions
from portalworks.sinks.marks import get_high_watermark
from portalworks.sinks.table import Store, Table
from portalworks.sources.csv_files import read_csv
from portalworks.sources.tables import read_feed, read_table

FIRST_API_DAY = date(2026, 1, 1)
FIRST_DOWNLOAD_MONTH = "202409"
DOWNLOAD_HOST = "files.portal.example"
CLICK_FIELDS = (
    Field("url", source="URL Clicked", notes="Address that was clicked"),
    Field("clicks", "float", "Clicks", notes="Clicks in the month"),
)

_STACKED_CALLS_EXPR = concat_struct_arrays(
    {
        "pids": {"called_id": "pid", "calls": "cnt"},
        "rids": {"called_id": "rid", "calls": "cnt"},
        "ids": {"called_id": "id", "calls": "cnt"},
    }
)
_MONTH_EXPR = "date_format(usage_date, 'yyyyMM')"


def explode_api_calls(usage: DataFrame) -> DataFrame:
    """Explode API usage into one row per requested id. Rows without id arrays use their top-level count."""
    fallback_entries = (
        "array(named_struct('called_id', CAST(NULL AS STRING), 'calls', cnt))"
    )
    with_entries = select_with_aliases(
        usage,
        "usage_date",
        "uri",
        month=_MONTH_EXPR,
        entries=f"coalesce({_STACKED_CALLS_EXPR}, {fallback_entries})",
    )
    return with_columns(
        unnest(with_entries, "entries"),
        uri=empty_to_null("uri"),
        called_id=empty_to_null("called_id"),
    )


def load_api_days(table: Table, calls: DataFrame, run_date: date) -> None:
    """Load API calls from the latest stored day through two days before ``run_date``.

    The latest stored day may have been incomplete, so it is reloaded. The table is partitioned
    by month, and only the affected partitions are overwritten.
    """
    in_latest_month = f"month = {literal(max(table.partition_values(), default=None))}"
    start_date = get_high_watermark(table, "usage_date", in_latest_month, FIRST_API_DAY)
    days = [
        start_date + timedelta(offset)
        for offset in range((run_date - start_date).days - 1)
    ]
    if days:
        retained_calls = table.read_or_empty(calls).filter(
            f"{in_latest_month} AND usage_date < {literal(start_date)}"
        )
        new_calls = calls.filter(
            f"usage_date BETWEEN {literal(start_date)} AND {literal(days[-1])}"
        )
        replace_partitions(
            table,
            retained_calls.unionByName(new_calls),
            {f"{day:%Y%m}" for day in days},
        )


def api_usage_incremental_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (datetime(2026, 5, 1), AS_OF),
) -> DataFrame:
    """At each run time, load the daily API call counts from the last loaded day onward."""
    table = Store(spark, store_dir).table("api_calls", partition_by=["month"])
    calls = explode_api_calls(read_table(spark, data_dir, "api_usage"))
    for run_time in run_times:
        load_api_days(table, calls, run_time.date())
    return table.read_or_empty(calls).drop("month")


def build_package_aliases(packages: DataFrame) -> DataFrame:
    """Map each ``called_id`` to a package, matching on name first, then package id, then resource id."""
    aliases_expr = "concat(array(package, package_id), coalesce(resources.id, array()))"
    aliases = packages.selectExpr(
        "package", f"posexplode({aliases_expr}) AS (place, called_id)"
    )
    return summarise(
        aliases,
        "called_id",
        package="min(struct(least(place, 2) AS rule, package)).package",
    )


def api_calls_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute API calls to datasets by month, resolving the names and ids that callers used."""
    usage = select_with_aliases(
        read_table(spark, data_dir, "api_usage"),
        "usage_date",
        month=_MONTH_EXPR,
        entries=_STACKED_CALLS_EXPR,
    )
    # Pre-aggregate to one row per id and month so popular datasets don't skew the join. Active days
    # are encoded as a bitmask.
    calls_per_id = summarise(
        unnest(usage, "entries"),
        "called_id",
        "month",
        entries="count(*)",
        calls="sum(coalesce(calls, 0))",
        days="bit_or(shiftleft(1L, day(usage_date)))",
    )
    resolved = calls_per_id.join(
        build_package_aliases(read_public_packages(spark, data_dir)),
        "called_id",
        "left",
    )
    return summarise(
        with_columns(resolved, package="coalesce(package, '(unknown)')"),
        "package",
        "month",
        entries="sum(entries)",
        calls="sum(calls)",
        active_days="CAST(bit_count(bit_or(days)) AS BIGINT)",
    )


def download_clicks(files: DataFrame, packages: DataFrame) -> DataFrame:
    """Read monthly download reports and resolve each portal URL to its dataset and file name."""
    portal_url = f"IF(startswith(url, {literal(DOWNLOAD_HOST)}), url, NULL)"
    clicks = with_columns(
        cast_and_validate(read_csv(files, CLICK_FIELDS), CLICK_FIELDS),
        package_id=path_segment(portal_url, 3),
        file_name=empty_to_null(path_segment(portal_url, -1)),
    )
    enriched = join_aggregated(
        clicks,
        summarise(packages, "package_id", package_name="min(package)"),
        ["package_id"],
    )
    return select_with_quarantine_columns(
        enriched,
        "path",
        "record_no",
        "month",
        "url",
        "clicks",
        "package_name",
        "file_name",
        "package_id",
    )


def download_clicks_monthly_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append download reports for the completed months after the last loaded month.

    The month bookmark is committed atomically with the rows, so it advances even if every row is rejected.
    """
    store = Store(spark, store_dir)
    table = store.table("download_clicks", CLICK_FIELDS)
    last_loaded_month = table.current().bookmarks.get("month", "")
    pending_files = with_columns(
        read_feed(spark, data_dir, "downloads"), month=path_segment("path", 2)
    ).filter(
        f"({parse_timestamp('month', '%Y%m')}) IS NOT NULL AND month > '{last_loaded_month}'"
        f" AND month BETWEEN '{FIRST_DOWNLOAD_MONTH}' AND '{last_completed_month(as_of)}'"
    )
    latest_month = high_water_mark(pending_files, "month", last_loaded_month)
    if not table.exists() or latest_month != last_loaded_month:
        append(
            table,
            download_clicks(pending_files, read_public_packages(spark, data_dir)),
            bookmarks={"month": latest_month},
        )
        unresolved = table.read().filter(
            "package_id IS NOT NULL AND package_name IS NULL"
        )
        publish(
            store.table("download_unknown_packages"),
            summarise(unresolved, "package_id", records="count(*)"),
        )
    return table.read().drop("package_id")
