"""Retention and reporting for job logs landed at logs/WORKER/FOLDER/FILE."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import text_fields
from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.text import path_segment
from portalworks.functions.values import empty_to_null
from portalworks.operators.periods import filter_expired_folders
from portalworks.operators.pivot import pivot_unique
from portalworks.plans import AS_OF
from portalworks.sinks.loads import publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.csv_files import read_csv
from portalworks.sources.tables import read_feed

CHECKS = ("create", "no_update", "update", "consistent")


def expired_log_folders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, keep_days: int = 30
) -> DataFrame:
    """Return the date-named log folders that are past the retention period. Nothing is deleted."""
    files = read_feed(spark, data_dir, "logs")
    files_with_folder = select_with_aliases(
        files,
        "size_bytes",
        worker=path_segment("path", 2),
        folder=path_segment("path", 3),
    )
    return summarise(
        filter_expired_folders(files_with_folder, "folder", as_of.date(), keep_days),
        "worker",
        "folder",
        "age_days",
        file_count="count(*)",
        total_bytes="sum(coalesce(size_bytes, 0))",
    )


def check_results_pivot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pivot logged check results into a CSV report with one row per log file and job, and one column per check."""
    results = read_csv(
        read_feed(spark, data_dir, "logs"), text_fields("job", "test", "status")
    ).filter("job != ''")
    pivot_columns = {check: f"{check}_status" for check in CHECKS}
    report = pivot_unique(
        with_columns(results, status=empty_to_null("status")),
        ["path", "job"],
        "test",
        "status",
        pivot_columns,
    )
    return publish_and_read(
        Store(spark, store_dir).table("check_results", format="csv"), report
    )
