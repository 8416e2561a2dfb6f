"""Catalogue audits: overdue datasets, empty tables, out-of-sync portals and resources without a load job."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.dates import age_in_days, parse_iso_timestamp
from portalworks.functions.sql import collect_matching_cases, literal, map_lookup
from portalworks.functions.text import equals_ignore_case, is_true
from portalworks.operators.dedupe import keep_last
from portalworks.operators.joins import flag_matches, join_aggregated, unmatched
from portalworks.operators.profile import count_records
from portalworks.operators.ranking import add_row_numbers, top_n
from portalworks.plans import AS_OF
from portalworks.plans.catalogue import (
    IS_ACTIVE,
    REFRESH_RATE,
    REFRESH_DAYS,
    RESOURCE_KEY,
    RESOURCE_NAME_KEY,
    last_modified_expr,
    explode_config_entries,
    has_stale_export,
    read_public_packages,
    explode_resources,
    get_datastore_tables,
)
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.table import Store, Table
from portalworks.sources.tables import read_table

log = logging.getLogger(__name__)

# Resource fields whose staging values must all be present on the public portal.
SYNCED_FIELDS = ("name", "datastore_active", "format", "last_modified", "state", "id")


def inventory(packages_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Left join resources to the jobs that load them. Cached exports are included only if they have a job."""
    spatial_packages_df = select_with_aliases(
        configs_df.filter("engine = 'spatial'"), package="package_name"
    )
    job_columns = ("config_id", "engine", "schedule", "job_owner")
    entries_df = select_with_aliases(
        explode_config_entries(configs_df),
        *RESOURCE_NAME_KEY,
        *job_columns,
        source_data="url",
    )
    jobs_df = flag_matches(entries_df, spatial_packages_df, ["package"], "spatial_job")
    joined_df = explode_resources(packages_df).join(
        jobs_df, list(RESOURCE_NAME_KEY), "left"
    )
    return joined_df.filter(
        f"config_id IS NOT NULL OR NOT {is_true('is_cache_file')}"
    ).selectExpr(
        *RESOURCE_KEY,
        "resource_name",
        *job_columns,
        "source_data",
        "spatial_job IS TRUE AS spatial_job",
        "datastore_active",
        "refresh_rate",
        "owner_division",
        f"{last_modified_expr()} AS resource_last_modified",
    )


def job_inventory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish which job, if any, loads each resource of the catalogue."""
    inventory_df = inventory(
        read_public_packages(spark, data_dir),
        read_table(spark, data_dir, "job_configs"),
    )
    return publish_and_read(
        Store(spark, store_dir).table("job_inventory"), inventory_df.orderBy("package")
    )


def with_due_date(packages_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add rate, last_day, due_day, the ``days`` since the last refresh and an ``overdue`` flag."""
    parsed_df = with_columns(
        packages_df,
        rate=REFRESH_RATE,
        refreshed_at=parse_iso_timestamp("last_refreshed"),
    )
    with_age_df = with_columns(
        parsed_df,
        period=map_lookup("rate", REFRESH_DAYS),
        last_day="CAST(refreshed_at AS DATE)",
        days=age_in_days("refreshed_at", as_of),
    )
    return with_columns(
        with_age_df,
        due_day="date_add(last_day, period)",
        overdue="(days > period) IS TRUE",
    )


def stalest_packages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    limit: int = 5,
) -> DataFrame:
    """Publish all overdue datasets, and return those that have gone longest without a refresh."""
    packages_df = read_public_packages(spark, data_dir).filter(
        f"is_retired IS NOT NULL AND {IS_ACTIVE}"
    )
    overdue_df = with_due_date(packages_df, as_of).filter("overdue")
    report_df = overdue_df.selectExpr(
        "package",
        "owner_email",
        "owner_division",
        "rate",
        "last_day",
        "due_day",
        "days",
    )
    return top_n(
        publish_and_read(Store(spark, store_dir).table("overdue_packages"), report_df),
        [F.desc("days"), "package"],
        limit,
    )


def _get_datastore_resources(packages_df: DataFrame) -> DataFrame:
    return explode_resources(packages_df).filter("url_type = 'datastore'")


def empty_tables_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save and return a report of the published tables that have no records, numbered in title order."""
    tables_df = _get_datastore_resources(read_public_packages(spark, data_dir))
    empty_tables_df = unmatched(
        tables_df, read_table(spark, data_dir, "store_records"), ["resource_id"]
    )
    projected_df = empty_tables_df.selectExpr(
        "package", "title", "resource_no", "resource_id", "resource_name"
    )
    report_df = add_row_numbers(
        projected_df, [F.asc_nulls_last("title"), *RESOURCE_KEY]
    )
    return publish_and_read(
        Store(spark, store_dir).table("empty_tables_report"), report_df
    )


def check_empty_tables(
    state_table: Table,
    packages_df: DataFrame,
    records_df: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Save each table's row count at ``run_time``; return those that are empty now or were at the previous check."""
    existing_df = _get_datastore_resources(packages_df).filter(
        f"(({parse_iso_timestamp('created')}) < {literal(run_time)}) IS NOT FALSE"
    )
    counts_df = join_aggregated(
        existing_df,
        count_records(records_df.filter(f"loaded_at < {literal(run_time)}")),
        ["resource_id"],
    )
    tables_df = select_with_aliases(
        counts_df, *RESOURCE_KEY, "resource_id", row_count="coalesce(row_count, 0)"
    )
    previously_empty_df = state_table.read_or_empty(tables_df).filter("row_count = 0")
    current_df = state_table.read(publish(state_table, tables_df, force=True))
    # Include resource_id in the join key: a different table may now have the same resource_no.
    previously_empty_df, current_df = (
        with_columns(df, table="struct(package, resource_no, resource_id)")
        for df in (previously_empty_df, current_df)
    )
    compared_df = flag_matches(
        current_df, previously_empty_df, ["table"], "was_empty"
    ).filter("was_empty OR row_count = 0")
    transition_expr = "CASE WHEN row_count > 0 THEN 'recovered' WHEN was_empty THEN 'still_empty' ELSE 'newly_empty' END"
    return compared_df.selectExpr(
        *RESOURCE_KEY, "resource_id", f"{transition_expr} AS transition", "row_count"
    )


def empty_tables_transition(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (datetime(2026, 3, 1), AS_OF),
) -> DataFrame:
    """Check for empty tables at each run time; return the last check's newly empty, still empty and recovered tables."""
    state_table = Store(spark, store_dir).table("empty_table_check")
    packages_df = read_public_packages(spark, data_dir)
    records_df = read_table(spark, data_dir, "store_records")
    report_dfs = [
        check_empty_tables(state_table, packages_df, records_df, run_time)
        for run_time in run_times
    ]
    return report_dfs[-1]


def diff_catalogues(staging_df: DataFrame, public_df: DataFrame) -> DataFrame:
    """Compare two catalogues by package name, returning one row per package and type of difference."""
    field_exprs = ", ".join(
        f"coalesce(resources.{field}, array()) AS {field}" for field in SYNCED_FIELDS
    )
    staged_df = select_with_aliases(
        staging_df, package="name", staged=f"struct({field_exprs})"
    )
    live_df = select_with_aliases(
        public_df, package="name", live=f"struct({field_exprs})"
    )
    diff_conditions = {
        "'only_staging'": "live IS NULL",
        "'only_public'": "staged IS NULL",
        "'resource_count'": "array_size(staged.id) != array_size(live.id)",
        **{
            literal(
                field
            ): f"array_size(array_except(staged.{field}, live.{field})) > 0"
            for field in SYNCED_FIELDS
        },
    }
    return select_with_aliases(
        staged_df.join(live_df, "package", "full"),
        "package",
        difference=f"explode({collect_matching_cases(diff_conditions)})",
    )


def portal_sync_compare(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the differences between the staging and public catalogues; any difference fails the check."""
    packages_df = read_table(spark, data_dir, "packages")
    differences_df = diff_catalogues(
        packages_df.filter("portal = 'staging'"),
        packages_df.filter("portal = 'public'"),
    )
    table = Store(spark, store_dir).table("portal_differences")
    report = publish(
        table, differences_df, figures={"check": "IF(count(*) = 0, 'passed', 'failed')"}
    )
    if report.figures["check"] == "failed":
        log.error("The portals are out of step: %d differences", report.rows_read)
    return table.read(report)


def catalogue_health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per active dataset, combining the overdue, empty, stale-export and automation checks."""
    packages_df = read_public_packages(spark, data_dir).filter(IS_ACTIVE)
    counts_df = count_records(read_table(spark, data_dir, "store_records"))
    jobs_df = explode_config_entries(read_table(spark, data_dir, "job_configs"))
    tables_df = select_with_aliases(
        get_datastore_tables(packages_df),
        *RESOURCE_NAME_KEY,
        "resource_id",
        is_stale=has_stale_export(),
    )
    metrics = {
        "stored_tables": "count(*)",
        "stored_rows": "sum(row_count)",
        "empty_tables": "count_if(row_count IS NULL)",
        "stale_exports": "count_if(is_stale)",
        "manual_tables": "count_if(NOT has_job)",
    }
    flagged_df = flag_matches(
        join_aggregated(tables_df, counts_df, ["resource_id"]),
        jobs_df,
        RESOURCE_NAME_KEY,
        "has_job",
    )
    report_df = with_due_date(packages_df, as_of).join(
        summarise(flagged_df, "package", **metrics), "package", "left"
    )
    return report_df.selectExpr(
        "package", "owner_division", *metrics, "overdue"
    ).fillna(0)


def newest_yearly_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's CSV with the highest number in its name, where an incremental load resumes."""
    csv_resources_df = explode_resources(read_public_packages(spark, data_dir)).filter(
        equals_ignore_case("format", "csv")
    )
    numbered_df = select_with_aliases(
        with_columns(
            csv_resources_df, digits="regexp_replace(resource_name, '[^0-9]', '')"
        ).filter("length(digits) BETWEEN 1 AND 18"),
        *RESOURCE_KEY,
        "resource_id",
        "resource_name",
        name_number="CAST(digits AS BIGINT)",
    )
    return keep_last(numbered_df, ["package"], ["name_number", "-resource_no"])
