"""Validate load configurations, on their own and against their source files and tables."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import SPARK_TYPES, TIME_TYPES
from portalworks.frames import with_columns, select_with_aliases
from portalworks.functions.csv_text import (
    parse_csv_header,
    csv_record_count,
    extract_csv_header,
)
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.functions.sql import (
    collect_matching_cases,
    size_or_zero,
    is_in,
    is_subset,
    literal,
    map_lookup,
)
from portalworks.functions.text import ascii_lower, equals_ignore_case, trim_ascii
from portalworks.operators.joins import join_aggregated
from portalworks.operators.nested import unnest
from portalworks.operators.profile import count_records
from portalworks.plans.catalogue import (
    RESOURCE_NAME_KEY,
    explode_config_entries,
    read_public_packages,
    get_datastore_tables,
)
from portalworks.sources.tables import read_table

# The values that the portal allows in a configuration.
CATEGORIES = ("Map", "Table")
FORMATS = ("csv", "xlsx", "json", "geojson")
REFRESH_RATES = (
    "Daily",
    "Weekly",
    "Monthly",
    "Quarterly",
    "Semi-annually",
    "Annually",
    "As available",
    "Will not be Refreshed",
    "Real-time",
)
CIVIC_ISSUES = (
    "Climate change",
    "Fiscal responsibility",
    "Mobility",
    "Affordable housing",
    "Poverty reduction",
)
TOPICS = (
    "City government",
    "Locations and mapping",
    "Community services",
    "Transportation",
    "Public safety",
    "Health",
    "Finance",
    "Culture and tourism",
    "Environment",
    "Business",
    "Parks and recreation",
    "Permits and licenses",
    "Water",
    "Garbage and recycling",
    "Development and infrastructure",
)
REQUIRED_COLUMNS = (
    "package_name",
    "schedule",
    "job_owner",
    "title",
    "owner_division",
    "owner_email",
    "notes",
)

# Reader type for each file format.
FORMAT_READERS = {
    "csv": "csv",
    "json": "json",
    "geojson": "geojson",
    "xls": "workbook",
    "xlsx": "workbook",
}

# Maps each rule name to a SQL predicate that is true when the rule is violated.
CONFIG_RULES = {
    **{f"missing_{name}": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
    "bad_category": f"NOT {is_in('dataset_category', CATEGORIES)}",
    "bad_refresh_rate": f"NOT {is_in('refresh_rate', REFRESH_RATES)}",
    "bad_topic": f"NOT {is_subset('topics', TOPICS)}",
    "bad_civic_issue": f"NOT {is_subset('civic_issues', CIVIC_ISSUES)}",
    "no_resources": f"{size_or_zero('resources.format')} = 0",
}
ENTRY_RULES = {
    "bad_format": f"NOT {is_in('format', FORMATS)}",
    "no_attributes": f"{size_or_zero('attributes')} = 0",
    "bad_type": f"NOT {is_subset('attributes.type', SPARK_TYPES)}",
    "no_date_format": f"exists(attributes, it -> {is_in('it.type', TIME_TYPES)} AND it.format IS NULL)",
}


def join_landed_files(
    entries: DataFrame, files: DataFrame, **file_exprs: str
) -> DataFrame:
    """Inner join configured resources to their landed files, adding the columns in ``file_exprs``.

    The expressions are evaluated on the files before the join, so a file body is only shuffled
    if it is explicitly selected.
    """
    return entries.join(select_with_aliases(files, url="path", **file_exprs), "url")


def read_csv_resources(
    spark: SparkSession, data_dir: str, **file_exprs: str
) -> DataFrame:
    """Read the declared CSV resources and join them to their files with ``join_landed_files``."""
    entries = explode_config_entries(
        read_table(spark, data_dir, "job_configs"), "declared", with_attributes=True
    )
    files = read_table(spark, data_dir, "landed_files")
    return join_landed_files(
        entries.filter(equals_ignore_case("format", "csv")), files, **file_exprs
    )


def find_rule_violations(configs: DataFrame) -> DataFrame:
    """Return one row per declared configuration, resource and violated rule; job-level rules use resource 0."""

    def explode_violations(rules: dict[str, str]) -> str:
        return f"explode({collect_matching_cases({literal(name): predicate for name, predicate in rules.items()})}) AS rule"

    job_violations = configs.filter("engine = 'declared'").selectExpr(
        "config_id", "0 AS resource_no", explode_violations(CONFIG_RULES)
    )
    entries = explode_config_entries(configs, "declared", with_attributes=True)
    return job_violations.union(
        entries.selectExpr("config_id", "entry_no", explode_violations(ENTRY_RULES))
    )


def config_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all declared load configurations and list every rule violation."""
    return find_rule_violations(read_table(spark, data_dir, "job_configs"))


def reader_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the reader type for each declared resource from its configuration."""
    return select_with_aliases(
        explode_config_entries(read_table(spark, data_dir, "job_configs"), "declared"),
        "config_id",
        "entry_no AS resource_no",
        "resource_name",
        reader=f"""CASE WHEN url IS NULL OR format IS NULL THEN 'invalid'
            WHEN custom_reader IS NOT NULL THEN 'custom'
            WHEN feature_service THEN 'feature_service'
            WHEN multi THEN 'multi'
            ELSE coalesce({map_lookup(ascii_lower("format"), FORMAT_READERS)}, 'invalid') END""",
    )


def declared_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift before loading by listing declared columns that are missing from the CSV header."""
    with_headers = select_with_aliases(
        read_csv_resources(spark, data_dir, header=extract_csv_header("body")),
        "config_id",
        "entry_no AS resource_no",
        "url AS path",
        "attributes",
        names=f"transform({parse_csv_header('header')}, name -> {trim_ascii('name')})",
    )
    declared_columns = with_columns(
        unnest(with_headers, "attributes", "attribute_no"),
        column_name="coalesce(source_name, id)",
    )
    missing_columns = declared_columns.filter(
        f"column_name != '{GEOMETRY_COLUMN}' AND NOT array_contains(names, {trim_ascii('column_name')})"
    )
    return missing_columns.selectExpr(
        "config_id", "resource_no", "attribute_no", "path", "column_name"
    )


def row_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each resource's stored row count with the row count of its CSV source."""
    source_counts = read_csv_resources(
        spark, data_dir, source_rows=csv_record_count("body")
    )
    tables = get_datastore_tables(read_public_packages(spark, data_dir))
    stored_counts = join_aggregated(
        tables,
        count_records(read_table(spark, data_dir, "store_records")),
        ["resource_id"],
    )
    reconciled = select_with_aliases(
        source_counts.join(stored_counts, list(RESOURCE_NAME_KEY)),
        "config_id",
        "entry_no",
        "resource_no",
        "package AS package_name",
        "source_rows",
        stored_rows="coalesce(row_count, 0)",
        consistent="source_rows <=> coalesce(row_count, 0)",
    )
    # A window is safe here because each partition only holds the resources of one configuration.
    return with_columns(
        reconciled, config_consistent="every(consistent) OVER (PARTITION BY config_id)"
    )
