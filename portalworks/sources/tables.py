"""Schemas and readers for the portal's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portalworks.functions.sql import literal
from portalworks.sources.footers import require_stored_columns
from portalworks.sources.records import FILE_CONTENT_COLUMNS

_ADDRESS_DDL = (
    "street STRING, city STRING, province STRING, country STRING, postal_code STRING"
)
_OUTCOME_DDL = "outcome_date STRING, outcome STRING, fine DOUBLE"

SCHEMAS = {
    "api_usage": """
        usage_date DATE, uri STRING, cnt BIGINT,
        pids ARRAY<STRUCT<pid STRING, cnt BIGINT>>,
        rids ARRAY<STRUCT<rid STRING, cnt BIGINT>>,
        ids ARRAY<STRUCT<id STRING, cnt BIGINT>>""",
    "dashboards": """
        page_id BIGINT,
        measures ARRAY<STRUCT<
            id DOUBLE, m STRING, it STRING, vt STRING, da STRING, dd STRING, c ARRAY<STRING>,
            ds STRING, cp STRING, yv STRING, bv STRING,
            vs ARRAY<STRUCT<y INT, p INT, v DOUBLE, yv STRING, bv STRING>>>>,
        targets MAP<STRING, ARRAY<STRUCT<y INT, p INT, v DOUBLE>>>,
        narratives MAP<STRING, STRING>""",
    "establishments": f"""
        record_id BIGINT, program STRING, fetched_on DATE, est_id STRING, est_name STRING,
        address STRING, unit STRING, postal STRING, latitude DOUBLE, longitude DOUBLE,
        inspections ARRAY<STRUCT<status STRING, inspection_date STRING,
            infractions ARRAY<STRUCT<type_desc STRING, prosecutions ARRAY<STRUCT<{_OUTCOME_DDL}>>>>>>,
        services ARRAY<STRUCT<service_name STRING, service_type STRING,
            inspections ARRAY<STRUCT<status STRING, inspection_date STRING, observation STRING,
                infractions ARRAY<STRUCT<category STRING,
                    details ARRAY<STRUCT<deficiency STRING, severity STRING, action STRING, {_OUTCOME_DDL}>>>>>>>>""",
    "gauge_readings": "site_id BIGINT, channel_id STRING, read_at STRING, value DOUBLE, received_at TIMESTAMP_NTZ",
    "gauge_sites": """
        site_id BIGINT, name STRING, longitude DOUBLE, latitude DOUBLE,
        channels ARRAY<STRUCT<id STRING, name STRING>>""",
    "job_configs": """
        config_id BIGINT, package_name STRING, engine STRING, schedule STRING, job_owner STRING,
        title STRING, dataset_category STRING, refresh_rate STRING, owner_division STRING,
        owner_email STRING, notes STRING, topics ARRAY<STRING>, civic_issues ARRAY<STRING>,
        resources ARRAY<STRUCT<
            name STRING, format STRING, url STRING, feature_service BOOLEAN, multi BOOLEAN,
            custom_reader STRING, jsonpath STRING,
            attributes ARRAY<STRUCT<
                id STRING, source_name STRING, target_name STRING, type STRING, format STRING, notes STRING>>>>""",
    "landed_files": "path STRING, feed STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, body STRING",
    "packages": """
        name STRING, portal STRING, package_id STRING, title STRING, notes STRING, topics STRING,
        owner_division STRING, owner_email STRING, information_url STRING, dataset_category STRING,
        refresh_rate STRING, last_refreshed STRING, is_retired STRING, formats STRING,
        tags ARRAY<STRUCT<name STRING, vocabulary_id STRING>>,
        resources ARRAY<STRUCT<
            id STRING, name STRING, format STRING, url_type STRING, state STRING, datastore_active STRING,
            is_cache_file STRING, created STRING, last_modified STRING, cache_updated STRING,
            fields ARRAY<STRUCT<id STRING, type STRING, notes STRING>>>>""",
    "permits": """
        row_id BIGINT, extract_date DATE, permit_num STRING, revision_num STRING, permit_type STRING,
        address STRING, status STRING, description STRING, units STRING, roof_area STRING, applied STRING,
        issued STRING, completed STRING, edited STRING, latitude STRING, longitude STRING""",
    "store_records": "record_id BIGINT, resource_id STRING, loaded_at TIMESTAMP_NTZ, record MAP<STRING, STRING>",
    "tenders": f"""
        document_number STRING, kind STRING, ready_for_posting STRING, status STRING, document_type STRING,
        category STRING, issue_date STRING, closing_date STRING, description STRING, divisions ARRAY<STRING>,
        wards ARRAY<STRING>, buyer_name STRING, reason STRING, date_awarded STRING, {_ADDRESS_DDL},
        suppliers ARRAY<STRUCT<bidder STRING, amount STRING, date_awarded STRING, {_ADDRESS_DDL}>>""",
    "tickets": """
        ticket_key STRING, summary STRING, created STRING, resolution STRING, request_type STRING,
        inquiry_sources ARRAY<STRING>, divisions ARRAY<STRING>, responses ARRAY<STRING>,
        current_status STRUCT<status STRING, changed STRING>,
        links ARRAY<STRUCT<inward STRING, outward STRING>>,
        histories ARRAY<STRUCT<created STRING, items ARRAY<STRUCT<field STRING, from_text STRING, to_text STRING>>>>,
        form STRUCT<refresh_rate STRING, geospatial STRING, owner_email STRING, data_url STRING,
            assignee STRUCT<name STRING, email STRING>>,
        dictionary ARRAY<STRUCT<source_name STRING, desired_name STRING, type STRING, description STRING>>""",
}

# Maximum input size per micro-batch when processing a backlog.
STREAM_BATCH_BYTES = 64 << 30


def _scan_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validating that every file has all columns. The schema is inferred if not in ``SCHEMAS``."""
    df = _scan_parquet(spark, data_dir, name)
    require_stored_columns(df)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once. Existing files are validated first."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # A streaming source requires a directory unless the path is a glob, which can also match a single file.
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def make_new_files_check(
    spark: SparkSession, data_dir: str, name: str
) -> Callable[[], None]:
    """Return a callback for a long-running ``stream_table`` that raises if a newly landed file is missing a column."""
    validated_files = set()
    return lambda: validated_files.update(
        require_stored_columns(_scan_parquet(spark, data_dir, name), validated_files)
    )


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, *columns: str
) -> DataFrame:
    """Read the ``path``, ``size_bytes`` and ``body`` of a feed's landed files, plus any extra ``columns``."""
    files_df = read_table(spark, data_dir, "landed_files").filter(
        f"feed = {literal(feed)}"
    )
    return files_df.selectExpr("path", *columns, *FILE_CONTENT_COLUMNS)
