"""Data profiling: column statistics and table content fingerprints."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import select_with_aliases, summarise
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.operators.fingerprint import compute_fingerprints
from portalworks.operators.joins import join_aggregated
from portalworks.operators.profile import (
    approximate_profile,
    count_field_values,
    profile,
    count_records,
)
from portalworks.plans.catalogue import (
    RESOURCE_KEY,
    read_public_packages,
    get_datastore_tables,
)
from portalworks.session import checkpointed
from portalworks.sources.tables import read_table


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every datastore table column: non-empty count, distinct count and whether it is constant."""
    records = read_table(spark, data_dir, "store_records")
    datastore_tables = get_datastore_tables(
        read_public_packages(spark, data_dir), with_fields=True
    )
    tables_with_counts = join_aggregated(
        datastore_tables, count_records(records), ["resource_id"]
    )
    fields = tables_with_counts.selectExpr(
        *RESOURCE_KEY,
        "resource_id",
        "row_count",
        "posexplode(fields.id) AS (place, field_id)",
    )
    return select_with_aliases(
        join_aggregated(
            fields, count_field_values(records), ["resource_id", "field_id"]
        ),
        *RESOURCE_KEY,
        "place + 1 AS field_no",
        "field_id",
        **{
            count_col: f"coalesce({count_col}, 0)"
            for count_col in ("row_count", "filled_count", "distinct_count")
        },
        is_constant=f"coalesce(distinct_count, 0) <= 1 AND NOT field_id <=> '{GEOMETRY_COLUMN}'",
    )


def typed_table_profile(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute exact statistics for every column of a large typed table, regardless of data type."""
    return profile(read_table(spark, data_dir, table))


def approximate_table_profile(
    spark: SparkSession, data_dir: str, table: str = "gauge_readings"
) -> DataFrame:
    """Profile a very large table cheaply using approximate distinct counts; other statistics are exact."""
    return approximate_profile(read_table(spark, data_dir, table))


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every published table and report the lowest resource ID with identical content."""
    records = read_table(spark, data_dir, "store_records")
    fingerprints = checkpointed(
        compute_fingerprints(
            records, by=["resource_id"], ignore=["record_id", "loaded_at"]
        )
    )
    canonical_ids = summarise(fingerprints, "fingerprint", same_as="min(resource_id)")
    return join_aggregated(fingerprints, canonical_ids, ["fingerprint"]).selectExpr(
        *fingerprints.columns, "same_as"
    )
