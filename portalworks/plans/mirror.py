"""Mirror documents into the catalogue as is, without parsing their contents."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.dates import format_iso_timestamp, parse_iso_timestamp
from portalworks.operators.joins import join_aggregated, semi_join, unmatched
from portalworks.plans.catalogue import (
    NEW_RESOURCE_ID,
    RESOURCE_NAME_KEY,
    last_modified_expr,
    explode_config_entries,
    read_public_packages,
    explode_resources,
)
from portalworks.session import run_in_parallel
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

_BYTES_PER_MB = 1 << 20


def plan_mirroring(
    entries: DataFrame, resources: DataFrame, files: DataFrame
) -> DataFrame:
    """Determine the ``action`` for each config entry by comparing its file with resources of the same name."""
    resources_by_name = summarise(
        resources,
        *RESOURCE_NAME_KEY,
        matches="count(*)",
        resource_id="IF(count(*) = 1, max(resource_id), NULL)",
        mirrored_at=parse_iso_timestamp(f"max({last_modified_expr()})"),
    )
    entries_with_files = entries.join(
        files.selectExpr("path AS url", "modified_at", "size_bytes"), "url", "left"
    )
    actions = with_columns(
        join_aggregated(entries_with_files, resources_by_name, RESOURCE_NAME_KEY),
        action="""CASE WHEN matches > 1 THEN 'ambiguous'
            WHEN modified_at IS NULL THEN 'no_file'
            WHEN matches IS NULL THEN 'create'
            WHEN modified_at = mirrored_at THEN 'skip'
            ELSE 'patch' END""",
    )
    return select_with_aliases(
        actions,
        "config_id",
        "entry_no",
        *RESOURCE_NAME_KEY,
        "action",
        "resource_id",
        "modified_at",
        size_mb=f"IF(action IN ('create', 'patch'), bround(size_bytes / {_BYTES_PER_MB}, 1), NULL)",
    )


def apply_mirroring(resources: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply the actions to the resource list. Created and patched resources get their file's modification time."""
    uploads = summarise(
        actions.filter(
            "action IN ('create', 'patch', 'skip') AND resource_name IS NOT NULL"
        ),
        *RESOURCE_NAME_KEY,
        file_time=format_iso_timestamp("max(modified_at)"),
        is_new="bool_or(action = 'create')",
        is_patched="bool_or(action = 'patch')",
    )
    updated_resources = with_columns(
        join_aggregated(resources, uploads, RESOURCE_NAME_KEY),
        last_modified="IF(is_patched, file_time, last_modified)",
        mirrored="file_time IS NOT NULL",
    )
    new_resources = select_with_aliases(
        uploads.filter("is_new"),
        *RESOURCE_NAME_KEY,
        resource_id=NEW_RESOURCE_ID,
        created="file_time",
        last_modified="file_time",
        mirrored="TRUE",
    )
    return updated_resources.selectExpr(*new_resources.columns).union(new_resources)


def remote_file_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Determine whether to create, patch or skip the resource for each mirrored file.

    Previously mirrored resources are read from the last run's resource list, and all others from the catalogue.
    """
    store = Store(spark, store_dir)
    packages = read_public_packages(spark, data_dir)
    resources_table, resources = store.table("mirrored_resources"), explode_resources(
        packages
    )
    if resources_table.exists():
        mirrored_resources = resources_table.read().filter("mirrored").drop("mirrored")
        resources = mirrored_resources.union(
            unmatched(resources, mirrored_resources, RESOURCE_NAME_KEY).selectExpr(
                *mirrored_resources.columns
            )
        )
    entries = semi_join(
        explode_config_entries(read_table(spark, data_dir, "job_configs"), "upload"),
        packages,
        ["package"],
    )

    planned_actions = plan_mirroring(
        entries, resources, read_table(spark, data_dir, "landed_files")
    )
    actions = publish_and_read(store.table("mirror_actions"), planned_actions)
    errors = summarise(
        actions.filter("action IN ('ambiguous', 'no_file')"),
        "package",
        "action",
        entries="count(*)",
    )
    run_in_parallel(
        spark,
        lambda: publish(resources_table, apply_mirroring(resources, actions)),
        lambda: publish(store.table("mirror_errors"), errors),
    )
    return actions.selectExpr(
        "config_id",
        "entry_no",
        "package AS package_name",
        "action",
        "resource_id",
        "size_mb",
    )
