"""Load datasets declared in YAML from a landing folder, with one typed table per resource.

This suits large resources. For thousands of small ones, load them in a single batch with
``configured_resources_load``.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from portalworks.frames import create_report_df
from portalworks.operators.clean import (
    BadValuePolicy,
    cast_and_validate,
    flag_missing_keys,
)
from portalworks.operators.quarantine import drop_position_columns
from portalworks.session import run_in_parallel
from portalworks.sinks.exports import export_table
from portalworks.sinks.loads import summarize_error, publish
from portalworks.sinks.merges import upsert
from portalworks.sinks.table import Store, Table, Version
from portalworks.sources.datasets import Declaration, Resource
from portalworks.sources.dispatch import read_resource, require_unique_landing_path
from portalworks.sources.folders import SCAN_POSITION
from portalworks.sources.registry import SourceRegistry

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "package STRING, resource STRING, action STRING, rows_stored BIGINT, rows_rejected BIGINT, error STRING"


def get_resource_table(
    store: Store, package: str, name: str, resource: Resource | None = None
) -> Table:
    """Return a resource's table, percent-encoding its path so that it is safe on any file system."""
    table_path = "/".join(
        quote(part, safe=" ").replace(".", "%2E") for part in (package, name)
    )
    return (
        store.table(table_path, resource.fields, key=resource.key)
        if resource
        else store.table(table_path)
    )


def load_resource(
    table: Table,
    raw_df: DataFrame,
    on_bad_value: BadValuePolicy = BadValuePolicy.QUARANTINE,
) -> Version:
    """Cast raw rows to the table's schema, then upsert them if the table has a key or overwrite it otherwise.

    The schema and key may have changed since the last load; see ``operators.redeclare`` for the schema evolution rules.
    """
    position_columns = [name for name in SCAN_POSITION if name in raw_df.columns]
    validated_df = flag_missing_keys(
        cast_and_validate(raw_df, table.fields, on_bad_value), table.key
    )
    if table.key:
        return upsert(table, validated_df, position=position_columns, redeclare=True)
    return publish(table, drop_position_columns(validated_df, *position_columns))


def load_datasets(
    store: Store,
    datasets: Mapping[str, Declaration],
    landing_dir: str,
    *,
    registry: SourceRegistry | None = None,
    on_bad_value: BadValuePolicy = BadValuePolicy.QUARANTINE,
    export_formats: Sequence[str] = ("csv", "json"),
) -> DataFrame:
    """Load all resources in parallel, refresh their exports, and return one report row per resource.

    A resource that fails keeps its previous rows and does not stop the others.
    """
    entries = [
        (package, str(name), entry)
        for package, dataset in datasets.items()
        for name, entry in (dataset.get("resources") or {}).items()
    ]
    urls = {
        str(entry.get("url"))
        for _, _, entry in entries
        if entry and not entry.get("custom_reader")
    }

    def load_entry(package: str, name: str, entry: Declaration) -> dict[str, object]:
        report_row = {"package": package, "resource": name}
        try:
            resource = Resource.declared(entry)
            if not resource.custom_reader:
                require_unique_landing_path(resource.url, urls)
            table = get_resource_table(store, package, name, resource)
            raw_df = read_resource(
                store.spark, resource, landing_dir, registry or SourceRegistry()
            )
            version = load_resource(table, raw_df, on_bad_value)
            export_table(table, export_formats)
        except Exception as error:
            reason = summarize_error(error.__cause__ or error)
            log.error("%s/%s was not loaded. %s", package, name, reason)
            return report_row | {"action": "failed", "error": reason}
        return report_row | {
            "action": version.action,
            "rows_stored": version.rows.row_count,
            "rows_rejected": version.rows_rejected,
        }

    load_tasks = (partial(load_entry, *entry) for entry in entries)
    return create_report_df(
        store.spark, run_in_parallel(store.spark, *load_tasks), _REPORT_SCHEMA
    )
