"""Keep the downloadable exports of datastore tables up to date."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import with_columns, select_with_aliases
from portalworks.plans import AS_OF
from portalworks.plans.catalogue import (
    RESOURCE_KEY,
    has_stale_export,
    is_datastore_table,
    read_public_packages,
    get_datastore_tables,
)
from portalworks.sinks.downloads import Downloads
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

log = logging.getLogger(__name__)


def refresh_exports(
    downloads: Downloads, packages: DataFrame, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Refresh the downloads of every package that has a stale export, and return their index rows."""
    is_due = f"exists(resources, resource -> {is_datastore_table('resource.')} AND {has_stale_export('resource.')})"
    tables = get_datastore_tables(
        with_columns(packages, is_due=is_due), with_fields=True
    )
    index_entries = downloads.refresh(tables, records, as_of, wanted="is_due")
    if downloads.index.current().figures["failed_tables"]:
        log.error(
            "Some packages have incomplete exports; see the status in %s",
            downloads.index.root,
        )
    return index_entries.join(
        select_with_aliases(tables, *RESOURCE_KEY, stale=has_stale_export()),
        list(RESOURCE_KEY),
    )


def stale_exports_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Re-export the datasets whose exports are older than their source tables.

    A table that this store has since exported with identical content is reported but not rewritten.
    """
    packages = read_public_packages(spark, data_dir)
    records = read_table(spark, data_dir, "store_records")
    exported = refresh_exports(
        Downloads(Store(spark, store_dir)), packages, records, as_of
    )
    return exported.selectExpr(
        *RESOURCE_KEY, "resource_id", "stale", "csv_rows AS exported_rows"
    )


def resource_downloads_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish CSV and JSON downloads for every datastore table that has columns, and return their contents."""
    tables = get_datastore_tables(
        read_public_packages(spark, data_dir), with_fields=True
    )
    downloads = Downloads(Store(spark, store_dir))
    records = read_table(spark, data_dir, "store_records")
    exported_rows = downloads.read(
        downloads.refresh(
            tables, records, as_of, wanted="exists(fields, field -> field.id != '')"
        )
    )
    return with_columns(
        exported_rows,
        header="array_join(header, '|')",
        cells="array_join(cells, '|', '')",
    )
