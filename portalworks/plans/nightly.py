"""Resumable end-to-end pipeline for the nightly portal refresh."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.files import Folder
from portalworks.frames import with_columns, select_with_aliases, summarise, union_all
from portalworks.functions.dates import format_iso_timestamp
from portalworks.functions.sql import literal
from portalworks.operators.dedupe import keep_last
from portalworks.operators.joins import join_aggregated, broadcast_anti_join
from portalworks.plans import AS_OF, quality
from portalworks.plans.audits import inventory
from portalworks.plans.catalogue import (
    NEW_RESOURCE_ID,
    RESOURCE_KEY,
    RESOURCE_NAME_KEY,
    read_public_packages,
    explode_resources,
    nest_resources,
)
from portalworks.plans.configured import get_declared_resources, read_configs
from portalworks.plans.stale_exports import refresh_exports
from portalworks.session import checkpointed
from portalworks.sinks.downloads import Downloads
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.resources import ResourceStore
from portalworks.sinks.table import Store
from portalworks.sources.tables import read_table

log = logging.getLogger(__name__)


def match_catalogue_resources(load_state: DataFrame, packages: DataFrame) -> DataFrame:
    """Match each loaded resource to its catalogue ``resource_no`` (null if new) and ``resource_id``.

    A load matches the first resource with the same name. If several jobs target one resource, the
    most recent load is used. Jobs for packages that no longer exist are excluded.
    """
    loads = load_state.filter("content IS NOT NULL AND resource_name IS NOT NULL").join(
        packages, "package", "left_semi"
    )
    latest_loads = keep_last(
        loads, RESOURCE_NAME_KEY, ["content.loaded_at", "config_id", "entry_no"]
    )
    existing_resources = summarise(
        explode_resources(packages),
        *RESOURCE_NAME_KEY,
        listed="min(struct(resource_no, resource_id))",
    )
    return select_with_aliases(
        latest_loads.join(existing_resources, list(RESOURCE_NAME_KEY), "left"),
        *RESOURCE_NAME_KEY,
        "resource_key",
        "content.load_id",
        "content.loaded_at",
        "content.fields",
        resource_no="listed.resource_no",
        resource_id=f"coalesce(listed.resource_id, {NEW_RESOURCE_ID})",
    )


def apply_loads_to_catalogue(
    packages: DataFrame, matched_resources: DataFrame
) -> DataFrame:
    """Upsert loaded resources into the catalogue, updating their fields and timestamps."""
    loaded_at_expr = format_iso_timestamp("load.loaded_at")
    column_updates = {
        "resource_id": "load.resource_id",
        "url_type": "'datastore'",
        "datastore_active": "'true'",
        "last_modified": loaded_at_expr,
        "fields": "load.fields",
    }
    loads = select_with_aliases(
        matched_resources,
        *RESOURCE_KEY,
        load="struct(resource_id, resource_name, loaded_at, fields)",
    )
    updated_resources = with_columns(
        explode_resources(packages, with_fields=True).join(
            loads, list(RESOURCE_KEY), "left"
        ),
        **{
            name: f"IF(load IS NULL, {name}, {value})"
            for name, value in column_updates.items()
        },
    )
    unmatched_loads = loads.filter("resource_no IS NULL")
    new_resources = with_columns(
        unmatched_loads,
        resource_name="load.resource_name",
        state="'active'",
        created=loaded_at_expr,
        **column_updates,
    )
    packages_with_load_time = packages.join(
        summarise(loads, "package", refreshed=f"max({loaded_at_expr})"),
        "package",
        "left",
    )
    updated_packages = with_columns(
        packages_with_load_time, last_refreshed="coalesce(refreshed, last_refreshed)"
    ).drop("refreshed")
    return nest_resources(
        updated_packages,
        union_all([updated_resources, new_resources], allow_missing=True),
    )


def apply_exports_to_catalogue(
    packages: DataFrame, export_index: DataFrame
) -> DataFrame:
    """Update the catalogue with the timestamp of each table's latest completed export."""
    join_key = ("package", "resource_id")
    latest_exports = summarise(
        export_index.filter("status = 'exported'"),
        *join_key,
        stamp=format_iso_timestamp("max(exported_at)"),
    )
    resources = join_aggregated(
        explode_resources(packages, with_fields=True), latest_exports, join_key
    )
    return nest_resources(
        packages,
        with_columns(resources, cache_updated="greatest(stamp, cache_updated)"),
    )


class Night:
    """The steps of one nightly run. Each step is idempotent and reads the tables written by earlier steps."""

    def __init__(
        self,
        store: Store,
        data_dir: str,
        as_of: datetime,
        configs_table: str | None = None,
    ) -> None:
        self.spark, self.data_dir = store.spark, data_dir
        self.journal = Folder(self.spark, f"{store.root}/nights/{as_of.date()}")
        # Persist the start time so that a restart on the same day reuses the original as_of.
        if not self.journal.exists("began"):
            self.journal.create("began", as_of.isoformat())
        self.as_of = datetime.fromisoformat(self.journal.read_text("began"))
        self.configs = read_configs(self.spark, data_dir, configs_table)
        self.packages = read_public_packages(self.spark, data_dir)
        self.loaded = ResourceStore(store)
        self.placed = store.table("placed_resources")
        self.downloads = Downloads(store)
        self.exports = self.downloads.index
        self.catalogue = store.table("catalogue")
        self.inventory = store.table("job_inventory")
        self.scores = store.table("quality_scores", quality.SCORE_FIELDS)

    def steps(self) -> list[Callable[[], None]]:
        return [
            self.load_resources,
            self.note_loads,
            self.refresh_exports,
            self.note_exports,
            self.rebuild_inventory,
            self.rescore,
        ]

    def run(self) -> None:
        """Run the steps in order, skipping those already completed for this run date."""
        for step in self.steps():
            if self.journal.exists(step.__name__):
                log.info("%s is done already", step.__name__)
            else:
                step()
                self.journal.create(step.__name__, "done")

    def load_resources(self) -> None:
        files = read_table(self.spark, self.data_dir, "landed_files")
        self.loaded.load(get_declared_resources(self.configs), files, self.as_of)

    def note_loads(self) -> None:
        """Merge all of this store's loads and exports to date into the portal's catalogue and publish the result."""
        matched_resources = publish_and_read(
            self.placed,
            match_catalogue_resources(self.loaded.state.read(), self.packages),
        )
        catalogue = apply_loads_to_catalogue(self.packages, matched_resources)
        if self.exports.exists():
            catalogue = apply_exports_to_catalogue(
                checkpointed(catalogue), self.exports.read()
            )
        publish(self.catalogue, catalogue, force=True)

    def refresh_exports(self) -> None:
        refresh_exports(
            self.downloads, self.catalogue.read(), self._current_records(), self.as_of
        )

    def note_exports(self) -> None:
        publish(
            self.catalogue,
            apply_exports_to_catalogue(self.catalogue.read(), self.exports.read()),
            force=True,
        )

    def rebuild_inventory(self) -> None:
        publish(
            self.inventory,
            inventory(self.catalogue.read(), self.configs).orderBy("package"),
        )

    def rescore(self) -> None:
        full_run = quality.is_full_run(self.as_of)
        packages = quality.filter_due_packages(self.catalogue.read(), full_run)
        records = quality.filter_due_records(
            self._current_records(), packages, full_run
        )
        lexicon = quality.read_lexicon(self.spark, self.data_dir)
        scores = quality.score_resources(
            packages, records, self.configs, lexicon, self.as_of
        )
        quality.append_score_history(self.scores, scores, self.as_of)

    def _current_records(self) -> DataFrame:
        """Return the records of all tables, replacing the portal's records for resources loaded into this store."""
        matched_resources = select_with_aliases(
            self.placed.read(),
            "resource_key",
            "load_id",
            "resource_id",
            names="fields.id",
        )
        loaded_records = select_with_aliases(
            self.loaded.records.read().join(
                matched_resources, ["resource_key", "load_id"]
            ),
            "resource_id",
            record="""map_from_entries(filter(arrays_zip(names, cells),
                (cell, index) -> array_position(names, cell.names) = index + 1))""",
        )
        portal_records = broadcast_anti_join(
            read_table(self.spark, self.data_dir, "store_records"),
            matched_resources,
            ["resource_id"],
        )
        return portal_records.selectExpr(*loaded_records.columns).union(loaded_records)

    def summary(self) -> DataFrame:
        """Return one row per dataset with this run's load, export, inventory and quality metrics."""
        run_timestamp = literal(self.as_of)
        load_metrics = {
            "resources_loaded": f"count_if(content.loaded_at = {run_timestamp})",
            "rows_loaded": f"sum(IF(content.loaded_at = {run_timestamp}, content.row_count, 0))",
            "resources_failed": f"count_if(action = 'failed' AND checked_at = {run_timestamp})",
        }
        export_metrics = {
            "tables_exported": f"count_if(exported_at = {run_timestamp} AND status = 'exported')"
        }
        job_metrics = {"resources_without_job": "count_if(config_id IS NULL)"}
        score_metrics = {"resources_scored": "count(*)"}
        report = self.catalogue.read().selectExpr("package", "last_refreshed")
        for df, metrics in (
            (self.loaded.state.read(), load_metrics),
            (self.exports.read(), export_metrics),
            (self.inventory.read(), job_metrics),
            (
                self.scores.read().filter(f"recorded_at = {run_timestamp}"),
                score_metrics | {"lowest_score": "min(score)"},
            ),
        ):
            report = report.join(summarise(df, "package", **metrics), "package", "left")
        return report.fillna(
            0, [*load_metrics, *export_metrics, *job_metrics, *score_metrics]
        )


def nightly_portal_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
    configs_table: str | None = None,
) -> DataFrame:
    """Load all resources, refresh exports, update the catalogue, rebuild the inventory and recompute quality scores.

    A rerun on the same day with the same store resumes after the last completed step.
    Loads every resource type supported by ``get_declared_resources`` and returns one summary row per dataset.
    """
    pipeline = Night(Store(spark, store_dir), data_dir, as_of, configs_table)
    pipeline.run()
    return pipeline.summary()
