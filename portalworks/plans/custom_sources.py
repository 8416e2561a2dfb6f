"""Run registered custom sources through the shared load pipeline."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import create_report_df, summarise, union_all
from portalworks.functions.sql import literal
from portalworks.plans import assets, feeds, inspections, tenders
from portalworks.session import run_in_parallel
from portalworks.sinks.loads import publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.registry import SourceRegistry
from portalworks.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)

SOURCES = SourceRegistry()


@SOURCES.register(
    "personal_service_inspections_load", inspections.PERSONAL_SERVICE_FIELDS
)
def _personal_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.personal_service_inspections(
        read_table(spark, data_dir, "establishments")
    )


@SOURCES.register("open_tenders_load", tenders.OPEN_TENDER_FIELDS)
def _open_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenders.build_open_tenders(read_table(spark, data_dir, "tenders"))


@SOURCES.register("awarded_contracts_load", tenders.AWARD_FIELDS)
def _awarded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenders.build_awarded_contracts(read_table(spark, data_dir, "tenders"))


@SOURCES.register("facility_status_join", assets.FACILITY_FIELDS)
def _facility_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.facility_statuses(
        read_feed(spark, data_dir, "asset_status"), read_feed(spark, data_dir, "assets")
    )


@SOURCES.register("beach_samples_load", feeds.BEACH_FIELDS)
def _beach_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_beach_samples(read_feed(spark, data_dir, "beaches"))


def run_sources(
    store: Store,
    data_dir: str,
    names: Sequence[str],
    registry: SourceRegistry = SOURCES,
) -> DataFrame:
    """Load the named sources in parallel, each into a table of the same name, and report status and row count.

    The status is 'loaded', 'failed' or 'unknown'. A failed source does not affect the others.
    """

    def build_failure_report(name: str, status: str) -> DataFrame:
        report_row = {"source": name, "status": status}
        return create_report_df(
            store.spark, [report_row], "source STRING, status STRING, row_count BIGINT"
        )

    def load_source(name: str) -> DataFrame:
        if name not in registry:
            log.error("There is no source named %r", name)
            return build_failure_report(name, "unknown")
        source = registry[name]
        try:
            published_df = publish_and_read(
                store.table(name, source.fields), source.read(store.spark, data_dir)
            )
        except Exception:
            log.exception("The source %r was not loaded", name)
            return build_failure_report(name, "failed")
        return summarise(
            published_df, source=literal(name), status="'loaded'", row_count="count(*)"
        )

    return union_all(
        run_in_parallel(store.spark, *(partial(load_source, name) for name in names))
    )


def registered_sources_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = (*SOURCES, "unknown_source"),
) -> DataFrame:
    """Run the named custom sources through the shared load pipeline and report each status and row count."""
    return run_sources(Store(spark, store_dir), data_dir, names)
