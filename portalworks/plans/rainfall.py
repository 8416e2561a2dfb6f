"""Rain gauges: the portal's largest time series, loaded incrementally and partitioned by year."""

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import (
    with_columns,
    with_columns_no_pushdown,
    select_with_aliases,
    summarise,
)
from portalworks.functions.dates import (
    ISO_DATETIME_FORMAT,
    format_compact_timestamp,
    parse_timestamp,
)
from portalworks.functions.sql import size_or_zero, is_in, literal
from portalworks.functions.text import equals_ignore_case
from portalworks.functions.values import nan_to_null
from portalworks.operators.dedupe import keep_first
from portalworks.operators.periods import high_water_mark
from portalworks.operators.project import replace_nans_with_null
from portalworks.plans import AS_OF
from portalworks.session import checkpointed, checkpoint_with_metrics
from portalworks.sinks.loads import append, publish, replace_partitions, truncate
from portalworks.sinks.marks import get_high_watermark
from portalworks.sinks.merges import upsert
from portalworks.sinks.table import Store, Table
from portalworks.sources.tables import read_table

READING_KEY = ("site_id", "channel_id", "read_at")
# Break ties on received_at by the smallest value, nulls last.
FIRST_DELIVERY_ORDER = ("received_at", "value IS NULL", "value")

_RAIN_CHANNELS = (
    f"filter(channels, channel -> {equals_ignore_case('channel.name', 'rainfall')})"
)


def filter_readings_by_year(
    readings: DataFrame, first_year: int = MINYEAR, last_year: int = MAXYEAR
) -> DataFrame:
    """Parse ``read_at`` and keep the readings with a valid timestamp in the given years.

    The years are compared as strings so the predicate is pushed down and the scan can skip other years' files.
    """
    readings_in_range = readings.filter(
        f"read_at BETWEEN '{first_year:04}' AND '{last_year:04}~'"
    )
    return with_columns_no_pushdown(
        readings_in_range, read_at=parse_timestamp("read_at", ISO_DATETIME_FORMAT)
    ).filter("read_at IS NOT NULL")


def filter_readings_with_key(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``channel_id`` or ``read_at``, and replace NaN with null."""
    return replace_nans_with_null(
        readings.filter("channel_id IS NOT NULL AND read_at IS NOT NULL")
    )


def get_rainfall_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return rainfall readings joined with site details, for sites with exactly one rainfall channel."""
    gauges = with_columns(
        sites.filter(f"array_size({_RAIN_CHANNELS}) = 1"),
        channel_id=f"get({_RAIN_CHANNELS}, 0).id",
    )
    return readings.join(gauges, ["site_id", "channel_id"]).selectExpr(
        "site_id",
        "name AS site_name",
        "longitude",
        "latitude",
        "read_at",
        f"{nan_to_null('value')} AS rainfall",
        "received_at",
    )


def find_skipped_sites(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return sites that are unknown or do not have exactly one rainfall channel, with the reason and reading count."""
    channel_counts = select_with_aliases(
        sites, "site_id", rain_channels=size_or_zero(_RAIN_CHANNELS)
    )
    site_counts = summarise(readings, "site_id", readings="count(*)").join(
        channel_counts, "site_id", "full"
    )
    reason = """CASE WHEN rain_channels IS NULL THEN 'unknown_site'
        WHEN rain_channels = 0 THEN 'no_rainfall_channel' ELSE 'several_rainfall_channels' END"""
    return select_with_aliases(
        site_counts.filter("NOT rain_channels <=> 1"),
        "site_id",
        "readings",
        reason=reason,
    ).fillna(0)


def load_new_rainfall(
    table: Table, readings: DataFrame, sites: DataFrame, run_time: datetime
) -> str:
    """Incrementally load readings newer than the high watermark into a table partitioned by year.

    The partitions from the watermark to the run time are overwritten, so each year stays a single output.
    Returns the SQL predicate used to select the raw readings to scan.
    """
    watermark_year = max(map(int, table.partition_values()), default=None)
    latest_partition = (
        table.read().filter(f"year = {watermark_year}") if watermark_year else None
    )
    watermark = (
        get_high_watermark(table, "read_at", f"year = {watermark_year}")
        if watermark_year
        else datetime.min
    )
    # Compare as strings for predicate pushdown. Slashes and unpadded numbers only sort later, so no new reading is missed.
    scan_predicate = f"read_at >= '{watermark.date()}'"
    received_readings = get_rainfall_readings(
        readings.filter(f"{scan_predicate} AND received_at < {literal(run_time)}"),
        sites,
    )
    eligible_readings = with_columns(
        filter_readings_by_year(
            received_readings.drop("received_at"), last_year=run_time.year
        ).filter(f"read_at <= {literal(run_time)}"),
        loaded_on=literal(run_time.date()),
        year="year(read_at)",
    )
    if watermark_year is None:
        append(table, eligible_readings)
        return "TRUE"
    new_readings, metrics = checkpoint_with_metrics(
        eligible_readings.filter(f"read_at > {literal(watermark)}"), readings="count(*)"
    )
    if metrics["readings"]:
        replace_partitions(
            table,
            latest_partition.unionByName(new_readings),
            range(watermark_year, run_time.year + 1),
        )
    return scan_predicate


def rainfall_incremental_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (datetime(2025, 12, 20), AS_OF),
) -> DataFrame:
    """For each run time, load rainfall readings newer than the high watermark and overwrite their year partitions.

    Late-arriving readings at or before the watermark are not loaded; ``late_readings_audit`` counts them.
    ``rainfall_skipped_sites`` stores each skipped site with its most recent non-zero reading count.
    """
    store = Store(spark, store_dir)
    readings = read_table(spark, data_dir, "gauge_readings")
    sites = read_table(spark, data_dir, "gauge_sites")
    table = store.table("rainfall", partition_by=["year"])
    scan_predicates = [
        load_new_rainfall(table, readings, sites, run_time) for run_time in run_times
    ]
    skipped_sites = find_skipped_sites(
        readings.filter(" OR ".join(scan_predicates)), sites
    )
    upsert(
        store.table("rainfall_skipped_sites", key=["site_id"]),
        skipped_sites,
        ["readings > 0"],
    )
    return table.read().drop("year")


def readings_yearly_republish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    years: Sequence[int] = (2025, 2026),
    first_published: datetime = datetime(2025, 1, 10),
) -> DataFrame:
    """Overwrite the given year partitions of the CSV downloads, leaving the others unchanged.

    If the downloads do not exist, they are first created from readings received before ``first_published``.
    """

    def prepare_download_rows(parsed_readings: DataFrame) -> DataFrame:
        return with_columns(
            replace_nans_with_null(parsed_readings.drop("received_at")),
            year="year(read_at)",
        )

    readings = read_table(spark, data_dir, "gauge_readings")
    downloads = Store(spark, store_dir).table(
        "precipitation_downloads", partition_by=["year"], format="csv"
    )
    if not downloads.exists():
        append(
            downloads,
            prepare_download_rows(
                filter_readings_by_year(
                    readings.filter(f"received_at < {literal(first_published)}")
                )
            ),
        )
    replace_partitions(
        downloads,
        prepare_download_rows(
            filter_readings_by_year(readings, min(years), max(years))
        ),
        years,
    )
    return summarise(
        downloads.read(),
        "year",
        resource_name="concat('precipitation-data-', year)",
        row_count="count(*)",
        first_read_at="min(read_at)",
        last_read_at="max(read_at)",
        rewritten=is_in("year", years),
    )


def readings_truncate_reload(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    created_at: datetime = datetime(2024, 1, 1),
    split_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Truncate the readings table, reload it in two appends and summarise it by site.

    If the table does not exist, it is first created from readings received before ``created_at``.
    """
    readings = replace_nans_with_null(read_table(spark, data_dir, "gauge_readings"))
    table = Store(spark, store_dir).table("readings")
    if not table.exists():
        publish(table, readings.filter(f"received_at < {literal(created_at)}"))
    truncate(table)
    append(table, readings.filter(f"received_at < {literal(split_at)}"))
    append(table, readings.filter(f"received_at >= {literal(split_at)}"))
    return summarise(
        table.read(),
        "site_id",
        row_count="count(*)",
        null_values="count_if(value IS NULL)",
        min_value="min(value)",
        max_value="max(value)",
    )


def readings_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by key, keeping the earliest received and breaking ties by the smallest value."""
    readings = filter_readings_with_key(read_table(spark, data_dir, "gauge_readings"))
    return keep_first(
        readings, READING_KEY, FIRST_DELIVERY_ORDER, count_as="deliveries"
    )


def late_readings_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 12, 20)
) -> DataFrame:
    """Report, per site, how many late readings a high-watermark load at ``as_of`` misses and where to backfill from."""
    readings = filter_readings_by_year(
        read_table(spark, data_dir, "gauge_readings")
    ).filter(f"read_at <= {literal(as_of)}")
    flagged_readings = with_columns(
        readings, late_read_at=f"IF(received_at < {literal(as_of)}, NULL, read_at)"
    )
    # Pre-aggregate in one pass: loaded readings collapse to one row per site, while late ones keep their timestamps.
    reading_counts = checkpointed(
        summarise(
            flagged_readings,
            "site_id",
            "late_read_at",
            copies="count(*)",
            latest="max(read_at)",
        )
    )
    is_missed = f"late_read_at <= {literal(high_water_mark(reading_counts.filter('late_read_at IS NULL'), 'latest'))}"
    return summarise(
        reading_counts,
        "site_id",
        loaded_rows="sum(IF(late_read_at IS NULL, copies, 0))",
        missed_rows=f"sum(IF({is_missed}, copies, 0))",
        backfill_from=f"min(IF({is_missed}, late_read_at, NULL))",
        site_resume_from=format_compact_timestamp(
            "max(IF(late_read_at IS NULL, latest, NULL)) + INTERVAL 1 SECOND"
        ),
    )
