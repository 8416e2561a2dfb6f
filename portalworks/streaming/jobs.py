"""The portal's streaming jobs.

Each call loads the data that has arrived since the last call with the same ``store_dir`` and returns the table.
To run a job continuously, pass its stream to ``start_load`` with an interval and a ``make_new_files_check`` callback.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns
from portalworks.functions.dates import ISO_DATETIME_FORMAT
from portalworks.functions.sql import literal
from portalworks.functions.text import join_array
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.dedupe import keep_last
from portalworks.operators.quarantine import (
    MISSING_KEY,
    PROBLEMS,
    flag_problems,
    problem,
)
from portalworks.plans import AS_OF
from portalworks.plans.configured import get_declared_resources, get_load_statuses
from portalworks.plans.extracts import HAS_KEY, LATEST_LINE_ORDER
from portalworks.plans.feeds import VOTE_FIELDS
from portalworks.plans.inspections import FOOD_POSITION_COLUMNS, flatten_food_findings
from portalworks.plans.permits import LINE_ID, PERMIT_FIELDS, PERMIT_KEY, typed_permits
from portalworks.plans.rainfall import (
    READING_KEY,
    FIRST_DELIVERY_ORDER,
    filter_readings_with_key,
    get_rainfall_readings,
)
from portalworks.sinks.loads import Bookmarks
from portalworks.sinks.resources import ResourceStore
from portalworks.sinks.table import Store, Table
from portalworks.sources.csv_files import read_csv
from portalworks.sources.deliveries import FILE
from portalworks.sources.tables import read_table, stream_table
from portalworks.streaming.dedupe import (
    deduplicate_by_key,
    deduplicate_within_delay,
    create_stateful_session,
)
from portalworks.streaming.sinks import catch_up, start_load, make_upsert_loader

_TIME_OF_DAY_PATTERN = literal(r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")
# Bounds each group to one data point per second of a day. A timestamp in any other format gets its own group.
_CHANNEL_DAY_KEY = (
    "site_id",
    "channel_id",
    f"regexp_replace(read_at, {_TIME_OF_DAY_PATTERN}, '')",
)


def stream_configured_resources_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load each configured resource whenever a new version of its file lands, and return the latest load statuses."""
    resource_store = ResourceStore(Store(spark, store_dir))
    configs_df = read_table(spark, data_dir, "job_configs")
    # A micro-batch may hold only some files of a paginated or multi-file resource, so the batch job loads those.
    resources_df = with_columns(get_declared_resources(configs_df), reader=f"'{FILE}'")

    def load_batch(_: Table, files_df: DataFrame, bookmarks: Bookmarks) -> None:
        resource_store.load(
            resources_df,
            keep_last(files_df, ["path"], ["modified_at"]),
            as_of,
            bookmarks,
        )

    start_load(
        stream_table(spark, data_dir, "landed_files"), resource_store.state, load_batch
    ).awaitTermination()
    return get_load_statuses(resource_store.state.read())


def stream_rainfall_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append each incoming rainfall reading once, enriched with site details, however late it arrives."""
    readings_df = stream_table(spark, data_dir, "gauge_readings")
    sites_df = read_table(spark, data_dir, "gauge_sites")
    typed_df = cast_and_validate(
        get_rainfall_readings(readings_df, sites_df),
        [Field("read_at", "timestamp", pattern=ISO_DATETIME_FORMAT)],
    )
    flagged_df = flag_problems(
        typed_df, {problem(MISSING_KEY, "'read_at'"): "read_at IS NULL"}
    )
    table = Store(spark, store_dir).table("streamed_rainfall", partition_by=["year"])
    return catch_up(with_columns(flagged_df, year="year(read_at)"), table).drop("year")


def stream_landed_votes_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the votes from each newly landed CSV file once, quarantining invalid files."""
    fields = [
        field
        for field in VOTE_FIELDS
        if field.name in ("last_name", "committee", "item_number", "vote")
    ]
    files_df = (
        stream_table(spark, data_dir, "landed_files")
        .filter("feed = 'votes'")
        .drop("feed", "modified_at")
    )
    return catch_up(
        cast_and_validate(read_csv(files_df, fields), fields),
        Store(spark, store_dir).table("streamed_votes", fields),
    )


def stream_permit_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Route incoming extract lines to a typed table or its quarantine, and return each line's destination."""
    table = Store(spark, store_dir).table("streamed_permits", PERMIT_FIELDS)
    value_columns = ("units", "roof_area", "applied")
    permits_df = catch_up(
        typed_permits(stream_table(spark, data_dir, "permits")), table
    )
    accepted_df = permits_df.selectExpr(
        "row_id",
        "'accepted' AS destination",
        "CAST(NULL AS STRING) AS bad_columns",
        *value_columns,
    )
    if not table.exists():
        return accepted_df
    bad_columns = join_array(f"{PROBLEMS}.column_name")
    quarantined_df = table.quarantine().selectExpr(
        "row_id", "'quarantined' AS destination", f"{bad_columns} AS bad_columns"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


def upsert_permit_stream(lines_df: DataFrame, store: Store) -> DataFrame:
    """Upsert a stream of raw extract lines by permit and revision, keeping the latest regardless of arrival order."""
    keyed_df = lines_df.filter(HAS_KEY).selectExpr(
        *PERMIT_KEY, *LINE_ID, "status", "address", "units"
    )
    return catch_up(
        keyed_df,
        store.table("streamed_current_permits", key=PERMIT_KEY),
        make_upsert_loader(LATEST_LINE_ORDER),
    )


def stream_permit_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert incoming extract lines into the current permits table."""
    return upsert_permit_stream(
        stream_table(spark, data_dir, "permits"), Store(spark, store_dir)
    )


def stream_inspection_dedupe(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate food inspection findings across overlapping fetches, keeping the first occurrence."""
    findings_df = flatten_food_findings(
        stream_table(create_stateful_session(spark), data_dir, "establishments")
    ).filter("key_text IS NOT NULL")
    projected_df = findings_df.selectExpr(
        "unique_id", "key_text", *FOOD_POSITION_COLUMNS, "fetched_on", "status"
    )
    table = Store(spark, store_dir).table("streamed_findings", key=["unique_id"])
    deduplicated_stream = deduplicate_by_key(
        projected_df, table.key, ["fetched_on", *FOOD_POSITION_COLUMNS]
    )
    return deduplicated_stream.catch_up(table).drop("inspection_no", "infraction_no")


def stream_readings_bounded_dedupe(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    delay_days: int = 61,
) -> DataFrame:
    """Drop a gauge reading if the same data point was received at most ``delay_days`` calendar days earlier.

    Gauges report up to 60 days late, so the default removes all duplicates. A data point is never lost,
    regardless of its age or how the stream is batched. Keys are evicted from state after the delay has passed.
    """
    readings_df = filter_readings_with_key(
        stream_table(create_stateful_session(spark), data_dir, "gauge_readings")
    )
    received_day_expr = "unix_date(CAST(received_at AS DATE))"
    state_ttl = timedelta(delay_days + 1)
    deduplicated_stream = deduplicate_within_delay(
        readings_df,
        READING_KEY,
        FIRST_DELIVERY_ORDER,
        tick=received_day_expr,
        delay=delay_days,
        memory=state_ttl,
        together=_CHANNEL_DAY_KEY,
    )
    return deduplicated_stream.catch_up(
        Store(spark, store_dir).table("streamed_distinct_readings", key=READING_KEY)
    )
