"""Pipelines for health inspections of food premises, personal services and pools, fetched as nested records.

The source only exposes a rolling window of recent inspections, so each fetch is upserted into the keyed
tables to retain older records. Surrogate keys are hashed from the raw strings, before type casting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field, text_fields
from portalworks.frames import with_columns, select_with_aliases
from portalworks.functions.dates import ISO_DATE_FORMAT
from portalworks.functions.sql import size_or_zero, literal
from portalworks.functions.text import surrogate_key, join_non_empty, key_text
from portalworks.operators.clean import BadValuePolicy, cast_and_validate
from portalworks.operators.dedupe import keep_first, keep_last
from portalworks.operators.nested import flatten, unnest
from portalworks.operators.periods import high_water_mark
from portalworks.operators.project import with_point_geometry
from portalworks.operators.quarantine import (
    MISSING_KEY,
    PROBLEMS,
    filter_valid_rows,
    flag_problems,
    problem,
)
from portalworks.sinks.loads import get_pending_days, publish
from portalworks.sinks.merges import upsert_days
from portalworks.sinks.table import Store, Table
from portalworks.sources.tables import read_table

_INSPECTION_DATE = Field(
    "inspection_date", "date", pattern=ISO_DATE_FORMAT, notes="Day of the inspection"
)
_OUTCOME_DATE = Field(
    "outcome_date", "date", pattern=ISO_DATE_FORMAT, notes="Day of the court's decision"
)
_FINDING_FIELDS = (
    Field("status", notes="Result of the inspection"),
    _INSPECTION_DATE,
    *text_fields("observation", "category", "deficiency", "severity", "action"),
)

PERSONAL_SERVICE_FIELDS = (
    *text_fields("est_id", "est_name", "address", "service_type"),
    *_FINDING_FIELDS,
    _OUTCOME_DATE,
    Field("outcome", notes="The court's decision"),
)
POOL_FIELDS = (
    *text_fields("est_name", "address", "service_name", "service_type"),
    *_FINDING_FIELDS,
)
FOOD_FIELDS = (
    *text_fields("est_id", "est_name", "full_address", "status"),
    _INSPECTION_DATE,
    *text_fields("type_desc", "outcome"),
)

# Columns that give a row's position within its fetch, from the outermost nesting level to the innermost.
FOOD_POSITION_COLUMNS = ("record_id", "inspection_no", "infraction_no")
POOL_POSITION_COLUMNS = (
    "record_id",
    "service_no",
    "inspection_no",
    "infraction_no",
    "detail_no",
)

_MISSING_KEY_CHECK = {problem(MISSING_KEY): "unique_id IS NULL"}


def _flatten_services(establishments: DataFrame, program: str) -> DataFrame:
    program_establishments = establishments.filter(
        f"program = {literal(program)}"
    ).drop("inspections")
    return flatten(
        program_establishments,
        services="service_no",
        inspections="inspection_no",
        infractions="infraction_no",
        details="detail_no",
    )


def personal_service_inspections(establishments: DataFrame) -> DataFrame:
    """Return one row per deficiency, plus one per service, inspection or infraction with no child records."""
    columns = (
        "record_id",
        "fetched_on",
        *(field.name for field in PERSONAL_SERVICE_FIELDS),
        "fine",
        "longitude",
        "latitude",
    )
    return with_point_geometry(
        cast_and_validate(
            _flatten_services(establishments, "personal").selectExpr(*columns),
            PERSONAL_SERVICE_FIELDS,
        )
    )


def personal_service_inspections_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten personal-service inspections from all fetches and publish only the latest fetch.

    Invalid rows from all fetches are quarantined.
    """
    establishments = read_table(spark, data_dir, "establishments").filter(
        "program = 'personal'"
    )
    inspections = personal_service_inspections(establishments)
    latest_or_invalid_rows = inspections.filter(
        f"fetched_on = {literal(high_water_mark(establishments, 'fetched_on'))} OR {PROBLEMS} IS NOT NULL"
    )
    publish(
        Store(spark, store_dir).table(
            "personal_service_inspections", PERSONAL_SERVICE_FIELDS
        ),
        latest_or_invalid_rows,
    )
    return filter_valid_rows(inspections)


def flatten_food_findings(establishments: DataFrame) -> DataFrame:
    """Return one raw row per food infraction, plus one per inspection without infractions.

    ``unique_id`` is the MD5 hash of the composite key in ``key_text``. Both are null if any key column is null.
    """
    food_establishments = establishments.filter("program = 'food'").drop("services")
    inspection_key = ("est_id", "inspection_date")
    findings = with_columns(
        flatten(
            food_establishments,
            inspections="inspection_no",
            infractions="infraction_no",
        ),
        key_text=f"IF(infraction_no IS NULL, {key_text(*inspection_key)}, {key_text(*inspection_key, 'type_desc')})",
    )
    return with_columns(findings, unique_id="md5(key_text)")


def food_prosecutions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate findings within each fetch, keeping the first occurrence, and explode their prosecutions."""
    dedupe_key = ("fetched_on", "unique_id")
    finding_columns = ("est_id", "status", "inspection_date", "type_desc")
    findings = flatten_food_findings(
        read_table(spark, data_dir, "establishments")
    ).filter("key_text IS NOT NULL")
    deduped_findings = keep_first(
        findings.selectExpr(
            *dedupe_key, *FOOD_POSITION_COLUMNS, *finding_columns, "prosecutions"
        ),
        dedupe_key,
        FOOD_POSITION_COLUMNS,
    )
    return unnest(
        deduped_findings, "prosecutions", "prosecution_no", keep_childless=True
    ).selectExpr(
        *dedupe_key,
        "coalesce(prosecution_no, 0) AS prosecution_no",
        "record_id",
        *finding_columns,
        "outcome_date",
        "outcome",
        "fine",
    )


def build_food_inspections(establishments: DataFrame) -> DataFrame:
    """Return typed food inspection findings, each with the outcome of its last prosecution."""
    findings = with_columns(
        flatten_food_findings(establishments),
        full_address=join_non_empty(["address", "unit", "postal"], " "),
        last_prosecution="try_element_at(prosecutions, -1)",
    ).selectExpr(
        "unique_id",
        "fetched_on",
        "est_id",
        "est_name",
        "full_address",
        "status",
        "inspection_date",
        "type_desc",
        "last_prosecution.*",
        "latitude",
        "longitude",
        *FOOD_POSITION_COLUMNS,
    )
    return cast_and_validate(
        flag_problems(
            cast_and_validate(findings, [_OUTCOME_DATE], BadValuePolicy.NULL),
            _MISSING_KEY_CHECK,
        ),
        FOOD_FIELDS,
    )


def build_pool_inspections(establishments: DataFrame) -> DataFrame:
    """Return one typed row per deficiency or inspection without infractions, keyed by pool, date and any deficiency."""
    inspection_key = ("service_name", "inspection_date")
    is_finding = (
        "detail_no IS NOT NULL OR (inspection_no IS NOT NULL AND infraction_no IS NULL)"
    )
    findings = with_columns(
        _flatten_services(establishments, "pool").filter(is_finding),
        unique_id=f"IF(detail_no IS NULL, {surrogate_key(*inspection_key)}, {surrogate_key(*inspection_key, 'deficiency')})",
    )
    columns = (
        "unique_id",
        "fetched_on",
        *(field.name for field in POOL_FIELDS),
        "longitude",
        "latitude",
        *POOL_POSITION_COLUMNS,
    )
    return with_point_geometry(
        cast_and_validate(
            flag_problems(findings.selectExpr(*columns), _MISSING_KEY_CHECK),
            POOL_FIELDS,
        )
    )


def _upsert_fetches(
    table: Table,
    establishments: DataFrame,
    findings: DataFrame,
    position_columns: Sequence[str],
) -> DataFrame:
    """Upsert each new fetch as a separate run, keeping each key's first occurrence in its latest fetch."""
    order_by = ["fetched_on", *(f"-{column}" for column in position_columns)]
    upsert_days(
        table,
        findings,
        "fetched_on",
        get_pending_days(table, establishments, "fetched_on"),
        order_by,
    )
    return table.read_or_empty(findings).drop(*position_columns)


def food_inspections_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each fetch of food inspections into a history table that retains records the source has dropped."""
    table = Store(spark, store_dir).table(
        "food_inspections", (*FOOD_FIELDS, _OUTCOME_DATE), key=["unique_id"]
    )
    establishments = read_table(spark, data_dir, "establishments")
    return _upsert_fetches(
        table,
        establishments,
        build_food_inspections(establishments),
        FOOD_POSITION_COLUMNS,
    )


def pool_inspections_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each fetch of pool inspections into a history table, flattened to one row per deficiency."""
    table = Store(spark, store_dir).table(
        "pool_inspections", POOL_FIELDS, key=["unique_id"]
    )
    establishments = read_table(spark, data_dir, "establishments")
    return _upsert_fetches(
        table,
        establishments,
        build_pool_inspections(establishments),
        POOL_POSITION_COLUMNS,
    )


def establishments_dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate establishments across all fetches, returning each one's latest listing and its listing count."""
    listings = select_with_aliases(
        read_table(spark, data_dir, "establishments").filter("est_id IS NOT NULL"),
        "program",
        "est_id",
        "record_id",
        "fetched_on",
        "est_name",
        "address",
        child_count=f"{size_or_zero('inspections.status')} + {size_or_zero('services.service_type')}",
    )
    return keep_last(
        listings,
        ["program", "est_id"],
        ["fetched_on", "record_id"],
        count_as="listings",
    )
