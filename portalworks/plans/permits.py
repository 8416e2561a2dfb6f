"""Building permits: typing, checking and publishing the lines of all-text extracts."""

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import select_with_aliases, union_all
from portalworks.functions.dates import (
    EPOCH_FORMAT,
    ISO_DATETIME_FORMAT,
    parse_timestamp_any_format,
)
from portalworks.functions.sql import size_or_zero, literal, map_lookup
from portalworks.functions.text import clean_text
from portalworks.operators.clean import BadValuePolicy, cast_and_validate
from portalworks.operators.joins import flag_matches
from portalworks.operators.project import project, with_point_geometry
from portalworks.operators.quarantine import PROBLEMS, explode_problems
from portalworks.sinks.exports import export_table
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.csv_files import read_csv
from portalworks.sources.tables import read_feed, read_table

LINE_ID = ("row_id", "extract_date")
PERMIT_KEY = ("permit_num", "revision_num")
PERMIT_FIELDS = (
    Field("permit_num", notes="Number of the permit"),
    Field(
        "revision_num",
        notes="Revision of the permit; with the number, its business key",
    ),
    Field("permit_type", notes="Kind of work permitted"),
    Field("address", notes="Street address of the site"),
    Field("status", notes="Stage that the application has reached"),
    Field("description", notes="The applicant's description of the work"),
    Field("units", "int", notes="Number of dwelling units"),
    Field("roof_area", "float", notes="Area of the roof"),
    Field("applied", "date", pattern="%m/%d/%Y", notes="Day of the application"),
    Field(
        "issued",
        "timestamp",
        pattern=ISO_DATETIME_FORMAT,
        notes="When the permit was issued",
    ),
    Field("completed", notes="Day of completion, as it was typed"),
    Field(
        "edited", "timestamp", pattern=EPOCH_FORMAT, notes="Local time of the last edit"
    ),
    Field("latitude", "float", notes="Latitude of the site"),
    Field("longitude", "float", notes="Longitude of the site"),
)
TYPED_FIELDS = tuple(field for field in PERMIT_FIELDS if field.type != "text")


def read_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "permits")


def typed_permits(
    permits: DataFrame, on_bad_value: BadValuePolicy = BadValuePolicy.QUARANTINE
) -> DataFrame:
    """Extract lines read by their declared types."""
    return cast_and_validate(
        project(permits, PERMIT_FIELDS, keep=LINE_ID), PERMIT_FIELDS, on_bad_value
    )


def permit_typed_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish all extract lines typed and with a point geometry, setting bad rows aside.

    With ``strict``, any bad value fails the load and nothing is stored.
    """
    rows = typed_permits(
        read_permits(spark, data_dir),
        BadValuePolicy.FAIL if strict else BadValuePolicy.QUARANTINE,
    )
    return publish_and_read(
        Store(spark, store_dir).table("typed_permits", PERMIT_FIELDS),
        with_point_geometry(rows),
    )


def permit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that breaks its declared type, so that its owner can correct the source."""
    bad_values = explode_problems(
        cast_and_validate(read_permits(spark, data_dir), TYPED_FIELDS), *LINE_ID
    )
    declared = map_lookup(
        "column_name", {field.name: field.type for field in TYPED_FIELDS}
    )
    return bad_values.selectExpr(
        "row_id",
        "column_name",
        "extract_date",
        f"{declared} AS declared_type",
        "raw_value",
    )


def permit_lenient_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the permits without losing rows: values that don't fit become null and are counted."""
    typed = cast_and_validate(read_permits(spark, data_dir), TYPED_FIELDS)
    return select_with_aliases(
        typed,
        "row_id",
        *(field.name for field in TYPED_FIELDS),
        bad_values=size_or_zero(PROBLEMS),
    )


def any_format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the completion dates, which are typed in many styles, by the known patterns."""
    permits = read_permits(spark, data_dir)
    timed = select_with_aliases(
        permits,
        "row_id",
        "completed",
        completed_at=parse_timestamp_any_format("completed"),
    )
    state = "CASE WHEN completed_at IS NOT NULL THEN 'ok' WHEN completed != '' THEN 'bad' ELSE 'missing' END"
    return select_with_aliases(timed, "row_id", "completed_at", state=state)


def description_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the descriptions of markup, control characters and mis-decoded apostrophes."""
    texts = select_with_aliases(
        read_table(spark, data_dir, "permits"),
        "row_id",
        raw="description",
        fixed=clean_text("description"),
    )
    return select_with_aliases(
        texts, "row_id", description="fixed", changed="NOT fixed <=> raw"
    )


def eco_roof_permit_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the permits with a flag for those on the roof programme's lists.

    The lists append a suffix to the permit number, so their first nine characters are compared.
    """
    listed = read_csv(
        read_feed(spark, data_dir, "eco_roofs"), [Field("permit", source="Permit")]
    )
    numbers = select_with_aliases(
        listed.filter("permit != ''"), permit_num="left(permit, 9)"
    )
    flagged = flag_matches(
        read_permits(spark, data_dir), numbers, ["permit_num"], "eco_roof"
    )
    table = Store(spark, store_dir).table("eco_roof_permits")
    return publish_and_read(table, flagged).selectExpr(
        *LINE_ID, *PERMIT_KEY, "eco_roof"
    )


def export_formats_round_trip(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the permit descriptions as CSV, JSON and Parquet, and return what each copy holds."""
    fields = [
        field
        for field in PERMIT_FIELDS
        if field.name in ("permit_num", "address", "description")
    ]
    table = Store(spark, store_dir).table("permit_descriptions", fields)
    publish(
        table,
        cast_and_validate(
            project(read_permits(spark, data_dir), fields, keep=LINE_ID), fields
        ),
    )
    copies = export_table(table, force=True).items()
    return union_all(
        copy.read().selectExpr(f"{literal(name)} AS export_format", "*")
        for name, copy in copies
    )
