"""Pipelines that each load one dataset from a single feed of landed files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field, text_fields
from portalworks.frames import with_columns
from portalworks.functions.dates import ISO_DATE_FORMAT
from portalworks.functions.geometry import (
    GEOMETRY_COLUMN,
    REDUNDANT_NAMES,
    MissingCoordinatePolicy,
)
from portalworks.functions.json_text import get_json_boolean
from portalworks.functions.sql import literal
from portalworks.functions.text import (
    equals_ignore_case,
    surrogate_key,
    join_array,
    replace_all,
)
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.fingerprint import fingerprint
from portalworks.operators.nested import search_items
from portalworks.operators.project import with_point_geometry
from portalworks.operators.quarantine import (
    MISSING_KEY,
    select_with_quarantine_columns,
    flag_problems,
    problem,
)
from portalworks.session import ALLOW_DUPLICATE_KEYS_CONF, clone_session
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.merges import upsert
from portalworks.sinks.table import Store, Table
from portalworks.sources.csv_files import read_csv
from portalworks.sources.folders import landed_folder
from portalworks.sources.json_files import (
    read_features,
    read_json,
    read_json_lines,
    split_lines,
)
from portalworks.sources.tables import read_feed
from portalworks.sources.templates import matching_files

VOTE_FIELDS = (
    Field("term", source="Term", notes="Council term"),
    Field("first_name", source="First Name", notes="The member's first name"),
    Field("last_name", source="Last Name", notes="The member's last name"),
    Field("committee", source="Committee", notes="Body that voted"),
    Field(
        "voted_at",
        source="Date/Time",
        notes="When the vote was taken, as the clerk wrote it",
    ),
    Field("item_number", source="Agenda Item #", notes="Number of the agenda item"),
    Field("item_title", source="Agenda Item Title", notes="Title of the agenda item"),
    Field("vote", source="Vote", notes="How the member voted"),
    Field("result", source="Result", notes="Outcome of the vote"),
)
OCCUPANCY_FIELDS = (
    Field("lot_number", source="Lot Number", notes="Number of the car park"),
    Field("location", source="Location", notes="Address of the car park"),
    Field("spaces", source="Spaces", notes="Spaces available"),
    Field(
        "peak_occupancy",
        source="Peak Occupancy %",
        notes="Share of spaces taken at the peak",
    ),
)
BYLAW_FIELDS = (
    Field("bylaw_number", "int", "bylawNo", notes="Number of the by-law"),
    Field("bylaw_name", source="displayName", notes="Name of the by-law"),
    Field("enacted", "date", pattern="%b %d, %Y", notes="Day of enactment"),
    Field("details", "json", "detailFields", notes="The schedule's entries, as JSON"),
)
ZONE_FIELDS = (
    Field("zone_id", "int", notes="Number of the traffic-calming zone"),
    Field("street", notes="Street that the zone lies on"),
    Field("humps", "int", notes="Number of speed humps"),
    Field("installed", "int", notes="Year of installation"),
)
EVENT_FIELDS = (
    Field("event_id", source="EventID", notes="Identifier of the event"),
    Field("title", source="Title", notes="Title of the event"),
    Field(
        "start_time",
        "timestamp",
        "StartTime",
        "%Y-%m-%dT%H:%M:%S.%fZ",
        notes="Start, in UTC",
    ),
    Field(
        "start_date",
        "date",
        "StartDateLocal",
        ISO_DATE_FORMAT,
        notes="Local day of the start",
    ),
    Field("location_name", source="LocationName", notes="Branch that hosts the event"),
    Field("status", source="Status", notes="Whether the event takes place"),
)
BEACH_FIELDS = (
    Field("beach_id", "int", "beachId", notes="Number of the beach"),
    Field("beach_name", source="beachName", notes="Name of the beach"),
    Field("site_name", source="siteName", notes="Sampling site on the beach"),
    Field(
        "collection_date",
        "date",
        "collectionDate",
        ISO_DATE_FORMAT,
        notes="Day of the sample",
    ),
    Field("e_coli", "int", "eColi", notes="E. coli count"),
    Field("comments", notes="The sampler's remarks"),
    Field("longitude", "float", "lon", notes="Longitude of the site"),
    Field("latitude", "float", "lat", notes="Latitude of the site"),
)
CENTRE_FIELDS = (
    Field("loc_id", "int", notes="Number of the centre"),
    Field("agency", notes="Agency that runs the centre"),
    Field("program_name", notes="Name of the programme"),
    Field("program_types", source="programTypes", notes="Kinds of programme on offer"),
    Field("lat", "float", notes="Latitude of the centre"),
    Field("lng", "float", notes="Longitude of the centre"),
)
HAZARD_FIELDS = (
    *text_fields("case_id", "case_type", "address"),
    Field("investigation_date", "date", pattern=ISO_DATE_FORMAT),
    *text_fields("hazard_type", "status_desc"),
)

_GEOMETRY_TYPE = f"get_json_object({GEOMETRY_COLUMN}, '$.type') AS geometry_type"


def parse_council_votes(files: DataFrame) -> DataFrame:
    """Parse council votes from CSV files, fixing mis-decoded Windows apostrophes in item titles."""
    votes = cast_and_validate(read_csv(files, VOTE_FIELDS), VOTE_FIELDS)
    return with_columns(votes, item_title=replace_all("item_title", {"\x92": "'"}))


def council_votes_csv_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    folder: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Publish council votes from CSV files with special characters in headers and multiline quoted values.

    Reads from ``folder`` if given (``encoding`` may be utf-8, utf-8-sig or latin1), otherwise from the landed feed.
    """
    files = (
        landed_folder(spark, folder, encoding)
        if folder
        else read_feed(spark, data_dir, "votes")
    )
    table = Store(spark, store_dir).table("council_votes", VOTE_FIELDS)
    return publish_and_read(table, parse_council_votes(files.drop("modified_at")))


def occupancy_templated_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    templates: Sequence[str] = ("occupancy-yyyy.csv", "occupancy-yyyy-qq.csv"),
    tag_period: bool = True,
) -> DataFrame:
    """Publish all yearly and quarterly parking files as one table, each row tagged with its period."""
    files = matching_files(
        read_feed(spark, data_dir, "occupancy"), templates, tag_period
    )
    occupancy = cast_and_validate(read_csv(files, OCCUPANCY_FIELDS), OCCUPANCY_FIELDS)
    table = Store(spark, store_dir).table("parking_occupancy", OCCUPANCY_FIELDS)
    return publish_and_read(
        table, occupancy.selectExpr("path", "record_no", "* EXCEPT (path, record_no)")
    )


def bylaw_json_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    record_path: str = "$.data.1",
) -> DataFrame:
    """Publish the by-law schedules found at ``record_path`` in each JSON document."""
    return _load_bylaws(
        Store(spark, store_dir).table("bylaws", BYLAW_FIELDS), data_dir, record_path
    )


def _load_bylaws(table: Table, data_dir: str, record_path: str) -> DataFrame:
    required_keys = [field.source_name for field in table.fields]
    records = read_json(
        read_feed(table.spark, data_dir, "bylaws"),
        table.fields,
        record_path,
        in_every_record=required_keys,
    )
    return publish_and_read(table, cast_and_validate(records, table.fields))


def bylaw_details_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    condition: str = "item.number_value >= 40 OR item.label IN ('side', 'sign', 'crossing')",
    record_path: str = "$.data.1",
) -> DataFrame:
    """Store by-laws with VARIANT details and return the items of those where any item matches ``condition``."""
    fields = [
        replace(field, parsed_as="variant") if field.type == "json" else field
        for field in BYLAW_FIELDS
    ]
    table = Store(spark, store_dir).table("parsed_bylaws", fields)
    _load_bylaws(
        replace(table, spark=clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF)),
        data_dir,
        record_path,
    )
    return search_items(
        table.read().select("path", "record_no", "bylaw_number", "details"),
        "details",
        condition,
    )


def zone_geojson_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish traffic-calming zones from GeoJSON, listing undeclared, non-redundant keys in ``extra_properties``."""
    features = cast_and_validate(
        read_features(read_feed(spark, data_dir, "zones"), ZONE_FIELDS), ZONE_FIELDS
    )
    declared_columns = [field.name for field in ZONE_FIELDS]
    undeclared_keys = f"array_except(map_keys(properties), {literal(declared_columns)})"
    extra_keys = f"sort_array(filter({undeclared_keys}, name -> NOT {equals_ignore_case('name', *REDUNDANT_NAMES)}))"
    zones = select_with_quarantine_columns(
        features,
        "path",
        "feature_no",
        *declared_columns,
        _GEOMETRY_TYPE,
        GEOMETRY_COLUMN,
        f"{join_array(extra_keys)} AS extra_properties",
    )
    return publish_and_read(Store(spark, store_dir).table("zones", ZONE_FIELDS), zones)


def parse_program_events(lines: DataFrame) -> DataFrame:
    """Parse library events from a DataFrame with one JSON record per row in its ``line`` column."""
    records = with_columns(
        read_json_lines(lines, EVENT_FIELDS), is_full=get_json_boolean("line", "IsFull")
    )
    return cast_and_validate(records.drop("line"), EVENT_FIELDS)


def program_events_jsonl_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish library events from JSON Lines files. A malformed line does not affect other lines."""
    events = parse_program_events(split_lines(read_feed(spark, data_dir, "programs")))
    return publish_and_read(
        Store(spark, store_dir).table("program_events", EVENT_FIELDS), events
    )


def parse_beach_samples(files: DataFrame) -> DataFrame:
    """Parse beach water samples and add a Point geometry, even when coordinates are missing."""
    return with_point_geometry(
        cast_and_validate(read_json(files, BEACH_FIELDS), BEACH_FIELDS),
        otherwise=MissingCoordinatePolicy.POINT,
    )


def beach_samples_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish beach water samples from flat JSON."""
    table = Store(spark, store_dir).table("beach_samples", BEACH_FIELDS)
    return publish_and_read(
        table, parse_beach_samples(read_feed(spark, data_dir, "beaches"))
    )


def family_centres(files: DataFrame) -> DataFrame:
    """Parse family centres and add a geometry. Each expected key must appear in at least one record per file."""
    expected_keys = [field.source_name for field in CENTRE_FIELDS]
    centres = cast_and_validate(
        read_json(files, CENTRE_FIELDS, in_some_record=expected_keys), CENTRE_FIELDS
    )
    formatted_centres = with_columns(
        centres,
        program_types=join_array("from_json(program_types, 'ARRAY<STRING>')", ", "),
    )
    centres_with_geometry = with_point_geometry(
        formatted_centres, otherwise=MissingCoordinatePolicy.EMPTY_COLLECTION
    )
    return select_with_quarantine_columns(
        centres_with_geometry,
        "path",
        "record_no",
        *(field.name for field in CENTRE_FIELDS),
        _GEOMETRY_TYPE,
        GEOMETRY_COLUMN,
    )


def centre_registry_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the family centre registry, skipping the load if file paths and modification times are unchanged."""
    table = Store(spark, store_dir).table("family_centres", CENTRE_FIELDS)
    files = read_feed(spark, data_dir, "centres", "modified_at")
    mtime_fingerprint = fingerprint(files, ignore=["size_bytes", "body"])
    if table.current().bookmarks.get("file_times") != mtime_fingerprint:
        publish(
            table, family_centres(files), bookmarks={"file_times": mtime_fingerprint}
        )
    return table.read()


def hazard_cases_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert health hazard cases, keeping the latest record per case, investigation date and hazard type."""
    records = read_json(
        read_feed(spark, data_dir, "hazards", "modified_at"), HAZARD_FIELDS
    )
    keyed_records = records.selectExpr(
        f"{surrogate_key('case_id', 'investigation_date', 'hazard_type')} AS unique_id",
        "*",
    )
    cases = cast_and_validate(
        flag_problems(keyed_records, {problem(MISSING_KEY): "unique_id IS NULL"}),
        HAZARD_FIELDS,
    )
    table = Store(spark, store_dir).table(
        "hazard_cases", HAZARD_FIELDS, key=["unique_id"]
    )
    return table.read(upsert(table, cases, ["modified_at", "path", "record_no"])).drop(
        "modified_at"
    )
