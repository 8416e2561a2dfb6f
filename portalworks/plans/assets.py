"""Feature service jobs: load landed pages, join live asset statuses and infer layer schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portalworks.fields import Field
from portalworks.frames import with_columns
from portalworks.functions.dates import EPOCH_FORMAT
from portalworks.functions.geometry import GEOMETRY_COLUMN
from portalworks.functions.sql import map_lookup
from portalworks.functions.values import read_int
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.joins import join_with_overrides
from portalworks.operators.project import with_point_geometry
from portalworks.operators.quarantine import PROBLEMS, select_with_quarantine_columns
from portalworks.session import checkpointed, run_in_parallel
from portalworks.sinks.loads import publish, publish_and_read
from portalworks.sinks.table import Store
from portalworks.sources.json_files import read_features, read_json
from portalworks.sources.tables import read_feed

# Supported feature service field types, mapped to their declared types.
SERVICE_TYPES = {
    "esriFieldTypeInteger": "int",
    "esriFieldTypeSmallInteger": "int",
    "esriFieldTypeOID": "int",
    "esriFieldTypeDouble": "float",
    "esriFieldTypeSingle": "float",
    "esriFieldTypeString": "text",
    "esriFieldTypeGeometry": "text",
    "esriFieldTypeDate": "timestamp",
}

_ASSET_ID = Field("asset_id", "int", notes="Number of the asset")
_LOCATION = Field("location", notes="Park or building that the asset is in")
_ASSET_TYPE = Field("asset_type", source="type", notes="Washroom, fountain or the like")
_STATUS = Field("status", source="Status", notes="Whether the asset is open")
_COORDINATE_FIELDS = (Field("longitude", "float", "X"), Field("latitude", "float", "Y"))
_REPORT_FIELDS = (
    _STATUS,
    Field("reason", source="Reason", notes="Why the asset is not open"),
    Field(
        "posted_at",
        "timestamp",
        "PostedDate",
        "%Y-%m-%d %H:%M:%S",
        notes="When the status was posted",
    ),
)
_REPORTS_PATH = "$.locations"

ASSET_FIELDS = (
    _ASSET_ID,
    _LOCATION,
    _ASSET_TYPE,
    Field("installed", "timestamp", pattern=EPOCH_FORMAT),
)
FACILITY_FIELDS = (_LOCATION, _ASSET_TYPE, *_REPORT_FIELDS, *_COORDINATE_FIELDS)


def asset_feature_pages_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    where: str | None = "district = 'North Quay'",
) -> DataFrame:
    """Publish the assets that match ``where`` from all landed pages of a feature service.

    The filter is a SQL predicate on the source property names; asset_id, installed, X and Y are numeric in it.
    """
    pages_df = read_feed(spark, data_dir, "assets")
    features_df = cast_and_validate(
        read_features(pages_df, ASSET_FIELDS, where, filter_fields=_COORDINATE_FIELDS),
        ASSET_FIELDS,
    )
    assets_df = select_with_quarantine_columns(
        with_columns(
            features_df,
            position=f"from_json({GEOMETRY_COLUMN}, 'coordinates ARRAY<DOUBLE>').coordinates",
        ),
        "path",
        "feature_no",
        *(field.name for field in ASSET_FIELDS),
        "get(position, 0) AS longitude",
        "get(position, 1) AS latitude",
        GEOMETRY_COLUMN,
    )
    metrics = {
        "without_geometry": f"count_if({PROBLEMS} IS NULL AND {GEOMETRY_COLUMN} IS NULL)"
    }
    return publish_and_read(
        Store(spark, store_dir).table("assets", ASSET_FIELDS),
        assets_df,
        figures=metrics,
    )


def facility_statuses(
    status_files_df: DataFrame, asset_files_df: DataFrame
) -> DataFrame:
    """Join status reports to assets on asset_id; the report's status takes precedence.

    Each feed is parsed once and checkpointed, then reused for both the join and the unreadable-file rows.
    """
    status_files_df = status_files_df.withColumnRenamed("path", "status_path")
    asset_files_df = asset_files_df.withColumnRenamed("path", "asset_path")
    reports_df = read_json(
        status_files_df,
        [Field("asset_id", source="AssetID"), *_REPORT_FIELDS],
        _REPORTS_PATH,
        "status_no",
    )
    assets_df = read_features(
        asset_files_df,
        [_ASSET_ID, _LOCATION, _ASSET_TYPE, _STATUS, *_COORDINATE_FIELDS],
    )
    parsed_dfs = (
        with_columns(df, asset_id=read_int("asset_id"))
        for df in (assets_df.drop("properties", GEOMETRY_COLUMN), reports_df)
    )
    assets_df, reports_df = run_in_parallel(
        assets_df.sparkSession, *(partial(checkpointed, df) for df in parsed_dfs)
    )
    statuses_df = join_with_overrides(assets_df, reports_df, ["asset_id"]).selectExpr(
        "status_path",
        "status_no",
        "asset_path",
        "feature_no",
        "asset_id",
        *(field.name for field in FACILITY_FIELDS),
    )
    for df, path_column in ((reports_df, "status_path"), (assets_df, "asset_path")):
        statuses_df = statuses_df.unionByName(
            df.filter(f"{PROBLEMS} IS NOT NULL").select(path_column, PROBLEMS),
            allowMissingColumns=True,
        )
    return with_point_geometry(cast_and_validate(statuses_df, FACILITY_FIELDS))


def facility_status_join(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the live status of washrooms and fountains with their locations."""
    statuses_df = facility_statuses(
        read_feed(spark, data_dir, "asset_status"), read_feed(spark, data_dir, "assets")
    )
    return publish_and_read(
        Store(spark, store_dir).table("facility_statuses", FACILITY_FIELDS), statuses_df
    )


def infer_layer_fields(files_df: DataFrame) -> DataFrame:
    """Return each layer's fields with their declared type, which is null for unsupported source types."""
    metadata_fields = (
        Field("field_name", source="name"),
        Field("source_type", source="type"),
    )
    fields_df = (
        read_json(files_df, metadata_fields, "$.fields", "field_no")
        .filter("field_no IS NOT NULL")
        .drop(PROBLEMS)
    )
    typed_df = with_columns(
        fields_df, declared_type=map_lookup("source_type", SERVICE_TYPES)
    )
    # A window is safe here: each window partition was exploded from a single row.
    return with_columns(
        typed_df, layer_ok="every(declared_type IS NOT NULL) OVER (PARTITION BY path)"
    )


def service_field_types(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Derive declared types from feature services' field lists, and report fields with unsupported types."""
    store = Store(spark, store_dir)
    fields_df = publish_and_read(
        store.table("layer_fields"),
        infer_layer_fields(read_feed(spark, data_dir, "layers")),
    )
    publish(
        store.table("layer_errors"),
        fields_df.filter("declared_type IS NULL").drop("declared_type", "layer_ok"),
    )
    return fields_df
