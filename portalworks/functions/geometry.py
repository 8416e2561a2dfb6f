"""SQL expressions for GeoJSON geometry, which is published as a string in the ``geometry`` column."""

from collections.abc import Iterable
from enum import Enum

from portalworks.functions.sql import literal
from portalworks.functions.text import equals_ignore_case
from portalworks.functions.values import read_float

GEOMETRY_COLUMN = "geometry"

# Source column names (case-insensitive) that are recognized as coordinates.
LATITUDE_NAMES = ("lat", "latitude", "y", "y coordinate", "point_y")
LONGITUDE_NAMES = ("long", "lng", "longitude", "x", "x coordinate", "point_x", "lon")

# Column names (case-insensitive) that are redundant once a row has a geometry.
REDUNDANT_NAMES = (
    "longitude",
    "latitude",
    "shape__length",
    "shape__area",
    "lat",
    "long",
    "lon",
    "x",
    "y",
    "index_",
)

_EMPTY_COLLECTION = '{"type":"GeometryCollection","geometries":[]}'


class MissingCoordinatePolicy(Enum):
    """The geometry to publish for a row with a missing coordinate."""

    NULL = "null"
    POINT = "point"
    EMPTY_COLLECTION = "collection"


def _format_geojson_point(x: str, y: str) -> str:
    return f"""concat('{{"type":"Point","coordinates":[', CAST({x} AS STRING), ',', CAST({y} AS STRING), ']}}')"""


def make_point(
    longitude: str,
    latitude: str,
    on_missing: MissingCoordinatePolicy = MissingCoordinatePolicy.NULL,
) -> str:
    """Build a Point from numeric coordinates. JSON has no NaN or infinity, so both are treated as missing."""
    x, y = (
        f"CASE WHEN abs({coord}) < double('inf') THEN {coord} END"
        for coord in (longitude, latitude)
    )
    if on_missing is MissingCoordinatePolicy.POINT:
        return _format_geojson_point(
            *(f"coalesce(CAST({coord} AS STRING), 'null')" for coord in (x, y))
        )
    if on_missing is MissingCoordinatePolicy.EMPTY_COLLECTION:
        return f"coalesce({_format_geojson_point(x, y)}, {literal(_EMPTY_COLLECTION)})"
    return _format_geojson_point(x, y)


def point_from_text(longitude: str, latitude: str) -> str:
    """Build a Point from raw string coordinates; null unless both parse as numbers."""
    return _format_geojson_point(read_float(longitude), read_float(latitude))


def coalesce_geometry(geometry: str, longitude: str, latitude: str) -> str:
    """Return the record's geometry if non-empty, otherwise a Point built from raw string coordinates."""
    return f"IF({geometry} != '', {geometry}, {point_from_text(longitude, latitude)})"


def find_last_matching_column(column_names: str, candidates: Iterable[str]) -> str:
    """Return the last column name that matches a candidate case-insensitively, preserving its original case."""
    return f"try_element_at(filter({column_names}, name -> {equals_ignore_case('name', *candidates)}), -1)"


def point_coordinates(geometry: str) -> dict[str, str]:
    """Return expressions for a geometry's ``longitude`` and ``latitude``; both are null unless it is a Point."""
    is_point = f"get_json_object({geometry}, '$.type') = 'Point'"
    return {
        name: f"IF({is_point}, try_cast(get_json_object({geometry}, '$.coordinates[{index}]') AS DOUBLE), NULL)"
        for index, name in enumerate(("longitude", "latitude"))
    }
