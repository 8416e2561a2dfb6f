"""Select, rename, validate and add columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, types

from portalworks.fields import Field
from portalworks.frames import with_columns
from portalworks.functions import geometry
from portalworks.functions.geometry import GEOMETRY_COLUMN, MissingCoordinatePolicy
from portalworks.functions.sql import quoted
from portalworks.functions.text import join_array, replace_newlines
from portalworks.functions.values import nan_to_null, read_float


class MissingColumnsError(ValueError):
    """Raised when a source is missing declared columns."""

    def __init__(self, names: Sequence[str], source: str = "The source") -> None:
        super().__init__(f"{source} has no column {', '.join(map(repr, names))}")
        self.names = list(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise before any data is read if any of ``names`` is missing. Matching is case-sensitive."""
    existing_columns = set(df.columns)
    if missing := [name for name in names if name not in existing_columns]:
        raise MissingColumnsError(missing)


def project(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the declared fields in order, aliased to their published names."""
    require_columns(df, (field.source_name for field in fields))
    aliased_columns = (
        f"{quoted(field.source_name)} AS {quoted(field.name)}" for field in fields
    )
    return df.selectExpr(*map(quoted, keep), *aliased_columns)


def map_fields(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select fields like ``project``, but leniently, for feeds without a strict schema.

    Arrays are joined with ',', newlines in strings become spaces and missing columns are null.
    """
    column_types = {column.name: column.dataType for column in df.schema}

    def build_column_expr(name: str) -> str:
        if name not in column_types:
            return "CAST(NULL AS STRING)"
        if isinstance(column_types[name], types.ArrayType):
            return join_array(quoted(name))
        return (
            replace_newlines(quoted(name))
            if isinstance(column_types[name], types.StringType)
            else quoted(name)
        )

    return df.selectExpr(
        *map(quoted, keep),
        *(f"{build_column_expr(f.source_name)} AS {quoted(f.name)}" for f in fields),
    )


def add_missing_columns(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Add a null column for each entry of ``expected_types`` (name to Spark type) that is missing."""
    existing_columns = set(df.columns)
    return with_columns(
        df,
        **{
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in expected_types.items()
            if name not in existing_columns
        },
    )


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since JSON and most databases do not support NaN."""
    float_columns = (
        column.name
        for column in df.schema
        if column.dataType in (types.DoubleType(), types.FloatType())
    )
    return with_columns(
        df, **{name: nan_to_null(quoted(name)) for name in float_columns}
    )


def find_last_matching_name(
    names: Sequence[str], candidates: Sequence[str]
) -> str | None:
    """Return the last name that case-insensitively matches one of the lowercase ``candidates``."""
    return next((name for name in reversed(names) if name.lower() in candidates), None)


def with_point_geometry(
    df: DataFrame,
    longitude: str | None = None,
    latitude: str | None = None,
    otherwise: MissingCoordinatePolicy = MissingCoordinatePolicy.NULL,
) -> DataFrame:
    """Add a ``geometry`` Point from two columns, each defaulting to the last with a known coordinate name."""

    def build_coordinate_expr(name: str | None, candidates: Sequence[str]) -> str:
        name = name or find_last_matching_name(df.columns, candidates)
        if name is None:
            raise MissingColumnsError([" or ".join(candidates)])
        is_string = isinstance(df.schema[name].dataType, types.StringType)
        return (
            read_float(quoted(name)) if is_string else f"CAST({quoted(name)} AS DOUBLE)"
        )

    x = build_coordinate_expr(longitude, geometry.LONGITUDE_NAMES)
    y = build_coordinate_expr(latitude, geometry.LATITUDE_NAMES)
    return with_columns(df, **{GEOMETRY_COLUMN: geometry.make_point(x, y, otherwise)})


def drop_coordinate_columns(df: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Drop the columns that a geometry makes redundant, and those in ``also``, matching case-insensitively."""
    columns_to_drop = {*geometry.REDUNDANT_NAMES, *(name.lower() for name in also)}
    return df.drop(*(name for name in df.columns if name.lower() in columns_to_drop))
