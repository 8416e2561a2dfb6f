"""Schema declarations: the columns a source must provide, with their types and descriptions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import types

# Maps each supported declared type to the Spark type it is stored as.
SPARK_TYPES = {
    "text": "string",
    "int": "bigint",
    "float": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "json": "string",
}
TIME_TYPES = ("date", "timestamp")

# Descriptions of the columns that readers and loaders add to the declared schema.
STANDARD_DESCRIPTIONS = {
    "path": "File that the row was read from",
    "record_no": "Place of the record in its file, from 1",
    "feature_no": "Place of the feature in its file, from 1",
    "line_no": "Line of the file, from 1",
    "unique_id": "Key of the row, derived from its source values",
    "geometry": "Where it is, as GeoJSON in longitude and latitude",
    "geometry_type": "The GeoJSON type of the geometry",
}

_DECLARED_TYPES = (
    (types.IntegralType, "int"),
    (types.FractionalType, "float"),
    (types.DateType, "date"),
    ((types.TimestampType, types.TimestampNTZType), "timestamp"),
    ((types.ArrayType, types.MapType, types.StructType, types.VariantType), "json"),
)


@dataclass(frozen=True)
class Field:
    """Definition of a published column.

    ``source`` is the source column name, if different from ``name``. ``pattern`` is the strftime format
    of a date or timestamp, or ``"epoch"``; if omitted, all known formats are tried in order.
    JSON is stored as a string unless ``parsed_as`` is 'variant' or a Spark type such as 'ARRAY<STRUCT<n: INT>>'.
    """

    name: str
    type: str = "text"
    source: str | None = None
    pattern: str | None = None
    notes: str | None = None
    parsed_as: str | None = None

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: type {self.type!r} is not one of {', '.join(SPARK_TYPES)}"
            )
        if self.parsed_as and self.type != "json":
            raise ValueError(
                f"{self.name}: only json can be parsed as {self.parsed_as}"
            )

    @property
    def source_name(self) -> str:
        return self.name if self.source is None else self.source


def text_fields(*names: str) -> tuple[Field, ...]:
    """Create text fields that keep their source column names."""
    return tuple(Field(name) for name in names)


def declared_type(data_type: types.DataType) -> str:
    """Map a Spark type to its declared type, falling back to text."""
    return next(
        (
            name
            for spark_types, name in _DECLARED_TYPES
            if isinstance(data_type, spark_types)
        ),
        "text",
    )


def build_data_dictionary(
    schema: types.StructType, fields: Iterable[Field] = ()
) -> list[Mapping[str, str | None]]:
    """Return each column's name, declared type and notes, taken from ``fields`` or inferred from the schema."""
    declared_by_name = {field.name: field for field in fields}
    inferred_fields = (
        Field(
            c.name, declared_type(c.dataType), notes=STANDARD_DESCRIPTIONS.get(c.name)
        )
        for c in schema
    )
    resolved_fields = (
        declared_by_name.get(field.name, field) for field in inferred_fields
    )
    return [
        {"id": field.name, "type": field.type, "notes": field.notes}
        for field in resolved_fields
    ]
