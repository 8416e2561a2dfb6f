"""Load feature layers that have no declared attributes, using the schemas published by their service.

A layer's field list lands at layers/LAYER.json and its pages under assets/LAYER/. Schemas are
treated as data, so all layers are loaded in a single query.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portalworks.frames import with_columns, select_with_aliases
from portalworks.functions.dates import EPOCH_FORMAT
from portalworks.functions.geometry import (
    GEOMETRY_COLUMN,
    REDUNDANT_NAMES,
    point_coordinates,
)
from portalworks.functions.json_text import (
    RECORD_TYPE,
    extract_json_path,
    parse_json_array,
    get_record_value,
)
from portalworks.functions.sql import literal, map_lookup
from portalworks.functions.text import equals_ignore_case
from portalworks.operators.quarantine import UNREADABLE
from portalworks.plans import AS_OF
from portalworks.plans.assets import SERVICE_TYPES
from portalworks.session import checkpointed
from portalworks.sinks.loads import publish
from portalworks.sinks.resources import LOADED, ResourceStore
from portalworks.sinks.table import Store
from portalworks.sources.configured import cell_values
from portalworks.sources.deliveries import FOLDER
from portalworks.sources.tables import read_feed, read_table

DROPPED_FIELD_NAMES = ("status",)
_VALUE_COLUMNS = ("text_value", "int_value", "float_value", "time_value")


def read_layers(files: DataFrame) -> DataFrame:
    """Return each ``layer`` with the names and types of its ``fields``, or null ``fields`` if its file is unreadable."""
    name_expr, type_expr = (
        get_record_value("entry", literal(key)) for key in ("name", "type")
    )
    return select_with_aliases(
        with_columns(files, body=extract_json_path("body", "'$.fields'")),
        layer=f"regexp_extract(path, {literal(r'\Alayers/([^/]+)\.json\z')}, 1)",
        fields=f"transform({parse_json_array('body', RECORD_TYPE)}, entry -> struct({name_expr} AS name, {type_expr} AS type))",
    ).filter("layer != ''")


def get_layer_store(store: Store) -> ResourceStore:
    """Return the resource store for layer features, keyed by layer name."""
    return ResourceStore(store.substore("layer_features"))


def load_layers(
    store: Store,
    layers: DataFrame,
    files: DataFrame,
    deleted: Sequence[str] = DROPPED_FIELD_NAMES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the layers from ``read_layers`` and return one row per feature and column of each loaded layer.

    Fields made redundant by the geometry and fields listed in ``deleted`` are dropped (case-insensitive).
    The ``layers`` table records each layer's columns and any rejection reason in ``refusal``. A rejected layer returns
    no rows but keeps its earlier features in the ``get_layer_store`` store, which also quarantines invalid features.
    """
    layer_schemas = checkpointed(_with_layer_columns(layers, deleted))
    layer_store = get_layer_store(store)
    load_state = layer_store.load(_build_config_entries(layer_schemas), files, as_of)
    load_errors = layer_store.outcomes().selectExpr(
        "resource_key AS layer", "reason || ' ' || path AS fault"
    )
    layer_results = with_columns(
        layer_schemas.join(load_errors, "layer", "left"),
        refusal="coalesce(refusal, fault)",
    ).drop("fault")
    publish(store.table("layers"), layer_results, figures={"refused": "count(refusal)"})

    features = with_columns(
        layer_store.records_of(load_state.filter(f"status = '{LOADED}'")),
        **point_coordinates("cells[0]"),
    )
    cells = features.selectExpr(
        "*",
        "inline(arrays_zip(columns, slice(cells, 2, array_size(columns)))) (column, cell)",
    )
    exprs_by_column = cell_values("cell", "column.declared_type")
    value_exprs = (f"{exprs_by_column[name]} AS {name}" for name in _VALUE_COLUMNS)
    return cells.selectExpr(
        "layer",
        "path",
        "record_no AS feature_no",
        "column.*",
        *value_exprs,
        "longitude",
        "latitude",
    )


def _with_layer_columns(layers: DataFrame, dropped_fields: Sequence[str]) -> DataFrame:
    numbered_fields = f"""transform(fields, (field, index) -> named_struct(
        'field_no', index + 1, 'column_name', field.name, 'declared_type', {map_lookup("field.type", SERVICE_TYPES)}))"""
    is_included = f"it.column_name != '' AND NOT {equals_ignore_case('it.column_name', *REDUNDANT_NAMES, *dropped_fields)}"
    first_untyped_column = (
        "get(filter(columns, it -> it.declared_type IS NULL), 0).column_name"
    )
    return with_columns(
        select_with_aliases(
            layers, "layer", columns=f"filter({numbered_fields}, it -> {is_included})"
        ),
        refusal=f"IF(columns IS NULL, '{UNREADABLE} field list', 'no type for ' || {first_untyped_column})",
    )


def _build_config_entries(layers: DataFrame) -> DataFrame:
    """Build one config entry per layer, with the geometry attribute first, followed by the layer's columns."""

    def build_attribute_expr(id_expr: str, source_expr: str, type_expr: str) -> str:
        return f"""named_struct('id', string({id_expr}), 'source_name', {source_expr}, 'target_name', {source_expr},
            'type', {type_expr}, 'format', '{EPOCH_FORMAT}', 'notes', string(NULL))"""

    geometry_attribute = build_attribute_expr(
        literal(GEOMETRY_COLUMN), literal(GEOMETRY_COLUMN), "'text'"
    )
    column_attributes = f"transform(columns, it -> {build_attribute_expr('NULL', 'it.column_name', 'it.declared_type')})"
    return select_with_aliases(
        layers,
        "layer",
        "columns",
        resource_key="layer",
        url="'assets/' || layer",
        reader=literal(FOLDER),
        format="'geojson'",
        lenient="TRUE",
        attributes=f"concat(array({geometry_attribute}), {column_attributes})",
    )


def layer_fields_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    deleted: Sequence[str] = DROPPED_FIELD_NAMES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load each feature layer using its own schema, dropping redundant columns and those listed in ``deleted``."""
    layers = read_layers(read_feed(spark, data_dir, "layers"))
    files = read_table(spark, data_dir, "landed_files")
    return load_layers(Store(spark, store_dir), layers, files, deleted, as_of)
