"""SQL expressions for querying JSON stored as a VARIANT."""

from portalworks.functions.sql import literal, map_lookup

# Maps Spark type name prefixes to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "list",
    "OBJECT": "object",
}


def json_type(variant: str) -> str:
    """Return the JSON type: 'string', 'number', 'boolean', 'list', 'object' or 'null' (also for missing values)."""
    spark_type = (
        f"substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)"
    )
    return f"coalesce({map_lookup(spark_type, _JSON_TYPES)}, 'number')"


def variant_as_string(variant: str) -> str:
    """Return the value of a JSON string; null for other types."""
    return f"IF({json_type(variant)} = 'string', CAST({variant} AS STRING), NULL)"


def variant_as_double(variant: str) -> str:
    """Return a JSON number as a double; null for other types, including numeric strings."""
    return f"IF({json_type(variant)} = 'number', try_cast({variant} AS DOUBLE), NULL)"


def get_variant_field(variant: str, name: str) -> str:
    """Return the field with this exact name; null if it is missing or the variant is not an object."""
    return f"try_cast({variant} AS MAP<STRING, VARIANT>)[{literal(name)}]"


def extract_labelled_items(
    document: str, label_key: str = "label", value_key: str = "value"
) -> str:
    """Extract an array of structs with ``label``, ``value_type``, ``text_value`` and ``number_value`` fields.

    A JSON array yields one item per element, read from its ``label_key`` and ``value_key`` fields. A JSON
    object yields one item per field, sorted by key. The result is null for any other type.
    """
    object_map = f"try_cast({document} AS MAP<STRING, VARIANT>)"
    array_entries = f"""transform(try_cast({document} AS ARRAY<VARIANT>), element -> named_struct(
        'key', {variant_as_string(get_variant_field("element", label_key))}, 'value', {get_variant_field("element", value_key)}))"""
    object_entries = f"array_sort(map_entries({object_map}), (a, b) -> IF(a.key < b.key, -1, int(a.key > b.key)))"
    return f"""transform(coalesce({array_entries}, {object_entries}), entry -> named_struct(
        'label', entry.key, 'value_type', {json_type("entry.value")},
        'text_value', {variant_as_string("entry.value")}, 'number_value', {variant_as_double("entry.value")}))"""
