"""Flatten arrays, nested structs and maps into rows. None of these operations shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from portalworks.frames import with_columns, with_columns_no_pushdown
from portalworks.functions.sql import quoted
from portalworks.functions.variants import extract_labelled_items


def unnest(
    df: DataFrame,
    column: str,
    index_column: str | None = None,
    *,
    keep_childless: bool = False,
) -> DataFrame:
    """Explode an array of structs into one row per element, with the struct fields as columns.

    A non-null field overrides the parent column of the same name. ``index_column`` names a column
    for the element's 1-based position. With ``keep_childless``, a parent with no elements
    produces one row in which the index and the struct fields are null.
    """
    parent_columns = [name for name in df.columns if name != column]
    select_exprs = {name: quoted(name) for name in parent_columns}
    if index_column:
        select_exprs[index_column] = "_index + 1"
    for name in df.schema[column].dataType.elementType.names:
        field_expr = f"_entry.{quoted(name)}"
        select_exprs[name] = (
            f"coalesce({field_expr}, {quoted(name)})"
            if name in parent_columns
            else field_expr
        )
    # With a plain posexplode, Spark would infer a filter that evaluates the array two more times.
    exploded_df = df.selectExpr(
        "*", f"posexplode_outer({quoted(column)}) AS (_index, _entry)"
    )
    if not keep_childless:
        exploded_df = exploded_df.filter("_index IS NOT NULL")
    return exploded_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items())
    )


def drop_nested_field(df: DataFrame, column: str, field_name: str) -> DataFrame:
    """Drop a large field from an array of structs, since Spark would read every field of an exploded array."""
    remaining_fields = (
        name
        for name in df.schema[column].dataType.elementType.names
        if name != field_name
    )
    return with_columns(
        df,
        **{
            column: f"arrays_zip({', '.join(f'{quoted(column)}.{quoted(name)}' for name in remaining_fields)})"
        },
    )


def flatten(df: DataFrame, /, **levels: str) -> DataFrame:
    """Flatten nested arrays, given outermost first as ``array_column="index_column"``.

    Rows whose outermost array is empty are dropped; at deeper levels, an element with no children keeps a row.
    """
    for depth, (column, index_column) in enumerate(levels.items()):
        df = unnest(df, column, index_column, keep_childless=depth > 0)
    return df


def unnest_map(df: DataFrame, column: str, key_column: str) -> DataFrame:
    """Explode a map of arrays into one row per array element, with the map key in ``key_column``."""
    other_columns = (quoted(name) for name in df.columns if name != column)
    return unnest(
        df.selectExpr(
            *other_columns,
            f"explode({quoted(column)}) AS ({quoted(key_column)}, _entries)",
        ),
        "_entries",
    )


def search_items(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Explode all labelled items of a VARIANT column, for the rows where any item matches a condition.

    Items come from ``extract_labelled_items`` and are numbered in ``item_no``. The condition is a
    SQL predicate on ``item``, such as "item.label = 'speed' AND item.number_value > 40".
    """
    items_df = with_columns_no_pushdown(
        df, **{column: extract_labelled_items(quoted(column))}
    )
    return unnest(
        items_df.filter(f"exists({quoted(column)}, item -> {condition})"),
        column,
        "item_no",
    )


def concat_struct_arrays(field_mappings: Mapping[str, Mapping[str, str]]) -> str:
    """Build an expression that concatenates struct arrays with different schemas, to explode them in one pass.

    Each array column has a mapping from the common field names to its source field names. The
    result is null only if all arrays are null.
    """
    aligned_arrays = (
        f"coalesce(transform({quoted(column)}, entry -> struct("
        + ", ".join(
            f"entry.{quoted(source_name)} AS {quoted(common_name)}"
            for common_name, source_name in mapping.items()
        )
        + ")), array())"
        for column, mapping in field_mappings.items()
    )
    any_not_null = " OR ".join(
        f"{quoted(column)} IS NOT NULL" for column in field_mappings
    )
    return f"CASE WHEN {any_not_null} THEN concat({', '.join(aligned_arrays)}) END"
