"""Column statistics. A value is missing if it is null, NaN or an empty string."""

from collections import defaultdict

from pyspark.sql import DataFrame, types

from portalworks.fields import declared_type
from portalworks.frames import with_columns, select_with_aliases, summarise, union_all
from portalworks.functions.sql import literal, quoted
from portalworks.functions.values import empty_to_null, nan_to_null


def _filled(column: types.StructField) -> str:
    """Build an expression for a column's value that can be grouped and sorted; null if the value is missing."""
    name = quoted(column.name)
    if isinstance(column.dataType, types.StringType):
        return empty_to_null(name)
    if isinstance(column.dataType, (types.DoubleType, types.FloatType)):
        return nan_to_null(name)
    return f"to_json({name})" if declared_type(column.dataType) == "json" else name


def _select_non_missing_values(df: DataFrame) -> DataFrame:
    """Select the ``_filled`` value of each column, aliased by position as ``_0``, ``_1`` and so on."""
    return df.selectExpr(
        *(f"{_filled(column)} AS _{index}" for index, column in enumerate(df.schema))
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute exact row_count, filled_count, distinct_count, missing_rate and is_constant per column.

    Columns of the same type are read and counted by value together. As a result, no part of a columnar
    file is read twice, no value is cast, and the plan has one scan per type regardless of table width.
    """
    values_df = _select_non_missing_values(df)
    columns_by_type = defaultdict(list)
    for index, column in enumerate(values_df.schema):
        columns_by_type[column.dataType].append(f"{index}, {column.name}")

    def count_by_value(stack_args: list[str]) -> DataFrame:
        unpivoted_df = values_df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
        )
        value_counts_df = summarise(unpivoted_df, "place", "value", copies="count(*)")
        return select_with_aliases(
            value_counts_df, "place", "copies", is_filled="value IS NOT NULL"
        )

    # Zero-count placeholders ensure that every column gets an output row even if the table is empty.
    positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders_df = select_with_aliases(
        positions_df, place="int(id)", copies="0L", is_filled="FALSE"
    )
    counts_df = summarise(
        union_all([*map(count_by_value, columns_by_type.values()), placeholders_df]),
        "place",
        row_count="sum(copies)",
        filled_count="sum(IF(is_filled, copies, 0))",
        distinct_count="count_if(is_filled)",
    ).selectExpr(
        f"get({literal(df.columns)}, place) AS column_name", "* EXCEPT (place)"
    )
    return with_columns(
        counts_df,
        missing_rate="1 - try_divide(filled_count, row_count)",
        is_constant="distinct_count <= 1",
    )


def approximate_profile(df: DataFrame, precision: int = 14) -> DataFrame:
    """Compute exact row_count, filled_count and is_constant, and estimate approx_distinct, per column.

    Uses a single scan, after which each task sends a HyperLogLog sketch of 2**precision buckets per
    column. The default precision has a standard error of 0.8%.
    """
    values_df = _select_non_missing_values(df)
    stats_exprs = ", ".join(
        f"""named_struct(
            'column_name', {literal(name)},
            'row_count', count(*),
            'filled_count', count(_{index}),
            'approx_distinct',
                hll_sketch_estimate(hll_sketch_agg(IF(_{index} IS NULL, NULL, xxhash64(_{index})), {precision})),
            'is_constant', min(_{index}) <=> max(_{index}))"""
        for index, name in enumerate(df.columns)
    )
    return summarise(values_df, columns=f"array({stats_exprs})").selectExpr(
        "inline_outer(columns)"
    )


def explode_non_missing_cells(records_df: DataFrame) -> DataFrame:
    """Explode map-typed records from many tables into resource_id, field_id and each non-missing value."""
    return records_df.selectExpr(
        "resource_id", "explode(record) AS (field_id, value)"
    ).filter("value != ''")


def count_records(records_df: DataFrame) -> DataFrame:
    """Compute ``row_count`` per resource_id."""
    return summarise(records_df, "resource_id", row_count="count(*)")


def count_field_values(records_df: DataFrame) -> DataFrame:
    """Compute ``filled_count`` and exact ``distinct_count`` per resource_id and field_id.

    Rows are first hash-partitioned by value, so even the largest table is spread across all tasks.
    """
    cells_df = explode_non_missing_cells(records_df)
    return summarise(
        cells_df,
        "resource_id",
        "field_id",
        filled_count="count(*)",
        distinct_count="count(DISTINCT value)",
    )


def compute_field_variation(records_df: DataFrame) -> DataFrame:
    """Compute ``filled_count`` and whether the non-missing values ``vary``, per resource_id and field_id.

    Much cheaper than ``count_field_values``: comparing the min and max hash shows whether values differ,
    so each task shuffles one row per column instead of its distinct values. The same pass counts each
    table's records, in a row with an empty field_id and ``is_field`` set to false.
    """
    entries_expr = "array_prepend(coalesce(map_entries(record), array()), struct('' AS key, 'record' AS value))"
    cells_df = records_df.selectExpr(
        "resource_id", f"posexplode({entries_expr}) AS (place, cell)"
    ).filter("cell.value != ''")
    return summarise(
        select_with_aliases(
            cells_df,
            "resource_id",
            is_field="place > 0",
            field_id="cell.key",
            digest="xxhash64(cell.value)",
        ),
        "resource_id",
        "is_field",
        "field_id",
        filled_count="count(*)",
        vary="min(digest) != max(digest)",
    )
