"""Pivot name-value rows into columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from portalworks.frames import summarise
from portalworks.functions.sql import literal, quoted


def pivot_unique(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_column: str,
    value_column: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per group; ``columns`` maps each pivot value to its output column.

    If several rows match the same cell, it is left null and the group's ``has_duplicates`` is true.
    """
    conditions = {
        column: f"{quoted(pivot_column)} = {literal(pivot_value)}"
        for pivot_value, column in columns.items()
    }
    aggregations = {
        column: f"IF(count_if({condition}) = 1, max(IF({condition}, {quoted(value_column)}, NULL)), NULL)"
        for column, condition in conditions.items()
    }
    has_duplicates = " OR ".join(
        f"count_if({condition}) > 1" for condition in conditions.values()
    )
    return summarise(df, *group_by, **aggregations, has_duplicates=has_duplicates)
