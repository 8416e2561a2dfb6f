"""Top-N selection and row numbering for reports."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portalworks.frames import summarise
from portalworks.functions.sql import literal, quoted
from portalworks.session import checkpointed


def top_n(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias(output_column), "*")
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str = "position"
) -> DataFrame:
    """Number all rows consecutively from 1.

    An unpartitioned window would sort in a single task. Instead, each task sorts and counts one range
    partition, and only those counts are collected to compute each partition's starting offset.
    """
    sorted_df = checkpointed(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        summarise(sorted_df, "_range", first_id="min(_id)", size="count(*)").collect()
    )
    start_numbers = accumulate(
        (partition.size for partition in partition_stats), initial=1
    )
    offsets = {
        partition["_range"]: start - partition.first_id
        for partition, start in zip(partition_stats, start_numbers)
    }
    offsets_expr = literal(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.selectExpr(
        f"_id + {offsets_expr}[_range] AS {quoted(output_column)}",
        *map(quoted, df.columns),
    )
