"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portalworks.llm.arrays import chunk_offsets
from portalworks.shipping import ship_package

# Keep batches small: intermediate arrays take tens of times the memory of the input text.
SLICE_BYTES = 2 << 20

type Columns = Mapping[str, object]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches of about ``limit`` bytes."""
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(chunk_offsets(row_sizes, limit)):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields any number of batches as name-to-column mappings."""
    schema, to_table = _make_arrow_converter(df, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from to_table(columns).to_batches()
        # Python workers are reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``limit`` bytes."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, limit)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must choose keys that bound the group size."""
    schema, to_table = _make_arrow_converter(df, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames on ``key`` and apply ``func`` to each pair of groups."""
    schema, to_table = _make_arrow_converter(left, schema)
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(lambda a, b: to_table(func(a, b)), schema)
    )


def _make_arrow_converter(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.Table]]:
    ship_package(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    return schema, lambda columns: (
        pa.table(dict(columns), arrow_schema) if columns else arrow_schema.empty_table()
    )
