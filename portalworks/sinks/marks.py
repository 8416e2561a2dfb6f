"""High watermarks for incremental loads, read from Parquet footer statistics where possible."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, types

from portalworks.fields import declared_type
from portalworks.frames import summarise
from portalworks.functions.sql import quoted
from portalworks.operators.periods import high_water_mark
from portalworks.session import clone_session
from portalworks.sinks.table import Table

log = logging.getLogger(__name__)

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Footer statistics may truncate strings and omit NaN, so they are only trusted for these types.
_EXACT_STATS_TYPES = (types.IntegralType, types.DateType, types.TimestampNTZType)
_NO_STATISTICS_MESSAGE = "No min/max found"


def get_high_watermark(
    table: Table, column: str, partition_filter: str = "TRUE", default: object = None
) -> object:
    """Return the maximum of ``column`` in the partitions matching ``partition_filter``, or ``default`` if there is none.

    Integer, date and timestamp columns in Parquet use footer statistics, so no rows are read. Other columns
    fall back to a scan, as does a column with an all-null row group, which has no max statistic.
    """
    if not table.exists():
        return default
    df = table.read()
    if (query := build_footer_max_query(table, column, partition_filter)) is not None:
        try:
            [(watermark,)] = query.collect()
        except (Py4JJavaError, PySparkException) as error:
            if _NO_STATISTICS_MESSAGE not in str(error):
                raise
            log.info(
                "%s has a footer without a greatest %s, so its rows are scanned",
                table.root,
                column,
            )
        else:
            if watermark is not None and isinstance(
                df.schema[column].dataType, types.TimestampNTZType
            ):
                return datetime(1970, 1, 1) + timedelta(microseconds=watermark)
            return default if watermark is None else watermark
    return high_water_mark(df.filter(partition_filter), quoted(column), default)


def build_footer_max_query(
    table: Table, column: str, partition_filter: str = "TRUE"
) -> DataFrame | None:
    """Build the aggregate pushdown query for ``get_high_watermark``, or return None if footers cannot be used.

    Spark does not push down ``max`` on timestamps, so they are read as their underlying microsecond values.
    It also looks up footer statistics by schema position, which is wrong for any column after a nested one.
    """
    version = table.current()
    schema = types.StructType.fromJson(version.rows.schema)
    ordinal = schema.names.index(column)
    data_type = schema[column].dataType
    is_in_parquet_files = (
        version.format == "parquet"
        and version.rows.folders
        and column not in version.partition_by
    )
    has_reliable_ordinal = all(
        declared_type(preceding_field.dataType) != "json"
        for preceding_field in schema.fields[:ordinal]
    )
    if not (
        is_in_parquet_files
        and has_reliable_ordinal
        and isinstance(data_type, _EXACT_STATS_TYPES)
    ):
        return None
    if isinstance(data_type, types.TimestampNTZType):
        schema[column].dataType = types.LongType()
    pushdown_table = replace(
        table.described_by(version),
        spark=clone_session(table.spark, _AGGREGATE_PUSHDOWN_CONF),
    )
    df = pushdown_table.scan(replace(version.rows, schema=schema.jsonValue()))
    return summarise(df.filter(partition_filter), mark=f"max({quoted(column)})")
