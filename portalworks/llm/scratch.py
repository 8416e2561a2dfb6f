"""Materialize intermediate results as compressed Parquet tables in a scratch directory shared by all executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from portalworks.files import Folder, generate_unique_name
from portalworks.session import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The original value of that setting for each session, with one entry per active write as a reference count.
_active_writes: dict[SparkSession, list[str]] = {}
_active_writes_lock = Lock()
_current_scratch: ContextVar["Scratch | None"] = ContextVar("keeper", default=None)


class Scratch:
    """A new scratch directory for one operator's tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._uri = Folder(spark, scratch_folder(spark)).uri

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._uri)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. The query's shuffle files are deleted immediately."""
        path = f"{self._uri}/{generate_unique_name()}"
        with freeing_shuffles(self._spark):
            rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that outlives the call, because a lazy result still reads from it."""
    return (_current_scratch.get() or Scratch(rows.sparkSession)).table(rows)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables that ``stored`` created in the block. Results that read them must be saved first."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes. The last thread to exit restores the setting."""
    with _active_writes_lock:
        saved_values = _active_writes.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
