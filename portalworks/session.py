"""Helpers for Spark session setup, checkpointing and running actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Without this, Spark fails to parse JSON objects with duplicate keys.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Formatted plans and Python call sites are unused with the UI disabled, and both slow down planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, which casting a wide table would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cap the listing tasks: by default Spark starts one per directory, and each download has its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ALLOW_DUPLICATE_KEYS_CONF,
}


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("portalworks").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same config plus overrides, so the overrides don't affect concurrent queries."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(conf_overrides)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave it unset. It then gets a temporary
    folder that lasts as long as the process.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="portalworks-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/portalworks-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, object]]:
    """Checkpoint ``rows`` and return the result with named SQL aggregates computed in the same pass."""
    observation = Observation()
    rows = checkpointed(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
    )
    return rows, observation.get


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [_submit_action(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


def prefetch_actions(
    spark: SparkSession, actions: Iterable[Callable[[], object]], at_once: int = 4
) -> Iterator[Future]:
    """Submit independent Spark actions in batches of ``at_once`` and yield their futures in order."""
    with ThreadPoolExecutor(at_once) as pool:
        for batch in batched(actions, at_once):
            yield from [_submit_action(pool, spark, action) for action in batch]


def _submit_action(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], object]
) -> Future:
    """Submit an action to the pool, propagating the caller's job group and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
