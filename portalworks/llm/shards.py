"""Directories of shard files written directly by tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names, and Spark commits a manifest listing the files from
successful attempts. Readers use the manifest, so retries never expose partial or duplicate files.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest"


def new_shard_name() -> str:
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create_shard(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random access, using a memory map on local file systems and range reads elsewhere."""
    filesystem, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def write_manifest(shards: DataFrame, uri: str) -> None:
    """Write the manifest, which triggers the shard-writing tasks. Fails if a manifest already exists."""
    shards.write.parquet(f"{uri}/{MANIFEST}")


def read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(f"{uri}/{MANIFEST}")


def distribute_shards(shards: DataFrame) -> DataFrame:
    """Repartition into as many partitions as shards, since Spark can't estimate the work behind a file name."""
    return shards.repartition(max(1, shards.count()))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop doesn't escape local paths, so they can't be parsed as URIs. It also uses the s3a scheme for S3.
    return fs.FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://"))
