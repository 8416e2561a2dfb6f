"""Executor-side reads and writes of text files spread over a very large number of folders.

Spark's built-in writer commits folders sequentially on the driver, and its reader collects the full
file listing there. This module avoids both driver bottlenecks. Tasks access storage through PyArrow,
so file systems that only Hadoop can reach still fall back to Spark.
"""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from portalworks.files import Folder, resolve_arrow_path
from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.session import checkpointed
from portalworks.shipping import ship_package

# A task emits a record batch once its buffered file contents reach this size.
BATCH_BYTES = 4 << 20
# Stop Hadoop from writing a hidden checksum file next to each file on a mounted file system.
_NO_CHECKSUM_FILES_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def is_visible_to_arrow(root: Folder) -> bool:
    """Return whether PyArrow, using its own configuration and credentials, can access a directory created by Hadoop."""
    try:
        filesystem, path = resolve_arrow_path(root.uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def write_folders(
    lines_df: DataFrame, partition_by: str | Sequence[str], root: Folder, name: str
) -> DataFrame:
    """Write each ``line`` to ``<name>/<column>=<value>`` under an existing root, one file per folder and Spark partition.

    Each ``partition_by`` column adds a folder level. A folder's lines must be contiguous within each Spark partition,
    and values must not need path escaping. Files appear one by one, so do not expose them to readers until this returns.
    Returns one or more rows per ``folder`` (relative to ``name``), whose ``lines`` sum to the number of lines written.
    """
    partition_by = (
        [partition_by] if isinstance(partition_by, str) else list(partition_by)
    )
    folder_expr = " || '/' || ".join(
        f"concat('{column}=', {column})" for column in partition_by
    )
    if not is_visible_to_arrow(root):
        lines_df = checkpointed(lines_df.select(*partition_by, "line"))
        # Spark would re-sort by the partition columns alone if the ordering were unknown or any of them were nullable.
        partition_exprs = {
            column: f"coalesce(string({column}), '')" for column in partition_by
        }
        sorted_df = with_columns(
            lines_df, _place="monotonically_increasing_id()", **partition_exprs
        ).sortWithinPartitions(*partition_by, "_place")
        sorted_df.drop("_place").write.options(**_NO_CHECKSUM_FILES_CONF).partitionBy(
            *partition_by
        ).text(f"{root.path}/{name}")
        return summarise(
            with_columns(lines_df, folder=folder_expr), "folder", lines="count(*)"
        )
    ship_package(lines_df.sparkSession.sparkContext)
    encoded_df = select_with_aliases(
        lines_df, folder=folder_expr, line=r"binary(concat(line, '\n'))"
    )
    line_counts_df = encoded_df.mapInArrow(
        partial(_write_files, f"{root.uri}/{name}"), "folder STRING, lines BIGINT"
    )
    return checkpointed(line_counts_df)


def read_folders(
    folders_df: DataFrame, root: Folder, is_small: str = "FALSE"
) -> DataFrame:
    """Expand each row to one row per file in its ``folder``, with the file's ``text``. ``root`` must pass ``is_visible_to_arrow``.

    Folders matching the ``is_small`` predicate are listed and read in the same task. Files in other folders
    are repartitioned after listing, so that they are read in parallel.
    """
    spark, uri = folders_df.sparkSession, root.uri
    ship_package(spark.sparkContext)
    # An explicit partition count stops AQE from coalescing these small partitions.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    small_df, large_df = (
        folders_df.filter(f"({is_small}) IS {truth_value}").repartition(
            num_partitions, "folder"
        )
        for truth_value in ("TRUE", "NOT TRUE")
    )
    listing_schema = StructType(list(folders_df.schema)).add("path", "string")
    output_schema = StructType(list(listing_schema)).add("text", "binary")
    small_contents_df = small_df.mapInArrow(
        lambda batches: _read_files(uri, _list_files(uri, batches)), output_schema
    )
    large_listing_df = large_df.mapInArrow(partial(_list_files, uri), listing_schema)
    large_contents_df = large_listing_df.repartition(num_partitions, "path").mapInArrow(
        partial(_read_files, uri), output_schema
    )
    return with_columns(small_contents_df.union(large_contents_df), text="string(text)")


def _write_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file under a temporary name and rename it once complete. Task retries reuse the same final name."""
    filesystem, root = resolve_arrow_path(uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.txt"
    temp_name = f".{uuid.uuid4().hex}.draft"
    line_counts = Counter()
    for folder, chunks in groupby(_join_lines_by_folder(batches), itemgetter(0)):
        filesystem.create_dir(f"{root}/{folder}")
        with filesystem.open_output_stream(
            f"{root}/{folder}/{temp_name}", compression=None
        ) as file:
            for _, chunk, line_count in chunks:
                file.write(chunk)
                line_counts[folder] += line_count
        filesystem.move(f"{root}/{folder}/{temp_name}", f"{root}/{folder}/{file_name}")
    if line_counts:
        yield pa.record_batch(
            {"folder": list(line_counts), "lines": list(line_counts.values())}
        )


def _join_lines_by_folder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, int]]:
    """Yield (folder, concatenated lines, line count) for each run of same-folder rows in each batch."""
    for batch in batches:
        folder_runs = pc.run_end_encode(batch["folder"])
        grouped_lines = pa.ListArray.from_arrays(
            [0, *folder_runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(grouped_lines, pa.scalar(b"", batch["line"].type))
        yield from zip(
            folder_runs.values.to_pylist(),
            chunks.to_pylist(),
            grouped_lines.value_lengths().to_pylist(),
        )


def _list_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(uri)
    for batch in batches:
        row_indices, paths = [], []
        for row_index, folder in enumerate(batch["folder"].to_pylist()):
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            ):
                if entry.is_file and not entry.base_name.startswith((".", "_")):
                    row_indices.append(row_index)
                    paths.append(entry.path)
        yield batch.take(pa.array(row_indices, pa.int32())).append_column(
            "path", pa.array(paths, batch["folder"].type)
        )


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_arrow_path(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with filesystem.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "text", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
