"""Exactly-once streaming writes to a table.

Each micro-batch goes through a regular batch load, and its batch ID is committed in the same table
version as its data and quarantined rows. A batch that Spark replays after a restart is therefore
detected and skipped. The stream's checkpoint is stored in the table's directory, so the two
stay in sync.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from portalworks.sinks.loads import append, compact
from portalworks.sinks.merges import upsert
from portalworks.sinks.table import Table

BatchLoader = Callable[..., object]


def start_load(
    stream_df: DataFrame,
    table: Table,
    load: BatchLoader = append,
    *,
    name: str = "stream",
    every: str | None = None,
    check: Callable[[], None] = lambda: None,
    output_mode: str = "append",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``load(table, batch_df, bookmarks=...)`` for each micro-batch.

    With a trigger interval in ``every``, such as '5 minutes', it runs until stopped. Otherwise it ends after
    processing all available data. Streams that write to one table in turn need distinct names. ``check`` runs
    before each batch is loaded; if it raises, the query stops and a restart retries that batch. A running
    stream is its table's only writer, so it can also compact the table every ``compact_every`` batches.
    """
    bookmark_key = f"{name}_batch"
    if bookmark_key in table.current().bookmarks and not table.folder.exists(
        f"checkpoints/{name}"
    ):
        raise RuntimeError(
            f"{table.root} has lost the checkpoint of {name!r}, so what is new cannot be told"
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().bookmarks.get(bookmark_key, -1):
            check()
            load(table, batch_df, bookmarks={bookmark_key: batch_id})
            if compact_every and (batch_id + 1) % compact_every == 0:
                compact(table)
        else:
            # Upstream stateful operators must still process a replayed batch so their state matches the table.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(load_batch)
    writer = writer.options(checkpointLocation=f"{table.root}/checkpoints/{name}")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def catch_up(
    stream_df: DataFrame, table: Table, load: BatchLoader = append
) -> DataFrame:
    """Load all data that has arrived since the last run and return the table contents."""
    start_load(stream_df, table, load).awaitTermination()
    return table.read_or_empty(stream_df)


def make_upsert_loader(order: Sequence[str]) -> BatchLoader:
    """Return a loader that upserts each batch on the table's key, keeping the greatest row by ``order``."""
    return partial(upsert, order=order)
