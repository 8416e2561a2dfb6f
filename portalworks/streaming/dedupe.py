"""Streaming deduplication that tracks seen keys in Spark's state store.

Spark's built-in ``dropDuplicates`` keeps an arbitrary row per batch, sends all rows for a hot key to one
task and, with a watermark, silently drops late rows. Here only the keys go through the state store,
using an aggregation with a map-side combine. It emits a marker row for each key seen in an earlier
batch. Data rows bypass the state store and are dropped only when they match a marker or an
earlier row in the same batch. No batch reads the target table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.sql import quote_column_list, quoted
from portalworks.operators.dedupe import keep_first
from portalworks.session import clone_session
from portalworks.sinks.loads import Bookmarks, append
from portalworks.sinks.table import Table, Version
from portalworks.streaming.sinks import start_load

# Keep state in RocksDB on executor disks, and checkpoint only each batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Evicting expired keys can wait until the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# In a stream this is the micro-batch timestamp, which is the same for every row and stable across replays.
_BATCH_TIME_EXPR = "current_timestamp()"


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session configured for streams with large state. User settings take precedence."""
    return clone_session(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        },
    )


@dataclass(frozen=True)
class DeduplicatedStream:
    """A stream of data and marker rows (``arrivals``) and the function that deduplicates each batch (``fresh``)."""

    arrivals: DataFrame
    fresh: Callable[[DataFrame], DataFrame]

    def start(self, table: Table, **options: object) -> StreamingQuery:
        """Append the deduplicated rows to a table exactly once. Options are passed to ``start_load``."""

        def append_batch(
            table: Table, batch_df: DataFrame, bookmarks: Bookmarks
        ) -> Version:
            return append(table, self.fresh(batch_df), bookmarks=bookmarks)

        return start_load(
            self.arrivals, table, append_batch, output_mode="update", **options
        )

    def catch_up(self, table: Table) -> DataFrame:
        """Load all data that has arrived since the last run and return the table contents."""
        self.start(table).awaitTermination()
        return table.read_or_empty(self.fresh(self.arrivals))


def deduplicate_by_key(
    stream_df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DeduplicatedStream:
    """Keep the first row by ``order`` from the first batch that contains each key. State never expires."""
    key_state_df = summarise(
        with_columns(stream_df, _batch=_BATCH_TIME_EXPR),
        *key_columns,
        _is_known="min(_batch) != max(_batch)",
    )
    combined_df = with_columns(stream_df, _is_known="FALSE").unionByName(
        key_state_df.filter("_is_known"), allowMissingColumns=True
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            keep_first(batch_df, key_columns, ["NOT _is_known", *order])
            .filter("NOT _is_known")
            .drop("_is_known")
        )

    return DeduplicatedStream(combined_df, deduplicate_batch)


def deduplicate_within_delay(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    *,
    tick: str,
    delay: int,
    memory: timedelta,
    together: Sequence[str] = (),
) -> DeduplicatedStream:
    """Drop a row if an earlier row with the same key is within ``delay`` ticks of it.

    ``tick`` is an expression for a row's time in coarse integer units, such as days. Rows are ordered by
    batch, then by tick and ``order``, so input that arrives in that order gives the same result
    however it is batched. A null tick is treated as 0.

    ``memory`` is the state TTL: a key is evicted between one and two TTLs after it was last processed.
    The TTL uses processing time, so no row is ever late. A key's state holds one entry per
    tick per batch, regardless of its row count.

    A state store row costs far more than an entry, so keys with equal ``together`` expressions, which may
    reference only key columns, share one row. This does not affect results, but a batch reads and
    writes each group in full, so a group should be a bounded set of keys that tend to arrive together.
    """
    with_tick_df = with_columns(stream_df, _tick=f"coalesce(CAST({tick} AS BIGINT), 0)")
    ttl_seconds = round(memory.total_seconds())
    # Each batch falls into two sliding windows. It adds entries to the newer one and only reads the older one.
    state_window = F.window(
        "_batch", f"{2 * ttl_seconds} seconds", f"{ttl_seconds} seconds"
    )
    is_newer_window = (
        f"unix_seconds(_batch) - unix_seconds(_period.start) < {ttl_seconds}"
    )
    windowed_keys_df = (
        select_with_aliases(
            with_tick_df, *map(quoted, key_columns), "_tick", _batch=_BATCH_TIME_EXPR
        )
        .withWatermark("_batch", "0 seconds")
        .select("*", state_window.alias("_period"))
    )
    # Each entry stores its full key, so a hash collision only makes groups share a state row.
    group_state_df = summarise(
        with_columns(
            windowed_keys_df,
            _group=f"xxhash64({', '.join(together) or quote_column_list(key_columns)})",
        ),
        "_group",
        "_period",
        _seen=f"collect_set(IF({is_newer_window}, struct({quote_column_list(key_columns)}, _tick, unix_micros(_batch) AS _seen_at), NULL))",
    )
    prior_entries_expr = (
        f"filter(_seen, it -> it._seen_at != unix_micros({_BATCH_TIME_EXPR}))"
    )
    markers_df = select_with_aliases(
        group_state_df, f"inline({prior_entries_expr})", _is_known="TRUE"
    ).drop("_seen_at")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        # The window functions are safe from skew: each key is reduced to one data or marker row per tick.
        first_per_tick_df = keep_first(
            batch_df, [*key_columns, "_tick"], ["NOT _is_known", *order]
        )
        window_spec = (
            f"OVER (PARTITION BY {quote_column_list(key_columns)} ORDER BY _tick)"
        )
        next_known_tick = f"lead(IF(_is_known, _tick, NULL)) IGNORE NULLS {window_spec}"
        with_gap_df = with_columns(
            first_per_tick_df,
            _gap=f"least(_tick - lag(_tick) {window_spec}, {next_known_tick} - _tick)",
        )
        return with_gap_df.filter(
            f"NOT _is_known AND (_gap <= {delay}) IS NOT TRUE"
        ).drop("_tick", "_gap", "_is_known")

    return DeduplicatedStream(
        with_columns(with_tick_df, _is_known="FALSE").unionByName(
            markers_df, allowMissingColumns=True
        ),
        deduplicate_batch,
    )
