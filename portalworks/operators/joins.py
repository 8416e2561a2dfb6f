"""Skew-tolerant equi-joins.

A side is broadcast only if its measured size is small; otherwise adaptive query execution splits
skewed partitions at run time. Null keys never match.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import with_columns, summarise
from portalworks.functions.sql import quote_column_list, quoted
from portalworks.operators.bloom import bloom_filter_rows
from portalworks.session import checkpointed, run_in_parallel, checkpoint_with_metrics

BROADCAST_KEY_BYTES = 64 << 20
PAIRS_PER_TASK = 4_000_000
# Up to this many matches per row, splitting a join by input size also balances its output well enough.
_MAX_UNSALTED_KEY_ROWS = 32
_MAX_GRID_TASKS = 100_000
_ROW_OVERHEAD_BYTES = 64
_ROUTE_COLUMN = "_route"


def key_bytes(key: Sequence[str]) -> str:
    """Build an aggregate expression that estimates the broadcast size of the key columns in bytes."""
    lengths = " + ".join(
        f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)" for name in key
    )
    return f"coalesce(sum({lengths} + {_ROW_OVERHEAD_BYTES}), 0)"


def broadcast_if_within_limit(keys: DataFrame, measured_bytes: int) -> DataFrame:
    return F.broadcast(keys) if measured_bytes <= BROADCAST_KEY_BYTES else keys


def would_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prefilter_by_keys(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    key_stats: tuple[int, int] | None = None,
) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``other``, to reduce expensive work ahead of a join.

    Rows are filtered without a shuffle: by a broadcast semi join if the keys are small enough, otherwise
    by a Bloom filter. ``key_stats`` is the key count and ``key_bytes`` size, if already known.
    """
    key_count, size_bytes = (
        key_stats or summarise(other, keys="count(*)", size=key_bytes(on)).first()
    )
    if size_bytes > BROADCAST_KEY_BYTES:
        return bloom_filter_rows(rows, other, on, key_count)
    return rows.join(
        F.broadcast(other.selectExpr(*map(quoted, on))), list(on), "left_semi"
    )


def join_with_prefilter(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], key_stats: tuple[int, int]
) -> DataFrame:
    """Run a selective inner join on large rows. ``key_stats`` is the row count and byte size of ``wanted``.

    ``wanted`` is broadcast if it is small; otherwise most unmatched rows are dropped before the shuffle.
    """
    if key_stats[1] <= BROADCAST_KEY_BYTES:
        return rows.join(F.broadcast(wanted), list(on))
    return prefilter_by_keys(rows, wanted, on, key_stats).join(wanted, list(on))


def join_aggregated(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that is already aggregated by the join key.

    Spark would reuse the aggregate's partitioning, but it only splits a skewed partition if both sides
    come directly from a shuffle. Adding the key's hash to the join key forces a cheap extra shuffle
    of ``summary``, so that a hot key's rows can be spread across tasks.
    """
    key_hash = f"hash({quote_column_list(on)}) AS {_ROUTE_COLUMN}"
    if [rows.schema[name].dataType for name in on] != [
        summary.schema[name].dataType for name in on
    ]:
        raise TypeError(
            f"The join columns {', '.join(on)} must have the same types on both sides"
        )
    return (
        rows.selectExpr("*", key_hash)
        .join(summary.selectExpr("*", key_hash), [*on, _ROUTE_COLUMN], how)
        .drop(_ROUTE_COLUMN)
    )


def _distinct_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.selectExpr(*map(quoted, on)).distinct()


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return join_aggregated(rows, _distinct_keys(other, on), on, "left_semi")


def unmatched(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other`` (left anti join)."""
    return join_aggregated(rows, _distinct_keys(other, on), on, "left_anti")


def broadcast_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like ``unmatched``, but avoid shuffling large rows when the keys are small enough to broadcast."""
    if summarise(other, size=key_bytes(on)).first().size > BROADCAST_KEY_BYTES:
        return unmatched(rows, other, on)
    return rows.join(
        F.broadcast(other.selectExpr(*map(quoted, on))), list(on), "left_anti"
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key occurs in ``other``, without duplicating rows."""
    flagged_keys = _distinct_keys(other, on).selectExpr("*", f"TRUE AS {quoted(name)}")
    return with_columns(
        join_aggregated(rows, flagged_keys, on),
        **{name: f"coalesce({quoted(name)}, FALSE)"},
    )


def salted_grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left many-to-many join, salting keys that are heavily skewed on both sides.

    Spark splits a join by input size, so a key with 100,000 rows per side yields ten billion rows in one
    task. Each such key is salted into a grid with about ``PAIRS_PER_TASK`` pairs per cell. Left rows are
    replicated across one grid row and right rows across one grid column, so each pair is joined exactly once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A join on a grid is inner or left, not {how}")
    hot_keys = summarise(
        right.dropna(subset=list(map(quoted, on))), *on, _right="count(*)"
    )
    hot_keys = hot_keys.filter(f"_right > {_MAX_UNSALTED_KEY_ROWS}")
    if hot_keys.isEmpty():
        return left.join(right, list(on), how)
    # Salts come from row position to separate duplicate rows; only a checkpoint keeps that stable on retry.
    left = checkpointed(left)
    key_counts = with_columns(
        summarise(left, *on, _left="count(*)").join(hot_keys, list(on)),
        _pairs="double(_left) * _right",
    )
    cell_side = math.isqrt(PAIRS_PER_TASK)
    # Square cells minimise replication. If one side has too few rows for that, the cell takes more of the other.
    with_grid_rows = with_columns(
        key_counts,
        _lines=f"ceil(_left / ({PAIRS_PER_TASK} DIV least(_right, {cell_side})))",
    )
    grids, metrics = checkpoint_with_metrics(
        with_columns(
            with_grid_rows,
            _columns=f"ceil(_right / ({PAIRS_PER_TASK} DIV ceil(_left / _lines)))",
        ),
        size=key_bytes(on),
        pairs="coalesce(sum(_pairs), 0)",
    )
    if metrics["pairs"] <= PAIRS_PER_TASK:
        return left.join(right, list(on), how)
    grids = grids.filter("_lines * _columns > 1").selectExpr(
        *map(quoted, on), "_lines", "_columns"
    )
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = shuffle_partitions + min(
        math.ceil(metrics["pairs"] / PAIRS_PER_TASK), _MAX_GRID_TASKS
    )

    def replicate_to_cells(rows: DataFrame, cells_expr: str) -> DataFrame:
        salted = with_columns(
            rows,
            _place="monotonically_increasing_id() + xxhash64(spark_partition_id()) DIV 2",
        )
        with_grid = salted.join(
            broadcast_if_within_limit(grids, metrics["size"]), list(on), "left"
        )
        replicated = with_grid.selectExpr(
            *map(quoted, rows.columns),
            f"explode(coalesce({cells_expr}, array(-1L))) AS _cell",
        )
        # An explicit partition count stops Spark from coalescing these small partitions.
        return replicated.repartition(n_partitions, *map(quoted, on), "_cell")

    salted_left = replicate_to_cells(
        left,
        "transform(sequence(0, _columns - 1), it -> pmod(_place, _lines) * _columns + it)",
    )
    salted_right = replicate_to_cells(
        checkpointed(right),
        "transform(sequence(0, _lines - 1), it -> it * _columns + pmod(_place, _columns))",
    )
    joined = salted_left.join(
        with_columns(salted_right, _is_pair="TRUE"), [*on, "_cell"], how
    )
    # A salted key always has matches, so drop the unmatched rows from cells with no right-side rows.
    return joined.filter("_is_pair OR _cell < 0").drop("_cell", "_is_pair")


def join_with_overrides(
    rows: DataFrame, overrides: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join where columns of ``overrides`` replace same-named columns of ``rows``, even when null."""
    override_columns = set(overrides.columns) - set(on)
    return salted_grid_join(rows.drop(*override_columns), overrides, on)


def join_facts_with_goals(
    facts: DataFrame, goals: DataFrame, on: Sequence[str], owners: DataFrame
) -> DataFrame:
    """Join facts to their goals, and include goals that have no matching fact yet.

    Unmatched goals take their descriptive columns from ``owners``, joined on the key columns that
    ``owners`` has. This uses a left join plus an anti join because Spark cannot split skewed keys
    in a full outer join.
    """
    owner_key = [name for name in on if name in owners.columns]
    facts_with_goals, unmatched_goals = run_in_parallel(
        facts.sparkSession,
        lambda: salted_grid_join(facts, goals, on, "left"),
        lambda: salted_grid_join(
            unmatched(goals, facts, on), owners, owner_key, "left"
        ),
    )
    return facts_with_goals.unionByName(unmatched_goals, allowMissingColumns=True)
