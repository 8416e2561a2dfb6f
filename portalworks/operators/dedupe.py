"""Deduplicate rows by key.

These operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a hot key with a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalworks.frames import with_columns, summarise
from portalworks.functions.sql import quote_column_list, quoted
from portalworks.operators.quarantine import PROBLEMS, drop_position_columns


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the first row for each key, sorted by the ``order`` expressions with nulls first.

    If ``count_as`` is given, add a column of that name with the number of input rows per key.
    """
    return _deduplicate("min_by", df, key, order, count_as)


def keep_last(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Like ``keep_first``, but return the last row for each key."""
    return _deduplicate("max_by", df, key, order, count_as)


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    count_agg = {count_as: "count(*)"} if count_as else {}
    row_agg = f"{agg_func}(struct({quote_column_list(value_columns)}), struct({', '.join(order)}))"
    columns = (
        quoted(name) if name in key else f"_row.{quoted(name)}" for name in df.columns
    )
    return summarise(df, *key, _row=row_agg, **count_agg).selectExpr(
        *columns, *map(quoted, count_agg)
    )


def deduplicate_valid_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Keep the last valid row for each key by the ``order`` expressions, breaking ties by ``position``.

    The ``position`` columns are dropped. Rows with problems pass through, with only exact duplicates removed.
    """
    row_digest = f"md5(to_json(struct({quote_column_list(df.columns)})))"
    invalid_row_key = (
        f"IF({PROBLEMS} IS NULL, '', {row_digest})" if PROBLEMS in df.columns else "''"
    )
    deduplicated = keep_last(
        with_columns(df, _apart=invalid_row_key),
        [*key, "_apart"],
        [*order, *map(quoted, position)],
    )
    return drop_position_columns(deduplicated.drop("_apart"), *position)
