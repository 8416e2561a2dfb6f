"""Compute the differences between two versions of a table.

Most rows are usually unchanged, so a hash tree narrows the search before any rows are compared. Rows
are bucketed by hash prefix, and each bucket's fingerprint is compared across the two sides.
Fingerprints are partially aggregated before the shuffle. Only mismatched buckets are examined further,
and only the remaining candidate rows are shuffled and compared by value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, types

from portalworks.fields import declared_type
from portalworks.frames import (
    with_columns,
    create_report_df,
    select_with_aliases,
    summarise,
)
from portalworks.functions.sql import literal, quote_column_list, quoted
from portalworks.operators.fingerprint import seeded_hash
from portalworks.operators.joins import prefilter_by_keys
from portalworks.session import checkpoint_with_metrics

# Length in bits of the hash prefix that identifies a row's bucket at each level of the tree.
LEVEL_BITS = (14, 64)
# Up to these row counts (in total or per differing bucket), comparing directly is cheaper than another scan.
FEW_ROWS, FEW_ROWS_PER_BUCKET = 100_000, 4

FINDING_SCHEMA = (
    "finding STRING, column_name STRING, stored_count BIGINT, incoming_count BIGINT"
)
_RESERVED_COLUMNS = (
    "finding",
    "column_name",
    "stored_count",
    "incoming_count",
    "_sign",
    "_bucket",
)
_BUCKET_BYTES = 72


@dataclass(frozen=True)
class TableComparison:
    """Schema and row differences between an incoming table and a stored one.

    ``rows`` holds each distinct row, over the shared columns, whose ``stored_count`` and
    ``incoming_count`` differ. Columns that collide with a reserved name get the suffix '_value'.
    """

    stored_count: int
    incoming_count: int
    added: Sequence[str]
    removed: Sequence[str]
    retyped: Sequence[str]
    rows_differ: bool
    rows: DataFrame

    @property
    def needs_update(self) -> bool:
        return bool(self.added or self.removed or self.retyped or self.rows_differ)

    def findings(self) -> DataFrame:
        """Return one row per ``finding``: 'row_count' (always), 'column_added', '_removed', '_retyped' or 'row'."""
        row_counts = {
            "finding": "row_count",
            "stored_count": self.stored_count,
            "incoming_count": self.incoming_count,
        }
        changes = {
            "column_added": self.added,
            "column_removed": self.removed,
            "column_retyped": self.retyped,
        }
        schema_findings = [
            {"finding": kind, "column_name": name}
            for kind, names in changes.items()
            for name in names
        ]
        summary = create_report_df(
            self.rows.sparkSession, [row_counts, *schema_findings], FINDING_SCHEMA
        )
        return summary.unionByName(
            with_columns(self.rows, finding="'row'"), allowMissingColumns=True
        )


def compare_tables(stored: DataFrame, incoming: DataFrame) -> TableComparison:
    """Compare two tables by schema, row count and row contents, including duplicates.

    The order of rows, columns and map entries is ignored, and comparisons are null-safe. Nested columns
    and columns whose type changed are compared as strings. Both inputs must be deterministic across scans.
    """
    stored_types = dict(stored.dtypes)
    incoming_types = dict(incoming.dtypes)
    shared = [name for name in incoming_types if name in stored_types]
    retyped = [name for name in shared if stored_types[name] != incoming_types[name]]
    normalised = [
        _normalise_for_comparison(df, shared, retyped) for df in (stored, incoming)
    ]
    candidates, metrics = _filter_to_differing_buckets(_union_with_sign(*normalised))
    count_aggs = {
        "stored_count": "count_if(_sign < 0)",
        "incoming_count": "count_if(_sign > 0)",
    }
    row_counts = summarise(candidates, *normalised[0].columns, **count_aggs)
    return TableComparison(
        stored_count=metrics["stored"],
        incoming_count=metrics["incoming"],
        added=[name for name in incoming_types if name not in stored_types],
        removed=[name for name in stored_types if name not in incoming_types],
        retyped=retyped,
        rows_differ=metrics["buckets"] > 0,
        rows=row_counts.filter("stored_count != incoming_count"),
    )


def row_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs, with ``change`` and ``copies`` columns."""
    deltas = summarise(
        _filter_to_differing_buckets(_union_with_sign(old, new))[0],
        *new.columns,
        _net="sum(_sign)",
    ).filter("_net != 0")
    return select_with_aliases(
        deltas,
        *map(quoted, new.columns),
        change="IF(_net > 0, 'added', 'removed')",
        copies="abs(_net)",
    )


def keyed_diff(
    old: DataFrame, new: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the keys that were added, removed or changed, with ``change`` and ``changed_columns`` columns.

    For duplicate keys on either side, the row with the greatest ``order`` value is used; that column is
    not itself compared. Row digests are compared first, so full rows are shuffled only for keys that
    differ. Both inputs must be deterministic across scans.
    """
    value_columns = [name for name in new.columns if name not in (*key, order)]

    def find_changed_keys(rows: DataFrame, value_expr: str) -> DataFrame:
        # Break ties by digest so that both comparison passes select the same row.
        latest = {
            side: f"max_by({value_expr}, IF(_sign = {sign}, struct({quoted(order)}, _digest), NULL))"
            for side, sign in (("_old", -1), ("_new", 1))
        }
        return summarise(rows, *key, **latest).filter("NOT _old <=> _new")

    signed = _union_with_sign(old, new)
    bucket, digest = (
        seeded_hash((signed.schema[name] for name in names), 0)
        for names in (key, value_columns)
    )
    rows = with_columns(signed, _bucket=bucket, _digest=digest)
    changed_buckets, metrics = checkpoint_with_metrics(
        select_with_aliases(find_changed_keys(rows, "_digest"), _bucket=bucket),
        keys="count(*)",
    )
    changed_names = ", ".join(
        f"IF(_old.{quoted(c)} <=> _new.{quoted(c)}, NULL, {literal(c)})"
        for c in value_columns
    )
    return select_with_aliases(
        find_changed_keys(
            _filter_to_buckets(rows, changed_buckets, metrics["keys"]),
            f"struct({quote_column_list(value_columns)})",
        ),
        *map(quoted, key),
        change="CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END",
        changed_columns=f"IF(_old IS NULL OR _new IS NULL, NULL, concat_ws(',', array({changed_names})))",
    )


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.selectExpr("*", "-1 AS _sign").unionByName(
        new.selectExpr("*", "1 AS _sign")
    )


def _normalise_for_comparison(
    rows: DataFrame, names: Sequence[str], retyped: Sequence[str]
) -> DataFrame:
    def normalise_column(name: str) -> str:
        if declared_type(rows.schema[name].dataType) == "json":
            return f"to_json({_sort_map_entries(quoted(name), rows.schema[name].dataType)})"
        return f"CAST({quoted(name)} AS STRING)" if name in retyped else quoted(name)

    return select_with_aliases(
        rows,
        **{
            (
                f"{name}_value" if name.lower() in _RESERVED_COLUMNS else name
            ): normalise_column(name)
            for name in names
        },
    )


def _sort_map_entries(value: str, kind: types.DataType) -> str:
    """Build an expression that recursively sorts the entries of every map in ``value`` by key."""
    if isinstance(kind, types.MapType):
        entries = f"map_entries(transform_values({value}, (key, it) -> {_sort_map_entries('it', kind.valueType)}))"
        return f"map_from_entries(array_sort({entries}, (a, b) -> int(a.key > b.key) - int(a.key < b.key)))"
    if isinstance(kind, types.ArrayType):
        return f"transform({value}, it -> {_sort_map_entries('it', kind.elementType)})"
    if isinstance(kind, types.StructType):
        fields = (
            f"{literal(f.name)}, {_sort_map_entries(f'{value}.{quoted(f.name)}', f.dataType)}"
            for f in kind
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return value


def _filter_to_buckets(rows: DataFrame, buckets: DataFrame, count: int) -> DataFrame:
    return prefilter_by_keys(rows, buckets, ["_bucket"], (count, count * _BUCKET_BYTES))


def _filter_to_differing_buckets(signed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows that may differ, plus top-level metrics: row counts per side and the differing bucket count."""
    columns = [column for column in signed.schema if column.name != "_sign"]
    rows, level_metrics = signed, []
    for bits in LEVEL_BITS:
        rows = with_columns(
            rows, _bucket=f"shiftrightunsigned({seeded_hash(columns, 0)}, {64 - bits})"
        )
        buckets = summarise(
            rows,
            "_bucket",
            stored="count_if(_sign < 0)",
            incoming="count_if(_sign > 0)",
            differs=f"sum(_sign) != 0 OR sum(_sign * CAST({seeded_hash(columns, 1)} AS DECIMAL(20, 0))) != 0",
        )
        count_exprs = {
            "stored": "stored",
            "incoming": "incoming",
            "suspects": "IF(differs, stored + incoming, 0)",
        }
        buckets, metrics = checkpoint_with_metrics(
            buckets.filter("differs") if level_metrics else buckets,
            buckets="count_if(differs)",
            **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()},
        )
        level_metrics.append(metrics)
        if not metrics["buckets"]:
            return signed.limit(0), level_metrics[0]
        rows = _filter_to_buckets(rows, buckets.filter("differs"), metrics["buckets"])
        if metrics["suspects"] <= max(
            FEW_ROWS, FEW_ROWS_PER_BUCKET * metrics["buckets"]
        ):
            break
    return rows.drop("_bucket"), level_metrics[0]
