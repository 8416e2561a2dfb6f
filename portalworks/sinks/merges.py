"""Upsert rows into a table by key.

The target table is partitioned by a hash bucket of the key. A merge reads only the buckets that contain
incoming keys, and rewrites only those in which a row actually changes. Because hashing spreads keys across
buckets, this saves work only while a batch changes fewer keys than there are buckets.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from portalworks.frames import with_columns, select_with_aliases, summarise
from portalworks.functions.sql import is_in, quote_column_list
from portalworks.operators.dedupe import deduplicate_valid_rows, keep_last
from portalworks.operators.fingerprint import row_hash
from portalworks.operators.joins import broadcast_if_within_limit, key_bytes
from portalworks.operators.periods import filter_by_delivery_date
from portalworks.operators.quarantine import PROBLEMS, filter_valid_rows
from portalworks.operators.redeclare import fail_on_invalid_rows, migrate_schema
from portalworks.session import prefetch_actions
from portalworks.sinks.loads import (
    Bookmarks,
    commit_incremental_load,
    align_to_stored_schema,
    matches_schema_and_key,
    loading,
    split_partitions,
)
from portalworks.sinks.table import (
    BUCKET_COLUMN,
    Content,
    LoadBatch,
    Table,
    Version,
    checkpoint_and_profile,
    key_bucket_expr,
)

# Each bucket is rewritten by one task. Exceeding this size doubles the bucket count, which requires a full rewrite.
ROWS_PER_BUCKET = 2_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 1 << 15


def upsert(
    table: Table,
    rows: DataFrame,
    order: Sequence[str] = (),
    position: Sequence[str] = (),
    *,
    bookmarks: Bookmarks = None,
    redeclare: bool = False,
) -> Version:
    """Update existing keys and insert new ones, creating the table if needed. Rows are never deleted.

    For each key, the row that ranks highest by the ``order`` expressions is kept, so stale or replayed
    batches have no effect. On a tie, an incoming row takes precedence over the stored one; ties between
    incoming rows go to the last by the ``position`` columns, which are then dropped. A batch that changes
    no rows and has the same rejects as the previous one is logged as 'unchanged' and writes no data.

    A schema or key mismatch fails the load. With ``redeclare``, stored rows are instead migrated to the
    table's fields by ``migrate_schema``, and the load fails only if a retained row violates the new definition.
    """
    return _merge(
        table,
        partial(_deduplicate_incoming, table, rows, order, position),
        order,
        bookmarks,
        redeclare,
    )


def upsert_days(
    table: Table,
    rows: DataFrame,
    day_column: str,
    days: Sequence[date],
    order: Sequence[str],
) -> None:
    """Upsert each day's rows as a separate run, bookmarking the day for ``get_pending_days``.

    Deduplicating a day's rows doesn't depend on the table's state, so it runs while earlier days are merged.
    """
    dedupe_actions = (
        partial(
            _deduplicate_incoming,
            table,
            filter_by_delivery_date(rows, day_column, day),
            order,
            (),
        )
        for day in days
    )
    for future, day in zip(prefetch_actions(table.spark, dedupe_actions), days):
        _merge(table, future.result, order, {day_column: day})


def _deduplicate_incoming(
    table: Table, rows: DataFrame, order: Sequence[str], position: Sequence[str]
) -> tuple[DataFrame, LoadBatch]:
    """Deduplicate by key and checkpoint. The ``slots`` metric identifies the affected buckets for any bucket count."""
    slots_expr = f"to_json(collect_set({key_bucket_expr(table.key, MOST_BUCKETS)}))"
    return checkpoint_and_profile(
        deduplicate_valid_rows(rows, table.key, order, position),
        {"key_bytes": key_bytes(table.key), "slots": slots_expr},
    )


def _merge(
    table: Table,
    get_incoming: Callable[[], tuple],
    order: Sequence[str],
    bookmarks: Bookmarks,
    redeclare: bool = False,
) -> Version:
    if not table.key:
        raise ValueError(f"{table.root} needs a key to be upserted")
    with loading(table) as base:
        rows, profile = get_incoming()
        table = replace(
            table, buckets=_choose_bucket_count(base, profile.rows.row_count)
        )
        needs_migration = (
            redeclare and base.exists and not matches_schema_and_key(table, base, rows)
        )
        if not needs_migration:
            rows = align_to_stored_schema(
                replace(table, buckets=base.buckets), base, rows
            )
        has_new_rejects = (
            profile.rejects.row_count
            and profile.rejects.fingerprint != base.bookmarks.get("last_rejects")
        )
        bookmarks = {
            **base.bookmarks,
            **(bookmarks or {}),
            "last_rejects": profile.rejects.fingerprint,
        }

        incoming, to_rewrite, retained, inserted_count = (
            filter_valid_rows(rows),
            base.rows,
            Content(),
            None,
        )
        changed_buckets = range(table.buckets)
        if base.buckets == table.buckets and not needs_migration:
            changed_buckets, inserted_count = _find_changed_buckets(
                table, base, incoming, order, profile
            )
            if not (changed_buckets or has_new_rejects):
                return table.commit(
                    base, "unchanged", replace(profile, figures={}), bookmarks=bookmarks
                )
            incoming = incoming.filter(
                is_in(key_bucket_expr(table.key, table.buckets), changed_buckets)
            )
            to_rewrite, retained = split_partitions(table, base, changed_buckets)

        stored = table.described_by(base).scan(to_rewrite) if base.exists else None
        merged_df = _merge_rows_by_key(table, stored, incoming, order, needs_migration)
        if PROBLEMS in rows.columns:
            rejects_df = rows.filter(
                f"{PROBLEMS} IS NOT NULL AND {bool(has_new_rejects)}"
            )
            merged_df = merged_df.unionByName(rejects_df, allowMissingColumns=True)
        staged = table.stage(merged_df, fingerprinted=False)
        total_rows = (
            staged.rows.row_count
            if inserted_count is None
            else base.rows.row_count + inserted_count
        )
        batch = LoadBatch(
            profile.rows, staged.rejects, {"buckets_rewritten": len(changed_buckets)}
        )
        return commit_incremental_load(
            table,
            base,
            "merged",
            batch,
            replace(retained.plus(staged.rows), row_count=total_rows),
            bookmarks,
        )


def _choose_bucket_count(base: Version, incoming_row_count: int) -> int:
    bucket_count = base.buckets or FEWEST_BUCKETS
    row_count = max(base.rows.row_count or 0, incoming_row_count)
    while bucket_count * ROWS_PER_BUCKET < row_count and bucket_count < MOST_BUCKETS:
        bucket_count *= 2
    return bucket_count


def _find_changed_buckets(
    table: Table,
    base: Version,
    incoming: DataFrame,
    order: Sequence[str],
    profile: LoadBatch,
) -> tuple[list[int], int]:
    """Return the buckets with at least one insert or update, and the number of inserted keys.

    Rows are compared by key, rank and hash. If the incoming keys are small enough to broadcast, no stored row is shuffled.
    """
    candidate_content, _ = split_partitions(
        table,
        base,
        {slot % table.buckets for slot in json.loads(profile.figures["slots"])},
    )
    key_expr = f"struct({quote_column_list(table.key)})"
    rank_expr = f"struct({', '.join(['0', *order])})"
    hash_expr = row_hash(incoming.schema)
    source_df = select_with_aliases(
        incoming,
        _key=key_expr,
        bucket=key_bucket_expr(table.key, table.buckets),
        rank=rank_expr,
        hash=hash_expr,
    )
    target_df = select_with_aliases(
        table.scan(candidate_content),
        _key=key_expr,
        old_rank=rank_expr,
        old_hash=hash_expr,
    )
    matched_df = target_df.join(
        broadcast_if_within_limit(source_df, profile.figures["key_bytes"]), "_key"
    )
    # Count each incoming row as an insert and a change; a match cancels the insert, and the change if stale or identical.
    deltas_df = select_with_aliases(source_df, "bucket", new="1", change="1").union(
        select_with_aliases(
            matched_df,
            "bucket",
            new="-1",
            change="-int(rank < old_rank OR hash = old_hash)",
        )
    )
    bucket_stats = (
        summarise(deltas_df, "bucket", new="sum(new)", changes="sum(change)")
        .filter("changes > 0")
        .collect()
    )
    return [row.bucket for row in bucket_stats], sum(row.new for row in bucket_stats)


def _merge_rows_by_key(
    table: Table,
    stored: DataFrame | None,
    incoming: DataFrame,
    order: Sequence[str],
    needs_migration: bool,
) -> DataFrame:
    """Return one row per key from either input, partitioned by bucket. The bucket shuffle also co-locates the keys."""
    if stored is None:
        return table.in_buckets(incoming)
    if needs_migration:
        stored = migrate_schema(stored, table.fields, table.key)
    combined_df = with_columns(incoming, _is_new="TRUE").unionByName(
        with_columns(stored, _is_new="FALSE"), allowMissingColumns=True
    )
    latest_df = keep_last(
        table.in_buckets(combined_df),
        [BUCKET_COLUMN, *table.key],
        [*order, "_is_new"],
        count_as="_rows",
    )
    if needs_migration:
        latest_df = fail_on_invalid_rows(latest_df, "_rows > 1 + int(_is_new)")
    return latest_df.drop("_is_new", "_rows")
