"""Tests for joins with skew on both sides, prefiltering by large key sets, and full-table diffs."""

from collections import Counter

import pytest

from portalworks.frames import summarise
from portalworks.operators import diff, joins
from portalworks.operators.diff import compare_tables, keyed_diff
from portalworks.operators.joins import (
    join_with_prefilter,
    salted_grid_join,
    prefilter_by_keys,
)
from tests.support import make_df, values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_two_sided_skew_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 2500)
    left = spark.range(0, 900, 1, 3).selectExpr(
        "CASE WHEN id < 400 THEN 0 WHEN id < 880 THEN id END k", "id % 2 a"
    )
    right_key = "CASE WHEN id < 300 THEN 0 WHEN id < 600 THEN id WHEN id < 6000 THEN 700 END AS k"
    right = spark.range(0, 6100, 1, 3).selectExpr(right_key, "id % 3 AS b")
    joined = salted_grid_join(left, right, ["k"], how).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    row_counts, partition_sizes = Counter(), Counter()
    for *row, partition_id, count in summarise(
        joined, *joined.columns, count="count(*)"
    ).collect():
        row_counts[tuple(row)] += count
        partition_sizes[partition_id] += count
    assert row_counts == {
        row[:3]: row[3]
        for row in left.join(right, "k", how).groupBy("k", "a", "b").count().collect()
    }
    assert max(partition_sizes.values()) < 400 * 300 / 6


def test_salted_join_skips_salting_without_skew(spark, capsys):
    salted_grid_join(spark.range(100), spark.range(50), ["id"]).explain()
    assert "_cell" not in capsys.readouterr().out


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 0)
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "id", "string(id % 7) AS part", "spark_partition_id() AS read_by"
    )
    keys = spark.range(0, 200_000, 10).selectExpr(
        "int(id) AS id", "string(id % 7) AS part"
    )
    filtered = prefilter_by_keys(df, keys, ["id", "part"]).selectExpr(
        "id % 10 = 0 AS member", "spark_partition_id() - read_by"
    )
    counts = Counter(values(filtered))
    assert (
        counts[True, 0] == 20_000
        and counts[False, 0] < 180_000 / 100
        and len(counts) == 2
    )
    assert join_with_prefilter(df, keys, ["id", "part"], (20_000, 1)).count() == 20_000


def test_tables_with_different_schemas_are_compared_on_common_columns(spark):
    stored = make_df(
        spark,
        "finding STRING, gone INT, n INT",
        ("a", 1, 1),
        ("a", 2, 1),
        (None, 3, 2),
        ("", 4, 3),
    )
    incoming = make_df(
        spark,
        "n STRING, `new.` INT, finding STRING",
        ("1", 0, "a"),
        ("2", 0, None),
        ("3", 0, None),
    )
    comparison = compare_tables(stored, incoming)
    assert comparison.needs_update
    assert values(comparison.findings()) == [
        ("column_added", "new.", None, None, None, None),
        ("column_removed", "gone", None, None, None, None),
        ("column_retyped", "n", None, None, None, None),
        ("row", None, 0, 1, "3", None),
        ("row", None, 1, 0, "3", ""),
        ("row", None, 2, 1, "1", "a"),
        ("row_count", None, 4, 3, None, None),
    ]


def test_comparison_ignores_order_and_reports_row_counts_without_common_columns(spark):
    df = make_df(spark, "a STRING, b ARRAY<INT>", ("x", [1]), (None, None), ("x", [1]))
    comparison = compare_tables(df, df.orderBy("a").select("b", "a"))
    assert not comparison.needs_update and values(comparison.findings(), "finding") == [
        "row_count"
    ]
    assert not compare_tables(df.limit(0), df.limit(0)).needs_update
    assert values(compare_tables(df, spark.range(2)).rows) == [(3, 2)]


def test_comparison_ignores_map_entry_order_at_any_depth(spark):
    def make_map_df(entries):
        return spark.sql(
            f"SELECT map({entries}) it, array(named_struct('a.b', map(1, map({entries}))), NULL) deep"
        )

    stored = make_map_df("'x', 1, 'y', NULL")
    assert not compare_tables(stored, make_map_df("'y', NULL, 'x', 1")).needs_update
    assert values(
        compare_tables(stored, make_map_df("'y', 1, 'x', NULL")).rows,
        "it",
        "deep",
        "stored_count",
    ) == [
        ('{"x":1,"y":null}', '[{"a.b":{"1":{"x":1,"y":null}}},null]', 1),
        ('{"x":null,"y":1}', '[{"a.b":{"1":{"x":null,"y":1}}},null]', 0),
    ]


@pytest.fixture
def grouped(monkeypatch):
    """Capture the latest DataFrame passed to `diff.summarise` for each tuple of grouping columns."""
    inputs = {}

    def spy_summarise(df, *group_cols, **aggregates):
        inputs[group_cols] = df
        return summarise(df, *group_cols, **aggregates)

    monkeypatch.setattr(diff, "summarise", spy_summarise)
    return inputs


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_keyed_diff_shuffles_full_rows_only_for_changed_keys(
    spark, monkeypatch, grouped, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", broadcast_bytes)
    schema = "k LONG, v STRING, line LONG"
    unchanged = spark.range(10, 20_000).selectExpr("id k", "'same' v", "id line")
    old = make_df(
        spark,
        schema,
        (None, "a", 1),
        (1, "a", 2),
        (1, "b", 3),
        (2, "a", 4),
        (3, "a", 5),
        (3, "b", 5),
    )
    new = make_df(
        spark,
        schema,
        (None, "b", 1),
        (1, "b", 2),
        (1, "a", 3),
        (4, None, 4),
        (3, "b", 6),
        (3, "a", 6),
    )
    changes = keyed_diff(
        old.union(unchanged),
        new.union(unchanged.selectExpr("k", "v", "-line")),
        ["k"],
        "line",
    )
    assert values(changes) == [
        (None, "changed", "v"),
        (1, "changed", "v"),
        (2, "removed", None),
        (4, "added", None),
    ]
    assert grouped["k",].count() == 8
    assert keyed_diff(unchanged, unchanged, ["k"], "line").isEmpty()


@pytest.mark.parametrize(("few_rows", "most_compared"), [(100_000, 20_000), (0, 3)])
def test_only_rows_in_mismatched_buckets_are_compared(
    spark, monkeypatch, grouped, few_rows, most_compared
):
    monkeypatch.setattr(diff, "LEVEL_BITS", (4, 64))
    monkeypatch.setattr(diff, "FEW_ROWS", few_rows)
    stored = spark.range(50_000).selectExpr("id", "'same' AS v")
    comparison = compare_tables(
        stored,
        stored.filter("id != 5").selectExpr("id", "IF(id = 9, 'edited', v) AS v"),
    )
    assert values(comparison.rows) == [
        (5, "same", 1, 0),
        (9, "edited", 0, 1),
        (9, "same", 1, 0),
    ]
    assert 3 <= grouped["id", "v"].count() <= most_compared
