"""Tests for table state after each load mode, including failed and repeated loads."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from portalworks import Field, Store, Table
from portalworks.operators import joins
from portalworks.operators.clean import cast_and_validate
from portalworks.operators.quarantine import explode_problems
from portalworks.sinks import loads, merges
from portalworks.sinks.exports import export_table
from portalworks.sinks.loads import (
    LoadFailed,
    append,
    publish,
    replace_partitions,
    restore,
    truncate,
)
from portalworks.sinks.marks import build_footer_max_query, get_high_watermark
from portalworks.sinks.merges import upsert
from portalworks.sinks.snapshots import restore_snapshot, take_snapshot
from portalworks.sinks.table import TableNotFound
from tests.support import list_data_files, make_df, values

FIELDS = (Field("k", notes="The key"), Field("n", "int"))


@pytest.fixture
def lines(spark):
    return lambda *rows: cast_and_validate(
        make_df(spark, "k STRING, n STRING", *rows), FIELDS
    )


def inject_failure(df):
    return df.selectExpr("k", "IF(k = 'z', raise_error('Disk full'), n) AS n")


def test_publish_creates_skips_and_replaces(store, lines):
    table = store.table("t", FIELDS)
    assert publish(table, lines(("a", "1"), ("b", "2"), ("c", "x"))).action == "created"
    files = list_data_files(table)
    rerun = publish(table, lines(("c", "x"), ("b", " 2"), ("a", "+1")))
    assert (
        rerun.action,
        rerun.rows_read,
        rerun.rows_rejected,
        list_data_files(table),
    ) == ("unchanged", 3, 1, files)
    assert (
        publish(table, lines(("a", "1"), ("a", "1"), ("b", "2"))).action == "replaced"
    )
    assert values(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert values(table.quarantine()) == []
    assert [run.action for run in table.history()] == [
        "created",
        "unchanged",
        "replaced",
    ]
    assert table.current().dictionary[0] == {
        "id": "k",
        "type": "text",
        "notes": "The key",
    }


def test_publish_updates_quarantine_when_valid_rows_are_unchanged(store, lines):
    table = store.table("t")
    first = publish(table, lines(("a", "1"), ("b", "x")))
    assert publish(table, lines(("a", "1"), ("b", "y"))).rows == first.rows
    assert values(explode_problems(table.quarantine(), "k")) == [
        ("b", "bad_value", "n", "y")
    ]


def test_empty_table_preserves_schema(store, lines):
    for name, df in {"none": lines(), "all_bad": lines(("a", "x"))}.items():
        table = store.table(name, partition_by=["n"])
        publish(table, df)
        assert (table.read().dtypes, values(table.read())) == (
            [("k", "string"), ("n", "bigint")],
            [],
        )


def test_failed_load_preserves_last_good_version_and_can_be_retried(
    spark, store, lines
):
    table = store.table("t", FIELDS)
    with pytest.raises(LoadFailed):
        publish(table, inject_failure(lines(("z", "1"))))
    with pytest.raises(TableNotFound):
        table.read()
    last_good = publish(table, lines(("a", "1")))
    with pytest.raises(LoadFailed):
        publish(
            store.table("t"), inject_failure(lines(("b", "2"), ("z", "3"))), force=True
        )
    reader = Table(spark, table.root)
    assert (values(reader.read()), reader.current().dictionary) == (
        [("a", 1)],
        last_good.dictionary,
    )
    publish(table, lines(("b", "2")))
    assert [run.action for run in table.history()] == [
        "failed",
        "created",
        "failed",
        "replaced",
    ]


def test_task_retry_does_not_double_count_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Executor lost")

    raw = spark.range(0, 1000, 1, 2).selectExpr(
        "string(id) AS k", "IF(id < 10, 'x', '1') AS n"
    )
    baseline = publish(store.table("smooth"), cast_and_validate(raw, FIELDS))
    retried = publish(
        store.table("retried"),
        cast_and_validate(raw.mapInArrow(fail_first_attempt, raw.schema), FIELDS),
    )
    assert (retried.rows_read, retried.rows_rejected, retried.rows.fingerprint) == (
        1000,
        10,
        baseline.rows.fingerprint,
    )
    assert store.table("retried").read().count() == 990


def test_conflicting_concurrent_commit_is_rejected(store, lines):
    table = store.table("t")
    base = table.current()
    staged = table.stage(lines(("slow", "1")))
    publish(table, lines(("fast", "2")))
    with pytest.raises(FileExistsError):
        table.commit(base, "created", staged, rows=staged.rows)
    assert values(table.read(), "k") == ["fast"]


def test_truncate_append_and_restore(store, lines):
    table = store.table("t", FIELDS)
    first = publish(table, lines(("a", "1")))
    assert truncate(table).dictionary == first.dictionary
    assert append(table, lines(("b", "2"), ("b", "2"))).rows_read == 2
    files = list_data_files(table)
    assert append(table, lines(("c", "3"))).rows.row_count == 3
    assert files.items() <= list_data_files(table).items()
    assert values(table.read(), "k") == ["b", "b", "c"]
    assert [Path(folder).name for folder in table.unused_folders(keep_versions=2)] == [
        Path(first.rows.folders[0]).parts[0]
    ]
    restore(table, first.number)
    assert values(table.read(), "k") == ["a"]


def test_compaction_preserves_rows_quarantine_and_bookmarks(store, lines):
    table = store.table("t")
    for batch in range(2):
        before = append(
            table, lines(("a", "1"), ("b", "x")), bookmarks={"batch": batch}
        )
    after = loads.compact(table)
    assert (len(after.rows.folders), len(after.rejects.folders), after.bookmarks) == (
        1,
        1,
        {"batch": 1},
    )
    assert (
        table.quarantine().collect() == table.quarantine(before).collect()
        and after.rejects.row_count == 2
    )
    assert values(table.read()) == [("a", 1)] * 2


def test_append_rejects_schema_or_partitioning_mismatch(store, lines):
    table = store.table("t")
    publish(table, lines(("a", "1")))
    for target, df in (
        (table, lines().drop("n")),
        (store.table("t", partition_by=["k"]), lines()),
    ):
        with pytest.raises(LoadFailed):
            append(target, df)


def test_replace_partitions_leaves_other_partitions_untouched(spark, store, lines):
    table = store.table("t", partition_by=["k"])
    publish(table, lines(("a/1", "1"), ("007", "2"), ("gone", "3")))
    append(table, lines(("a/1", "4")))
    untouched_files = values(table.read().filter("k = '007'"), "input_file_name()")
    for _ in range(2):
        replace_partitions(table, lines(("a/1", "5"), ("007", "6")), ["a/1", "gone"])
        assert values(Table(spark, table.root).read()) == [("007", 2), ("a/1", 5)]
    assert (
        values(table.read().filter("k = '007'"), "input_file_name()") == untouched_files
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 0)


def test_upsert_prefers_newer_then_incoming_then_later_rows(spark, store, either_join):
    table = store.table("t", key=["k"])
    schema = "k INT, at INT, v STRING"
    upsert(
        table,
        make_df(
            spark,
            schema,
            (1, 5, "kept"),
            (2, 5, "old"),
            (3, 5, "alone"),
            (None, 5, "old"),
        ),
        ["at"],
    )
    updates = [
        (1, 4, "late", 1),
        (2, 5, "first", 2),
        (2, 5, "last", 3),
        (4, 1, "new", 4),
        (None, 6, "new", 5),
    ]
    assert (
        upsert(
            table, make_df(spark, f"{schema}, line INT", *updates), ["at"], ["line"]
        ).rows.row_count
        == 5
    )
    assert values(table.read()) == [
        (None, 6, "new"),
        (1, 5, "kept"),
        (2, 5, "last"),
        (3, 5, "alone"),
        (4, 1, "new"),
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_upsert_reads_and_writes_only_the_affected_bucket(
    spark, store, monkeypatch, partition_by
):
    table = store.table("a 100% table", key=["id"], partition_by=partition_by)
    scanned = set()
    original_scan = Table.scan
    df = spark.range(0, 1000, 1, 8).selectExpr(
        "id", "concat('a/ ', id % 2) AS part", "0 AS v"
    )
    updated = df.selectExpr("id", "part", "IF(id = 7, 1, 0) AS v")
    num_buckets = upsert(table, df).buckets
    files_before = list_data_files(table)

    with monkeypatch.context() as patched:
        patched.setattr(
            Table,
            "scan",
            lambda self, content: scanned.update(content.folders)
            or original_scan(self, content),
        )
        run = upsert(table, updated.filter("id = 7"))
    written = {
        part
        for path in list_data_files(table).keys() - files_before
        for part in path.parts
        if part.startswith("_bucket")
    }
    assert (
        num_buckets >= 8
        and len(written) == 1
        and [Path(folder).name for folder in scanned] == list(written)
    )
    assert len(run.rows.folders) == num_buckets and all(
        Path(table.root, "data", f).is_dir() for f in run.rows.folders
    )
    assert values(table.read()) == values(updated) and run.rows.row_count == 1000

    files = list_data_files(table)
    assert (
        upsert(table, updated).action == "unchanged" and list_data_files(table) == files
    )


def test_each_bucket_maps_to_its_own_spark_partition(spark, store):
    df = store.table("wide", key=["id"], buckets=32).in_buckets(spark.range(1000))
    assignments = df.selectExpr("_bucket", "spark_partition_id()").collect()
    assert set(map(tuple, assignments)) == {(bucket, bucket) for bucket in range(32)}


def test_bucket_count_grows_with_table_and_is_preserved_by_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", 10)
    table = store.table("t", key=["id"])
    publish(table, spark.range(5).selectExpr("id", "0 AS v"))
    runs = [
        upsert(table, spark.range(3, size).selectExpr("id", f"{size} AS v"))
        for size in (50, 150)
    ]
    assert [
        (run.buckets, run.rows.row_count) for run in (*runs, loads.compact(table))
    ] == [(8, 50), *[(16, 150)] * 2]
    assert upsert(table, spark.range(1).selectExpr("id", "1 AS v")).figures == {
        "buckets_rewritten": 1
    }
    assert values(table.read(), "v") == [0, 0, 1, *[150] * 147]
    with pytest.raises(LoadFailed):
        append(table, table.read())


@pytest.mark.parametrize("column", ["number", "day", "time"])
def test_high_watermark_uses_parquet_footer_statistics(spark, store, capsys, column):
    table = store.table("t", partition_by=["year"])
    assert get_high_watermark(table, column, default="none") == "none"
    times = [
        datetime(1500, 1, 1),
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2025, 1, 1),
    ]
    rows = [
        {"year": time.year, "number": -time.day, "day": time.date(), "time": time}
        for time in times
    ]
    publish(
        table,
        make_df(
            spark, "year INT, number BIGINT, day DATE, time TIMESTAMP_NTZ", rows[0]
        ),
    )
    append(
        table,
        make_df(
            spark, "time TIMESTAMP_NTZ, year INT, number BIGINT, day DATE", *rows[1:]
        ),
    )
    build_footer_max_query(table, column).explain("formatted")
    assert f"PushedAggregation: [MAX({column})]" in capsys.readouterr().out
    assert get_high_watermark(table, column) == max(row[column] for row in rows)
    assert get_high_watermark(table, column, "year < 2000") == rows[0][column]
    assert get_high_watermark(table, column, "year = 0", "none") == "none"


def test_high_watermark_falls_back_to_scan_without_usable_footer_statistics(
    spark, store
):
    table = store.table("t")
    schema = "n BIGINT, text STRING, real DOUBLE, pair STRUCT<a INT, b INT>, last INT"
    for row in ((None, "z" * 5000, 1.5, (8, 9), 1), (3, "a", None, None, 2)):
        append(table, make_df(spark, schema, row))
    assert [
        build_footer_max_query(table, column) for column in ("text", "real", "last")
    ] == [None] * 3
    assert [
        get_high_watermark(table, column) for column in ("n", "text", "real", "last")
    ] == [3, "z" * 5000, 1.5, 2]


def test_upsert_updates_inserts_and_is_idempotent(store, lines, either_join):
    table = store.table("t", FIELDS, key=["k"])
    assert upsert(table, lines(("a", "1"), ("b", "5"), ("d", "1")), ["n"]).key == ["k"]
    updates = lines(
        ("a", "2"), ("a", "3"), ("b", "4"), ("c", "1"), ("d", "x"), ("d", "y")
    )
    assert [upsert(table, updates, ["n"]).action for _ in range(2)] == [
        "merged",
        "unchanged",
    ]
    with pytest.raises(LoadFailed):
        upsert(table, inject_failure(lines(("a", "9"), ("z", "1"))), ["n"])
    assert values(table.read()) == [("a", 3), ("b", 5), ("c", 1), ("d", 1)]
    assert values(explode_problems(table.quarantine()), "raw_value") == ["x", "y"]


def test_snapshots_are_deduplicated_and_restore_rows_and_notes(spark, store, tmp_path):
    backups = Store(spark, tmp_path / "backups")
    df = make_df(spark, "k STRING, n BIGINT", ("a", 1), ("", None))
    first = take_snapshot(backups, df, FIELDS)
    second = take_snapshot(backups, df.orderBy("k"))
    assert (first.written, second.written, second.id) == (True, False, first.id)
    table = store.table("t")
    assert (
        restore_snapshot(backups, first.id, table).dictionary[0]["notes"] == "The key"
    )
    assert values(table.read()) == values(df)


def test_edge_case_strings_round_trip_through_all_export_formats(spark, store):
    texts = [
        None,
        "",
        " a ",
        "#b",
        'c,"d"',
        "e\\",
        '\\"',
        "f\r\ng\rh\n",
        "\r",
        "\ufeffi",
        "é😀",
        "null",
        '""',
        "x" * 200_000,
    ]
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    table = store.table("t")
    publish(
        table,
        make_df(
            spark,
            "v STRING, d DATE, t TIMESTAMP_NTZ",
            *((text, date(1500, 1, 1), timestamp) for text in texts),
        ),
    )
    for export in export_table(table).values():
        assert values(export.read()) == values(table.read())

    files = list_data_files(table)
    assert all(
        path.read_text().startswith("v,d,t\n")
        for path in files
        if path.suffix == ".csv"
    )
    export_table(table)
    assert list_data_files(table) == files
    publish(table, table.read().filter("v = '#b'"))
    assert [values(export.read(), "v") for export in export_table(table).values()] == [
        ["#b"]
    ] * 3
