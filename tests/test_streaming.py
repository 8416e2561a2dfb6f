"""Tests for streaming jobs, including failures, restarts and micro-batch replay."""

import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from portalworks.operators.quarantine import explode_problems
from portalworks.sinks.loads import append
from portalworks.sinks.table import Table
from portalworks.sources import tables
from portalworks.sources.tables import make_new_files_check, read_table, stream_table
from portalworks.statements import load_sql
from portalworks.streaming import jobs
from portalworks.streaming.dedupe import (
    DeduplicatedStream,
    deduplicate_by_key,
    deduplicate_within_delay,
    create_stateful_session,
)
from portalworks.streaming.sinks import catch_up, start_load
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_input_file,
    query,
    values,
)

MONDAY = date(2026, 8, 31)
TUESDAY = date(2026, 9, 1)


def reading(read_at, value=1.0, received_day=1):
    return (1, "rain", read_at, value, datetime(2025, 12, 31) + timedelta(received_day))


def make_permit(row_id, extract_date, **fields):
    return {
        "row_id": row_id,
        "extract_date": extract_date,
        "permit_num": "P",
        "revision_num": "0",
    } | fields


@pytest.fixture(params=["before", "after"])
def stop_at_commit(request, monkeypatch):
    """Return a runner that fails a job just before or after its table commit, before the batch is checkpointed."""
    original_commit = Table.commit

    def failing_commit(table, base, action, *args, **kwargs):
        if request.param == "after" or action == "failed":
            original_commit(table, base, action, *args, **kwargs)
        raise OSError("Stopped")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "commit", failing_commit)
            job(*args)

    return run


def test_restart_after_failure_writes_rows_exactly_once(
    spark, store, tmp_path, stop_at_commit
):
    write_input_file(
        tmp_path,
        "permits",
        make_permit(1, MONDAY, units="2"),
        make_permit(2, MONDAY, units="x", latitude="y", status="Open"),
    )
    stop_at_commit(jobs.stream_permit_quarantine, spark, tmp_path, store.root)
    write_input_file(tmp_path, "permits", make_permit(3, TUESDAY))
    permits_df = jobs.stream_permit_quarantine(spark, tmp_path, store.root)
    assert values(permits_df, "row_id", "bad_columns") == [
        (1, None),
        (2, "units,latitude"),
        (3, None),
    ]
    assert values(
        store.table("streamed_permits").quarantine(),
        "get_json_object(_raw_values, '$.units')",
    ) == ["x"]


def test_stream_fails_to_start_when_table_checkpoint_is_missing(spark, store, tmp_path):
    write_input_file(tmp_path, "permits", make_permit(1, MONDAY))
    append(
        store.table("t"),
        read_table(spark, tmp_path, "permits"),
        bookmarks={"stream_batch": 4},
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        catch_up(stream_table(spark, tmp_path, "permits"), store.table("t"))


def test_running_stream_fails_on_file_with_missing_column(spark, store, tmp_path):
    write_input_file(tmp_path, "permits", make_permit(1, MONDAY, units="2"))
    invalid_file = tmp_path / "later.parquet"
    pq.write_table(
        make_arrow_table(
            tables.SCHEMAS["permits"], [make_permit(2, TUESDAY)]
        ).drop_columns("units"),
        invalid_file,
    )
    stream_df = stream_table(spark, tmp_path, "permits")
    check = make_new_files_check(spark, tmp_path, "permits")
    streaming_query = start_load(
        stream_df, store.table("t"), every="0 seconds", check=check
    )
    try:
        streaming_query.processAllAvailable()
        invalid_file.rename(tmp_path / "permits.parquet" / invalid_file.name)
        with pytest.raises(StreamingQueryException, match="units"):
            streaming_query.awaitTermination(30)
    finally:
        streaming_query.stop()
    assert values(store.table("t").read(), "units") == ["2"]


def test_deduplicates_across_batch_replay(spark, store, tmp_path, stop_at_commit):
    write_input_file(
        tmp_path, "gauge_readings", reading("a"), reading("a"), reading(None)
    )
    stop_at_commit(jobs.stream_readings_bounded_dedupe, spark, tmp_path, store.root)
    write_input_file(tmp_path, "gauge_readings", reading("a", 2.0), reading("b"))
    assert values(
        jobs.stream_readings_bounded_dedupe(spark, tmp_path, store.root),
        "read_at",
        "value",
    ) == [("a", 1), ("b", 1)]


def test_keys_expire_after_delay_and_late_rows_are_kept(spark, store, tmp_path):
    batches = [
        [reading("a")],
        [reading("a", 2.0, 2), reading("b", 1.0, 20)],
        [reading("a", 3.0, 21), reading("late")],
    ]
    for readings in batches:
        write_input_file(tmp_path, "gauge_readings", *readings)
        deduped_df = jobs.stream_readings_bounded_dedupe(
            spark, tmp_path, store.root, delay_days=3
        )
    assert values(deduped_df, "read_at", "value") == [
        ("a", 1),
        ("a", 3),
        ("b", 1),
        ("late", 1),
    ]


@pytest.mark.parametrize("batch_bytes", [1 << 30, 1])
def test_dedupe_delay_is_consistent_within_and_across_batches(
    spark, store, tmp_path, monkeypatch, batch_bytes
):
    monkeypatch.setattr(tables, "STREAM_BATCH_BYTES", batch_bytes)
    write_input_file(
        tmp_path, "gauge_readings", reading("far"), reading("near"), reading("beyond")
    )
    write_input_file(
        tmp_path,
        "gauge_readings",
        reading("far", 2.0, 152),
        reading("near", 2.0, 62),
        reading("beyond", 2.0, 63),
    )
    deduped_df = jobs.stream_readings_bounded_dedupe(
        spark, tmp_path, store.root, delay_days=61
    )
    assert values(deduped_df, "read_at", "value") == [
        ("beyond", 1),
        ("beyond", 2),
        ("far", 1),
        ("far", 2),
        ("near", 1),
    ]


def test_dedupe_uses_state_store_without_scanning_table(
    spark, store, tmp_path, monkeypatch
):
    table, state_row_counts = store.table("t"), []
    with monkeypatch.context() as patch:
        patch.delattr(Table, "scan")
        for readings in (
            [reading("a", 2.0), reading("a"), reading(None)],
            [reading(k, 0.0) for k in ("a", "b", None)],
        ):
            write_input_file(tmp_path, "gauge_readings", *readings)
            stream_df = stream_table(
                create_stateful_session(spark), tmp_path, "gauge_readings"
            )
            streaming_query = deduplicate_by_key(
                stream_df, ["read_at"], ["value"]
            ).start(table)
            streaming_query.awaitTermination()
            state_row_counts.append(
                streaming_query.lastProgress.stateOperators[0].numRowsTotal
            )
    assert state_row_counts == [2, 3]
    assert values(table.read(), "read_at", "value") == [(None, 1), ("a", 1), ("b", 0)]


def test_keys_are_evicted_from_state_store_after_ttl(spark, store, tmp_path):
    table, evicted_count = store.table("t"), 0
    for key in "abc":
        write_input_file(tmp_path, "gauge_readings", reading(key))
        stream_df = stream_table(
            create_stateful_session(spark), tmp_path, "gauge_readings"
        )
        deduped_stream = deduplicate_within_delay(
            stream_df,
            ["read_at"],
            ["value"],
            tick="0",
            delay=0,
            memory=timedelta(seconds=1),
        )
        streaming_query = deduped_stream.start(table)
        time.sleep(2)
        streaming_query.awaitTermination()
        evicted_count += streaming_query.lastProgress.stateOperators[0].numRowsRemoved
    assert evicted_count and values(table.read(), "read_at") == list("abc")


def test_readings_share_state_per_channel_and_day_but_deduplicate_individually(
    spark, store, tmp_path, monkeypatch
):
    original_start = DeduplicatedStream.start
    streaming_queries = []
    monkeypatch.setattr(
        DeduplicatedStream,
        "start",
        lambda *args: streaming_queries.append(original_start(*args))
        or streaming_queries[-1],
    )
    timestamps = [f"2025-01-01T00:{minute:02d}:00" for minute in range(40)]
    for value, batch_timestamps in ((1.0, timestamps[:30]), (2.0, timestamps[20:])):
        write_input_file(
            tmp_path,
            "gauge_readings",
            *(reading(read_at, value) for read_at in batch_timestamps),
        )
        deduped_df = jobs.stream_readings_bounded_dedupe(spark, tmp_path, store.root)
    assert values(deduped_df, "read_at", "value") == list(
        zip(timestamps, [1] * 30 + [2] * 10)
    )
    assert [
        streaming_query.lastProgress.stateOperators[0].numRowsUpdated
        for streaming_query in streaming_queries
    ] == [2, 2]


def test_out_of_order_reading_is_duplicate_only_within_delay(spark, store, tmp_path):
    first_batch = [reading("near", 1.0, 10), reading("far", 1.0, 10)]
    for readings in (
        first_batch,
        [reading("near", 2.0, 7), reading("near", 3.0, 2), reading("far", 2.0, 6)],
    ):
        write_input_file(tmp_path, "gauge_readings", *readings)
        deduped_df = jobs.stream_readings_bounded_dedupe(
            spark, tmp_path, store.root, delay_days=3
        )
    assert values(deduped_df, "read_at", "value") == [
        ("far", 1),
        ("far", 2),
        ("near", 1),
        ("near", 3),
    ]


def test_stream_compacts_target_table(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "STREAM_BATCH_BYTES", 1)
    for row_id in range(3):
        write_input_file(tmp_path, "permits", make_permit(row_id, MONDAY))
    table = store.table("t")
    start_load(
        stream_table(spark, tmp_path, "permits"), table, compact_every=2
    ).awaitTermination()
    assert [len(run.rows.folders) for run in table.history()] == [1, 2, 1, 2]
    assert values(table.read(), "row_id") == [0, 1, 2]


def test_dedupe_keeps_earliest_received_reading_in_batch(spark, store, tmp_path):
    for readings in (
        [reading("a", 2.0, 30), reading("a", 3.0, 29)],
        [reading("a"), reading("old")],
        [reading(None)],
    ):
        write_input_file(tmp_path, "gauge_readings", *readings)
        deduped_df = jobs.stream_readings_bounded_dedupe(spark, tmp_path, store.root)
    assert values(deduped_df, "read_at", "value") == [("a", 3), ("old", 1)]


@pytest.mark.parametrize("batch_bytes, batches", [(1 << 30, 1), (1, 3)])
def test_each_key_is_emitted_once_per_delay_window(
    spark, store, data_dir, tmp_path, monkeypatch, batch_bytes, batches
):
    monkeypatch.setattr(tables, "STREAM_BATCH_BYTES", batch_bytes)
    partitioned_df = read_table(spark, data_dir, "gauge_readings").repartition(
        3, "site_id"
    )
    partitioned_df.write.parquet(f"{tmp_path}/gauge_readings.parquet")
    distinct_keys_sql = "SELECT DISTINCT site_id, channel_id, read_at FROM gauge_readings WHERE channel_id || read_at IS NOT NULL"
    deduped_df = jobs.stream_readings_bounded_dedupe(spark, tmp_path, store.root)
    assert_same_rows(
        deduped_df.select("site_id", "channel_id", "read_at").distinct(),
        query(data_dir, distinct_keys_sql),
    )
    assert_same_rows(
        deduped_df, query(data_dir, load_sql("stream_readings_bounded_dedupe"))
    )
    assert store.table("streamed_distinct_readings").current().number == batches


def test_upsert_ignores_older_record_in_later_batch(spark, store, tmp_path):
    for permit in (
        make_permit(5, TUESDAY, status="new"),
        make_permit(9, MONDAY, status="old"),
    ):
        write_input_file(tmp_path, "permits", permit)
        current_df = jobs.stream_permit_upsert(spark, tmp_path, store.root)
    assert values(current_df, "status") == ["new"]


def test_inspection_dedupe_keeps_first_version_of_finding(spark, store, tmp_path):
    for status, days in (
        ("first", ["2026-01-01"]),
        ("revised", ["2026-01-01", "2026-02-02"]),
    ):
        inspections = [{"status": status, "inspection_date": day} for day in days]
        establishment = {
            "record_id": 1,
            "program": "food",
            "fetched_on": MONDAY,
            "est_id": "E",
            "inspections": inspections,
        }
        write_input_file(tmp_path, "establishments", establishment)
        findings_df = jobs.stream_inspection_dedupe(spark, tmp_path, store.root)
    assert values(findings_df, "key_text", "status") == [
        ("E_2026-01-01", "first"),
        ("E_2026-02-02", "revised"),
    ]


def test_late_readings_are_partitioned_by_year_and_invalid_timestamps_quarantined(
    spark, store, tmp_path
):
    write_input_file(
        tmp_path,
        "gauge_sites",
        {"site_id": 1, "channels": [{"id": "rain", "name": "RAINFALL"}]},
    )
    for timestamps in (["2026-01-01T00:00:00", None], ["2019-01-01T00:00:00", "soon"]):
        write_input_file(tmp_path, "gauge_readings", *map(reading, timestamps))
        rainfall_df = jobs.stream_rainfall_ingest(spark, tmp_path, store.root)
    assert [
        Path(file).parent.name for file in values(rainfall_df, "input_file_name()")
    ] in (
        ["year=2026", "year=2019"],
        ["year=2019", "year=2026"],
    )
    assert values(
        explode_problems(store.table("streamed_rainfall").quarantine()), "raw_value"
    ) == [None, "soon"]


def test_invalid_files_are_quarantined_and_backdated_files_ingested(
    spark, store, tmp_path
):
    valid_csv = "Vote,Last Name,Committee,Agenda Item #\nYes,Doe,Parks,1"
    for year, files in (
        (2026, {"a": valid_csv, "b": ""}),
        (1999, {"c": valid_csv, "d": valid_csv.replace("Vote", "vote")}),
    ):
        write_input_file(
            tmp_path,
            "landed_files",
            *(
                (path, "votes", datetime(year, 1, 1), 1, body)
                for path, body in files.items()
            ),
        )
        votes_df = jobs.stream_landed_votes_ingest(spark, tmp_path, store.root)
    assert values(votes_df, "path") == ["a", "c"]
    problems_df = explode_problems(store.table("streamed_votes").quarantine(), "path")
    assert values(problems_df, "path", "reason", "column_name") == [
        ("b", "unreadable", None),
        ("d", "missing_column", "Vote"),
    ]
