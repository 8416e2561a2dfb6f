"""Tests for query plan properties that matter at cluster scale, checked on small data."""

import re
from types import SimpleNamespace

import pytest

from portalworks.fields import Field
from portalworks.frames import summarise
from portalworks.operators import joins
from portalworks.operators.dedupe import keep_first
from portalworks.operators.joins import flag_matches, unmatched
from portalworks.operators.profile import profile
from portalworks.plans import AS_OF, permits, quality, tickets
from portalworks.plans.catalogue import read_public_packages, get_datastore_tables
from portalworks.plans.feeds import parse_council_votes
from portalworks.plans.nightly import Night
from portalworks.session import checkpointed, get_checkpoint_dir
from portalworks.sinks import merges
from portalworks.sinks.loads import publish
from portalworks.sources import records
from portalworks.sources.csv_files import read_csv
from portalworks.sources.tables import read_feed, read_table
from tests.rows import make_file_row, package, record, make_datastore_resource
from tests.support import make_df, write_input_file, values

ATTRIBUTES_DDL = "ARRAY<STRUCT<id STRING, source_name STRING, target_name STRING, type STRING, format STRING>>"


@pytest.fixture
def plan(capsys, setting):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "id", "md5(string(id)) AS v"
    )


@pytest.mark.parametrize(
    "lookup", [unmatched, lambda *args: flag_matches(*args, "seen")]
)
def test_skewed_join_key_is_split_across_tasks(hot, plan, setting, lookup):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    assert "skew=true" in plan(lookup(hot, hot.filter("id > 100"), ["k"]))


@pytest.mark.parametrize(
    ("limit", "join"),
    [(joins.BROADCAST_KEY_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_nightly_run_shuffles_portal_records_only_above_broadcast_limit(
    store, tmp_path, plan, setting, monkeypatch, limit, join
):
    resource = {
        "name": "old",
        "format": "csv",
        "url": "sources/old",
        "attributes": [{"id": "v", "type": "text"}],
    }
    write_input_file(
        tmp_path,
        "job_configs",
        {
            "config_id": 1,
            "package_name": "p",
            "engine": "declared",
            "resources": [resource],
        },
    )
    write_input_file(
        tmp_path, "landed_files", make_file_row("sources/old", "v\nloaded")
    )
    write_input_file(
        tmp_path,
        "packages",
        package(
            "p",
            make_datastore_resource("a", "v", name="old"),
            make_datastore_resource("b", "v"),
        ),
    )
    write_input_file(
        tmp_path, "store_records", record("a", v="replaced"), record("b", v="kept")
    )
    pipeline = Night(store, tmp_path, AS_OF)
    pipeline.load_resources()
    pipeline.note_loads()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", limit)
    current = pipeline._current_records()
    assert values(current, "resource_id", "record.v") == [
        ("a", "loaded"),
        ("b", "kept"),
    ]
    assert re.findall(r"(\w+Join) .*LeftAnti", plan(current)) == [join]


def test_keep_first_partially_aggregates_before_shuffle(hot, plan):
    post_shuffle, pre_shuffle = plan(keep_first(hot, ["k"], ["id"])).split("Exchange")
    assert "partial_min_by" in pre_shuffle and "Window" not in post_shuffle


def test_small_upsert_does_not_shuffle_existing_rows(
    store, hot, plan, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table, plans = store.table("t", key=["id"]), []
    merges.upsert(table, hot)

    def spy_summarise(df, *group_cols, **aggregates):
        plans.append(plan(df))
        return summarise(df, *group_cols, **aggregates)

    monkeypatch.setattr(merges, "summarise", spy_summarise)
    merges.upsert(table, hot.filter("id = 7"))
    assert (
        "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]
    )


def test_records_are_scanned_once_and_filtered_to_due_tables_before_explode(
    spark, samples, plan
):
    packages = quality.filter_due_packages(
        read_public_packages(spark, samples / "sf0.01"), full_run=False
    )
    due_records = quality.filter_due_records(
        read_table(spark, samples / "sf0.01", "store_records"), packages, full_run=False
    )
    query_plan = plan(
        quality.profile_table_columns(
            get_datastore_tables(packages, with_fields=True), due_records
        )
    )
    assert query_plan.count("store_records.parquet") == 1
    assert (
        "LeftSemi"
        in query_plan.partition("map_entries(record")[2].partition(
            "store_records.parquet"
        )[0]
    )


def test_only_large_landed_files_are_split_across_tasks(spark, setting, monkeypatch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(records, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(records, "RECORDS_PER_CHUNK", 7)
    bodies = (
        (size, "\n".join(["n", *map(str, range(1, size + 1))])) for size in (20, 100)
    )
    df = read_csv(make_df(spark, "size INT, body STRING", *bodies), [Field("n")])
    expected = [(size, n, n) for size in (20, 100) for n in range(1, size + 1)]
    assert values(df, "size", "record_no", "int(n)") == expected
    task_file_sizes = [
        size for size, _ in set(values(df, "size", "spark_partition_id()"))
    ]
    assert task_file_sizes.count(20) == 1 < task_file_sizes.count(100)


def test_large_file_size_filter_is_pushed_down(spark, samples, capsys):
    parse_council_votes(read_feed(spark, samples / "sf0.001", "votes")).explain(
        "formatted"
    )
    assert (
        f"GreaterThan(size_bytes,{records.LARGE_FILE_BYTES})" in capsys.readouterr().out
    )


def test_incorrect_or_missing_file_size_does_not_drop_records(spark):
    files = (
        (file_id, size, "n\n7")
        for file_id, size in enumerate((None, -1, records.LARGE_FILE_BYTES, 1 << 40))
    )
    df = read_csv(
        make_df(spark, "k INT, size_bytes BIGINT, body STRING", *files), [Field("n")]
    )
    assert (
        values(df, "k", "n") == [(file_id, "7") for file_id in range(4)]
        and "size_bytes" not in df.columns
    )


def test_feed_filter_is_pushed_down_and_files_are_split_once(spark, samples, plan):
    query_plan = plan(
        parse_council_votes(read_feed(spark, samples / "sf0.001", "votes"))
    )
    assert "EqualTo(feed,votes)" in query_plan
    assert (
        "ReadSchema: struct<path:string,feed:string,size_bytes:bigint,body:string>"
        in query_plan
    )
    assert (
        len(re.findall(r"regexp_extract_all\(if \(StartsWith\(body", query_plan)) == 1
    )
    assert "Exchange" not in query_plan


@pytest.mark.parametrize(
    "job", [permits.permit_rejects, tickets.ticket_status_durations]
)
def test_expensive_expressions_are_not_inlined_into_filters(spark, samples, plan, job):
    filters = re.findall(r"Filter .*", plan(job(spark, samples / "sf0.001")))
    assert filters and not any("RLIKE" in condition for condition in filters)


def test_unused_nested_columns_are_pruned(spark, samples, plan):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            plan(quality.accessibility_scores(spark, samples / "sf0.001")),
        )
    )
    assert (
        "resources:" in read_schemas
        and "fields:" not in read_schemas
        and "attributes:" not in read_schemas
    )


def test_wide_table_is_profiled_with_one_scan_per_data_type(spark, tmp_path, plan):
    numeric_exprs = [f"id % {n} AS n{n}" for n in range(1, 61)]
    spark.range(100).selectExpr(*numeric_exprs, "string(id) AS text").write.parquet(
        f"{tmp_path}/wide"
    )
    profile_df = profile(spark.read.parquet(f"{tmp_path}/wide"))
    assert plan(profile_df).count("FileScan") == 2
    assert dict(values(profile_df, "column_name", "distinct_count")) == {
        f"n{n}": n for n in range(1, 61)
    } | {"text": 100}


def test_filtered_read_uses_partition_pruning(spark, store, plan):
    table = store.table("t", partition_by=["year"])
    publish(table, make_df(spark, "year INT, v INT", (2024, 1), (2025, 2)))
    assert re.search(
        r"PartitionFilters: \[.*= 2025", plan(table.read().filter("year = 2025"))
    )


def test_checkpoints_use_shared_checkpoint_dir(spark):
    assert values(checkpointed(spark.range(2))) == [0, 1]
    assert (
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
