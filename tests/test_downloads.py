"""Tests for the CSV and JSON downloads of stored tables, verified with Python's standard library parsers."""

import csv
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from portalworks.frames import with_columns
from portalworks.operators import joins
from portalworks.plans import AS_OF
from portalworks.plans.stale_exports import (
    resource_downloads_publish,
    stale_exports_refresh,
)
from portalworks.sinks import loads
from portalworks.sinks.downloads import Downloads
from portalworks.sinks.table import Store
from portalworks.sinks.text_folders import write_folders
from tests.rows import package, record, make_datastore_resource
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    write_input_file,
    read_table_rows,
    values,
)


def read_csv_files(entry):
    return [
        list(csv.reader(path.open(newline="")))
        for path in Path(entry.csv_location).glob("part-*")
    ]


def read_json_objects(entry):
    lines = (
        line
        for path in Path(entry.json_location).glob("part-*")
        for line in path.open()
    )
    return [json.loads(line) for line in lines if line.strip()]


def read_index(store):
    return {
        (entry.package, entry.resource_no): entry
        for entry in Downloads(store).index.read().collect()
    }


def test_exports_separate_files_per_table_and_skips_unchanged_tables(
    spark, store, tmp_path
):
    def refresh(package_name, text):
        input_dir = tmp_path / f"{package_name}{len(text)}"
        if not input_dir.exists():
            tables = (
                make_datastore_resource("r", "x", "y", "x", ""),
                make_datastore_resource("empty", "z"),
                make_datastore_resource("r", "x"),
            )
            fresh_tables = [table | {"cache_updated": "2026-01-01"} for table in tables]
            other_name = "second" if package_name == "first" else "first"
            write_input_file(
                input_dir,
                "packages",
                package(package_name, *tables),
                package(other_name, *fresh_tables),
            )
            write_input_file(input_dir, "store_records", record("r", y=text, stray="1"))
        assert values(
            stale_exports_refresh(spark, input_dir, store.root), "exported_rows"
        ) == [0, 1, 1]
        return read_index(store)

    special_chars = ' a,"b"\r\n\\é '
    initial_index = refresh("first", special_chars)
    assert read_csv_files(initial_index["first", 1]) == [
        [["x", "y"], ["", special_chars]]
    ]
    assert [read_csv_files(initial_index["first", i]) for i in (2, 3)] == [
        [[["z"]]],
        [[["x"], [""]]],
    ]
    assert [read_json_objects(initial_index["first", i]) for i in (1, 2)] == [
        [{"x": None, "y": special_chars}],
        [],
    ]
    files = list_data_files(store)
    assert (
        refresh("first", special_chars) == initial_index
        and list_data_files(store) == files
    )

    assert initial_index.items() <= refresh("second", "other").items()
    updated_index = refresh("first", "new")
    assert (
        read_csv_files(updated_index["first", 1]) == [[["x", "y"], ["", "new"]]]
        and updated_index["first", 2] == initial_index["first", 2]
    )


def test_moved_table_is_not_reexported_and_removed_table_is_dropped_from_index(
    spark, store, tmp_path
):
    def publish(run_id, *packages):
        write_input_file(tmp_path / run_id, "packages", *packages)
        write_input_file(
            tmp_path / run_id, "store_records", record("a", x="1"), record("b", y="2")
        )
        return resource_downloads_publish(spark, tmp_path / run_id, store.root)

    publish(
        "1",
        package(
            "p", make_datastore_resource("a", "x"), make_datastore_resource("b", "y")
        ),
        package("gone", make_datastore_resource("a", "x")),
    )
    original_entry = read_index(store)["p", 2]
    files = list_data_files(Downloads(store))
    result_df = publish("2", package("p", make_datastore_resource("b", "y")))
    assert (
        values(result_df, "resource_no", "resource_id", "cells") == [(1, "b", "2")] * 2
    )
    assert [entry.asDict() for entry in read_index(store).values()] == [
        original_entry.asDict() | {"resource_no": 1}
    ]
    assert list_data_files(Downloads(store)) == files


def test_read_one_scans_only_the_requested_table(spark, store, tmp_path):
    write_input_file(
        tmp_path,
        "packages",
        package(
            "p", make_datastore_resource("a", "x"), make_datastore_resource("b", "y")
        ),
    )
    write_input_file(tmp_path, "store_records", record("a", x="1"), record("b", y="2"))
    resource_downloads_publish(spark, tmp_path, store.root)
    result_df = Downloads(store).read_one("p", 2)
    other_download = read_index(store)["p", 1].download
    assert values(result_df, "export_format", "cells") == [
        ("csv", ["2"]),
        ("json", ["2"]),
    ]
    assert result_df.inputFiles() and not any(
        other_download in file for file in result_df.inputFiles()
    )


def test_driver_does_not_move_or_list_download_files(
    spark, store, tmp_path, monkeypatch
):
    write_input_file(
        tmp_path,
        "packages",
        package(
            "p",
            make_datastore_resource("a", "x"),
            make_datastore_resource("empty", "y"),
        ),
    )
    write_input_file(tmp_path, "store_records", record("a", x="1"))
    monkeypatch.delattr(DataFrameWriter, "text")
    monkeypatch.delattr(DataFrameReader, "text")
    result_df = resource_downloads_publish(spark, tmp_path, store.root)
    assert values(result_df, "resource_id", "export_format", "header", "cells") == [
        ("a", "csv", "x", "1"),
        ("a", "json", None, "1"),
        ("empty", "csv", "y", None),
        ("empty", "json", None, None),
    ]
    assert not any(Downloads(store).root in file for file in result_df.inputFiles())


def test_tasks_write_stale_exports_directly_to_final_location(
    spark, store, tmp_path, monkeypatch
):
    fresh_table = make_datastore_resource("b", "y", cache_updated="2026-01-01")
    write_input_file(
        tmp_path,
        "packages",
        package("stale", make_datastore_resource("a", "x")),
        package("current", fresh_table),
    )
    write_input_file(tmp_path, "store_records", record("a", x="1"), record("b", y="2"))
    monkeypatch.delattr(DataFrameWriter, "text")
    assert values(
        stale_exports_refresh(spark, tmp_path, store.root), "package", "exported_rows"
    ) == [("stale", 1)]
    (entry,) = read_index(store).values()
    assert read_csv_files(entry) == [[["x"], ["1"]]] and read_json_objects(entry) == [
        {"x": "1"}
    ]
    assert sum(path.is_file() for path in Path(entry.run).rglob("*")) == 2


def test_shard_count_scales_with_catalogue_size(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "portalworks.sinks.downloads.TABLES_PER_SHARD", 10, raising=False
    )
    write_input_file(
        tmp_path,
        "packages",
        *(package(f"p{i}", make_datastore_resource(f"r{i}", "x")) for i in range(200)),
    )
    write_input_file(
        tmp_path, "store_records", *(record(f"r{i}", x=str(i)) for i in range(200))
    )
    assert (
        values(stale_exports_refresh(spark, tmp_path, store.root), "exported_rows")
        == [1] * 200
    )
    entries = read_index(store).values()
    assert all(
        read_csv_files(entry) == [[["x"], [entry.package[1:]]]] for entry in entries
    )
    for location_col in ("csv_location", "json_location"):
        tables_per_shard = Counter(
            Path(entry[location_col]).parent for entry in entries
        )
        assert max(tables_per_shard.values()) <= 20
        assert all(
            len({file.name for file in shard_dir.glob("*/part-*")}) == 1
            for shard_dir in tables_per_shard
        )


def test_reads_downloads_from_unsharded_index_locations(spark, store, tmp_path):
    write_input_file(
        tmp_path, "packages", package("p", make_datastore_resource("a", "x"))
    )
    write_input_file(tmp_path, "store_records", record("a", x="1"))
    resource_downloads_publish(spark, tmp_path, store.root)
    downloads = Downloads(store)
    entry = read_index(store)["p", 1]
    locations = {}
    for export_format, text in {"csv": '"x"\n"2"\n', "json": '{"x":"2"}\n'}.items():
        folder = Path(entry.run, export_format, f"download={entry.download}")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part-00000.txt").write_text(text)
        locations[f"{export_format}_location"] = f"'{folder}'"
    assert values(
        downloads.read(with_columns(downloads.index.read(), **locations)), "cells"
    ) == [["2"], ["2"]]


@pytest.fixture
def mounted_store(spark, tmp_path):
    """Yield a store on a Hadoop ViewFs mount, which PyArrow cannot resolve."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = "fs.viewfs.mounttable.downloads.link./mount"
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield Store(spark, "viewfs://downloads/mount/store")
    hadoop_conf.unset(link_key)


def test_publishes_downloads_to_hadoop_only_filesystem(spark, mounted_store, tmp_path):
    write_input_file(
        tmp_path, "packages", package("p", make_datastore_resource("a", "x"))
    )
    write_input_file(tmp_path, "store_records", record("a", x="1"))
    result_df = resource_downloads_publish(spark, tmp_path, mounted_store.root)
    assert values(result_df, "export_format", "header", "cells") == [
        ("csv", "x", "1"),
        ("json", None, "1"),
    ]


def test_each_csv_file_starts_with_header_on_hadoop_only_filesystem(
    spark, mounted_store
):
    schema = "package STRING, resource_no INT, resource_id STRING, fields ARRAY<STRUCT<id STRING>>"
    tables_df = make_df(
        spark, schema, ("p", 1, "r", [("n",)]), ("p", 2, "empty", [("n",)])
    )
    records_df = spark.range(300).selectExpr(
        "'r' resource_id", "map('n', string(id)) record"
    )
    downloads = Downloads(mounted_store, bytes_per_file=200)
    entries_df = downloads.refresh(tables_df, records_df, AS_OF)
    assert values(entries_df, "csv_rows", "json_rows", "status") == [
        (0, 0, "exported"),
        (300, 300, "exported"),
    ]
    csv_df = downloads.read(entries_df).filter("export_format = 'csv'")
    assert values(csv_df, "header", "int(cells[0])") == [
        (["n"], i) for i in (None, *range(300))
    ]


def test_large_table_is_split_into_multiple_files_with_headers(spark, store):
    schema = "package STRING, resource_no INT, resource_id STRING, fields ARRAY<STRUCT<id STRING>>"
    records_df = spark.range(3000).selectExpr(
        "id record_id", "'r' resource_id", "map('n', string(id % 2)) record"
    )
    entry_df = Downloads(store, bytes_per_file=2000).refresh(
        make_df(spark, schema, ("p", 1, "r", [("n",)])), records_df, AS_OF
    )
    files = read_csv_files(entry_df.first())
    assert len(files) > 8 and all(
        lines.count(["n"]) == 1 and lines[0] == ["n"] for lines in files
    )
    assert sum(len(lines) - 1 for lines in files) == entry_df.first().csv_rows == 3000
    assert len(list(Path(entry_df.first().csv_location).iterdir())) == len(files)


def make_tables_df(spark, *resource_ids):
    schema = "package STRING, resource_no INT, resource_id STRING, fields ARRAY<STRUCT<id STRING>>"
    return make_df(
        spark,
        schema,
        *(
            (f"p{i}", 1, resource_id, [("n",)])
            for i, resource_id in enumerate(resource_ids)
        ),
    )


def test_write_plan_shuffles_and_sorts_records_once(
    spark, store, setting, checkpoint_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    records_df = spark.range(300).selectExpr(
        "IF(id < 3, 'small', 'large') resource_id", "map('n', string(id)) record"
    )
    entries_df = Downloads(store, bytes_per_file=500).refresh(
        make_tables_df(spark, "small", "large"), records_df, AS_OF
    )
    assert values(entries_df, "files > 1", "csv_rows", "json_rows") == [
        (False, 3, 3),
        (True, 297, 297),
    ]
    (write_plan,) = (plan for plan in checkpoint_plans if "MapInArrow" in plan)
    # One of the two exchanges shuffles the table metadata, not the records.
    assert (write_plan.count("- Exchange "), write_plan.count(" Sort ")) == (2, 1)


@pytest.mark.parametrize("limit", [joins.BROADCAST_KEY_BYTES, 0])
def test_tables_with_duplicate_or_null_ids_are_fully_exported_without_skew(
    spark, store, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", limit)
    cells_by_id = {
        "common": ["1", "1", ""],
        "twice": ["2"],
        "large": [str(i) for i in range(2000)],
    }
    rows = [
        (resource_id, [("n", cell)] if cell else None)
        for resource_id, cells in cells_by_id.items()
        for cell in cells
    ]
    records_df = make_df(
        spark,
        "resource_id STRING, record MAP<STRING, STRING>",
        *rows,
        (None, [("n", "lost")]),
    )
    tables_df = make_tables_df(
        spark, *["common", None, "empty"] * 40, *["twice", "large"] * 2
    )
    entries = (
        Downloads(store, bytes_per_file=5000)
        .refresh(tables_df, records_df, AS_OF)
        .collect()
    )
    assert len(entries) == 124 and {entry.status for entry in entries} == {"exported"}
    for entry in entries:
        files, expected = read_csv_files(entry), sorted(
            cells_by_id.get(entry.resource_id, [])
        )
        assert len(files) == entry.files and all(lines[0] == ["n"] for lines in files)
        assert sorted(cell for lines in files for (cell,) in lines[1:]) == expected
        assert sorted(obj["n"] or "" for obj in read_json_objects(entry)) == expected
    shard_counts = Counter(
        (entry.resource_id, Path(entry.csv_location).parent) for entry in entries
    )
    assert max(shard_counts.values()) <= 15


def test_index_rows_are_shuffled_only_to_parallelize_reads(
    spark, store, setting, monkeypatch, capsys
):
    def explain_and_publish(table, df, **options):
        df.explain()
        return loads.publish(table, df, **options)

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("portalworks.sinks.downloads.publish", explain_and_publish)
    downloads = Downloads(store)
    records_df = spark.range(2).selectExpr("'r' resource_id", "map('n', '1') record")
    entries_df = downloads.refresh(make_tables_df(spark, "r", None), records_df, AS_OF)
    entries_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert (
        values(downloads.read(entries_df), "resource_id", "cells")
        == [(None, None)] * 2 + [("r", ["1"])] * 4
    )


def test_row_count_mismatch_fails_only_its_package_and_recovers_on_next_run(
    spark, store, tmp_path, monkeypatch
):
    def write_with_missing_rows(lines_df, *args):
        return write_folders(
            lines_df.filter("format = 'json' OR NOT contains(line, 'lost')"), *args
        )

    write_input_file(
        tmp_path,
        "packages",
        package(
            "p", make_datastore_resource("a", "x"), make_datastore_resource("b", "x")
        ),
        package("q", make_datastore_resource("b", "x")),
    )
    write_input_file(
        tmp_path, "store_records", record("a", x="lost"), record("b", x="1")
    )
    index = Downloads(store).index
    columns = ("package", "csv_rows", "json_rows", "status")
    with monkeypatch.context() as patched:
        patched.setattr(
            "portalworks.sinks.downloads.write_folders", write_with_missing_rows
        )
        resource_downloads_publish(spark, tmp_path, store.root)
    assert values(index.read(), *columns) == [
        ("p", None, 1, "failed"),
        ("p", 1, 1, "failed"),
        ("q", 1, 1, "exported"),
    ]
    resource_downloads_publish(spark, tmp_path, store.root)
    assert values(index.read(), *columns) == [
        (name, 1, 1, "exported") for name in "ppq"
    ]


def test_exports_all_sample_records_in_both_formats(spark, data_dir):
    records_by_id, expected = defaultdict(list), []
    for row in read_table_rows(data_dir, "store_records"):
        records_by_id[row["resource_id"]].append(dict(row["record"]))
    for dataset in read_table_rows(data_dir, "packages"):
        for resource_no, table in enumerate(dataset["resources"] or [], 1):
            if (
                dataset["portal"] == "public"
                and table
                and (table["datastore_active"] or "").lower() == "true"
            ):
                columns = dict.fromkeys(
                    field["id"]
                    for field in table["fields"] or []
                    if field and field["id"]
                )
                lines = [
                    "|".join(row.get(name) or "" for name in columns)
                    for row in records_by_id[table["id"]]
                ] or [None]
                resource_key = {
                    "package": dataset["name"],
                    "resource_no": resource_no,
                    "resource_id": table["id"],
                }
                for export_format, header in (
                    {"csv": "|".join(columns), "json": None}.items() if columns else ()
                ):
                    expected += [
                        resource_key
                        | {
                            "export_format": export_format,
                            "header": header,
                            "cells": line,
                        }
                        for line in lines
                    ]
    assert_same_rows(resource_downloads_publish(spark, data_dir), expected)
