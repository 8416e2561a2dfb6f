"""Test job side effects and state handling: reruns, reports, quarantine tables and restarts."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from portalworks.fields import Field
from portalworks.operators.project import MissingColumnsError
from portalworks.operators.quarantine import explode_problems
from portalworks.plans import (
    AS_OF,
    audits,
    configured,
    extracts,
    feeds,
    mirror,
    permits,
    profiles,
    quality,
    rainfall,
)
from portalworks.plans.custom_sources import run_sources
from portalworks.plans.nightly import Night, nightly_portal_refresh
from portalworks.plans.tickets import ticket_status_history
from portalworks.plans.traffic import page_views_archive_refresh
from portalworks.plans.usage import (
    api_usage_incremental_load,
    download_clicks_monthly_load,
)
from portalworks.sinks.downloads import Downloads
from portalworks.sinks.loads import LoadFailed
from portalworks.sources.registry import SourceRegistry
from tests.odd_tables import PAGE_VIEWS_CSV
from tests.rows import make_file_row, package, record, make_datastore_resource
from tests.support import (
    list_data_files,
    make_df,
    write_input_file,
    read_table_rows,
    values,
)

NEXT_DAY = AS_OF + timedelta(1)


def declared(*names):
    count_attribute = {
        "source_name": "N",
        "target_name": "count",
        "type": "int",
        "notes": "Trees",
    }
    attributes = [count_attribute, {"id": "geometry", "type": "text"}]
    entries = [
        {
            "name": name,
            "format": "csv",
            "url": f"sources/{name}",
            "attributes": attributes,
        }
        for name in names
    ]
    return {
        "config_id": 1,
        "package_name": "trees",
        "engine": "declared",
        "resources": entries,
    }


def test_trust_file_times_skips_files_with_unchanged_mtime(spark, store, tmp_path):
    row_counts = []
    for run_no, modified_at in enumerate((AS_OF, AS_OF, NEXT_DAY)):
        write_input_file(tmp_path / str(run_no), "job_configs", declared("a"))
        write_input_file(
            tmp_path / str(run_no),
            "landed_files",
            make_file_row("sources/a", "N" + "\n1" * run_no, modified_at),
        )
        outcomes_df = configured.configured_resources_load(
            spark, tmp_path / str(run_no), store.root, trust_file_times=True
        )
        row_counts += values(outcomes_df, "row_count")
    assert row_counts == [0, 0, 2]


def test_nightly_run_resumes_after_failure_and_next_run_is_incremental(
    spark, store, tmp_path, monkeypatch
):
    write_input_file(tmp_path, "job_configs", declared("old", "new", "bad"))
    bodies = {
        "sources/old": "N\n1\n2",
        "sources/new": "N\n3",
        "sources/bad": "N\nx",
        "words/list": "count",
    }
    write_input_file(
        tmp_path,
        "landed_files",
        *(make_file_row(path, body) for path, body in bodies.items()),
    )
    cached_resource = make_datastore_resource(
        "b", "v", cache_updated="2026-01-02", created="2026-01-01"
    )
    trees = package(
        "trees",
        make_datastore_resource("a", "gone", name="old"),
        last_refreshed="2020-01-01",
        refresh_rate="Daily",
    )
    write_input_file(tmp_path, "packages", trees, package("benches", cached_resource))
    write_input_file(
        tmp_path, "store_records", record("a", gone="1"), record("b", v="1")
    )

    def rebuild_inventory(_):
        raise OSError("Stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Night, "rebuild_inventory", rebuild_inventory)
        nightly_portal_refresh(spark, tmp_path, store.root)
    summary_df = nightly_portal_refresh(
        spark, tmp_path, store.root, AS_OF.replace(hour=3)
    ).drop("lowest_score")
    assert values(summary_df) == [
        ("benches", None, 0, 0, 0, 0, 1, 1),
        ("trees", "2026-09-01T00:00:00", 2, 3, 1, 2, 0, 2),
    ]
    assert store.table("resources").current().number == 1
    assert values(store.table("export_index").read(), "resource_no", "csv_rows") == [
        (1, 2),
        (2, 1),
    ]
    assert values(
        store.table("quality_scores").read().filter("package = 'trees'"), "freshness"
    ) == [1, 1]

    summary_df = nightly_portal_refresh(spark, tmp_path, store.root, NEXT_DAY).drop(
        "lowest_score"
    )
    assert values(summary_df) == [
        ("benches", None, 0, 0, 0, 0, 1, 0),
        ("trees", "2026-09-01T00:00:00", 0, 0, 1, 0, 0, 2),
    ]

    # A resource's earlier failure is not counted if the current run has no file for it.
    pipeline = Night(store, tmp_path, NEXT_DAY + timedelta(1))
    assert values(pipeline.summary(), "resources_failed") == [0, 0]


def test_nightly_exports_are_written_directly_by_spark_tasks(
    spark, store, tmp_path, monkeypatch
):
    write_input_file(tmp_path, "job_configs", declared("new"))
    write_input_file(tmp_path, "landed_files", make_file_row("sources/new", "N\n3"))
    write_input_file(
        tmp_path,
        "packages",
        package("trees", make_datastore_resource("a", "v", name="old")),
    )
    write_input_file(tmp_path, "store_records", record("a", v="1"))
    monkeypatch.delattr(DataFrameWriter, "text")
    nightly_portal_refresh(spark, tmp_path, store.root)
    exports_df = Downloads(store).read(store.table("export_index").read())
    assert values(exports_df, "resource_no", "export_format", "cells") == [
        (1, "csv", ["1"]),
        (1, "json", ["1"]),
        (2, "csv", ["3", ""]),
        (2, "json", ["3", None]),
    ]


def test_nightly_summary_covers_every_package_and_resource(spark, store, data_dir):
    summary_df = nightly_portal_refresh(spark, data_dir, store.root)
    public_packages = sorted(
        row["name"]
        for row in read_table_rows(data_dir, "packages")
        if row["portal"] == "public"
    )
    assert values(summary_df, "package") == public_packages
    load_attempts = [
        name
        for name in values(store.table("resources").read(), "package")
        if name in public_packages
    ]
    assert values(summary_df, "sum(resources_loaded + resources_failed)") == [
        len(load_attempts)
    ]
    assert set(values(store.table("export_index").read(), "status")) == {"exported"}


@pytest.mark.parametrize("lacking", range(3))
def test_extract_missing_declared_column_is_not_loaded(
    spark, store, samples, tmp_path, lacking
):
    permits_table = pq.read_table(samples / "sf0.001/permits.parquet").drop_columns(
        "extract_date"
    )
    for day in range(3):
        partition_dir = (
            tmp_path / "a b/permits.parquet" / f"extract_date=2026-01-0{day + 1}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            permits_table.drop_columns("units") if day == lacking else permits_table,
            partition_dir / "lines.parquet",
        )
    with pytest.raises(
        MissingColumnsError,
        match=f"2026-01-0{lacking + 1}/lines.parquet has no column 'units'$",
    ):
        extracts.change_aware_load(spark, tmp_path / "a b", store.root)
    assert not list_data_files(store)


@pytest.mark.parametrize(
    ("job", "table", "order", "descending"),
    [
        (audits.job_inventory, "job_inventory", ["package"], False),
        (ticket_status_history, "intake", ["created", "ticket_key", "status_at"], True),
    ],
)
def test_reports_are_globally_sorted_across_files(
    spark, store, samples, setting, job, table, order, descending
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job(spark, samples / "sf0.01", store.root)
    files = sorted(list_data_files(store.table(table)))
    sort_keys = [
        tuple(row.values())
        for path in files
        for row in pq.ParquetFile(path).read(order).to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


def test_portal_sync_check_fails_on_any_difference(spark, store, tmp_path):
    check_results = []
    for new_packages in (
        [package("a"), package("a", portal="staging")],
        [package("b")],
    ):
        write_input_file(tmp_path, "packages", *new_packages)
        audits.portal_sync_compare(spark, tmp_path, store.root)
        check_results.append(
            store.table("portal_differences").current().figures["check"]
        )
    assert check_results == ["passed", "failed"]


def test_strict_mode_failure_does_not_create_table(spark, store, data_dir):
    with pytest.raises(LoadFailed):
        permits.permit_typed_load(spark, data_dir, store.root, strict=True)
    table = store.table("typed_permits")
    assert not table.exists()
    valid_ids = values(permits.permit_typed_load(spark, data_dir, store.root), "row_id")
    assert sorted(valid_ids + values(table.quarantine(), "row_id")) == sorted(
        r["row_id"] for r in read_table_rows(data_dir, "permits")
    )


@pytest.mark.parametrize(
    ("job", "table", "change"),
    [
        (extracts.change_aware_load, "current_permits", "replaced"),
        (extracts.permit_upsert, "merged_permits", "merged"),
    ],
)
def test_extract_loads_resume_from_last_extract(
    spark, store, tmp_path, job, table, change
):
    for days in ([1, 2], [3]):
        for day in days:
            row = {
                "row_id": day,
                "extract_date": date(2026, 1, day),
                "permit_num": "P",
                "revision_num": "0",
            }
            write_input_file(tmp_path, "permits", row | {"units": str(day)})
        job(spark, tmp_path, store.root)
    assert [run.action for run in store.table(table).history()] == [
        "created",
        change,
        "unchanged",
        change,
    ]
    assert values(store.table(table).read(), "units") == [3]


def test_identical_extracts_share_snapshot_even_if_not_consecutive(spark, tmp_path):
    statuses_per_extract = [["a", "b"], ["a", "b", "b"], ["b", "a"], [None], [""]]
    day_statuses = (
        (day, status)
        for day, statuses in enumerate(statuses_per_extract, 1)
        for status in statuses
    )
    rows = (
        {"row_id": n, "extract_date": date(2026, 1, day), "status": status}
        for n, (day, status) in enumerate(day_statuses)
    )
    write_input_file(tmp_path, "permits", *rows)
    report_df = extracts.content_addressed_snapshots(spark, tmp_path)
    assert values(
        report_df,
        "day(extract_date)",
        "day(first_seen)",
        "written",
        "row_count",
        "column_count",
    ) == [
        (1, 1, True, 2, 14),
        (2, 2, True, 3, 14),
        (3, 1, False, 2, 14),
        (4, 4, True, 1, 14),
        (5, 5, True, 1, 14),
    ]


def test_fingerprints_match_iff_tables_are_equal(spark, data_dir):
    tables = defaultdict(Counter)
    for row in read_table_rows(data_dir, "store_records"):
        tables[row["resource_id"]][
            frozenset(cell for cell in row["record"] if cell[1] is not None)
        ] += 1
    first_id_by_content = {}
    expected = [
        (
            key,
            rows.total(),
            first_id_by_content.setdefault(frozenset(rows.items()), key),
        )
        for key, rows in sorted(tables.items())
    ]
    assert (
        values(
            profiles.table_fingerprints(spark, data_dir),
            "resource_id",
            "row_count",
            "same_as",
        )
        == expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    readings = read_table_rows(data_dir, "gauge_readings")
    for name, row_count, non_empty_count, approx_distinct, is_constant in values(
        profiles.approximate_table_profile(spark, data_dir)
    ):
        non_empty = [
            row[name]
            for row in readings
            if row[name] == row[name] and row[name] not in (None, "")
        ]
        assert (row_count, non_empty_count, is_constant) == (
            len(readings),
            len(non_empty),
            False,
        )
        assert approx_distinct == pytest.approx(len(set(non_empty)), rel=0.05, abs=2)


def test_rainfall_rewrites_only_recent_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    write_input_file(
        tmp_path,
        "gauge_sites",
        {"site_id": 1, "channels": [{"id": "c", "name": "rainfall"}]},
        {"site_id": 2},
    )
    site_dates = [
        (1, "2024-05-05"),
        (1, "2025-05-05"),
        (1, "2025-12-25"),
        (2, "2025-05-05"),
        (3, "2025-05-05"),
    ]
    write_input_file(
        tmp_path,
        "gauge_readings",
        *(
            (site, "c", f"{d}T00:00:00", 1.0, datetime.fromisoformat(d))
            for site, d in site_dates
        ),
    )
    table = store.table("rainfall", partition_by=["year"])
    rainfall.rainfall_incremental_append(spark, tmp_path, store.root)
    before, after = (dict(table.partitions(version)) for version in table.history())
    assert before["2024"] == after["2024"] and before["2025"] != after["2025"]
    files = list_data_files(table)
    assert (
        rainfall.rainfall_incremental_append(spark, tmp_path, store.root).count() == 3
    )
    assert list_data_files(table) == files
    assert values(store.table("rainfall_skipped_sites").read(), "reason") == [
        "no_rainfall_channel",
        "unknown_site",
    ]


def test_rainfall_after_watermark_is_loaded_in_any_date_format(spark, tmp_path):
    write_input_file(
        tmp_path,
        "gauge_sites",
        {"site_id": 1, "channels": [{"id": "c", "name": "rainfall"}]},
    )
    days = [
        "2025-3-5",
        "2025/03/05",
        "2025-03-6",
        "2025-03/05",
        "2025-10-1",
        "2025-3-4",
        "2025/02/28",
    ]
    write_input_file(
        tmp_path,
        "gauge_readings",
        (1, "c", "2025-03-05T00:00:00", 0.0, datetime(2025, 3, 5)),
    )
    write_input_file(
        tmp_path,
        "gauge_readings",
        *((1, "c", f"{day}t1:00:00", 1.0, datetime(2026, 1, 1)) for day in days),
    )
    assert values(
        rainfall.rainfall_incremental_append(spark, tmp_path), "sum(rainfall)"
    ) == [5]


def test_latest_api_usage_day_is_overwritten_not_duplicated(spark, store, tmp_path):
    def run_load(day):
        loaded_df = api_usage_incremental_load(
            spark, tmp_path, store.root, [datetime(2026, 2, day)]
        )
        return values(loaded_df, "dayofyear(usage_date)")

    write_input_file(
        tmp_path,
        "api_usage",
        *({"usage_date": date(2026, 1, 31) + timedelta(offset)} for offset in range(4)),
    )
    assert run_load(4) == run_load(4) == [31, 32, 33]
    write_input_file(
        tmp_path,
        "api_usage",
        {"usage_date": date(2026, 2, 1)},
        {"usage_date": date(2026, 2, 2)},
    )
    files = list_data_files(store)
    assert run_load(3) == [31, 32, 33] and list_data_files(store) == files
    assert run_load(5) == [31, 32, 33, 33, 34]


def test_each_completed_download_month_is_appended_once(spark, store, tmp_path):
    body = "URL Clicked,Clicks\nfiles.portal.example/dataset/id-a/f.csv,1\nfiles.portal.example/dataset/id-b/f.csv,1"
    write_input_file(
        tmp_path,
        "landed_files",
        *(
            make_file_row(f"downloads/{month}/r.csv", body)
            for month in (202608, 202609)
        ),
    )
    write_input_file(tmp_path, "packages", package("a"))
    row_counts = [
        download_clicks_monthly_load(
            spark, tmp_path, store.root, AS_OF + timedelta(n)
        ).count()
        for n in (0, 29, 30)
    ]
    assert row_counts == [2, 2, 4]
    assert values(store.table("download_unknown_packages").read()) == [("id-b", 2)]


def test_archived_periods_are_not_reprocessed(spark, store, tmp_path):
    write_input_file(
        tmp_path,
        "landed_files",
        *(
            make_file_row(f"page_views/s/monthly/{month}/r.csv", PAGE_VIEWS_CSV)
            for month in (202604, 202608)
        ),
    )
    page_views_archive_refresh(spark, tmp_path, store.root)
    write_input_file(
        tmp_path,
        "landed_files",
        make_file_row("page_views/s/monthly/202607/late.csv", PAGE_VIEWS_CSV),
    )
    files = list_data_files(store)
    assert page_views_archive_refresh(spark, tmp_path, store.root).count() == 2
    assert list_data_files(store) == files
    periods = [run.figures["periods"] for run in store.table("page_views").history()]
    assert periods == [["monthly to 2026-04-30"], ["monthly to 2026-08-31"]]


def test_period_with_only_invalid_rows_is_quarantined_once(spark, store, tmp_path):
    invalid_csv = PAGE_VIEWS_CSV.replace("a,1", "a,y")
    write_input_file(tmp_path, "packages")
    write_input_file(
        tmp_path,
        "landed_files",
        make_file_row("page_views/s/monthly/202608/r.csv", invalid_csv),
    )
    write_input_file(
        tmp_path,
        "landed_files",
        make_file_row("downloads/202608/r.csv", "URL Clicked,Clicks\na,z"),
    )
    for _ in range(2):
        assert page_views_archive_refresh(spark, tmp_path, store.root).isEmpty()
        assert download_clicks_monthly_load(spark, tmp_path, store.root).isEmpty()
    assert values(
        explode_problems(store.table("page_views").quarantine()), "raw_value"
    ) == ["x", "y"]
    assert values(
        explode_problems(store.table("download_clicks").quarantine()), "raw_value"
    ) == ["z"]


def test_mirrored_files_are_skipped_on_rerun(spark, store, tmp_path):
    entries = [
        {"name": name, "url": f"uploads/{name}"} for name in ("new", "changed", "lost")
    ]
    write_input_file(
        tmp_path,
        "job_configs",
        {"config_id": 1, "package_name": "a", "engine": "upload", "resources": entries},
    )
    write_input_file(
        tmp_path,
        "packages",
        package("a", {"id": "r", "name": "changed", "created": "2020-01-01"}),
    )
    changed_file = make_file_row(
        "uploads/changed", None, AS_OF.replace(microsecond=120)
    )
    write_input_file(
        tmp_path, "landed_files", make_file_row("uploads/new", None), changed_file
    )
    runs = [
        values(
            mirror.remote_file_sync(spark, tmp_path, store.root), "action", "size_mb"
        )
        for _ in range(2)
    ]
    assert runs == [
        [("create", 0.2), ("no_file", None), ("patch", 0.2)],
        [("no_file", None), ("skip", None), ("skip", None)],
    ]
    assert values(store.table("mirror_errors").read()) == [("a", "no_file", 1)]


def test_centre_registry_skips_reload_when_mtime_or_content_is_unchanged(
    spark, store, tmp_path
):
    body = json.dumps(
        [
            dict.fromkeys(
                ("loc_id", "agency", "program_name", "programTypes", "lat", "lng")
            )
        ]
    )
    for run_name, modified_at in (
        ("first", AS_OF),
        ("untouched", AS_OF),
        ("touched", NEXT_DAY),
    ):
        missing_column_file = make_file_row("centres/b", body.replace("lng", "lon"))
        write_input_file(
            tmp_path / run_name,
            "landed_files",
            make_file_row("centres/a", body, modified_at),
            missing_column_file,
        )
        feeds.centre_registry_load(spark, tmp_path / run_name, store.root)
    table = store.table("family_centres")
    assert [run.action for run in table.history()] == ["created", "unchanged"]
    assert values(explode_problems(table.quarantine(), "path")) == [
        ("centres/b", "missing_column", "lng", None)
    ]


def test_empty_tables_are_newly_empty_without_prior_state(spark, store, tmp_path):
    write_input_file(
        tmp_path,
        "packages",
        package(
            "a", make_datastore_resource("filled"), make_datastore_resource("empty")
        ),
    )
    write_input_file(tmp_path, "store_records", record("filled"))
    run_times = (datetime(2026, 3, 1), AS_OF, NEXT_DAY)
    transitions = [
        values(
            audits.empty_tables_transition(spark, tmp_path, store.root, [ts]),
            "transition",
        )
        for ts in run_times
    ]
    assert transitions == [
        ["newly_empty"] * 2,
        ["recovered", "still_empty"],
        ["still_empty"],
    ]


def test_score_history_is_written_once_and_rounded_to_three_decimals(
    spark, store, tmp_path
):
    metadata = {
        "notes": "n",
        "topics": "Health",
        "owner_email": "someone@city.example",
        "refresh_rate": "Monthly",
    }
    resource = make_datastore_resource("r") | {
        "fields": [{"id": "PLACE_NAME", "notes": "Where"}]
    }
    write_input_file(
        tmp_path,
        "packages",
        package("a", resource, make_datastore_resource("empty", "x"), **metadata),
    )
    write_input_file(
        tmp_path,
        "store_records",
        record("r", PLACE_NAME="1"),
        record("r", PLACE_NAME="2"),
    )
    write_input_file(
        tmp_path, "landed_files", make_file_row("words/list", "place\nname")
    )
    write_input_file(tmp_path, "job_configs")
    for _ in range(2):
        scores_df = quality.quality_scores_run(spark, tmp_path, store.root)
    assert values(
        scores_df,
        "metadata",
        "metadata_code",
        "usability",
        "completeness",
        "score",
        "grade",
    ) == [
        (
            0.875,
            "~metadata_missing:information_url",
            1,
            1,
            pytest.approx(0.88125),
            "Gold",
        )
    ]
    history = store.table("quality_scores")
    assert (
        values(history.read(), "score"),
        values(history.quarantine(), "resource_no"),
    ) == ([0.881], [2])
    assert history.current().figures == {"packages": 1, "resources": 1}
    write_input_file(
        tmp_path, "packages", package("unscored", make_datastore_resource("empty", "x"))
    )
    assert values(
        quality.quality_by_division(spark, tmp_path), "packages", "scored", "not_scored"
    ) == [(1, 1, 2)]
    assert [
        quality.quality_scores_run(spark, tmp_path, as_of=NEXT_DAY, force=f).count()
        for f in (False, True)
    ] == [0, 1]


def test_source_missing_declared_columns_does_not_fail_other_sources(spark, store):
    registry = SourceRegistry()
    for name, column in (("whole", "a"), ("lacking", "b")):
        registry.register(name, [Field(column)])(
            lambda spark, _: make_df(spark, "a STRING", ("x",))
        )
    with pytest.raises(ValueError):
        registry.register("whole")(print)
    report_df = run_sources(store, "unused", ["lacking", "other", "whole"], registry)
    assert values(report_df) == [
        ("lacking", "failed", None),
        ("other", "unknown", None),
        ("whole", "loaded", 1),
    ]
