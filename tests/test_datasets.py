"""Tests for loading YAML-declared datasets from real files. All configs and data are synthetic."""

import json
from datetime import date

import pytest
import yaml

from portalworks import cli
from portalworks.plans.datasets import load_datasets, get_resource_table
from portalworks.sources.registry import SourceRegistry
from portalworks.streaming.sinks import catch_up
from tests.support import make_df, values

NAME_ATTRIBUTE = {
    "source_name": "Path",
    "target_name": "line",
    "type": "text",
    "info": {"notes": "Name of the path"},
}
GEOMETRY_ATTRIBUTE = {"id": "geometry", "type": "text"}
POINT = '{"type":"Point","coordinates":[2.0,1.0]}'


def features(*properties):
    return json.dumps(
        {
            "features": [
                {"properties": props, "geometry": json.loads(POINT)}
                for props in properties
            ]
        }
    )


@pytest.fixture
def landing(tmp_path):
    def write_file(path, text, encoding="utf-8"):
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode(encoding))

    write_file.path = str(tmp_path / "landing")
    return write_file


def test_each_source_type_loads_declared_columns(spark, store, landing):
    csv_text = 'Path,LAT,x,extra\r\n"é\n1",1,2,3\r\n'
    record = {"Path": "é\n1", "Y": 1, "lng": "2"}
    landing("host.example/a b/latin.csv", csv_text, "latin1")
    landing("marked.csv", csv_text, "utf-8-sig")
    landing("book.xlsx.Sheet 1.csv", csv_text)
    landing("series-2024.csv", csv_text, "utf-8-sig")
    landing("nested.json", json.dumps({"data": [0, [record]]}))
    landing("lines.jsonl", json.dumps(record) + "\n{broken\n")
    landing("shapes.geojson", features(record))
    landing(
        "service/0/page-1.json", features(record | {"WARD": "North"}, {"WARD": "South"})
    )
    registry = SourceRegistry()
    registry.register("paths")(
        lambda spark, _: make_df(spark, "Path STRING, lat INT, lon INT", ("é\n1", 1, 2))
    )
    resources = {
        "latin": {
            "url": "https://host.example/a b/latin.csv?v=1",
            "format": "CSV",
            "encoding": "latin1",
        },
        "marked": {"url": "marked.csv", "format": "csv", "encoding": "utf-8-sig"},
        "sheet": {"url": "book.xlsx", "format": "xlsx", "sheet": "Sheet 1"},
        "series": {"url": "series-yyyy.csv", "format": "csv", "multi": True},
        "nested": {"url": "nested.json", "format": "json", "jsonpath": "$.data.1"},
        "lines": {"url": "lines.jsonl", "format": "jsonl"},
        "shapes": {"url": "shapes.geojson", "format": "geojson"},
        "../[pages]": {
            "url": "service/0",
            "format": "geojson",
            "feature_service": True,
            "query_params": "WARD ='North'",
        },
        "custom": {"url": "unused", "format": "json", "custom_reader": "paths"},
    }
    configs = {
        name: entry | {"attributes": [NAME_ATTRIBUTE, GEOMETRY_ATTRIBUTE]}
        for name, entry in resources.items()
    }
    report_df = load_datasets(
        store,
        {"parks": {"resources": configs}},
        landing.path,
        registry=registry,
        export_formats=(),
    )
    assert values(report_df, "action", "error") == [("created", None)] * len(resources)
    for name in resources:
        df = get_resource_table(store, "parks", name).read()
        assert (df.columns, values(df)) == (
            ["line", "geometry"],
            [("é\n1", POINT)],
        ), name


def test_multi_file_resource_derives_period_from_filename(store, landing):
    for period in ("2023_q1", "2023_Q2", "1999_q1", "2023_q5"):
        landing(f"lots_{period}.csv", "Path\na")
    attributes = [NAME_ATTRIBUTE, {"id": "date_from_filename", "type": "text"}]
    entry = {
        "url": "lots_yyyy_qq.csv",
        "format": "csv",
        "multi": True,
        "attributes": attributes,
    }
    load_datasets(
        store, {"p": {"resources": {"r": entry}}}, landing.path, export_formats=()
    )
    assert values(get_resource_table(store, "p", "r").read()) == [
        ("a", "2023-1"),
        ("a", "2023-2"),
    ]


def test_handles_special_characters_in_names_and_duplicate_columns(store, landing):
    landing("report [final].csv", "Type,type,a,a,Problems , b\n1,2,3,4,5,6")
    column_map = {
        "Type": "upper",
        "type": "lower",
        "a": "a",
        "Problems": "Problems",
        " b": "b",
    }
    attributes = [
        {"source_name": source, "target_name": target, "type": "int"}
        for source, target in column_map.items()
    ]
    entry = {"url": "report [final].csv", "format": "csv", "attributes": attributes}
    resources = {"whole": entry, "split": entry | {"quoted_line_breaks": False}}
    load_datasets(
        store, {"p": {"resources": resources}}, landing.path, export_formats=()
    )
    for name in resources:
        assert values(get_resource_table(store, "p", name).read()) == [(1, 2, 4, 5, 6)]


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_directory_load_fails_on_mismatched_csv_headers(
    store, landing, quoted_line_breaks
):
    entry = {
        "url": "parts",
        "format": "csv",
        "quoted_line_breaks": quoted_line_breaks,
        "attributes": [NAME_ATTRIBUTE],
    }
    actions = []
    for name, text in {
        "a": "Path, n\r\nx,1\r\n",
        "b": '"Path", n\ny,2',
        "c": " n,Path\n3,z",
    }.items():
        landing(f"parts/{name}.csv", text, "utf-8-sig")
        report_df = load_datasets(
            store, {"p": {"resources": {"r": entry}}}, landing.path, export_formats=()
        )
        actions += values(report_df, "action")
    assert actions == ["created", "replaced", "failed"]
    assert values(get_resource_table(store, "p", "r").read()) == ["x", "y"]


def test_reads_long_multiline_header_and_rejects_colliding_urls(store, landing):
    landing("a.csv", '"' + "x\n" * 150 + '",Path\n1,last')
    landing("host.example/b.csv", "Path\nx")
    urls = {
        "long": "a.csv",
        "2024": "https://host.example/b.csv?year=2024",
        "2025": "//host.example/b.csv?year=2025",
    }
    resources = {
        name: {"url": url, "format": "csv", "attributes": [NAME_ATTRIBUTE]}
        for name, url in urls.items()
    }
    report_df = load_datasets(
        store, {"p": {"resources": resources}}, landing.path, export_formats=()
    )
    assert values(report_df, "resource", "error LIKE '%same file'") == [
        ("2024", True),
        ("2025", True),
        ("long", None),
    ]
    assert values(get_resource_table(store, "p", "long").read()) == ["last"]


def test_full_refresh_and_upsert_lifecycle(store, landing):
    attributes = [NAME_ATTRIBUTE, {"id": "day", "type": "date", "format": "%m/%d/%Y"}]
    full_refresh = {"url": "whole.json", "format": "json", "attributes": attributes}
    upsert = {
        "url": "keyed.csv",
        "format": "csv",
        "attributes": attributes,
        "datastore_upsert": {"primary_key": "line"},
    }

    def load(json_text, csv_text):
        landing("whole.json", json_text)
        landing("keyed.csv", csv_text)
        datasets = {"p": {"resources": {"whole": full_refresh, "keyed": upsert}}}
        return values(
            load_datasets(store, datasets, landing.path, export_formats=["csv"]),
            "action",
        )

    initial_inputs = (
        '[{"Path": "a"}]',
        "Path,day\na,1/1/2020\nb,1/1/2020\na,2/2/1800\n,1/1/2020",
    )
    assert load(*initial_inputs) == ["created"] * 2
    assert load(*initial_inputs) == ["unchanged"] * 2
    assert load('[{"Path": "b"}]', "day,Path\n,b") == ["merged", "replaced"]
    assert load('[{"Path": "cut', "Path\nc") == ["failed"] * 2
    assert load("", "") == ["failed"] * 2
    assert values(get_resource_table(store, "p", "keyed").read()) == [
        ("a", date(1800, 2, 2)),
        ("b", None),
    ]
    assert values(store.table("p/whole/exports/csv").read()) == [("b", None)]


def test_cli_commands_end_to_end(spark, samples, store, landing, tmp_path, capsys):
    config_path = tmp_path / "parks.yaml"
    entry = {"url": "a.csv", "format": "csv", "attributes": [NAME_ATTRIBUTE]}
    config_path.write_text(
        yaml.safe_dump(
            {
                "parks": {
                    "title": "Parks",
                    "topics": ["Gardens"],
                    "resources": {"paths": entry},
                }
            }
        )
    )
    assert cli.main(["validate", str(tmp_path)]) == 1
    stdout = capsys.readouterr().out
    assert "bad_topic" in stdout and "missing_title" not in stdout

    load_args = [
        "load",
        str(config_path),
        "--landing",
        landing.path,
        "--store",
        store.root,
    ]
    assert cli.main(load_args) == 1
    for text in ("Path\nold", "Path\nnew"):
        landing("a.csv", text)
        assert cli.main(load_args) == 0
    table = get_resource_table(store, "parks", "paths")
    assert (
        cli.main(["compare", table.root, "1"]) == 1 and "old" in capsys.readouterr().out
    )
    cli.main(["restore", table.root, "1"])
    assert cli.main(["compare", table.root, "1"]) == 0
    cli.main(["compact", table.root])
    assert (table.current().action, table.current().dictionary) == (
        "compacted",
        table.version(1).dictionary,
    )
    cli.main(["history", table.root])
    assert values(table.read()) == ["old"] and "restored" in capsys.readouterr().out

    run_args = [
        "run",
        "stalest_packages",
        "--data",
        str(samples / "sf0.01"),
        "--as-of",
        "2026-09-01",
        "--set",
        "limit=2",
    ]
    cli.main([*run_args, "--output", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "position") == [1, 2]
    cli.main(["list"])
    assert "stalest_packages: Record" in capsys.readouterr().out
