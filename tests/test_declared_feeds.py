"""Tests for paginated, filename-templated and upserted resources, and layers whose field lists define their schemas."""

import json
import re
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from itertools import count
from portalworks.operators.quarantine import explode_problems
from portalworks.plans.layers import layer_fields_load, get_layer_store
from tests.plain import (
    as_object,
    parse_csv,
    read_feed_files,
    parse_json_records,
    read,
    cast_record,
)
from tests.rows import make_file_row
from tests.support import write_input_file, values

ASSET_COLUMNS = {
    "asset_id": ("asset_id", "int"),
    "installed": ("installed", "timestamp", "epoch"),
}
COLUMNS = "asset_id installed geometry date_from_filename lot_number spaces case_id status_desc".split()


def write_landed_files(data_dir, bodies, day=1):
    write_input_file(
        data_dir,
        "landed_files",
        *(
            make_file_row(path, body, datetime(2026, 1, day))
            for path, body in bodies.items()
        ),
    )


def make_feature_page(*properties, **top_level_fields):
    point = {"type": "Point", "coordinates": [1.5, 2]}
    return json.dumps(
        {"features": [{"properties": props, "geometry": point} for props in properties]}
        | top_level_fields
    )


def make_asset(asset_id, district="North Quay"):
    return {"asset_id": asset_id, "installed": None, "district": district}


def expected_paged_rows(folder, bodies):
    """Yield the expected rows of a paginated batch. Any None means the whole batch should be rejected."""
    for page_no in count():
        path = f"{folder}/page-{page_no}.json"
        if (features := parse_json_records(bodies.get(path), "$.features")) is None:
            yield None
            return
        for record_no, feature in enumerate(features, 1):
            if (properties := as_object(feature.get("properties"))).get(
                "district"
            ) == "North Quay":
                row = cast_record(properties, ASSET_COLUMNS)
                metadata = {
                    "path": path,
                    "record_no": record_no,
                    "geometry": read(feature.get("geometry")),
                }
                yield (
                    row | metadata if row and row.keys() <= properties.keys() else None
                )
        document = json.loads(bodies[path])
        if (as_object(document.get("properties")) | document).get(
            "exceededTransferLimit"
        ) is not True:
            return


def expected_rows(data_dir):
    bodies = {
        file["path"]: file["body"] for file in read_feed_files(data_dir, "assets")
    }
    folders = {path.rpartition("/")[0] for path in bodies}
    batches = defaultdict(
        list, {folder: list(expected_paged_rows(folder, bodies)) for folder in folders}
    )
    for file in read_feed_files(data_dir, "occupancy"):
        if path_match := re.fullmatch(
            r"(occupancy/[^/]+)/occupancy-(20\d\d)-[qQ]([1-4])\.csv", file["path"]
        ):
            header, records = parse_csv(file["body"])
            batches[path_match[1]] += (
                [] if {"Lot Number", "Spaces"} <= set(header) else [None]
            )
            for record_no, record in enumerate(records, 1):
                row = cast_record(
                    record, {"lot_number": ("Lot Number", "int"), "spaces": "Spaces"}
                )
                metadata = {
                    "path": file["path"],
                    "record_no": record_no,
                    "date_from_filename": f"{path_match[2]}-{path_match[3]}",
                }
                batches[path_match[1]].append(row and row | metadata)
    latest_cases = {}
    for file in sorted(
        read_feed_files(data_dir, "hazards"),
        key=lambda file: (file["modified_at"], file["path"]),
    ):
        records = parse_json_records(file["body"]) or []
        rows = [
            cast_record(
                record, {"case_id": ("case_id", "int"), "status_desc": "status_desc"}
            )
            for record in records
        ]
        if all(
            row and row["case_id"] is not None and "status_desc" in record
            for row, record in zip(rows, records)
        ):
            latest_cases |= {
                row["case_id"]: row | {"path": file["path"], "record_no": i}
                for i, row in enumerate(rows, 1)
            }
    for resource, rows in (batches | {"hazards": list(latest_cases.values())}).items():
        yield from (
            dict.fromkeys(COLUMNS) | row | {"resource": resource}
            for row in rows
            if all(rows)
        )


def test_layer_schemas_are_derived_from_field_lists(spark, store, tmp_path):
    def make_field_list(**field_types):
        return json.dumps(
            {
                "fields": [
                    None,
                    *(
                        {"name": n, "type": f"esriFieldType{t}"}
                        for n, t in field_types.items()
                    ),
                ]
            }
        )

    bodies = {
        "layers/a.json": make_field_list(
            SHAPE__Area="Blob", n="OID", Secret="String", at="Date", geometry="Single"
        ),
        "assets/a/1.json": make_feature_page(
            {"n": " 7", "at": 86_400_000, "geometry": 0.5, "Secret": "s"},
            {"n": 1.5},
            {"N": 1},
        ),
        "layers/untyped.json": make_field_list(n="OID", picture="Raster"),
        "assets/untyped/1.json": make_feature_page({"n": 1}),
        "layers/torn.json": make_field_list(n="String"),
        "assets/torn/1.json": make_feature_page({"n": 1}),
        "layers/lost.json": "{",
    }
    write_landed_files(tmp_path / "1", bodies)
    write_landed_files(
        tmp_path / "2",
        bodies
        | {"assets/torn/1.json": make_feature_page({"n": 2}), "assets/torn/2.json": ""},
    )
    for run_id in "12":
        cells_df = layer_fields_load(
            spark, tmp_path / run_id, store.root, deleted=["secret"]
        )
    value_expr = "concat_ws('/', text_value, int_value, float_value, time_value)"
    assert values(
        cells_df, "layer", "feature_no", "field_no", "declared_type", value_expr
    ) == [
        ("a", 1, 3, "int", "7"),
        ("a", 1, 5, "timestamp", "1970-01-01 19:00:00"),
        ("a", 1, 6, "float", "0.5"),
        ("a", 3, 3, "int", ""),
        ("a", 3, 5, "timestamp", ""),
        ("a", 3, 6, "float", ""),
    ]
    assert values(get_layer_store(store).read("torn"), "n") == ["1"]
    assert set(values(cells_df, "longitude", "latitude")) == {(1.5, 2)}
    problems_df = explode_problems(
        get_layer_store(store).quarantine().filter("resource_key = 'a'"), "record_no"
    )
    assert values(problems_df) == [(2, "bad_value", "n", "1.5")]
    assert values(store.table("layers").read(), "refusal") == [
        None,
        "no type for picture",
        "unreadable assets/torn/2.json",
        "unreadable field list",
    ]
