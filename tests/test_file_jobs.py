"""Compare the file ingestion jobs with row-by-row reference implementations in plain Python."""

import calendar
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from portalworks.functions.dates import KNOWN_FORMATS
from portalworks.operators.quarantine import explode_problems
from portalworks.plans import (
    assets,
    config_checks,
    configured,
    custom_sources,
    feeds,
    logs,
    permits,
    traffic,
    usage,
)
from portalworks.statements import load_sql
from portalworks.streaming.jobs import (
    stream_configured_resources_load,
    stream_landed_votes_ingest,
)
from tests.plain import (
    INVALID,
    TYPES,
    as_object,
    csv_rows,
    parse_csv,
    read_feed_files,
    iter_json_records,
    parse_json_records,
    parse_json,
    make_point,
    read,
    cast_record,
)
from tests.support import (
    assert_same_rows,
    write_input_file,
    query,
    read_table_rows,
    values,
)

DATE_FORMAT = "%Y-%m-%d"
VOTE_COLUMNS = {
    "last_name": "Last Name",
    "committee": "Committee",
    "item_number": "Agenda Item #",
    "vote": "Vote",
}


def test_council_votes(spark, data_dir):
    extra_columns = {
        "term": "Term",
        "first_name": "First Name",
        "voted_at": "Date/Time",
        "result": "Result",
    }
    votes = csv_rows(
        read_feed_files(data_dir, "votes"),
        item_title="Agenda Item Title",
        **VOTE_COLUMNS,
        **extra_columns,
    )
    expected = [
        vote
        | {"item_title": vote["item_title"] and vote["item_title"].replace("\x92", "'")}
        for vote in votes
    ]
    assert_same_rows(feeds.council_votes_csv_load(spark, data_dir), expected)


def test_streamed_votes(spark, data_dir):
    assert_same_rows(
        stream_landed_votes_ingest(spark, data_dir),
        csv_rows(read_feed_files(data_dir, "votes"), **VOTE_COLUMNS),
    )


def test_occupancy(spark, data_dir):
    columns = {"lot_number": "Lot Number", "location": "Location", "spaces": "Spaces"}
    expected = [
        row | {"date_from_filename": "-".join(filter(None, match.groups()))}
        for row in csv_rows(
            read_feed_files(data_dir, "occupancy"),
            peak_occupancy="Peak Occupancy %",
            **columns,
        )
        if (
            match := re.fullmatch(
                r"occupancy-(20\d\d)(?:-[qQ]([1-4]))?\.csv", row["path"].split("/")[-1]
            )
        )
    ]
    assert_same_rows(feeds.occupancy_templated_load(spark, data_dir), expected)


def test_bylaws(spark, data_dir):
    columns = {
        "bylaw_number": ("bylawNo", "int"),
        "bylaw_name": ("displayName", "text"),
        "enacted": ("enacted", "date", "%b %d, %Y"),
        "details": ("detailFields", "json"),
    }
    expected = [
        row | {"path": path, "record_no": record_no}
        for path, record_no, record in iter_json_records(
            read_feed_files(data_dir, "bylaws"), "$.data.1"
        )
        if all(spec[0] in record for spec in columns.values())
        and (row := cast_record(record, columns))
    ]
    assert_same_rows(feeds.bylaw_json_load(spark, data_dir), expected)


def features(data_dir, feed):
    for path, feature_no, feature in iter_json_records(
        read_feed_files(data_dir, feed), "$.features"
    ):
        yield {"path": path, "feature_no": feature_no}, as_object(
            feature.get("properties")
        ), feature.get("geometry")


def test_zones(spark, data_dir):
    columns = {name: (name, "int") for name in ("zone_id", "humps", "installed")} | {
        "street": "street"
    }
    redundant = (
        "longitude latitude shape__length shape__area lat long lon x y index_".split()
    )
    expected = []
    for feature_key, properties, geometry in features(data_dir, "zones"):
        if row := cast_record(properties, columns):
            extras = ",".join(
                sorted(
                    key
                    for key in properties
                    if key not in columns and key.lower() not in redundant
                )
            )
            geometry_fields = {
                "geometry": read(geometry),
                "geometry_type": geometry and geometry["type"],
            }
            expected.append(
                feature_key | row | geometry_fields | {"extra_properties": extras}
            )
    assert_same_rows(feeds.zone_geojson_load(spark, data_dir), expected)


def test_asset_pages(spark, store, data_dir):
    columns = {
        "asset_id": ("asset_id", "int"),
        "location": "location",
        "asset_type": "type",
        "installed": ("installed", "timestamp", "epoch"),
    }
    expected = []
    for feature_key, properties, geometry in features(data_dir, "assets"):
        if properties.get("district") == "North Quay" and (
            row := cast_record(properties, columns)
        ):
            x, y = map(float, geometry["coordinates"]) if geometry else (None, None)
            expected.append(
                feature_key
                | row
                | {"longitude": x, "latitude": y, "geometry": read(geometry)}
            )
    assert_same_rows(
        assets.asset_feature_pages_load(spark, data_dir, store.root), expected
    )
    assert store.table("assets").current().figures == {
        "without_geometry": sum(not row["geometry"] for row in expected)
    }


@pytest.mark.parametrize(
    "where",
    [
        "X < -79",
        "installed > 0",
        "type = 'Type'",
        "lower(`Ward no`) IN ('in') AND x < 0",
    ],
)
def test_row_filter_applies_to_typed_properties(spark, tmp_path, where):
    matching = {
        "asset_id": 1,
        "X": -79.5,
        "installed": 10**12,
        "type": "Type",
        "Ward no": "IN",
    }
    non_matching = [
        {"asset_id": 2, "X": -8.5, "installed": -1, "type": "type"},
        {"asset_id": 3, "X": "n/a"},
    ]
    body = json.dumps(
        {
            "features": [
                {"properties": properties} for properties in (matching, *non_matching)
            ]
        }
    )
    write_input_file(
        tmp_path,
        "landed_files",
        ("assets/a/page-0.json", "assets", datetime(2026, 1, 1), 1, body),
    )
    assert values(
        assets.asset_feature_pages_load(spark, tmp_path, where=where), "asset_id"
    ) == [1]


def facility_statuses(data_dir):
    assets_by_id = defaultdict(list)
    for feature_key, properties, _ in features(data_dir, "assets"):
        coord_columns = {"longitude": ("X", "float"), "latitude": ("Y", "float")}
        row = cast_record(
            properties,
            {
                "asset_id": ("asset_id", "int"),
                "location": "location",
                "asset_type": "type",
            }
            | coord_columns,
        )
        if row and row["asset_id"] is not None:
            row["geometry"] = make_point(row["longitude"], row["latitude"])
            assets_by_id[row["asset_id"]].append(
                row
                | {
                    "asset_path": feature_key["path"],
                    "feature_no": feature_key["feature_no"],
                }
            )
    columns = {
        "status": "Status",
        "reason": "Reason",
        "posted_at": ("PostedDate", "timestamp", "%Y-%m-%d %H:%M:%S"),
    }
    return [
        asset | status_row | {"status_path": path, "status_no": status_no}
        for path, status_no, record in iter_json_records(
            read_feed_files(data_dir, "asset_status"), "$.locations"
        )
        if (status_row := cast_record(record, columns))
        for asset in assets_by_id[read(record.get("AssetID"), "int")]
    ]


def test_facility_statuses(spark, data_dir):
    assert_same_rows(
        assets.facility_status_join(spark, data_dir), facility_statuses(data_dir)
    )


def test_facility_join_quarantines_unreadable_files_and_invalid_rows(
    spark, store, tmp_path
):
    # Synthetic files, two of them deliberately malformed.
    statuses = [
        {"AssetID": 1, "Status": "Open"},
        {"AssetID": 1, "PostedDate": "soon"},
        {"AssetID": "x"},
    ]
    bodies = {
        ("asset_status", "good"): json.dumps({"locations": statuses}),
        ("asset_status", "cut"): '{"locations": [',
        ("assets", "good"): json.dumps(
            {"features": [{"properties": {"asset_id": 1, "Status": "Closed"}}]}
        ),
        ("assets", "error"): '{"error": 500}',
    }
    write_input_file(
        tmp_path,
        "landed_files",
        *(("/".join(parts), parts[0], None, 1, body) for parts, body in bodies.items()),
    )
    assert values(
        assets.facility_status_join(spark, tmp_path, store.root), "status_no", "status"
    ) == [(1, "Open")]
    problems_df = explode_problems(
        store.table("facility_statuses").quarantine(), "status_path", "asset_path"
    )
    assert values(problems_df, "status_path", "asset_path", "reason", "raw_value") == [
        (None, "assets/error", "unreadable", None),
        ("asset_status/cut", None, "unreadable", None),
        ("asset_status/good", "assets/good", "bad_value", "soon"),
    ]


def test_service_field_types(spark, store, data_dir):
    esri_suffixes = {
        "int": "Integer SmallInteger OID",
        "float": "Double Single",
        "text": "String Geometry",
        "timestamp": "Date",
    }
    type_map = {
        f"esriFieldType{suffix}": dtype
        for dtype, suffixes in esri_suffixes.items()
        for suffix in suffixes.split()
    }
    fields = [
        {
            "path": path,
            "field_no": field_no,
            "field_name": field.get("name"),
            "source_type": field.get("type"),
        }
        for path, field_no, field in iter_json_records(
            read_feed_files(data_dir, "layers"), "$.fields"
        )
    ]
    invalid_paths = {
        field["path"] for field in fields if field["source_type"] not in type_map
    }
    expected = [
        f
        | {
            "declared_type": type_map.get(f["source_type"]),
            "layer_ok": f["path"] not in invalid_paths,
        }
        for f in fields
    ]
    assert_same_rows(assets.service_field_types(spark, data_dir, store.root), expected)
    unmapped_fields = sorted(
        (row["path"], row["field_no"])
        for row in expected
        if row["declared_type"] is None
    )
    assert (
        unmapped_fields
        and values(store.table("layer_errors").read(), "path", "field_no")
        == unmapped_fields
    )


def test_program_events(spark, data_dir):
    columns = {
        "event_id": "EventID",
        "title": "Title",
        "start_time": ("StartTime", "timestamp", "%Y-%m-%dT%H:%M:%S.%fZ"),
        "start_date": ("StartDateLocal", "date", DATE_FORMAT),
        "location_name": "LocationName",
        "status": "Status",
    }
    expected = []
    for file in read_feed_files(data_dir, "programs"):
        for line_no, line in enumerate((file["body"] or "").split("\n"), 1):
            record = read(line, "json") not in (None, INVALID) and parse_json(line)
            if isinstance(record, dict) and (row := cast_record(record, columns)):
                is_full = (
                    record.get("IsFull")
                    if isinstance(record.get("IsFull"), bool)
                    else None
                )
                expected.append(
                    row | {"path": file["path"], "line_no": line_no, "is_full": is_full}
                )
    assert_same_rows(feeds.program_events_jsonl_load(spark, data_dir), expected)


def expected_beach_samples(data_dir):
    columns = {
        "beach_id": ("beachId", "int"),
        "beach_name": "beachName",
        "site_name": "siteName",
        "collection_date": ("collectionDate", "date", DATE_FORMAT),
        "e_coli": ("eColi", "int"),
        "comments": "comments",
        "longitude": ("lon", "float"),
        "latitude": ("lat", "float"),
    }
    return [
        row
        | {
            "path": path,
            "record_no": record_no,
            "geometry": make_point(row["longitude"], row["latitude"], always=True),
        }
        for path, record_no, record in iter_json_records(
            read_feed_files(data_dir, "beaches")
        )
        if (row := cast_record(record, columns))
    ]


def test_beach_samples(spark, data_dir):
    assert_same_rows(
        feeds.beach_samples_load(spark, data_dir), expected_beach_samples(data_dir)
    )


def test_centres(spark, data_dir):
    columns = {
        "loc_id": ("loc_id", "int"),
        "agency": "agency",
        "program_name": "program_name",
    }
    columns |= {name: (name, "float") for name in ("lat", "lng")}
    valid_files = [
        file
        for file in read_feed_files(data_dir, "centres")
        if {*columns, "programTypes"}
        <= set().union(*parse_json_records(file["body"]) or [])
    ]
    expected = []
    for path, record_no, record in iter_json_records(valid_files):
        if row := cast_record(record, columns):
            row["geometry"] = (
                make_point(row["lng"], row["lat"])
                or '{"type": "GeometryCollection", "geometries": []}'
            )
            row["geometry_type"] = parse_json(row["geometry"])["type"]
            row["program_types"] = ", ".join(
                value for value in record.get("programTypes") or [] if value is not None
            )
            expected.append(row | {"path": path, "record_no": record_no})
    assert_same_rows(feeds.centre_registry_load(spark, data_dir), expected)


def test_hazard_cases(spark, data_dir):
    columns = {
        name: name
        for name in ("case_id", "case_type", "address", "hazard_type", "status_desc")
    }
    columns["investigation_date"] = ("investigation_date", "date", DATE_FORMAT)
    files = sorted(
        read_feed_files(data_dir, "hazards"),
        key=lambda file: (file["modified_at"], file["path"]),
    )
    cases = {}
    for path, record_no, record in iter_json_records(files):
        key_parts = [
            record.get(name)
            for name in ("case_id", "investigation_date", "hazard_type")
        ]
        if None not in key_parts and (row := cast_record(record, columns)):
            key = md5("_".join(key_parts).encode()).hexdigest()
            cases[key] = row | {"unique_id": key, "path": path, "record_no": record_no}
    assert_same_rows(feeds.hazard_cases_upsert(spark, data_dir), cases.values())


def test_registered_sources(spark, data_dir):
    sql_jobs = (
        "personal_service_inspections_load",
        "open_tenders_load",
        "awarded_contracts_load",
    )
    rows_by_source = {name: query(data_dir, load_sql(name)) for name in sql_jobs}
    rows_by_source |= {
        "facility_status_join": facility_statuses(data_dir),
        "beach_samples_load": expected_beach_samples(data_dir),
    }
    expected = [
        {"source": name, "status": "loaded", "row_count": len(rows)}
        for name, rows in rows_by_source.items()
    ]
    expected.append(
        {"source": "unknown_source", "status": "unknown", "row_count": None}
    )
    assert_same_rows(custom_sources.registered_sources_run(spark, data_dir), expected)


def test_eco_roof_flags(spark, data_dir):
    eco_roof_permits = {
        row["permit"][:9]
        for row in csv_rows(read_feed_files(data_dir, "eco_roofs"), permit="Permit")
        if row["permit"]
    }
    columns = ("row_id", "extract_date", "permit_num", "revision_num")
    expected = [
        {name: permit[name] for name in columns}
        | {"eco_roof": permit["permit_num"] in eco_roof_permits}
        for permit in read_table_rows(data_dir, "permits")
    ]
    assert_same_rows(permits.eco_roof_permit_flags(spark, data_dir), expected)


def test_dates_in_any_format(spark, data_dir):
    expected = []
    for permit in read_table_rows(data_dir, "permits"):
        attempts = (
            read(permit["completed"], "timestamp", pattern) for pattern in KNOWN_FORMATS
        )
        completed_at = next(
            (attempt for attempt in attempts if attempt is not INVALID), None
        )
        state = "ok" if completed_at else "bad" if permit["completed"] else "missing"
        expected.append(
            {"row_id": permit["row_id"], "completed_at": completed_at, "state": state}
        )
    assert_same_rows(permits.any_format_dates(spark, data_dir), expected)


def read_public_packages(data_dir):
    return [
        package
        for package in read_table_rows(data_dir, "packages")
        if package["portal"] == "public"
    ]


def test_download_clicks(spark, data_dir):
    names_by_id = dict(
        sorted(
            ((p["package_id"], p["name"]) for p in read_public_packages(data_dir)),
            reverse=True,
        )
    )
    expected = []
    for row in csv_rows(
        read_feed_files(data_dir, "downloads"),
        url="URL Clicked",
        clicks=("Clicks", "float"),
    ):
        month = row["path"].split("/")[1]
        if "202409" <= month <= "202608" and read(month, "date", "%Y%m") is not INVALID:
            url_parts = (
                row["url"].split("/")
                if (row["url"] or "").startswith("files.portal.example")
                else [""]
            )
            package_name = names_by_id.get(url_parts[2]) if len(url_parts) > 2 else None
            expected.append(
                row
                | {
                    "month": month,
                    "package_name": package_name,
                    "file_name": url_parts[-1] or None,
                }
            )
    assert_same_rows(usage.download_clicks_monthly_load(spark, data_dir), expected)


def test_page_views(spark, data_dir):
    metric_columns = {
        name.lower(): (name, "float") for name in ("Sessions", "Users", "Views")
    }
    patterns = {"weekly": "%Y%m%d", "monthly": "%Y%m", "yearly": "%Y"}
    expected = []
    for row in csv_rows(
        read_feed_files(data_dir, "page_views"),
        page_url="Page URL",
        bounce_rate=("Bounce Rate %", "float"),
        **metric_columns,
    ):
        site, cadence, period = row["path"].split("/")[1:4]
        if (
            cadence not in patterns
            or (day := read(period, "date", patterns[cadence])) is INVALID
        ):
            continue
        start, end = {
            "weekly": (day - timedelta(6), day),
            "monthly": (
                day,
                day.replace(day=calendar.monthrange(day.year, day.month)[1]),
            ),
            "yearly": (day, date(day.year, 12, 31)),
        }[cadence]
        if loaded_on := next(
            (
                run_date
                for run_date in (date(2026, 6, 1), date(2026, 9, 1))
                if end < run_date
            ),
            None,
        ):
            row |= {
                "site": site,
                "cadence": cadence,
                "period_begin": start,
                "period_end": end,
                "loaded_on": loaded_on,
            }
            expected.append(row)
    assert_same_rows(traffic.page_views_archive_refresh(spark, data_dir), expected)


def test_check_results(spark, data_dir):
    results_by_job = defaultdict(lambda: defaultdict(list))
    for row in csv_rows(
        read_feed_files(data_dir, "logs"), job="job", test="test", status="status"
    ):
        if row["job"]:
            results_by_job[row["path"], row["job"]][row["test"]].append(row["status"])
    checks = ("create", "no_update", "update", "consistent")
    expected = [
        {
            "path": path,
            "job": job,
            "has_duplicates": any(len(results[check]) > 1 for check in checks),
        }
        | {
            f"{check}_status": results[check][0] if len(results[check]) == 1 else None
            for check in checks
        }
        for (path, job), results in results_by_job.items()
    ]
    assert_same_rows(logs.check_results_pivot(spark, data_dir), expected)


def test_detected_points(spark, data_dir):
    expected = []
    for file in read_feed_files(data_dir, "sources"):
        header, records = (
            parse_csv(file["body"]) if file["path"].endswith(".csv") else ([], [])
        )
        lat_cols = [
            name
            for name in header
            if re.fullmatch("(?i)lat|latitude|y|y coordinate|point_y", name)
        ]
        lon_cols = [
            name
            for name in header
            if re.fullmatch("(?i)long?|lng|longitude|x|x coordinate|point_x", name)
        ]
        for record_no, record in enumerate(
            records if lon_cols and lat_cols and "geometry" not in header else [], 1
        ):
            x = read(record[lon_cols[-1]], "float")
            y = read(record[lat_cols[-1]], "float")
            if {x, y} & {None, INVALID}:
                x = y = None
            row = {
                "path": file["path"],
                "record_no": record_no,
                "latitude_column": lat_cols[-1],
                "longitude_column": lon_cols[-1],
            }
            expected.append(
                row | {"longitude": x, "latitude": y, "geometry": make_point(x, y)}
            )
    assert_same_rows(configured.detected_point_geometry(spark, data_dir), expected)


def iter_declared_resources(data_dir, format_filter=None):
    """Yield (key, normalized config entry, file body) for each declared resource that has a landed file."""
    bodies = {
        file["path"]: file["body"] for file in read_table_rows(data_dir, "landed_files")
    }
    for config in read_table_rows(data_dir, "job_configs"):
        for resource_no, entry in enumerate(
            map(as_object, config["resources"] or []), 1
        ):
            file_format = (entry.get("format") or "").lower()
            if (
                config["engine"] == "declared"
                and entry.get("url") in bodies
                and format_filter in (None, file_format)
            ):
                attributes = [
                    normalize_attribute(as_object(attribute))
                    for attribute in entry["attributes"] or []
                ]
                normalized = entry | {
                    "format": file_format,
                    "attributes": attributes,
                    "package": config["package_name"],
                }
                yield {
                    "config_id": config["config_id"],
                    "resource_no": resource_no,
                }, normalized, bodies[entry["url"]]


def normalize_attribute(attribute):
    def coalesce(*keys):
        return next(
            (attribute[key] for key in keys if attribute.get(key) is not None), None
        )

    dtype = attribute.get("type")
    pattern = attribute.get("format")
    return {
        "source": coalesce("source_name", "id"),
        "name": coalesce("target_name", "id"),
        "rule": (dtype, pattern),
        "is_geometry": attribute.get("id") == "geometry",
        "is_typed": dtype in TYPES
        and (pattern is not None or dtype not in ("date", "timestamp")),
    }


def expected_load_outcome(entry, body):
    required_attributes = [
        attribute for attribute in entry["attributes"] if not attribute["is_geometry"]
    ]
    has_valid_schema = entry["attributes"] and all(
        a["is_typed"] and a["source"] is not None for a in entry["attributes"]
    )
    if not has_valid_schema or entry["format"] not in ("csv", "json", "geojson"):
        return "bad_config", None
    if entry["format"] == "csv":
        header, records = parse_csv(body)
        column_sets = [header]
    else:
        records = column_sets = parse_json_records(
            body, "$.features" if entry["format"] == "geojson" else entry["jsonpath"]
        )
    if not body or records is None:
        return "unreadable", None
    if entry["format"] == "geojson":
        records = column_sets = [
            as_object(feature.get("properties")) for feature in records
        ]
    if any(
        a["source"] not in columns
        for a in required_attributes
        for columns in column_sets
    ):
        return "missing_column", None
    if any(
        read(record[a["source"]], *a["rule"]) is INVALID
        for a in required_attributes
        for record in records
    ):
        return "bad_value", None
    return "loaded", len(records)


@pytest.mark.parametrize(
    "job", [configured.configured_resources_load, stream_configured_resources_load]
)
def test_configured_resources(spark, data_dir, job):
    expected = [
        key | dict(zip(("status", "row_count"), expected_load_outcome(entry, body)))
        for key, entry, body in iter_declared_resources(data_dir)
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_problem_report_lists_exactly_the_failed_resources_with_reasons(
    spark, data_dir
):
    outcomes = (
        (*key.values(), expected_load_outcome(entry, body)[0])
        for key, entry, body in iter_declared_resources(data_dir)
    )
    failures = {outcome for outcome in outcomes if outcome[2] != "loaded"}
    reported = set(
        values(
            configured.configured_resource_problems(spark, data_dir),
            "config_id",
            "resource_no",
            "reason",
        )
    )
    assert failures <= reported
    assert {row[:2] for row in reported} == {row[:2] for row in failures}


def expected_cell(text, dtype, pattern):
    value = read(text, "timestamp" if dtype == "date" else dtype, pattern)
    column_types = {
        "text_value": str,
        "int_value": int,
        "float_value": float,
        "time_value": datetime,
    }
    state = "missing" if value is None else "bad" if value is INVALID else "ok"
    return {
        column: value if isinstance(value, py_type) else None
        for column, py_type in column_types.items()
    } | {"state": state}


def test_configured_cells(spark, data_dir):
    expected = [
        key
        | {
            "record_no": record_no,
            "attribute_no": attribute_no,
            "column_name": attribute["name"],
        }
        | expected_cell(record[attribute["source"]], *attribute["rule"])
        for key, entry, body in iter_declared_resources(data_dir, "csv")
        for record_no, record in enumerate(parse_csv(body)[1], 1)
        for attribute_no, attribute in enumerate(entry["attributes"], 1)
        if attribute["is_typed"] and attribute["source"] in record
    ]
    assert_same_rows(configured.configured_csv_cells(spark, data_dir), expected)


def expected_geometry(record):
    if "geometry" in record:
        return read(record["geometry"])
    coord_patterns = (
        "long|lng|longitude|x|x coordinate|point_x|lon",
        "lat|latitude|y|y coordinate|point_y",
    )
    coord_columns = (
        [name for name in record if re.fullmatch(pattern, name, re.I)]
        for pattern in coord_patterns
    )
    coordinates = [
        read(record[matches[-1]], "float") if matches else None
        for matches in coord_columns
    ]
    return None if INVALID in coordinates else make_point(*coordinates)


def expected_cells(entry, body):
    is_geojson = entry["format"] == "geojson"
    json_path = "$.features" if is_geojson else entry["jsonpath"]
    for record_no, raw_record in enumerate(
        (
            parse_csv(body)[1]
            if entry["format"] == "csv"
            else parse_json_records(body, json_path)
        ),
        1,
    ):
        record = as_object(raw_record.get("properties")) if is_geojson else raw_record
        for attribute_no, attribute in enumerate(entry["attributes"], 1):
            row = {
                "record_no": record_no,
                "attribute_no": attribute_no,
                "column_name": attribute["name"],
            }
            row |= dict.fromkeys(("json_value", "geometry", "longitude", "latitude"))
            row |= expected_cell(
                None if attribute["is_geometry"] else record[attribute["source"]],
                *attribute["rule"],
            )
            if attribute["is_geometry"]:
                row["geometry"] = (
                    read(raw_record.get("geometry"))
                    if is_geojson
                    else expected_geometry(record)
                )
                if (geometry := json.loads(row["geometry"] or "{}")).get(
                    "type"
                ) == "Point":
                    row["longitude"], row["latitude"] = map(
                        float, geometry["coordinates"]
                    )
            elif attribute["rule"][0] == "json":
                row |= {"json_value": row["text_value"], "text_value": None}
            yield {name: value for name, value in row.items() if name != "state"}


def test_configured_records_round_trip_with_declared_schema(spark, data_dir):
    loaded = (
        resource
        for resource in iter_declared_resources(data_dir)
        if expected_load_outcome(*resource[1:])[0] == "loaded"
    )
    expected = [
        key | row for key, entry, body in loaded for row in expected_cells(entry, body)
    ]
    assert_same_rows(configured.configured_resource_records(spark, data_dir), expected)


def test_declared_columns(spark, data_dir):
    expected = [
        key
        | {
            "attribute_no": attribute_no,
            "path": entry["url"],
            "column_name": attribute["source"],
        }
        for key, entry, body in iter_declared_resources(data_dir, "csv")
        for attribute_no, attribute in enumerate(entry["attributes"], 1)
        if attribute["source"] not in (None, "geometry")
        and attribute["source"].strip() not in map(str.strip, parse_csv(body)[0])
    ]
    assert_same_rows(config_checks.declared_columns_check(spark, data_dir), expected)


def test_row_counts(spark, data_dir):
    resources = {
        package["name"]: package["resources"] or []
        for package in read_public_packages(data_dir)
    }
    stored_counts = Counter(
        record["resource_id"] for record in read_table_rows(data_dir, "store_records")
    )
    comparisons = [
        {
            "config_id": key["config_id"],
            "entry_no": key["resource_no"],
            "resource_no": resource_no,
            "package_name": entry["package"],
            "source_rows": len(parse_csv(body)[1]) if body else None,
            "stored_rows": stored_counts[resource["id"]],
        }
        for key, entry, body in iter_declared_resources(data_dir, "csv")
        for resource_no, resource in enumerate(
            map(as_object, resources.get(entry["package"], [])), 1
        )
        if (resource.get("datastore_active") or "").lower() == "true"
        and resource["name"] == entry["name"] is not None
    ]
    mismatches = [c for c in comparisons if c["source_rows"] != c["stored_rows"]]
    failed_config_ids = {c["config_id"] for c in mismatches}
    expected = [
        c
        | {
            "consistent": c not in mismatches,
            "config_consistent": c["config_id"] not in failed_config_ids,
        }
        for c in comparisons
    ]
    assert_same_rows(config_checks.row_count_consistency(spark, data_dir), expected)
