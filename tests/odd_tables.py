"""Inject schema-valid edge cases into the sample tables. All added text is synthetic test data."""

import random
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns, which are never corrupted. They need not be unique for tables in TABLES_ALLOWING_DUPLICATES.
PROTECTED_COLUMNS = {
    "api_usage": ["usage_date"],
    "dashboards": ["page_id"],
    "establishments": ["record_id", "program", "fetched_on"],
    "gauge_readings": ["site_id", "received_at"],
    "gauge_sites": ["site_id"],
    "job_configs": ["config_id"],
    "landed_files": ["path", "feed", "modified_at"],
    "lineitem": ["l_orderkey"],
    "packages": ["name", "portal", "package_id"],
    "permits": ["row_id", "extract_date"],
    "store_records": ["record_id", "resource_id", "loaded_at", "record"],
    "tenders": ["kind"],
    "tickets": ["ticket_key", "created"],
}
TABLES_ALLOWING_DUPLICATES = ("api_usage", "gauge_readings", "lineitem", "tenders")
CORRUPTION_RATE = 0.04

EDGE_CASE_NUMBERS = [
    " 12 ",
    "+12",
    "12.0",
    ".5",
    "5.",
    "1e3",
    "1e999",
    "NaN",
    "0x1F",
    "1_000",
    "12d",
    "\t7",
    "9" * 19,
    "-0",
]

VOTES_HEADER = "Term,First Name,Last Name,Committee,Date/Time,Agenda Item #,Agenda Item Title,Vote,Result"
PAGE_VIEWS_CSV = "Page URL,Sessions,Users,Views,Bounce Rate %\na,1,2,3,4\nb,x,2,3,4"
EDGE_CASE_FILES = {
    "votes/quotes.csv": f'\r\n{VOTES_HEADER},Vote\r\n\r\n1,5" pipe,"a ""b""","c\r\nd",,"",e\x92,no,x,yes,extra\n \n"cut, off',
    "votes/mark-only.csv": "\ufeff",
    "votes/long.csv": f'{VOTES_HEADER}\n1,"' + 'a"",\n' * 30_000 + '"',
    "occupancy/a/occupancy-1999.csv": "Lot Number,Location,Spaces,Peak Occupancy %\n1,2,3,4",
    "occupancy/a/my-occupancy-2020.csv": "Lot Number,Location,Spaces,Peak Occupancy %\n1,2,3,4",
    "occupancy/occupancy-2020-Q4.csv": 'Lot Number,Location,Spaces,Peak Occupancy %\n,,,\n""\n1\x00',
    "downloads/202513/a.csv": "URL Clicked,Clicks\nfiles.portal.example/a,1",
    "downloads/202501/a.csv": "Clicks,URL Clicked\n1,files.portal.example\n2,files.portal.example/a/b/\n 3 ,\nx,y",
    "page_views/odd/weekly/2026011/a.csv": PAGE_VIEWS_CSV,
    "page_views/odd/weekly/20260531/a.csv": PAGE_VIEWS_CSV,
    "page_views/odd/weekly/20260601/a.csv": PAGE_VIEWS_CSV,
    "page_views/odd/monthly/201702/a.csv": PAGE_VIEWS_CSV,
    "page_views/other/daily/20260101/a.csv": PAGE_VIEWS_CSV,
    "logs/w/2026-7-01/a.csv": "job,test,status\na,create,ok\na,create,ok\na,update,\nb,other,ok\n,create,ok",
    "logs/w/2026-02-30/a.csv": "job,status\na,ok",
    "beaches/numbers.json": (
        '[{"beachName": 1.50, "siteName": 1e3, "comments": true, "lat": 1E-5}, null, 3, {"eColi": 1.0}]'
    ),
    "beaches/text.json": (
        '[{"comments": "at: 1.50, \\": 2.0 }", "siteName": 12345678.9, "beachName": -0, "lon": " 0 "}]'
    ),
    "beaches/trailing.json": '[{"beachId": 1}] and more',
    "beaches/quotes.json": "[{'beachId': 1}]",
    "beaches/object.json": '{"beachId": 1}',
    "bylaws/text.json": '{"data": [0, "[{}]"]}',
    "bylaws/odd.json": """ {"data": [0, [null,
        {"bylawNo": " 7", "displayName": 2.50, "enacted": "FEB 3, 2020", "detailFields": {"a": 1.50, "b": [1e2]}},
        {"bylawNo": null, "displayName": "", "enacted": "", "detailFields": "{\\"a\\": 1} x"},
        {"bylawNo": null, "displayName": "", "enacted": null, "detailFields": " [1] "},
        {"bylawNo": 1, "displayName": "a", "enacted": "Feb 30, 2020", "detailFields": null}]]}\n""",
    "centres/split.json": (
        '[{"loc_id": 1, "agency": "a", "programTypes": [null]}, {"program_name": "b", "lat": 0, "lng": 0}]'
    ),
    "hazards/odd.json": '[{"case_id": 1.50, "investigation_date": "", "hazard_type": ""}, {"case_id": "1"}, null]',
    "zones/odd.json": (
        '{"features": [null, {"properties": null}, {"properties": {"LAT": 1, "b": null, "B": 2, "Street": 3}}]}'
    ),
    "assets/odd/page-1.json": (
        '{"features": [{"properties": {"district": "North Quay", "asset_id": " +6", "installed": -1}}]}'
    ),
    "asset_status/odd.json": '{"locations": [{"AssetID": "006", "Status": null}, {"AssetID": 6.0}, null]}',
    "layers/odd.json": '{"fields": [null, {"name": "", "type": "esriFieldTypeOID"}, {"type": "esrifieldtypedate"}]}',
    "programs/odd.jsonl": (
        '{"IsFull": "true", "Title": 1.50}\r\n\n {"IsFull": 1} \n{} {}\n{},{}\n[{}]\n{"IsFull": false}'
    ),
}


def _corrupt_text(text, rng):
    if re.match(r"\d+[-/]\d+[-/]\d+", text):
        replacements = [
            ("-", "/"),
            ("/", "-"),
            ("-0", "-"),
            ("T", "t"),
            (":0", ":"),
            ("-1", "-3"),
            ("20", "00"),
            ("2", "٢"),
        ]
        return rng.choice(
            [
                text.replace(*rng.choice(replacements)),
                f" {text}",
                f"{text}\n",
                text[:-3],
            ]
        )
    if re.fullmatch(r"-?[\d.]+", text):
        return rng.choice(EDGE_CASE_NUMBERS)
    return rng.choice(
        ["", " ", text.upper(), f" {text}\t", f"{text}\n", text[: len(text) // 2]]
    )


def _corrupt_value(value, rng, field_name=""):
    draw = rng.random()
    if value is None or draw < CORRUPTION_RATE / 2:
        return None
    should_corrupt = draw < CORRUPTION_RATE
    if isinstance(value, dict):
        return {key: _corrupt_value(item, rng, key) for key, item in value.items()}
    if isinstance(value, list) and value and isinstance(value[0], tuple):
        return [
            (f"{key}x" if should_corrupt else key, _corrupt_value(item, rng))
            for key, item in value
        ]
    if isinstance(value, list):
        entries = [_corrupt_value(entry, rng) for entry in value]
        return rng.choice([[], entries + entries[:1]]) if should_corrupt else entries
    if should_corrupt and isinstance(value, str):
        return _corrupt_text(value, rng)
    if should_corrupt and isinstance(value, float):
        return (
            0.0
            if field_name in ("latitude", "longitude")
            else rng.choice([float("nan"), -0.0, 0.0])
        )
    return value


def write_edge_case_tables(source_dir, target_dir):
    for table, protected_columns in PROTECTED_COLUMNS.items():
        rng, source_table = random.Random(table), pq.read_table(
            source_dir / f"{table}.parquet"
        )
        rows = [
            {
                name: (
                    value
                    if name in protected_columns
                    else _corrupt_value(value, rng, name)
                )
                for name, value in row.items()
            }
            for row in source_table.to_pylist()
        ]
        if table in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        if table == "landed_files":
            file_defaults = {"modified_at": datetime(2026, 8, 1)}
            rows += [
                file_defaults | {"path": path, "feed": path.split("/")[0], "body": body}
                for path, body in EDGE_CASE_FILES.items()
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table}.parquet",
        )
