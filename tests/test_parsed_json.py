"""Tests for storing and searching parsed JSON columns. The by-law data is synthetic."""

import json

from portalworks.fields import Field
from portalworks.operators.clean import cast_and_validate
from portalworks.plans.feeds import bylaw_details_search, bylaw_json_load
from portalworks.session import ALLOW_DUPLICATE_KEYS_CONF
from portalworks.sinks.exports import export_table
from portalworks.sinks.loads import publish
from portalworks.sinks.merges import upsert
from tests.plain import as_object
from tests.rows import make_file_row
from tests.support import assert_same_rows, make_df, write_input_file, values

JSON_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "list",
    dict: "object",
    type(None): "null",
}


def reference_items(details_json):
    details = json.loads(details_json or "null", parse_int=float)
    pairs = sorted(as_object(details).items())
    if isinstance(details, list):
        pairs = [
            (element.get("label"), element.get("value"))
            for element in map(as_object, details)
        ]
    return [
        {
            "item_no": item_no,
            "label": label if isinstance(label, str) else None,
            "value_type": JSON_TYPE_NAMES[type(value)],
            "text_value": value if isinstance(value, str) else None,
            "number_value": value if isinstance(value, float) else None,
        }
        for item_no, (label, value) in enumerate(pairs, 1)
    ]


def reference_search(bylaws):
    for row in bylaws.collect():
        items = reference_items(row.details)
        if any(
            (item["number_value"] or 0) >= 40
            or item["label"] in ("side", "sign", "crossing")
            for item in items
        ):
            yield from (
                {name: row[name] for name in ("path", "record_no", "bylaw_number")}
                | item
                for item in items
            )


def test_bylaw_search_matches_python_reference_on_sample_data(spark, data_dir):
    expected = list(reference_search(bylaw_json_load(spark, data_dir)))
    assert expected
    assert_same_rows(bylaw_details_search(spark, data_dir), expected)


def test_details_preserve_types_for_nested_and_string_encoded_json(
    spark, store, tmp_path, setting
):
    for conf_key in ALLOW_DUPLICATE_KEYS_CONF:
        setting(conf_key, "false")
    details = [
        '[{"label": 7, "value": 4.0e1}, null, "x", {"Label": "a", "value": [1]}, {"label": " é\\n", "value": "07"}]',
        '{"é": {}, "side": 1, "Z": null, "😀": true, "\\uffe0": "", "side": "last", "big": 123456789012345678901234}',
        '[{"label": "speed", "value": "50"}, {"label": "Side", "value": 39.5}]',
        '{"a": 50, "a": 1}',
        "[]",
    ]
    payloads = [*details, *map(json.dumps, details), "77", "null"]
    records = (
        f'{{"bylawNo": 1, "displayName": "", "enacted": "", "detailFields": {payload}}}'
        for payload in payloads
    )
    write_input_file(
        tmp_path,
        "landed_files",
        make_file_row("bylaws/a", f'{{"data": [0, [{",".join(records)}]]}}'),
    )
    matches = bylaw_details_search(spark, tmp_path, store.root)
    assert_same_rows(matches, reference_search(bylaw_json_load(spark, tmp_path)))
    assert set(values(matches, "record_no")) == {1, 2, 6, 7}
    assert dict(store.table("parsed_bylaws").read().dtypes)["details"] == "variant"
    text_matches = bylaw_details_search(
        spark, tmp_path, store.root, "item.text_value = '50'"
    )
    assert (
        values(text_matches, "record_no") == [3, 3, 8, 8]
        and store.table("parsed_bylaws").current().action == "unchanged"
    )


def test_json_not_matching_declared_schema_is_quarantined(spark, store):
    table = store.table("t", [Field("v", "json", parsed_as="ARRAY<STRUCT<n: INT>>")])
    payloads = ['[{"n": 1, "other": 2}, {}]', '[{"n": "one"}]', "[1", None]
    publish(
        table,
        cast_and_validate(
            make_df(spark, "k INT, v STRING", *enumerate(payloads)), table.fields
        ),
    )
    assert values(table.read(), "k", "v.n") == [(0, [1, None]), (3, None)]
    assert values(table.quarantine(), "k") == [1, 2]


def test_variant_column_supports_upsert_and_export(spark, store):
    table = store.table("t", [Field("v", "json", parsed_as="variant")], key=["k"])
    for payload in ('{"n": 1}', '{"n": [2]}'):
        upsert(
            table,
            cast_and_validate(
                make_df(spark, "k INT, v STRING", (1, payload)), table.fields
            ),
        )
    exports = export_table(table, ["csv", "json"])
    assert [
        values(output.read(), "string(v)") for output in (table, *exports.values())
    ] == [['{"n":[2]}']] * 3
