"""Tests for the DataFrame operators on small edge-case inputs."""

import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from portalworks.fields import Field, build_data_dictionary
from portalworks.operators import joins, periods, project
from portalworks.operators.clean import BadValuePolicy, cast_and_validate
from portalworks.operators.components import connected_components
from portalworks.operators.dedupe import keep_first, keep_last
from portalworks.operators.diff import keyed_diff, row_diff
from portalworks.operators.fingerprint import fingerprint, compute_fingerprints
from portalworks.operators.nested import flatten, unnest
from portalworks.operators.profile import approximate_profile, profile
from portalworks.operators.quarantine import filter_valid_rows, explode_problems
from portalworks.operators.ranking import add_row_numbers
from tests.support import make_df, values

NAN = float("nan")
FIELDS = (
    Field("Item #"),
    Field("a.b", "int"),
    Field("day", "date", pattern="%m/%d/%Y"),
)


@pytest.fixture
def raw(spark):
    rows = [("a,b", "0", "1/2/1800"), ("", "", None), (None, "12.0", "02/30/2020")]
    return make_df(spark, "`Item #` STRING, `a.b` STRING, day STRING", *rows)


def test_cast_quarantines_invalid_rows_with_raw_values(raw):
    cleaned = cast_and_validate(raw, FIELDS)
    assert values(filter_valid_rows(cleaned)) == [
        (None, None, None),
        ("a,b", 0, date(1800, 1, 2)),
    ]
    assert values(explode_problems(cleaned)) == [
        ("bad_value", "a.b", "12.0"),
        ("bad_value", "day", "02/30/2020"),
    ]
    assert json.loads(values(cleaned, "_raw_values")[-1]) == {
        "a.b": "12.0",
        "day": "02/30/2020",
    }


def test_cast_applies_null_and_fail_policies(raw):
    assert values(cast_and_validate(raw, FIELDS, BadValuePolicy.NULL), "`a.b`") == [
        None,
        None,
        0,
    ]
    with pytest.raises(PySparkException, match="12.0"):
        cast_and_validate(raw, FIELDS, BadValuePolicy.FAIL).collect()


def test_cast_supports_legacy_export_null_handling(raw):
    cleaned = cast_and_validate(
        raw, FIELDS, BadValuePolicy.NULL, null_text="None", zero_as_null=True
    )
    assert values(cleaned, "`Item #`", "`a.b`") == [
        (None, None),
        ("None", None),
        ("a,b", None),
    ]


def test_cast_validates_typed_input_as_strings(spark):
    df = make_df(spark, "n DOUBLE, tags ARRAY<INT>", (1.5, [1]))
    assert values(
        cast_and_validate(
            df, [Field("n", "int"), Field("tags", "json")], BadValuePolicy.NULL
        )
    ) == [(None, "[1]")]


def test_field_definitions_are_validated_before_reading_data(raw):
    with pytest.raises(project.MissingColumnsError) as exc_info:
        project.project(raw, [Field("x", source="Day"), Field("day"), Field("gone")])
    assert exc_info.value.names == ["Day", "gone"]
    with pytest.raises(ValueError):
        Field("x", "string")


def test_column_helpers(spark):
    df = make_df(
        spark,
        "X DOUBLE, Lon STRING, LAT FLOAT, Shape__Area INT, note STRING",
        (NAN, " 3 ", 4.0, 1, "n"),
    )
    assert values(project.replace_nans_with_null(df), "X", "LAT") == [(None, 4.0)]
    geometry_df = project.drop_coordinate_columns(
        project.with_point_geometry(df), also=["NOTE"]
    )
    assert values(geometry_df) == ['{"type":"Point","coordinates":[3.0,4.0]}']
    assert values(
        project.add_missing_columns(df, {"note": "STRING", "more": "INT"}),
        "note",
        "more",
    ) == [("n", None)]
    assert values(
        project.map_fields(df, [Field("absent"), Field("n", source="note")])
    ) == [(None, "n")]


def test_data_dictionary_infers_undeclared_fields_from_schema(spark):
    schema = make_df(
        spark, "a INT, b DOUBLE, c TIMESTAMP_NTZ, d ARRAY<INT>, e STRING"
    ).schema
    dictionary = build_data_dictionary(schema, [Field("e", "json", notes="Details")])
    assert [entry["type"] for entry in dictionary] == [
        "int",
        "float",
        "timestamp",
        "json",
        "json",
    ]
    assert dictionary[-1]["notes"] == "Details"


def test_unnest_child_value_overrides_parent_without_affecting_siblings(spark):
    df = make_df(
        spark,
        "v STRING, kids ARRAY<STRUCT<v STRING>>",
        ("parent", [{"v": "own"}, {"v": None}, None]),
        ("x", []),
    )
    assert values(unnest(df, "kids", "no"), "no", "v") == [
        (1, "own"),
        (2, "parent"),
        (3, "parent"),
    ]


def test_flatten_keeps_empty_arrays_below_the_first_level(spark):
    nested_rows = [(1, None), (2, [{"inner": []}, {"inner": [{"v": 7}, None]}])]
    df = make_df(
        spark, "id INT, outer ARRAY<STRUCT<inner ARRAY<STRUCT<v INT>>>>", *nested_rows
    )
    assert values(flatten(df, outer="i", inner="j")) == [
        (2, 1, None, None),
        (2, 2, 1, 7),
        (2, 2, 2, None),
    ]


def test_lookup_joins_never_match_null_keys_or_duplicate_rows(spark):
    df = make_df(spark, "k INT", (1,), (1,), (2,), (None,))
    lookup_df = make_df(spark, "k INT", (1,), (1,), (None,))
    assert values(joins.semi_join(df, lookup_df, ["k"])) == [1, 1]
    assert values(joins.unmatched(df, lookup_df, ["k"])) == [None, 2]
    assert values(joins.flag_matches(df, lookup_df, ["k"], "seen")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_override_takes_precedence_even_when_null(spark):
    df = make_df(spark, "k INT, s STRING, t INT", (1, "old", 5))
    overrides = make_df(spark, "k INT, s STRING", (1, None))
    assert values(joins.join_with_overrides(df, overrides, ["k"]), "s", "t") == [
        (None, 5)
    ]


def test_keep_first_and_keep_last_return_whole_rows(spark):
    df = make_df(
        spark,
        "k INT, at INT, v STRING",
        (1, 1, None),
        (1, 2, "b"),
        (1, 2, "b"),
        (None, None, "c"),
    )
    assert values(keep_first(df, ["k"], ["at"], count_as="n")) == [
        (None, None, "c", 1),
        (1, 1, None, 3),
    ]
    assert values(keep_last(df, ["k"], ["at"])) == [(None, None, "c"), (1, 2, "b")]


def test_diffs_distinguish_null_from_empty_string_and_count_duplicates(spark):
    old = make_df(
        spark,
        "k INT, v STRING, line INT",
        (1, None, 1),
        (2, "x", 2),
        (2, None, 3),
        (3, "y", 4),
    )
    new = make_df(
        spark,
        "k INT, v STRING, line INT",
        (1, "", 1),
        (2, None, 9),
        (4, None, 2),
        (4, None, 3),
    )
    assert values(keyed_diff(old, new, ["k"], "line")) == [
        (1, "changed", "v"),
        (3, "removed", None),
        (4, "added", None),
    ]
    changes = [
        (None, "added", 1),
        ("", "added", 1),
        ("x", "removed", 1),
        ("y", "removed", 1),
    ]
    assert values(row_diff(old.select("v"), new.select("v"))) == changes


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    tables = [
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("a", None)] * 2,
        [("a", None)] * 3,
        [("ab", "c")],
        [("a", "bc")],
    ]
    tables += [[("a", "b"), ("c", "d")], [("a", "d"), ("c", "b")]]
    df = make_df(
        spark,
        "t INT, a STRING, b STRING",
        *((t, *row) for t, table in enumerate(tables) for row in table),
    )
    assert len(set(values(compute_fingerprints(df, ["t"]), "fingerprint"))) == len(
        tables
    )
    assert (
        fingerprint(df)
        == fingerprint(df.repartition(3).sortWithinPartitions("b"))
        != fingerprint(df.limit(0))
    )


def test_profile_treats_nan_and_empty_strings_as_missing(spark):
    schema = "x DOUBLE, `a b` STRING, m MAP<STRING, INT>"
    df = make_df(
        spark,
        schema,
        (0.0, "a", {"k": 1}),
        (-0.0, "A", None),
        (NAN, "", None),
        (None, " ", None),
    )
    assert values(profile(df)) == [
        ("a b", 4, 3, 3, 0.25, False),
        ("m", 4, 1, 1, 0.75, True),
        ("x", 4, 2, 1, 0.5, True),
    ]
    assert values(approximate_profile(df)) == [
        ("a b", 4, 3, 3, False),
        ("m", 4, 1, 1, True),
        ("x", 4, 2, 1, True),
    ]


def test_profile_handles_empty_table(spark):
    assert values(profile(make_df(spark, "x INT"))) == [("x", 0, 0, 0, None, True)]
    assert values(approximate_profile(make_df(spark, "x INT"))) == [
        ("x", 0, 0, 0, True)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = add_row_numbers(
        spark.range(500).selectExpr("(id * 7) % 500 AS v"), ["v"]
    )
    assert numbered.rdd.getNumPartitions() > 1
    assert values(numbered) == [(v + 1, v) for v in range(500)]
    assert values(add_row_numbers(make_df(spark, "v INT"), ["v"])) == []


def test_only_completed_periods_are_listed(spark):
    series = [
        ("daily", date(2024, 6, 28)),
        ("weekly", date(2024, 6, 17)),
        ("monthly", date(2024, 1, 31)),
    ]
    series += [
        ("yearly", date(2022, 12, 31)),
        ("monthly", date(2030, 1, 31)),
        ("hourly", date(2020, 1, 1)),
    ]
    completed = periods.list_completed_periods(
        make_df(spark, "cadence STRING, loaded_until DATE", *series), date(2024, 7, 1)
    )
    assert [
        (cadence, f"{begin:%y%m%d}-{end:%m%d}")
        for cadence, begin, end in values(completed)
    ] == [
        *(("daily", span) for span in ("240629-0629", "240630-0630")),
        *(
            ("monthly", span)
            for span in (
                "240201-0229",
                "240301-0331",
                "240401-0430",
                "240501-0531",
                "240601-0630",
            )
        ),
        ("weekly", "240618-0624"),
        ("yearly", "230101-1231"),
    ]


def test_connected_components_span_chunks(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    star = [(f"s{n}", "hub") for n in range(60)]
    edges = [*chain, *star, ("x", "y"), ("y", "x"), ("x", "y"), ("self", "self")]
    random.Random(1).shuffle(edges)
    components = connected_components(
        make_df(spark, "a STRING, b STRING", *edges), links_per_chunk=16
    )
    assert values(components.groupBy("component").count(), "count") == [2, 61, 121]
    assert values(connected_components(make_df(spark, "a STRING, b STRING"))) == []
