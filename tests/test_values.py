"""Edge-case tests for column parsing and transformation expressions."""

import random
from datetime import date, datetime
from hashlib import md5

import pytest

from portalworks.functions import dates, text
from portalworks.functions.geometry import MissingCoordinatePolicy, make_point
from portalworks.functions.sql import is_subset, literal
from portalworks.functions.values import read_float, read_int, read_json, read_text
from tests import plain
from tests.odd_tables import EDGE_CASE_NUMBERS
from tests.support import make_df


def evaluate(spark, expression, inputs, data_type="STRING"):
    result_df = (
        make_df(spark, f"n INT, x {data_type}", *enumerate(inputs))
        .selectExpr("n", f"{expression} AS y")
        .orderBy("n")
    )
    return result_df.toArrow()["y"].to_pylist()


def expected_values(raw_values, *parse_args):
    return [
        (
            None
            if (value := plain.read(raw_value, *parse_args)) is plain.INVALID
            else value
        )
        for raw_value in raw_values
    ]


NUMBERS = [
    *EDGE_CASE_NUMBERS,
    None,
    "",
    " ",
    "0",
    "007",
    "1 2",
    "--1",
    "1e",
    "e1",
    ".",
    "Infinity",
    "1\n",
    "١",
    str(2**63 - 1),
]
JSON_SAMPLES = [
    '{"a": 1}',
    " [] ",
    "5",
    '"x"',
    "null",
    "{'a': 1}",
    "NaN",
    "1,2",
    '1,"a":2',
    "[1] x",
    "[1]]",
    '{"a":1,"a":2}',
    " ",
]


@pytest.mark.parametrize(
    ("rule", "kind", "texts"),
    [
        (read_int, "int", NUMBERS),
        (read_float, "float", NUMBERS),
        (read_text, "text", [None, "", " ", "a\x00b", "None"]),
        (read_json, "json", [*JSON_SAMPLES, None, "", "01", '"a\tb"', "[1,]"]),
    ],
)
def test_typed_parsing_matches_python_reference(spark, rule, kind, texts):
    assert evaluate(spark, rule("x"), texts) == expected_values(texts, kind)


def make_fuzzed_timestamps(pattern):
    """Yield valid timestamp strings in the given format, plus fuzzed variants.

    The variants swap case and separators, or drop, duplicate or replace one character.
    """
    rng = random.Random(pattern)
    for _ in range(60):
        timestamp = datetime(
            rng.randint(1950, 2080),
            rng.randint(1, 12),
            rng.randint(1, 28),
            rng.randrange(24),
            7,
            59,
            120,
        )
        formatted = timestamp.strftime(pattern)
        index = rng.randrange(len(formatted))
        yield formatted
        yield formatted.swapcase().replace("-", "/")
        yield formatted[:index] + rng.choice(
            ["", formatted[index] * 2, *"0369 -"]
        ) + formatted[index + 1 :]


def test_static_and_dynamic_timestamp_formats_match_strptime(spark):
    cases = [
        (pattern, raw_value)
        for pattern in dates.KNOWN_FORMATS
        for raw_value in make_fuzzed_timestamps(pattern)
    ]
    when_clauses = " ".join(
        f"WHEN {literal(pattern)} THEN {dates.parse_timestamp('x', pattern)}"
        for pattern in dates.KNOWN_FORMATS
    )
    input_df = make_df(spark, "pattern STRING, x STRING", *cases).selectExpr(
        "*", f"{dates.compile_time_format('pattern')} AS rule"
    )
    result_df = input_df.selectExpr(
        "pattern",
        "x",
        f"CASE pattern {when_clauses} END AS a",
        f"{dates.parse_timestamp_dynamic('x', 'rule')} AS b",
    )
    for row in result_df.toArrow().to_pylist():
        assert (
            row["a"]
            == row["b"]
            == expected_values([row["x"]], "timestamp", row["pattern"])[0]
        ), row


def test_known_formats_are_tried_in_order(spark):
    cases = {
        "01-02-20": datetime(2020, 1, 2),
        "13-02-20": datetime(2020, 2, 13),
        "1/2/69": datetime(1969, 1, 2),
        "1/2/68": datetime(2068, 1, 2),
        "20210102": datetime(2021, 1, 2),
        "30021012": datetime(3002, 10, 12),
        "1-2-2020 12:05:00 am": datetime(2020, 1, 2, 0, 5),
        "2020-01-02 18:58 AM": datetime(2020, 1, 2, 18, 58),
        "2025-03-30T02:30:00.999999": datetime(2025, 3, 30, 2, 30),
        " 2020-01-02": None,
        "2021-02-29": None,
    }
    assert evaluate(spark, dates.parse_timestamp_any_format("x"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("pattern", ["%Q", "%Y%Y", "100%", r"%Y\E("])
def test_unsupported_format_raises_if_static_and_returns_null_if_dynamic(
    spark, pattern
):
    with pytest.raises(ValueError):
        dates.parse_timestamp("x", pattern)
    assert evaluate(
        spark,
        dates.parse_timestamp_dynamic("'2020'", f"({dates.compile_time_format('x')})"),
        [pattern],
    ) == [None]


def test_epoch_millis_parse_to_local_time_within_datetime_range(spark):
    raw_values = [
        "0",
        "-1500",
        " 1710055800999 ",
        "1730611800000",
        "-5000000000000",
        "1.0",
        "",
        "9" * 18,
        "-" + "9" * 18,
    ]
    assert evaluate(
        spark, dates.parse_epoch_millis("x"), raw_values
    ) == expected_values(raw_values, "timestamp", "epoch")
    boundary_values = [
        "-62135579038000",
        "-62135579038001",
        "253402318799999",
        "253402318800000",
    ]
    assert evaluate(spark, dates.parse_epoch_millis("x"), boundary_values) == [
        datetime.min,
        None,
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]


def test_age_in_days_floors_with_microsecond_precision(spark):
    cases = {
        "2026-08-31": 1,
        "2026-08-31 00:00:00.000001": 0,
        "2026-09-01T00:00:01": -1,
        "2026-01-01": 243,
        "2022-05": None,
    }
    age_expr = dates.age_in_days(dates.parse_iso_timestamp("x"), datetime(2026, 9, 1))
    assert evaluate(spark, age_expr, cases) == list(cases.values())


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b\\'",
        "${env:HOME}",
        "\x00\n\x92é😀",
        "100\\%",
        True,
        -3,
        0.1,
        date.min,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), [None]) == [value]


def test_clean_text_applies_each_rule_once(spark):
    cases = {
        "\x00a\n b<br />\x92s &amp;amp;\x0b": "a  b's &amp;",
        "&am<br />p;": "&",
        " \t": "",
        "\xa0": "\xa0",
        None: None,
    }
    assert evaluate(spark, text.clean_text("x"), cases) == list(cases.values())


def test_column_names_split_into_words(spark):
    cases = {
        "Test Camel_": ["test", "camel"],
        "wardID2Name-XMLFile": ["ward", "id2", "name", "xml", "file"],
    }
    cases |= {"": [], None: []}
    assert evaluate(spark, text.split_column_name("x"), cases) == list(cases.values())


def test_surrogate_key_is_null_if_any_part_is_null(spark):
    assert evaluate(spark, text.surrogate_key("'a'", "x"), ["b", None]) == [
        md5(b"a_b").hexdigest(),
        None,
    ]


def test_is_subset_treats_null_elements_as_non_members(spark):
    arrays = [["a"], [], None, ["a", "c"], [None]]
    assert evaluate(spark, is_subset("x", ["a", "b"]), arrays, "ARRAY<STRING>") == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("otherwise", "without_position"),
    [
        (MissingCoordinatePolicy.NULL, None),
        (MissingCoordinatePolicy.POINT, '{"type":"Point","coordinates":[null,0.0]}'),
        (
            MissingCoordinatePolicy.EMPTY_COLLECTION,
            '{"type":"GeometryCollection","geometries":[]}',
        ),
    ],
)
def test_make_point_keeps_zero_and_treats_nan_as_missing(
    spark, otherwise, without_position
):
    points = evaluate(
        spark, make_point("x", "0D", otherwise), [0.0, None, float("nan")], "DOUBLE"
    )
    assert points == [
        '{"type":"Point","coordinates":[0.0,0.0]}',
        without_position,
        without_position,
    ]
