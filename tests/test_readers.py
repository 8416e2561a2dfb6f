"""Fuzz tests comparing the file readers with Python's csv and json modules on random and corrupted input."""

import json
import random

from portalworks.fields import text_fields
from portalworks.functions.csv_text import csv_record_count
from portalworks.operators.quarantine import filter_valid_rows, explode_problems
from portalworks.sources.csv_files import read_csv
from portalworks.sources.json_files import read_json
from tests import plain
from tests.support import make_df, values

NUMBERS = "0 -0 1.0 1.50 0.001 0.0001 1e3 -2E-2 9999999.5 10000000.5 0.1234567890123456789".split()


def files(spark, bodies):
    return make_df(spark, "path INT, body STRING", *enumerate(bodies))


def test_read_csv_matches_python_parser_on_random_input(spark):
    rng = random.Random(7)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\", "$1"]
    bodies = [
        "x,y,z\n" + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for _ in range(3000)
    ]
    tables = [plain.parse_csv(body)[1] for body in bodies]
    expected = [
        (path, n, *record.values())
        for path, table in enumerate(tables)
        for n, record in enumerate(table, 1)
    ]
    assert (
        values(
            filter_valid_rows(
                read_csv(files(spark, bodies), text_fields("x", "y", "z"))
            )
        )
        == expected
    )
    assert values(files(spark, bodies), "path", csv_record_count("body")) == list(
        enumerate(map(len, tables))
    )


def test_read_json_matches_python_parser_on_corrupted_input(spark):
    rng = random.Random(7)
    scalars = [
        *NUMBERS,
        "true",
        "null",
        '""',
        json.dumps('": 1.50, \\'),
        json.dumps("é\n😀"),
    ]

    def make_fuzzed_document():
        records = ", ".join(
            f'{{"x": {rng.choice(scalars)},"y":{rng.choice(scalars)} }}'
            for _ in range(2)
        )
        text = f'{{"data": [0, [{records}]], "n": 2.50}}'
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", text[pos], text[pos], text[pos] * 2, *"'\",]} "])
            + text[pos + 1 :]
        )

    def to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    documents = (make_fuzzed_document() for _ in range(3000))
    # Skip unpaired surrogates, which are well-formed JSON but not valid Unicode text.
    bodies = [
        body
        for body in documents
        if "\\ud" not in body.replace("\\n\\ud83d\\ude00", "")
    ]
    records_per_file = [plain.parse_json_records(body, "$.data.1") for body in bodies]
    df = read_json(files(spark, bodies), text_fields("x", "y"), "$.data.1")
    assert values(explode_problems(df, "path"), "path") == [
        path for path, parsed in enumerate(records_per_file) if parsed is None
    ]
    assert values(filter_valid_rows(df)) == [
        (path, record_no, to_string(record.get("x")), to_string(record.get("y")))
        for path, parsed in enumerate(records_per_file)
        for record_no, record in enumerate(parsed or [], 1)
    ]
