"""All addresses and numbers here are synthetic test data or published examples."""

import hashlib
import random
import re
import time

import pytest

from portalworks.llm.pii import detect_pii, score_spans
from portalworks.llm.queries import HIGH_CONFIDENCE_PII_TYPES, personal_data
from tests.llm.support import collect_by_id, make_documents_df


def reference_spans(text):
    """Yield (kind, start, end) for the four high-confidence PII types, using naive regexes."""

    def is_luhn_valid(digits):
        return (
            sum(
                int("0246813579"[d]) if position % 2 else d
                for position, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([ -]?[0-9])+"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def detect_spans(text):
    return [
        (span["kind"], span["start"], span["end"])
        for span in score_spans(text)
        if span["score"] >= 0.5
    ]


def test_linear_time_detectors_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@...--  ++()aé\n1",
        "a.b",
        "0255.",
        "25.",
        "256",
        "1.1",
        "4111",
        "4111 1111",
        "example ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        expected = list(reference_spans(text))
        assert [
            span for span in detect_spans(text) if span[0] in HIGH_CONFIDENCE_PII_TYPES
        ] == expected, text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(HIGH_CONFIDENCE_PII_TYPES)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("to GB83 WEST 1234 5698 7654 32.", []),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        (
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("Call 416-555-0134 now", [("local_phone", "416-555-0134")]),
        ("Part 416-555-0134 is red", []),
        ("SIN: 046 454 286", [("sin", "046 454 286")]),
        ("SIN: 046 454 287", []),
        ("We counted 046 454 286 ants", []),
        ("routing number 123456780", [("routing", "123456780")]),
        ("078-05-1120", [("ssn", "078-05-1120")]),
        ("invoice 078-05-1120", []),
        ("SSN 666-05-1120", []),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in detect_spans(text)
    ] == expected


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1", "@a.a", "AB12 "])
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    detect_spans(unit * (200_000 // len(unit)) + ".1.1.1")
    assert time.process_time() - start_time < 5


def test_detects_and_masks_pii_in_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 jo@10.0.0.1, bye"),
        (3, "x " * 500_000 + "a@b.example"),
        (2, ""),
    ]
    actual = detect_pii(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    actual = {row.doc_id: row for row in actual}
    assert actual[1].spans == actual[2].spans == [] and actual[1].masked_text is None
    assert [span[:3] for span in actual[None].spans] == [
        ("email", 2, 13),
        ("ip", 5, 13),
    ]
    assert actual[None].masked_text == "🙂 [EMAIL], bye"
    assert actual[3].masked_text.endswith("x [EMAIL]")
    assert detect_pii(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_regexes(spark, corpus_dir, corpus):
    actual = collect_by_id(personal_data(spark, corpus_dir))
    for doc_id, text in corpus.items():
        serialized_spans = ",".join("%s:%d:%d" % span for span in reference_spans(text))
        counts = [serialized_spans.count(kind) for kind in HIGH_CONFIDENCE_PII_TYPES]
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
