"""The archives here are synthetic test data, and some are deliberately corrupt."""

import gzip
import hashlib
import random

import pytest

from portalworks.llm.queries import archived_pages
from portalworks.llm.warc import (
    build_page_index,
    read_records,
    write_pages,
    list_committed_archives,
)
from portalworks.llm.warc_format import (
    CorruptRecordError,
    format_chunked_response,
    format_segments,
    parse_records,
    parse_response_payload,
)
from tests.llm.support import collect_by_id, random_text, run_reference_sql

PAGES_SCHEMA = (
    "page_id LONG, url STRING, html STRING, payload STRING, original_id STRING"
)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def make_segments(name, payload):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
        "WARC-Target-URI": "http://site.example/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(format_segments(headers, format_chunked_response(payload, 7), 20))


def test_parses_chunk_extensions_and_trailers():
    assert (
        parse_response_payload(
            CHUNKED_RESPONSE_HEADER
            + b"2;a=b\r\n\r\n\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
        )
        == b"\r\n0123456789"
    )
    assert parse_response_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab") == b"2\r\nab"


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"3\r\nab\r\n0\r\n\r\n", b"-2\r\nab\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(CorruptRecordError):
        parse_response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_corrupt_content_length_does_not_exhaust_memory(tmp_path):
    record_template = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        record_template % (0, b"")
        + record_template % (3 << 20, bytes(3 << 20))
        + record_template % (10**17, b"y")
    )
    with (tmp_path / "a.warc").open("rb") as archive:
        records = parse_records(archive)
        assert [len(next(records)[1]) for _ in range(2)] == [0, 3 << 20]
        with pytest.raises(CorruptRecordError):
            next(records)


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    payload = bytes(range(200))
    names = ("good", "gap", "headless", "endless", "longer", "torn")
    valid, missing_middle, missing_first, missing_last, wrong_length, conflicting = (
        make_segments(name, payload) for name in names
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    corrupt = (
        missing_middle[:3]
        + missing_middle[4:]
        + missing_first[1:]
        + missing_last[:-1]
        + wrong_length
        + conflicting
        + make_segments("torn", payload[::-1])
    )
    (tmp_path / "a.warc").write_bytes(b"".join(valid[::-2] + corrupt))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid[-2::-2] + valid[:2]))
    )
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(valid[0]) + gzip.compress(valid[1])[:-30]
    )
    archives_df = spark.createDataFrame(
        [(str(path),) for path in tmp_path.iterdir()], "path STRING"
    )
    assert {
        record_id: (row.payload, row.problem)
        for record_id, row in collect_by_id(
            read_records(archives_df), "record_id"
        ).items()
    } == {
        "<urn:test:good>": (payload, None),
        "<urn:test:gap>": (None, "missing_segment"),
        "<urn:test:headless>": (None, "missing_segment"),
        "<urn:test:endless>": (None, "missing_segment"),
        "<urn:test:longer>": (None, "wrong_length"),
        "<urn:test:torn>": (None, "conflicting_segments"),
        None: (None, "bad_archive"),
    }


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    html_by_id = {
        9: "é" * 50,
        3: "é" * 50,
        5: "é" * 50,
        1: "x" * 99,
        2: "x" * 99,
        4: None,
        6: "",
        7: random_text(1, 80_000),
    }
    html_by_id[8] = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0"
    html_by_id |= dict(
        enumerate(
            random.Random(1).choices(
                [random_text(size, size) for size in range(30)], k=100
            ),
            100,
        )
    )
    rows = [
        (
            page_id,
            None if page_id % 2 else "http://é.example/a b\r\nWARC-Type: x",
            html,
            "",
            "",
        )
        for page_id, html in html_by_id.items()
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[1], (None, None, "no id", "", "")], PAGES_SCHEMA
    )
    write_pages(pages_df, str(tmp_path), file_bytes=100_000)
    records_df = read_records(list_committed_archives(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("*.warc.gz"))) > 3
    index = collect_by_id(build_page_index(records_df), "page_id")
    assert set(index) == set(html_by_id)
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id in html_by_id if html_by_id[other_id] == html
        )
        type_and_original = (
            ("revisit", original_id)
            if original_id < page_id and len(payload) >= 100
            else ("response", None)
        )
        assert tuple(index[page_id]) == (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_original,
            True,
        )


def test_empty_input_produces_empty_page_index(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        build_page_index(
            read_records(list_committed_archives(spark, str(tmp_path)))
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    actual = sorted(map(tuple, archived_pages(spark, corpus_dir).collect()))
    assert actual == run_reference_sql("archived_pages", corpus_dir, "pages")
