"""Write pages to WARC files and read records back, reassembling segmented records."""

import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalworks.files import Folder
from portalworks.frames import summarise
from portalworks.llm import shards, warc_format
from portalworks.llm.corpus import (
    broadcast_if_small,
    find_duplicate_ids,
    deduplicate_by_id,
)
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.tasks import SLICE_BYTES, map_partitions, split_batches
from portalworks.llm.warc_format import CorruptRecordError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """
    file STRING, record_id STRING, headers MAP<STRING, STRING>, payload BINARY, problem STRING,
    segment LONG, total_length LONG"""
_RECORD_COLUMNS = (
    "file",
    "record_id",
    "headers",
    "payload",
    "problem",
    "segment",
    "total_length",
)


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = 4 << 10,
    segment_bytes: int = 8 << 10,
    file_bytes: int = 1 << 30,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as WARC files in a new directory, with one gzip member per record.

    Each page is an HTTP response in chunks of ``chunk_bytes``, split into continuation records every
    ``segment_bytes``; these may roll over into the next file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the response
    and the others as revisit records. Null html is treated as empty, and a missing url becomes
    ``about:blank``. Rows with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored. Empty input writes no archives.
    """
    uri = Folder(pages.sparkSession, path).uri
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.selectExpr(
        "CAST(page_id AS LONG) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")

    def serialise_page(page: dict) -> Iterable[bytes]:
        headers = _page_headers(page, warc_date)
        if page["original_id"] is not None:
            return [
                warc_format.format_record(
                    headers, warc_format.format_http_header(chunked=False)
                )
            ]
        block = warc_format.format_chunked_response(page["payload"], chunk_bytes)
        return warc_format.format_segments(headers, block, segment_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]):
        records = chain.from_iterable(map(serialise_page, _rows(batches)))
        for first_record in records:
            file_name = f"{shards.new_shard_name()}.warc.gz"
            bytes_written = 0
            with shards.create_shard(f"{uri}/{file_name}") as archive:
                for record in chain([first_record], records):
                    bytes_written += archive.write(
                        gzip.compress(record, compresslevel=3, mtime=0)
                    )
                    if bytes_written >= file_bytes:
                        break
            yield {"name": [file_name], "n_bytes": [bytes_written]}

    with Scratch(pages.sparkSession) as scratch:
        large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
        revisits = broadcast_if_small(
            find_duplicate_ids(large_pages, scratch, "page_id", "payload")
        )
        archives = map_partitions(
            pages.join(revisits, "page_id", "left"),
            write_partition,
            "name STRING, n_bytes LONG",
        )
        shards.write_manifest(archives, uri)


def list_committed_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_pages`` committed to a directory."""
    uri = Folder(spark, path).uri
    return shards.read_manifest(spark, uri).select(
        F.concat(F.lit(f"{uri}/"), "name").alias("path")
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Read logical records from the plain or gzipped WARC files listed in the ``path`` column.

    The output columns are ``file``, ``record_id``, ``headers`` (keyed by lowercase name), ``payload``
    and ``problem``. The payload is the body without chunk framing for an HTTP response, and the raw
    block for any other record. Files are streamed once. Only segments are shuffled, keyed by the id of
    their first record, so they may be spread across files, out of order or duplicated.

    A corrupt record has a null payload and a ``problem`` of ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_http`` or ``bad_chunks``. A truncated or corrupt
    file yields the records read before the error, plus one row with ``bad_archive``.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]):
        return _batch_records(
            chain.from_iterable(_parse_archive(row["path"]) for row in _rows(batches))
        )

    def reassemble_partition(batches: Iterator[pa.RecordBatch]):
        groups = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _batch_records(_reassemble_segments(**group) for group in groups)

    parsed = stored(
        map_partitions(
            shards.distribute_shards(archives.select("path")),
            parse_partition,
            _RECORD_SCHEMA,
        )
    )
    segmented = summarise(
        parsed.filter("segment IS NOT NULL"),
        "record_id",
        first="min_by(struct(file, headers), segment)",
        segments="sort_array(collect_list(struct(segment, total_length, payload)))",
    ).withColumn("segments", F.array_distinct("segments"))
    records = parsed.filter("segment IS NULL").unionByName(
        map_partitions(segmented, reassemble_partition, _RECORD_SCHEMA)
    )
    return records.drop("segment", "total_length")


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each archived page.

    Size and digest are computed from the payload that was read or, for a revisit, from the response it
    refers to. ``intact`` is true if that payload was found and matches the digest declared in the page's record.
    """
    entries = stored(
        records.selectExpr(
            "try_cast(headers['page-id'] AS LONG) AS page_id",
            "headers['warc-type'] AS record_type",
            "coalesce(headers['warc-refers-to'], record_id) AS response_id",
            "headers['warc-payload-digest'] AS declared_digest",
            "CAST(length(payload) AS LONG) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    responses = entries.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = entries.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        revisits.join(originals, "response_id", "left"), allowMissingColumns=True
    ).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        "(declared_digest = concat('sha256:', payload_digest)) IS TRUE AS intact",
    )


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _page_headers(page: dict, warc_date: str) -> dict[str, str]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(page['payload']).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": str(page["page_id"]),
    }
    if page["original_id"] is None:
        return headers
    original_record_id = _record_id(page["original_id"])
    return headers | {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_record_id,
    }


def _parse_archive(path: str) -> Iterator[dict]:
    """Yield unsegmented records with decoded payloads, and raw segments keyed by the id of their first record."""
    with shards.open_shard(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            for headers, block in warc_format.parse_records(stream):
                record = {
                    "file": path,
                    "record_id": headers.get("warc-record-id"),
                    "headers": headers,
                }
                if (
                    segment_number := warc_format.parse_int_header(
                        headers, "warc-segment-number"
                    )
                ) is None:
                    yield record | _decode_payload(headers, block)
                else:
                    origin_id = headers.get(
                        "warc-segment-origin-id", record["record_id"]
                    )
                    total_length = warc_format.parse_int_header(
                        headers, "warc-segment-total-length"
                    )
                    yield record | {
                        "record_id": origin_id,
                        "payload": block,
                        "segment": segment_number,
                        "total_length": total_length,
                    }
        except (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"file": path, "problem": "bad_archive"}


def _reassemble_segments(record_id: str, first: dict, segments: list[dict]) -> dict:
    record = {
        "record_id": record_id,
        "file": first["file"],
        "headers": dict(first["headers"]),
    }
    segment_numbers = [segment["segment"] for segment in segments]
    block = b"".join(segment["payload"] for segment in segments)
    if len(set(segment_numbers)) < len(segment_numbers):
        return record | {"problem": "conflicting_segments"}
    if (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        return record | {"problem": "missing_segment"}
    if segments[-1]["total_length"] != len(block):
        return record | {"problem": "wrong_length"}
    return record | _decode_payload(record["headers"], block)


def _decode_payload(headers: dict[str, str], block: bytes) -> dict:
    if headers.get("warc-type") != "response" or not headers.get(
        "content-type", ""
    ).startswith("application/http"):
        return {"payload": block}
    try:
        return {"payload": warc_format.parse_response_payload(block)}
    except CorruptRecordError as error:
        return {"problem": str(error)}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in split_batches(batches))


def _batch_records(records: Iterator[dict]) -> Iterator[dict[str, list]]:
    for first_record in records:
        batch, batch_bytes = [], 0
        for record in chain([first_record], records):
            batch.append(record)
            # Allow about 1 KB per record for headers.
            if (
                batch_bytes := batch_bytes + 1024 + len(record.get("payload", b""))
            ) >= SLICE_BYTES:
                break
        yield {name: [record.get(name) for record in batch] for name in _RECORD_COLUMNS}
