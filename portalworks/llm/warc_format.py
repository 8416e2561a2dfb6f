"""Serialise and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 1 << 20
_MAX_LINE_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a record cannot be parsed. The message is a short error code."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def format_segments(
    headers: Mapping[str, str], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        if start + segment_bytes >= len(block):
            continuation_headers["WARC-Segment-Total-Length"] = len(block)
        yield format_record(continuation_headers, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError("no_record")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _parse_headers(b"".join(header_lines))
        yield headers, _read_block(stream, parse_int_header(headers, "content-length"))


def parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.isdecimal() and len(value) <= 18 else None


def format_http_header(chunked: bool) -> bytes:
    encoding_header = b"Transfer-Encoding: chunked\r\n" if chunked else b""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%s\r\n"
        % encoding_header
    )


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return format_http_header(chunked=True) + b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    raw_headers, separator, body = block.partition(b"\r\n\r\n")
    if not separator:
        raise CorruptRecordError("bad_http")
    if (
        not _parse_headers(raw_headers)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    raise CorruptRecordError("bad_chunks")


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    """Read the block incrementally, so a corrupt length cannot allocate more memory than the available data needs."""
    block = bytearray()
    while length and (chunk := stream.read(min(length - len(block), _READ_BYTES))):
        block += chunk
    if len(block) != length:
        raise CorruptRecordError("cut_off")
    return bytes(block)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).decode(errors="replace")
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in fields if colon}
