"""Parse and serialize individual WARC (ISO 28500) records as a header and a payload.

The header is everything before the payload, byte for byte: the WARC fields and any HTTP headers.
"""

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FIELD = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)", re.MULTILINE)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the WARC header fields into a dict keyed by lowercase field name."""
    text = _BLANK_LINE.split(header, 1)[0].decode(errors="replace")
    return {name.lower(): value for name, value in _FIELD.findall(text)}


def gzip_member(header: bytes, payload: bytes, level: int) -> bytes:
    return zlib.compress(header + payload + _RECORD_END, level, wbits=31)


def revisit_header(record_id: str, original: bytes, response: bytes) -> bytes:
    """Build a revisit header that replaces ``original`` and references ``response``'s payload."""
    original_fields = parse_header_fields(original)
    response_fields = parse_header_fields(response)
    http_header = _BLANK_LINE.split(original, 1)[1]
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": original_fields.get("warc-date"),
        "WARC-Target-URI": original_fields.get("warc-target-uri"),
        "WARC-Page-ID": original_fields.get("warc-page-id"),
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": response_fields.get("warc-record-id"),
        "WARC-Refers-To-Target-URI": response_fields.get("warc-target-uri"),
        "WARC-Refers-To-Date": response_fields.get("warc-date"),
        "WARC-Payload-Digest": response_fields.get("warc-payload-digest"),
        "Content-Type": original_fields.get("content-type"),
        "Content-Length": len(http_header),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http_header


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield ``(fields, header, payload)`` for each record in a plain or gzipped WARC file."""
    is_gzip = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    stream = io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_gzip else file, 1 << 16
    )
    while line := stream.readline(16):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line!r}")
        header = line
        while line.strip():
            header += (line := stream.readline())
        fields = parse_header_fields(header)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut off"
            )
        payload_offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            separator = _BLANK_LINE.search(block)
            payload_offset = separator.end() if separator else len(block)
        yield fields, header + block[:payload_offset], block[payload_offset:]
