"""Serialize and parse individual WARC records as specified by ISO 28500."""

from __future__ import annotations

import gzip
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_SINGLE_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
}
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


def build_gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that a reader can start at any record."""
    field_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(header + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record in an uncompressed stream as a dict matching ``RECORD_SCHEMA``.

    The content block of an HTTP record is split into ``http_head`` and ``payload``. For other
    records, the whole block is the payload. Raises ValueError if the stream is truncated or is not
    in WARC format.
    """
    for line in stream:
        if line.isspace():
            continue
        fields = _read_fields(stream)
        if not line.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        length = int(fields["content-length"][0])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the last record is cut short")

        record = {
            column: fields.get(name, [None])[0]
            for column, name in _SINGLE_FIELDS.items()
        }
        record.update(concurrent_to=fields["warc-concurrent-to"], payload=block)
        if (record["content_type"] or "").startswith("application/http"):
            head, *body = _END_OF_HEAD.split(block, maxsplit=1)
            record.update(
                http_head=head.decode(errors="replace"), payload=b"".join(body)
            )
        yield record


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    """Read header fields up to the first blank line. Indented lines continue the previous value."""
    fields, values = defaultdict(list), []
    for raw_line in stream:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and values:
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields[name.lower()]
            values.append(value.strip())
    return fields
