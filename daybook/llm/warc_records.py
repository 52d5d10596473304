"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_capture_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    """Build a gzipped response record, or a revisit without the payload if `refers_to` is set."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    record = (
        _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level=1, wbits=_GZIP)


def read_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records, skipping other record types.

    Payload size and digest are computed for responses and taken from the headers for revisits.
    Raises ValueError or zlib.error if the archive is truncated or corrupt.
    """
    for offset, length, record in _iter_gzip_members(stream):
        version, fields, body = _parse_header(record)
        content_length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or len(body) != content_length + len(
            _BLANK_LINE
        ):
            raise ValueError(f"the member at offset {offset} is not one WARC record")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        _, http_headers, payload = _parse_header(body[:content_length])
        if fields["warc-type"] == "response":
            payload_bytes = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        else:
            payload = None
            payload_bytes = _number(http_headers.get("content-length"))
            digest = _hex_digest(fields.get("warc-payload-digest", ""))
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri", "").strip("<>"),
            "captured_at": fields.get("warc-date"),
            "page_id": _number(fields.get("page-id")),
            "refers_to": _number(fields.get("refers-to-page-id")),
            "payload_bytes": payload_bytes,
            "payload_digest": digest,
            "payload": payload,
        }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        length = 0
        while not decompressor.eof:
            pending = pending or stream.read(_READ_BYTES)
            if not pending:
                raise ValueError(
                    f"the archive ends inside the member at offset {offset}"
                )
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in fields}, body


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _hex_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
