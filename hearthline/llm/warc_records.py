"""Serialization, parsing and digest verification for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


def serialize_record(
    page: tuple[int | None, str | None],
    payload: bytes,
    captured_at: str,
    original: tuple[int | None, str | None] | None = None,
) -> bytes:
    """Serialize `page`, an (id, URL) pair, as a response, or as a revisit if `original` is set."""
    page_id, url = page
    digest = _sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*page, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(url),
        "Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original[1]),
            "WARC-Refers-To-Date": captured_at,
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse `serialize_record` output into dicts matching `RECORD_SCHEMA`, verifying digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_header_fields(lines)
        block = stream.read(int(fields["Content-Length"]))
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}"
            or (is_response and digest != _sha1(payload))
        ):
            raise CorruptArchiveError(f"record {fields['WARC-Record-ID']} is damaged")
        yield {
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields["WARC-Target-URI"],
            "captured_at": fields["WARC-Date"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload_bytes": int(
                _parse_header_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest}').urn}>"
