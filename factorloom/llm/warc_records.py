"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a null URL, since every response requires a target URI.
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Page(NamedTuple):
    """A page's metadata and payload. A revisit has a ``refers_to`` page id instead of ``html``."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    html: bytes | None


def build_info_record(date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: factorloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Page, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit with only its HTTP headers.

    Record ids are derived deterministically from the date, page id and digest, so a revisit can
    reference a response written by another task.
    """
    url = NO_URL if page.url is None else page.url
    digest = base64.b32encode(bytes.fromhex(page.payload_digest)).decode()
    headers = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": _make_record_id(date, page.page_id, page.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page.record_type == "revisit":
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            date, page.refers_to, page.payload_digest
        )
        headers["Refers-To-Page-ID"] = page.refers_to
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page.payload_bytes,
    }
    return _build_record(
        headers, _format_headers("HTTP/1.1 200 OK", http_headers) + (page.html or b"")
    )


def parse_page(record: bytes) -> Page:
    """Parse a record from :func:`build_page_record`. Raise ``ValueError`` on a digest mismatch."""
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    is_response = headers["WARC-Type"] == "response"
    if (
        is_response
        and hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return Page(
        page_id=get_int_header("Page-ID"),
        url=(
            None if headers["WARC-Target-URI"] == NO_URL else headers["WARC-Target-URI"]
        ),
        record_type=headers["WARC-Type"],
        refers_to=get_int_header("Refers-To-Page-ID"),
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        html=payload if is_response else None,
    )


def _make_record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"


def _build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
