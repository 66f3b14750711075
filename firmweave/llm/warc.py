"""Encode and decode WARC 1.1 records. Each is compressed separately so it can be read from its byte range alone."""

import base64
import gzip
import hashlib
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from firmweave.llm.zip_directory import ArchiveError

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS_REGEX = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")


class WarcRecord(NamedTuple):
    """A parsed WARC record. For a revisit, ``payload`` is empty and ``refers_to`` is the original record's id."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    payload_digest: str | None
    refers_to: str | None
    payload: bytes


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    captured_at: str,
) -> WarcRecord:
    """Build a response record, or a revisit record if the payload is already stored under page ``original_id``."""
    digest = payload_digest(payload)
    target_uri = quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
    response = WarcRecord(
        _record_id(page_id, digest),
        "response",
        page_id,
        target_uri,
        captured_at,
        digest,
        None,
        payload,
    )
    if original_id is None or original_id == page_id:
        return response
    return response._replace(
        record_type="revisit", refers_to=_record_id(original_id, digest), payload=b""
    )


def encode(record: WarcRecord) -> bytes:
    """Serialize the record of an HTML page as a single gzip member."""
    length = None if record.refers_to else len(record.payload)
    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": length},
    )
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": record.refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to,
        "Source-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(record.payload),
    }
    data = b"".join(
        (
            _format_header_block("WARC/1.1", warc_headers),
            http_headers,
            record.payload,
            _BLANK_LINE,
        )
    )
    return gzip.compress(data, _GZIP_LEVEL, mtime=0)


def decode(record_bytes: bytes) -> WarcRecord:
    """Parse one gzipped or uncompressed record.

    The payload is the raw HTTP body, or the whole content block for non-HTTP records. The digest is computed from the
    payload, except for revisit records, which use the digest declared in the header.
    """
    data = (
        gzip.decompress(record_bytes)
        if record_bytes.startswith(_GZIP_MAGIC)
        else record_bytes
    )
    header_block, _, rest = data.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header_block.decode(errors="replace"))
    headers = {
        name.lower(): " ".join(value.split())
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(rest) < int(length)
    ):
        raise ArchiveError("The range does not hold a complete WARC record.")
    content_block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = content_block.partition(_BLANK_LINE)[2] if is_http else content_block
    record_type = headers.get("warc-type")
    page_id = headers.get("source-page-id")
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return WarcRecord(
        record_id=headers.get("warc-record-id"),
        record_type=record_type,
        page_id=int(page_id) if page_id else None,
        url=headers.get("warc-target-uri"),
        captured_at=headers.get("warc-date"),
        payload_digest=(
            declared_digest if record_type == "revisit" else payload_digest(payload)
        ),
        refers_to=headers.get("warc-refers-to"),
        payload=payload,
    )


def search_key(url: str) -> str:
    """Return the SURT-style sort key used by archive indexes: the lowercase URL with its host labels reversed."""
    parts = _URL_PARTS_REGEX.match(url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else url.lower()
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _format_header_block(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _LINE_END.join(line.encode() for line in lines) + _BLANK_LINE
