"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 6
GZIP_WBITS = 31

# Extension fields, which other readers ignore.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"


class Page(NamedTuple):
    """The id and URL that identify a captured page."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, with spaces and control characters percent-encoded for use in a header."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or "about:blank"
        )


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` (HTTP headers only) if ``original`` is set."""
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(*page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        PAGE_ID_HEADER: page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID_HEADER: original.page_id,
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        fields,
        b"HTTP/1.1 200 OK\r\n"
        + _serialize_header(http_headers)
        + (b"" if original else payload),
    )


def read_pages(file: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records. Raises ``ValueError`` on a corrupt record."""
    with gzip.GzipFile(fileobj=file, mode="rb") as stream:
        while version := stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n").decode():
                name, _, value = line.partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            has_valid_framing = (
                version == VERSION_LINE and stream.read(len(RECORD_END)) == RECORD_END
            )
            if (
                not has_valid_framing
                or fields["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}"
            ):
                raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
            if fields["WARC-Type"] != "warcinfo":
                yield _parse_page_row(fields, block)


def _parse_page_row(fields: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(RECORD_END)
    size = int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), sha1_base32(payload)) != (size, digest):
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged."
        )
    return {
        "page_id": int(fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields[REFERS_TO_PAGE_ID_HEADER]),
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "payload": payload if is_response else None,
    }


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _serialize_header(fields: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    derived_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = (
        VERSION_LINE
        + _serialize_header({**fields, **derived_fields})
        + block
        + RECORD_END
    )
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)
