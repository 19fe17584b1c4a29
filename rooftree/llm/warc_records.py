"""Parse, build and serialise individual WARC (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

# An extension header, and the standard profile for a revisit whose payload is identical to an earlier one.
PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
# Some servers end their header lines with a bare line feed.
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
# Lets header bytes that are invalid UTF-8 round-trip unchanged through a rewrite.
_ENCODING_ERROR_HANDLER = "surrogateescape"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: ordered header fields followed by a content block."""

    fields: Sequence[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        """Look up a header value by case-insensitive name. Invalid UTF-8 bytes are replaced with U+FFFD."""
        value = self._values.get(name.lower())
        return (
            value
            if value is None or value.isascii()
            else value.encode(errors=_ENCODING_ERROR_HANDLER).decode(errors="replace")
        )

    @property
    def page_id(self) -> int | None:
        """The page id, or None if it isn't a 64-bit integer. Other crawlers use the same header for their own ids."""
        raw_id = self.get(PAGE_ID_HEADER) or ""
        return (
            int(raw_id)
            if re.fullmatch("-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
            else None
        )

    @cached_property
    def _values(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.fields}

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP headers (empty if there are none) and its raw payload."""
        if not (self.get("Content-Type") or "").lower().startswith("application/http"):
            return b"", self.block
        header_end = (
            match.end()
            if (match := _END_OF_HTTP_HEAD.search(self.block))
            else len(self.block)
        )
        return self.block[:header_end], self.block[header_end:]

    def with_fields(self, updates: Mapping[str, str | None]) -> WarcRecord:
        """Return a copy with the given header fields set. A value of None removes the field."""
        updated_names = set(map(str.lower, updates))
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        return WarcRecord(
            [
                *unchanged_fields,
                *(
                    (name, value)
                    for name, value in updates.items()
                    if value is not None
                ),
            ],
            self.block,
        )

    def relinked(self, id_mapping: Mapping[str | None, str | None]) -> WarcRecord:
        """Return a copy with references to other records remapped from old to new ids."""
        return WarcRecord(
            [(name, id_mapping.get(value) or value) for name, value in self.fields],
            self.block,
        )

    def compressed(self, warcinfo_id: str | None = None) -> bytes:
        """Serialise the record as a separate gzip member that readers can seek to, linked to its file's `warcinfo_id`."""
        fields = self.with_fields(
            {"WARC-Warcinfo-ID": warcinfo_id, "Content-Length": str(len(self.block))}
        ).fields
        header = "\r\n".join(["WARC/1.1", *map(": ".join, fields)]).encode(
            errors=_ENCODING_ERROR_HANDLER
        )
        return zlib.compress(
            b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE]),
            _GZIP_LEVEL,
            wbits=31,
        )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Parse records from a decompressed stream. Raises `ValueError` on a truncated or malformed record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {line[:40]!r}")
        fields = []
        while (
            header_line := stream.readline()
            .decode(errors=_ENCODING_ERROR_HANDLER)
            .rstrip("\r\n")
        ):
            if header_line[0] in " \t" and fields:
                fields[-1] = (
                    fields[-1][0],
                    f"{fields[-1][1]} {header_line.strip()}".lstrip(),
                )
            else:
                name, _, value = header_line.partition(":")
                fields.append((name, value.strip()))
        content_length = next(
            (
                value
                for name, value in reversed(fields)
                if name.lower() == "content-length"
            ),
            "",
        )
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError("A WARC record is cut off, or doesn't say how long it is")
        yield WarcRecord(fields, block)


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in the WARC header format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def hex_digest(header_value: str | None) -> str | None:
    """Normalise a labelled base32 or hex SHA-1 digest to lowercase hex. Return None for any other value."""
    algorithm, _, value = (header_value or "").upper().partition(":")
    try:
        decoded = (
            base64.b16decode(value) if len(value) == 40 else base64.b32decode(value)
        )
    except ValueError:
        return None
    return (
        decoded.hex() if algorithm in ("SHA1", "SHA-1") and len(decoded) == 20 else None
    )


def _new_record_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def _format_warc_date(timestamp: datetime) -> str:
    return (
        timestamp.astimezone(UTC).isoformat(timespec="seconds").replace("+00:00", "Z")
    )


def build_warcinfo_record(file_name: str) -> WarcRecord:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _new_record_id(),
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        list(fields.items()), b"software: rooftree\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(
    page_id: int | None, url: str, fetched_at: datetime, payload: bytes
) -> WarcRecord:
    """Build an HTTP 200 response record for a page. Invalid URL characters, such as line breaks, are percent-encoded."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _new_record_id(),
        "WARC-Date": _format_warc_date(fetched_at),
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS) or PLACEHOLDER_URL,
        PAGE_ID_HEADER: None if page_id is None else str(page_id),
        "WARC-Payload-Digest": labelled_digest(payload),
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
    }
    return WarcRecord([], block).with_fields(fields)


def build_revisit_record(
    capture: WarcRecord, original_id: str, original_url: str, original_date: str
) -> WarcRecord:
    """Build a revisit from a response or revisit, keeping its HTTP headers and referencing the original's payload."""
    http_headers, payload = capture.split()
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": _new_record_id(),
        "WARC-Profile": capture.get("WARC-Profile") or REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": original_date,
        "WARC-Block-Digest": labelled_digest(http_headers),
        "WARC-Truncated": "length",
    }
    if capture.get("WARC-Type") == "response":
        fields["WARC-Payload-Digest"] = labelled_digest(payload)
    return WarcRecord(capture.fields, http_headers).with_fields(fields)
