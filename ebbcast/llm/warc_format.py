"""Parsing and serialisation of individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from ebbcast.llm.http_message import HttpHead

RECORD_PREFIX = b"WARC/"

_VERSION = b"WARC/1.1"
_MAX_LINE_BYTES = 1 << 26

# Header values cannot contain line breaks, so they are percent-encoded as in a URL.
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class WarcFormatError(ValueError):
    """Raised when an archive is corrupt or is not a WARC file."""


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding Content-Length and escaping line breaks in header values."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES).encode()
        for name, value in fields.items()
    )
    return b"\r\n".join([_VERSION, *lines, b"", block, b"", b""])


class WarcRecord:
    """A WARC record with parsed headers, keyed by lowercase name.

    The content block is read lazily: not at all, up to the start of the payload, or in full.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.headers = _read_headers(stream)
        length = self.headers.get("content-length", "")
        if not (length.isascii() and length.isdigit()):
            raise WarcFormatError(f"A record has no valid Content-Length: {length!r}.")
        self.length = self._unread = int(length)
        self._stream = stream
        self._http: HttpHead | None = None
        self._payload: bytes | None = None

    def skip_block(self) -> None:
        """Seek past the block, reading only its last byte to detect truncation."""
        if self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._read(1)

    def _read(self, n_bytes: int) -> bytes:
        content, self._unread = self._stream.read(n_bytes), 0
        if len(content) < n_bytes:
            raise WarcFormatError("The archive ends inside a record.")
        return content

    def _read_http(self) -> HttpHead:
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return HttpHead(None)
        head = bytearray()
        while self._unread:
            if not (line := self._stream.readline(min(self._unread, _MAX_LINE_BYTES))):
                raise WarcFormatError("The archive ends inside a record.")
            self._unread -= len(line)
            if line in (b"\r\n", b"\n"):
                break
            head += line
        return HttpHead(head.rstrip(b"\r\n").decode(errors="replace"))

    @property
    def http(self) -> HttpHead:
        """The HTTP start line and headers, up to the first blank line or the end of the block."""
        self._http = self._http or self._read_http()
        return self._http

    @property
    def payload(self) -> bytes:
        """The raw bytes of the block after any HTTP headers."""
        if self._payload is None:
            self._http = self._http or self._read_http()
            self._payload = self._read(self._unread)
        return self._payload


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line, unfolding lines and comma-joining repeated fields."""
    headers: dict[str, str] = {}
    name = None
    while (raw := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        line = raw.decode(errors="replace").rstrip("\r\n")
        if not raw.endswith(b"\n"):
            raise WarcFormatError("The archive ends inside a record's headers.")
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcFormatError(f"This is no header line: {line[:80]!r}.")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a stream. Advancing the iterator skips any unread part of the block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line in (b"\r\n", b"\n"):
            continue
        if not line.startswith(RECORD_PREFIX):
            raise WarcFormatError(f"No record starts here: {line[:80]!r}.")
        record = WarcRecord(stream)
        yield record
        record.skip_block()
