"""Parse the headers of an archived HTTP message and decode its body to text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

# Guard against decompression bombs. A body that inflates beyond this limit decodes to None.
MAX_INFLATED_BYTES = 256 << 20

_STATUS = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_CHARSET = r"""charset\s*=\s*["']?\s*([\w.:-]+)"""
# The HTML standard requires the charset declaration to appear within this many bytes.
_META_BYTES = 1024

# Byte order marks, mapped to the codecs that strip them.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode with a superset encoding.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Crawlers often dechunk but keep the header."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(match[1], 16)
        offset = match.end() + size
        chunks.append(body[match.end() : offset])
        if not size or offset >= len(body):
            return b"".join(chunks)
    return body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    """Decode one Content-Encoding layer. Raises ValueError, OSError or zlib.error on failure."""
    if encoding in ("gzip", "x-gzip"):
        if not body.startswith(b"\x1f\x8b"):
            return body
        decompressed = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
            body, MAX_INFLATED_BYTES + 1
        )
    elif encoding == "deflate":
        # Servers send deflate both with and without the two-byte zlib header.
        has_zlib_header = (
            body[0] & 0x0F == 8 and int.from_bytes(body[:2], "big") % 31 == 0
        )
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES + 1)
    elif encoding in ("br", "zstd"):
        stream = pa.input_stream(
            pa.py_buffer(body), "brotli" if encoding == "br" else encoding
        )
        decompressed = bytearray()
        while len(decompressed) <= MAX_INFLATED_BYTES and (
            chunk := stream.read(1 << 20)
        ):
            decompressed += chunk
    else:
        return body
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise ValueError(f"The body inflates to over {MAX_INFLATED_BYTES} bytes.")
    return bytes(decompressed)


def _decode_text(body: bytes, charset: str) -> str:
    codec = codecs.lookup(charset).name
    # Re-encode because some Python codecs produce lone surrogates, which Spark strings cannot hold.
    return (
        body.decode(_ENCODING_SUPERSETS.get(codec, codec), "replace")
        .encode(errors="replace")
        .decode()
    )


class HttpHead:
    """The start line and headers of an HTTP message. ``text`` is None for a non-HTTP block."""

    def __init__(self, text: str | None) -> None:
        self.text = text
        start_line, *header_lines = (text or "").split("\n")
        self.status = int(match[1]) if (match := _STATUS.match(start_line)) else None
        fields = (line.lower().partition(":") for line in header_lines)
        self._fields = {name.strip(): value.strip() for name, _, value in fields}
        self.mime_type = (
            self._fields.get("content-type", "").partition(";")[0].strip() or None
        )

    def decode(self, body: bytes) -> str | None:
        """Decode a body to text, or return None if decompression fails or exceeds the size limit.

        Charset precedence is byte order mark, Content-Type, meta tag, then UTF-8. Undecodable bytes
        are replaced with U+FFFD. Unknown content encodings and charsets are ignored.
        """
        if "chunked" in self._fields.get("transfer-encoding", ""):
            body = _dechunk_body(body)
        try:
            for encoding in reversed(
                self._fields.get("content-encoding", "").split(",")
            ):
                body = body and _decompress_body(body, encoding.strip())
        except (ValueError, OSError, zlib.error):
            return None
        charsets = [
            *(codec for bom, codec in _BOM_ENCODINGS.items() if body.startswith(bom)),
            *re.findall(_CHARSET, self._fields.get("content-type", "")),
            *re.findall(
                rf"(?i)<meta\b[^<>]*?{_CHARSET}", body[:_META_BYTES].decode("latin-1")
            ),
        ]
        for charset in charsets:
            with suppress(LookupError, UnicodeError):
                return _decode_text(body, charset)
        return body.decode(errors="replace")
