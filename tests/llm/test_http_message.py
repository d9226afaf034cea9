"""Tests for decoding archived HTTP bodies. All messages, valid or malformed, are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbcast.llm import http_message
from ebbcast.llm.http_message import HttpHead

TEXT = "<p>Größe – 5 €</p>"
BODY = TEXT.encode()
COMPRESSED = {
    "gzip": gzip.compress(BODY),
    "deflate": zlib.compress(BODY),
    "br": pa.compress(BODY, "brotli", asbytes=True),
    "zstd": pa.compress(BODY, "zstd", asbytes=True),
}


def decode(fields, body):
    return HttpHead(f"HTTP/1.1 200 OK\r\n{fields}").decode(body)


def chunked(body):
    chunks = (body[:11], body[11:], b"")
    return b"".join(b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


def test_parses_status_and_mime_type():
    heads = [
        "HTTP/2 404\nCONTENT-TYPE:Text/Plain ;q=1",
        "GET / HTTP/1.1\r\nno field",
        "",
        None,
    ]
    actual = [(head.status, head.mime_type) for head in map(HttpHead, heads)]
    assert actual == [(404, "text/plain"), *[(None, None)] * 3]


@pytest.mark.parametrize(
    ("fields", "body"),
    [
        *((f"Content-Encoding: {coding}", body) for coding, body in COMPRESSED.items()),
        ("Content-Encoding: deflate", COMPRESSED["deflate"][2:-4]),
        ("Content-Encoding: br, gzip", gzip.compress(COMPRESSED["br"])),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            chunked(COMPRESSED["gzip"]),
        ),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", BODY),
        ("Content-Encoding: none\r\nContent-Type: text/html; charset=unknown", BODY),
        ("Content-Type: text/html; charset=base64", BODY),
        ('Content-Type: text/html; Charset="latin1"', TEXT.encode("cp1252")),
        ("Content-Type: text/html; charset=latin1", TEXT.encode("utf-16")),
        ("Content-Type: text/html; charset=latin1", TEXT.encode("utf-8-sig")),
    ],
)
def test_text_round_trips_across_encodings_and_charsets(fields, body):
    assert decode(fields, body) == TEXT


def test_meta_charset_applies_only_without_header_charset():
    page = "<META charset='koi8-r'>да"
    assert decode("", page.encode("koi8-r")) == page
    assert decode("Content-Type: text/html; charset=utf-8", page.encode()) == page


@pytest.mark.parametrize("coding", COMPRESSED)
def test_returns_none_when_decompressed_size_exceeds_limit(monkeypatch, coding):
    monkeypatch.setattr(http_message, "MAX_INFLATED_BYTES", len(BODY) - 1)
    assert decode(f"Content-Encoding: {coding}", COMPRESSED[coding]) is None
    assert decode(f"Content-Encoding: {coding}", b"") == ""


@given(
    st.sampled_from(["", *COMPRESSED]),
    st.sampled_from(
        ["utf-7", "utf-16", "idna", "punycode", "undefined", "raw_unicode_escape"]
    ),
    st.sampled_from([b"", b"\x1f\x8b\x08", b"5\r\n", b"+2AA-", b"\\ud800"]),
    st.binary(),
)
def test_arbitrary_bytes_decode_to_valid_text_or_none(coding, charset, prefix, suffix):
    fields = f"Transfer-Encoding: chunked\nContent-Encoding: {coding}\nContent-Type: ;charset="
    (decode(fields + charset, prefix + suffix) or "").encode()
