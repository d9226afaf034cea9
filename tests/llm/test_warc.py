"""Tests for the WARC data source. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbcast.llm import jobs
from ebbcast.llm.warc_format import WarcFormatError, format_record
from ebbcast.llm.warc_source import WarcReader, WarcWriter, read_warc
from ebbcast.llm.web_archive import archive_pages, read_catalogue
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, sort_rows, run_corpus_sql
from tests.support import get_test_data_dir, collect_sorted_rows

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.test/\r\nX-Note: one\r\n\ttwo\r\n"
    b"X-Note: three\r\nContent-Type: application/http;msgtype=response\r\n"
    b"Content-Length: 31\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\nWARC-Type: resource\nWARC-Target-URI: ftp://b.test/\nContent-Length: 2\n\n"
    b"\xff\x00\n\n",
]
CATALOGUE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_catalogue(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        response_id = max(ids, default=None) if len(payload) >= min_bytes else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_directly(path, schema, *predicates, **options):
    reader = WarcReader({"path": str(path), **options}, StructType.fromDDL(schema))
    assert reader.pushFilters(list(predicates)) == []
    partitions = [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]
    return [[tuple(row.values()) for row in partition] for partition in partitions]


def records(record_types):
    rng = random.Random(0)
    rows = (
        {
            "record_type": record_type,
            "record_id": str(i),
            "date": "2024-01-01",
            "payload": rng.randbytes(200_000),
        }
        for i, record_type in enumerate(record_types)
    )
    return iter([pa.RecordBatch.from_pylist(list(rows))])


def response(
    record_id, body, status=200, fields="Content-Type: text/html", kind="response"
):
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": f"http://a.test/{record_id}",
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, f"HTTP/1.1 {status} -\r\n{fields}\r\n\r\n".encode() + body
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *["copied page"] * 9,
        "\r\n\r\nWARC/1.1\r\n",
        "\n\n",
        "é" * 3_000_000,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    rows += [
        rows[14],
        (None, None, "copied page"),
        (None, "", "nameless"),
        (0, "a\r\nb: c", "same id"),
    ]
    archive_dir = f"file://{tmp_path}/with space"
    archive_pages(
        make_corpus_df(spark, "pages", rows), archive_dir, min_revisit_bytes=4
    )
    result = collect_sorted_rows(
        read_catalogue(spark, archive_dir), *CATALOGUE_COLUMNS, "url"
    )
    assert [row[:5] for row in result] == sort_rows(
        expected_catalogue(rows, min_bytes=4)
    )
    assert {None, "", "a%0D%0Ab: c", "http://a.test/3"} <= {row[5] for row in result}


def test_reads_third_party_archives_with_predicate_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    records_df = read_warc(spark, str(tmp_path)).withColumn(
        "note", F.col("headers")["x-note"]
    )
    assert collect_sorted_rows(
        records_df, "record_type", "http_headers", "payload", "note"
    ) == [
        *[("resource", None, b"\xff\x00", None)] * 3,
        *[("response", "HTTP/1.1 200 OK", b"WARC/1.0\r\n\r\n", "one two, three")] * 3,
        *[("warcinfo", None, b"info", None)] * 3,
    ]
    predicate = (
        "NOT startswith(target_uri, 'ftp') AND record_type IN ('response', 'warcinfo')"
    )
    filtered_df = read_warc(spark, str(tmp_path / "plain.warc")).filter(
        f"{predicate} AND payload_bytes > 1"
    )
    assert [row.record_type for row in filtered_df.collect()] == ["response"]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    post_scan_filter = next(line for line in plan.splitlines() if "Filter (" in line)
    assert "payload_bytes" in post_scan_filter and "record_type" not in post_scan_filter


def test_splits_large_files_and_skips_decompressing_unneeded_payloads(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    writer.commit([writer.write(records(["resource", "metadata"] * 3))])
    (archive,) = tmp_path.glob("*.warc.gz")
    partitions = read_directly(tmp_path, "record_id string", split_bytes="450000")
    assert partitions == [[("0",), ("1",), ("2",)], [("3",), ("4",)], [("5",)]]

    # Corrupt the end of the first metadata record's payload.
    content = bytearray(archive.read_bytes())
    third_offset = np.fromfile(f"{archive}.offsets", "<i8")[2]
    content[third_offset - 100_000 : third_offset] = bytes(100_000)
    archive.write_bytes(content)
    resource_filter = api.EqualTo(("record_type",), "resource")
    assert read_directly(tmp_path, "payload_bytes bigint", resource_filter) == [
        [(200_000,)] * 3
    ]
    assert len(read_directly(tmp_path, "record_type string")[0]) == 6
    with pytest.raises(WarcFormatError, match=archive.name):
        read_directly(tmp_path, "payload_bytes bigint")


@pytest.mark.parametrize("split_bytes", [997, 30_000, 200_000])
def test_unindexed_files_split_only_at_top_level_gzip_members(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)

    def make_nested_archive(n_records):
        inner_records = (
            response("inner", rng.randbytes(900)) for _ in range(n_records)
        )
        return b"".join(map(gzip.compress, inner_records))

    bodies = [rng.randbytes(rng.randrange(9000)) for _ in range(60)]
    bodies[7], bodies[30], bodies[-1] = (
        make_nested_archive(3),
        make_nested_archive(200),
        make_nested_archive(9),
    )
    raw_records = [response(str(i), body) for i, body in enumerate(bodies)]
    raw_archive = b"".join(raw_records)
    blocks = (
        raw_archive[start : start + 50_000]
        for start in range(0, len(raw_archive), 50_000)
    )
    layouts = {
        "members": b"".join(map(gzip.compress, raw_records)),
        "stored_members": b"".join(gzip.compress(record, 0) for record in raw_records),
        "blocks": b"".join(map(gzip.compress, blocks)),
        "whole": gzip.compress(raw_archive),
        "misnamed": raw_archive,
    }
    for name, content in layouts.items():
        path = tmp_path / f"{name}.warc.gz"
        path.write_bytes(content)
        partitions = read_directly(path, "payload binary", split_bytes=split_bytes)
        assert [
            payload for partition in partitions for (payload,) in partition
        ] == bodies
        assert (sum(map(bool, partitions)) > 1) == name.endswith("members")


def test_http_predicates_are_evaluated_before_reading_payload(spark, tmp_path):
    image = response(
        "image", random.Random(0).randbytes(900_000), fields="Content-Type: image/png"
    )
    members = [gzip.compress(image)[:-400_000], gzip.compress(response("page", b"<p>"))]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    np.array([0, len(members[0])], "<i8").tofile(tmp_path / "a.warc.gz.offsets")
    page_filters = api.EqualTo(("http_status",), 200), api.StringStartsWith(
        ("mime_type",), "text/"
    )
    assert read_directly(tmp_path, "text string", *page_filters) == [[("<p>",)]]
    assert read_directly(tmp_path, "mime_type string") == [
        [("image/png",), ("text/html",)]
    ]
    (rows,) = read_directly(tmp_path, "text string, damage string")
    assert [(text, bool(error)) for text, error in rows] == [
        (None, True),
        ("<p>", False),
    ]


def test_import_pages_extracts_html_from_crawl(spark, tmp_path):
    gzip_headers = (
        "content-type: Text/HTML; charset=ISO-8859-1\r\nContent-Encoding: gzip"
    )
    crawl = [
        *THIRD_PARTY_RECORDS,
        response("plain", "é".encode()),
        response("packed", gzip.compress(b"\xe9\x80"), fields=gzip_headers),
        response("broken", b"\x1f\x8b no gzip", fields=gzip_headers),
        response("missing", b"not found", status=404),
        response("image", b"\x89PNG", fields="Content-Type: image/png"),
        response("again", b"", kind="revisit"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, crawl)))
    archive_pages(
        make_corpus_df(spark, "pages", [(7, "http://b.test/", "ü")]), str(tmp_path)
    )
    *crawled_pages, archived_page = collect_sorted_rows(
        jobs.import_pages(spark, str(tmp_path)), "url", "html", "page_id"
    )
    assert (
        archived_page == ("http://b.test/", "ü", 7)
        and len({row[2] for row in crawled_pages}) == 3
    )
    assert [
        (url.removeprefix("http://a.test/"), html) for url, html, _ in crawled_pages
    ] == [
        ("broken", None),
        ("packed", "é€"),
        ("plain", "é"),
    ]


def test_corrupt_record_yields_row_when_damage_column_is_selected(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))[:-40]
    )
    columns = ("record_type", "damage", "file")
    rows = collect_sorted_rows(read_warc(spark, str(tmp_path), *columns))
    assert [(record_type, bool(error)) for record_type, error, _ in rows] == [
        (None, True),
        ("response", False),
        ("warcinfo", False),
    ]
    assert rows[0][2].endswith("cut.warc.gz")
    assert (
        read_warc(spark, str(tmp_path), *columns).filter("record_type != 'x'").count()
        == 2
    )


def test_retried_task_output_is_committed_once(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    writer.write(records(["resource"]))
    commit_message = writer.write(records(["resource"]))
    assert read_directly(tmp_path, "record_id string") == [[]]
    writer.commit([commit_message, writer.write(iter([]))])
    assert read_directly(tmp_path, "record_id string") == [[("0",)]]


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_RECORDS[0][:25],
        THIRD_PARTY_RECORDS[0][:-6],
        b"<html>",
        b"WARC/1.0\r\n\r\n",
    ],
)
def test_corrupt_record_raises_format_error(spark, tmp_path, damaged):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[0] + damaged)
    for schema in ("payload binary", "record_type string"):
        with pytest.raises(WarcFormatError, match="cut.warc"):
            read_directly(tmp_path, schema)


def test_empty_input(spark, tmp_path):
    archive_pages(make_corpus_df(spark, "pages", []), str(tmp_path / "new"))
    assert read_catalogue(spark, str(tmp_path / "new")).count() == 0


def test_build_page_archive_on_sample_pages(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = expected_catalogue(
        run_corpus_sql("SELECT page_id, url, html FROM pages", data_dir)
    )
    assert collect_sorted_rows(
        jobs.build_page_archive(spark, data_dir), *CATALOGUE_COLUMNS
    ) == sort_rows(expected)
