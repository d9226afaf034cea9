"""Write crawled pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.llm.columns import coalesce_empty
from ebbcast.llm.skew import SaltedGroups
from ebbcast.llm.warc_source import read_warc, write_warc
from ebbcast.sources.workspace import materialise

_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HTML_MIME_TYPES = ("text/html", "application/xhtml+xml")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = F.md5(F.concat_ws(" ", F.lit(date), "content", page_id_col))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to a directory accessible to all executors.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id
    becomes the response and the others become revisit records that refer to it. Null html is
    written as an empty payload, and payloads are never truncated. A null url or page_id omits that
    header, and a null page_id sorts lowest. Rows with the same page_id and payload produce records
    with the same type and id. Empty input writes no archive.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    by_content = SaltedGroups(hashed_pages, "content", spread_by="page_id")
    content_stats = by_content.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_pages")
    )
    is_revisit = (
        F.isnotnull("response_id")
        & ~F.col("page_id").eqNullSafe(F.col("response_id"))
        & (F.length("payload") >= min_revisit_bytes)
    )
    records = by_content.join(content_stats.filter("n_pages > 1"), "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("response_id", date)).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(F.lit(_PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADERS, F.length("payload")).alias("http_headers"),
        "payload",
    )
    write_warc(records, path)


def read_html_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read HTML responses with status 200 from any WARC archives as (page_id, url, html) rows.

    All other records, including revisits, are skipped. A missing page_id falls back to a hash of
    the record id. The html is null if the payload cannot be decompressed.
    """
    columns = (
        "record_type",
        "http_status",
        "mime_type",
        "record_id",
        "target_uri",
        "headers",
    )
    records = read_warc(spark, path, *columns, "text").filter(
        (F.col("record_type") == "response")
        & (F.col("http_status") == 200)
        & F.col("mime_type").isin(*_HTML_MIME_TYPES)
    )
    return records.select(
        F.coalesce(_page_id_from_header(), F.xxhash64("record_id")).alias("page_id"),
        F.col("target_uri").alias("url"),
        F.col("text").alias("html"),
    )


def _page_id_from_header() -> Column:
    return F.col("headers")[_PAGE_ID_HEADER.lower()].try_cast("bigint")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back as page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Size and digest are computed from the stored payload; revisits use the payload of the referenced
    response. If that response is missing, size, digest and refers_to are null.
    """

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark, path, "record_type", "target_uri", "headers", *columns
        )
        page_id = _page_id_from_header()
        return records.filter(F.col("record_type") == record_type).select(
            page_id.alias("page_id"),
            "record_type",
            F.col("target_uri").alias("url"),
            *columns,
        )

    responses = read_by_type("response", "record_id", "payload_bytes", "payload_sha1")
    revisits = read_by_type("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    return _resolved(materialise(responses), materialise(revisits))


def _resolved(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    original = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_sha1"
    )
    originals = responses.groupBy("record_id").agg(F.max(original).alias("original"))
    by_original = SaltedGroups(revisits, "record_id", spread_by="page_id")
    referenced = by_original.agg().join(
        originals.select("record_id", "original.*"), "record_id"
    )
    return responses.unionByName(
        by_original.join(referenced, "left"), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
