"""A Spark data source for WARC archives, plain or gzipped.

The reader plans partitions from file sizes and supports predicate pushdown on record type and other
header columns. It filters on WARC headers first, then on HTTP status and MIME type, and reads and
decodes only the payloads that pass both. Files gzipped per record, as crawlers write them, are
split across tasks at gzip member boundaries; any other file is read by a single task.

The writer also stores a sidecar index of record offsets for each archive, which lets the reader
skip filtered-out records without decompressing past their headers. Paths are opened through Arrow,
so they may point to a local, HDFS or object store location.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from typing import Any, BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbcast.llm.batches import slice_batches
from ebbcast.llm.gzip_members import MAGIC, find_first_member
from ebbcast.llm.warc_format import (
    RECORD_PREFIX,
    WarcRecord,
    WarcFormatError,
    format_record,
    read_records,
    sha1_base32,
)

# Maps column names to WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")


class _ColumnSpec(NamedTuple):
    type: str
    read: Callable[[WarcRecord], Any]


def _header_column(name: str) -> _ColumnSpec:
    return _ColumnSpec("string", lambda record: record.headers.get(name))


# Columns extracted from a record, ordered by how much of the record must be read.
_RECORD_COLUMNS = {
    **{column: _header_column(name.lower()) for column, name in HEADER_COLUMNS.items()},
    "content_length": _ColumnSpec("bigint", lambda record: record.length),
    "headers": _ColumnSpec("map<string, string>", lambda record: record.headers),
    "http_status": _ColumnSpec("int", lambda record: record.http.status),
    "mime_type": _ColumnSpec("string", lambda record: record.http.mime_type),
    "http_headers": _ColumnSpec("string", lambda record: record.http.text),
    "payload": _ColumnSpec("binary", lambda record: record.payload),
    "payload_bytes": _ColumnSpec("bigint", lambda record: len(record.payload)),
    "payload_sha1": _ColumnSpec("string", lambda record: sha1_base32(record.payload)),
    "text": _ColumnSpec("string", lambda record: record.http.decode(record.payload)),
}
COLUMNS = {
    **{name: column.type for name, column in _RECORD_COLUMNS.items()},
    "file": "string",
    "damage": "string",
}
DEFAULT_COLUMNS = tuple(name for name in COLUMNS if name not in ("text", "damage"))

_HTTP_COLUMNS = ("http_status", "mime_type")
_PUSHDOWN_COLUMNS = (*HEADER_COLUMNS, "content_length", *_HTTP_COLUMNS)

# Maps each filter type to its comparison function for non-null values.
_FILTER_OPERATORS: dict[type, Callable[[Any, Any], bool]] = {
    api.EqualTo: lambda value, expected: value == expected,
    api.In: lambda value, allowed: value in allowed,
    api.LessThan: lambda value, bound: value < bound,
    api.LessThanOrEqual: lambda value, bound: value <= bound,
    api.GreaterThan: lambda value, bound: value > bound,
    api.GreaterThanOrEqual: lambda value, bound: value >= bound,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: lambda value, substring: substring in value,
}

_OFFSETS_SUFFIX = ".offsets"
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_SPLIT_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_COMPRESSION_LEVEL = 4
# Object stores implement rename as a copy, so renaming archives sequentially is too slow.
_MAX_CONCURRENT_RENAMES = 32


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI, including Hadoop-style URIs, to an Arrow filesystem and path."""
    path = re.sub(r"^file:(//)?(?=/)", "", re.sub(r"^s3[an]:", "s3:", path))
    return (
        fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    )


def _get_predicate_column(predicate: api.Filter) -> str:
    if isinstance(predicate, api.Not):
        return _get_predicate_column(predicate.child)
    return ".".join(predicate.attribute)


def _can_push_down(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _can_push_down(predicate.child)
    if isinstance(predicate, api.In) and None in predicate.value:
        return False
    is_supported = isinstance(
        predicate, (*_FILTER_OPERATORS, api.IsNull, api.IsNotNull)
    )
    return is_supported and _get_predicate_column(predicate) in _PUSHDOWN_COLUMNS


def _evaluate_predicate(
    predicate: api.Filter, record: WarcRecord | None
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparing a missing header returns None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, record)
        return None if child_result is None else not child_result
    value = record and _RECORD_COLUMNS[_get_predicate_column(predicate)].read(record)
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


class Split(NamedTuple):
    """A byte range of a file, covering the records that start within it."""

    file: str
    start: int
    end: int
    file_size: int
    has_offsets: bool

    def member_range(self, stream: BinaryIO) -> tuple[int, int]:
        """Return the range with each end aligned to the next gzip member that starts a record."""
        size = self.file_size
        start = self.start and find_first_member(
            stream, self.start, self.end, size, RECORD_PREFIX
        )
        if start == self.end:
            return start, start
        return start, find_first_member(stream, self.end, size, size, RECORD_PREFIX)


@dataclass
class WarcPartition(api.InputPartition):
    """The splits that one task reads."""

    splits: list[Split]


class WarcReader(api.DataSourceReader):
    """Reads the columns in ``schema`` from a file, or from all archives under a directory."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._split_bytes = int(options.get("split_bytes", _SPLIT_BYTES))
        self._layout = to_arrow_schema(schema)
        self._predicates: list[api.Filter] = []
        if unknown := set(schema.names) - set(COLUMNS):
            raise ValueError(f"WARC records have no columns {sorted(unknown)}.")

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        pushed = filter(_can_push_down, filters)
        self._predicates = sorted(
            pushed, key=lambda f: _get_predicate_column(f) in _HTTP_COLUMNS
        )
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def _splits(self) -> Iterator[Split]:
        filesystem, root = _resolve_filesystem(self._path)
        if filesystem.get_file_info(root).is_file:
            entries = filesystem.get_file_info([root, root + _OFFSETS_SUFFIX])
            archives = entries[:1]
        else:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                info
                for info in entries
                if info.is_file and info.path.endswith(_SUFFIXES)
            ]
        existing_paths = {info.path for info in entries if info.is_file}
        for info in sorted(archives, key=lambda info: info.path):
            has_offsets = info.path + _OFFSETS_SUFFIX in existing_paths
            step = self._split_bytes if info.path.endswith(".gz") else max(info.size, 1)
            for start in range(0, info.size, step):
                yield Split(
                    info.path,
                    start,
                    min(start + step, info.size),
                    info.size,
                    has_offsets,
                )

    def partitions(self) -> list[WarcPartition]:
        """Split large files and pack small ones into partitions of about ``split_bytes``."""
        partitions = [WarcPartition([])]
        partition_bytes = 0
        for split in self._splits():
            if (
                partition_bytes
                and partition_bytes + split.end - split.start > self._split_bytes
            ):
                partitions.append(WarcPartition([]))
                partition_bytes = 0
            partitions[-1].splits.append(split)
            partition_bytes += split.end - split.start
        return partitions

    def _runs(self, split: Split) -> Iterator[Iterator[WarcRecord]]:
        """Yield a record iterator for each independently readable segment of a split."""
        filesystem, _ = _resolve_filesystem(self._path)
        archive = filesystem.open_input_file(split.file)
        with io.BufferedReader(archive, _BUFFER_BYTES) as stream:
            if split.has_offsets:
                with filesystem.open_input_stream(
                    split.file + _OFFSETS_SUFFIX
                ) as index_file:
                    offsets = np.frombuffer(index_file.read(), "<i8")
                for offset in offsets[
                    (split.start <= offsets) & (offsets < split.end)
                ].tolist():
                    stream.seek(offset)
                    yield islice(read_records(gzip.GzipFile(fileobj=stream)), 1)
            elif stream.peek(len(MAGIC)).startswith(MAGIC):
                start, end = split.member_range(stream)
                members = io.BufferedReader(
                    archive.get_stream(start, end - start), _BUFFER_BYTES
                )
                yield read_records(gzip.GzipFile(fileobj=members))
            elif not split.start:
                yield read_records(stream)

    def _rows(self, split: Split) -> Iterator[tuple[dict[str, Any], int]]:
        """Yield each row of a split that passes the pushed filters, with its estimated size."""
        columns = self._layout.names
        readers = {
            name: _RECORD_COLUMNS[name].read
            for name in columns
            if name in _RECORD_COLUMNS
        }
        for records in self._runs(split):
            try:
                for record in filter(self._is_wanted, records):
                    row = {name: read(record) for name, read in readers.items()}
                    texts = (row.get("text") or "", *record.headers.values())
                    yield {**row, "file": split.file}, record.length + sum(
                        map(len, texts)
                    )
            except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if "damage" not in columns:
                    raise WarcFormatError(f"{split.file}: {error}") from error
                if self._is_wanted(None):
                    error_message = f"Bytes {split.start} to {split.end}: {error}"
                    yield {"file": split.file, "damage": error_message}, len(
                        error_message
                    )

    def _is_wanted(self, record: WarcRecord | None) -> bool:
        return all(
            _evaluate_predicate(predicate, record) for predicate in self._predicates
        )

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        """Yield a partition's matching records as Arrow batches of a few megabytes."""
        rows, batch_bytes = [], 0
        for split in partition.splits:
            for row, size in self._rows(split):
                rows.append(row)
                batch_bytes += size
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._layout)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)


@dataclass
class _StagedFile(api.WriterCommitMessage):
    file: str | None


def _serialise_record(row: Mapping[str, Any]) -> bytes:
    if missing := [column for column in _REQUIRED_COLUMNS if not row.get(column)]:
        raise ValueError(f"A WARC record needs a value for {', '.join(missing)}.")
    headers = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
    reserved = {field.lower() for field in (*headers, "Content-Length")}
    headers |= {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved
    }
    block = row["payload"] or b""
    headers["WARC-Payload-Digest"] = (
        row.get("payload_digest") or f"sha1:{sha1_base32(block)}"
    )
    if row["record_type"] == "revisit":
        block = b""
    if row.get("http_headers") is not None:
        block = row["http_headers"].encode() + b"\r\n\r\n" + block
    return format_record(
        {name: value for name, value in headers.items() if value is not None}, block
    )


class WarcWriter(api.DataSourceArrowWriter):
    """Appends one archive per task to a directory.

    Each task attempt writes to a unique staging file that readers ignore. Only the attempts that
    Spark accepts are committed, once all tasks have succeeded, so a lost executor leaves no
    duplicates.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFile:
        """Write one task's rows to a staging file."""
        rows = (
            row
            for batch in slice_batches(iterator, "payload")
            for row in batch.to_pylist()
        )
        members = (
            gzip.compress(_serialise_record(row), _COMPRESSION_LEVEL, mtime=0)
            for row in rows
        )
        if (first := next(members, None)) is None:
            return _StagedFile(None)
        filesystem, root = _resolve_filesystem(self._path)
        filesystem.create_dir(root)
        staging_path = f"{root}/{uuid.uuid4().hex}.staged"
        with filesystem.open_output_stream(
            staging_path, buffer_size=_BUFFER_BYTES
        ) as archive:
            sizes = [archive.write(first), *map(archive.write, members)]
        with filesystem.open_output_stream(
            staging_path + _OFFSETS_SUFFIX
        ) as index_file:
            index_file.write(np.cumsum([0, *sizes[:-1]], dtype="<i8").tobytes())
        return _StagedFile(staging_path)

    def commit(self, messages: Sequence[_StagedFile]) -> None:
        """Move the staged archives to their final paths."""
        filesystem, _ = _resolve_filesystem(self._path)

        def commit_file(staging_path: str) -> None:
            final_path = staging_path.removesuffix(".staged") + ".warc.gz"
            filesystem.move(
                staging_path + _OFFSETS_SUFFIX, final_path + _OFFSETS_SUFFIX
            )
            filesystem.move(staging_path, final_path)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    commit_file, filter(None, (message.file for message in messages))
                )
            )


class WarcDataSource(api.DataSource):
    """Data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(DEFAULT_COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append, or name a new folder."
            )
        return WarcWriter(self.options)


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} {COLUMNS[column]}" for column in columns)


def register(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession, path: str, *columns: str, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read one row per WARC record, with the requested ``COLUMNS`` or ``DEFAULT_COLUMNS``.

    Missing headers are null. ``payload`` holds the raw bytes and ``text`` the decoded content. A
    corrupt archive fails the job unless the ``damage`` column is requested, in which case each
    error produces a row with only ``damage`` and ``file`` set. That row replaces one record if the
    archive has an offset index, and the rest of the split otherwise.

    Spark does not prune columns for Python data sources, so select them here: no payload is read
    unless a column needs the content block. Spark also keeps one set of pushed predicates per
    loaded DataFrame, so call this once for each differently filtered scan. A directory without
    archives returns no rows.
    """
    register(spark)
    reader = spark.read.format("warc").schema(_build_schema(columns or DEFAULT_COLUMNS))
    return reader.option("split_bytes", split_bytes).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Append one WARC record per row to a directory of archives.

    Required columns are record_type, record_id, date and payload (null is written as empty). The
    other header columns, ``headers`` (extra fields) and http_headers are optional. A missing
    payload_digest is computed. Revisit records store the digest but not the payload.
    """
    register(records.sparkSession)
    filesystem, root = _resolve_filesystem(path)
    filesystem.create_dir(root)
    records.write.format("warc").mode("append").save(path)
