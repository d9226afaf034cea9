"""Ingestion of account and transaction CSV exports.

Exports are parsed line by line, so a repeated header, blank line or truncated line does not affect
other records, and large files can be read in parallel. Fields are extracted with a regex because
Spark's CSV reader silently accepts an unclosed quote, which would load ``"-1204`` (truncated from
``"-12045.10"``) as a valid amount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import inflow_amount, outflow_amount, total
from ebbcast.functions.parsing import (
    evaluated_once,
    parse_day,
    parse_id,
    parse_plain_money,
)
from ebbcast.operators.joins import broadcast_if_small
from ebbcast.sources.stored import publish
from ebbcast.sources.workspace import materialise

# Matches a field and its trailing comma. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = r'(?!\z)( *+(?:"[^"]*+"?)*+[^,]*+),?'

# Rejection reasons in priority order. A field count mismatch takes precedence over all of them.
_FIELD_ERRORS = ("bad_id", "bad_date", "bad_money")


class Field(NamedTuple):
    """A CSV field's header name, target column, parser and error code for invalid values."""

    heading: str
    column: str
    parse: Callable[[Column], Column]
    fault: str


@dataclass(frozen=True)
class ExportSchema:
    """The expected schema for one export type."""

    kind: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(field.heading for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The column names of the parsed table."""
        return [field.column for field in self.fields]


ACCOUNT_EXPORT = ExportSchema(
    "accounts",
    (
        Field("id", "id", parse_id, "bad_id"),
        Field("balance", "balance", parse_plain_money, "bad_money"),
        Field("update_date", "update_date", parse_day, "bad_date"),
    ),
)
TRANSACTION_EXPORT = ExportSchema(
    "transactions",
    (
        Field("account_id", "account_id", parse_id, "bad_id"),
        Field("date", "txn_date", parse_day, "bad_date"),
        Field("amount", "amount", parse_plain_money, "bad_money"),
    ),
)


def _file_name(spark: SparkSession, root: str) -> Column:
    """Return the source file's path relative to ``root``, or its name if ``root`` is a file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    depth = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).depth()
    )
    relative_path_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*)"
    relative_path = F.regexp_extract("_metadata.file_path", relative_path_pattern, 1)
    encoded = F.when(relative_path != "", relative_path).otherwise(
        F.col("_metadata.file_name")
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def with_file_name(text_df: DataFrame, root: str) -> DataFrame:
    """Select ``file_name`` and ``raw_line`` from a batch or streaming text scan of ``root``."""
    file_name = _file_name(text_df.sparkSession, root)
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("raw_line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a CSV file, or recursively from all files in a directory."""
    return with_file_name(spark.read.text(path, recursiveFileLookup=True), path)


def _read_file_layouts(
    spark: SparkSession, path: str, schema: ExportSchema
) -> DataFrame:
    """Return each file's header (first non-blank line) and the index of each schema field in it."""
    header = F.col("header")
    text_df = spark.read.text(path, recursiveFileLookup=True)
    headers_df = (
        with_file_name(text_df.filter("_metadata.file_block_start = 0"), path)
        .withColumn("place", F.monotonically_increasing_id())
        .filter(F.trim("raw_line") != "")
        .groupBy("file_name")
        .agg(F.min_by("raw_line", "place").alias("header"))
    )
    names = F.transform(_split_fields(header), _unquote_field)
    indices = (
        F.array_position(names, field.heading).cast("int") - 1
        for field in schema.fields
    )
    return headers_df.select(
        "file_name", _layout(header, F.size(names), indices).alias("layout")
    )


def _layout(header: Column, n_fields: Column, indices: Iterable[Column]) -> Column:
    return F.struct(
        header.alias("header"),
        n_fields.alias("n_fields"),
        F.array(*indices).alias("places"),
    )


def read_headed_lines(
    spark: SparkSession, path: str, schema: ExportSchema
) -> DataFrame:
    """Read lines with a ``layout`` column derived from each file's header, for ``parse_lines``.

    Header names are case-sensitive and may appear in any order. Extra columns are allowed.
    Raises ``ValueError`` before loading any data if a file is missing a required column.
    """
    layout_df = materialise(_read_file_layouts(spark, path, schema))
    bad_file = (
        layout_df.filter(F.array_contains("layout.places", -1))
        .orderBy("file_name")
        .first()
    )
    if bad_file:
        missing = [
            field.heading
            for field, idx in zip(schema.fields, bad_file.layout.places)
            if idx < 0
        ]
        raise ValueError(
            f"{bad_file.file_name} in {path} lacks the headings {missing}."
        )
    return read_lines(spark, path).join(
        broadcast_if_small(layout_df, layout_df.count()), "file_name"
    )


def _split_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote_field(raw: Column) -> Column:
    trimmed = F.trim(raw)
    unquoted = F.trim(trimmed.substr(F.lit(2), F.length(trimmed) - 2))
    return F.when(trimmed.like('"%"'), unquoted).otherwise(trimmed)


def parse_lines(lines_df: DataFrame, schema: ExportSchema) -> DataFrame:
    """Parse each data line into typed columns, with a rejection ``reason`` if it is invalid.

    Field positions come from the ``layout`` column if present, otherwise from the schema order.
    Blank lines and headers are skipped. Empty fields become null and are not treated as errors.
    """
    line = F.col("raw_line")
    indices = range(len(schema.fields))
    default_layout = _layout(
        F.lit(schema.header), F.lit(len(indices)), map(F.lit, indices)
    )
    layout = F.col("layout") if "layout" in lines_df.columns else default_layout
    data_df = lines_df.filter((F.trim(line) != "") & (line != layout["header"]))
    raw_fields_df = data_df.withColumn("fields", _split_fields(line)).withColumns(
        {
            f"{field.column}_text": _unquote_field(
                F.get("fields", layout["places"][idx])
            )
            for idx, field in enumerate(schema.fields)
        }
    )
    parsed_df = raw_fields_df.withColumns(
        {
            field.column: field.parse(F.col(f"{field.column}_text"))
            for field in schema.fields
        }
    )
    reason = F.when(F.size("fields") != layout["n_fields"], "field_count")
    for field in sorted(
        schema.fields, key=lambda field: _FIELD_ERRORS.index(field.fault)
    ):
        parse_failed = (F.col(f"{field.column}_text") != "") & F.isnull(field.column)
        reason = reason.when(parse_failed, field.fault)
    source_cols = lines_df.drop("layout").columns
    return parsed_df.select(
        *source_cols, *schema.columns, evaluated_once(reason.alias("reason"))
    )


def rejected_lines(lines_df: DataFrame, schema: ExportSchema) -> DataFrame:
    """Return invalid lines with their export type and rejection ``reason``."""
    rejected_df = parse_lines(lines_df, schema).filter(F.isnotnull("reason"))
    return rejected_df.select(
        F.lit(schema.kind).alias("export_kind"), *lines_df.columns, "reason"
    )


def rejected_file_lines(
    spark: SparkSession, path: str, schema: ExportSchema
) -> DataFrame:
    """Read CSV files and return the rejected lines with their ``line_no``.

    A task only knows a line's position within its own input split. A second scan counts the
    lines in each split, and only the rejected lines are joined to those counts.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        _file_name(spark, path).alias("file_name"),
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    last_line_no = F.sum("n_lines").over(file_window)
    return (
        rejected_lines(lines_df, schema)
        .join(splits_df.withColumn("shift", last_line_no - F.col("last")), split_keys)
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .select("export_kind", "file_name", "line_no", "raw_line", "reason")
    )


def with_load_status(lines_df: DataFrame, schema: ExportSchema) -> DataFrame:
    """Parse lines and add the ``status`` partition column. Only rejected lines keep their raw text.

    Partitioning by status populates both the table and the quarantine in a single parse and write.
    """
    is_rejected = F.isnotnull("reason")
    return parse_lines(lines_df, schema).withColumns(
        {
            "raw_line": F.when(is_rejected, F.col("raw_line")),
            "status": F.when(is_rejected, "quarantined").otherwise("loaded"),
        }
    )


@dataclass(frozen=True)
class LoadedExport:
    """A stored export. Reading the table or the quarantine scans only that partition."""

    stored: DataFrame
    schema: ExportSchema

    def table(self) -> DataFrame:
        """Return the loaded rows with typed columns, including duplicates."""
        return self.stored.filter(F.col("status") == "loaded").select(
            *self.schema.columns
        )

    def records(self) -> DataFrame:
        """Return the loaded rows and their source file in a schema common to both export types."""
        column_by_error = {field.fault: field.column for field in self.schema.fields}
        return (
            self.stored.filter(F.col("status") == "loaded")
            .select(
                F.lit(self.schema.kind),
                "file_name",
                *map(column_by_error.get, _FIELD_ERRORS),
            )
            .toDF("export_kind", "file_name", "account_id", "record_date", "money")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source metadata, raw text and rejection reason."""
        rejected_df = self.stored.filter(F.col("status") == "quarantined")
        return rejected_df.drop("status", *self.schema.columns)


def load_export(lines_df: DataFrame, schema: ExportSchema, root: str) -> LoadedExport:
    """Write valid lines to a table and quarantine invalid ones, replacing any previous load."""
    return LoadedExport(
        publish(with_load_status(lines_df, schema), root, "status"), schema
    )


def control_totals(transactions: LoadedExport) -> DataFrame:
    """Return loaded and rejected line counts and loaded inflow and outflow totals per file."""
    is_loaded = F.col("status") == "loaded"
    return transactions.stored.groupBy("file_name").agg(
        F.count_if(is_loaded).alias("n_loaded"),
        F.count_if(~is_loaded).alias("n_rejected"),
        total(F.when(is_loaded, inflow_amount("amount"))).alias("inflow"),
        total(F.when(is_loaded, outflow_amount("amount"))).alias("outflow"),
    )
