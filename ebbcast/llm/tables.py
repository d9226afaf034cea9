"""Schemas and reader for the corpus tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting and casting the columns declared in its schema."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))
