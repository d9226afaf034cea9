"""Helpers for joining results computed on narrow projections back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.llm.columns import coalesce_empty

KEY_TYPE = "struct<doc_id bigint, content bigint>"


def row_key(*extra_cols: str) -> Column:
    """Build a join key from doc_id and a content hash, so that null or duplicate ids still work.

    The struct itself is never null, and joins treat its null fields as equal.
    """
    content_hash = F.xxhash64(coalesce_empty("text"), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with the added columns."""
    extra_cols = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def first_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first packed row per key, breaking ties deterministically by row hash."""
    window_spec = Window.partitionBy(key).orderBy(
        *order_by, F.xxhash64(F.col("row").cast("string"))
    )
    return (
        df.withColumn("rank", F.row_number().over(window_spec))
        .filter("rank = 1")
        .drop("rank")
    )
