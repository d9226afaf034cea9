"""Streaming file sources for the input folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ebbcast.sources.csv_exports import with_file_name
from ebbcast.sources.tables import SCHEMAS


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table with its declared schema."""
    # The file source rejects a path to a single file, but accepts a glob pattern matching it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files that land in a folder."""
    lines = _create_stream_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return with_file_name(lines, folder)
