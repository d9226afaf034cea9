"""Streaming ingestion of transaction CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbcast.sources.csv_exports import (
    TRANSACTION_EXPORT,
    LoadedExport,
    control_totals,
    with_load_status,
)
from ebbcast.sources.tables import TRANSACTIONS_SCHEMA
from ebbcast.streaming import runner

_SINK_SCHEMA = f"file_name string, raw_line string, {TRANSACTIONS_SCHEMA}, reason string, status string"


class TransactionLoader:
    """Appends valid rows to the transactions table and quarantines rejected lines.

    Both outputs are partitions of one file sink, so each file is loaded atomically, exactly once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._table = f"{root}/transactions"

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start loading a stream with ``file_name`` and ``raw_line`` columns."""
        writer = with_load_status(lines, TRANSACTION_EXPORT).writeStream.format(
            "parquet"
        )
        writer = writer.partitionBy("status").option("path", self._table)
        return runner.start(writer, self._root, interval)

    def read(self) -> LoadedExport:
        """Read all rows loaded or quarantined so far."""
        sink_df = self._spark.read.schema(_SINK_SCHEMA).parquet(self._table)
        return LoadedExport(sink_df, TRANSACTION_EXPORT)


def load_transactions(
    lines: DataFrame, root: str, interval: str | None = None
) -> DataFrame:
    """Run the loader on a stream of lines, then return control totals for each stored file."""
    loader = TransactionLoader(lines.sparkSession, root)
    loader.start(lines, interval).awaitTermination()
    return control_totals(loader.read())
