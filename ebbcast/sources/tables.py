"""The input tables and their declared schemas.

A data folder holds each table as ``<name>.parquet``. That may be one file, a folder of files, or a
result that a job has published there.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbcast.sources.commits import CommitLog

ACCOUNTS_SCHEMA = "id bigint, balance decimal(18,2), update_date date"
TRANSACTIONS_SCHEMA = "account_id bigint, txn_date date, amount decimal(18,2)"
FEED_SCHEMA = f"entry_id bigint, received_at timestamp, {TRANSACTIONS_SCHEMA}"
REFRESHES_SCHEMA = (
    "refresh_id bigint, received_at timestamp, "
    "account_id bigint, balance decimal(18,2), update_date date"
)
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, payload string"
CSV_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "bank_accounts": ACCOUNTS_SCHEMA,
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "transaction_feed": FEED_SCHEMA,
    "account_refreshes": REFRESHES_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "account_csv_lines": CSV_LINES_SCHEMA,
    "transaction_csv_lines": CSV_LINES_SCHEMA,
}


class Ledger(NamedTuple):
    """One snapshot per account, and the transactions that led up to those snapshots."""

    accounts: DataFrame
    transactions: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    commits = CommitLog(spark, path).history()
    return spark.read.schema(SCHEMAS[name]).parquet(
        commits[-1].path if commits else path
    )


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the accounts and their transactions."""
    return Ledger(
        read_table(spark, data_dir, "bank_accounts"),
        read_table(spark, data_dir, "bank_transactions"),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as coefficients or trial scores.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
