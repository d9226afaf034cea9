"""Jobs that aggregate transactions into flows and reconstruct historical balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators import balances, flows, timelines
from ebbcast.sources.stored import publish
from ebbcast.sources.tables import read_ledger, read_table
from ebbcast.sources.workspace import materialise, resolve_output_dir


def split_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transaction's amount into inflow and outflow columns."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    return flows.split_flows(transactions).drop("n_transactions")


def daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross inflow and outflow per account and day."""
    return flows.daily_flows(read_table(spark, data_dir, "bank_transactions"))


def total_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inflow and outflow over each account's full history."""
    return flows.total_flows(read_table(spark, data_dir, "bank_transactions"))


def bucket_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's bucket grid, to identify forecast periods that are in the past."""
    return flows.bucket_grid(*read_ledger(spark, data_dir))


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled 30-day inflows and outflows for every account on a shared grid."""
    return timelines.monthly_flows(*read_ledger(spark, data_dir))


def flow_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the eligible accounts' flows as matrices of accounts by buckets.

    Returns each series as an array. Also writes one wide table per ``direction`` to ``output_dir``,
    with a column per bucket, for spreadsheets and other tools that expect wide format.
    """
    eligible = timelines.eligible_timelines(*read_ledger(spark, data_dir))
    matrix = materialise(timelines.flow_matrix(eligible))
    publish(
        timelines.pivot_flow_matrix(matrix),
        resolve_output_dir(spark, output_dir, "flow-matrix"),
        "direction",
    )
    return matrix


def initial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each account's balance before its first recorded transaction."""
    return balances.initial_balance(*read_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows and opening balance per eligible account and 30-day bucket."""
    return balances.running_balance(
        timelines.eligible_timelines(*read_ledger(spark, data_dir))
    )


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each account's opening and closing balance for every day with transactions."""
    return balances.daily_balances(*read_ledger(spark, data_dir))


def portfolio_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows, balances and overdraft counts per bucket across all eligible accounts."""
    return balances.portfolio_flows(
        timelines.eligible_timelines(*read_ledger(spark, data_dir))
    )
