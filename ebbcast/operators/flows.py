"""Inflows and outflows per transaction, day, bucket or account.

*Flow rows* have ``inflow``, ``outflow`` and ``n_transactions`` at any grain, and can be rolled up
to a coarser one. Inflows and outflows are never netted against each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.functions.money import fast_total, inflow_amount, outflow_amount
from ebbcast.functions.periods import (
    compute_date_literal,
    period_end,
    period_index,
    period_start,
)
from ebbcast.operators.history import rename_account_key, filter_valid_transactions
from ebbcast.operators.joins import join_accounts
from ebbcast.operators.partitions import Workload, get_num_partitions


def with_flow_columns(transactions: DataFrame) -> DataFrame:
    """Add the flow columns, splitting ``amount`` into ``inflow`` and ``outflow`` by sign."""
    return transactions.withColumns(
        {
            "inflow": inflow_amount("amount"),
            "outflow": outflow_amount("amount"),
            "n_transactions": F.lit(1).cast("bigint"),
        }
    )


def split_flows(transactions: DataFrame) -> DataFrame:
    """Return one flow row per transaction with a non-null account and date."""
    return with_flow_columns(filter_valid_transactions(transactions)).drop("amount")


def flow_aggregates() -> list[Column]:
    """Return the aggregate expressions for rolling up flow rows."""
    return [
        fast_total("inflow").alias("inflow"),
        fast_total("outflow").alias("outflow"),
        F.sum("n_transactions").alias("n_transactions"),
    ]


def daily_flows(transactions: DataFrame, workload: Workload | None = None) -> DataFrame:
    """Aggregate flows per account and transaction date.

    If ``workload`` is given, the result keeps its partitioning and key columns for downstream use.
    """
    if workload:
        keys = workload.keys
        repartitioned = workload.spread(transactions, "txn_date")
    else:
        keys = ["account_id"]
        repartitioned = transactions.repartition(
            get_num_partitions(transactions), "account_id", "txn_date"
        )
    return split_flows(repartitioned).groupBy(*keys, "txn_date").agg(*flow_aggregates())


def total_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate flows per account."""
    return split_flows(transactions).groupBy("account_id").agg(*flow_aggregates())


def join_flows_to_accounts(
    transactions: DataFrame, account_lookup: DataFrame
) -> DataFrame:
    """Convert transactions to flow rows and inner-join them to a narrow account lookup table."""
    return join_accounts(split_flows(transactions), account_lookup)


def flows_with_update_date(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return dated flow rows with their account's ``update_date``, where it is not null."""
    anchors = rename_account_key(accounts).select("account_id", "update_date")
    return join_flows_to_accounts(
        transactions, anchors.filter(F.isnotnull("update_date"))
    )


def shared_anchor_date(accounts: DataFrame, as_of: date | None = None) -> Column:
    """Return the date that aligns all accounts' buckets: ``as_of``, or the latest update date."""
    return (
        F.lit(as_of) if as_of else compute_date_literal(accounts, F.max("update_date"))
    )


def sum_by_period(flows: DataFrame, anchor: Column) -> DataFrame:
    """Aggregate dated flow rows per account and ``period``, with each group's ``first_date``."""
    return (
        flows.filter(anchor.isNotNull())
        .groupBy("account_id", period_index("txn_date", anchor).alias("period"))
        .agg(*flow_aggregates(), F.min("txn_date").alias("first_date"))
    )


def bucket_grid(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's grid bounds, bucket counts and days from grid end to update date."""
    first_period = F.min("period")
    last_period = F.max("period")
    grid_end = period_end(last_period, "update_date")
    n_buckets = last_period - first_period + 1
    return (
        flows_with_update_date(accounts, transactions)
        .select(
            "account_id",
            "update_date",
            period_index("txn_date", "update_date").alias("period"),
        )
        .distinct()
        .groupBy("account_id", "update_date")
        .agg(
            period_start(first_period, "update_date").alias("grid_start"),
            grid_end.alias("grid_end"),
            n_buckets.alias("n_buckets"),
            (n_buckets - F.count("*")).cast("int").alias("n_empty_buckets"),
            F.datediff("update_date", grid_end).alias("quiet_days"),
        )
    )
