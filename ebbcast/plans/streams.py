"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the available files and returns the table. Rerunning with the same
``output_dir`` resumes from the checkpoint. If ``interval`` is set, the query keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.incremental.totals import DailyFlows, LiveBalances
from ebbcast.sources.tables import read_ledger, read_table
from ebbcast.sources.workspace import resolve_output_dir
from ebbcast.streaming.eligibility import EligibleAccounts
from ebbcast.streaming.inputs import stream_table
from ebbcast.streaming.requests import RequestOutcomes
from ebbcast.streaming.runner import start_foreach_batch


def daily_flows_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily inflows and outflows, counting each feed entry exactly once, even if late."""
    root = resolve_output_dir(spark, output_dir, "daily-flows")
    flows = DailyFlows(spark, root)
    feed_df = stream_table(spark, data_dir, "transaction_feed", files_per_batch)
    start_foreach_batch(feed_df, flows.merge, root, interval).awaitTermination()
    return flows.read()


def live_balance_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each account's running balance and its flows since the last snapshot."""
    root = resolve_output_dir(spark, output_dir, "live-balances")
    balances = LiveBalances(spark, root, read_table(spark, data_dir, "bank_accounts"))
    feed_df = stream_table(spark, data_dir, "transaction_feed", files_per_batch)
    start_foreach_batch(feed_df, balances.merge, root, interval).awaitTermination()
    return balances.read().drop("balance")


def eligibility_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Mark accounts as eligible as newer snapshots or backfilled entries extend their history."""
    ledger = read_ledger(spark, data_dir)
    eligible = EligibleAccounts(
        spark, resolve_output_dir(spark, output_dir, "eligibility"), ledger
    )
    refreshes_df = stream_table(spark, data_dir, "account_refreshes", files_per_batch)
    feed_df = stream_table(spark, data_dir, "transaction_feed", files_per_batch)
    eligible.start(refreshes_df, feed_df, interval).awaitTermination()
    return eligible.read()


def request_outcomes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily counts of accepted and rejected requests to help detect client errors."""
    outcomes = RequestOutcomes(
        spark, resolve_output_dir(spark, output_dir, "request-outcomes")
    )
    requests_df = stream_table(spark, data_dir, "forecast_requests", files_per_batch)
    outcomes.start(requests_df, interval).awaitTermination()
    return outcomes.read()
