"""Jobs that accept a small, bounded error to avoid sorting or deduplicating the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators import sketches
from ebbcast.operators.samples import split_samples, training_data, filter_known_balance
from ebbcast.sources.tables import read_ledger, read_table


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of absolute transaction amounts per bucket and direction."""
    return sketches.amount_quantiles(*read_ledger(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the training features and label, whose tails drive model error."""
    samples = filter_known_balance(training_data(*read_ledger(spark, data_dir)))
    return sketches.feature_quantiles(split_samples(samples)["train"])


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts per bucket and window, which indicates the training set size."""
    return sketches.active_accounts(*read_ledger(spark, data_dir))


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transaction duplicate rate and the distinct account count in one scan."""
    return sketches.duplicate_share(read_table(spark, data_dir, "bank_transactions"))
