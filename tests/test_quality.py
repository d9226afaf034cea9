"""Tests for data profiling, duplicate reports, transaction lookups and ledger reconciliation."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbcast.functions.statistics import (
    correlation,
    rounded_percent,
    truncated_percent,
    variance,
)
from ebbcast.operators import audit
from ebbcast.operators.samples import build_samples
from ebbcast.operators.timelines import eligible_timelines, fill_buckets
from ebbcast.plans import quality
from tests.support import day, make_ledger, collect_sorted_rows


def test_truncated_and_rounded_percent(spark):
    result_df = spark.range(1).select(
        truncated_percent(F.lit(29), F.lit(100)),
        truncated_percent(F.lit(1), F.lit(0)),
        rounded_percent(F.lit(49), F.lit(400)),
        rounded_percent(F.lit(3), F.lit(2000)),
    )
    assert tuple(result_df.first()) == (28, None, 12.2, 0.2)


def test_constant_column_has_zero_variance_across_partitions(spark):
    varying = F.col("id") * 1.0
    constant = F.col("id") * 0 + 0.1
    df = spark.range(1000, numPartitions=7)
    assert collect_sorted_rows(
        df.agg(variance(constant), correlation(constant, varying))
    ) == [(0, None)]


@pytest.mark.parametrize(("amount", "n_found"), [(-50, 1), ("-50.01", 0), (None, 0)])
def test_find_transactions_matches_exact_values(spark, bank_dir, amount, n_found):
    matched_df = quality.find_transactions(
        spark, bank_dir, account_id=906, txn_date=day(-300), amount=amount
    )
    assert collect_sorted_rows(matched_df) == [(906, day(-300), -50)] * n_found


def test_reconciliation_flags_corrupt_buckets_corrupt_samples_and_missing_accounts(
    spark,
):
    account_ids = (1, 2, 3, 4)
    ledger = make_ledger(
        spark,
        [(account_id, 10, 0) for account_id in account_ids],
        [
            (account_id, txn_day, -5)
            for account_id in account_ids
            for txn_day in (-250, -100, -1)
        ],
    )
    timelines = eligible_timelines(*ledger)

    # Deliberately corrupt one account's values so that reconciliation fails.
    def off_by_one(col_name, account_id):
        return F.col(col_name) + (F.col("account_id") == account_id).cast("int")

    buckets_df = fill_buckets(timelines).withColumn("inflow", off_by_one("inflow", 1))
    samples_df = build_samples(timelines).withColumn(
        "outflow_2", off_by_one("outflow_2", 2)
    )
    result_df = audit.reconcile_ledger(
        *ledger, buckets_df.filter("account_id != 3"), samples_df
    )
    assert collect_sorted_rows(result_df, "account_id", "reconciled") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
