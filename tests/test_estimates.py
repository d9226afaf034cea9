"""Tests for approximation error bounds, using a ledger large enough for sketches to compress."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbcast.operators import sketches
from ebbcast.plans import estimates
from ebbcast.plans.samples_sql import USABLE_SAMPLES
from ebbcast.rules import FEATURES, LABEL
from tests import bank
from tests.support import day, euros, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def transactions():
    rng = random.Random(3)
    day_offsets = [*range(-30, 0), -31, -200, -400]
    rows = [
        (rng.randrange(40_000), rng.choice(day_offsets), round(rng.gauss(0, 9) ** 3, 2))
        for _ in range(90_000)
    ]
    return (
        rows
        + rows[:4000]
        + [(None, -1, 5), (5, None, None), (None, None, 0.05), (1, -99, 0)]
    )


@pytest.fixture(scope="module")
def large_dir(transactions, tmp_path_factory):
    table_rows = {
        "bank_accounts": [(1, 0, 0), (2, 0, None)],
        "bank_transactions": transactions,
    }
    return bank.write_data_dir(tmp_path_factory.mktemp("large"), table_rows)


@pytest.fixture(scope="module")
def movements(transactions):
    """Return (bucket end, account ID, amount) for nonzero transactions with no null fields."""
    return [
        (day(30 * (offset // 30 + 1)), account_id, euros(amount))
        for account_id, offset, amount in transactions
        if account_id is not None and offset is not None and amount
    ]


def assert_quantile(sorted_values, estimate, quantile, tolerance):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert upper_rank > lower_rank, "the estimate is not one of the values"
    assert lower_rank <= (quantile + tolerance) * len(sorted_values)
    assert upper_rank >= (quantile - tolerance) * len(sorted_values)


def test_amount_quantiles(spark, large_dir, movements):
    abs_amounts = defaultdict(list)
    for bucket_end, _, amount in movements:
        abs_amounts[bucket_end, "inflow" if amount > 0 else "outflow"].append(
            abs(amount)
        )
    result = estimates.approx_amount_quantiles(spark, large_dir).collect()
    assert {row[:2]: row.n_transactions for row in result} == {
        group: len(values) for group, values in abs_amounts.items()
    }
    for row in result:
        for percentile in sketches.AMOUNT_PERCENTILES:
            assert_quantile(
                sorted(abs_amounts[row[:2]]),
                row[f"p{percentile}"],
                percentile / 100,
                0.005,
            )


def test_feature_quantiles_use_train_split(spark, bank_dir):
    train = run_sql(
        f"FROM ({USABLE_SAMPLES}) WHERE split = 'train'", bank_dir
    ).to_pydict()
    result = estimates.approx_feature_quantiles(spark, bank_dir).collect()
    assert len(result) == 14 * 7
    for row in result:
        assert row.n_samples == len(train[LABEL])
        assert_quantile(
            sorted(train[row.column_name]), row.estimate, row.pct / 100, 0.002
        )


def test_feature_quantiles_on_large_dataset(spark):
    n_samples = 200_000
    columns = [
        F.col("id").cast("decimal(28,2)").alias(name) for name in (*FEATURES, LABEL)
    ]
    for row in sketches.feature_quantiles(
        spark.range(n_samples).select(*columns)
    ).collect():
        assert_quantile(range(n_samples), row.estimate, row.pct / 100, 0.002)


def test_active_accounts(spark, large_dir, movements):
    accounts_by_bucket = defaultdict(list)
    for bucket_end, account_id, _ in movements:
        accounts_by_bucket[bucket_end].append(account_id)
    result = estimates.approx_active_accounts(spark, large_dir).collect()
    assert {row.bucket_end for row in result} == set(accounts_by_bucket)
    for row in result:
        window_ids = [
            ids
            for end, ids in accounts_by_bucket.items()
            if 0 <= (row.bucket_end - end).days <= 180
        ]
        assert row.n_transactions == len(accounts_by_bucket[row.bucket_end])
        assert row.bucket_accounts == pytest.approx(
            len(set(accounts_by_bucket[row.bucket_end])), rel=0.05
        )
        assert row.window_accounts == pytest.approx(
            len(set().union(*window_ids)), rel=0.05
        )


def test_duplicate_share(spark, large_dir, transactions):
    row = estimates.approx_duplicate_share(spark, large_dir).first()
    n_accounts = len({account_id for account_id, _, _ in transactions} - {None})
    assert row.n_rows == len(transactions)
    assert row.distinct_rows == pytest.approx(len(set(transactions)), rel=0.02)
    assert row.distinct_accounts == pytest.approx(n_accounts, rel=0.02)
    assert row.duplicate_share == 1 - row.distinct_rows / row.n_rows


def test_estimates_on_empty_ledger(spark, tmp_path):
    empty_dir = bank.write_data_dir(tmp_path, {})
    assert collect_sorted_rows(estimates.approx_duplicate_share(spark, empty_dir)) == [
        (0, 0, 0, None)
    ]
    assert estimates.approx_amount_quantiles(spark, empty_dir).isEmpty()
    assert estimates.approx_active_accounts(spark, empty_dir).isEmpty()
    assert estimates.approx_feature_quantiles(spark, empty_dir).isEmpty()
