"""Tests for the physical plan properties that let jobs scale to very large ledgers."""

import re

import pytest
from pyspark.sql import functions as F
from ebbcast.operators import audit, balances
from ebbcast.operators import flows as flow_operators
from ebbcast.operators import history as history_operators
from ebbcast.operators.joins import BROADCAST_ROWS_CONF_KEY
from ebbcast.operators.partitions import ROWS_PER_TASK_CONF_KEY, estimate_workload
from ebbcast.plans import audits, features, flows, history, quality, requests, samples
from ebbcast.rules import FEATURES, LABEL, LOOKBACK
from ebbcast.sources.tables import REFRESHES_SCHEMA
from tests import bank
from tests.support import (
    UPDATE_DATE,
    collect_executed_operators,
    find_ledger_scans,
    count_shuffled_rows,
    table,
)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (quality.profile_ledger, 3),
        (flows.monthly_flows, 2),
        (flows.running_balance, 2),
        (samples.features_and_label, 2),
        (features.inference_features, 2),
        (features.feature_scope_skew, 5),
    ],
)
def test_job_scans_ledger_once_without_python_udfs(spark, bank_dir, job, n_shuffles):
    operators = collect_executed_operators(job(spark, bank_dir))
    assert len(find_ledger_scans(operators)) == 1
    assert (
        sum(op.startswith("Exchange hashpartitioning") for op in operators)
        == n_shuffles
    )
    assert not any(
        keyword in " ".join(operators)
        for keyword in ("Python", "Cartesian", "NestedLoop")
    )


def test_samples_use_one_lag_per_later_bucket(spark, bank_dir):
    operators = collect_executed_operators(samples.features_and_label(spark, bank_dir))
    assert (
        sum(op.count("lag(") for op in operators if op.startswith("Window")) == LOOKBACK
    )


def test_samples_have_double_features_and_decimal_label(bank_samples):
    dtypes = dict(bank_samples.rows.dtypes)
    assert {dtypes[name] for name in FEATURES} == {"double"}
    assert dtypes[LABEL] == "decimal(28,2)"


def test_requests_are_parsed_once_without_shuffle(spark, bank_dir):
    plan = " ".join(
        collect_executed_operators(requests.request_features(spark, bank_dir))
    )
    assert "Exchange" not in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("job", [flows.portfolio_flows, samples.temporal_split])
def test_outlier_date_does_not_explode_summary_rows_per_account(spark, tmp_path, job):
    table_rows = bank.generate_tables()
    table_rows["bank_transactions"].append((1, "1900-01-01", -1))
    operators = collect_executed_operators(
        job(spark, bank.write_data_dir(tmp_path, table_rows))
    )
    assert len(find_ledger_scans(operators)) == 1
    exploded_counts = [
        int(op.rpartition("rows=")[2]) for op in operators if op.startswith("Generate")
    ]
    assert 1400 < max(exploded_counts) < 2000


def test_lookup_predicates_are_pushed_down(spark, bank_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    matched_df = quality.find_transactions(
        spark, bank_dir, account_id=1, txn_date=UPDATE_DATE, amount=5
    )
    (scan,) = find_ledger_scans(collect_executed_operators(matched_df))
    assert all(f"EqualTo({name}," in scan for name in matched_df.columns)


def test_account_history_prunes_amount_column(spark, bank_dir):
    (scan,) = find_ledger_scans(
        collect_executed_operators(history.account_history(spark, bank_dir))
    )
    assert "amount" not in scan


def test_reconcile_refreshes_pushes_down_earliest_snapshot_filter(
    spark, bank_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    scans = find_ledger_scans(
        collect_executed_operators(audits.reconcile_refreshes(spark, bank_dir))
    )
    (scan,) = [scan for scan in scans if "bank_transactions" in scan]
    assert "GreaterThan(txn_date," in scan


@pytest.fixture
def skewed_ledger(spark, configure):
    """Build a ledger with half of all transactions in account 0 and too many accounts to broadcast."""
    configure(BROADCAST_ROWS_CONF_KEY, 100)
    configure("spark.sql.shuffle.partitions", 16)
    row_id = F.col("id")
    update_date = F.lit(UPDATE_DATE)
    accounts = spark.range(2000).select(
        "id", F.lit(0).alias("balance"), update_date.alias("update_date")
    )
    transactions = spark.range(60_000, numPartitions=16).select(
        (row_id % 2 * (row_id % 2000)).alias("account_id"),
        F.date_sub(update_date, (row_id % 397).cast("int")).alias("txn_date"),
        F.lit(-1).cast("decimal(18,2)").alias("amount"),
    )
    return accounts, transactions


def test_history_filter_spreads_skewed_account_across_partitions(skewed_ledger):
    filtered_df = history_operators.filter_by_min_history(*skewed_ledger).transactions
    assert filtered_df.count() == 60_000
    assert largest_partition_share(filtered_df) < 0.1


def test_large_account_join_shuffles_ledger_once_without_skew(skewed_ledger):
    joined_df = flow_operators.flows_with_update_date(*skewed_ledger)
    assert joined_df.count() == 60_000
    assert largest_partition_share(joined_df) < 0.1
    shuffles = [
        op
        for op in collect_executed_operators(joined_df)
        if op.startswith("Exchange hash")
    ]
    assert len(shuffles) == 2 and not any("txn_date" in op for op in shuffles)


@pytest.mark.parametrize("job", [flows.daily_balances, flows.daily_flows])
@pytest.mark.parametrize("n_accounts", [10, 30])
def test_daily_aggregation_partitions_scale_with_ledger_size(
    spark, tmp_path, configure, job, n_accounts
):
    configure(ROWS_PER_TASK_CONF_KEY, 50)
    table_rows = {
        "bank_accounts": [(account_id, 0, 0) for account_id in range(n_accounts)],
        "bank_transactions": [
            (account_id, -days_ago, 1)
            for account_id in range(n_accounts)
            for days_ago in range(50)
        ],
    }
    operators = collect_executed_operators(
        job(spark, bank.write_data_dir(tmp_path, table_rows))
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?, ([0-9]+)\)", " ".join(operators)
    )
    assert set(map(int, partition_counts)) == {n_accounts}


@pytest.fixture
def even_dir(tmp_path):
    """Write a ledger of 100 accounts, each with one transaction per day for 20 days."""
    table_rows = {
        "bank_accounts": [(account_id, 0, 0) for account_id in range(100)],
        "bank_transactions": [
            (account_id, -days_ago, 1)
            for account_id in range(100)
            for days_ago in range(20)
        ],
    }
    return bank.write_data_dir(tmp_path, table_rows)


def test_daily_balances_shuffle_and_sort_transactions_once(spark, even_dir):
    operators = collect_executed_operators(flows.daily_balances(spark, even_dir))
    assert count_shuffled_rows(operators) == 2000 + 100
    assert sum(op.startswith("Sort [") for op in operators) == 1
    assert "Broadcast" not in " ".join(operators)


def test_daily_balances_preaggregate_skewed_account_by_day(skewed_ledger, configure):
    configure(ROWS_PER_TASK_CONF_KEY, 5000)
    operators = collect_executed_operators(balances.daily_balances(*skewed_ledger))
    account_level_operators = [op for op in operators if "txn_date" not in op]
    assert count_shuffled_rows(account_level_operators) < 35_000


def test_daily_balance_partitions_scale_with_account_count(skewed_ledger, configure):
    configure(ROWS_PER_TASK_CONF_KEY, 100)
    accounts, transactions = skewed_ledger
    operators = collect_executed_operators(
        balances.daily_balances(accounts, transactions.filter("account_id = 1"))
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?, ([0-9]+)\)", " ".join(operators)
    )
    assert set(map(int, partition_counts)) == {20}


@pytest.mark.parametrize("first_account", [1, 0], ids=["none_busy", "one_busy"])
def test_reconcile_refreshes_avoids_reshuffling_daily_sums(
    spark, skewed_ledger, first_account
):
    accounts, transactions = skewed_ledger
    transactions = transactions.filter(F.col("account_id") >= first_account)
    refreshes = table(
        spark,
        REFRESHES_SCHEMA,
        [(account_id, 0, account_id, 0, -400) for account_id in range(2000)],
    )
    operators = collect_executed_operators(
        audit.reconcile_refreshes(accounts, refreshes, transactions)
    )
    n_transactions = transactions.count()
    n_snapshots = 4000
    n_skewed_account_days = 397
    assert (
        count_shuffled_rows(operators)
        <= n_transactions + 4 * n_snapshots + n_skewed_account_days
    )


def test_workload_splits_only_skewed_account_across_partitions(
    skewed_ledger, configure
):
    configure(ROWS_PER_TASK_CONF_KEY, 3000)
    _, transactions = skewed_ledger
    repartitioned_df = estimate_workload(transactions).spread(transactions, "txn_date")
    assert largest_partition_share(repartitioned_df) < 0.1
    account_partitions_df = repartitioned_df.select(
        "account_id", F.spark_partition_id()
    ).distinct()
    assert account_partitions_df.groupBy("account_id").count().filter(
        "count > 1"
    ).collect() == [(0, 20)]


def test_detects_skew_in_ledger_smaller_than_rows_per_task(skewed_ledger):
    _, transactions = skewed_ledger
    assert estimate_workload(transactions).busy_ids == [0]


def test_single_old_snapshot_does_not_shuffle_full_history(spark, skewed_ledger):
    accounts, transactions = skewed_ledger
    rows = [
        (account_id, 0, account_id, 0, -400 if account_id == 1 else -1)
        for account_id in range(2000)
    ]
    reconciled_df = audit.reconcile_refreshes(
        accounts, table(spark, REFRESHES_SCHEMA, rows), transactions
    )
    assert (
        count_shuffled_rows(collect_executed_operators(reconciled_df))
        < transactions.count() / 3
    )


def test_reconcile_refreshes_respects_broadcast_row_limit(spark, skewed_ledger):
    accounts, transactions = skewed_ledger
    refreshes = table(
        spark,
        REFRESHES_SCHEMA,
        [(account_id, 0, account_id, 0, -9) for account_id in range(2000)],
    )
    operators = collect_executed_operators(
        audit.reconcile_refreshes(accounts, refreshes, transactions)
    )
    (broadcast,) = [op for op in operators if op.startswith("BroadcastExchange")]
    assert broadcast.endswith("rows=100")
