"""Tests for history, bucket, balance and sample operators on small, hand-verifiable ledgers."""

import pytest
from pyspark.sql import functions as F

from ebbcast.functions.money import fast_total, total
from ebbcast.operators import audit, balances, flows, history, samples, timelines
from ebbcast.plans import flows as flow_jobs
from ebbcast.plans import history as history_jobs
from ebbcast.plans import samples as sample_jobs
from ebbcast.rules import FLOW_FEATURES
from ebbcast.sources.commits import CommitLog
from ebbcast.sources.stored import read_published
from ebbcast.sources.tables import REFRESHES_SCHEMA, read_ledger
from tests.support import (
    day,
    euros,
    make_ledger,
    get_nonzero_values,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def two_accounts(spark):
    """Build a nine-bucket ledger where account 70 has 273 days of history and account 5 has 61."""
    return make_ledger(
        spark,
        [(70, 13, 0), (5, 10, 0)],
        [(70, -273, 200), (70, -181, -100), (5, -61, 300), (5, -31, -200)],
    )


def test_min_history_threshold_is_exclusive(spark):
    ledger = make_ledger(spark, [(1, 0, 0), (2, 0, 0)], [(1, -180, 1), (2, -181, 1)])
    assert collect_sorted_rows(history.eligible_accounts(*ledger), "account_id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        history.eligible_accounts(*ledger, 179), "account_id"
    ) == [(1,), (2,)]


def test_history_filter_applies_to_both_tables_and_is_idempotent(two_accounts):
    filtered = history.filter_by_min_history(*two_accounts)
    assert collect_sorted_rows(filtered.accounts) == [(70, 13, day(0))]
    assert collect_sorted_rows(filtered.transactions, "account_id") == [(70,), (70,)]
    refiltered = history.filter_by_min_history(*filtered)
    assert [collect_sorted_rows(df) for df in refiltered] == [
        collect_sorted_rows(df) for df in filtered
    ]


def test_history_job_writes_filtered_accounts(spark, bank_dir, tmp_path):
    filtered_df = history_jobs.restrict_to_history(
        spark, bank_dir, output_dir=str(tmp_path)
    )
    stored_accounts = read_ledger(spark, str(tmp_path)).accounts
    assert collect_sorted_rows(stored_accounts, "id") == collect_sorted_rows(
        filtered_df.select("account_id").distinct()
    )


def test_buckets_include_start_date_and_are_labelled_by_exclusive_end(spark):
    transactions = [(1, -90, 1), (1, -31, 2), (1, -30, 4), (1, -1, 8), (1, 0, 16)]
    result = timelines.monthly_flows(*make_ledger(spark, [(1, 0, 0)], transactions))
    assert collect_sorted_rows(result, "bucket_no", "bucket_end", "inflow") == [
        (0, day(-60), 1),
        (1, day(-30), 2),
        (2, day(0), 12),
        (3, day(30), 16),
    ]


def test_buckets_align_to_as_of_date(spark):
    result = timelines.monthly_flows(
        *make_ledger(spark, [(1, 0, 0)], [(1, -1, 5)]), as_of=day(-1)
    )
    assert collect_sorted_rows(result, "bucket_end") == [(day(29),)]


def test_daily_flows_are_not_netted_or_deduplicated(spark):
    _, transactions = make_ledger(
        spark, [], [(1, 0, 50), (1, 0, -50), (1, 0, -50), (1, 0, None)]
    )
    assert collect_sorted_rows(flows.daily_flows(transactions)) == [
        (1, day(0), 50, -100, 4)
    ]


def test_sums_are_exact_for_amounts_above_and_below_one_million(spark):
    amounts = ["999999.99", "1000000.00", "-999999.99", "-1000000.01", "0.01"]
    amounts += ["9999999999999999.99"] * 20
    _, transactions = make_ledger(
        spark, [], [(1, 0, amount) for amount in [*amounts, None]]
    )
    expected = sum(map(euros, amounts))
    assert collect_sorted_rows(
        transactions.agg(fast_total("amount"), total("amount"))
    ) == [(expected, expected)]


def test_initial_balance_subtracts_net_flow(two_accounts):
    result = balances.initial_balance(*two_accounts)
    assert collect_sorted_rows(result, "account_id", "initial_balance") == [
        (5, -90),
        (70, -87),
    ]


def test_training_data_on_sparse_ledger(two_accounts):
    result = samples.training_data(*two_accounts, min_history_days=0)
    assert [
        (
            *row[:3],
            get_nonzero_values(row, FLOW_FEATURES),
            row.initial_balance,
            row.true_outgoing,
        )
        for row in result.orderBy("account_id", "window_start").collect()
    ] == [
        (5, 1, "test", {}, -90, 0),  # Retained because its label bucket has an inflow
        (5, 2, "test", {"inflow_6": 300}, -90, -200),
        (70, 0, "val", {"inflow_1": 200, "outflow_4": -100}, -87, 0),
        (70, 1, "test", {"outflow_3": -100}, 113, 0),
        (70, 2, "test", {"outflow_2": -100}, 113, 0),
    ]


@pytest.mark.parametrize(
    ("test_size", "splits"),
    [
        (0, "train train train train train train"),
        (1, "train train train train val test"),
        (2, "train train val val test test"),
    ],
)
def test_samples_are_split_chronologically_by_label_bucket(spark, test_size, splits):
    transactions = [
        (1, 30 * (i - 13), sign * i) for i in range(1, 13) for sign in (1, -1)
    ]
    result = samples.training_data(
        *make_ledger(spark, [(1, 99, 0)], [*transactions, (1, -1, -1)]), test_size
    )
    labels = [-7, -8, -9, -10, -11, -13]
    assert collect_sorted_rows(
        result, "window_start", "split", "initial_balance", "true_outgoing"
    ) == list(zip(range(6), splits.split(), [100] * 6, labels))


def test_grid_shorter_than_window_yields_no_samples(spark):
    ledger = make_ledger(spark, [(1, 0, 0)], [(1, -400, 1), (1, -250, 1)])
    assert samples.training_data(*ledger).isEmpty()


def test_outlier_date_does_not_add_buckets_to_other_accounts(spark):
    ledger = make_ledger(
        spark, [(1, 0, 0), (2, 0, 0)], [(1, "1900-01-01", 1), (2, -200, 1), (2, -1, 1)]
    )
    filled_df = timelines.fill_buckets(
        timelines.eligible_timelines(*ledger), near_activity=True
    )
    assert filled_df.count() == 1 + 13


def test_rejects_negative_test_size(two_accounts):
    with pytest.raises(ValueError, match="test_size"):
        samples.training_data(*two_accounts, test_size=-1)


def test_samples_are_independent_of_partitioning_and_row_order(spark, bank_dir):
    accounts, transactions = read_ledger(spark, bank_dir)
    shuffled_df = transactions.repartition(7).sortWithinPartitions(F.desc("amount"))
    assert collect_sorted_rows(
        samples.training_data(accounts, shuffled_df)
    ) == collect_sorted_rows(samples.training_data(accounts, transactions))


def test_training_data_output_is_partitioned_by_split(spark, bank_dir, tmp_path):
    samples_df = sample_jobs.training_data(spark, bank_dir, output_dir=str(tmp_path))
    latest_dir = CommitLog(spark, str(tmp_path)).latest_path()
    for split, split_df in samples.split_samples(samples_df).items():
        assert (
            spark.read.parquet(f"{latest_dir}/split={split}").count()
            == split_df.count()
            > 0
        )


def test_wide_matrices_have_one_column_per_bucket(spark, bank_dir, tmp_path):
    matrix_df = flow_jobs.flow_matrix(spark, bank_dir, output_dir=str(tmp_path))
    wide_df = read_published(spark, str(tmp_path))
    first_row = matrix_df.first()
    bucket_cols = [
        name for name in wide_df.columns if name not in ("account_id", "direction")
    ]
    assert (day(bucket_cols[0]), day(bucket_cols[-1])) == (
        first_row.first_bucket_end,
        first_row.last_bucket_end,
    )
    assert collect_sorted_rows(
        wide_df, "account_id", "direction", *bucket_cols
    ) == sorted(
        (row.account_id, row.direction, *row.amounts) for row in matrix_df.collect()
    )


@pytest.fixture(params=[2000, 150, 0], ids=["none_busy", "some_busy", "all_busy"])
def strangers(request):
    """Return orphan transactions. The more there are, the fewer accounts are treated as skewed."""
    return [(1000 + i, 1, 1) for i in range(request.param)]


def test_daily_balances_handle_edge_cases(spark, strangers):
    max_amount = euros("9999999999999999.99")
    ledger = make_ledger(
        spark,
        [(1, 10, 0), (2, 0, 0), (3, None, 0), (4, 5, None), (5, 5, 0), (None, 5, 0)],
        [
            *[
                (1, 1, 99),
                (1, 0, -2),
                (1, 0, -2),
                (1, 0, None),
                (1, -3, None),
                (1, None, 99),
            ],
            *[(2, -1, max_amount)] * 11,
            *[(None, -1, 1)] * 6,
            *[(3, -1, 1), (4, -1, 1), (5, -1, 1), (5, -1, -1), (6, -1, 1)],
            *strangers,
        ],
    )
    assert collect_sorted_rows(balances.daily_balances(*ledger)) == [
        (1, day(-3), 0, 14, 14),
        (1, day(0), -4, 14, 10),
        (2, day(-1), 11 * max_amount, -11 * max_amount, 0),
        (5, day(-1), 0, 5, 5),
    ]


def test_duplicate_account_repeats_rows_without_inflating_daily_sums(spark, strangers):
    ledger = make_ledger(spark, [(1, 10, 0)] * 2, [(1, -1, 1), (1, -1, 2), *strangers])
    assert collect_sorted_rows(balances.daily_balances(*ledger)) == [
        (1, day(-1), 3, 4, 7),
        (1, day(-1), 3, 7, 10),
    ]


@pytest.mark.parametrize("content", [([], []), ([(1, 10, 0)], []), ([], [(1, -1, 1)])])
def test_daily_balances_are_empty_when_either_table_is_empty(spark, content):
    assert balances.daily_balances(*make_ledger(spark, *content)).isEmpty()


def test_reconcile_refreshes_handles_edge_cases(spark, strangers):
    max_amount = euros("9999999999999999.99")
    accounts, transactions = make_ledger(
        spark,
        [(1, 10, 0), (1, 10, 0), (2, 0, -50), (3, None, 0), (4, 5, 0), (None, 5, 0)],
        [
            *[(1, -1, 99), (1, 0, 99), (1, 10, 99), (1, None, 99)],
            *[(1, 1, -2), (1, 1, -2), (1, 5, None), (1, 5, 1), (1, 9, 4)],
            *[(2, -49, max_amount)] * 11,
            *[(None, 1, 1)] * 6,
            *[(3, 1, 1), (4, 1, 1), (5, 2, 1), (6, 1, 1)],
            *strangers,
        ],
    )
    snapshots = [
        (1, 7, 5),
        (1, 7, 5),
        (1, 8, 7),
        (1, 12, 9),
        (1, None, 20),
        (1, 0, None),
    ]
    snapshots += [(2, 0, 1), (3, 1, 2), (5, 1, 1), (5, 2, 2), (None, 1, 2)]
    refreshes = table(
        spark, REFRESHES_SCHEMA, [(i, 0, *row) for i, row in enumerate(snapshots)]
    )
    assert collect_sorted_rows(
        audit.reconcile_refreshes(accounts, refreshes, transactions)
    ) == [
        (1, day(5), day(0), -3, -3, 4, 0),
        (1, day(7), day(5), 1, 0, 0, 1),
        (1, day(9), day(7), 4, 4, 1, 0),
        (2, day(1), day(-50), 0, 11 * max_amount, 11, -11 * max_amount),
        (5, day(2), day(1), 1, 1, 1, 0),
    ]


def test_reconcile_refreshes_handles_empty_ledger(spark):
    accounts, transactions = make_ledger(spark, [], [])
    refreshes = table(spark, REFRESHES_SCHEMA, [(1, 0, 1, 10, 0), (2, 0, 1, 7, 5)])
    reconciled_df = audit.reconcile_refreshes(accounts, refreshes, transactions)
    assert collect_sorted_rows(reconciled_df) == [(1, day(5), day(0), -3, 0, 0, -3)]
    assert audit.reconcile_refreshes(
        accounts, refreshes.limit(0), transactions
    ).isEmpty()


def test_reconcile_refreshes_matches_int_and_bigint_account_ids(spark):
    accounts, transactions = make_ledger(spark, [(1, 10, 0)], [(1, 2, -3)])
    int_id_df = transactions.withColumn("account_id", F.col("account_id").cast("int"))
    reconciled_df = audit.reconcile_refreshes(
        accounts, table(spark, REFRESHES_SCHEMA, [(1, 0, 1, 7, 5)]), int_id_df
    )
    assert collect_sorted_rows(reconciled_df) == [(1, day(5), day(0), -3, -3, 1, 0)]
