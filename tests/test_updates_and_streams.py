"""Test that stored tables match a full rebuild across batches, redeliveries, restarts and failures."""

import random
import threading
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from ebbcast.incremental.accounts import AccountStore
from ebbcast.incremental.features import FeatureStore
from ebbcast.incremental.totals import (
    BucketFlows,
    DailyFlows,
    DailyHistory,
    LiveBalances,
)
from ebbcast.operators.feed import split_into_batches
from ebbcast.operators.flows import daily_flows
from ebbcast.plans import streams, streams_sql, updates, updates_sql
from ebbcast.sources.stored import KeyedTable
from ebbcast.sources.tables import FEED_SCHEMA, REFRESHES_SCHEMA, read_table
from ebbcast.streaming.inputs import stream_table
from ebbcast.streaming.runner import start_foreach_batch
from tests import bank
from tests.support import (
    assert_matches_sql,
    day,
    collect_executed_operators,
    make_ledger,
    collect_sorted_rows,
    table,
)

INCREMENTAL_TABLES = ("transaction_feed", "account_refreshes", "forecast_requests")
SQL_BY_UPDATE_FUNCTION = {
    updates.upsert_accounts: updates_sql.LATEST_ACCOUNTS,
    updates.merge_feed_flows: updates_sql.MERGED_FLOWS,
    updates.refresh_features: updates_sql.REFRESHED_FEATURES,
    streams.daily_flows_stream: streams_sql.FEED_DAILY_FLOWS,
    streams.live_balance_stream: streams_sql.LIVE_BALANCES,
    streams.eligibility_stream: streams_sql.CURRENTLY_ELIGIBLE,
    streams.request_outcomes_stream: streams_sql.REQUEST_OUTCOMES,
}


@contextmanager
def failure_at_upsert(*, after_commit):
    """Inject a failure just before or after an upsert commits, and expect the block to raise."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(self, df):
        is_quarantine = self.keys == ["refresh_id"]
        if after_commit or is_quarantine:
            original_upsert(self, df)
        if not is_quarantine:
            raise InterruptedError("made-up failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="made-up failure"
        ):
            yield


@pytest.mark.parametrize(
    ("job", "after_commit"),
    [(job, True) for job in SQL_BY_UPDATE_FUNCTION]
    + [(streams.daily_flows_stream, False)],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_job_recovers_from_failure_with_out_of_order_input(
    spark, tmp_path, job, after_commit
):
    rows_by_table = bank.generate_tables()
    late_rows_by_table = {}
    for name in INCREMENTAL_TABLES:
        rows = random.Random(1).sample(rows_by_table[name], len(rows_by_table[name]))
        rows_by_table[name], late_rows_by_table[name] = rows[::2], rows[1::2]
    data_dir = bank.write_data_dir(tmp_path / "data", rows_by_table)
    output_dir = f"{tmp_path}/out"

    with failure_at_upsert(after_commit=after_commit):
        job(spark, data_dir, output_dir=output_dir)
    for name, rows in late_rows_by_table.items():
        bank.append_table_file(tmp_path / "data", name, rows)

    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir),
        SQL_BY_UPDATE_FUNCTION[job],
        data_dir,
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    first_entry = (1, 0, 7, 3, -5)
    late_entry = (2, 1, 7, 3, -5)
    bank.append_table_file(tmp_path, "transaction_feed", [first_entry])
    output_dir = f"{tmp_path}/out"
    flows = DailyFlows(spark, output_dir)
    feed_df = stream_table(spark, str(tmp_path), "transaction_feed")
    query = start_foreach_batch(
        feed_df, flows.merge, output_dir, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(flows.read()) == [(7, day(3), 0, -5, 1)]
        bank.append_table_file(tmp_path, "transaction_feed", [late_entry, first_entry])
        # Wait twice: the first call may return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(flows.read()) == [(7, day(3), 0, -10, 2)]
    finally:
        query.stop()


def test_feed_entry_is_deferred_until_snapshot_covers_its_date(spark, tmp_path):
    rows_by_table = {
        "bank_accounts": [(1, 100, 0), (2, 100, 0)],
        "bank_transactions": [(1, -1, -10), (2, -1, -10)],
        "transaction_feed": [(1, 0, 1, 5, -20)],
    }
    data_dir, output_dir = (
        bank.write_data_dir(tmp_path / "data", rows_by_table),
        f"{tmp_path}/out",
    )
    columns = ("account_id", "window_end", "outflow_6", "initial_balance")

    def refresh_and_collect():
        return collect_sorted_rows(
            updates.refresh_features(spark, data_dir, output_dir=output_dir), *columns
        )

    assert refresh_and_collect() == [(1, day(0), -10, 110), (2, day(0), -10, 110)]
    # Empty the ledger to verify that the second run does not depend on it.
    updated_rows_by_table = {
        **rows_by_table,
        "bank_transactions": [],
        "account_refreshes": [(1, 0, 1, 80, 6)],
    }
    data_dir = bank.write_data_dir(tmp_path / "later", updated_rows_by_table)
    assert refresh_and_collect() == [(1, day(6), -30, 110), (2, day(0), -10, 110)]


def test_snapshots_and_feed_entries_are_merged_concurrently(
    spark, tmp_path, monkeypatch
):
    store = FeatureStore(
        spark, str(tmp_path), make_ledger(spark, [(1, 100, 0)], [(1, -1, -10)])
    )
    barrier = threading.Barrier(2, timeout=10)

    def wrap_with_barrier(merge):
        def merge_after_barrier(self, df):
            barrier.wait()
            merge(self, df)

        return merge_after_barrier

    for store_cls in (AccountStore, DailyHistory):
        monkeypatch.setattr(store_cls, "merge", wrap_with_barrier(store_cls.merge))
    refreshes_df = table(spark, REFRESHES_SCHEMA, [(1, 0, 1, 80, 6)])
    features_df = store.update(
        refreshes_df, table(spark, FEED_SCHEMA, [(1, 0, 1, 5, -20)])
    )
    assert collect_sorted_rows(
        features_df, "window_end", "outflow_6", "initial_balance"
    ) == [(day(6), -30, 110)]


def test_lookup_after_single_merge_has_no_window_operator(spark, tmp_path):
    ledger = make_ledger(spark, [], [(1, -days_ago, -10) for days_ago in range(100)])
    history = DailyHistory(spark, str(tmp_path), ledger.transactions)
    history.merge(table(spark, FEED_SCHEMA, [(1, 0, 1, -3, -5)]))
    daily_df = history.lookup(table(spark, "account_id bigint", [(1,)]))
    assert not any(
        op.startswith("Window") for op in collect_executed_operators(daily_df)
    )
    assert collect_sorted_rows(daily_df.groupBy().sum("outflow", "n_transactions")) == [
        (-1005, 101)
    ]


def test_lookup_after_multiple_merges_ranks_only_feed_rows(spark, tmp_path):
    ledger = make_ledger(
        spark, [], [(account_id, -1, -10) for account_id in range(200)]
    )
    history = DailyHistory(spark, str(tmp_path), ledger.transactions)
    for entry_id in (1, 2):
        history.merge(table(spark, FEED_SCHEMA, [(entry_id, 0, 1, -1, -5)]))
    daily_df = history.lookup(ledger.transactions.select("account_id"))
    window_ops = [
        op
        for op in collect_executed_operators(daily_df)
        if op.startswith("WindowGroupLimit")
    ]
    # The feed's single daily row has two versions before the shuffle and one after it.
    assert {op.rpartition("rows=")[2] for op in window_ops} == {"2", "1"}
    assert collect_sorted_rows(daily_df.groupBy().sum("outflow", "n_transactions")) == [
        (-2010, 202)
    ]


def test_daily_history_supports_totals_table_containing_full_ledger(spark, tmp_path):
    transactions_df = make_ledger(spark, [], [(1, -1, -10)]).transactions
    totals_table = KeyedTable(
        spark, f"{tmp_path}/totals", DailyFlows.schema, DailyFlows.keys
    )
    totals_table.replace(daily_flows(transactions_df))
    history = DailyHistory(spark, str(tmp_path), transactions_df)
    history.merge(table(spark, FEED_SCHEMA, [(1, 0, 1, -1, -5)]))
    assert collect_sorted_rows(history.lookup(transactions_df)) == [
        (1, day(-1), 0, -15, 2)
    ]


def test_refreshed_features_are_exact_for_amounts_of_any_size(spark, tmp_path):
    amounts = [
        "999999.99",
        "-999999.99",
        1_000_000,
        -1_000_000,
        "9999999999999999.99",
        None,
    ] * 2
    rows_by_table = {
        "bank_accounts": [(1, 0, 0), (2, 0, 0), (3, 0, 0)],
        "bank_transactions": [
            (account_id, -1, amount) for account_id in (1, 2) for amount in amounts
        ]
        + [(3, -40, None)],
        "transaction_feed": [(1, 0, 1, -1, -20)],
    }
    data_dir = bank.write_data_dir(tmp_path, rows_by_table)
    result_df = updates.refresh_features(spark, data_dir)
    assert_matches_sql(result_df, updates_sql.REFRESHED_FEATURES, data_dir)


def test_live_balances_are_rebased_on_newer_snapshots(spark, tmp_path):
    def open_live_balances(*accounts):
        return LiveBalances(
            spark, str(tmp_path), make_ledger(spark, list(accounts), []).accounts
        )

    entries = [
        (1, 0, 1, 1, -10),
        (2, 0, 1, 5, -20),
        (3, 0, 2, 5, -40),
        (4, 0, 3, 1, -1),
    ]
    open_live_balances((1, 100, 0), (3, 5, 0)).merge(table(spark, FEED_SCHEMA, entries))
    rebased_balances = open_live_balances((1, 91, 2), (2, 50, 2), (3, 4, 2))
    rebased_balances.merge(table(spark, FEED_SCHEMA, [*entries, (5, 0, 1, 6, -3)]))
    assert collect_sorted_rows(
        rebased_balances.read(), "account_id", "live_balance"
    ) == [(1, 68), (2, 10)]


def test_rejected_refreshes_are_quarantined_once(spark, bank_dir, tmp_path):
    store = AccountStore(
        spark, str(tmp_path), read_table(spark, bank_dir, "bank_accounts")
    )
    for _ in range(2):
        store.merge(read_table(spark, bank_dir, "account_refreshes"))
    assert collect_sorted_rows(store.quarantine(), "refresh_id") == [
        (11,),
        (12,),
        (13,),
    ]


def test_reopened_bucket_flows_reuse_stored_totals_and_require_aligned_grid(
    spark, tmp_path
):
    BucketFlows(spark, str(tmp_path), make_ledger(spark, [(1, 0, 0)], [(1, -1, 5)]))
    reopened_flows = BucketFlows(
        spark, str(tmp_path), make_ledger(spark, [(1, 0, 30)], [])
    )
    reopened_flows.merge(table(spark, FEED_SCHEMA, [(1, 0, 1, -2, -3)]))
    assert collect_sorted_rows(reopened_flows.read()) == [(1, day(0), 5, -3, 2, 1)]
    with pytest.raises(ValueError, match="aligned"):
        BucketFlows(spark, str(tmp_path), make_ledger(spark, [(1, 0, 1)], []))


@pytest.mark.parametrize("hours", [[0, 1, 2, 3, 6], [4, 4], []])
def test_split_into_batches_includes_each_row_exactly_once(spark, hours):
    feed_df = table(
        spark,
        FEED_SCHEMA,
        [(entry_id, hour, 1, 0, 1) for entry_id, hour in enumerate(hours)],
    )
    batches = split_into_batches(feed_df, 3)
    assert [
        row for batch_df in batches for row in collect_sorted_rows(batch_df)
    ] == collect_sorted_rows(feed_df)
