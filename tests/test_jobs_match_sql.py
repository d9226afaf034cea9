"""Parity tests comparing each job expressible in SQL with its DuckDB reference query."""

import pytest

from ebbcast.models.dataset import EmptySplitError
from ebbcast.operators.joins import BROADCAST_ROWS_CONF_KEY
from ebbcast.operators.partitions import ROWS_PER_TASK_CONF_KEY
from ebbcast.plans import (
    audits,
    audits_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    flows,
    flows_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    requests,
    requests_sql,
    samples,
    samples_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests import bank
from tests.support import assert_matches_sql, get_test_data_dir

SQL_BY_JOB = {
    quality.profile_ledger: quality_sql.PROFILE_LEDGER,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.account_coverage: quality_sql.ACCOUNT_COVERAGE,
    quality.duplicate_profile: quality_sql.DUPLICATE_PROFILE,
    quality.duplicate_rows: quality_sql.DUPLICATE_ROWS,
    quality.duplicate_impact: quality_sql.DUPLICATE_IMPACT,
    quality.find_transactions: quality_sql.MOST_REPEATED_TRANSACTION,
    quality.preview_transactions: quality_sql.PREVIEW_TRANSACTIONS,
    quality.sample_accounts: quality_sql.SAMPLE_ACCOUNTS,
    audits.ledger_exceptions: audits_sql.LEDGER_EXCEPTIONS,
    audits.reconcile_ledger: audits_sql.RECONCILED_LEDGER,
    audits.reconcile_refreshes: audits_sql.REFRESH_GAPS,
    history.activity_span: history_sql.ACTIVITY_SPAN,
    history.account_history: history_sql.ACCOUNT_HISTORY,
    history.long_history_share: history_sql.LONG_HISTORY_SHARE,
    history.history_distribution: history_sql.HISTORY_DISTRIBUTION,
    history.eligible_accounts: history_sql.ELIGIBLE_ACCOUNTS,
    history.restrict_to_history: history_sql.ELIGIBLE_TRANSACTIONS,
    flows.split_flows: flows_sql.SPLIT_FLOWS,
    flows.daily_flows: flows_sql.DAILY_FLOWS,
    flows.total_flows: flows_sql.TOTAL_FLOWS,
    flows.bucket_grid: flows_sql.BUCKET_GRID,
    flows.monthly_flows: flows_sql.MONTHLY_FLOWS,
    flows.flow_matrix: flows_sql.FLOW_MATRIX,
    flows.initial_balance: flows_sql.INITIAL_BALANCE,
    flows.running_balance: flows_sql.RUNNING_BALANCE,
    flows.daily_balances: flows_sql.DAILY_BALANCES,
    flows.portfolio_flows: flows_sql.PORTFOLIO_FLOWS,
    samples.training_data: samples_sql.TRAINING_DATA,
    samples.sliding_samples: samples_sql.SLIDING_SAMPLES,
    samples.temporal_split: samples_sql.TEMPORAL_SPLIT,
    samples.split_summary: samples_sql.SPLIT_SUMMARY,
    samples.features_and_label: samples_sql.FEATURES_AND_LABEL,
    samples.scale_features: samples_sql.SCALED_SAMPLES,
    samples.feature_summary: samples_sql.FEATURE_SUMMARY,
    samples.regression_metrics: samples_sql.BASELINE_METRICS,
    features.inference_features: features_sql.OWN_GRID_FEATURES,
    features.inference_features_shared_grid: features_sql.SHARED_GRID_FEATURES,
    features.feature_scope_skew: features_sql.FEATURE_SCOPE_SKEW,
    requests.parse_requests: requests_sql.PARSED_REQUESTS,
    requests.validate_requests: requests_sql.VALIDATED_REQUESTS,
    requests.flatten_requests: requests_sql.FLATTENED_REQUESTS,
    requests.request_features: requests_sql.REQUEST_FEATURES,
    requests.request_feature_drift: requests_sql.REQUEST_FEATURE_DRIFT,
    exports.load_accounts_csv: exports_sql.LOADED_ACCOUNTS,
    exports.load_transactions_csv: exports_sql.LOADED_TRANSACTIONS,
    exports.csv_rejects: exports_sql.REJECTED_LINES,
    updates.upsert_accounts: updates_sql.LATEST_ACCOUNTS,
    updates.merge_feed_flows: updates_sql.MERGED_FLOWS,
    updates.refresh_features: updates_sql.REFRESHED_FEATURES,
    streams.daily_flows_stream: streams_sql.FEED_DAILY_FLOWS,
    streams.live_balance_stream: streams_sql.LIVE_BALANCES,
    streams.eligibility_stream: streams_sql.CURRENTLY_ELIGIBLE,
    streams.request_outcomes_stream: streams_sql.REQUEST_OUTCOMES,
}
JOBS_REQUIRING_TRAINING_SAMPLES = [
    samples.scale_features,
    requests.request_feature_drift,
]


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def assert_job_matches_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return bank.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@parametrize_jobs(*SQL_BY_JOB)
def test_matches_sql_on_edge_cases(spark, job, bank_dir):
    assert_job_matches_sql(spark, job, bank_dir)


@parametrize_jobs(
    quality.profile_ledger,
    audits.reconcile_refreshes,
    flows.running_balance,
    samples.training_data,
    features.inference_features,
    requests.request_features,
    exports.csv_rejects,
    streams.daily_flows_stream,
)
def test_matches_sql_on_shared_tables(spark, job):
    assert_job_matches_sql(spark, job, get_test_data_dir("sf0.001"))


@parametrize_jobs(
    quality.profile_ledger,
    quality.null_profile,
    quality.duplicate_profile,
    quality.find_transactions,
    audits.reconcile_refreshes,
    flows.daily_balances,
    flows.flow_matrix,
    samples.training_data,
    samples.split_summary,
    features.feature_scope_skew,
    exports.load_accounts_csv,
    updates.merge_feed_flows,
    streams.eligibility_stream,
)
def test_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_job_matches_sql(spark, job, empty_dir)


@parametrize_jobs(*JOBS_REQUIRING_TRAINING_SAMPLES)
def test_raises_when_required_train_split_is_empty(spark, job, empty_dir):
    with pytest.raises(EmptySplitError, match="train"):
        job(spark, empty_dir)


@parametrize_jobs(
    flows.monthly_flows,
    features.inference_features_shared_grid,
    updates.merge_feed_flows,
)
def test_returns_no_buckets_when_all_update_dates_are_null(spark, job, tmp_path):
    table_rows = {**bank.generate_tables(), "bank_accounts": [(1, 10, None)]}
    assert job(spark, bank.write_data_dir(tmp_path, table_rows)).isEmpty()


@parametrize_jobs(
    history.restrict_to_history,
    audits.reconcile_ledger,
    audits.reconcile_refreshes,
    flows.bucket_grid,
    features.feature_scope_skew,
    streams.live_balance_stream,
)
def test_matches_sql_when_accounts_exceed_broadcast_limit(
    spark, job, bank_dir, configure
):
    configure(BROADCAST_ROWS_CONF_KEY, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_job_matches_sql(spark, job, bank_dir)


@parametrize_jobs(audits.reconcile_refreshes, flows.daily_balances)
def test_matches_sql_with_many_skewed_accounts(spark, job, bank_dir, configure):
    configure(ROWS_PER_TASK_CONF_KEY, 195)
    assert_job_matches_sql(spark, job, bank_dir)
