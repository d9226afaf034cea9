"""Tests that ledger jobs return the same rows after task failures and loss of task output."""

from functools import partial

from ebbcast.plans import audits, flows, samples, streams, updates
from tests.outages import assert_fault_tolerant
from tests.support import get_test_data_dir

JOBS = (
    flows.running_balance,
    samples.training_data,
    audits.reconcile_ledger,
    updates.upsert_accounts,
    updates.refresh_features,
    streams.daily_flows_stream,
)


def test_jobs_are_fault_tolerant(spark):
    data_dir = get_test_data_dir("sf0.001")
    assert_fault_tolerant(
        spark, {job.__name__: partial(job, spark, data_dir) for job in JOBS}
    )
