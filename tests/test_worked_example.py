"""Test job outputs against hand-calculated values for a small synthetic ledger.

Accounts 1 and 2 are eligible. Their grid has eleven buckets ending on days -300, -270, ..., 0,
which gives five sliding windows: one for train, two for val and two for test.
"""

import hashlib
import math

import pytest

from ebbcast.plans import (
    audits,
    features,
    flows,
    history,
    quality,
    requests,
    samples,
    streams,
    updates,
)
from ebbcast.rules import FEATURES, LABEL
from tests import bank
from tests.support import day, get_nonzero_values, payload, collect_sorted_rows

EXAMPLE_ROWS_BY_TABLE = {
    "bank_accounts": [(1, 100, 0), (2, -10, 0), (3, 50, -15), (4, 0, 0)],
    "bank_transactions": [
        (1, -330, 200),
        (1, -150, -30),
        (1, -150, -30),
        (1, -1, -20),
        (2, -301, -40),
        (3, -20, -5),
        (3, -40, 8),
        (9, -5, 1),
        (None, -5, 2),
        (1, None, -3),
    ],
    "transaction_feed": [(1, 0, 1, 5, -7), (1, 0, 1, 5, -7), (2, 1, 3, -200, 4)],
    "account_refreshes": [
        (2, 1, 1, 91, 10),
        (1, 2, 1, 92, 10),  # later arrival time takes precedence over a higher ID
        (3, 3, 2, -11, 0),
        (
            4,
            3,
            2,
            -12,
            0,
        ),  # same arrival time: the higher ID wins and replaces the original
        (5, 9, 4, 6, -3),  # older than the original snapshot
        (6, 9, 8, 7, 1),
        (7, 9, 3, None, 20),
    ],
    "forecast_requests": [
        (1, 0, payload(90, [(-184, 5), (-1, -10)])),
        (2, 23, payload(90, [(-183, 5)])),
        (3, 24, "{"),
        (4, 47, None),
    ],
}
BUCKET_ENDS = [day(30 * bucket_index - 300) for bucket_index in range(11)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = bank.write_data_dir(
        tmp_path_factory.mktemp("worked"), EXAMPLE_ROWS_BY_TABLE
    )
    return lambda job, *columns: collect_sorted_rows(job(spark, data_dir), *columns)


def test_running_balance(run):
    account_1_rows = [
        (200, 0, -20),
        *[(0, 0, 180)] * 5,
        (0, -60, 180),
        *[(0, 0, 120)] * 3,
        (0, -20, 120),
    ]
    account_2_rows = [(0, -40, 30), *[(0, 0, -10)] * 10]
    assert run(flows.running_balance) == [
        (account_id, bucket_index, BUCKET_ENDS[bucket_index], *row)
        for account_id, rows in ((1, account_1_rows), (2, account_2_rows))
        for bucket_index, row in enumerate(rows)
    ]


def test_portfolio_flows(run):
    expected = [(2, 200, -40, 10, 1), *[(0, 0, 0, 170, 1)] * 5, (1, 0, -60, 170, 1)]
    expected += [*[(0, 0, 0, 110, 1)] * 3, (1, 0, -20, 110, 1)]
    assert run(flows.portfolio_flows) == [
        (end, *row) for end, row in zip(BUCKET_ENDS, expected)
    ]


def test_daily_balances(run):
    assert run(flows.daily_balances) == [
        (1, day(-330), 200, -20, 180),
        (1, day(-150), -60, 180, 120),
        (1, day(-1), -20, 120, 100),
        (2, day(-301), -40, 30, -10),
        (3, day(-40), 8, 47, 55),
        (3, day(-20), -5, 55, 50),
    ]


def test_flows_and_bucket_grid(run):
    assert run(flows.split_flows, "account_id", "inflow", "outflow") == [
        *[(1, 0, -30), (1, 0, -30), (1, 0, -20), (1, 200, 0)],
        *[(2, 0, -40), (3, 0, -5), (3, 8, 0), (9, 1, 0)],
    ]
    assert run(flows.total_flows) == [
        (1, 200, -80, 4),
        (2, 0, -40, 1),
        (3, 8, -5, 2),
        (9, 1, 0, 1),
    ]
    assert run(flows.bucket_grid) == [
        (1, day(0), day(-330), day(0), 11, 8, 0),
        (2, day(0), day(-330), day(-300), 1, 0, 300),
        (3, day(-15), day(-45), day(-15), 1, 0, 0),
    ]


def test_account_history_reports(run):
    assert run(history.activity_span) == [
        (1, day(-330), day(-1), 329, 4, 120),
        (2, day(-301), day(-301), 0, 1, -40),
        (3, day(-40), day(-20), 20, 2, 3),
        (9, day(-5), day(-5), 0, 1, 1),
    ]
    assert [row[4:] for row in run(history.account_history)] == [
        (329, 330, True, True, True),
        (0, 301, False, True, True),
        (20, 25, False, False, False),
    ]
    assert run(history.long_history_share) == [(4, 1, 25)]
    assert run(history.history_distribution) == [
        (0, 2, 2, 0.5),
        (30, 1, 1, 0.25),
        (330, 1, 0, 0),
    ]


def test_coverage_and_duplicates(run):
    assert run(quality.account_coverage) == [(4, 4, 1, 1)]
    assert run(quality.duplicate_profile) == [
        ("account_refreshes", 7, 0, False, 1, 0),
        ("bank_accounts", 4, 0, False, 1, 0),
        ("bank_transactions", 10, 1, True, 2, 10),
        ("transaction_feed", 3, 1, True, 2, 33),
    ]
    assert run(quality.duplicate_impact) == [(1, 4, 1, 200, -80, 0, -30, 0.375)]


def test_transaction_preview_and_account_sampling(run):
    preview_rows = run(quality.preview_transactions, "row_no", "account_id", "amount")
    assert preview_rows == [
        (1, 1, 200),
        (2, 1, -30),
        (3, 1, -30),
        (4, 1, -20),
        (5, 1, -3),
    ]
    account_1_rank = (
        1 if hashlib.md5(b"481").digest() < hashlib.md5(b"482").digest() else 2
    )
    assert run(quality.sample_accounts) == [
        (1, account_1_rank, day(-330), 330, 4, 120),
        (2, 3 - account_1_rank, day(-301), 301, 1, -40),
    ]


def test_audits(run):
    assert run(audits.ledger_exceptions) == [
        ("no_account_id", False, 1, 0, 2, 0),
        ("no_date", False, 1, 1, 0, -3),
        ("ok", True, 5, 2, 200, -120),
        ("short_history", False, 2, 1, 8, -5),
        ("unknown_account", False, 1, 1, 1, 0),
    ]
    assert run(audits.reconcile_refreshes) == [
        (1, day(10), day(0), -8, -7, 1, -1),
        (4, day(0), day(-3), -6, 0, 0, -6),
    ]


def test_sliding_windows_and_temporal_splits(run):
    splits = ["train", "val", "val", "test", "test"]
    account_1_rows = [(-20, -60, True), *[(180, 0, True)] * 3, (180, -20, True)]
    account_2_rows = [(30, 0, True), *[(-10, 0, False)] * 4]
    columns = (
        "account_id",
        "window_start",
        "split",
        "initial_balance",
        LABEL,
        "active",
    )
    assert run(samples.sliding_samples, *columns) == [
        (account_id, window_start, splits[window_start], *row)
        for account_id, rows in ((1, account_1_rows), (2, account_2_rows))
        for window_start, row in enumerate(rows)
    ]
    assert run(samples.temporal_split) == [
        (
            k,
            day(30 * k - 330),
            day(30 * k - 150),
            day(30 * k - 120),
            splits[k],
            n_active,
            2 - n_active,
        )
        for k, n_active in enumerate([2, 1, 1, 1, 1])
    ]
    assert run(samples.split_summary) == [
        ("test", 2, 1, 6, 33.3),
        ("train", 2, 2, 6, 33.3),
        ("val", 2, 1, 6, 33.3),
    ]


def test_raw_and_scaled_features(run):
    assert run(samples.features_and_label)[:2] == [
        (1, 0, "train", [200, *[0] * 11, -20], -60),
        (1, 1, "val", [*[0] * 11, -60, 180], 0),
    ]
    # Training (mean, stddev): inflow_1 (100, 100), outflow_1 (-20, 20), initial_balance (5, 25).
    scaled = dict(zip(FEATURES, run(samples.scale_features)[1][3:]))
    expected = {"inflow_1": -1, "outflow_1": 1, "outflow_6": -60, "initial_balance": 7}
    assert get_nonzero_values(scaled, FEATURES) == pytest.approx(expected)


def test_feature_summary_regression_metrics_and_request_drift(run):
    summary = {row[:2]: row[2:] for row in run(samples.feature_summary)}
    assert tuple(map(float, summary["train", "inflow_1"])) == pytest.approx(
        (2, 100, 100, 0, 200, 0.5, -1)
    )
    assert summary["val", "outflow_6"] == (2, -30, 30, -60, 0, 0.5, None)

    # The test labels are 0 and -20. For both, mean_of_six predicts -10 and last_bucket predicts 0.
    metrics = {row[:2]: row[2:] for row in run(samples.regression_metrics)}
    assert metrics["test", "mean_of_six"] == pytest.approx((2, 10, 0, 100))
    assert metrics["test", "last_bucket"] == pytest.approx(
        (2, math.sqrt(200), -1, 141.4)
    )
    assert metrics["val", "mean_of_six"] == (2, 10, None, None)

    drift = {row[0]: row[1:] for row in run(requests.request_feature_drift)}
    assert drift["initial_balance"] == pytest.approx((5, 25, 1, 100, 0, 3.8, 1))
    assert drift["outflow_6"] == (0, 0, 1, -10, 0, None, 1)


def test_feature_skew_between_per_account_and_shared_grids(run):
    assert run(features.feature_scope_skew) == [
        (2, day(-300), day(0), -40, 0, 1),
        (3, day(-15), day(0), -5, -5, 2),
    ]


def test_upsert_accounts_breaks_ties_between_snapshots(run):
    assert run(updates.upsert_accounts) == [
        (1, 92, day(10), 1, "updated"),
        (2, -12, day(0), 4, "updated"),
        (3, 50, day(-15), None, "kept"),
        (4, 0, day(0), None, "kept"),
        (8, 7, day(1), 6, "inserted"),
    ]


def test_eligibility_and_request_outcome_streams(run):
    assert run(streams.eligibility_stream) == [
        (1, day(-330), day(10), 340, False),
        (2, day(-301), day(0), 301, False),
        (3, day(-200), day(-15), 185, True),
    ]
    assert run(streams.request_outcomes_stream) == [
        (day(1), "ok", 1),
        (day(1), "short_history", 1),
        (day(2), "malformed", 2),
    ]
