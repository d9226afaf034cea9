"""Property-based test comparing training samples with a pure-Python reference implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ebbcast.operators.samples import training_data
from tests.support import make_ledger, collect_sorted_rows

IDS = st.integers(1, 5)
# Day offsets on or adjacent to bucket boundaries.
DAYS = st.builds(
    lambda boundary, offset: 30 * boundary + offset,
    st.integers(-16, 1),
    st.integers(-1, 1),
)
MONEY = st.none() | st.sampled_from([-3_000_000, -50, -1, 0, 1, 50])

SNAPSHOTS = st.dictionaries(
    IDS, st.tuples(MONEY, st.sampled_from([0, -1, -45, None])), min_size=3
)
TRANSACTIONS = st.lists(st.tuples(IDS, DAYS, MONEY), min_size=25, max_size=60)


def reference_samples(snapshots, transactions, test_size):
    anchor_day = max(
        (update_day for _, update_day in snapshots.values() if update_day is not None),
        default=0,
    )
    eligible_txns = {
        account_id: [
            ((txn_day - anchor_day) // 30, amount or 0)
            for txn_day, amount in account_txns
        ]
        for account_id, (_, update_day) in snapshots.items()
        if (account_txns := [row[1:] for row in transactions if row[0] == account_id])
        if update_day is not None
        and update_day - min(txn_day for txn_day, _ in account_txns) > 180
    }
    periods = [period for rows in eligible_txns.values() for period, _ in rows]
    for account_id, rows in eligible_txns.items():
        balance = snapshots[account_id][0]
        for window_index, start in enumerate(range(min(periods), max(periods) - 5)):
            window = [
                [amount for period, amount in rows if period == start + offset]
                for offset in range(7)
            ]
            inflows = [sum(max(amount, 0) for amount in bucket) for bucket in window]
            outflows = [sum(min(amount, 0) for amount in bucket) for bucket in window]
            net_flow_since_start = sum(
                amount for period, amount in rows if period >= start
            )
            initial_balance = (
                None if balance is None else balance - net_flow_since_start
            )
            split = ("test", "val", "train")[
                min((max(periods) - start - 6) // test_size, 2)
            ]
            if any(inflows + outflows):
                yield (
                    account_id,
                    window_index,
                    split,
                    *inflows[:6],
                    *outflows[:6],
                    initial_balance,
                    outflows[6],
                )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(snapshots=SNAPSHOTS, transactions=TRANSACTIONS, test_size=st.integers(1, 3))
def test_samples_match_reference_implementation(
    spark, snapshots, transactions, test_size
):
    accounts = [(account_id, *snapshot) for account_id, snapshot in snapshots.items()]
    samples_df = training_data(*make_ledger(spark, accounts, transactions), test_size)
    assert collect_sorted_rows(samples_df) == sorted(
        reference_samples(snapshots, transactions, test_size)
    )
