"""DuckDB SQL fragments shared by the reference queries."""

from ebbcast.rules import INFLOWS, OUTFLOWS

TOTAL_TYPE = "DECIMAL(28,2)"
ANCHOR_DATE = "(SELECT max(update_date) FROM bank_accounts)"
BUCKET_END = f"{ANCHOR_DATE} + 30 * (period + 1)::INT"
INFLOW = f"coalesce(sum(amount) FILTER (amount > 0), 0)::{TOTAL_TYPE}"
OUTFLOW = f"coalesce(sum(amount) FILTER (amount < 0), 0)::{TOTAL_TYPE}"

# CTEs for valid transactions, activity spans per account, and eligible accounts.
LEDGER_CTES = f"""
placed AS (
    SELECT account_id, txn_date, coalesce(amount, 0) AS amount,
           floor((txn_date - {ANCHOR_DATE}) / 30)::INT AS period
    FROM bank_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL),
spans AS (
    SELECT account_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
           (max(txn_date) - min(txn_date))::INT AS span_days,
           count(*) AS n_transactions, sum(amount)::{TOTAL_TYPE} AS net_amount
    FROM placed GROUP BY account_id),
histories AS (
    SELECT spans.*, balance, update_date, (update_date - first_date)::INT AS history_days
    FROM spans JOIN bank_accounts ON id = account_id),
eligible AS (SELECT * FROM histories WHERE history_days > 180),
kept AS (SELECT * FROM placed SEMI JOIN eligible USING (account_id))"""

# Union of ledger transactions and deduplicated feed entries.
LEDGER_AND_FEED_CTE = """
booked AS (
    SELECT account_id, txn_date, coalesce(amount, 0) AS amount, from_feed FROM (
        SELECT *, 0 AS from_feed FROM bank_transactions
        UNION ALL
        SELECT DISTINCT ON (entry_id) account_id, txn_date, amount, 1 FROM transaction_feed)
    WHERE account_id IS NOT NULL AND txn_date IS NOT NULL)"""

# Union of original snapshots and complete refreshes, and their order of precedence.
SNAPSHOTS_CTE = """
snapshots AS (
    SELECT id AS account_id, balance, update_date FROM bank_accounts
    UNION ALL BY NAME
    SELECT * FROM account_refreshes
    WHERE account_id IS NOT NULL AND balance IS NOT NULL AND update_date IS NOT NULL)"""
LATEST_FIRST_ORDER = (
    "update_date DESC NULLS LAST, received_at DESC NULLS LAST, refresh_id DESC"
)

# The 13 features, computed from `balance`, `amount` and `place` (1-based position in the window).
WINDOW_FEATURES = ",\n".join(
    [
        f"coalesce(sum(amount) FILTER (place = {position} AND amount {op} 0), 0)::{TOTAL_TYPE} AS {name}"
        for names, op in ((INFLOWS, ">"), (OUTFLOWS, "<"))
        for position, name in enumerate(names, 1)
    ]
    + [
        f"(any_value(balance) - coalesce(sum(amount) FILTER (place >= 1), 0))::{TOTAL_TYPE} "
        "AS initial_balance"
    ]
)
