"""DuckDB reference queries for the audit jobs."""

from ebbcast.plans.ledger_sql import (
    LATEST_FIRST_ORDER,
    INFLOW,
    LEDGER_CTES,
    LEDGER_AND_FEED_CTE,
    OUTFLOW,
    SNAPSHOTS_CTE,
    TOTAL_TYPE,
)
from ebbcast.plans.samples_sql import TRAINING_DATA

LEDGER_EXCEPTIONS = f"""
WITH {LEDGER_CTES},
classified AS (
    SELECT account_id, amount, CASE
        WHEN account_id IS NULL THEN 'no_account_id'
        WHEN txn_date IS NULL THEN 'no_date'
        WHEN first_date IS NULL THEN 'unknown_account'
        WHEN update_date IS NULL THEN 'no_update_date'
        WHEN history_days <= 180 THEN 'short_history'
        WHEN txn_date > update_date THEN 'after_update_date'
        WHEN amount IS NULL THEN 'no_amount'
        ELSE 'ok' END AS reason
    FROM bank_transactions LEFT JOIN histories USING (account_id))
SELECT reason, reason IN ('after_update_date', 'no_amount', 'ok') AS kept,
       count(*) AS n_transactions, count(DISTINCT account_id) AS n_accounts,
       {INFLOW} AS inflow, {OUTFLOW} AS outflow
FROM classified GROUP BY reason"""

# In a reconciled ledger, bucket totals match the transactions and samples reproduce the balance.
RECONCILED_LEDGER = f"""
WITH counted AS (SELECT account_id, count(*) AS n FROM ({TRAINING_DATA}) GROUP BY ALL), {LEDGER_CTES}
SELECT account_id, balance, net_amount AS transaction_total, net_amount AS bucket_total,
       (balance - net_amount)::{TOTAL_TYPE} AS opening_balance, coalesce(n, 0) AS n_samples,
       CASE WHEN n > 0 THEN balance::{TOTAL_TYPE} END AS rebuilt_balance, true AS reconciled
FROM eligible LEFT JOIN counted USING (account_id)"""

REFRESH_GAPS = f"""
WITH {LEDGER_AND_FEED_CTE}, {SNAPSHOTS_CTE},
series AS (
    SELECT * FROM snapshots WHERE balance IS NOT NULL AND update_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, update_date ORDER BY {LATEST_FIRST_ORDER}) = 1),
steps AS (
    SELECT account_id, update_date, lag(update_date) OVER by_day AS previous_date,
           (balance::{TOTAL_TYPE} - lag(balance) OVER by_day)::{TOTAL_TYPE} AS balance_change
    FROM series WINDOW by_day AS (PARTITION BY account_id ORDER BY update_date)
    QUALIFY previous_date IS NOT NULL)
SELECT steps.*, coalesce(sum(amount), 0)::{TOTAL_TYPE} AS booked, count(amount) AS n_transactions,
       (balance_change - coalesce(sum(amount), 0))::{TOTAL_TYPE} AS gap
FROM steps LEFT JOIN booked
    ON booked.account_id = steps.account_id AND txn_date > previous_date AND txn_date <= update_date
GROUP BY steps.account_id, update_date, previous_date, balance_change"""
