"""DuckDB reference queries for the flow and balance jobs."""

from ebbcast.plans.ledger_sql import (
    BUCKET_END,
    INFLOW,
    LEDGER_CTES,
    OUTFLOW,
    TOTAL_TYPE,
)


def _gap_filled_buckets(table: str) -> str:
    return f"""
    cells AS (
        SELECT account_id, unnest(generate_series(
            (SELECT min(period) FROM {table}), (SELECT max(period) FROM {table}))) AS period
        FROM (SELECT DISTINCT account_id FROM {table})),
    buckets AS (
        SELECT account_id, (period - (SELECT min(period) FROM {table}))::INT AS bucket_no,
               {BUCKET_END} AS bucket_end, {INFLOW} AS inflow, {OUTFLOW} AS outflow
        FROM cells LEFT JOIN {table} USING (account_id, period) GROUP BY account_id, period)"""


SPLIT_FLOWS = f"""
WITH {LEDGER_CTES}
SELECT account_id, txn_date,
       if(amount > 0, amount, 0) AS inflow, if(amount < 0, amount, 0) AS outflow
FROM placed"""

DAILY_FLOWS = f"""
WITH {LEDGER_CTES}
SELECT account_id, txn_date, {INFLOW} AS inflow, {OUTFLOW} AS outflow, count(*) AS n_transactions
FROM placed GROUP BY ALL"""

TOTAL_FLOWS = f"""
WITH {LEDGER_CTES}
SELECT account_id, {INFLOW} AS inflow, {OUTFLOW} AS outflow, count(*) AS n_transactions
FROM placed GROUP BY ALL"""

BUCKET_GRID = f"""
WITH {LEDGER_CTES},
own AS (
    SELECT account_id, update_date, floor((txn_date - update_date) / 30)::INT AS period
    FROM placed JOIN bank_accounts ON id = account_id WHERE update_date IS NOT NULL)
SELECT account_id, update_date, update_date + 30 * min(period) AS grid_start,
       update_date + 30 * (max(period) + 1) AS grid_end,
       max(period) - min(period) + 1 AS n_buckets,
       (n_buckets - count(DISTINCT period))::INT AS n_empty_buckets,
       (update_date - grid_end)::INT AS quiet_days
FROM own GROUP BY account_id, update_date"""

MONTHLY_FLOWS = (
    f"WITH {LEDGER_CTES}, {_gap_filled_buckets('placed')} SELECT * FROM buckets"
)

FLOW_MATRIX = f"""
WITH {LEDGER_CTES}, {_gap_filled_buckets("kept")}
SELECT account_id, direction, min(bucket_end) AS first_bucket_end,
       max(bucket_end) AS last_bucket_end, list(amount ORDER BY bucket_no) AS amounts
FROM (UNPIVOT buckets ON inflow, outflow INTO NAME direction VALUE amount) GROUP BY ALL"""

INITIAL_BALANCE = f"""
WITH {LEDGER_CTES}
SELECT account_id, {INFLOW} AS total_inflow, {OUTFLOW} AS total_outflow, balance,
       (balance - sum(amount))::{TOTAL_TYPE} AS initial_balance
FROM placed JOIN bank_accounts ON id = account_id GROUP BY account_id, balance"""

RUNNING_BALANCE = f"""
WITH {LEDGER_CTES}, {_gap_filled_buckets("kept")}
SELECT buckets.*, (balance - sum(inflow + outflow) OVER (
           PARTITION BY account_id ORDER BY bucket_no
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))::{TOTAL_TYPE} AS opening_balance
FROM buckets JOIN eligible USING (account_id)"""

DAILY_BALANCES = f"""
WITH {LEDGER_CTES},
days AS (
    SELECT account_id, txn_date, balance, sum(amount) AS net
    FROM placed JOIN bank_accounts ON id = account_id
    WHERE balance IS NOT NULL AND txn_date <= update_date GROUP BY ALL),
closed AS (
    SELECT *, balance - coalesce(sum(net) OVER (
        PARTITION BY account_id ORDER BY txn_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS closing
    FROM days)
SELECT account_id, txn_date, net::{TOTAL_TYPE} AS net_amount,
       (closing - net)::{TOTAL_TYPE} AS opening_balance, closing::{TOTAL_TYPE} AS closing_balance
FROM closed"""

PORTFOLIO_FLOWS = f"""
SELECT bucket_end, count(*) FILTER (inflow <> 0 OR outflow <> 0) AS n_active,
       sum(inflow)::{TOTAL_TYPE} AS inflow, sum(outflow)::{TOTAL_TYPE} AS outflow,
       coalesce(sum(opening_balance), 0)::{TOTAL_TYPE} AS opening_balance,
       count(*) FILTER (opening_balance < 0) AS n_overdrawn
FROM ({RUNNING_BALANCE}) GROUP BY bucket_end"""
