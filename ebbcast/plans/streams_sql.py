"""DuckDB reference queries for the streaming output tables after all input is processed."""

from ebbcast.plans.ledger_sql import (
    INFLOW,
    LEDGER_CTES,
    LEDGER_AND_FEED_CTE,
    OUTFLOW,
    SNAPSHOTS_CTE,
    TOTAL_TYPE,
)
from ebbcast.plans.requests_sql import VALIDATED_REQUESTS

FEED_DAILY_FLOWS = f"""
WITH {LEDGER_AND_FEED_CTE}
SELECT account_id, txn_date, {INFLOW} AS inflow, {OUTFLOW} AS outflow, count(*) AS n_transactions
FROM booked WHERE from_feed = 1 GROUP BY ALL"""

LIVE_BALANCES = f"""
WITH {LEDGER_AND_FEED_CTE}
SELECT account_id, count(*) AS n_transactions, max(txn_date) AS last_date, {INFLOW} AS inflow,
       {OUTFLOW} AS outflow, (balance + sum(amount))::{TOTAL_TYPE} AS live_balance
FROM booked JOIN bank_accounts ON id = account_id
WHERE from_feed = 1 AND txn_date > update_date GROUP BY account_id, balance"""

CURRENTLY_ELIGIBLE = f"""
WITH {LEDGER_CTES}, {LEDGER_AND_FEED_CTE}, {SNAPSHOTS_CTE}
SELECT account_id, first_date, update_date, (update_date - first_date)::INT AS history_days,
       account_id NOT IN (SELECT account_id FROM eligible) AS newly_eligible
FROM (SELECT account_id, min(txn_date) AS first_date FROM booked GROUP BY ALL)
JOIN (SELECT account_id, max(update_date) AS update_date FROM snapshots GROUP BY ALL)
    USING (account_id)
WHERE update_date - first_date > 180"""

REQUEST_OUTCOMES = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       coalesce(error, 'ok') AS outcome, count(*) AS n_requests
FROM forecast_requests JOIN ({VALIDATED_REQUESTS}) USING (request_id) GROUP BY ALL"""
