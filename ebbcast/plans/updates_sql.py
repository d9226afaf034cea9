"""DuckDB reference queries that fully recompute the incrementally updated tables."""

from ebbcast.plans.features_sql import own_grid_features
from ebbcast.plans.ledger_sql import (
    ANCHOR_DATE,
    LATEST_FIRST_ORDER,
    BUCKET_END,
    INFLOW,
    LEDGER_AND_FEED_CTE,
    OUTFLOW,
    SNAPSHOTS_CTE,
)

LATEST_ACCOUNTS = f"""
WITH {SNAPSHOTS_CTE}
SELECT account_id AS id, balance, update_date, refresh_id,
       CASE WHEN account_id NOT IN (SELECT id FROM bank_accounts) THEN 'inserted'
            WHEN refresh_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM snapshots QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""

MERGED_FLOWS = f"""
WITH {LEDGER_AND_FEED_CTE}
SELECT account_id, {BUCKET_END} AS bucket_end, {INFLOW} AS inflow, {OUTFLOW} AS outflow,
       count(*) AS n_transactions, sum(from_feed)::BIGINT AS n_from_feed
FROM (SELECT *, floor((txn_date - {ANCHOR_DATE}) / 30) AS period FROM booked)
WHERE period IS NOT NULL GROUP BY account_id, period"""

_UP_TO_LATEST_SNAPSHOT = f"""
WITH {LEDGER_AND_FEED_CTE}
SELECT * FROM booked JOIN ({LATEST_ACCOUNTS}) ON id = account_id WHERE txn_date <= update_date"""

REFRESHED_FEATURES = own_grid_features(_UP_TO_LATEST_SNAPSHOT, "account_id")
