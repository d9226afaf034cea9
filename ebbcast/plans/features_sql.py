"""DuckDB reference queries for the feature jobs."""

from ebbcast.plans.ledger_sql import (
    ANCHOR_DATE,
    LEDGER_CTES,
    TOTAL_TYPE,
    WINDOW_FEATURES,
)
from ebbcast.rules import FLOW_FEATURES, OUTFLOWS


def own_grid_features(source_query: str, key: str) -> str:
    """Build SQL for features per key, given a query of transactions joined to their snapshots."""
    return f"""
    SELECT {key}, update_date, update_date + 30 * (max(period) + 1) AS window_end, {WINDOW_FEATURES}
    FROM (SELECT *, floor((txn_date - update_date) / 30)::INT AS period,
                 period - max(period) OVER (PARTITION BY {key}) + 6 AS place
          FROM ({source_query}))
    GROUP BY {key}, update_date"""


def _outflow_total(table: str) -> str:
    return f"({' + '.join(f'{table}.{name}' for name in OUTFLOWS)})::{TOTAL_TYPE}"


_WITH_SNAPSHOT = """
SELECT * FROM bank_transactions JOIN bank_accounts ON id = account_id
WHERE txn_date IS NOT NULL AND update_date IS NOT NULL"""

_N_DIFFERING = " + ".join(
    f"(own.{name} <> shared.{name})::INT" for name in FLOW_FEATURES
)

OWN_GRID_FEATURES = f"""
SELECT * EXCLUDE (update_date) FROM ({own_grid_features(_WITH_SNAPSHOT, "account_id")})"""

SHARED_GRID_FEATURES = f"""
WITH {LEDGER_CTES}
SELECT account_id, {ANCHOR_DATE} + 30 * (SELECT max(period) + 1 FROM placed) AS window_end,
       {WINDOW_FEATURES}
FROM (SELECT *, period - max(period) OVER () + 6 AS place FROM placed WHERE period IS NOT NULL)
JOIN bank_accounts ON id = account_id GROUP BY account_id"""

FEATURE_SCOPE_SKEW = f"""
SELECT account_id, own.window_end AS own_window_end, shared.window_end AS shared_window_end,
       {_outflow_total("own")} AS own_outflow, {_outflow_total("shared")} AS shared_outflow,
       {_N_DIFFERING} AS n_differing
FROM ({OWN_GRID_FEATURES}) AS own JOIN ({SHARED_GRID_FEATURES}) AS shared USING (account_id)
WHERE n_differing > 0"""
