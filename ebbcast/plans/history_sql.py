"""DuckDB reference queries for the history jobs."""

from ebbcast.plans.ledger_sql import LEDGER_CTES

ACTIVITY_SPAN = f"WITH {LEDGER_CTES} SELECT * FROM spans"

ACCOUNT_HISTORY = f"""
WITH {LEDGER_CTES}
SELECT account_id, first_date, last_date, update_date, span_days, history_days,
       span_days > 180 AS long_span,
       (history_days > 180) IS TRUE AS enough_for_training,
       (history_days > 183) IS TRUE AS enough_for_request
FROM histories"""

LONG_HISTORY_SHARE = f"""
WITH {LEDGER_CTES}
SELECT count(*) AS n_transacting, count(*) FILTER (span_days > 180) AS n_long_span,
       floor(n_long_span / nullif(n_transacting, 0) * 100)::INT AS long_span_percent
FROM spans"""

HISTORY_DISTRIBUTION = f"""
WITH {LEDGER_CTES},
histogram AS (
    SELECT (ceil(span_days / 30) * 30)::INT AS max_span_days, count(*) AS n_accounts
    FROM spans GROUP BY ALL),
counted AS (
    SELECT *, (SELECT count(*) FROM spans WHERE span_days > max_span_days) AS n_longer
    FROM histogram)
SELECT *, n_longer / (SELECT count(*) FROM spans) AS share_longer FROM counted"""

ELIGIBLE_ACCOUNTS = f"""
WITH {LEDGER_CTES} SELECT account_id, balance, update_date, history_days FROM eligible"""

ELIGIBLE_TRANSACTIONS = f"""
WITH {LEDGER_CTES} SELECT * FROM bank_transactions SEMI JOIN eligible USING (account_id)"""
