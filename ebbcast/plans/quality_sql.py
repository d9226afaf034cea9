"""DuckDB reference queries for the data quality jobs."""

from ebbcast.plans.ledger_sql import INFLOW, LEDGER_CTES, OUTFLOW, TOTAL_TYPE

_COLUMNS = {
    "bank_accounts": ("id", "balance", "update_date"),
    "bank_transactions": ("account_id", "txn_date", "amount"),
    "transaction_feed": ("entry_id", "received_at", "account_id", "txn_date", "amount"),
    "account_refreshes": (
        "refresh_id",
        "received_at",
        "account_id",
        "balance",
        "update_date",
    ),
}

_NUMBERED = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, txn_date, amount) AS copy_no
    FROM bank_transactions)"""

PROFILE_LEDGER = f"""
WITH {LEDGER_CTES}, {_NUMBERED}
SELECT (SELECT count(*) FROM bank_accounts) AS n_accounts,
       (SELECT count(*) FROM bank_transactions) AS n_transactions,
       EXISTS (FROM bank_accounts WHERE balance IS NULL OR update_date IS NULL)
           AS accounts_have_nulls,
       EXISTS (FROM bank_transactions
               WHERE account_id IS NULL OR txn_date IS NULL OR amount IS NULL)
           AS transactions_have_nulls,
       (SELECT count(*) FROM numbered WHERE copy_no > 1) AS n_duplicates,
       (SELECT floor(count_if(copy_no > 1) / count(*) * 100)::INT FROM numbered)
           AS duplicate_percent,
       (SELECT count(*) FROM spans) AS n_transacting,
       (SELECT count(*) FROM spans WHERE span_days > 180) AS n_long_span,
       (SELECT floor(count_if(span_days > 180) / count(*) * 100)::INT FROM spans)
           AS long_span_percent,
       (SELECT count(*) FROM eligible) AS n_eligible,
       (SELECT count(*) FROM kept) AS n_eligible_transactions,
       (SELECT count(DISTINCT account_id) FROM kept) AS n_eligible_transacting"""

NULL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, n_nulls > 0 AS has_nulls FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns
)

ACCOUNT_COVERAGE = """
SELECT (SELECT count(*) FROM bank_accounts) AS n_accounts,
       (SELECT count(DISTINCT account_id) FROM bank_transactions) AS n_transacting,
       (SELECT count(*) FROM bank_accounts ANTI JOIN bank_transactions ON id = account_id)
           AS n_without_transactions,
       (SELECT count(DISTINCT account_id)
        FROM bank_transactions ANTI JOIN bank_accounts ON id = account_id) AS n_unknown"""

DUPLICATE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
               count(*) FILTER (copy_no > 1) AS n_duplicates, n_duplicates > 0 AS has_duplicates,
               coalesce(max(copy_no), 0) AS max_copies,
               floor(n_duplicates / nullif(n_rows, 0) * 100)::INT AS duplicate_percent
        FROM (SELECT row_number() OVER (PARTITION BY {", ".join(columns)}) AS copy_no
              FROM {table})""" for table, columns in _COLUMNS.items()
)

DUPLICATE_ROWS = f"WITH {_NUMBERED} SELECT * FROM numbered WHERE copy_no > 1"

DUPLICATE_IMPACT = f"""
WITH {_NUMBERED}
SELECT account_id, count(*) AS n_transactions, count(*) FILTER (copy_no > 1) AS n_surplus,
       {INFLOW} AS inflow, {OUTFLOW} AS outflow,
       coalesce(sum(amount) FILTER (amount > 0 AND copy_no > 1), 0)::{TOTAL_TYPE} AS surplus_inflow,
       coalesce(sum(amount) FILTER (amount < 0 AND copy_no > 1), 0)::{TOTAL_TYPE} AS surplus_outflow,
       surplus_outflow::DOUBLE / nullif(outflow, 0)::DOUBLE AS outflow_share
FROM numbered WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY account_id HAVING n_surplus > 0"""

MOST_REPEATED_TRANSACTION = f"""
WITH {_NUMBERED}
SELECT * FROM bank_transactions SEMI JOIN (
    FROM numbered WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
    ORDER BY copy_no DESC, account_id, txn_date, amount LIMIT 1
) USING (account_id, txn_date, amount)"""

PREVIEW_TRANSACTIONS = """
SELECT (row_number() OVER (
           ORDER BY account_id NULLS LAST, txn_date NULLS LAST, amount NULLS LAST))::INT AS row_no,
       *
FROM bank_transactions QUALIFY row_no <= 5"""

SAMPLE_ACCOUNTS = f"""
WITH {LEDGER_CTES}
SELECT account_id,
       (row_number() OVER (ORDER BY md5('48' || account_id), account_id))::INT AS draw_no,
       first_date, history_days, n_transactions, net_amount
FROM eligible QUALIFY draw_no <= 10"""
