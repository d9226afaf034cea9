"""DuckDB reference queries for the CSV jobs that read tables of raw lines."""


def _parsed_lines(table: str, header: str, date_index: int, amount_index: int) -> str:
    """Build SQL parsing data lines into ``id``, ``day``, ``money`` and a rejection ``reason``."""
    return f"""
    WITH cut AS (
        SELECT *, list_transform(
            regexp_extract_all(raw_line || ',', ' *"[^"]*"[^,]*,| *"[^"]*$|[^,]*,'),
            lambda field: trim(regexp_replace(trim(field[:-2]), '^"(.*)"$', '\\1'))) AS fields
        FROM {table} WHERE trim(raw_line) <> '' AND raw_line <> '{header}')
    SELECT file_name, line_no, raw_line,
           try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(fields[{date_index}], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                    AS DATE) AS day,
           try_cast(regexp_extract(fields[{amount_index}], '^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
                    AS DECIMAL(18,2)) AS money,
           CASE WHEN len(fields) <> 3 THEN 'field_count'
                WHEN id IS NULL AND fields[1] <> '' THEN 'bad_id'
                WHEN day IS NULL AND fields[{date_index}] <> '' THEN 'bad_date'
                WHEN money IS NULL AND fields[{amount_index}] <> '' THEN 'bad_money' END AS reason
    FROM cut"""


ACCOUNT_LINES = _parsed_lines("account_csv_lines", "id,balance,update_date", 3, 2)
TRANSACTION_LINES = _parsed_lines(
    "transaction_csv_lines", "account_id,date,amount", 2, 3
)

LOADED_ACCOUNTS = f"""
SELECT id, money AS balance, day AS update_date FROM ({ACCOUNT_LINES}) WHERE reason IS NULL"""

LOADED_TRANSACTIONS = f"""
SELECT id AS account_id, day AS txn_date, money AS amount
FROM ({TRANSACTION_LINES}) WHERE reason IS NULL"""

REJECTED_LINES = f"""
SELECT export_kind, file_name, line_no, raw_line, reason FROM (
    SELECT 'accounts' AS export_kind, * FROM ({ACCOUNT_LINES})
    UNION ALL
    SELECT 'transactions', * FROM ({TRANSACTION_LINES}))
WHERE reason IS NOT NULL"""
