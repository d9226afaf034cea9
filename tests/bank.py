"""A small synthetic bank dataset that covers the edge cases the jobs must handle.

Each account has a stable spending level, so its past flows predict its next outflow.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from ebbcast.sources.tables import SCHEMAS
from tests.support import make_arrow_table, payload

N_REGULAR_ACCOUNTS = 80
SKEWED_ACCOUNT_ID = 9_000_000_001

_EDGE_CASE_ACCOUNTS = [
    (SKEWED_ACCOUNT_ID, 12.5, 0),
    (901, None, 0),  # no balance
    (902, 50, None),  # no update date
    (903, 50, 0),  # no transactions
    (904, -50, 0),  # exactly 180 days of history
    (905, -50, 0),  # 181 days
    (906, 50, -47),  # a stale snapshot, with transactions on and after its date
    (907, 50, 0),  # only zero and null amounts
    (908, 50, 0),  # only an undated transaction
    (-909, 50, 0),  # a negative id, and over a year between transactions
]
_EDGE_CASE_TRANSACTIONS = [
    *[(SKEWED_ACCOUNT_ID, -1 - i % 300, -0.1) for i in range(1500)],
    (901, -300, -20),
    (902, -300, -20),
    (904, -180, -20),
    (905, -181, -20),
    (906, -300, 50),
    (906, -300, -50),
    (906, -47, -5),
    (906, -46, -6),
    (907, -300, 0),
    (907, -200, None),
    (907, -200, None),
    (908, None, -20),
    (1, None, -20),
    (-909, -510, 30),
    (-909, -30, -30),
    (999, -700, -20),
    (None, -900, -20),
    (None, None, None),
    (None, None, None),
]
_EDGE_CASE_FEED_ENTRIES = [
    (904, -400, -1),
    (903, 0, -2),
    (903, 1, None),
    (902, 5, -3),
    (901, 5, -3),
    (998, -200, 7),
    (1, 29, -8),
    (1, 29, -8),
    (1, 30, 2_500_000.01),
    (None, 3, -9),
    (1, None, -9),
]
_REFRESHES = [
    (1, 5, 1, 100, 10),
    (1, 5, 1, 100, 10),  # redelivered
    (2, 9, 1, 90, 4),  # an older snapshot that arrives out of order
    (3, 7, 2, 10, 0),  # the same update date as the original row
    (5, 1, 3, 11, 20),
    (4, 2, 3, 12, 20),  # received later with a smaller id
    (6, 2, 4, 13, 20),
    (7, 2, 4, 14, 20),  # tied on received_at
    (8, 2, 5, 15, -100),
    (9, 2, 902, 16, -10),
    (10, 2, 998, 17, 3),
    (11, 2, None, 18, 3),
    (12, 2, 6, None, 3),
    (12, 2, 6, None, 3),
    (13, 2, 7, 19, None),
]
_ACCOUNT_LINES = [
    "id,balance,update_date",
    "1,10.5,2021-07-02",
    '"1","11","2021-07-02"',
    " 2 , , 2021-06-01 ",
    ",3,",
    None,
    "  ",
    "x,y,z",
    "3,y,z",
    '3,"1,5",2021-07-02',
    "4,5",
]
_TRANSACTION_LINES = [
    "account_id,date,amount",
    "1,2020-01-05,-7.005",
    "1,2020-01-05,-7.005",
    "account_id,date,amount",
    "",
    "1,2021-02-30,5",
    "1,2021-06-30,12,50",
    "1,2021-06-30,",
    '1,2021-06-30,"1.204,5',
]


def _regular_transactions(
    rng: random.Random, account_id: int, days: range
) -> list[tuple]:
    base_amount = 20 * account_id
    return [
        (
            account_id,
            start + rng.randrange(15),
            round(sign * base_amount * rng.uniform(0.8, 1.2), 2),
        )
        for start in days[::15]
        for sign in (1, -1)
    ]


def generate_tables() -> dict[str, list[tuple]]:
    """The rows of all seven tables, in the shorthand of ``tests.support.table``."""
    rng = random.Random(7)
    regular_ids = range(1, N_REGULAR_ACCOUNTS + 1)
    history = {
        account_id: _regular_transactions(
            rng, account_id, range(-30 * rng.randint(5, 17), 0)
        )
        for account_id in regular_ids
    }
    new_txns = [
        row
        for account_id in regular_ids
        for row in _regular_transactions(rng, account_id, range(45))
    ]
    feed = [
        (i, i % 90, *row) for i, row in enumerate(new_txns + _EDGE_CASE_FEED_ENTRIES)
    ]
    payloads = [payload(500, [row[1:] for row in rows]) for rows in history.values()]
    payloads += [payloads[0], None, "{", payload(1, []), payload(1, [(1, -1)])]
    return {
        "bank_accounts": [(account_id, 500, 0) for account_id in regular_ids]
        + _EDGE_CASE_ACCOUNTS,
        "bank_transactions": [row for rows in history.values() for row in rows]
        + _EDGE_CASE_TRANSACTIONS,
        "transaction_feed": feed + feed[::7],
        "account_refreshes": _REFRESHES,
        "forecast_requests": [(i, i, text) for i, text in enumerate(payloads)],
        "account_csv_lines": [
            ("a.csv", *line) for line in enumerate(_ACCOUNT_LINES, 1)
        ],
        "transaction_csv_lines": [
            ("t.csv", *line) for line in enumerate(_TRANSACTION_LINES, 1)
        ],
    }


def append_table_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append the rows to a table in the data folder as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it, so a stream never reads a partially written file.
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a data folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
