"""Tests for CSV export ingestion. All input lines, including malformed ones, are synthetic."""

import gzip
import os

import pytest

from ebbcast.operators.samples import training_data
from ebbcast.plans import exports, flows
from ebbcast.sources.csv_exports import (
    ACCOUNT_EXPORT,
    TRANSACTION_EXPORT,
    LoadedExport,
    load_export,
    parse_lines,
    read_lines,
)
from ebbcast.sources.stored import read_published
from ebbcast.streaming.exports import TransactionLoader
from tests.support import day, euros, make_ledger, collect_sorted_rows, table

HEADER = TRANSACTION_EXPORT.header
VALID_LINES = {
    "1,2021-07-02,5": (1, day(0), 5),
    ' "2" , " 2021-07-02 " ,"-5.005" ': (2, day(0), euros("-5.01")),
    '-9223372036854775808,"",.5': (-(2**63), None, euros("0.5")),
    "007,2020-02-29,9999999999999999.99": (
        7,
        day("2020-02-29"),
        euros("9999999999999999.99"),
    ),
    ", ,": (None, None, None),
}
INVALID_LINES = {
    "1,2021-07-02": "field_count",
    "1,2021-07-02,12,50": "field_count",
    "1,2021-07-02,5,": "field_count",
    '"1,2021-07-02",5': "field_count",
    '"1,2021-07-02,5': "field_count",
    '"' + "#" * 200_000: "field_count",
    "9223372036854775808,x,x": "bad_id",
    "1.0,2021-07-02,5": "bad_id",
    f" {HEADER}": "bad_id",
    "1,2021-02-29,x": "bad_date",
    "1,02/07/2021,5": "bad_date",
    "1,2021-7-2,5": "bad_date",
    "1,0000-01-01,5": "bad_date",
    '1,2021-07-02,"1.204,50"': "bad_money",
    '"1","2021-07-02","-1204': "bad_money",
    "1,2021-07-02,\N{MINUS SIGN}5": "bad_money",
    "1,2021-07-02,\N{ARABIC-INDIC DIGIT FIVE}": "bad_money",
    "1,2021-07-02,1e3": "bad_money",
    "1,2021-07-02,-": "bad_money",
    "1,2021-07-02,9999999999999999.995": "bad_money",
}


def write_file(directory, file_name, *lines):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


def test_each_line_is_parsed_rejected_or_skipped(spark):
    raw_lines = [*VALID_LINES, *INVALID_LINES, None, "", "   ", HEADER]
    lines_df = table(spark, "raw_line string", [(line,) for line in raw_lines])
    parsed = parse_lines(lines_df, TRANSACTION_EXPORT).collect()
    assert {
        row.raw_line: row.reason or row[1:4] for row in parsed
    } == VALID_LINES | INVALID_LINES


def test_reads_gzip_file_with_bom_and_crlf(spark, tmp_path):
    text = f"{ACCOUNT_EXPORT.header}\r\n1,2.5,2021-07-02\r\nx\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    loaded = load_export(
        read_lines(spark, f"{tmp_path}/in"), ACCOUNT_EXPORT, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(loaded.table()) == [(1, 2.5, day(0))]
    assert collect_sorted_rows(loaded.quarantine()) == [
        ("a.csv.gz", "x", "field_count")
    ]


def test_training_data_from_csv_replaces_output_on_rerun(spark, tmp_path):
    snapshots = [
        "1,7,2021-07-02",
        "1,5,2021-07-02",
        "1,99,2021-06-01",
        "1,99,",
        ",1,2022-01-01",
    ]
    accounts_dir = write_file(
        tmp_path / "accounts", "a.csv", ACCOUNT_EXPORT.header, *snapshots
    )
    rows = [(1, -20 * i, -i) for i in range(1, 20)] * 2
    lines = [
        f"{account_id},{day(offset)},{amount}" for account_id, offset, amount in rows
    ]
    transactions_dir = write_file(
        tmp_path / "transactions", "t.csv", HEADER, *lines, "junk"
    )
    output_dir = f"{tmp_path}/out"
    for test_size in (2, 1):
        exports.training_data_from_csv(
            spark, accounts_dir, transactions_dir, output_dir, test_size=test_size
        )

    expected_df = training_data(*make_ledger(spark, [(1, 7, 0)], rows), test_size=1)
    samples_df = read_published(spark, f"{output_dir}/samples")
    assert collect_sorted_rows(samples_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    stored = LoadedExport(
        read_published(spark, f"{output_dir}/transactions"), TRANSACTION_EXPORT
    )
    assert collect_sorted_rows(stored.quarantine(), "raw_line") == [("junk",)]


def test_rejected_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    invalid_line_nos = (2, 77, 250, 300)
    lines = [
        "junk" if line_no in invalid_line_nos else "1,2021-07-02,5"
        for line_no in range(2, 301)
    ]
    write_file(tmp_path, "t.csv", HEADER, *lines)
    write_file(tmp_path, "a.csv", ACCOUNT_EXPORT.header, "", "x,,")
    rejects_df = exports.csv_file_rejects(
        spark, f"{tmp_path}/a.csv", f"{tmp_path}/t.csv"
    )
    assert collect_sorted_rows(rejects_df) == [
        ("accounts", "a.csv", 3, "x,,", "bad_id"),
        *(
            ("transactions", "t.csv", line_no, "junk", "field_count")
            for line_no in invalid_line_nos
        ),
    ]


def test_import_ledger_converts_csv_files_to_data_dir(spark, tmp_path):
    write_file(tmp_path, "accounts.csv", ACCOUNT_EXPORT.header, "0,13.5,2021-07-02")
    write_file(
        tmp_path, "transactions.csv", HEADER, "0,2020-11-02,200.0", "0,2021-02-02,-100"
    )
    paths = [
        str(tmp_path / name) for name in ("accounts.csv", "transactions.csv", "data")
    ]
    for _ in range(2):
        profile_df = exports.import_ledger(spark, *paths)
    assert collect_sorted_rows(profile_df, "n_transactions", "n_eligible") == [(2, 1)]
    assert collect_sorted_rows(flows.initial_balance(spark, paths[2])) == [
        (0, 200, -100, 13.5, -86.5)
    ]


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    accounts_dir = write_file(
        tmp_path / "a", "a.csv", "", 'update_date, "id" ,balance', "2021-07-02,1,9"
    )
    write_file(
        tmp_path / "t" / "x", "t.csv", HEADER, "1,2021-07-02,5", "memo,1,2021-07-02,5"
    )
    reordered_header = "amount,memo,date,account_id"
    write_file(
        tmp_path / "t" / "y",
        "t.csv",
        reordered_header,
        '-3,"a, b",2021-07-01,1',
        reordered_header,
    )
    paths = (accounts_dir, f"{tmp_path}/t", f"{tmp_path}/out")
    assert collect_sorted_rows(exports.import_ledger_by_heading(spark, *paths)) == [
        ("accounts", "a.csv", 1, day(0), 9),
        ("transactions", "x/t.csv", 1, day(0), 5),
        ("transactions", "y/t.csv", 1, day(-1), -3),
    ]
    stored = LoadedExport(
        read_published(spark, f"{paths[2]}/transactions"), TRANSACTION_EXPORT
    )
    assert collect_sorted_rows(stored.quarantine()) == [
        ("x/t.csv", "memo,1,2021-07-02,5", "field_count")
    ]

    write_file(tmp_path / "t" / "z", "t.csv", "account_id,Date,amount")
    with pytest.raises(ValueError, match=r"z/t.csv .* lacks the headings \['date'\]"):
        exports.import_ledger(spark, *paths)


def test_distinguishes_same_file_name_in_different_directories(spark, tmp_path):
    landing_dir = tmp_path / "in box"
    write_file(landing_dir / "d 1", "t+%.csv", HEADER, "1,2021-07-02,5", "junk")
    write_file(landing_dir / "d2", "t+%.csv", HEADER, "1,2021-07-02,-7", "junk")
    totals_df = exports.load_transactions_stream(spark, f"{landing_dir}/")
    assert collect_sorted_rows(totals_df) == [
        ("d 1/t+%.csv", 1, 1, 5, 0),
        ("d2/t+%.csv", 1, 1, 0, -7),
    ]
    accounts_dir = write_file(tmp_path / "accounts", "a.csv", ACCOUNT_EXPORT.header)
    rejects_df = exports.csv_file_rejects(spark, accounts_dir, str(landing_dir))
    assert collect_sorted_rows(rejects_df, "file_name", "line_no") == [
        ("d 1/t+%.csv", 3),
        ("d2/t+%.csv", 3),
    ]


def test_landing_files_are_loaded_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"

    def run_stream():
        totals_df = exports.load_transactions_stream(
            spark, str(landing_dir), output_dir=output_dir, files_per_batch=1
        )
        return collect_sorted_rows(totals_df)

    write_file(
        landing_dir,
        "a.csv",
        HEADER,
        "1,2021-07-02,5",
        "1,2021-07-02,5",
        "x,2021-07-02,9",
    )
    assert run_stream() == [("a.csv", 2, 1, 10, 0)]
    write_file(landing_dir, "b.csv", HEADER, "2,,-3")
    write_file(landing_dir, "c.csv", HEADER)
    os.utime(
        landing_dir / "b.csv", (1e9, 1e9)
    )  # Simulate a file copied in with a years-old mtime
    assert (
        run_stream() == run_stream() == [("a.csv", 2, 1, 10, 0), ("b.csv", 1, 0, 0, -3)]
    )

    stored = TransactionLoader(spark, output_dir).read()
    assert collect_sorted_rows(stored.table()) == [
        (1, day(0), 5),
        (1, day(0), 5),
        (2, None, -3),
    ]
    assert collect_sorted_rows(stored.quarantine()) == [
        ("a.csv", "x,2021-07-02,9", "bad_id")
    ]
