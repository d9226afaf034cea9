"""Jobs that ingest another bank's CSV exports.

Exports are read either from tables of raw lines in a data directory or from directories of CSVs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators.profile import profile_ledger
from ebbcast.operators.samples import training_data
from ebbcast.operators.snapshots import deduplicate_accounts
from ebbcast.rules import TEST_SIZE
from ebbcast.sources.csv_exports import (
    ACCOUNT_EXPORT,
    TRANSACTION_EXPORT,
    ExportSchema,
    LoadedExport,
    load_export,
    read_headed_lines,
    read_lines,
    rejected_file_lines,
    rejected_lines,
)
from ebbcast.sources.stored import publish, publish_ledger
from ebbcast.sources.tables import Ledger, read_table
from ebbcast.sources.workspace import resolve_output_dir
from ebbcast.streaming.exports import load_transactions
from ebbcast.streaming.inputs import stream_lines


def load_accounts_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid account lines into a typed table and quarantine malformed ones."""
    lines = read_table(spark, data_dir, "account_csv_lines")
    return load_export(
        lines, ACCOUNT_EXPORT, resolve_output_dir(spark, output_dir, "accounts")
    ).table()


def load_transactions_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid transaction lines, including duplicates, and quarantine malformed ones."""
    lines = read_table(spark, data_dir, "transaction_csv_lines")
    target_dir = resolve_output_dir(spark, output_dir, "transactions")
    return load_export(lines, TRANSACTION_EXPORT, target_dir).table()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected line with its location and reason, so the sender can correct it."""
    account_lines = read_table(spark, data_dir, "account_csv_lines")
    transaction_lines = read_table(spark, data_dir, "transaction_csv_lines")
    return rejected_lines(account_lines, ACCOUNT_EXPORT).unionByName(
        rejected_lines(transaction_lines, TRANSACTION_EXPORT)
    )


def csv_file_rejects(
    spark: SparkSession, accounts_csv: str, transactions_csv: str
) -> DataFrame:
    """List rejected lines as in ``csv_rejects``, reading from two CSV files or directories."""
    return rejected_file_lines(spark, accounts_csv, ACCOUNT_EXPORT).unionByName(
        rejected_file_lines(spark, transactions_csv, TRANSACTION_EXPORT)
    )


def _load_ledger_exports(
    reader: Callable[[str, ExportSchema], DataFrame],
    accounts_path: str,
    transactions_path: str,
    output_dir: str,
) -> list[LoadedExport]:
    sources = ((accounts_path, ACCOUNT_EXPORT), (transactions_path, TRANSACTION_EXPORT))
    inputs = [(reader(path, schema), schema) for path, schema in sources]
    return [
        load_export(lines, schema, f"{output_dir}/{schema.kind}")
        for lines, schema in inputs
    ]


def _as_ledger(accounts: LoadedExport, transactions: LoadedExport) -> Ledger:
    return Ledger(deduplicate_accounts(accounts.table()), transactions.table())


def import_ledger_by_heading(
    spark: SparkSession, accounts_csv: str, transactions_csv: str, output_dir: str
) -> DataFrame:
    """Load CSV files, matching columns by header, and return valid records with their source file.

    Writes the typed ``accounts`` and ``transactions`` tables and their quarantined lines to
    ``output_dir``. A rerun overwrites both. The job fails if a file is missing a required header.
    """
    exports = _load_ledger_exports(
        partial(read_headed_lines, spark), accounts_csv, transactions_csv, output_dir
    )
    return reduce(DataFrame.union, (export.records() for export in exports))


def import_ledger(
    spark: SparkSession, accounts_csv: str, transactions_csv: str, output_dir: str
) -> DataFrame:
    """Import two CSV files or directories into a data directory, and profile the ledger.

    Files are loaded as in ``import_ledger_by_heading``. ``output_dir`` can then be used as the
    input to any ledger job.
    """
    exports = _load_ledger_exports(
        partial(read_headed_lines, spark), accounts_csv, transactions_csv, output_dir
    )
    return profile_ledger(*publish_ledger(_as_ledger(*exports), output_dir))


def training_data_from_csv(
    spark: SparkSession,
    accounts_dir: str,
    transactions_dir: str,
    output_dir: str,
    *,
    test_size: int = TEST_SIZE,
) -> DataFrame:
    """Build and write train, validation and test samples from two directories of CSV files.

    Writes ``accounts`` and ``transactions``, each with its quarantined lines, and ``samples``
    partitioned by split to ``output_dir``. A rerun overwrites all three.
    """
    paths = (accounts_dir, transactions_dir, output_dir)
    exports = _load_ledger_exports(lambda path, _: read_lines(spark, path), *paths)
    samples = training_data(*_as_ledger(*exports), test_size)
    return publish(samples, f"{output_dir}/samples", "split")


def load_transactions_stream(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each transaction CSV file once on arrival, and return control totals per file."""
    lines = stream_lines(spark, landing_dir, files_per_batch)
    return load_transactions(
        lines, resolve_output_dir(spark, output_dir, "landed"), interval
    )
