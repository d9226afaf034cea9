"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbcast.sources import tables
from ebbcast.sources.tables import Ledger

UPDATE_DATE = date(2021, 7, 2)
_FIRST_RECEIVED_AT = datetime(2021, 7, 3, tzinfo=timezone.utc)


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(when: int | str | None) -> date | None:
    """Convert an ISO date string or a day offset from ``UPDATE_DATE`` to a date."""
    if isinstance(when, str):
        return date.fromisoformat(when)
    return None if when is None else UPDATE_DATE + timedelta(days=when)


def euros(amount: float | str | None) -> Decimal | None:
    """Convert a monetary amount to an exact decimal."""
    return None if amount is None else Decimal(str(amount))


def _timestamp_at_hour(number: int) -> datetime:
    return _FIRST_RECEIVED_AT + timedelta(hours=number)


# Maps each Spark SQL type to its Arrow type and a converter for the shorthand values used in tests.
_TYPES = {
    "bigint": (pa.int64(), lambda value: value),
    "string": (pa.string(), lambda value: value),
    "date": (pa.date32(), day),
    "timestamp": (pa.timestamp("us", "UTC"), _timestamp_at_hour),
    "decimal(18,2)": (pa.decimal128(18, 2), euros),
}


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples.

    Dates are converted with ``day``, timestamps from hour offsets and amounts with ``euros``.
    """
    columns = {}
    for index, field in enumerate(schema.split(", ")):
        name, sql_type = field.split()
        arrow_type, convert = _TYPES[sql_type]
        columns[name] = pa.array([convert(row[index]) for row in rows], arrow_type)
    return pa.table(columns)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, converting values as in ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ledger(
    spark: SparkSession, accounts: list[tuple], transactions: list[tuple]
) -> Ledger:
    """Build a ledger from (id, balance, update date) and (account, date, amount) tuples."""
    return Ledger(
        table(spark, tables.ACCOUNTS_SCHEMA, accounts),
        table(spark, tables.TRANSACTIONS_SCHEMA, transactions),
    )


def payload(
    balance: float | str, transactions: list[tuple], update_date: int | str = 0
) -> str:
    """Build a well-formed JSON request payload from (date, amount) tuples."""
    account = {"balance": balance, "update_date": str(day(update_date))}
    items = [
        {"date": str(day(when)), "amount": amount} for when, amount in transactions
    ]
    return json.dumps({"account": account, "transactions": items})


def make_requests_df(spark: SparkSession, payloads: list[str | None]) -> DataFrame:
    """Build a DataFrame of raw requests with sequential IDs starting at 0."""
    rows = [(number, 0, text) for number, text in enumerate(payloads)]
    return table(spark, tables.REQUESTS_SCHEMA, rows)


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            str(value) for value in row if not isinstance(value, (float, list))
        )

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_nonzero_values(row, columns) -> dict:
    """Return a row's nonzero values for the given columns, keyed by column name."""
    return {name: row[name] for name in columns if row[name] != 0}


def compute_r2(predictions_pdf: pd.DataFrame) -> float:
    """Compute the R-squared of the ``prediction`` column against ``true_outgoing``."""
    labels = predictions_pdf["true_outgoing"].astype(float)
    return 1 - ((predictions_pdf["prediction"] - labels) ** 2).mean() / labels.var(
        ddof=0
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        )
    return left == right


def _flat_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in arrow_table.schema
    ]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _flat_types(actual) == _flat_types(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(left, right), f"{left} != {right}"


def collect_executed_operators(df: DataFrame) -> list[str]:
    """Execute the DataFrame and describe each physical plan operator, including subqueries."""

    def visit(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return visit(node.plan())
        metric_name = (
            "shuffleRecordsWritten"
            if class_name == "ShuffleExchangeExec"
            else "numOutputRows"
        )
        metric = node.metrics().get(metric_name)
        n_rows = metric.get().value() if metric.isDefined() else None
        operators = [f"{node.simpleString(100)} rows={n_rows}"]
        for child_nodes in (node.children(), node.subqueries()):
            for index in range(child_nodes.size()):
                operators += visit(child_nodes.apply(index))
        return operators

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def find_ledger_scans(operators: list[str]) -> list[str]:
    """Return the file scan operators that read transactions."""
    return [op for op in operators if op.startswith("FileScan") and "txn_date#" in op]


def count_shuffled_rows(operators: list[str]) -> int:
    """Return the total number of shuffle records written by the given operators."""
    return sum(
        int(op.rpartition("rows=")[2]) for op in operators if op.startswith("Exchange")
    )
