"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.llm.tables import SCHEMAS
from ebbcast.sources.tables import create_local_dataframe

# Names that could collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "key row salt salts rank count size block offset kept host rule verdict score ids fingerprint "
    "root digest spans payload stratum text_sha256 keep_id group_size n_words severity prior a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ ü ß \x1c\x85 İ ΟΔΟΣ 日本語 😀\x00",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random, space-separated words."""
    return " ".join(words(rng, n_words))


def split(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def make_corpus_df(
    spark: SparkSession, name: str, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a corpus DataFrame with the conflicting columns added. Rows may omit trailing fields."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    df = create_local_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), SCHEMAS[name]
    )
    extra_cols = (F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_cols).coalesce(n_partitions)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_corpus_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return sort_rows(connection.sql(query).fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
