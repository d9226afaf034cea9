"""Column expressions for text and URLs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def coalesce_empty(col_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url_col: str) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(coalesce_empty(url_col), _HOST_AND_PATH, 1))


def extract_path(url_col: str) -> Column:
    """Extract the URL path, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(coalesce_empty(url_col), _HOST_AND_PATH, 2)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
