"""Date expressions for 30-day periods.

Periods are indexed from an anchor date. Period 0 starts on the anchor and period -1 ends the day
before it. A row's period can therefore be derived from its own date, without scanning other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.rules import BUCKET_DAYS

_SECONDS_PER_DAY = 86_400


def period_index(date: Column | str, anchor: Column | str) -> Column:
    """Return the date's period index, floored so that it is negative before the anchor."""
    return F.floor(F.datediff(date, anchor) / BUCKET_DAYS).cast("int")


def period_start(period: Column, anchor: Column | str) -> Column:
    """Return the first day of the period."""
    return F.date_add(anchor, period * BUCKET_DAYS)


def period_end(period: Column, anchor: Column | str) -> Column:
    """Return the period's exclusive end date, which labels its bucket."""
    return period_start(period + 1, anchor)


def compute_date_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate a date aggregate and return a literal that later scans can filter on."""
    return F.lit(df.agg(agg_expr.cast("string")).first()[0]).cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
