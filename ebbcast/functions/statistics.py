"""Ratios and dispersion measures that return null or exactly 0 on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an integer percentage, rounded down."""
    return F.floor(safe_divide(numerator, denominator) * 100).cast("int")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded half-even to one decimal place."""
    return F.bround(safe_divide(numerator * 100, denominator), 1)


def variance(value: Column) -> Column:
    """Aggregate: return the population variance, exactly 0 for constant input.

    Merging partial variances leaves floating-point error, which would look like real variance and
    inflate any ratio that divides by it.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def deviation(value: Column) -> Column:
    """Aggregate: return the population standard deviation, exactly 0 for constant input."""
    return F.sqrt(variance(value))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    return F.try_divide(F.covar_pop(left, right), deviation(left) * deviation(right))


def root_mean_square(value: Column) -> Column:
    """Aggregate: return the root mean square (RMS)."""
    return F.sqrt(F.avg(value * value))
