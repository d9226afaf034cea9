"""Means and covariances of the features and the label.

These are sufficient statistics for fitting and evaluating a linear model, so a single aggregation
over the samples supports any number of linear fits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ebbcast.rules import FEATURES, LABEL

_COLUMNS = (*FEATURES, LABEL)


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariances of a set of samples. The label is the last column."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def label_variance(self) -> float:
        """The population variance of the label."""
        return float(self.covariance[-1, -1])

    def __add__(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of samples."""
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(count, self.mean + weight * delta, within + between)


def _from_matrix_rows(rows: Sequence[Row]) -> Moments:
    # Use exact values for constant columns so floating-point error is not mistaken for variance.
    has_variance = np.array([row.lowest != row.highest for row in rows])
    mean = np.where(
        has_variance, [row.mean for row in rows], [row.lowest for row in rows]
    )
    covariance = np.array([row.covariances for row in rows]) * np.outer(
        has_variance, has_variance
    )
    return Moments(rows[0].n_samples, mean, (covariance + covariance.T) / 2)


def compute_moments_by_key(samples: DataFrame, key: str) -> dict[Any, Moments]:
    """Compute moments grouped by ``key``, which must be a low-cardinality column such as the split.

    Each row of the covariance matrix is aggregated as a separate group. All 105 covariances in one
    group would be too wide for whole-stage code generation.
    """
    numeric_df = samples.select(key, *(F.col(name).cast("double") for name in _COLUMNS))
    matrix_rows = (
        numeric_df.select("*", F.posexplode(F.array(*_COLUMNS)).alias("place", "value"))
        .groupBy(key, "place")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("value").alias("mean"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.array(*(F.covar_pop("value", name) for name in _COLUMNS)).alias(
                "covariances"
            ),
        )
    )
    rows_by_key = defaultdict(list)
    for row in sorted(matrix_rows.collect(), key=lambda row: row.place):
        rows_by_key[row[key]].append(row)
    return {value: _from_matrix_rows(rows) for value, rows in rows_by_key.items()}
