"""Feature standardisation.

MLlib's scaler uses the sample standard deviation and operates on vectors. This one uses the
population standard deviation and keeps the features as named columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.models.moments import Moments
from ebbcast.rules import FEATURES


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the mean and scale of each feature."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, train_moments: Moments) -> Scaler:
        """Fit the scaler from the training set's moments. Constant features are only centred."""
        stddev = np.sqrt(np.diag(train_moments.covariance)[:-1])
        return cls(train_moments.mean[:-1], np.where(stddev > 0, stddev, 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its z-score."""
        return df.withColumns(
            {
                name: (F.col(name).cast("double") - mean) / scale
                for name, mean, scale in zip(
                    FEATURES, self.mean.tolist(), self.scale.tolist()
                )
            }
        )
