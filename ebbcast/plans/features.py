"""Jobs that build account features for forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.operators.features import (
    FEATURE_ROW,
    own_grid_features,
    scope_skew,
    shared_grid_features,
)
from ebbcast.sources.tables import read_ledger


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's latest features on its own grid, as computed at serving time."""
    return own_grid_features(*read_ledger(spark, data_dir)).select(*FEATURE_ROW)


def inference_features_shared_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all accounts' features over the same six buckets, so their forecasts can be summed."""
    return shared_grid_features(*read_ledger(spark, data_dir)).select(*FEATURE_ROW)


def feature_scope_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose features have training-serving skew."""
    return scope_skew(*read_ledger(spark, data_dir))
