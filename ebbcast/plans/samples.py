"""Jobs that build and summarise the labelled training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.models import diagnostics
from ebbcast.models.dataset import SampleSet, require_splits
from ebbcast.models.metrics import baseline_metrics
from ebbcast.models.moments import compute_moments_by_key
from ebbcast.models.scaling import Scaler
from ebbcast.operators import samples
from ebbcast.operators.timelines import eligible_timelines, fill_buckets
from ebbcast.rules import TEST_SIZE
from ebbcast.sources.stored import publish
from ebbcast.sources.tables import read_ledger
from ebbcast.sources.workspace import resolve_output_dir


def _all_samples(spark: SparkSession, data_dir: str, test_size: int) -> DataFrame:
    return samples.training_data(*read_ledger(spark, data_dir), test_size)


def _usable_samples(spark: SparkSession, data_dir: str, test_size: int) -> DataFrame:
    return samples.filter_known_balance(_all_samples(spark, data_dir, test_size))


def training_data(
    spark: SparkSession,
    data_dir: str,
    *,
    test_size: int = TEST_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write labelled samples, partitioned by split so each can be read separately."""
    samples_df = _all_samples(spark, data_dir, test_size)
    return publish(
        samples_df, resolve_output_dir(spark, output_dir, "samples"), "split"
    )


def sliding_samples(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Return all sliding windows per eligible account, including inactive ones training drops."""
    buckets_df = fill_buckets(eligible_timelines(*read_ledger(spark, data_dir)))
    return samples.sliding_windows(buckets_df, test_size)


def temporal_split(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Return each window's dates, split and number of accounts contributing a sample."""
    return samples.training_calendar(
        eligible_timelines(*read_ledger(spark, data_dir)), test_size
    )


def split_summary(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Count the samples in train, val and test to check that each split is large enough."""
    return samples.split_summary(_all_samples(spark, data_dir, test_size))


def features_and_label(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Return each sample as an array of 13 features and a label, for use outside MLlib."""
    return samples.features_and_label(_usable_samples(spark, data_dir, test_size))


def scale_features(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Standardise all samples using only train split statistics to avoid data leakage."""
    sample_set = SampleSet(_all_samples(spark, data_dir, test_size))
    moments = compute_moments_by_key(sample_set.split("train"), "split")
    require_splits(moments, "train")
    return Scaler.fit(moments["train"]).transform(sample_set.rows)


def feature_summary(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Compute feature and label statistics per split, which also reveal drift over time."""
    return diagnostics.feature_summary(_usable_samples(spark, data_dir, test_size))


def regression_metrics(
    spark: SparkSession, data_dir: str, *, test_size: int = TEST_SIZE
) -> DataFrame:
    """Evaluate two naive baselines: the last bucket's outflow and the six-bucket mean outflow."""
    return baseline_metrics(_usable_samples(spark, data_dir, test_size))
