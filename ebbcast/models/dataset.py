"""The samples for one experiment, computed once and shared by all its model fits."""

from __future__ import annotations

import math
from collections.abc import Container
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.models.moments import Moments, compute_moments_by_key
from ebbcast.models.scaling import Scaler
from ebbcast.operators.samples import SAMPLE_KEYS, training_data, filter_known_balance
from ebbcast.rules import FEATURES, LABEL, TEST_SIZE, WINDOW_BUCKETS
from ebbcast.sources.tables import Ledger
from ebbcast.sources.workspace import materialise

# Tree training runs one job per level, in which every task sends a full histogram for each node
# regardless of its row count. Tasks are therefore added in waves of this size, filling one wave
# before adding another. Do not derive this from the core count: random sampling depends on it.
FIT_TASKS_SETTING = "spark.ebbcast.fitTasks"
DEFAULT_FIT_TASKS = 12
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 500_000


class EmptySplitError(ValueError):
    """Raised when the ledger produces no samples for a required split."""


def require_splits(available: Container[str], *required: str) -> None:
    """Raise ``EmptySplitError`` if any required split is missing from ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise EmptySplitError(
            f"Empty split: {', '.join(missing)}. To fill all three, eligible accounts with a "
            f"balance must span at least {WINDOW_BUCKETS} + 2 * test_size buckets."
        )


def compute_train_val_moments(ledger: Ledger) -> tuple[Moments, Moments | None]:
    """Compute train and validation moments for linear models in one pass, persisting no samples."""
    samples = filter_known_balance(training_data(*ledger))
    moments = compute_moments_by_key(samples.filter(F.col("split") != "test"), "split")
    require_splits(moments, "train")
    return moments["train"], moments.get("val")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the 13 features as the vector column ``features``."""
    assembler = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df)


def to_labelled_points(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert samples to the ``features`` and ``label`` columns that MLlib expects."""
    label = F.col(LABEL).cast("double").alias("label")
    return with_feature_vector(samples).select(*passthrough_cols, "features", label)


def get_num_training_partitions(
    n_rows: int, tasks_per_wave: int = DEFAULT_FIT_TASKS
) -> int:
    """Return the partition count: a multiple of ``tasks_per_wave``, except for small datasets."""
    n_waves = math.ceil(n_rows / (tasks_per_wave * _MAX_ROWS_PER_TASK))
    return min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), n_waves * tasks_per_wave)


class SampleSet:
    """Labelled samples with a known balance, materialised once on first use."""

    def __init__(self, samples: DataFrame) -> None:
        self._samples = filter_known_balance(samples)

    @classmethod
    def from_ledger(cls, ledger: Ledger, test_size: int = TEST_SIZE) -> SampleSet:
        """Build a sample set from a raw ledger."""
        return cls(training_data(*ledger, test_size))

    @cached_property
    def rows(self) -> DataFrame:
        """The samples from all splits, with features cast to double as the models expect."""
        feature_cols = {name: F.col(name).cast("double") for name in FEATURES}
        return materialise(self._samples.withColumns(feature_cols))

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of samples in each non-empty split."""
        return dict(self.rows.groupBy("split").count().collect())

    def require(self, *names: str) -> None:
        """Raise ``EmptySplitError`` if any of the named splits is empty."""
        require_splits(self.sizes, *names)

    def split(self, name: str) -> DataFrame:
        """Return the samples in the named split."""
        return self.rows.filter(F.col("split") == name)

    @cached_property
    def training_points(self) -> DataFrame:
        """The train split as labelled points, partitioned and sorted for tree training."""
        return self._laid_out(self.split("train"))

    def scaled_training_points(self, scaler: Scaler) -> DataFrame:
        """Return the training points with standardised features."""
        return self._laid_out(scaler.transform(self.split("train")))

    def _laid_out(self, train: DataFrame) -> DataFrame:
        """Repartition and sort by sample key for deterministic partitioning and row order.

        Random sampling during training depends on both, so this makes a seed reproduce the same
        model regardless of the ledger's file layout or the number of cores.
        """
        self.require("train")
        tasks_per_wave = int(
            train.sparkSession.conf.get(FIT_TASKS_SETTING, str(DEFAULT_FIT_TASKS))
        )
        n_partitions = get_num_training_partitions(self.sizes["train"], tasks_per_wave)
        points = to_labelled_points(train, *SAMPLE_KEYS).repartition(
            n_partitions, *SAMPLE_KEYS
        )
        return materialise(points.sortWithinPartitions(*SAMPLE_KEYS).drop(*SAMPLE_KEYS))
