"""Tree ensembles, fitted by MLlib on all training samples."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.models.dataset import with_feature_vector
from ebbcast.rules import SEED
from ebbcast.sources.workspace import ensure_shared_dir

logger = logging.getLogger(__name__)

# Default ensemble size. Each extra level of forest depth doubles the data shuffled per pass.
N_TREES = 100
FOREST_DEPTH = 5

# Split candidates are quantiles, and most of the squared error comes from the largest few percent
# of flows. MLlib's default of 32 bins is too coarse to separate those.
_BOOSTING_BINS = 255
_FOREST_BINS = 96


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for gradient-boosted trees.

    ``feature_share`` is the fraction of features sampled per node, and ``row_share`` the fraction
    of rows sampled per tree. ``l1`` and ``l2`` regularise leaf values, which MLlib doesn't support.
    """

    n_rounds: int = N_TREES
    learning_rate: float = 0.1
    max_depth: int = 3
    max_leaves: int = 31
    min_leaf_samples: int = 20
    feature_share: float = 1.0
    row_share: float = 1.0
    l1: float | None = None
    l2: float | None = None

    @property
    def depth(self) -> int:
        """The effective tree depth. MLlib grows trees level-wise, so ``max_leaves`` caps it too."""
        return min(self.max_depth, self.max_leaves.bit_length() - 1)

    @property
    def unapplied(self) -> dict[str, float]:
        """The hyperparameters that are set but have no effect on training."""
        ignored_max_depth = self.max_depth if self.depth < self.max_depth else None
        ignored_params = {"max_depth": ignored_max_depth, "l1": self.l1, "l2": self.l2}
        return {name: value for name, value in ignored_params.items() if value}

    def limited_to(self, max_rounds: int | None) -> BoostSettings:
        """Return a copy with ``n_rounds`` capped at ``max_rounds``, if set."""
        return replace(self, n_rounds=min(self.n_rounds, max_rounds or self.n_rounds))

    def to_json(self) -> str:
        """Serialise the settings to JSON, including the effective ``depth``."""
        return json.dumps({**asdict(self), "depth": self.depth})


# Best hyperparameters from a previous full search, for retraining without tuning again.
TUNED_SETTINGS = BoostSettings(
    n_rounds=2000,
    learning_rate=0.014,
    max_depth=10,
    max_leaves=39,
    min_leaf_samples=116,
    feature_share=0.4,
    row_share=0.8,
    l1=2.19,
    l2=3.18,
)

# Few rounds at a high learning rate, to train a usable model in seconds.
QUICK_SETTINGS = BoostSettings(n_rounds=25, learning_rate=0.25, min_leaf_samples=50)


def fit_boosted_trees(
    train_df: DataFrame, settings: BoostSettings, seed: int = SEED
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared-error loss. The first tree has no shrinkage."""
    if settings.unapplied:
        logger.warning(
            "Growing to depth %d. Not applied: %s", settings.depth, settings.unapplied
        )
    # MLlib only truncates the growing lineage if a checkpoint directory is set.
    ensure_shared_dir(train_df.sparkSession)
    return GBTRegressor(
        maxIter=settings.n_rounds,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_samples,
        featureSubsetStrategy=str(float(settings.feature_share)),
        subsamplingRate=settings.row_share,
        maxBins=_BOOSTING_BINS,
        seed=seed,
    ).fit(train_df)


def fit_random_forest(
    train_df: DataFrame,
    n_trees: int = N_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> RandomForestRegressionModel:
    """Fit a random forest on bootstrap samples, considering all features at every node."""
    return RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        bootstrap=True,
        featureSubsetStrategy="all",
        maxBins=_FOREST_BINS,
        seed=seed,
    ).fit(train_df)


def add_predictions(
    model: Transformer, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add predictions without clamping their sign; null where ``initial_balance`` is null."""
    scored = model.transform(with_feature_vector(df), {model.predictionCol: output_col})
    masked_prediction = F.when(F.isnotnull("initial_balance"), F.col(output_col))
    return scored.withColumn(output_col, masked_prediction).drop("features")
