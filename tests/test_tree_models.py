"""Tests for tree ensembles on synthetic data: training, hyperparameters and reproducibility."""

import json
import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbcast.models import dataset, trees
from ebbcast.models.dataset import SampleSet
from ebbcast.models.trees import TUNED_SETTINGS, BoostSettings
from ebbcast.rules import FEATURES, LABEL
from tests import bank
from tests.support import collect_sorted_rows

SMALL_BOOST_SETTINGS = BoostSettings(
    n_rounds=3, max_depth=2, feature_share=0.5, row_share=0.7
)


def test_max_leaves_limits_tree_depth():
    depths = [
        replace(TUNED_SETTINGS, max_leaves=leaves).depth for leaves in (2, 3, 4, 39, 64)
    ]
    assert depths == [1, 1, 2, 5, 6]
    assert replace(TUNED_SETTINGS, max_depth=2).depth == 2
    assert TUNED_SETTINGS.unapplied == {"max_depth": 10, "l1": 2.19, "l2": 3.18}


def test_boosting_step_scales_residual_correction_by_learning_rate(spark):
    strong_feature = F.col("id") % 2
    weak_feature = F.floor(F.col("id") / 2)
    features = {
        **dict.fromkeys(FEATURES, F.lit(0.0)),
        "inflow_1": strong_feature,
        "inflow_2": weak_feature,
    }
    keys = {
        "account_id": F.col("id"),
        "window_start": F.lit(0),
        "split": F.lit("train"),
    }
    samples = SampleSet(
        spark.range(4).withColumns(
            {**keys, **features, LABEL: 100 * strong_feature + 20 * weak_feature}
        )
    )
    stump_settings = BoostSettings(
        n_rounds=2, learning_rate=0.1, max_depth=1, min_leaf_samples=1
    )
    scored_df = trees.add_predictions(
        trees.fit_boosted_trees(samples.training_points, stump_settings), samples.rows
    )
    # The first stump leaves residuals of +/-10, and the second reduces them by 10%.
    assert [
        value for (value,) in collect_sorted_rows(scored_df, "prediction")
    ] == pytest.approx([9, 11, 109, 111])


def test_fit_is_independent_of_partitioning_and_held_out_labels(bank_samples):
    masked_label = F.when(F.col("split") == "train", F.col(LABEL)).otherwise(0)
    modified_samples = SampleSet(
        bank_samples.rows.repartition(5).withColumn(LABEL, masked_label)
    )
    expected_trees, actual_trees = (
        trees.fit_boosted_trees(
            samples.training_points, SMALL_BOOST_SETTINGS
        ).toDebugString.splitlines()[1:]
        for samples in (bank_samples, modified_samples)
    )
    assert expected_trees == actual_trees


def test_seeded_fit_is_independent_of_parallelism(spark, configure, monkeypatch):
    features = {name: F.hash("id", F.lit(name)) % 100 for name in FEATURES}
    keys = {
        "account_id": F.col("id"),
        "window_start": F.lit(0),
        "split": F.lit("train"),
    }
    label = features["outflow_6"] + F.hash("id") % 50

    def fit_and_predict(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        configure("spark.sql.shuffle.partitions", parallelism)
        df = spark.range(35_000, numPartitions=parallelism)
        samples = SampleSet(df.withColumns({**keys, **features, LABEL: label}))
        model = trees.fit_boosted_trees(
            samples.training_points, replace(SMALL_BOOST_SETTINGS, row_share=0.8)
        )
        scored_df = trees.add_predictions(model, samples.rows.filter("id < 200"))
        return [
            value for _, value in collect_sorted_rows(scored_df, "id", "prediction")
        ]

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(4))


def test_training_partitions_grow_in_size_before_count(spark):
    features = {name: F.hash("id", F.lit(name)) % 100 for name in FEATURES}
    keys = {
        "account_id": F.col("id"),
        "window_start": F.lit(0),
        "split": F.lit("train"),
    }
    samples = SampleSet(
        spark.range(200_000).withColumns({**keys, **features, LABEL: F.col("id")})
    )
    training_df = samples.training_points
    assert training_df.rdd.getNumPartitions() == 12
    assert tuple(training_df.agg(F.count("*"), F.count_distinct("label")).first()) == (
        200_000,
        200_000,
    )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"),
    [(1, 1), (35_000, 4), (6_000_000, 12), (6_000_001, 24), (10**9, 2004)],
)
def test_training_partition_count_grows_in_full_task_waves(n_rows, n_tasks):
    assert dataset.get_num_training_partitions(n_rows) == n_tasks
