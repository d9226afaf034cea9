"""Model diagnostics: feature statistics, error analysis and feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbcast.functions.money import coalesce_zero
from ebbcast.functions.periods import period_index
from ebbcast.functions.statistics import (
    correlation,
    deviation,
    safe_divide,
    root_mean_square,
)
from ebbcast.models.dataset import require_splits
from ebbcast.models.metrics import mean_of_six
from ebbcast.operators.feed import deduplicate_entries
from ebbcast.operators.flows import daily_flows
from ebbcast.rules import FEATURES, INFLOWS, LABEL, OUTFLOWS
from ebbcast.sources.tables import create_local_dataframe

_TRAIN_STATS_SCHEMA = (
    "feature string, train_mean double, train_deviation double, "
    "train_min decimal(28,2), train_max decimal(28,2)"
)


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def feature_summary(samples: DataFrame) -> DataFrame:
    """Compute summary statistics, sparsity and label correlation for each split and column."""
    unpivoted = samples.withColumn("label", _as_double(LABEL)).unpivot(
        ["split", "label"], [*FEATURES, LABEL], "column_name", "value"
    )
    double_value = F.col("number")
    return (
        unpivoted.withColumn("number", _as_double("value"))
        .groupBy("split", "column_name")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg(double_value).alias("mean_value"),
            deviation(double_value).alias("deviation"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            safe_divide(F.count_if(double_value == 0), F.count("*")).alias(
                "zero_share"
            ),
            correlation(double_value, F.col("label")).alias("label_correlation"),
        )
    )


def feature_drift(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare each request feature with its training mean, standard deviation and range."""
    double_value = _as_double("value")
    value = F.col("value")
    stats_rows = (
        train.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            F.avg(double_value).alias("train_mean"),
            deviation(double_value).alias("train_deviation"),
            F.min(value).alias("train_min"),
            F.max(value).alias("train_max"),
        )
        .collect()
    )
    require_splits(["train"] if stats_rows else [], "train")
    # One row per feature, so it is always small enough to broadcast.
    train_stats = create_local_dataframe(
        train.sparkSession, (row.asDict() for row in stats_rows), _TRAIN_STATS_SCHEMA
    )
    request_stats = (
        requests.unpivot([], list(FEATURES), "feature", "value")
        .join(F.broadcast(train_stats), "feature")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(double_value).alias("request_mean"),
            deviation(double_value).alias("request_deviation"),
            F.count_if(~value.between(F.col("train_min"), F.col("train_max"))).alias(
                "n_outside"
            ),
        )
    )
    shift = safe_divide(
        F.col("request_mean") - F.col("train_mean"), F.col("train_deviation")
    )
    return (
        train_stats.join(request_stats, "feature", "left")
        .fillna(0, ["n_requests", "n_outside"])
        .select(
            "feature",
            "train_mean",
            "train_deviation",
            "n_requests",
            "request_mean",
            "request_deviation",
            shift.alias("mean_shift"),
            "n_outside",
        )
    )


def errors_by_activity(predictions: DataFrame) -> DataFrame:
    """Compute model and naive baseline errors, grouped by the number of active input buckets."""
    active_buckets = sum(
        ((F.col(inflow) != 0) | (F.col(outflow) != 0)).cast("int")
        for inflow, outflow in zip(INFLOWS, OUTFLOWS)
    )
    label = _as_double(LABEL)
    error = F.col("prediction") - label
    metrics = predictions.groupBy(active_buckets.alias("active_buckets")).agg(
        F.count("*").alias("n_samples"),
        F.avg(label).alias("mean_label"),
        root_mean_square(mean_of_six() - label).alias("baseline_rmse"),
        root_mean_square(error).alias("model_rmse"),
        F.avg(error).alias("model_bias"),
        F.sum(error * error).alias("squared_error"),
    )
    # The unpartitioned window is safe because there are at most seven groups.
    share = safe_divide(
        F.col("squared_error"), F.sum("squared_error").over(Window.partitionBy())
    )
    return metrics.withColumn("error_share", share).drop("squared_error")


def forecast_vs_actual(forecasts: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each forecast with the actual debits in the feed for its 30-day period."""
    debits = daily_flows(deduplicate_entries(feed.filter(F.col("amount") < 0)))
    in_period = period_index("txn_date", "period_start") == 0
    actual = coalesce_zero(F.sum(F.when(in_period, F.col("outflow"))))
    return (
        forecasts.filter(F.isnotnull("predicted_amount"))
        .join(debits, "account_id", "left")
        .groupBy("account_id", "period_start", "predicted_amount")
        .agg(
            actual.alias("actual_outflow"),
            F.sum(F.when(in_period, F.col("n_transactions")).otherwise(0)).alias(
                "n_debits"
            ),
        )
        .withColumn(
            "forecast_error", F.col("predicted_amount") - _as_double("actual_outflow")
        )
    )
