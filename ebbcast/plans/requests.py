"""Jobs that parse, validate and profile the JSON requests sent to the forecast service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbcast.models.diagnostics import feature_drift
from ebbcast.operators import requests
from ebbcast.operators.samples import split_samples, training_data, filter_known_balance
from ebbcast.sources import messages
from ebbcast.sources.stored import publish_ledger
from ebbcast.sources.tables import read_ledger, read_table
from ebbcast.sources.workspace import materialise, resolve_output_dir


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests").select(
        "request_id", "payload"
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into a typed account and transaction list, or flag it as malformed."""
    return messages.parse_requests(_read_raw_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first validation error, if any, and the day counts checked."""
    validated_df = requests.validate_requests(_read_raw_requests(spark, data_dir))
    return validated_df.select("request_id", "error", "history_days", "quiet_days")


def flatten_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Explode valid requests into one row per transaction.

    Also writes a ledger with one account per request to ``output_dir``, so that any ledger job can
    run on the service's traffic by using it as its ``data_dir``.
    """
    valid_df = materialise(requests.valid_requests(_read_raw_requests(spark, data_dir)))
    publish_ledger(
        requests.as_ledger(valid_df),
        resolve_output_dir(spark, output_dir, "request-ledger"),
    )
    return requests.flatten(valid_df)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 model input features for each valid request."""
    return requests.request_features(_read_raw_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the train split and requests to indicate when to retrain."""
    samples_df = filter_known_balance(training_data(*read_ledger(spark, data_dir)))
    return feature_drift(
        split_samples(samples_df)["train"], request_features(spark, data_dir)
    )
