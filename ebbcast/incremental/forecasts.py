"""Persisted forecasts, recomputed for the accounts that appear in the feeds."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbcast.functions.money import TOTAL_TYPE
from ebbcast.incremental.features import FeatureStore
from ebbcast.models.serving import forecast_features
from ebbcast.rules import FEATURES
from ebbcast.sources.stored import KeyedTable
from ebbcast.sources.tables import Ledger

_STORE_SCHEMA = (
    f"account_id bigint, update_date date, period_start date, recent_outflow {TOTAL_TYPE}, "
    "outcome string, previous_amount double, predicted_amount double, "
    f"previous_inputs struct<window_end date, features array<{TOTAL_TYPE}>>"
)


class ForecastStore:
    """Each account's current forecast, alongside its baseline forecast from the initial ledger.

    ``outcome`` compares the model inputs of the two: ``kept``, ``updated`` or ``inserted``.
    """

    def __init__(
        self, spark: SparkSession, root: str, ledger: Ledger, model: Transformer
    ) -> None:
        self._model = model
        self._features = FeatureStore(spark, root, ledger)
        self._table = KeyedTable(
            spark, f"{root}/forecasts", _STORE_SCHEMA, ["account_id"]
        )
        if not self._table.version():
            baseline_cols = {
                "outcome": F.lit("kept"),
                "previous_amount": F.col("predicted_amount"),
                "previous_inputs": F.col("inputs"),
            }
            self._table.replace(
                self._forecast(self._features.read()).withColumns(baseline_cols)
            )

    def _forecast(self, features: DataFrame) -> DataFrame:
        inputs = F.struct("window_end", F.array(*FEATURES).alias("features"))
        with_inputs = features.withColumn("inputs", inputs)
        return forecast_features(self._model, with_inputs, "update_date", "inputs")

    def update(self, refreshes: DataFrame, feed: DataFrame) -> None:
        """Merge new snapshots and entries, and recompute forecasts for the affected accounts."""
        forecasts = self._forecast(self._features.update(refreshes, feed))
        stored = self._table.lookup(forecasts)
        baseline = stored.select("account_id", "previous_amount", "previous_inputs")
        outcome = (
            F.when(F.isnull("previous_inputs"), "inserted")
            .when(F.col("previous_inputs") == F.col("inputs"), "kept")
            .otherwise("updated")
        )
        with_baseline = forecasts.join(baseline, "account_id", "left")
        self._table.upsert(with_baseline.withColumn("outcome", outcome))

    def read(self) -> DataFrame:
        """Return all stored forecasts."""
        return self._table.read().drop("previous_inputs")
