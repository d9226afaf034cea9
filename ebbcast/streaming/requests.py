"""The streaming forecast service: responses to requests, and request counts by outcome."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbcast.functions.periods import to_utc_date
from ebbcast.models.serving import answer_requests
from ebbcast.operators.requests import validate_requests
from ebbcast.sources.messages import RESPONSE_OPTIONS, read_responses
from ebbcast.sources.stored import KeyedTable
from ebbcast.streaming import runner


class ForecastService:
    """Appends one JSON response per request to ``<root>/responses``.

    Spark's file sink logs committed files, so a restart neither loses nor duplicates a response.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._responses = f"{root}/responses"

    def start(
        self, model: Transformer, requests: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start serving the request stream. The query is stateless and needs no shuffle."""
        writer = answer_requests(model, requests).writeStream.format("json")
        writer = writer.options(path=self._responses, **RESPONSE_OPTIONS)
        return runner.start(writer, self._root, interval)

    def read(self) -> DataFrame:
        """Read all responses written so far."""
        return read_responses(self._spark, self._responses)


class RequestOutcomes:
    """Stored counts of requests per UTC day of receipt and outcome."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = "received_day date, outcome string, n_requests bigint"
        self._table = KeyedTable(
            spark, f"{root}/counts", schema, ["received_day", "outcome"]
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start counting requests.

        The state holds five counts per day; each micro-batch upserts the counts that changed.
        """
        counts = (
            validate_requests(requests)
            .groupBy(
                to_utc_date("received_at").alias("received_day"),
                F.coalesce("error", F.lit("ok")).alias("outcome"),
            )
            .agg(F.count("*").alias("n_requests"))
        )
        return runner.start_foreach_batch(
            counts, self._table.upsert, self._root, interval
        )

    def read(self) -> DataFrame:
        """Read the stored counts."""
        return self._table.read()
