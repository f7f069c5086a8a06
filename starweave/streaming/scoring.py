"""Streaming inference and error monitoring with a pretrained, read-only model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, to_date
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.errors import residual
from starweave.operators.fallbacks import request_route
from starweave.operators.hybrid import HybridModel
from starweave.operators.neighbors import NeighborModel
from starweave.operators.ratings import dedupe_events
from starweave.schema import REQUESTS_SCHEMA
from starweave.sources.store import StoredTable
from starweave.streaming.batches import process_batches


class RequestScorer:
    """Scores each request that has both ids and writes it to ``answers`` exactly once."""

    def __init__(
        self, spark: SparkSession, folder: str, model: NeighborModel | HybridModel
    ):
        self.folder = folder
        self.model = model
        self.answers = StoredTable(
            spark, f"{folder}/answers", f"{REQUESTS_SCHEMA}, {model.ANSWER}"
        )

    def follow(
        self, requests: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Score each micro-batch and append the predictions."""
        return [
            process_batches(
                requests, self._answer, f"{self.folder}/checkpoints", interval
            )
        ]

    def _answer(self, requests: DataFrame, batch_label: str) -> None:
        self.answers.append(self.model.answer(requests), batch_label)


class ErrorMonitor:
    """Predicts each incoming rating and aggregates the errors by day to monitor model drift."""

    SUMS = ["n_events", "n_cold", "squared_error", "absolute_error"]

    def __init__(self, spark: SparkSession, folder: str, model: NeighborModel):
        self.folder = folder
        self.model = model
        self.table = StoredTable(
            spark,
            f"{folder}/days",
            "received_day date, n_events bigint, n_cold bigint, "
            "squared_error double, absolute_error double",
            ["received_day"],
        )

    def follow(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Deduplicate valid events and aggregate their errors by the day they were received."""
        deduped = dedupe_events(events)
        return [
            process_batches(
                deduped, self._tally, f"{self.folder}/checkpoints", interval
            )
        ]

    def daily_errors(self) -> DataFrame:
        """Return daily ``n_events``, ``n_cold`` (events with unknown ids), ``rmse`` and ``mae``."""
        return self.table.read().select(
            "received_day",
            "n_events",
            "n_cold",
            sqrt(col("squared_error") / col("n_events")).alias("rmse"),
            (col("absolute_error") / col("n_events")).alias("mae"),
        )

    def _tally(self, events: DataFrame, batch_label: str) -> None:
        errors = self.model.predict(events).select(
            to_date("received_at").alias("received_day"),
            lit(1).alias("n_events"),
            (request_route() != "warm").cast("int").alias("n_cold"),
            (residual("prediction") ** 2).alias("squared_error"),
            F.abs(residual("prediction")).alias("absolute_error"),
        )
        by_day = errors.unionByName(self.table.read()).groupBy("received_day")
        self.table.upsert(
            by_day.agg(*(F.sum(name).alias(name) for name in self.SUMS)), batch_label
        )
