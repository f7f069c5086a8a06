"""Streaming tables maintained incrementally from the rating feed.

Arbitrarily late events are accepted, so there is no watermark: Spark's state store retains every
event id and running aggregate, and each micro-batch upserts only the changed rows. Each job stores
its tables and checkpoints under one ``folder`` and resumes from there on restart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.validity import is_valid_rating
from starweave.operators.ratings import EVENT_ORDER, dedupe_events
from starweave.schema import FEED_SCHEMA, PAIR_KEYS, SIDES
from starweave.sources.store import StoredTable
from starweave.streaming.batches import process_batches

# An event is late if received_at exceeds rated_at by more than this threshold.
LATENESS_THRESHOLD_HOURS = 168


class CurrentRatings:
    """Maintains the latest rating, by event time, for each user-business pair."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/ratings",
            "user_id string, business_id string, event_id bigint, stars double, n_events bigint",
            PAIR_KEYS,
        )
        self.rejected = StoredTable(spark, f"{folder}/rejected", FEED_SCHEMA)

    def follow(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Upsert valid events and quarantine those with missing ids or null or non-finite stars."""
        latest_ratings = (
            dedupe_events(events)
            .groupBy(*PAIR_KEYS)
            .agg(
                F.max(struct(*EVENT_ORDER, "stars")).alias("winner"),
                count("*").alias("n_events"),
            )
            .select(*PAIR_KEYS, "winner.event_id", "winner.stars", "n_events")
        )
        invalid = events.filter(~is_valid_rating()).dropDuplicates(["event_id"])
        checkpoint_dir = f"{self.folder}/checkpoints"
        return [
            process_batches(
                latest_ratings, self.table.upsert, f"{checkpoint_dir}/ratings", interval
            ),
            process_batches(
                invalid, self.rejected.append, f"{checkpoint_dir}/rejected", interval
            ),
        ]


class DailyRatings:
    """Maintains daily rating counts and means per business, counting late events separately."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/days",
            "business_id string, rated_day date, "
            "n_ratings bigint, mean_stars double, n_late bigint",
            ["business_id", "rated_day"],
        )
        self.late_events = StoredTable(spark, f"{folder}/late_events", FEED_SCHEMA)

    def follow(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Aggregate valid, timestamped events by day and append late ones to ``late_events``."""
        timestamped = events.filter(col("rated_at").isNotNull())
        daily_stats = (
            dedupe_events(timestamped)
            .groupBy("business_id", to_date("rated_at").alias("rated_day"))
            .agg(
                count_if(~_is_late()).alias("n_ratings"),
                avg(when(~_is_late(), col("stars"))).alias("mean_stars"),
                count_if(_is_late()).alias("n_late"),
            )
        )
        late = dedupe_events(timestamped.filter(_is_late()))
        checkpoint_dir = f"{self.folder}/checkpoints"
        return [
            process_batches(
                daily_stats, self.table.upsert, f"{checkpoint_dir}/days", interval
            ),
            process_batches(
                late, self.late_events.append, f"{checkpoint_dir}/late_events", interval
            ),
        ]


def _is_late() -> Column:
    return col("received_at") > col("rated_at") + expr(
        f"INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS"
    )


class RatingMeans:
    """User and business fallback means; ``n_new`` of the ``n_ratings`` came from the stream."""

    KEYS = ["kind", "id"]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(
            spark,
            f"{folder}/means",
            "kind string, id string, n_new bigint, n_ratings bigint, mean_stars double, "
            "starting_total double",
            self.KEYS,
        )

    def prepare(self, ratings: DataFrame) -> None:
        """Initialize the table from historical ratings if it does not exist."""
        self.table.create(
            _totals_by_id(ratings.filter(is_valid_rating())).select(
                *self.KEYS,
                lit(0).cast("long").alias("n_new"),
                col("n").alias("n_ratings"),
                (col("total") / col("n")).alias("mean_stars"),
                col("total").alias("starting_total"),
            )
        )

    def follow(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Count each valid event once, without replacing earlier ratings of the same pair."""
        totals = _totals_by_id(dedupe_events(events))
        return [
            process_batches(
                totals, self._update, f"{self.folder}/checkpoints", interval
            )
        ]

    def changed(self) -> DataFrame:
        """Return the means for ids with at least one streamed event."""
        return self.table.read().filter(col("n_new") > 0).drop("starting_total")

    def _update(self, stream_totals: DataFrame, batch_label: str) -> None:
        existing = self.table.read(only=stream_totals)
        starting_total = zeroifnull("starting_total")
        n_ratings = zeroifnull(col("n_ratings") - col("n_new")) + col("n")
        updated = stream_totals.join(existing, self.KEYS, "left").select(
            *self.KEYS,
            col("n").alias("n_new"),
            n_ratings.alias("n_ratings"),
            ((starting_total + col("total")) / n_ratings).alias("mean_stars"),
            starting_total.alias("starting_total"),
        )
        self.table.upsert(updated, batch_label)


def _totals_by_id(ratings: DataFrame) -> DataFrame:
    keys = (
        struct(lit(side.kind).alias("kind"), col(side.id).alias("id")) for side in SIDES
    )
    return (
        ratings.select(inline(array(*keys)), "stars")
        .groupBy("kind", "id")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
    )
