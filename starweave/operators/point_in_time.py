"""Point-in-time model features, computed as of just before each new rating arrived.

A profile's lifetime average may already include the rating being predicted. Using counts and means
over strictly earlier ratings prevents label leakage in training and evaluation.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from starweave.functions.validity import is_valid_rating
from starweave.operators.features import FEATURES, get_feature_names
from starweave.operators.ratings import dedupe_events
from starweave.plans.concurrency import map_concurrently
from starweave.plans.joins import lookup
from starweave.plans.ordering import with_sums_before
from starweave.plans.scratch import materialize
from starweave.schema import NEUTRAL_STARS, PAIR_KEYS, SIDES, Side


def compute_point_in_time_features(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each valid, deduplicated event with its four features and its stars as ``label``.

    The features cover all valid ``ratings`` and the events with a strictly earlier ``received_at``,
    including repeated ratings. A user or business with no history gets 0 reviews and
    ``NEUTRAL_STARS``.
    """
    events = materialize(
        dedupe_events(feed).select("event_id", *PAIR_KEYS, "stars", "received_at")
    )
    timelines = map_concurrently(
        feed.sparkSession, partial(_build_feature_timeline, ratings, events), SIDES
    )
    for side, timeline in zip(SIDES, timelines):
        events = lookup(
            events, timeline.drop("count"), [side.id, "received_at"], counts=timeline
        )
    return events.select("event_id", *PAIR_KEYS, *FEATURES, col("stars").alias("label"))


def _build_feature_timeline(
    ratings: DataFrame, events: DataFrame, side: Side
) -> DataFrame:
    """Materialize the event ``count`` and prior feature values for each id and arrival time.

    Existing ratings contribute one baseline row per id, whose null timestamp sorts first. The
    running sums are range-partitioned, so a hot key's timeline is spread over many tasks.
    """
    aggregates = count("*").alias("count"), F.sum("stars").alias("stars")
    event_totals = materialize(events.groupBy(side.id, "received_at").agg(*aggregates))
    rating_totals = ratings.filter(is_valid_rating()).groupBy(side.id).agg(*aggregates)
    baseline = rating_totals.join(
        event_totals.select(side.id).distinct(), side.id, "left_semi"
    )
    increments = event_totals.unionByName(baseline, allowMissingColumns=True)
    running_totals = with_sums_before(
        increments, side.id, ["received_at"], n="count", total="stars"
    )
    count_feature, stars_feature = get_feature_names(side)
    return materialize(
        running_totals.filter(col("received_at").isNotNull()).select(
            side.id,
            "received_at",
            "count",
            col("n").alias(count_feature),
            coalesce(try_divide("total", "n"), lit(NEUTRAL_STARS)).alias(stars_feature),
        )
    )
