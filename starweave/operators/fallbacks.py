"""Request routing by training coverage, and fallback predictions for cold starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators.matrix import RatingMatrix, RatingTotals
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize
from starweave.plans.sieve import sparse_lookup
from starweave.schema import NEUTRAL_STARS, PAIR_KEYS


def distinct_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs among requests that have both ids."""
    return requests.filter(has_ids()).select(*PAIR_KEYS).distinct()


def with_rating_stats(requests: DataFrame, totals: RatingTotals) -> DataFrame:
    """Add the user's ``n_ratings``, and ``user_mean`` and ``business_mean`` (null if unknown)."""
    users = totals.users.selectExpr("user_id", "n_ratings", "mean_stars AS user_mean")
    businesses = totals.businesses.selectExpr(
        "business_id", "mean_stars AS business_mean"
    )
    joined = requests
    for table, key in ((users, "user_id"), (businesses, "business_id")):
        joined = lookup(joined, table, key, counts=requests.groupBy(key).count())
    return joined.fillna(0, ["n_ratings"])


def coalesce_with_fallbacks(estimate: Column, default: float) -> Column:
    """Return the first non-null of ``estimate``, business mean, user mean and ``default``."""
    return coalesce(estimate, "business_mean", "user_mean", lit(float(default)))


def with_prediction(requests: DataFrame, default: float, estimate: Column) -> DataFrame:
    """Add ``prediction`` and its ``source`` to requests enriched by ``with_rating_stats``."""
    source = (
        when(estimate.isNotNull(), "neighbors")
        .when(col("business_mean").isNotNull(), "business_mean")
        .when(col("user_mean").isNotNull(), "user_mean")
        .otherwise("default")
    )
    return requests.withColumns(
        {"prediction": coalesce_with_fallbacks(estimate, default), "source": source}
    )


def request_route() -> Column:
    """Classify a request by which ids were seen in training, using ``with_rating_stats`` output."""
    has_user = col("user_mean").isNotNull()
    has_business = col("business_mean").isNotNull()
    return (
        when(~has_ids(), "invalid")
        .when(has_user & has_business, "warm")
        .when(has_user, "user_only")
        .when(has_business, "business_only")
        .otherwise("neither")
    )


def find_rated_pairs(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return a materialized table of the distinct requested pairs that have a valid rating."""
    pairs = materialize(distinct_pairs(requests))
    rated = sparse_lookup(
        ratings.filter(is_valid_rating()).select(*PAIR_KEYS),
        pairs,
        PAIR_KEYS,
        "left_semi",
    )
    return materialize(distinct_pairs(rated))


def route_requests(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Add the ``route`` and an ``already_rated`` flag to every request."""
    rated = find_rated_pairs(requests, matrix.ratings).withColumn("rated", lit(True))
    return lookup(with_rating_stats(requests, matrix), rated, PAIR_KEYS).select(
        *requests.columns,
        request_route().alias("route"),
        col("rated").isNotNull().alias("already_rated")
    )


def predict_cold_starts(
    requests: DataFrame, matrix: RatingMatrix, default: float = NEUTRAL_STARS
) -> DataFrame:
    """Score requests with an unseen id using the other id's mean, falling back to ``default``."""
    cold_starts = with_rating_stats(requests.filter(has_ids()), matrix).filter(
        request_route() != "warm"
    )
    predictions = with_prediction(cold_starts, default, lit(None).cast("double"))
    return predictions.select(*requests.columns, "prediction", "source")
