"""Ratings grouped by user once and reused for correlation, prediction and recommendation.

A *rating* here is a struct of the business's ``idx``, the ``line_no`` and the ``stars``.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    zeroifnull,
)

from starweave.operators.matrix import RatingMatrix, RatingTotals
from starweave.plans.joins import (
    lookup,
    materialize_if_nonempty,
    materialize_selection,
    repartition_for_fanout,
)
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS, USER

# Users with more ratings than this are heavy users, whose ratings aren't collected into a basket.
MAX_BASKET_SIZE = 2000

# Businesses with more ratings than this are treated as hot keys.
MAX_RATERS = 100_000


@dataclass(frozen=True)
class Histories:
    """Ratings grouped by user, including duplicates.

    ``baskets`` has one row per non-heavy user: ``user_id`` and ``basket``, a sorted array of at
    most ``MAX_BASKET_SIZE`` ratings. Heavy users have too many ratings for one row, so the
    materialized ``heavy`` table has one row per ``rating``, with the ``user_id`` and the user's
    ``n_ratings``. ``hot`` is a materialized table with the ``idx`` of businesses that have too many
    ratings for one task. ``heavy`` and ``hot`` are each None when empty.
    """

    baskets: DataFrame
    heavy: DataFrame | None
    hot: DataFrame | None = None

    @classmethod
    def of(cls, matrix: RatingMatrix, businesses: DataFrame) -> "Histories":
        """Build histories for ``businesses``, a materialized table of ``business_id, idx``.

        Any extra columns become fields of the rating struct.
        """
        fields = [
            "idx",
            "line_no",
            "stars",
            *businesses.drop("business_id", "idx").columns,
        ]
        rating = struct(*fields).alias("rating")
        ratings = matrix.with_ids_replaced({BUSINESS: businesses})
        return cls.gather(ratings.select("user_id", rating), matrix)

    @classmethod
    def gather(cls, ratings: DataFrame, totals: RatingTotals) -> "Histories":
        """Group ``user_id, rating`` rows, a subset of those counted in ``totals``, by user."""
        candidates = totals.heavy(USER, MAX_BASKET_SIZE)
        hot = totals.heavy(BUSINESS, MAX_RATERS)
        if candidates is None:
            return cls(_build_baskets(ratings), None, hot)

        # Very active users mostly rate long-tail businesses, so few are still heavy in this subset.
        counts = totals.counts(USER)
        candidate_ratings = materialize(
            lookup(ratings, candidates, "user_id", "left_semi", counts)
        )
        sizes = candidate_ratings.groupBy("user_id").agg(count("*").alias("n_ratings"))
        heavy_users = materialize_if_nonempty(
            sizes.filter(col("n_ratings") > MAX_BASKET_SIZE)
        )
        if heavy_users is None:
            return cls(_build_baskets(ratings), None, hot)
        return cls(
            _build_baskets(
                lookup(ratings, heavy_users, "user_id", "left_anti", counts)
            ),
            materialize(
                lookup(candidate_ratings, heavy_users, "user_id", "inner", counts)
            ),
            hot,
        )

    @cached_property
    def sizes(self) -> tuple[int, int]:
        """The result of ``basket_sizes``, cached for reuse across fitting and request batches."""
        return basket_sizes(self.baskets)

    def stored(self) -> "Histories":
        """Return a copy with the baskets materialized to a scratch table for repeated reads."""
        return replace(self, baskets=materialize(self.baskets))


def get_frequent_businesses(matrix: RatingMatrix, min_ratings: int) -> DataFrame:
    """Return ``business_id, idx`` for businesses with at least ``min_ratings`` ratings.

    Only these can have that many raters in common with another business.
    """
    frequent = matrix.businesses.filter(col("n_ratings") >= min_ratings)
    return materialize_selection(frequent.select("business_id", "idx"))


def basket_sizes(baskets: DataFrame) -> tuple[int, int]:
    """Return the sum and the sum of squares of the materialized baskets' sizes."""
    size = F.size("basket.idx").cast("long")
    return tuple(
        baskets.agg(zeroifnull(F.sum(size)), zeroifnull(F.sum(size * size))).first()
    )


def dedupe_basket() -> Column:
    """Deduplicate ``basket``, keeping the latest rating for each business."""
    return expr(
        "filter(basket, (rating, i) -> NOT rating.idx <=> get(basket, i + 1).idx)"
    )


def _build_baskets(ratings: DataFrame) -> DataFrame:
    basket = sort_array(collect_list("rating")).alias("basket")
    return repartition_for_fanout(ratings, "user_id").groupBy("user_id").agg(basket)
