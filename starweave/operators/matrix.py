"""The rating matrix and the per-user and per-business statistics shared by most operators."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, monotonically_increasing_id

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.plans.concurrency import map_concurrently
from starweave.plans.digests import replace_keys, surrogate_key
from starweave.plans.joins import lookup
from starweave.plans.ordering import with_position
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS, SIDES, USER, Side
from starweave.session import single_level_aggregation


@dataclass(frozen=True)
class RatingTotals:
    """Materialized tables of ``id, n_ratings, mean_stars, idx`` for users and businesses.

    The counts identify hot keys ahead of joins, and the means serve as fallback predictions. Both
    include duplicate ratings. ``idx`` is a unique numeric surrogate key that replaces the id in
    wide shuffles. For businesses it follows the sort order of the id.
    """

    users: DataFrame
    businesses: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession the tables belong to."""
        return self.users.sparkSession

    def of_side(self, side: Side) -> DataFrame:
        """Return the user or business totals, depending on ``side``."""
        return self.users if side == USER else self.businesses

    def dictionary(self, side: Side) -> DataFrame:
        """Return the mapping from each id to its ``user_idx`` or ``business_idx``."""
        return self.of_side(side).select(side.id, "idx").toDF(side.id, side.idx)

    def counts(self, side: Side) -> DataFrame:
        """Return the rating ``count`` per id, which ``lookup`` uses to salt hot keys."""
        return self.of_side(side).selectExpr(side.id, "n_ratings AS count")

    def heavy(self, side: Side, threshold: int) -> DataFrame | None:
        """Return totals for ids with more than ``threshold`` ratings, or None if there are none."""
        hot_ids = self.of_side(side).filter(col("n_ratings") > threshold)
        return None if hot_ids.isEmpty() else materialize(hot_ids)

    def mean_stars(self, default: float) -> float:
        """Return the global mean rating, or ``default`` if there are no ratings."""
        mean = self.businesses.selectExpr(
            "sum(n_ratings * mean_stars) / sum(n_ratings)"
        ).first()[0]
        return default if mean is None else mean


@dataclass(frozen=True)
class RatingMatrix(RatingTotals):
    """Rating totals together with the ``ratings`` they were aggregated from."""

    ratings: DataFrame

    @classmethod
    def of_stars(cls, ratings: DataFrame) -> "RatingMatrix":
        """Build a matrix from the ratings that have both ids and finite stars."""
        return cls._of(ratings.filter(is_valid_rating()))

    @classmethod
    def of_raters(cls, ratings: DataFrame) -> "RatingMatrix":
        """Build an interaction matrix from all rows with both ids, setting ``stars`` to null."""
        null_stars = lit(None).cast("double")
        return cls._of(ratings.filter(has_ids()).withColumn("stars", null_stars))

    @classmethod
    def _of(cls, ratings: DataFrame) -> "RatingMatrix":
        def compute_totals(side: Side) -> DataFrame:
            totals = ratings.groupBy(side.id).agg(
                count("*").alias("n_ratings"), avg("stars").alias("mean_stars")
            )
            if side == BUSINESS:
                return with_position(totals, [side.id], "idx")
            return materialize(totals.withColumn("idx", monotonically_increasing_id()))

        with single_level_aggregation(ratings.sparkSession):
            return cls(
                *map_concurrently(ratings.sparkSession, compute_totals, SIDES), ratings
            )

    def joined(self, tables: Mapping[Side, DataFrame]) -> DataFrame:
        """Inner-join the ratings to materialized user or business tables, salting hot keys."""
        df = self.ratings
        for side, table in tables.items():
            df = lookup(df, table, side.id, "inner", self.counts(side))
        return df

    def with_ids_replaced(self, tables: Mapping[Side, DataFrame]) -> DataFrame:
        """Join as in ``joined``, but drop the joined sides' id columns to avoid shuffling them."""
        counts = {side.id: self.counts(side) for side in tables}
        return replace_keys(
            self.ratings, {side.id: tables[side] for side in tables}, counts
        )

    def anonymous(self) -> "RatingMatrix":
        """Return a copy with a compact surrogate ``user_id``, for outputs that omit user ids."""
        key = surrogate_key(self.users, USER.id)
        users, ratings = (
            df.withColumn(USER.id, key) for df in (self.users, self.ratings)
        )
        return RatingMatrix(users, self.businesses, ratings)

    def encoded(self) -> DataFrame:
        """Return the ratings with ``user_idx`` and ``business_idx`` added."""
        return self.joined({side: self.dictionary(side) for side in SIDES})
