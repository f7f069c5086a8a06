"""User and business profile features for the gradient-boosted tree model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators.matrix import RatingTotals
from starweave.operators.profiles import Profiles, current_profiles
from starweave.plans.concurrency import map_concurrently
from starweave.plans.digests import replace_keys
from starweave.plans.joins import lookup, union_all
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS, NEUTRAL_STARS, PAIR_KEYS, SIDES, Side
from starweave.session import single_level_aggregation
from starweave.sources.sinks import write_table

logger = logging.getLogger(__name__)

# Features in model input order, with default values for ids not seen in training.
FEATURE_DEFAULTS = {
    "user_review_count": 0,
    "user_stars": NEUTRAL_STARS,
    "business_review_count": 0,
    "business_stars": NEUTRAL_STARS,
}
FEATURES = list(FEATURE_DEFAULTS)


def get_feature_names(side: Side) -> list[str]:
    """Return the names of the review count and average stars features for ``side``."""
    return [f"{side.kind}_review_count", f"{side.kind}_stars"]


@dataclass(frozen=True)
class FeatureTables:
    """A materialized feature table per side, with one row for each id seen in training.

    A row has the id, its ``n_ratings`` in training and its two features, which are null if the
    id has no complete profile.
    """

    tables: dict[Side, DataFrame]

    @classmethod
    def build(
        cls, ratings: DataFrame, profiles: Profiles, totals: RatingTotals | None = None
    ) -> "FeatureTables":
        """Build feature tables from the profiles of ids that have a valid rating.

        Pass precomputed ``totals`` of the valid ratings to avoid scanning the ratings again.
        """
        valid_ratings = ratings.filter(is_valid_rating())

        def build_table(side: Side) -> DataFrame:
            counts = (
                totals.counts(side)
                if totals
                else valid_ratings.groupBy(side.id).count()
            )
            return materialize(
                counts.join(current_profiles(profiles[side], side), side.id, "left")
                .select(side.id, "count", "review_count", side.profile_stars)
                .toDF(side.id, "n_ratings", *get_feature_names(side))
            )

        with single_level_aggregation(ratings.sparkSession):
            return cls(
                dict(
                    zip(
                        SIDES,
                        map_concurrently(ratings.sparkSession, build_table, SIDES),
                    )
                )
            )

    def save(self, path: str) -> None:
        """Write the tables under ``path``."""
        for side, table in self.tables.items():
            write_table(table, f"{path}/{side.kind}_features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTables":
        """Read tables written by ``save``."""
        return cls(
            {side: spark.read.parquet(f"{path}/{side.kind}_features") for side in SIDES}
        )

    def profiles(self, side: Side) -> DataFrame:
        """Return ``review_count`` and ``stars`` for the training ids that have a profile."""
        return self._profiled(side).toDF(side.id, "review_count", "stars")

    def values(self) -> DataFrame:
        """Unpivot complete profiles into rows of ``n_ratings``, ``feature`` and ``value``."""
        return union_all(
            table.dropna().unpivot(
                "n_ratings", get_feature_names(side), "feature", "value"
            )
            for side, table in self.tables.items()
        )

    def for_training(self, ratings: DataFrame) -> DataFrame:
        """Return the valid ratings that have both profiles, with their features and ``label``."""
        df = ratings.filter(is_valid_rating())
        for side in SIDES:
            df = lookup(df, self._profiled(side), side.id, "inner", self._counts(side))
        return df.select("line_no", *PAIR_KEYS, *FEATURES, col("stars").alias("label"))

    def labelled(self, ratings: DataFrame) -> DataFrame:
        """Return only the feature and ``label`` columns of ``for_training``.

        ``ratings`` must be the ratings passed to ``build``.
        """
        tables = {side.id: self._profiled(side) for side in SIDES}
        counts = {side.id: self._counts(side) for side in SIDES}
        df = replace_keys(ratings.filter(is_valid_rating()), tables, counts)
        return df.select(*FEATURES, col("stars").alias("label"))

    def n_ratings(self) -> int:
        """Return the number of valid ratings the tables were built from."""
        return self.tables[BUSINESS].agg(F.sum("n_ratings")).first()[0] or 0

    def report_unprofiled(self, n_training_rows: int) -> int:
        """Log and return how many ratings ``for_training`` dropped, given its output row count."""
        n_dropped = self.n_ratings() - n_training_rows
        level = logging.WARNING if n_dropped else logging.INFO
        logger.log(level, "%d training rows lack a user or business profile", n_dropped)
        return n_dropped

    def for_scoring(self, requests: DataFrame) -> DataFrame:
        """Join features to requests that have both ids, filling missing values with defaults."""
        df = requests.filter(has_ids())
        for side in SIDES:
            counts = requests.groupBy(side.id).count()
            df = lookup(df, self._profiled(side), side.id, counts=counts)
        return df.fillna(FEATURE_DEFAULTS).select(*requests.columns, *FEATURES)

    def _counts(self, side: Side) -> DataFrame:
        return self.tables[side].withColumnRenamed("n_ratings", "count")

    def _profiled(self, side: Side) -> DataFrame:
        return self.tables[side].select(side.id, *get_feature_names(side)).dropna()
