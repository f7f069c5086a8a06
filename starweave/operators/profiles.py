"""Select the latest valid user and business profiles and reconcile them with the ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from starweave.functions.validity import is_finite
from starweave.operators.ratings import union_sides, rating_means
from starweave.plans.scratch import materialize
from starweave.schema import Side

Profiles = Mapping[Side, DataFrame]


class MissingProfilesError(ValueError):
    """Raised in strict mode when training ids have no complete profile."""

    def __init__(self, n_ids: int):
        super().__init__(f"{n_ids} training ids have no complete profile")
        self.n_ids = n_ids


def current_profiles(records: DataFrame, side: Side) -> DataFrame:
    """Return each id's latest record that has a review count and a finite star average."""
    complete_records = records.filter(
        col(side.id).isNotNull()
        & col("review_count").isNotNull()
        & is_finite(side.profile_stars)
    )
    return complete_records.groupBy(side.id).agg(
        F.max("line_no").alias("line_no"),
        *(
            max_by(name, "line_no").alias(name)
            for name in ("review_count", side.profile_stars)
        ),
    )


def reconcile_profiles(
    ratings: DataFrame, profiles: Profiles, strict: bool = False
) -> DataFrame:
    """Return rated ids whose profile is missing (``no_profile``) or undercounts reviews (``stale``).

    With ``strict``, missing profiles raise ``MissingProfilesError``.
    """

    def find_issues(side: Side) -> DataFrame:
        rating_counts = rating_means(ratings, side).select(
            side.id, col("n_distinct").alias("n_rated")
        )
        review_count = col("review_count")
        issue = when(review_count.isNull(), "no_profile").when(
            review_count < col("n_rated"), "stale"
        )
        return (
            rating_counts.join(current_profiles(profiles[side], side), side.id, "left")
            .select(side.id, issue.alias("issue"), "n_rated", "review_count")
            .filter(col("issue").isNotNull())
        )

    issues = union_sides(find_issues)
    if strict:
        issues = materialize(issues)
        if n_missing := issues.filter(col("issue") == "no_profile").count():
            raise MissingProfilesError(n_missing)
    return issues
