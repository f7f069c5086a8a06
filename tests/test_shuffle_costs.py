"""Shuffle costs of the operators when their tables are too large to broadcast."""

import random

import pytest

from starweave.operators import lsh_reports
from starweave.operators.co_ratings import compute_co_rating_moments
from starweave.operators.matrix import RatingMatrix
from starweave.operators.nearest import nearest_businesses
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS
from tests.costs import measured
from tests.support import assert_same_rows, make_ratings_df, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic ratings with long random IDs."""
    rng = random.Random(0)
    users, businesses = (
        [rng.randbytes(100).hex() for _ in range(n)] for n in (1000, 1000)
    )
    pairs = [
        (user, business) for user in users for business in rng.sample(businesses, 12)
    ]
    return [(*pair, 1.0 + rng.randrange(5)) for pair in rng.sample(pairs, len(pairs))]


def assert_ids_not_shuffled(spark, rows, operator):
    """Assert that total shuffle bytes are below the size of all ratings' user and business IDs."""
    ratings_df = materialize(make_ratings_df(spark, rows).coalesce(1))
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        actual = operator(ratings_df).collect()
    assert_same_rows(actual, operator(ratings_df).collect())
    assert metrics.shuffled_bytes < sum(
        len(user) + len(business) for user, business, _ in rows
    )


def test_nearest_businesses_does_not_shuffle_ids_with_ratings(spark, rows):
    assert_ids_not_shuffled(spark, rows, lambda df: nearest_businesses(df, k=2))


def test_recall_report_does_not_shuffle_ids_with_ratings(spark, rows):
    assert_ids_not_shuffled(spark, rows, lsh_reports.recall_by_similarity)


def test_co_rating_moments_do_not_shuffle_ids_with_ratings(spark, rows):
    assert_ids_not_shuffled(
        spark, rows, lambda df: compute_co_rating_moments(RatingMatrix.of_stars(df))
    )


def test_layout_comparison_does_not_shuffle_ids_with_ratings(spark, rows):
    assert_ids_not_shuffled(spark, rows, lsh_reports.compare_layouts)
