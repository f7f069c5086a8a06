"""Tests for the neighbor model against brute-force and hand-computed results."""

import math

import pytest

from starweave.operators.co_ratings import (
    PairAggregationSpec,
    compute_co_rating_moments,
    flag_requested_businesses,
    compute_pearson_weights,
)
from starweave.operators.histories import Histories, get_frequent_businesses
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from tests.support import assert_same_rows, make_ratings_df, make_requests_df


def make_aligned_ratings(**stars_by_business):
    """Build rows in which the n-th rating of every business comes from the same user."""
    return [
        (f"u{n}", business, float(stars))
        for business, ratings in stars_by_business.items()
        for n, stars in enumerate(ratings)
    ]


CORRELATED_RATINGS = make_aligned_ratings(
    a=[1, 2, 3], b=[1, 2, 3], target=[1, 2, 3], opposite=[3, 2, 1]
)


def weights(spark, rows, min_common):
    return compute_pearson_weights(
        RatingMatrix.of_stars(make_ratings_df(spark, rows)), min_common
    )


def answers(spark, rows, pairs, **settings):
    model = NeighborModel.fit(
        make_ratings_df(spark, rows), NeighborSettings(3, **settings)
    )
    predictions = sorted(model.answer(make_requests_df(spark, pairs)).collect())
    return [(row.prediction, row.source) for row in predictions]


def test_basket_pairs_are_limited_to_requested_businesses(spark):
    matrix = RatingMatrix.of_stars(
        make_ratings_df(spark, [("u", f"b{n}", 3.0) for n in range(100)])
    )
    requested_df = matrix.businesses.filter("business_id IN ('b3', 'b70')").select(
        "business_id"
    )
    baskets = Histories.of(
        matrix,
        flag_requested_businesses(get_frequent_businesses(matrix, 1), requested_df),
    ).baskets
    pairs = PairAggregationSpec(1, only_wanted=True).basket_pairs(baskets).collect()
    assert len(pairs) == 99 + 98
    assert all(pair.idx1 < pair.idx2 for pair in pairs)


def test_correlation_uses_only_latest_ratings_of_common_raters(spark):
    rows = [
        ("u0", "a", 5.0),
        *make_aligned_ratings(a=[1, 2, 3, 5], b=[1, 3, 2]),
        ("u0", "a", math.nan),
    ]
    assert_same_rows(weights(spark, rows, 3), [("a", "b", 3, 0.5)])
    assert weights(spark, rows, 4).isEmpty()


@pytest.mark.parametrize("constant", [2.0, 3.3])
def test_zero_variance_ratings_produce_no_weights(spark, constant):
    rows = make_aligned_ratings(
        a=[1.1, 2.7, 4.9] * 40, b=[constant] * 120, c=[constant] * 120
    )
    assert weights(spark, rows, 1).isEmpty()


def test_ties_are_broken_by_earliest_rating(spark):
    rows = [*CORRELATED_RATINGS, ("me", "b", 5.0), ("me", "a", 1.0)]
    assert answers(spark, rows, [("me", "target")], k=1) == [(5.0, "neighbors")]


def test_fallbacks_apply_in_priority_order(spark):
    rows = [*CORRELATED_RATINGS, ("me", "opposite", 5.0), ("zero", "a", 0.0)]
    pairs = [
        ("me", "target"),
        ("zero", "target"),
        ("new", "target"),
        ("me", "new"),
        ("new", "new"),
    ]
    assert answers(spark, rows, [*pairs, (None, "a")], default=1.5) == [
        *[(2.0, "business_mean")] * 3,
        (5.0, "user_mean"),
        (1.5, "default"),
    ]


@pytest.mark.parametrize("include_self, expected", [(True, 4.5), (False, 4.0)])
def test_include_self_controls_whether_rated_target_is_a_neighbor(
    spark, include_self, expected
):
    rows = make_aligned_ratings(a=[1, 2, 4], target=[2, 3, 5])
    actual = answers(spark, rows, [("u2", "target")], include_self=include_self)
    assert actual == [(pytest.approx(expected), "neighbors")]


def test_heavy_user_is_counted_without_pair_explosion(spark):
    n_businesses = 40_000
    rows = [
        (user, f"b{i}", 2.0) for i in range(n_businesses) for user in ("bot", f"u{i}")
    ]
    matrix = RatingMatrix.of_stars(make_ratings_df(spark, [*rows, ("u0", "b1", 3.0)]))
    assert_same_rows(
        compute_co_rating_moments(matrix), [("b0", "b1", 2, 4.0, 5.0, 8.0, 13.0, 10.0)]
    )


def test_save_and_load_preserve_predictions(spark, town, tmp_path):
    model = NeighborModel.fit(town.train, NeighborSettings(100, 3, 1.0))
    model.save(spark, str(tmp_path))
    loaded = NeighborModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.answer(town.requests), model.answer(town.requests))


def test_settings_reject_zero_neighbors():
    with pytest.raises(ValueError, match="at least 1"):
        NeighborSettings(k=0)
