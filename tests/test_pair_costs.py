"""Rating pairs are generated in the task that aggregates them, so they are never shuffled."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starweave.operators import histories
from starweave.operators.co_ratings import compute_co_rating_moments
from starweave.operators.matrix import RatingMatrix
from tests.costs import measured
from tests.support import assert_same_rows, make_ratings_df


def make_baskets(n_businesses):
    business_ids = [f"b{n}" for n in range(n_businesses)]
    return [sorted(random.Random(user).sample(business_ids, 60)) for user in range(40)]


def baskets_to_ratings(baskets):
    randrange = random.Random(0).randrange
    return [
        (f"u{n}", business_id, 1.0 + randrange(5))
        for n, basket in enumerate(baskets)
        for business_id in basket
    ]


@pytest.mark.parametrize("max_raters", [8, 1000], ids=["some hot", "none hot"])
def test_pair_aggregation_shuffles_ratings_not_pairs(spark, monkeypatch, max_raters):
    monkeypatch.setattr(histories, "MAX_RATERS", max_raters)
    rows = baskets_to_ratings(baskets := make_baskets(600))
    with measured(spark) as metrics:
        moments = compute_co_rating_moments(
            RatingMatrix.of_stars(make_ratings_df(spark, rows))
        ).collect()
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [(*pair, n) for pair, n in pair_counts.items() if n > 1]
    assert_same_rows([row[:3] for row in moments], expected)
    assert metrics.shuffled_rows < 8 * len(rows) < len(pair_counts)
