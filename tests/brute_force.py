"""Brute-force reference implementations of the main algorithms, operating on rating tuples."""

import math
import statistics
from collections import defaultdict
from functools import cache
from itertools import combinations


def valid_ratings(ratings: list[tuple]) -> list[tuple]:
    """Return the rows with non-null ids and finite stars, oldest first."""
    return sorted(row for row in ratings if None not in row and math.isfinite(row[3]))


def jaccard_similarities(ratings: list[tuple]) -> dict[tuple[str, str], float]:
    """Compute the Jaccard similarity of the rater sets for every pair of businesses."""
    raters = defaultdict(set)
    for _, user, business, _ in ratings:
        if user is not None and business is not None:
            raters[business].add(user)
    return {
        (a, b): len(raters[a] & raters[b]) / len(raters[a] | raters[b])
        for a, b in combinations(sorted(raters), 2)
    }


class NeighborPredictor:
    """Reference item-based k-nearest-neighbour model that scores one request at a time."""

    def __init__(self, ratings: list[tuple], min_common: int, k: int, default: float):
        self.min_common = min_common
        self.k = k
        self.default = default
        self.by_user = defaultdict(list)
        self.by_business = defaultdict(list)
        for _, user, business, stars in valid_ratings(ratings):
            self.by_user[user].append((business, stars))
            self.by_business[business].append((user, stars))
        self.weight = cache(self._correlation)

    def _correlation(self, business_a: str, business_b: str) -> float:
        x = dict(self.by_business[business_a])
        y = dict(self.by_business[business_b])
        co_ratings = [(x[user], y[user]) for user in x if user in y]
        if len(co_ratings) < self.min_common or any(
            len(set(stars)) == 1 for stars in zip(*co_ratings)
        ):
            return 0.0
        return statistics.correlation(*zip(*co_ratings))

    def predict(self, user: str, business: str) -> tuple[float, str]:
        """Return the predicted rating and its source (neighbours or a fallback)."""
        candidates = [
            rating
            for rating in self.by_user[user]
            if self.weight(rating[0], business) > 0
        ]
        candidates.sort(key=lambda rating: -self.weight(rating[0], business))
        if top_k := candidates[: self.k]:
            weights = [self.weight(neighbor, business) for neighbor, _ in top_k]
            if prediction := statistics.fmean([stars for _, stars in top_k], weights):
                return prediction, "neighbors"
        fallbacks = {
            "business_mean": self.by_business[business],
            "user_mean": self.by_user[user],
        }
        for source, history in fallbacks.items():
            if history:
                return statistics.fmean(stars for _, stars in history), source
        return self.default, "default"
