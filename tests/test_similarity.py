"""Set similarity: exact join, LSH banding, similarity estimates and connected components."""

import random

import pytest
from starweave.operators import lsh_reports
from starweave.operators.estimates import estimate_similar_pairs
from starweave.operators.groups import connected_components
from starweave.operators.matrix import RatingMatrix
from starweave.queries import similarity
from starweave.schema import BUSINESS
from starweave.sources.literals import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, make_ratings_df


@pytest.fixture(scope="module")
def truth(town_tables):
    return brute_force.jaccard_similarities(town_tables["train_ratings"])


def make_ratings_from_raters(spark, raters):
    rows = [
        (f"u{user}", business, 4.0)
        for business, users in raters.items()
        for user in users
    ]
    return make_ratings_df(spark, rows)


def test_reports_count_pairs_in_skewed_bucket_without_enumerating_them(spark):
    n = 20_000
    ratings_df = make_ratings_from_raters(
        spark, {f"b{i}": ["bot", i] for i in range(n)}
    )
    (recall,) = lsh_reports.recall_by_similarity(ratings_df).collect()
    (layout,) = lsh_reports.compare_layouts(ratings_df, [10]).collect()
    assert (recall.tenth, recall.n_pairs, layout.n_similar) == (3, n * (n - 1) // 2, 0)
    assert recall.n_found == layout.n_candidates > recall.n_pairs / 4


def test_estimates_similarity_of_sets_much_larger_than_their_sketches(spark):
    raters = {
        "a": range(9000),
        "b": range(9000),
        "c": range(1000, 10_000),
        "d": range(1000),
    }
    rows = estimate_similar_pairs(
        make_ratings_from_raters(spark, raters).repartition(5)
    ).collect()
    approx_jaccard = pytest.approx(0.8, abs=0.06)
    assert sorted(rows) == [
        ("a", "b", 1.0),
        ("a", "c", approx_jaccard),
        ("b", "c", approx_jaccard),
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(10_000), 600)
    chains = nodes[:500], nodes[500:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    roots_df = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(roots_df, expected)
