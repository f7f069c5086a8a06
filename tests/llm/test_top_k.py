"""Tests for the top-k threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starweave.llm import top_k
from starweave.llm.top_k import (
    MAX_SCORE,
    SortedLists,
    quantise_vector,
    find_top_inner_products,
)
from starweave.sources.literals import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def drop_null_rows(vector_rows: list[tuple]) -> list[tuple]:
        return [row for row in vector_rows if None not in row and None not in row[1]]

    def score(query: list[int], vector: list[int]) -> int:
        return max(
            min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE), -MAX_SCORE
        )

    expected = []
    for query_id, query in dict(sorted(drop_null_rows(queries))).items():
        ranked = sorted(
            (-score(query, v), i) for i, v in drop_null_rows(rows) if i != query_id
        )[:k]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked, 1)
        ]
    return expected


def make_edge_case_vectors() -> list[tuple]:
    rng = random.Random(0)
    random_rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(200)]
    tied_rows = [(i, [2, -2, 2, 0]) for i in range(200, 300)]
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (None, [9] * 4),
        (302, []),
        (303, [0] * 4),
        (304, [5]),
    ]
    return [
        *random_rows,
        *tied_rows,
        *edge_cases,
        (305, [4, 4, 4, 4, 1]),
        (305, [4, 4, 4, 4, 1]),
        (305, [-1] * 4),
    ]


@pytest.mark.parametrize("block_rows", [1 << 16, 25])
def test_edge_case_vectors_match_brute_force_across_block_sizes(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(top_k, "MAX_BLOCK_ROWS", block_rows)
    rows = make_edge_case_vectors()
    queries = rows[::7] + rows[-9:]
    actual = find_top_inner_products(table(spark, rows), table(spark, queries), 5)
    assert_same_rows(actual, brute_force_top_k(rows, queries, 5))


def test_handles_fewer_than_k_rows_and_score_overflow(spark):
    rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 - 1, 2]),
        (3, [2**62, 2**62]),
        (4, [-(2**62), 0]),
    ]
    actual = find_top_inner_products(table(spark, rows), table(spark, rows), 5)
    assert_same_rows(actual, brute_force_top_k(rows, rows, 5))


def test_empty_input_returns_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert find_top_inner_products(empty_df, non_empty_df, 5).count() == 0
    assert find_top_inner_products(non_empty_df, empty_df, 5).count() == 0


def test_quantise_vector_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [
        [0.5, -0.001, 0.9999],
        [math.nan],
        [-math.inf, 1],
        [None],
        None,
        [],
        [3e38],
    ]
    df = create_small_df(spark, enumerate(vectors), "n int, vector array<float>")
    actual = df.select("n", quantise_vector(col("vector"), 256))
    assert_same_rows(
        actual, enumerate([[128, -1, 255], None, None, None, None, [], [2**62]])
    )


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.normal(0, 300, (n, 3)).astype(np.int64) for n in (20_000, 20)
    )
    index = SortedLists(np.arange(len(vectors)), vectors)
    scores, ids = index.search(np.full(len(queries), -1), queries, 5)
    products = queries @ vectors.T
    assert ids.tolist() == np.argsort(-products, kind="stable")[:, :5].tolist()
    assert scores.tolist() == np.sort(products)[:, :-6:-1].tolist()
    assert index.n_scored < products.size / 5
