"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest

from starweave.llm import pigeonhole, simhash
from starweave.llm.simhash import (
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicates,
)
from starweave.llm.tasks import store
from tests.llm.brute_force import fingerprint, reachability_matrix, signed
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows


def make_clustered_fingerprints() -> list[int]:
    """Generate one dense cluster of fingerprints, plus random walks of 1 to 6 bits per step."""
    rng = random.Random(1)

    def flip_random_bits(bits: int, distance: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centre = rng.getrandbits(64)
    fingerprints = {
        0,
        2**64 - 1,
        *(flip_random_bits(centre, rng.randint(0, 5)) for _ in range(400)),
    }
    for _ in range(60):
        bits = rng.getrandbits(64)
        fingerprints.update(
            bits := flip_random_bits(bits, rng.randint(1, 6)) for _ in range(10)
        )
    return [signed(bits) for bits in fingerprints]


def build_probe_plan(fingerprints: np.ndarray) -> pigeonhole.ProbePlan:
    parts = [tuple(range(22)), tuple(range(22, 43)), tuple(range(43, 64))]
    return pigeonhole.ProbePlan(
        parts, pigeonhole.slice_histograms(fingerprints, parts), 4
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    text = prose("edited", 500)
    rows = edge_case_rows() + [(100 + n, text + prose(n, 3 * n)) for n in range(25)]
    fingerprints = [fingerprint(text) for _, text in rows]
    expected = []
    for (doc_id, _), bits, reachable in zip(
        rows, fingerprints, reachability_matrix(fingerprints, 4)
    ):
        cluster_ids = [rows[index][0] for index in np.flatnonzero(reachable)]
        expected.append((doc_id, bits, min(set(cluster_ids) - {None}, default=None)))
    assert any(
        left[2] == right[2] and left[1] != right[1]
        for left in expected
        for right in expected
    )

    docs = documents(spark, rows)
    assert_same_rows(find_near_duplicates(docs).drop("key", "leader"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    representatives = {
        reachable.argmax(): row[2:]
        for reachable, row in zip(reachability_matrix(fingerprints, 4), expected)
    }
    assert_same_rows(deduplicated.select("doc_id"), representatives.values())


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 64)
    n_rows = 1 << 15
    original_map_batches = simhash.map_batches
    candidate_counts = []

    def count_candidates(df, batch_fn, *args):
        if "entries" in df.columns:
            candidate_counts.append(
                df.selectExpr("sum(size(queries) * size(entries))").first()[0] or 0
            )
        return original_map_batches(df, batch_fn, *args)

    # Each part has five varying bits, so no threshold allocation can avoid the dense cluster.
    parts = [tuple(range(start, 64, 3)) for start in range(3)]
    monkeypatch.setattr(pigeonhole, "group_bits", lambda *_: parts)
    monkeypatch.setattr(simhash, "map_batches", count_candidates)
    roots = find_hamming_components(store(spark.range(n_rows).toDF("fingerprint")), 4)
    assert roots.groupBy("root").count().collect() == [(0, n_rows - 1)]
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 20 * 64 * n_rows


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_large_corpus_uses_fewer_parts():
    assert [
        pigeonhole.choose_n_parts(n_rows, 4) for n_rows in (10, 10**8, 10**10)
    ] == [3, 3, 2]


def test_groups_correlated_bits_into_same_part():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (2000, 64))
    bits[:, [17, 40, 63]] = bits[:, [3]]
    parts = pigeonhole.group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(parts, ())) == list(range(64))
    assert any({3, 17, 40, 63} <= set(part) for part in parts)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 4, 50))
    allocations = pigeonhole.allocate_thresholds(costs, 5)
    candidates = [units for units in product(range(4), repeat=3) if sum(units) == 5]
    for query in range(50):
        optimal = min(
            candidates, key=lambda units: costs[[0, 1, 2], units, query].sum()
        )
        assert tuple(allocations[:, query]) == optimal


def test_query_skips_part_with_hot_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    fingerprints[:30_000] &= -1 << 22
    thresholds = build_probe_plan(fingerprints).thresholds(fingerprints[[0, -1]])
    assert thresholds.sum(axis=0).tolist() == [2, 2]
    assert thresholds[0, 0] == -1
    assert sorted(thresholds[:, 1]) == [0, 1, 1]
