"""Tests for exact deduplication, checked against a brute-force full-text comparison."""

import hashlib
from collections import defaultdict

import pytest
from starweave.llm.exact_dedup import (
    ChunkingParams,
    build_chunk_recipes,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, edge_case_rows, get_physical_plan, prose
from tests.support import assert_same_rows


def normalise_text(text: str | None) -> bytes:
    return (text or "").encode().lower()


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_text(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(
    "chunking", [ChunkingParams(), ChunkingParams(2, 3, fingerprint_bits=1)]
)
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, chunking):
    actual = find_exact_duplicates(documents(spark, edge_case_rows()), chunking)
    assert_same_rows(actual.drop("key"), brute_force_dedup(edge_case_rows()))


def test_grouping_depends_on_chunk_order_and_count(spark):
    rows = list(enumerate(["a.b.", "b.a.", "a.b.b.", "a.a.b.", "A.B."]))
    actual = find_exact_duplicates(
        documents(spark, rows), ChunkingParams(mean_phrases=1)
    )
    assert_same_rows(actual.drop("key"), brute_force_dedup(rows))


def test_chunks_respect_size_limit_and_reconstruct_text(spark):
    rows = list(
        enumerate([prose(1, 5000), "x" * 100_000, "Same. " * 3000, "𝄞" * 700, None])
    )
    chunks = split_into_chunks(documents(spark, rows)).orderBy("position").collect()
    assert max(len(row.chunk) for row in chunks) <= 256 * ChunkingParams().max_phrases
    for doc_id, text in rows:
        reconstructed = "".join(row.chunk for row in chunks if row.key.doc_id == doc_id)
        assert reconstructed.encode() == normalise_text(text)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = prose("shifted", 6000)
    recipes = build_chunk_recipes(
        documents(spark, [(1, text), (2, f"New opening. {text}")])
    ).collect()
    first_chunks, second_chunks = (set(row.recipe) for row in recipes)
    assert len(first_chunks) > 20
    assert len(first_chunks - second_chunks) <= 2


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, edge_case_rows())
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    rows = deduped.collect()
    assert set(rows) <= set(docs.collect())
    expected = [(row[0],) for row in brute_force_dedup(edge_case_rows()) if row[3]]
    assert_same_rows([(row.doc_id,) for row in rows], expected)


def test_handles_empty_input_and_uses_no_python_udfs(spark, stored_plans):
    deduped = drop_exact_duplicates(documents(spark, []))
    assert deduped.count() == 0
    deduped = drop_exact_duplicates(documents(spark, [(1, "a")]))
    for plan in [*stored_plans, get_physical_plan(deduped)]:
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "MapInArrow")
        )
