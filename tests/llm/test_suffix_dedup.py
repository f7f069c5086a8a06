"""Tests for substring deduplication against a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import ragged, suffix_dedup
from starweave.llm.suffix_buckets import (
    find_anchored_runs,
    compute_bucket_pointers,
    mark_first_occurrences,
)
from starweave.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows

FRAGMENTS = [b"a", b"b", b"abababab", b"aaaaaaaaaaaa", b"\xff\x00q"]

repetitive_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(b"".join), max_size=5
)


def assert_matches_brute_force(spark, rows: list[tuple], min_bytes: int) -> None:
    result = remove_repeated_passages(documents(spark, rows), min_bytes).collect()
    actual = [
        (doc_id, bytes(deduplicated), list(map(tuple, spans)))
        for doc_id, deduplicated, spans in result
    ]
    assert_same_rows(actual, remove_duplicate_spans(rows, min_bytes))


def concatenate_texts(
    texts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray, dict[int, bytes]]:
    joined = b"".join(texts)
    offsets = ragged.lengths_to_offsets([len(text) for text in texts])
    starts = (
        p for lo, hi in zip(offsets, offsets[1:]) for p in range(lo, hi - depth + 1)
    )
    return (
        np.frombuffer(joined, np.uint8),
        offsets,
        {p: joined[p : p + depth] for p in starts},
    )


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_rows(), 100)


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = prose("edges", 200).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:400]),
        (2, f"#{text[10:109]}#"),
        (3, f"%{text[10:110]}%"),
        (4, text[500:560]),
        (5, text[560:620]),
        (6, text[500:620]),
        (7, text[:100] + text[200:300]),
        (8, "é" + text[700:800]),
        (9, "©" + text[700:800]),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_removes_repeats_within_long_documents(spark):
    chapter = prose("chapter", 25_000)
    assert len(chapter) > suffix_dedup.BLOCK_BYTES
    rows = [(2, chapter * 2), (1, "ab" * 150_000), (3, chapter[9:])]
    assert_matches_brute_force(spark, rows, 100)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), 7)


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(8, 60))
def test_marks_first_occurrence_of_each_passage(texts, depth):
    data, offsets, passages = concatenate_texts(texts, depth)
    first_offsets = {passage: start for start, passage in reversed(passages.items())}
    actual = np.flatnonzero(mark_first_occurrences(data, offsets, depth))
    assert actual.tolist() == sorted(first_offsets.values())


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(8, 60))
def test_bucket_pointers_sort_suffixes_lexicographically(texts, depth):
    data, offsets, passages = concatenate_texts(texts, depth)
    pointers = compute_bucket_pointers(data, offsets, depth)
    assert [passages[p] for p in sorted(passages, key=pointers.item)] == sorted(
        passages.values()
    )


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(8, 60))
def test_runs_cover_all_suffixes_and_duplicates_share_non_unique_anchor(texts, depth):
    data, offsets, passages = concatenate_texts(texts, depth)
    anchors, starts, sizes = find_anchored_runs(data, offsets, depth)
    assert ragged.concat_ranges(starts, sizes).tolist() == list(passages)
    anchor_by_passage = {}
    for passage, anchor in zip(passages.values(), np.repeat(anchors, sizes)):
        if passage in anchor_by_passage:
            assert (
                anchor_by_passage[passage] == anchor and (anchors == anchor).sum() > 1
            )
        anchor_by_passage[passage] = anchor
