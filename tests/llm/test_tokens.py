"""Tests for tokenization, token shards and sequence packing against full-text tokenization."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starweave.llm import packing, tokenizing
from starweave.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_minimum_slack_bins,
    pack_documents,
)
from starweave.llm.token_shards import Shard, TokenCorpus
from starweave.llm.tokenizing import Vocabulary, CachingWordEncoder
from starweave.llm.wavelet import WaveletMatrix
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]

EDGE_CASE_FRAGMENTS = [
    *"aB1 \n.,'",
    " ",
    "  ",
    "\t",
    "\r\n",
    "'s",
    "'ll",
    "é",
    "\u0301",
    "\u00a0",
    "\u2003",
]
EDGE_CASE_FRAGMENTS += [
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "Σ",
    "İ",
    "中",
    "𝄞",
    "—",
    "...",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingWordEncoder:
    return CachingWordEncoder(tokenizer(name))


def encode_by_word(
    word_encoder: CachingWordEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = word_encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_word(encoder(name), texts) == [
        token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 50)
    word_encoder = CachingWordEncoder(tokenizer(TOKENIZER_FILES[0]))
    for text in (prose(seed, 400) for seed in range(6)):
        assert encode_by_word(word_encoder, [text]) == [
            token_ids(TOKENIZER_FILES[0], text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(TOKENIZER_FILES[0]).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = [prose(1, 50), "", prose(2, 50)]
    assert encode_by_word(CachingWordEncoder(prefix_tokenizer), texts) == [
        prefix_tokenizer.encode(t).ids for t in texts
    ]


@pytest.mark.parametrize(
    ("size", "largest"), [(0, 1), (1, 1), (512, 7), (3000, 300), (700, 2**31)]
)
def test_wavelet_matrix_queries_match_source_array(size, largest):
    ids = np.random.default_rng(size).integers(
        0, largest, size, np.uint32, endpoint=True
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in [0, 1, *ids[:5].tolist(), 2**40, -1]:
        positions = np.flatnonzero(ids.astype(np.int64) == token)
        assert matrix.count(token) == len(positions)
        assert matrix.count(token, size // 3, size // 2) == sum(
            size // 3 <= position < size // 2 for position in positions
        )
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_round_trip_and_support_corpus_queries(spark, tmp_path):
    output_dir = tmp_path / "with space"
    vocabulary = Vocabulary.named(TOKENIZER_FILES[0], 2)
    corpus = TokenCorpus.write(
        documents(spark, edge_case_rows()), str(output_dir), vocabulary, 2000
    )
    assert (
        len(list(output_dir.glob("shards/*.wm.zst"))) == corpus.manifest().count() > 3
    )

    actual = corpus.documents().orderBy("start").collect()
    expected = [
        (doc_id, [*token_ids(TOKENIZER_FILES[0], text), 2])
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in actual], expected
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    stream = []
    for row in actual:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids) // 4)
        stream += [
            (token, row.doc_id, offset)
            for offset, token in enumerate(unpack_token_ids(row.ids))
        ]

    counts = Counter(token for token, _, _ in stream)
    assert_same_rows(
        corpus.tokens(900, 5000), [(p, stream[p][0]) for p in range(900, 5000)]
    )
    assert_same_rows(
        corpus.counts([2, 13, 70_000]), [(t, counts[t]) for t in (2, 13, 70_000)]
    )
    occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(stream)
        if entry[0] == 13
    ]
    assert_same_rows(corpus.occurrences(13), occurrences)

    with pytest.raises(FileExistsError):
        TokenCorpus.write(documents(spark, []), str(output_dir), vocabulary)
    # Flip one bit to simulate a corrupt shard.
    shard_bytes = bytearray(next(output_dir.glob("shards/*.wm.zst")).read_bytes())
    shard_bytes[len(shard_bytes) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(shard_bytes))


def test_empty_input_produces_empty_corpus_and_no_sequences(spark, tmp_path):
    docs = documents(spark, [])
    vocabulary = Vocabulary.named(TOKENIZER_FILES[0], 2)
    assert TokenCorpus.write(docs, str(tmp_path), vocabulary).documents().count() == 0
    assert assemble_sequences(pack_documents(docs, vocabulary)).count() == 0


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= capacity)


def test_minimum_slack_uses_fewer_bins_than_best_fit_decreasing():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        [lengths[item] for item in items]
        for items in pack_minimum_slack_bins(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 4, 2]]


def test_bin_count_reaches_lower_bound_for_lognormal_lengths():
    rng = random.Random(0)
    lengths = [min(math.ceil(rng.lognormvariate(6.3, 1)), 4096) for _ in range(3000)]
    bins = list(pack_minimum_slack_bins(lengths, 4096))
    assert sorted(item for items in bins for item in items) == list(range(3000))
    assert len(bins) == math.ceil(sum(lengths) / 4096)


@pytest.mark.parametrize("pool_bytes", [1 << 24, 1 << 16])
def test_packing_preserves_all_tokens_and_fills_sequences(
    spark, monkeypatch, pool_bytes
):
    monkeypatch.setattr(packing, "MIN_TASK_BYTES", 2 * pool_bytes)
    capacity = 256
    rows = [
        *edge_case_rows(),
        (40, "a " * (capacity - 1)),
        (41, "a " * capacity),
        *[(42, "same")] * 30,
    ]
    vocabulary = Vocabulary.named(TOKENIZER_FILES[1], 1)
    packed = pack_documents(
        documents(spark, rows), vocabulary, capacity, pool_bytes
    ).cache()
    chunks = packed.orderBy("offset").collect()

    expected = []
    for doc_id, text in rows:
        ids = [*token_ids(TOKENIZER_FILES[1], text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk))
    assert_same_rows(
        [(*row[:4], unpack_token_ids(row.ids)) for row in chunks], expected
    )

    sequences = defaultdict(list)
    for row in chunks:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= 1.02 * sum(row.length for row in chunks) / capacity
    assembled = [
        (row[0], unpack_token_ids(row.ids))
        for row in assemble_sequences(packed).collect()
    ]
    assert_same_rows(assembled, sequences.items())
    packed.unpersist()


def test_packing_makes_progress_when_no_sequence_can_be_filled(spark):
    docs = documents(spark, [(i, "a " * 6) for i in range(500)])
    chunks = pack_documents(
        docs, Vocabulary.named(TOKENIZER_FILES[1], 1), 20, pool_bytes=4000
    ).collect()
    assert sorted(row.doc_id for row in chunks) == list(range(500))
    assert 250 <= len({row.sequence_id for row in chunks}) <= 255
