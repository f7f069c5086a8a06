"""Brute-force reference implementations for the training-data tests."""

import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from starweave.llm.tokenizing import Vocabulary


def remove_duplicate_spans(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return each row's id, remaining bytes and removed spans, tracking all windows in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + min_bytes)
            else:
                spans.append((start, start + min_bytes))
        removed_offsets = {offset for span in spans for offset in range(*span)}
        remaining = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results[doc_id, text] = (doc_id, remaining, spans)
    return [results[row] for row in rows]


def signed(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed."""
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    """Compute the signed SimHash of four-word shingles, one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def reachability_matrix(fingerprints: list[int], max_distance: int) -> np.ndarray:
    """Compute the transitive closure of the pairs within Hamming distance ``max_distance``."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    closure = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while not np.array_equal(
        expanded := closure.astype("f4") @ closure.astype("f4") > 0, closure
    ):
        closure = expanded
    return closure


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load the named tokenizer, configured to encode special tokens as ordinary text."""
    encoder = Tokenizer.from_file(Vocabulary.named(name, 0).path)
    encoder.encode_special_tokens = True
    return encoder


def token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids of the full text, encoded without chunking."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
