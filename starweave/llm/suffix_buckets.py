"""The two task-local steps of suffix sorting: partitioning suffixes and refining buckets."""

import numpy as np

from starweave.llm import ragged

# The initial buckets group suffixes by a prefix of this many bytes, one machine word.
GRAM_BYTES = 8

# Maximum number of suffixes in a run, even in text that repeats a single character.
MAX_RUN = 512

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and suffix count of each run in the texts delimited by ``offsets``.

    A suffix's anchor is its minimiser: the smallest n-gram hash within its first ``depth`` bytes.
    Suffixes that share that prefix therefore share an anchor. A run is a sequence of consecutive
    suffixes with the same anchor. Every suffix with at least ``depth`` bytes left in its text
    belongs to exactly one run. A run in which the anchor occurs twice is split, so if an anchor
    has only one run, its suffixes are all distinct.
    """
    if len(data) < depth:
        return (np.empty(0, np.int64),) * 3
    hashes = _hash_ngrams(data, depth // 3)
    anchors = _sliding_minimum(hashes, len(hashes) - (len(data) - depth))
    n_suffixes = len(anchors)

    is_start = np.append(True, anchors[1:] != anchors[:-1])
    boundaries = np.concatenate([offsets, offsets - depth + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < n_suffixes)]] = True
    split_points = (
        np.flatnonzero((hashes[: n_suffixes - 1] == anchors[:-1]) & ~is_start[1:]) + 1
    )
    run_ids = np.searchsorted(np.flatnonzero(is_start), split_points)
    is_start[split_points[np.unique(run_ids, return_index=True)[1]]] = True

    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=n_suffixes)
    in_bounds = starts + depth <= offsets[np.searchsorted(offsets, starts, "right")]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]

    n_chunks = -(-sizes // MAX_RUN)
    shifts = MAX_RUN * ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks)
    starts = np.repeat(starts, n_chunks) + shifts
    sizes = np.repeat(sizes, n_chunks) - shifts
    return anchors[starts].view(np.int64), starts, np.minimum(sizes, MAX_RUN)


def compute_bucket_pointers(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schuermann and Stoye 2007). Suffixes are first bucketed by
    their leading q-gram. A bucket is then split by sorting its suffixes on the pointers of the
    suffixes at a later offset, so no text is compared again. Each pass reads the pointers updated
    by the previous pass, which doubles the sorted depth. A suffix is resolved once its bucket is a
    singleton, or when its text ends too early; in the latter case its pointer is undefined.
    """
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)
    grams = _words(np.append(data, np.zeros(GRAM_BYTES - 1, np.uint8)), ">u8").astype(
        np.uint64
    )
    unresolved = _split_buckets(np.arange(len(data)), grams, pointers)

    sorted_depth = GRAM_BYTES
    while sorted_depth < depth:
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        unresolved = unresolved[bytes_left[unresolved] >= sorted_depth]
        keys = pointers[unresolved] * len(data) + pointers[unresolved + offset]
        unresolved = _split_buckets(unresolved, keys, pointers)
    return pointers


def mark_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the positions where each substring of ``depth`` bytes first occurs."""
    suffixes = ragged.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - depth + 1, 0)
    )
    buckets = compute_bucket_pointers(data, offsets, depth)[suffixes]
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, buckets, suffixes)
    is_first = np.zeros(len(data), bool)
    is_first[first_positions[buckets]] = True
    return is_first


def _split_buckets(
    suffixes: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Refine buckets by ``keys``, update ``pointers`` in place and return the tied suffixes."""
    if not len(suffixes):
        return suffixes
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    buckets = pointers[suffixes]
    ranks = np.arange(len(suffixes))
    is_old_start = np.append(True, buckets[1:] != buckets[:-1])
    is_new_start = np.append(True, keys[1:] != keys[:-1])
    shifts = np.maximum.accumulate(ranks * is_new_start) - np.maximum.accumulate(
        ranks * is_old_start
    )
    pointers[suffixes] = buckets + shifts
    return suffixes[~(is_new_start & np.append(is_new_start[1:], True))]


def _words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the machine word that starts at each byte."""
    return np.ndarray(len(data) - GRAM_BYTES + 1, dtype, data, strides=(1,))


def _hash_ngrams(data: np.ndarray, max_width: int) -> np.ndarray:
    """Hash the n-gram at each byte, doubling its width from one word up to ``max_width``."""
    hashes = _words(data, "<u8") * HASH_MULTIPLIER
    width = GRAM_BYTES
    while 2 * width <= max_width:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-width] * HASH_MULTIPLIER + hashes[width:]) * HASH_MULTIPLIER
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
