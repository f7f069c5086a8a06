"""Deduplicate repeated passages with a distributed suffix array, sorted up to the passage length.

Suffixes are partitioned by an anchor that depends only on their first ``min_bytes``, so all that
could share a final bucket land in one task, which sorts them by bucket-pointer refinement.
Shuffling every suffix would cost many times the corpus size. Three exact optimizations avoid that:

- Adjacent suffixes with the same anchor are shuffled as a single run and share their bytes.
- A run with a unique anchor needs no sorting. Counting anchors filters these out up front.
- Identical runs are deduplicated before the shuffle, as only the earliest can hold new content.

Hashes are used only for partitioning. Suffix equality is determined by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from starweave.llm import ragged
from starweave.llm.documents import KEY_TYPE, document_key, text_bytes
from starweave.llm.suffix_buckets import (
    GRAM_BYTES,
    find_anchored_runs,
    mark_first_occurrences,
)
from starweave.llm.tasks import Batches, map_batches, store
from starweave.plans.joins import find_hot_keys, lookup, repartition_for_fanout
from starweave.session import shuffle_partitions

# Block size for hashing and sorting, small enough to fit in the CPU cache.
BLOCK_BYTES = 1 << 17

# Batch size, in bytes of text, for slicing documents.
BATCH_BYTES = 2 << 20

# The suffixes of a hot anchor are shuffled individually, which takes about 30x the bytes. So an
# anchor is hot only if it has more runs than an average task, or than a task can sort at once.
MIN_CROWD, MAX_RUNS_PER_ANCHOR = 1000, 10_000


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id, kept, spans`` for every row: the retained bytes and the removed ranges.

    A byte of UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    earlier in the input: in a document with a smaller id, or earlier in the same one, overlapping
    or not. Substrings never cross documents. ``spans`` lists the maximal removed ranges as
    ``start, stop``. ``kept`` is binary because a span boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null
    ids sort first. Different texts with the same id are ordered by hash. Duplicate rows are treated
    as one document, and each receives its result. Empty input produces empty output.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"Passages must have at least {GRAM_BYTES} bytes")
    texts = docs.select(document_key(), text_bytes().alias("text"))
    candidates = _find_candidate_runs(texts, min_bytes)
    first_occurrences = _find_first_occurrences(
        _build_distinct_runs(texts, candidates, min_bytes), min_bytes
    )
    doc_ranges = store(
        candidates.join(first_occurrences, "key", "left").select(
            "key",
            _flatten_ranges("runs").alias("contested"),
            _flatten_ranges("firsts").alias("firsts"),
        )
    )
    schema = (
        "doc_id bigint, kept binary, spans array<struct<start: bigint, stop: bigint>>"
    )
    return map_batches(
        lookup(texts, doc_ranges, "key"), _remove_duplicate_spans, schema, min_bytes
    )


def _find_candidate_runs(texts: DataFrame, depth: int) -> DataFrame:
    """Collect the ``runs`` with a repeated anchor per ``key``, omitting keys that have none."""
    schema = f"key {KEY_TYPE}, anchor bigint, start int, size int"
    runs = map_batches(texts, _find_runs, schema, depth)
    anchors = map_batches(texts, _find_anchors, "anchor bigint", depth)
    repeated_anchors = store(anchors.groupBy("anchor").count().filter(col("count") > 1))
    return store(
        lookup(runs, repeated_anchors, "anchor", "left_semi", counts=repeated_anchors)
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "size")).alias("runs"))
    )


def _build_distinct_runs(
    texts: DataFrame, candidates: DataFrame, depth: int
) -> DataFrame:
    """Return ``anchor, bytes, origin`` per distinct candidate run, splitting up hot anchors."""
    schema = f"anchor bigint, bytes binary, key {KEY_TYPE}, start int"
    extracted_runs = map_batches(
        lookup(texts, candidates, "key", "inner"), _extract_run_bytes, schema, depth
    )
    # Adjacent runs overlap and compress well. Storing them frees the texts' shuffle files early.
    runs = store(_deduplicate_runs(store(extracted_runs, is_bulky=True)), is_bulky=True)
    runs_per_task = runs.count() // shuffle_partitions(runs.sparkSession)
    hot_anchors = find_hot_keys(
        runs, ["anchor"], min(max(runs_per_task, MIN_CROWD), MAX_RUNS_PER_ANCHOR)
    )
    if hot_anchors is None:
        return runs

    prefix = substring("bytes", col("shift") + 1, depth)
    exploded_suffixes = (
        lookup(runs, hot_anchors, "anchor", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), length("bytes") - depth)))
        .select(
            xxhash64(prefix), prefix, "origin.key", col("origin.start") + col("shift")
        )
        .toDF(*extracted_runs.columns)
    )
    return lookup(runs, hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_runs(exploded_suffixes)
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("anchor", "bytes").agg(
        F.min(struct("key", "start")).alias("origin")
    )


def _find_first_occurrences(runs: DataFrame, depth: int) -> DataFrame:
    """Return ``firsts`` per ``key``: ranges of candidate suffixes that are first in a bucket."""
    sorted_runs = repartition_for_fanout(runs, "anchor").sortWithinPartitions(
        "anchor", "origin"
    )
    return (
        map_batches(
            sorted_runs, _sort_suffixes, f"key {KEY_TYPE}, start int, size int", depth
        )
        .groupBy("key")
        .agg(collect_list(struct("start", "size")).alias("firsts"))
    )


def _flatten_ranges(ranges_col: str) -> Column:
    """Flatten an array of ranges into alternating start and stop offsets."""
    return flatten(transform(ranges_col, lambda x: array(x.start, x.start + x["size"])))


def _find_runs(batches: Batches, depth: int) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "text", BLOCK_BYTES):
        data, offsets = ragged.unpack_binary(batch["text"])
        for block_start in range(0, len(data), BLOCK_BYTES):
            block = data[block_start : block_start + BLOCK_BYTES + depth - 1]
            anchors, starts, sizes = find_anchored_runs(
                block, offsets - block_start, depth
            )
            row_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "anchor": anchors,
                    "start": (block_start + starts - offsets[row_indices]).astype(
                        np.int32
                    ),
                    "size": sizes.astype(np.int32),
                }
            )


def _find_anchors(batches: Batches, depth: int) -> Batches:
    return (runs.select(["anchor"]) for runs in _find_runs(batches, depth))


def _extract_run_bytes(batches: Batches, depth: int) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        runs, n_runs = ragged.unpack_lists(batch["runs"])
        row_indices, texts = (
            np.repeat(np.arange(len(batch)), n_runs),
            batch["text"].to_pylist(),
        )
        starts = runs.field("start").to_numpy()
        sizes = runs.field("size").to_numpy()
        byte_ranges = zip(
            row_indices.tolist(), starts.tolist(), (starts + sizes + depth - 1).tolist()
        )
        run_bytes = [texts[row][start:stop] for row, start, stop in byte_ranges]
        yield pa.record_batch(
            {
                "anchor": runs.field("anchor"),
                "bytes": pa.array(run_bytes, pa.binary()),
                "key": batch["key"].take(row_indices),
                "start": starts,
            }
        )


def _sort_suffixes(batches: Batches, depth: int) -> Batches:
    for runs in _rebatch_by_anchor(batches):
        anchors = runs["anchor"].to_numpy()
        matches_next = anchors[1:] == anchors[:-1]
        shares_anchor = np.append(matches_next, False) | np.append(False, matches_next)

        singleton_runs = runs.filter(~shares_anchor)
        sizes = pc.binary_length(singleton_runs["bytes"]).to_numpy() - depth + 1
        yield _build_suffix_ranges(singleton_runs["origin"], 0, sizes)

        colliding_runs = runs.filter(shares_anchor)
        data, offsets = ragged.unpack_binary(colliding_runs["bytes"])
        edges = np.flatnonzero(
            np.diff(mark_first_occurrences(data, offsets, depth), prepend=False)
        )
        starts, stops = edges[0::2], edges[1::2]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        yield _build_suffix_ranges(
            colliding_runs["origin"].take(row_indices),
            starts - offsets[row_indices],
            stops - starts,
        )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch runs sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        anchors = runs["anchor"].to_numpy()
        bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        n_bytes = np.diff(ragged.unpack_binary(runs["bytes"])[1][bounds])
        *full_chunks, last_chunk = ragged.slice_by_size(n_bytes, BLOCK_BYTES)
        yield from (
            runs[bounds[chunk.start] : bounds[chunk.stop]] for chunk in full_chunks
        )
        pending = [runs[bounds[last_chunk.start] :]]
    yield from pending


def _build_suffix_ranges(
    origins: pa.Array, relative_offsets: np.ndarray | int, sizes: np.ndarray
) -> pa.RecordBatch:
    starts = origins.field("start").to_numpy() + relative_offsets
    columns = [origins.field("key"), starts.astype(np.int32), sizes.astype(np.int32)]
    return pa.record_batch(columns, names=["key", "start", "size"])


def _remove_duplicate_spans(batches: Batches, depth: int) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        deduped_texts, spans = [], []
        range_columns = (
            _unflatten_ranges(batch[name]) for name in ("contested", "firsts")
        )
        for text, candidates, first_occurrences in zip(
            batch["text"].to_pylist(), *range_columns
        ):
            spans.append(_compute_duplicate_spans(candidates, first_occurrences, depth))
            offsets = [0, *spans[-1].ravel().tolist(), len(text)]
            deduped_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
                )
            )
        bounds = pa.StructArray.from_arrays(
            np.concatenate(spans).T.copy(), ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "kept": pa.array(deduped_texts, pa.binary()),
                "spans": ragged.pack_lists(
                    bounds, np.array([len(doc_spans) for doc_spans in spans])
                ),
            }
        )


def _unflatten_ranges(flat_ranges: pa.Array) -> list[np.ndarray]:
    """Convert the output of ``_flatten_ranges`` to an array of (start, stop) pairs per row."""
    endpoints, lengths = ragged.unpack_lists(flat_ranges)
    return np.split(
        endpoints.to_numpy().astype(np.int64).reshape(-1, 2),
        np.cumsum(lengths // 2)[:-1],
    )


def _compute_duplicate_spans(
    candidates: np.ndarray, first_occurrences: np.ndarray, depth: int
) -> np.ndarray:
    """Return the merged byte ranges covered by candidate suffixes that aren't first occurrences."""
    starts = np.sort(np.concatenate([candidates[:, 0], first_occurrences[:, 1]]))
    stops = np.sort(np.concatenate([candidates[:, 1], first_occurrences[:, 0]]))
    is_duplicate = starts < stops
    if not is_duplicate.any():
        return candidates[:0]
    starts = starts[is_duplicate]
    stops = stops[is_duplicate] + depth - 1
    is_gap = starts[1:] > stops[:-1]
    return np.column_stack(
        [starts[np.append(True, is_gap)], stops[np.append(is_gap, True)]]
    )
