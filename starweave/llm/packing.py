"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are tokenized, split only if they exceed the sequence length, and repartitioned
round-robin so that hot sources and duplicates can't cause skew. Each task packs one bounded pool
at a time, sequence by sequence (Gupta and Ho 1999; Fleszar and Hindi 2002): it takes the longest
remaining piece, fills as much of the sequence as possible with a bitset subset-sum search, and
removes those pieces. Pieces of underfilled sequences are carried over to the next pool.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from starweave.llm import ragged
from starweave.llm.documents import text_bytes
from starweave.llm.tasks import Batches, map_batches
from starweave.llm.tokenizing import BATCH_BYTES, Vocabulary
from starweave.session import shuffle_partitions

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Number of low bits in a sequence id used for the counter. The high bits hold the partition id.
SEQUENCE_BITS = 32

# Approximate minimum text size per task, since every task ends with a partly filled sequence.
MIN_TASK_BYTES = 16 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids, sequence_id, offset`` for each document piece.

    A document longer than ``capacity`` tokens is split into pieces of that size plus a remainder.
    ``start`` is the piece's token offset in its document, and ``offset`` that in its sequence.
    ``ids`` holds little-endian unsigned 32-bit integers. A pool holds about ``pool_bytes``.

    A null or empty text produces one piece containing only the end id. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are assigned in hash
    order. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    pieces = map_batches(texts, _tokenize_and_split, PIECE_SCHEMA, vocabulary, capacity)
    n_partitions = min(
        math.ceil(n_bytes / MIN_TASK_BYTES), shuffle_partitions(docs.sparkSession)
    )
    # Sorting by hash mixes piece lengths and keeps packing deterministic across task retries.
    shuffled = pieces.repartition(n_partitions).sortWithinPartitions(
        xxhash64("doc_id", "piece", "ids")
    )
    output_schema = f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    return map_batches(shuffled, _pack_partition, output_schema, capacity, pool_bytes)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids``, with their ``doc_ids`` and start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", concatenated_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def pack_minimum_slack_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``, with every item in exactly one bin."""
    indices_by_length: dict[int, list[int]] = {}
    for index in reversed(range(len(lengths))):
        indices_by_length.setdefault(lengths[index], []).append(index)
    counts = Counter(lengths)
    sorted_lengths = sorted(counts)

    def pop_item(length: int) -> int:
        counts[length] -= 1
        if not counts[length]:
            sorted_lengths.remove(length)
        return indices_by_length[length].pop()

    while sorted_lengths:
        longest = sorted_lengths[-1]
        first = pop_item(longest)
        yield [
            first,
            *map(
                pop_item, solve_subset_sum(sorted_lengths, counts, capacity - longest)
            ),
        ]


def solve_subset_sum(
    sorted_lengths: list[int], counts: Counter, capacity: int
) -> list[int]:
    """Select lengths from ``counts`` with the largest sum that does not exceed ``capacity``.

    ``sorted_lengths`` must be ascending. Bit s of the bitset is set if a subset of the items so far
    sums to s. Long items are tried first and the search stops at an exact fit, which saves the
    short ones to fill gaps in later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, history = 1, []
    for index in reversed(range(bisect_right(sorted_lengths, capacity))):
        length = sorted_lengths[index]
        for _ in range(min(counts[length], capacity // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break

    selected = []
    target = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not (previous_sums >> target) & 1:
            selected.append(length)
            target -= length
    return selected[::-1]


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Batches:
    for batch in ragged.split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, n_tokens = vocabulary.encode(batch["text"])
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = ragged.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": ragged.pack_binary(ids, ragged.lengths_to_offsets(lengths)),
            }
        )


def _pack_partition(batches: Batches, capacity: int, pool_bytes: int) -> Batches:
    return ragged.split_batches_by_bytes(
        _pack_pools(batches, capacity, pool_bytes), "ids", BATCH_BYTES
    )


def _pack_pools(batches: Batches, capacity: int, pool_bytes: int) -> Batches:
    sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
    pool = []
    n_bytes = 0
    for batch in ragged.split_batches_by_bytes(batches, "ids", pool_bytes // 8):
        if n_bytes >= pool_bytes:
            packed, has_slack = _assign_to_sequences(
                pa.concat_batches(pool), capacity, sequence_ids
            )
            underfilled = packed.filter(has_slack).select(batch.schema.names)
            # Skip the carry-over if most sequences are underfilled, as it would fill the next pool.
            pool = [underfilled] if 2 * underfilled.nbytes < n_bytes else []
            n_bytes = underfilled.nbytes if pool else 0
            yield packed.filter(~has_slack) if pool else packed
        pool.append(batch)
        n_bytes += batch.nbytes
    if pool:
        yield _assign_to_sequences(pa.concat_batches(pool), capacity, sequence_ids)[0]


def _assign_to_sequences(
    pool: pa.RecordBatch, capacity: int, sequence_ids: Iterator[int]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Add ``sequence_id`` and ``offset``; also return a mask of pieces in underfilled sequences."""
    lengths = pool["length"].to_pylist()
    assigned_ids, offsets, slack = np.empty((3, len(pool)), np.int64)
    for indices, sequence_id in zip(
        pack_minimum_slack_bins(lengths, capacity), sequence_ids
    ):
        *offsets[indices], n_tokens = accumulate(
            (lengths[index] for index in indices), initial=0
        )
        assigned_ids[indices], slack[indices] = sequence_id, capacity - n_tokens
    packed = pool.append_column("sequence_id", pa.array(assigned_ids))
    return packed.append_column("offset", pa.array(offsets)), slack > 0
