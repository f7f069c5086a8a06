"""Near-duplicate detection with SimHash fingerprints and a generalised pigeonhole index.

Documents with equal fingerprints share one node. Every node is indexed once per part, probes the
buckets within its own thresholds, and verifies the candidates by their full Hamming distance. Each
task emits only a spanning forest of its verified edges, and connected components over those
forests give the duplicate groups.

Large clusters of near duplicates avoid an all-pairs comparison. In a skewed bucket each probe is
first compared with just one block of entries, which already connects most of the cluster. A second
pass verifies all of the bucket's candidate pairs except those within its largest component.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starweave.llm import pigeonhole, ragged
from starweave.llm.documents import (
    KEY_TYPE,
    document_key,
    select_documents_by_key,
    text_bytes,
)
from starweave.llm.pigeonhole import N_BITS, ProbePlan
from starweave.llm.tasks import Batches, map_batches, store
from starweave.operators.groups import connected_components
from starweave.plans.joins import lookup, repartitioned_join

HASH_SEED = 42

# Number of shingles whose bits are counted at once; a count must fit in 16 bits.
SHINGLES_PER_BLOCK = 1 << 15

# A bucket with more entries is treated as skewed and split into blocks of about this size.
BLOCK_SIZE = 512

# Number of candidate pairs that a task verifies at once.
PAIRS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class SimHashParams:
    """The shingle size in words and the maximum Hamming distance between matching fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < N_BITS:
            raise ValueError(f"Out of range: {self}")


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle, including duplicates.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and each shingle joins its
    words with spaces. A text with too few words produces one shorter shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash (strict bitwise majority of shingle hashes), or 0 if blank."""
    hashes = hash_shingles(text, shingle_words)
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
        bits = pigeonhole.to_bit_matrix(hashes[start : start + SHINGLES_PER_BLOCK])
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def find_near_duplicates(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, key, leader`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``leader`` is the key of
    that document. ``fingerprint`` is a signed 64-bit integer. Null, empty and blank texts have
    fingerprint 0, which is matched like any other, and long texts are not truncated. A document
    with a null id is the leader only if all ids in its component are null. Ties on id go to the
    smaller key, and duplicate rows get the same result. Empty input produces empty output.
    """
    texts = docs.select(document_key(), text_bytes().alias("text"))
    schema = f"key {KEY_TYPE}, fingerprint bigint"
    fingerprints = store(
        map_batches(texts, _compute_fingerprints, schema, params.shingle_words)
    )
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    roots = find_hamming_components(nodes.select("fingerprint"), params.max_distance)
    nodes_with_roots = store(
        lookup(nodes, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    leaders = store(
        nodes_with_roots.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    )
    node_leaders = store(
        lookup(nodes_with_roots, leaders, "root").select("fingerprint", "leader")
    )
    return lookup(fingerprints, node_leaders, "fingerprint", counts=nodes).select(
        "key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "key",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Keep only the leader row of each ``find_near_duplicates`` group, with all columns."""
    groups = find_near_duplicates(docs, params)
    return select_documents_by_key(
        docs, groups.filter("key = leader").select("key").distinct()
    )


def find_hamming_components(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Map each matched ``fingerprint`` to the ``root`` of its connected component.

    ``nodes`` must be materialised and distinct. The root is the smallest fingerprint in the
    component, and has no row of its own.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.withColumn("root", col("fingerprint"))
    n_parts = pigeonhole.choose_n_parts(n_nodes, max_distance)
    parts = pigeonhole.group_bits(
        _sum_counters(nodes, _count_bit_cooccurrences), n_nodes, n_parts
    )
    histograms = _sum_counters(nodes, partial(pigeonhole.slice_histograms, parts=parts))
    plan = ProbePlan(parts, histograms, max_distance)

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = tiles.select("queries", "entries")
        return map_batches(
            candidates,
            _verify_candidates,
            "fingerprint bigint, root bigint",
            max_distance,
        )

    entries = store(
        map_batches(
            nodes, _build_index_entries, "bucket bigint, fingerprint bigint", plan
        )
    )
    probes = map_batches(
        nodes, _generate_probes, "bucket bigint, queries array<bigint>", plan
    )
    index = _Blocks.of(entries, "entries")
    roots = connected_components(find_edges(index.one_block_each(probes))).toDF(
        "fingerprint", "root"
    )
    if index.crowded.isEmpty():
        return roots
    queries = probes.select("bucket", explode("queries").alias("fingerprint"))
    skewed_sides = (
        lookup(side, index.crowded, "bucket", "left_semi")
        for side in (queries, entries)
    )
    extra_edges = find_edges(_build_candidate_tiles(*skewed_sides, roots))
    return connected_components(roots.union(extra_edges)).toDF("fingerprint", "root")


@dataclass(frozen=True)
class _Blocks:
    """Materialised ``lists`` of fingerprints, keyed by ``bucket, block``.

    ``crowded`` holds ``n_blocks`` for each skewed bucket.
    """

    lists: DataFrame
    crowded: DataFrame

    @classmethod
    def of(cls, bucketed: DataFrame, name: str) -> "_Blocks":
        """Group materialised ``bucket, fingerprint`` rows into the array column ``name``."""
        sizes = bucketed.groupBy("bucket").agg(
            ceil(F.count("*") / BLOCK_SIZE).alias("n_blocks")
        )
        skewed = store(sizes.filter(col("n_blocks") > 1))
        blocks = lookup(bucketed, skewed, "bucket").groupBy(
            "bucket", _block_id("fingerprint")
        )
        return cls(store(blocks.agg(collect_list("fingerprint").alias(name))), skewed)

    def one_block_each(self, probes: DataFrame) -> DataFrame:
        """Join each ``queries`` list to a block of its bucket (the whole bucket unless skewed)."""
        with_block_counts = lookup(probes, self.crowded, "bucket")
        salted_probes = with_block_counts.select(
            "bucket", _block_id("queries"), "queries"
        )
        return lookup(salted_probes, self.lists, ["bucket", "block"], "inner")

    def copied_along(
        self, other: "_Blocks", own_axis: str, other_axis: str
    ) -> DataFrame:
        """Replicate each list once per block of ``other`` in its bucket, forming a tile grid."""
        block_ids = explode(sequence(lit(0), coalesce("n_blocks", lit(1)) - 1))
        replicated = lookup(self.lists, other.crowded, "bucket").withColumn(
            other_axis, block_ids
        )
        return replicated.withColumnRenamed("block", own_axis).drop("n_blocks")


def _block_id(column: str) -> Column:
    return pmod(xxhash64(column), coalesce("n_blocks", lit(1))).alias("block")


def _build_candidate_tiles(
    queries: DataFrame, entries: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build bounded ``queries, entries`` lists covering all possibly unconnected candidate pairs.

    Each bucket is split in two. The even one pairs queries outside the bucket's largest component
    with all entries. The odd one pairs queries inside that component with the entries outside it.
    """

    def add_roots(bucketed: DataFrame) -> DataFrame:
        joined = lookup(bucketed, roots, "fingerprint")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    entries = store(add_roots(entries))
    sizes = entries.groupBy("bucket", "root").count()
    largest = store(
        sizes.groupBy("bucket").agg(max_by("root", "count").alias("largest"))
    )
    queries = lookup(add_roots(queries), largest, "bucket").selectExpr(
        "2 * bucket + int(root = largest) AS bucket", "fingerprint"
    )
    entries = lookup(entries, largest, "bucket").selectExpr(
        "explode(sequence(2 * bucket, 2 * bucket + int(root != largest))) AS bucket",
        "fingerprint",
    )
    rows = _Blocks.of(store(queries), "queries")
    columns = _Blocks.of(store(entries), "entries")
    return repartitioned_join(
        rows.copied_along(columns, "row", "column"),
        columns.copied_along(rows, "column", "row"),
        ["bucket", "row", "column"],
    )


def _sum_counters(
    nodes: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape counter arrays returned by ``count`` over all fingerprints."""
    total = count(np.empty(0, np.int64))

    def sum_batches(batches: Batches) -> Batches:
        counters = sum(
            (count(batch["fingerprint"].to_numpy()) for batch in batches), total
        )
        cells = np.flatnonzero(counters)
        yield pa.record_batch({"cell": cells, "n": counters.ravel()[cells]})

    sums = (
        map_batches(nodes, sum_batches, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        unsigned = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
        signed = np.array(unsigned, np.uint64).view(np.int64)
        yield pa.record_batch({"key": batch["key"], "fingerprint": signed})


def _build_index_entries(batches: Batches, plan: ProbePlan) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        buckets = plan.buckets(fingerprints)
        yield pa.record_batch(
            {
                "bucket": buckets.ravel(),
                "fingerprint": np.tile(fingerprints, len(buckets)),
            }
        )


def _generate_probes(batches: Batches, plan: ProbePlan) -> Batches:
    """Yield probes grouped by bucket into lists of at most ``BLOCK_SIZE`` queries."""
    for batch in batches:
        for buckets, queries in plan.probes(batch["fingerprint"].to_numpy()):
            order = np.argsort(buckets, kind="stable")
            buckets = buckets[order]
            is_list_start = np.append(True, buckets[1:] != buckets[:-1])
            is_list_start[::BLOCK_SIZE] = True
            starts = np.flatnonzero(is_list_start)
            query_lists = ragged.pack_lists(
                queries[order], np.diff(starts, append=len(buckets))
            )
            yield pa.record_batch({"bucket": buckets[starts], "queries": query_lists})


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Yield a spanning forest of the pairs within ``max_distance`` for each batch of tiles."""
    for batch in batches:
        queries, n_queries = ragged.unpack_lists(batch["queries"])
        entries, n_entries = ragged.unpack_lists(batch["entries"])
        nodes, node_indices = np.unique(
            np.concatenate([queries, entries]), return_inverse=True
        )
        queries, entries = node_indices[: len(queries)], node_indices[len(queries) :]
        entry_starts = np.repeat(ragged.lengths_to_offsets(n_entries)[:-1], n_queries)
        n_candidates = np.repeat(n_entries, n_queries)

        roots = np.arange(len(nodes))
        for chunk in ragged.slice_by_size(n_candidates, PAIRS_PER_STEP):
            left = np.repeat(queries[chunk], n_candidates[chunk])
            right = entries[
                ragged.concat_ranges(entry_starts[chunk], n_candidates[chunk])
            ]
            distance = np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            matches = np.flatnonzero(distance <= max_distance)
            roots = _merge_components(roots, left[matches], right[matches])
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges by hooking and pointer jumping, and map each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
