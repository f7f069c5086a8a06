"""Exact top-k inner product search using Fagin's threshold algorithm.

Vectors and queries are each split into blocks of bounded size, with one task per pair of blocks.
A task sorts its vectors once per dimension and scans those lists. The values at the current depth
bound the score of every unseen vector, so a query terminates once its k-th score exceeds that
bound (Fagin, Lotem and Naor 2003). The per-block top-k results are then merged.
"""

import math
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from starweave.llm import ragged
from starweave.llm.tasks import ship_library, store
from starweave.plans.joins import repartition_for_fanout
from starweave.plans.ordering import top_k

# Blocks are made smaller than the maximum only to give every core one.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1 << 10, 1 << 16

# Number of queries that share one scan of the lists, and number of vectors scored per step.
QUERIES_PER_WALK, VECTORS_PER_STEP = 128, 4096

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)


def quantise_vector(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or not finite.

    Scaled components are clamped to [-2**62, 2**62].
    """
    doubles = vector.cast("array<double>")
    limit = lit(2.0**62)
    is_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    quantised = transform(
        doubles, lambda x: floor(greatest(least(x * scale, limit), -limit))
    )
    return when(is_finite, quantised)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise ``vec_id, embedding`` rows into the ``vec_id, vector`` schema used for search."""
    return embeddings.select(
        "vec_id", quantise_vector(col("embedding"), scale).alias("vector")
    )


def find_top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring vectors per query.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded, so an empty one scores 0, and scores are clamped to 64 bits. Every row of
    ``vectors`` is a candidate, including duplicates. Queries are deduplicated by id, keeping the
    greatest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = store(_filter_valid_vectors(vectors))
    queries = store(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    n_vectors = vectors.count()
    n_queries = queries.count()
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_vectors // MIN_BLOCK_ROWS
    )
    n_vector_blocks = max(math.ceil(n_vectors / MAX_BLOCK_ROWS), target_parallelism, 1)
    n_query_blocks = max(math.ceil(n_queries / MAX_BLOCK_ROWS), 1)

    ship_library(spark)
    candidates = (
        _group_by_tile(vectors, ("row", n_vector_blocks), ("column", n_query_blocks))
        .cogroup(
            _group_by_tile(
                queries, ("column", n_query_blocks), ("row", n_vector_blocks)
            )
        )
        .applyInArrow(
            lambda block, query_block: _search_block(block, query_block, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A block of vectors with row indices sorted by descending value in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0)[::-1].astype(np.int32)
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores, padded with ``NO_SCORE``, and their vector ids.

        Lists are scanned from the top for positive components and from the bottom for negative
        ones. Queries advance in lockstep and share candidates, but each terminates independently.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros_like(scores)
        is_seen = np.zeros(len(self.ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            active_queries = queries[active]
            next_depth = depth + depth // 2 + 1
            from_top = self.lists[depth:next_depth, (active_queries >= 0).any(axis=0)]
            from_bottom = self.lists[::-1][
                depth:next_depth, (active_queries < 0).any(axis=0)
            ]
            candidates = np.union1d(from_top, from_bottom)
            new_rows = candidates[~is_seen[candidates]]
            is_seen[new_rows], depth = True, next_depth
            for start in range(0, len(new_rows), VECTORS_PER_STEP):
                rows = new_rows[start : start + VECTORS_PER_STEP]
                new_scores = _inner_products(active_queries, self.vectors[rows])
                new_scores[query_ids[active, None] == self.ids[rows]] = NO_SCORE
                merged = _merge_top_k(
                    scores[active], ids[active], new_scores, self.ids[rows]
                )
                scores[active], ids[active] = merged
                self.n_scored += new_scores.size
            if is_seen.all():
                break
            # Continue on ties: an unseen vector matching the k-th score might have a smaller id.
            active = active[scores[active, -1] <= self._bounds(active_queries, depth)]
        return scores, ids

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's score upper bound for vectors at ``depth`` or beyond in all lists."""
        dimensions = np.arange(self.vectors.shape[1])
        frontier = self.vectors[self.lists[[depth, -1 - depth]], dimensions]
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return _inner_products(queries_by_sign, frontier.reshape(1, -1))[:, 0]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products between the rows of two integer matrices.

    Doubles are exact unless the norms are very large; those pairs fall back to Python integers.
    """
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    norm_products = np.outer(
        np.linalg.norm(left_floats, axis=1), np.linalg.norm(right_floats, axis=1)
    )
    may_lose_precision = norm_products >= 2.0**52
    products = np.where(may_lose_precision, 0, left_floats @ right_floats.T).astype(
        np.int64
    )
    for i, j in zip(*np.nonzero(may_lose_precision)):
        exact = sum(map(mul, left[i].tolist(), right[j].tolist()))
        products[i, j] = max(min(exact, MAX_SCORE), -MAX_SCORE)
    return products


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's sorted top-k ``scores`` and ``ids``."""
    n_queries, k = scores.shape
    scores = np.hstack([scores, new_scores])
    ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    query_indices, positions = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    )
    order = np.lexsort(
        (
            ids[query_indices, positions],
            ~scores[query_indices, positions],
            query_indices,
        )
    )
    top_indices = positions[order][
        np.searchsorted(query_indices, np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return np.take_along_axis(scores, top_indices, axis=1), np.take_along_axis(
        ids, top_indices, axis=1
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _group_by_tile(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Group by tile, hashing rows along ``hash_axis`` and replicating them along ``replica_axis``.

    The hash includes the input partition id so that duplicate rows also spread across blocks.
    """
    block_id = pmod(
        xxhash64("vec_id", "vector", spark_partition_id()), lit(hash_axis[1])
    )
    tiled = df.withColumn(hash_axis[0], block_id.cast("int")).withColumn(
        replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
    )
    return repartition_for_fanout(tiled, "row", "column").groupBy("row", "column")


def _search_block(block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(query_block):
        vectors, queries = _to_padded_matrices(block, query_block)
        sorted_lists = SortedLists(block["vec_id"].to_numpy(), vectors)
        query_ids = query_block["vec_id"]
        for start in range(0, len(query_block), QUERIES_PER_WALK):
            batch_query_ids = query_ids[start : start + QUERIES_PER_WALK].to_numpy()
            scores, ids = sorted_lists.search(
                batch_query_ids, queries[start : start + QUERIES_PER_WALK], k
            )
            query_indices, ranks = np.nonzero(scores != NO_SCORE)
            results.append(
                [
                    batch_query_ids[query_indices],
                    ids[query_indices, ranks],
                    scores[query_indices, ranks],
                ]
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    unpacked = [
        ragged.unpack_lists(table["vector"].combine_chunks()) for table in tables
    ]
    width = max(lengths.max(initial=1) for _, lengths in unpacked)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, (values, lengths) in zip(matrices, unpacked):
        matrix[np.arange(width) < lengths[:, None]] = values.to_numpy()
    return matrices
