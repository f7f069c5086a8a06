"""Top-k nearest businesses by Jaccard similarity of their raters, without a similarity threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    stack,
    struct,
    xxhash64,
)

from starweave.functions.similarity import jaccard
from starweave.operators.bots import Bots
from starweave.operators.co_ratings import PairAggregationSpec
from starweave.operators.histories import Histories
from starweave.operators.matrix import RatingMatrix, RatingTotals
from starweave.operators.sets import CHUNK_SIZE, PackedSets, member_idx
from starweave.plans.joins import (
    materialize_for_salting,
    lookup,
    lookup_both,
    salted_lookup,
    repartition_for_fanout,
    add_column_suffix,
    union_all,
)
from starweave.plans.ordering import top_k
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS
from starweave.sources.literals import create_small_df

_PAIR_COLUMNS = ["idx1", "idx2", "size1", "size2", "n_common"]


def count_common_members(
    matrix: RatingMatrix, sets: PackedSets, bots: Bots
) -> DataFrame:
    """Return the pairs of rater sets that share at least two members, with ``n_common``.

    Pairs that share only bots may be omitted.
    """
    raters = sets.memberships().filter(col("size") > 1)
    ratings = raters.select(
        member_idx().alias("user_id"), struct("idx").alias("rating")
    )
    totals = RatingTotals(
        matrix.users.withColumn("user_id", col("idx")), matrix.businesses
    )
    pair_spec = PairAggregationSpec(min_common=2, terms={}, bots=bots.idxs, fields={})
    pair_counts = pair_spec.of(Histories.gather(ratings, totals).stored())
    return lookup_both(pair_counts, sets.sizes, "idx")


def nearest_businesses(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of each business.

    The output columns are ``business_id, rank, similar_id, n_common, similarity``. Neighbours are
    ranked by Jaccard similarity, then number of common raters, then id.

    The result is exact even though pairs with one common rater are pruned: among those, a smaller
    rater set means a higher similarity, so only each rater's ``k + 1`` smallest businesses can
    qualify. Pairs that share only bots are pruned the same way, with each combination of bots
    treated as one rater.
    """
    matrix = RatingMatrix.of_raters(ratings)
    sets = PackedSets.of(matrix, BUSINESS)
    bots = Bots.of(matrix, sets)
    multi_overlap = materialize(
        _top_k_similar(
            _symmetrize_pairs(count_common_members(matrix, sets, bots)), "idx", k
        )
    )
    parts = [
        multi_overlap.select(*_PAIR_COLUMNS),
        _single_overlap_candidates(sets, multi_overlap, k),
    ]
    if bots.classes is not None:
        parts.append(_bot_overlap_candidates(sets, bots.classes, k))
    candidates = (
        union_all(parts)
        .groupBy("idx1", "idx2", "size1", "size2")
        .agg(F.max("n_common").alias("n_common"))
    )
    top_pairs = _top_k_similar(candidates, "idx", k)
    if sets.has_copies:
        id_pairs = _expand_sets_to_ids(sets, top_pairs, k)
    else:
        id_pairs = lookup_both(top_pairs, sets.names, "idx")
    return id_pairs.select(
        col("id1").alias("business_id"),
        "rank",
        col("id2").alias("similar_id"),
        "n_common",
        "similarity",
    )


def _top_k_similar(pairs: DataFrame, key: str, k: int) -> DataFrame:
    order = [desc("similarity"), desc("n_common"), f"{key}2"]
    return top_k(pairs.withColumn("similarity", jaccard()), [f"{key}1"], order, k)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = ("idx1", "idx2", "size1", "size2")
    backward = ("idx2", "idx1", "size2", "size1")
    return pairs.select(stack(lit(2), *forward, *backward), "n_common").toDF(
        *_PAIR_COLUMNS
    )


def _single_overlap_candidates(
    sets: PackedSets, multi_overlap: DataFrame, k: int
) -> DataFrame:
    """Pair each business whose top ``k`` can still change with its raters' smallest businesses."""
    memberships = sets.memberships().select("member", "idx", "size")
    # With one common rater, the similarity is at most 1 / size.
    finalized = multi_overlap.filter(
        (col("rank") == k) & (col("similarity") > 1 / col("size1"))
    )
    chunks = lookup(
        sets.sized_chunks, finalized.selectExpr("idx1 AS idx"), "idx", "left_anti"
    )
    query_memberships = chunks.select(explode("members").alias("member"), "idx", "size")
    return _pair_with_smallest_sets(query_memberships, memberships, lit(1), k)


def _bot_overlap_candidates(
    sets: PackedSets, bot_classes: DataFrame, k: int
) -> DataFrame:
    """Pair each business with the smallest businesses for each combination of bots it can share."""
    bot_masks = [row.bots for row in bot_classes.select("bots").distinct().collect()]
    overlaps = {
        (mask, mask & other_mask) for mask in bot_masks for other_mask in bot_masks
    }
    multi_bot_overlaps = [overlap for overlap in overlaps if overlap[1].bit_count() > 1]
    overlap_masks = materialize(
        create_small_df(
            bot_classes.sparkSession, multi_bot_overlaps, "bots int, member int"
        )
    )
    classes_with_size = lookup(bot_classes, sets.sizes.select("idx", "size"), "idx")
    memberships = materialize(
        lookup(classes_with_size, overlap_masks, "bots", "inner").drop("bots")
    )
    return _pair_with_smallest_sets(memberships, memberships, bit_count("member"), k)


def _pair_with_smallest_sets(
    query_memberships: DataFrame, memberships: DataFrame, n_common: Column, k: int
) -> DataFrame:
    """Pair each set in ``query_memberships`` with the ``k`` smallest sets that overlap it."""
    smallest_sets = materialize(
        top_k(memberships, ["member"], ["size", "idx"], k + 1)
        .groupBy("member")
        .agg(collect_list(struct("idx", "size")).alias("smallest"))
    )
    query_memberships = materialize_for_salting(
        repartition_for_fanout(
            add_column_suffix(query_memberships, "1", ["member"]), "idx1", "member"
        ),
        smallest_sets,
    )
    # Salt by set size: a small set's pairs are reduced in one task, a large set's in several.
    salt = pmod(xxhash64("member"), ceil(col("size1") / CHUNK_SIZE)).alias("part")
    pairs = (
        salted_lookup(query_memberships, smallest_sets, "member")
        .select(
            "*", inline("smallest").alias("idx2", "size2"), n_common.alias("n_common")
        )
        .filter(col("idx1") != col("idx2"))
        .select(*_PAIR_COLUMNS, salt)
    )
    pairs = repartition_for_fanout(pairs, "idx1", "part").distinct()
    return top_k(pairs, ["idx1", "part", "n_common"], ["size2", "idx2"], k).select(
        *_PAIR_COLUMNS
    )


def _expand_sets_to_ids(sets: PackedSets, top_pairs: DataFrame, k: int) -> DataFrame:
    """Expand set pairs to id pairs. Only a set's first ``k + 1`` ids can rank in a top ``k``."""
    first_ids = materialize(top_k(sets.names, ["idx"], ["id"], k + 1).drop("rank"))
    pairs = sets.with_copy_pairs(top_pairs.select(*_PAIR_COLUMNS))
    with_neighbor_ids = lookup(pairs, add_column_suffix(first_ids, "2"), "idx2")
    id_pairs = lookup(
        add_column_suffix(sets.names, "1"),
        materialize(with_neighbor_ids),
        "idx1",
        "inner",
    )
    return _top_k_similar(id_pairs.filter(col("id1") != col("id2")), "id", k)
