"""LSH evaluation reports: recall by similarity, and the cost of alternative band layouts.

Both reports count pairs exactly. Where the number of pairs can grow quadratically (identical sets,
sets in a hot bucket, sets sharing one rater or several bots), counts are derived from histograms
without enumerating the pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    bit_count,
    call_function,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starweave.functions.minhash import N_BANDS, N_HASHES, band_length, bands
from starweave.operators.bots import Bots
from starweave.operators.buckets import Buckets
from starweave.operators.jaccard import Threshold, smaller_first, verify
from starweave.operators.lsh import RankHasher, with_crowd_candidates
from starweave.operators.matrix import RatingMatrix
from starweave.operators.nearest import count_common_members
from starweave.operators.sets import PAIR_COLUMNS, SET_COLUMNS, PackedSets, n_real_pairs
from starweave.plans.joins import lookup, lookup_both, tiled_self_join, union_all
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS

SIMILARITY_BINS = 10


@dataclass(frozen=True)
class _Banding:
    """LSH bucket assignments of the rater sets under one or more band layouts.

    The materialized ``signed`` table has each set's MinHash ``signature``. ``crowds`` lists the hot
    buckets, if any, per set and ``n_bands``. The sets are built from ``matrix``, in which a user's
    ``idx`` is the rank used as the hash input.
    """

    matrix: RatingMatrix
    sets: PackedSets
    signed: DataFrame
    buckets: Buckets
    crowds: DataFrame

    @classmethod
    def of(cls, matrix: RatingMatrix, layouts: Sequence[int]) -> "_Banding":
        hasher = RankHasher.of_users(matrix.users.drop("idx"))
        matrix = replace(
            matrix, users=hasher.ranks.withColumnRenamed("user_idx", "idx")
        )
        sets = PackedSets.of(matrix, BUSINESS)
        layout_buckets = (
            struct(
                lit(n_bands).alias("n_bands"),
                array_distinct(bands("signature", N_HASHES, n_bands)).alias("buckets"),
            )
            for n_bands in layouts
        )
        signatures = materialize(hasher.set_signatures(sets))
        bucketed = signatures.select(*SET_COLUMNS, inline(array(*layout_buckets)))
        entries = bucketed.withColumn("bucket", explode("buckets")).drop("buckets")
        buckets = Buckets.of(entries, ["bucket", "n_bands"])
        hot_buckets = buckets.crowded.groupBy("idx", "n_bands").agg(
            sort_array(collect_list("bucket")).alias("crowds")
        )
        return cls(matrix, sets, signatures, buckets, materialize(hot_buckets))

    def listed_candidates(self) -> DataFrame:
        """Return the pairs of sets that share a bucket but no hot bucket, per ``n_bands``."""
        annotated = replace(
            self.buckets, ordinary=self._with_crowds(self.buckets.ordinary)
        )
        candidates = annotated.mates().filter(smaller_first() & ~_shares_hot_bucket())
        return candidates.select("n_bands", *PAIR_COLUMNS).distinct()

    def counted_candidates(self) -> DataFrame:
        """Return ``n_bands, n_pairs`` counts for the pairs that share a hot bucket.

        Each pair is counted only in its first shared hot bucket.
        """
        entries = self._with_crowds(self.buckets.crowded)
        pair_counts = _count_pairs(entries, self.buckets.keys, ["crowds"])
        return pair_counts.filter(
            "bucket = array_min(array_intersect(crowds1, crowds2))"
        )

    def layouts_finding(self, pairs: DataFrame, layouts: Sequence[int]) -> DataFrame:
        """Return one row per pair of sets and ``n_bands`` under which they share a bucket."""

        def layout_if_collision(n_bands: int) -> Column:
            buckets = (
                bands(f"signature{suffix}", N_HASHES, n_bands) for suffix in "12"
            )
            return when(arrays_overlap(*buckets), n_bands)

        with_signatures = lookup_both(
            pairs, self.signed.select("idx", "signature"), "idx"
        )
        matching_layouts = array_compact(array(*map(layout_if_collision, layouts)))
        return with_signatures.withColumn("n_bands", explode(matching_layouts))

    def pairs_of_copies(self) -> DataFrame:
        """Return one row with ``n_pairs``, the number of pairs of identical (deduplicated) sets."""
        return self.sets.sizes.selectExpr(
            "sum(n_copies * (n_copies - 1) div 2) AS n_pairs"
        )

    def _with_crowds(self, entries: DataFrame) -> DataFrame:
        return lookup(entries, self.crowds, ["idx", "n_bands"])


def recall_by_similarity(ratings: DataFrame, n_bands: int = N_BANDS) -> DataFrame:
    """Report LSH recall over pairs with a common rater, per exact similarity bin (``tenth``)."""
    banding = _Banding.of(RatingMatrix.of_raters(ratings), [n_bands])
    matrix = banding.matrix
    sets = banding.sets
    hot_buckets = banding.crowds.drop("n_bands")
    bots = Bots.of(matrix, sets)
    shared_bots = F.col("bots1").bitwiseAND(F.col("bots2"))
    n_common = F.col("n_common")
    n_pairs = F.col("n_pairs")
    n_bots = bit_count(shared_bots)

    # Count each pair once per common rater, assuming that rater is the only overlap. Shared bots
    # are counted as one group, under the lowest set bit.
    memberships = lookup(_memberships_with_bits(sets, bots), hot_buckets, "idx")
    per_rater = _count_pairs(memberships, ["member", "bit"], ["size", "crowds", "bots"])
    per_rater = per_rater.filter(F.col("bit") == shared_bots.bitwiseAND(-shared_bots))

    # For pairs with a larger overlap, subtract those counts and add the pair to its correct bin.
    corrections = array(
        struct(
            _similarity_bin(lit(1)),
            ((n_bots - n_common) * n_real_pairs()).alias("n_pairs"),
        ),
        struct(
            _similarity_bin(n_bots),
            (-least(n_bots, lit(1)) * n_real_pairs()).alias("n_pairs"),
        ),
        struct(_similarity_bin(n_common), n_real_pairs().alias("n_pairs")),
    )
    overlaps = lookup_both(count_common_members(matrix, sets, bots), hot_buckets, "idx")
    overlaps = bots.with_class(bots.with_class(overlaps, "1"), "2")

    hot_bucket_hits = when(_shares_hot_bucket(), n_pairs).alias("n_found")
    candidates = sets.count_common(banding.listed_candidates()).filter(n_common > 0)
    counts = [
        per_rater.select(
            _similarity_bin(greatest(n_bots, lit(1))), n_pairs, hot_bucket_hits
        ),
        overlaps.select("*", inline(corrections)).select(
            "tenth", n_pairs, hot_bucket_hits
        ),
        candidates.select(_similarity_bin(n_common), n_real_pairs().alias("n_found")),
        banding.pairs_of_copies().withColumns(
            {"tenth": lit(SIMILARITY_BINS), "n_found": n_pairs}
        ),
    ]
    return (
        union_all(counts, fill_missing=True)
        .groupBy("tenth")
        .agg(_sum_or_zero("n_pairs"), _sum_or_zero("n_found"))
        .filter(n_pairs > 0)
        .withColumn("recall", try_divide("n_found", "n_pairs"))
    )


def compare_layouts(
    ratings: DataFrame,
    layouts: Sequence[int] = (4, 5, 7, 10),
    threshold: Threshold = Threshold(),
) -> DataFrame:
    """Report ``largest_bucket``, ``n_candidates`` and ``n_similar`` for each number of bands."""
    banding = _Banding.of(RatingMatrix.of_raters(ratings), layouts)
    sets, buckets = banding.sets, banding.buckets
    candidates = materialize(banding.listed_candidates())
    similar = verify(
        sets, with_crowd_candidates(candidates, sets, buckets, threshold), threshold
    )
    similar_by_layout = banding.layouts_finding(similar, layouts)
    bucket_sizes = (
        buckets.ordinary.unionByName(buckets.crowded)
        .groupBy(*buckets.keys)
        .agg(F.sum("n_copies").alias("bucket_size"))
    )
    counts = [
        # Identical sets share every bucket. This also gives each layout a row if there are no sets.
        banding.pairs_of_copies()
        .selectExpr("n_pairs AS n_candidates", "n_pairs AS n_similar")
        .withColumn("n_bands", explode(lit(list(layouts)))),
        candidates.select("n_bands", n_real_pairs().alias("n_candidates")),
        similar_by_layout.select("n_bands", n_real_pairs().alias("n_similar")),
        bucket_sizes.select("n_bands", "bucket_size"),
    ]
    if buckets.has_crowds:
        counts.append(
            banding.counted_candidates().selectExpr(
                "n_bands", "n_pairs AS n_candidates"
            )
        )
    lengths = create_map(
        *(lit(n) for b in layouts for n in (b, band_length(N_HASHES, b)))
    )
    return (
        union_all(counts, fill_missing=True)
        .groupBy("n_bands")
        .agg(
            lengths[F.col("n_bands")].alias("band_length"),
            zeroifnull(F.max("bucket_size")).alias("largest_bucket"),
            _sum_or_zero("n_candidates"),
            _sum_or_zero("n_similar"),
        )
    )


def _memberships_with_bits(sets: PackedSets, bots: Bots) -> DataFrame:
    """Return memberships with the member's ``bit`` and, for bots, the set's ``bots`` bitmask.

    ``size`` is capped because the similarity bin is always 0 once either set has more than
    ``SIMILARITY_BINS`` members per common member.
    """
    memberships = bots.with_class(sets.memberships()).withColumn("bit", bots.bit())
    memberships = memberships.withColumn("bots", expr("if(bit > 0, bots, 0)"))
    max_overlap = greatest(bit_count("bots"), lit(1))
    return memberships.withColumn(
        "size", least("size", SIMILARITY_BINS * max_overlap + 1)
    )


def _count_pairs(sets: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Count ``n_pairs`` of distinct sets per ``keys`` group, by both sets' ``attrs`` columns."""
    histogram = sets.groupBy(*keys, *attrs).agg(
        F.sum("n_copies").alias("n"),
        expr("sum(n_copies * n_copies)").alias("n_with_itself"),
    )
    left, right = (
        struct(*(F.col(col + suffix).alias(col) for col in attrs)) for suffix in "12"
    )
    same_bin_pairs = expr("(n1 * n1 - n_with_itself1) div 2")
    n_pairs = when(left < right, F.col("n1") * F.col("n2")).otherwise(same_bin_pairs)
    joined = tiled_self_join(materialize(histogram), keys)
    return joined.filter(left <= right).withColumn("n_pairs", n_pairs)


def _shares_hot_bucket() -> Column:
    return expr("arrays_overlap(crowds1, crowds2) IS TRUE")


def _similarity_bin(n_common: Column) -> Column:
    union_size = F.col("size1") + F.col("size2") - n_common
    return (
        call_function("div", n_common * SIMILARITY_BINS, union_size)
        .cast("int")
        .alias("tenth")
    )


def _sum_or_zero(name: str) -> Column:
    return zeroifnull(F.sum(name)).alias(name)
