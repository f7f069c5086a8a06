"""Estimate business similarity from bounded-size summaries instead of full rater sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    size,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
)

from starweave.functions.minhash import seeded_signature
from starweave.functions.validity import has_ids
from starweave.operators.buckets import Buckets, hashed_buckets, share_a_bucket
from starweave.operators.jaccard import Threshold, similar_businesses
from starweave.operators.sketches import rater_sketch
from starweave.plans.concurrency import run_concurrently
from starweave.plans.joins import lookup, lookup_both, repartition_for_fanout
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS_PAIR_KEYS

# Per business: a MinHash signature (20 bands of 3) and a theta sketch of 512 hashes (4 KB at most).
N_HASHES, N_BANDS, SKETCH_LG_SIZE = 60, 20, 9

# Signature agreement, as a fraction of the threshold, required to compare a pair sharing a bucket.
MIN_AGREEMENT = 0.8


def estimate_similar_pairs(
    ratings: DataFrame, threshold: Threshold = Threshold(), seed: int = 0
) -> DataFrame:
    """Return business pairs whose Jaccard similarity ``estimate`` meets the threshold.

    MinHash LSH generates the candidate pairs, and theta sketches estimate their similarity with a
    standard error of about 0.02.
    """
    by_business = ratings.filter(has_ids()).groupBy("business_id")
    signature = seeded_signature("user_id", N_HASHES, seed).alias("signature")
    signatures, sketches = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            by_business.agg(signature).select("*", hashed_buckets(N_HASHES, N_BANDS))
        ),
        lambda: materialize(
            by_business.agg(rater_sketch(SKETCH_LG_SIZE).alias("sketch"))
        ),
    )
    candidates = _find_candidate_pairs(signatures, threshold)
    # Size the union to hold both sketches so it samples at the same rate as their intersection.
    n_union = theta_sketch_estimate(
        theta_union("sketch1", "sketch2", SKETCH_LG_SIZE + 1)
    )
    n_common = theta_sketch_estimate(theta_intersection("sketch1", "sketch2"))
    return (
        lookup_both(candidates, sketches, "business_id")
        .select(*BUSINESS_PAIR_KEYS, (n_common / n_union).alias("estimate"))
        .filter(col("estimate") >= threshold.value)
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Threshold) -> DataFrame:
    """Return distinct pairs that share an LSH bucket of any size and enough signature values."""
    agreement = MIN_AGREEMENT * threshold.value
    signature_threshold = Threshold(agreement / (2 - agreement))
    with_sizes = signatures.withColumn(
        "size", size(array_distinct("signature")).cast("long")
    )
    candidates = repartition_for_fanout(
        _generate_bucket_pairs(with_sizes, signature_threshold), *BUSINESS_PAIR_KEYS
    ).distinct()
    n_equal = size(array_intersect("signature1", "signature2"))
    return (
        lookup_both(candidates, with_sizes, "business_id")
        .filter(share_a_bucket() & signature_threshold.allows(n_equal))
        .select(*BUSINESS_PAIR_KEYS)
    )


def _generate_bucket_pairs(signatures: DataFrame, threshold: Threshold) -> DataFrame:
    """Return all pairs in regular buckets, and pairs with similar signatures from oversized ones.

    Oversized buckets use an exact similarity join that treats signature values as raters.
    """
    entries = signatures.select("business_id", explode("buckets").alias("bucket"))
    buckets = Buckets.of(entries, ["bucket"])
    pairs = (
        buckets.mates()
        .filter("business_id1 < business_id2")
        .select(*BUSINESS_PAIR_KEYS)
    )
    if not buckets.has_crowds:
        return pairs
    oversized_bucket_members = materialize(
        buckets.crowded.select("business_id").distinct()
    )
    values = lookup(
        signatures, oversized_bucket_members, "business_id", "left_semi"
    ).select("business_id", explode("signature").alias("user_id"))
    return pairs.unionByName(
        similar_businesses(values, threshold).select(*BUSINESS_PAIR_KEYS)
    )
