"""Jobs that write similar business pairs, MinHash signatures and the LSH bucket index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min

from starweave.functions.minhash import N_BANDS, N_HASHES
from starweave.operators.jaccard import MIN_SIMILARITY, Threshold
from starweave.operators.lsh import RankHasher, banded_similar_pairs, bucket_index
from starweave.plans.scratch import materialize
from starweave.sources.readers import read_ratings
from starweave.sources.sinks import write_similar_pairs, write_table


def find_similar_businesses(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    threshold: float = MIN_SIMILARITY,
    n_hashes: int = N_HASHES,
    n_bands: int = N_BANDS,
    seed: int = 0,
) -> DataFrame:
    """Write the business pairs with similar rater sets as sorted CSV.

    MinHash LSH generates candidate pairs, which are verified against the full rater sets, so every
    similarity is exact. A few pairs near the threshold are missed; more bands improve recall at
    the cost of runtime.
    """
    ratings = read_ratings(spark, ratings_path)
    similar_pairs = banded_similar_pairs(
        ratings, Threshold(threshold), n_hashes, n_bands, seed
    )
    materialized = materialize(similar_pairs)
    write_similar_pairs(materialized, output_path)
    return materialized


def build_signatures(
    spark: SparkSession, ratings_path: str, output_dir: str
) -> DataFrame:
    """Write each business's MinHash signature and the hash parameters needed to reproduce it."""
    ratings = read_ratings(spark, ratings_path)
    hasher = RankHasher.of(ratings)
    signatures = write_table(
        hasher.signatures(ratings, count_raters=True), f"{output_dir}/signatures"
    )
    hasher.save_parameters(f"{output_dir}/hashes.json")
    return signatures


def build_bucket_index(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Write the LSH index that buckets businesses by signature band, with two hashes per band."""
    ratings = read_ratings(spark, ratings_path)
    index = bucket_index(RankHasher.of(ratings).signatures(ratings)).select(
        array_min("bucket").alias("band_low"),
        array_max("bucket").alias("band_high"),
        "business_id",
        "bucket_size",
    )
    return write_table(index, output_path)
