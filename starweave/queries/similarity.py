"""Similarity queries: businesses compared by rater set, and users by the businesses they rated."""

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs import refresh, similar
from starweave.operators import lsh, lsh_reports
from starweave.operators.estimates import estimate_similar_pairs
from starweave.operators.groups import find_similar_groups
from starweave.operators.jaccard import Threshold, similar_businesses, similar_pairs
from starweave.operators.matrix import RatingMatrix
from starweave.operators.nearest import nearest_businesses
from starweave.operators.sets import PackedSets
from starweave.plans.scratch import new_scratch_path
from starweave.schema import BUSINESS, USER
from starweave.sources.dataset import Dataset

# Minimum Jaccard similarity and set size for user pairs. Smaller sets would match by chance.
USER_SIMILARITY = 0.8
MIN_USER_BUSINESSES = 10


def similar_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with a Jaccard similarity of at least 0.5 using MinHash LSH.

    Candidates come from 20 MinHash values in 10 bands and are verified against the full rater
    sets, giving no false positives and few false negatives. Also writes the pairs as sorted CSV.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return similar.find_similar_businesses(spark, train_path, new_scratch_path(spark))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rater count and deterministic 20-value MinHash signature.

    The fraction of matching positions in two signatures approximates the Jaccard similarity of
    the rater sets. Signatures are saved with the hash parameters so that new ratings can be
    hashed consistently.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return similar.build_signatures(spark, train_path, new_scratch_path(spark))


def lsh_band_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets of each business, with their sizes.

    The bucket key is a band's two values, sorted, regardless of band position. ``bucket_size``
    identifies the hot buckets that make an LSH search expensive.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return similar.build_bucket_index(spark, train_path, new_scratch_path(spark))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs that share an LSH bucket, before similarity verification.

    ``same_position`` flags pairs that also match when only bands at the same index are compared.
    """
    train_df = Dataset(spark, data_dir).train
    return lsh.candidate_pairs(lsh.RankHasher.of(train_df).signatures(train_df))


def exact_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs with a Jaccard similarity of at least 0.5 using exact search.

    Use this when the few false negatives of ``similar_businesses_job`` are unacceptable.
    """
    return similar_businesses(Dataset(spark, data_dir).train)


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 10 nearest neighbors by rater set similarity.

    This feeds 'people also rated' recommendations, so no threshold applies: one common rater is
    enough.
    """
    return nearest_businesses(Dataset(spark, data_dir).train, k=10)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs that rated nearly identical sets of at least 10 businesses.

    A Jaccard similarity of at least 0.8 suggests duplicate or coordinated accounts. The search is
    exact and includes every business, regardless of popularity.
    """
    matrix = RatingMatrix.of_raters(Dataset(spark, data_dir).train)
    user_sets = PackedSets.of(matrix, USER, MIN_USER_BUSINESSES)
    pairs_df = similar_pairs(user_sets, Threshold(USER_SIMILARITY)).drop(
        "size1", "size2"
    )
    return pairs_df.toDF("user_id1", "user_id2", "n_common", "similarity")


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar businesses, such as duplicate listings, into connected components.

    Each pair with a rater set similarity of at least 0.5 is an edge. ``group_id`` is the lowest id
    in the component, and ``n_links`` is the business's degree.
    """
    matrix = RatingMatrix.of_raters(Dataset(spark, data_dir).train)
    return find_similar_groups(PackedSets.of(matrix, BUSINESS)).withColumnRenamed(
        "id", "business_id"
    )


def estimated_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similar business pairs from bounded-size sketches instead of full rater sets.

    A sketch takes a few kilobytes for any number of raters, which makes this the cheapest search.
    """
    return estimate_similar_pairs(Dataset(spark, data_dir).train)


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LSH recall for business pairs in similarity bins of width 0.1.

    This shows how reliable the search is at a given threshold.
    """
    return lsh_reports.recall_by_similarity(Dataset(spark, data_dir).train)


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate and similar pair counts for 4, 5, 7 and 10 bands.

    More, shorter bands improve recall but produce larger buckets and more false positives.
    """
    return lsh_reports.compare_layouts(Dataset(spark, data_dir).train)


def similar_pairs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare similar pairs before and after the feed, labeling each as added, removed or kept.

    The stored table is refreshed incrementally by an exact search for the businesses in the feed.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    train_path = dataset.path("train_ratings")
    refresh.store_similar_pairs(spark, train_path, table_path)
    return refresh.refresh_similar_pairs(
        spark, train_path, dataset.path("rating_feed"), table_path
    )
