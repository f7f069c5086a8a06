"""Queries that validate, aggregate and transform the inputs before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starweave.jobs import tables
from starweave.operators import ratings, sketches
from starweave.operators.audit import audit_inputs
from starweave.operators.fallbacks import route_requests
from starweave.operators.features import FEATURES, FeatureTables
from starweave.operators.matrix import RatingMatrix
from starweave.operators.profiles import reconcile_profiles
from starweave.plans.joins import union_all
from starweave.plans.scratch import new_scratch_path
from starweave.schema import BUSINESS, USER
from starweave.sources.dataset import Dataset


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, invalid ratings, duplicates, missing profiles and leaked pairs per input.

    Run this before a job: jobs silently skip invalid rows, and pairs that also occur in the
    training set make evaluation results overly optimistic.
    """
    dataset = Dataset(spark, data_dir)
    inputs = {
        "train_ratings": dataset.train,
        "val_ratings": dataset.validation,
        "test_pairs": dataset.requests,
    }
    return audit_inputs(inputs, "train_ratings", dataset.profiles)


def profile_reconciliation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find training IDs whose profile is missing or undercounts their reviews.

    With ``strict``, fail if any profiles are missing and report how many.
    """
    dataset = Dataset(spark, data_dir)
    return reconcile_profiles(dataset.train, dataset.profiles, strict)


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per user-business pair, with its latest, mean and maximum rating.

    Users can rate a business more than once. ``n_rows`` counts those ratings, and the three
    aggregates show how much the deduplication strategy affects the result.
    """
    return ratings.dedupe_ratings(Dataset(spark, data_dir).train)


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every user ID and business ID to a dense index.

    Indexes start at 0 and follow the IDs' code point order. Hashing and matrix code require them.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return tables.build_dictionaries(spark, train_path, new_scratch_path(spark))


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the ratings, replacing IDs with dense indexes.

    The encoded table is much smaller and is written with the dictionaries needed to decode it.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return tables.build_encoded_ratings(spark, train_path, new_scratch_path(spark))


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, distinct business count and mean rating.

    The mean includes duplicate ratings and is the fallback prediction for an unseen business.
    """
    means_df = ratings.rating_means(Dataset(spark, data_dir).train, USER)
    return means_df.withColumnRenamed("n_distinct", "n_businesses")


def business_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating count, distinct rater count and mean rating.

    The mean includes duplicate ratings and is the fallback when there is no neighbor estimate.
    """
    means_df = ratings.rating_means(Dataset(spark, data_dir).train, BUSINESS)
    return means_df.withColumnRenamed("n_distinct", "n_raters")


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full rating history into one record, suitable for a key-value store.

    ``business_ids`` and ``stars`` are parallel arrays, oldest first. Use ``user_rating_blocks``
    if a history could exceed the record size limit.
    """
    return ratings.user_histories(Dataset(spark, data_dir).train)


def user_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's latest ratings into blocks of 1,000 to bound row size, even for bots.

    ``business_ids`` and ``stars`` are parallel arrays, sorted by business ID across blocks.
    """
    blocks_df = ratings.rating_blocks(Dataset(spark, data_dir).train, USER)
    return blocks_df.withColumnsRenamed(
        {"n_partners": "n_businesses", "partner_ids": "business_ids"}
    )


def business_rater_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each business to its raters and their latest ratings.

    Raters are sorted by ID and split into blocks of 1,000 to bound row size for popular businesses.
    """
    blocks_df = ratings.rating_blocks(Dataset(spark, data_dir).train, BUSINESS)
    return blocks_df.withColumnsRenamed(
        {"n_partners": "n_raters", "partner_ids": "user_ids"}
    )


def training_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid profile for each user and business in the training set.

    A valid record has both a review count and a rating. The tree model uses only these profiles.
    """
    dataset = Dataset(spark, data_dir)
    return ratings.union_sides(
        FeatureTables.build(dataset.train, dataset.profiles).profiles
    )


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as warm, cold-start or invalid, and flag already rated pairs.

    The ``route`` (``warm``, ``user_only``, ``business_only``, ``neither`` or ``invalid``) decides
    which predictors can serve a request.
    """
    dataset = Dataset(spark, data_dir)
    return route_requests(dataset.requests, RatingMatrix.of_stars(dataset.train))


def train_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labeled training features for the tree model, logging rows without a profile.

    There is one row per usable rating, including duplicates. Missing values are not imputed.
    """
    return tables.build_training_features(spark, data_dir, new_scratch_path(spark))


def request_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring features for the requests, with defaults for IDs not seen in training.

    Unseen IDs default to zero reviews and 2.5 stars, even if they have a profile.
    """
    dataset = Dataset(spark, data_dir)
    return FeatureTables.build(dataset.train, dataset.profiles).for_scoring(
        dataset.requests
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four features for each new rating as of just before its arrival.

    The features are counts and means over the training ratings and events received strictly
    earlier. Unlike the lifetime averages in the profiles, they cannot leak the ``label``.
    """
    dataset = Dataset(spark, data_dir)
    return tables.build_arrival_features(
        spark,
        dataset.path("train_ratings"),
        dataset.path("rating_feed"),
        new_scratch_path(spark),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the four features in the training and request sets to detect drift.

    Each ``value`` occurs in the data, with a rank error of at most 0.1% of the row count.
    """
    dataset = Dataset(spark, data_dir)
    features = FeatureTables.build(dataset.train, dataset.profiles)
    splits = {
        "train": features.for_training(dataset.train),
        "test": features.for_scoring(dataset.requests),
    }
    return union_all(
        sketches.percentiles(df, FEATURES).select(lit(name).alias("dataset"), "*")
        for name, df in splits.items()
    )


def approx_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct rater count before and after adding the rating feed.

    This is a cheap way to find businesses that can meet the co-rater threshold. Sketches of the
    training raters are stored, and the feed is merged in without rescanning the training set.
    """
    dataset = Dataset(spark, data_dir)
    sketches_path = new_scratch_path(spark)
    tables.build_rater_summaries(spark, dataset.path("train_ratings"), sketches_path)
    return tables.count_raters(spark, sketches_path, dataset.path("rating_feed"))
