"""Jobs that derive Parquet tables from the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.co_ratings import (
    compute_co_rating_moments,
    compute_pearson_weights,
)
from starweave.operators.dictionaries import encode_ratings, build_id_dictionary
from starweave.operators.features import FeatureTables
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from starweave.operators.point_in_time import compute_point_in_time_features
from starweave.operators.ratings import union_sides
from starweave.operators.recommendations import recommend
from starweave.operators.sketches import add_raters, estimated_count, summarize_raters
from starweave.plans.concurrency import map_concurrently
from starweave.schema import SIDES, Side
from starweave.sources.dataset import Dataset
from starweave.sources.readers import read_feed, read_ratings, read_requests
from starweave.sources.sinks import write_table


def _write_dictionaries(ratings: DataFrame, output_dir: str) -> dict[Side, DataFrame]:
    def write_dictionary(side: Side) -> DataFrame:
        return write_table(
            build_id_dictionary(ratings, side), f"{output_dir}/{side.kind}_dictionary"
        )

    return dict(
        zip(SIDES, map_concurrently(ratings.sparkSession, write_dictionary, SIDES))
    )


def build_dictionaries(
    spark: SparkSession, ratings_path: str, output_dir: str
) -> DataFrame:
    """Write the user and business dictionaries that map IDs to dense indexes."""
    dictionaries = _write_dictionaries(read_ratings(spark, ratings_path), output_dir)
    return union_sides(
        lambda side: dictionaries[side].withColumnRenamed(side.idx, "idx")
    )


def build_encoded_ratings(
    spark: SparkSession, ratings_path: str, output_dir: str
) -> DataFrame:
    """Write the dictionary-encoded ratings and the ID dictionaries needed to decode them."""
    ratings = read_ratings(spark, ratings_path)
    encoded = encode_ratings(ratings, _write_dictionaries(ratings, output_dir))
    return write_table(encoded, f"{output_dir}/ratings")


def build_training_features(
    spark: SparkSession, input_dir: str, output_path: str
) -> DataFrame:
    """Write labelled training features for the tree model and log the excluded row count."""
    dataset = Dataset(spark, input_dir)
    feature_tables = FeatureTables.build(dataset.train, dataset.profiles)
    training_features = write_table(
        feature_tables.for_training(dataset.train), output_path
    )
    feature_tables.report_unprofiled(training_features.count())
    return training_features


def build_arrival_features(
    spark: SparkSession, ratings_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Write each feed event with its label and point-in-time features as of just before it."""
    features = compute_point_in_time_features(
        read_ratings(spark, ratings_path), read_feed(spark, feed_path)
    )
    return write_table(features, output_path)


def build_co_rating_sums(
    spark: SparkSession, ratings_path: str, output_path: str, min_common: int = 2
) -> DataFrame:
    """Write the co-rating sums needed to compute the correlation of each business pair."""
    matrix = RatingMatrix.of_stars(read_ratings(spark, ratings_path))
    return write_table(compute_co_rating_moments(matrix, min_common), output_path)


def build_weights(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    min_common: int = NeighborSettings.min_common,
) -> DataFrame:
    """Write all positive Pearson correlations between businesses with enough common raters."""
    matrix = RatingMatrix.of_stars(read_ratings(spark, ratings_path))
    return write_table(compute_pearson_weights(matrix, min_common), output_path)


def build_requested_weights(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output_path: str,
    min_common: int = NeighborSettings.min_common,
) -> DataFrame:
    """Write the weights the requests need, generating only pairs with a requested business."""
    ratings = read_ratings(spark, ratings_path)
    requests = read_requests(spark, requests_path)
    model = NeighborModel.fit(ratings, NeighborSettings(min_common), only_for=requests)
    return write_table(model.requested_weights(requests), output_path)


def build_recommendations(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    n: int = 10,
    settings: NeighborSettings = NeighborSettings(),
) -> DataFrame:
    """Write each user's top ``n`` unrated businesses, ranked by the neighbour model."""
    model = NeighborModel.fit(read_ratings(spark, ratings_path), settings)
    return write_table(recommend(model, n), output_path)


def build_rater_summaries(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Write a compact, mergeable sketch of each business's distinct raters."""
    return write_table(summarize_raters(read_ratings(spark, ratings_path)), output_path)


def count_raters(spark: SparkSession, summaries_path: str, feed_path: str) -> DataFrame:
    """Estimate distinct raters with and without the feed, using sketches instead of the ratings."""
    merged = add_raters(spark.read.parquet(summaries_path), read_feed(spark, feed_path))
    return merged.select(
        "business_id",
        "n_rows",
        estimated_count("old_sketch").alias("train_raters"),
        estimated_count("sketch").alias("all_raters"),
    )
