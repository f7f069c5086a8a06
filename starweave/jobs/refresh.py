"""Jobs that incrementally refresh published tables from the rating feed.

Each ``store_*`` job creates a table from the base ratings. The matching ``refresh_*`` job takes the
same ratings plus all later feed events, writes only changed rows, and returns old and new values.
Refreshes match a full rebuild and are idempotent: replaying the same feed writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators.co_ratings import compute_correlations, compute_pearson_weights
from starweave.operators.fallbacks import distinct_pairs
from starweave.operators.jaccard import MIN_SIMILARITY, Threshold, similar_businesses
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from starweave.operators.ratings import append_feed
from starweave.plans.joins import lookup_both
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS_PAIR_KEYS, PAIR_KEYS
from starweave.sources.merge import replace_rows
from starweave.sources.readers import read_feed, read_ratings, read_requests
from starweave.sources.store import StoredTable
from starweave.sources.tables import (
    predictions_table,
    similar_pairs_table,
    weights_table,
)


def store_similar_pairs(
    spark: SparkSession,
    ratings_path: str,
    table_path: str,
    threshold: float = MIN_SIMILARITY,
) -> None:
    """Create the table of similar business pairs if it doesn't exist."""
    table = similar_pairs_table(spark, table_path)
    if not table.exists():
        table.create(
            similar_businesses(read_ratings(spark, ratings_path), Threshold(threshold))
        )


def refresh_similar_pairs(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    table_path: str,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Recompute similar pairs for businesses in the feed; return added, removed and kept pairs."""
    table = similar_pairs_table(spark, table_path)
    snapshot = table.read()
    feed = read_feed(spark, feed_path).filter(has_ids()).select(*PAIR_KEYS)
    ratings = read_ratings(spark, ratings_path).select(*PAIR_KEYS).unionByName(feed)
    affected_ids = materialize(feed.select("business_id").distinct())
    recomputed = similar_businesses(
        ratings, Threshold(threshold), affected_ids.toDF("id")
    )
    replace_rows(
        table,
        _filter_affected_pairs(snapshot, affected_ids),
        _filter_affected_pairs(recomputed, affected_ids),
    )

    old = col("old_similarity")
    new = col("new_similarity")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("kept")
    )
    return _join_old_and_new(snapshot, table).withColumn("change", change_type)


def store_weights(
    spark: SparkSession,
    ratings_path: str,
    table_path: str,
    min_common: int = NeighborSettings.min_common,
) -> None:
    """Create the table of Pearson correlation weights if it doesn't exist."""
    table = weights_table(spark, table_path)
    if not table.exists():
        matrix = RatingMatrix.of_stars(read_ratings(spark, ratings_path))
        table.create(compute_pearson_weights(matrix, min_common))


def refresh_weights(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    table_path: str,
    min_common: int = NeighborSettings.min_common,
) -> DataFrame:
    """Recompute correlations for businesses in the feed; return old and new weights."""
    table = weights_table(spark, table_path)
    snapshot = table.read()
    feed = read_feed(spark, feed_path).filter(is_valid_rating())
    affected_ids = materialize(feed.select("business_id").distinct())
    matrix = RatingMatrix.of_stars(append_feed(read_ratings(spark, ratings_path), feed))
    recomputed = materialize(compute_correlations(matrix, min_common, affected_ids))
    replace_rows(
        table,
        _filter_affected_pairs(snapshot, affected_ids),
        recomputed.dropna(subset="weight"),
    )

    # Co-rater counts never decrease, so a pair that lost its weight is still in ``recomputed``.
    return (
        _join_old_and_new(snapshot, table)
        .join(recomputed.drop("weight"), BUSINESS_PAIR_KEYS, "left")
        .withColumn("n_common", coalesce("n_common", "new_n_common"))
        .select(*BUSINESS_PAIR_KEYS, "n_common", "old_weight", "new_weight")
    )


def store_predictions(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    table_path: str,
    settings: NeighborSettings = NeighborSettings(),
) -> None:
    """Create the table of neighbor predictions for the requested pairs if it doesn't exist."""
    table = predictions_table(spark, table_path)
    if not table.exists():
        pairs = distinct_pairs(read_requests(spark, requests_path))
        model = NeighborModel.fit(
            read_ratings(spark, ratings_path), settings, only_for=pairs
        )
        table.create(model.answer(pairs))


def refresh_predictions(
    spark: SparkSession,
    ratings_path: str,
    feed_path: str,
    table_path: str,
    settings: NeighborSettings = NeighborSettings(),
) -> DataFrame:
    """Rescore the stored pairs with the feed's ratings included; return old and new predictions.

    The model is refitted because one rating of a popular business changes most of its weights.
    """
    table = predictions_table(spark, table_path)
    snapshot = table.read()
    ratings = append_feed(
        read_ratings(spark, ratings_path), read_feed(spark, feed_path)
    )
    model = NeighborModel.fit(ratings, settings, only_for=snapshot)
    replace_rows(table, snapshot, model.answer(snapshot.select(*PAIR_KEYS)))
    return _join_old_and_new(snapshot, table)


def _filter_affected_pairs(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    flagged = lookup_both(
        pairs, businesses.withColumn("touched", lit(True)), "business_id"
    )
    return flagged.filter(col("touched1") | col("touched2")).select(*pairs.columns)


def _join_old_and_new(snapshot: DataFrame, table: StoredTable) -> DataFrame:
    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(name if name in table.keys else prefix + name for name in df.columns)
        )

    return add_prefix(snapshot, "old_").join(
        add_prefix(table.read(), "new_"), table.keys, "full"
    )
