"""Queries for item-based collaborative filtering (CF): training, prediction and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs import predict, refresh, tables
from starweave.operators import evaluation
from starweave.operators.baseline import BiasBaseline
from starweave.operators.cross_validation import cross_validate
from starweave.operators.fallbacks import predict_cold_starts
from starweave.operators.features import FeatureTables
from starweave.operators.hybrid import (
    BLEND_SETTINGS,
    blend_with_profiles,
    pair_confidence,
)
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbors import NeighborModel, get_required_pairs
from starweave.plans.concurrency import run_concurrently
from starweave.plans.scratch import new_scratch_path
from starweave.sources.dataset import Dataset


def item_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request from up to 50 correlated businesses, falling back to mean ratings.

    ``source`` identifies the method used: ``neighbors``, ``business_mean``, ``user_mean`` or
    the ``default`` of 0. The predictions are also written as CSV.
    """
    dataset = Dataset(spark, data_dir)
    return predict.predict_with_neighbors(
        spark,
        dataset.path("train_ratings"),
        dataset.path("test_pairs"),
        new_scratch_path(spark),
    )


def cf_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs whose correlations are needed to score the requests.

    Each warm request pairs its business (``target_id``) with every business its user rated
    (``neighbor_id``). ``n_users`` counts the users whose requests need each correlation.
    """
    dataset = Dataset(spark, data_dir)
    return get_required_pairs(dataset.train, dataset.requests)


def cf_requested_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive correlations for candidate pairs with at least 300 co-raters.

    Each row links a requested business (``target_id``) to one the requesting user rated
    (``neighbor_id``), which may be the same. This avoids fitting the full catalog for a few requests.
    """
    dataset = Dataset(spark, data_dir)
    return tables.build_requested_weights(
        spark,
        dataset.path("train_ratings"),
        dataset.path("test_pairs"),
        new_scratch_path(spark),
    )


def co_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-rating sums for every business pair with at least two co-raters.

    These are sufficient to derive correlations at any co-rater threshold without rereading ratings.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return tables.build_co_rating_sums(spark, train_path, new_scratch_path(spark))


def pearson_similarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all positive Pearson correlations between businesses with at least 300 co-raters.

    These are the neighbor model's weights. Each uses the co-raters' latest ratings, centered on
    each business's mean over those ratings.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return tables.build_weights(spark, train_path, new_scratch_path(spark))


def cf_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbor ratings and weights that explain each CF prediction.

    Each request has up to 50 rows, ranked by descending weight.
    """
    dataset = Dataset(spark, data_dir)
    return NeighborModel.fit(dataset.train).explain(dataset.requests)


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict requests with an unseen user or business from a mean or the neutral default rating.

    These requests have no neighbors. ``source`` identifies the fallback used.
    """
    dataset = Dataset(spark, data_dir)
    return predict_cold_starts(dataset.requests, RatingMatrix.of_stars(dataset.train))


def blend_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of the CF prediction in the hybrid blend for each requested pair.

    ``alpha`` is the user's ``n_ratings`` divided by the maximum among requested users.
    """
    dataset = Dataset(spark, data_dir)
    return pair_confidence(dataset.requests, RatingMatrix.of_stars(dataset.train))


def hybrid_profile_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend CF predictions with profile averages, for use when no tree model is trained.

    ``profile_score``, the mean of the user and business profile ratings, replaces the tree score.
    """
    dataset = Dataset(spark, data_dir)
    train_df = dataset.train
    neighbor_model, features = run_concurrently(
        spark,
        lambda: NeighborModel.fit(train_df, BLEND_SETTINGS),
        lambda: FeatureTables.build(train_df, dataset.profiles),
    )
    return blend_with_profiles(dataset.requests, neighbor_model, features)


def cf_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated businesses for each user.

    Candidates are the 50 most similar neighbors of each business the user rated. ``score`` is the
    weighted mean of the user's contributing ratings, and ``support`` is the sum of their weights.
    """
    train_path = Dataset(spark, data_dir).path("train_ratings")
    return tables.build_recommendations(spark, train_path, new_scratch_path(spark))


def bias_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request as the global mean plus regularized user and business biases.

    The biases are fitted alternately for 10 iterations. Unlike a plain mean, they account for
    users who consistently rate high or low, and shrink estimates based on few ratings.
    """
    dataset = Dataset(spark, data_dir)
    return BiasBaseline.fit(RatingMatrix.of_stars(dataset.train)).predict(
        dataset.requests
    )


def cf_validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CF error on held-out ratings, overall and by prediction source.

    One row per ``source`` and one for ``all`` show which fallback reduces accuracy the most.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.errors_by_source(
        NeighborModel.fit(dataset.train), dataset.validation
    )


def cf_error_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CF bias and error, grouped by actual star rating.

    Weighted averages regress toward the mean, so a low overall error can hide that low ratings
    are rarely predicted correctly.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.errors_by_stars(
        NeighborModel.fit(dataset.train), dataset.validation
    )


def cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate coverage and error on held-out ratings for 12 CF hyperparameter combinations.

    A lower ``min_common`` increases neighbor coverage but gives noisier weights, and ``k`` caps
    the number of neighbors. Compare ``rmse`` to find the best trade-off.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.sweep_neighbor_settings(dataset.train, dataset.validation)


def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training ratings and return the CF error per fold.

    No validation file is needed. Each fold is predicted from only the other four, using the
    hybrid model's settings.
    """
    return cross_validate(Dataset(spark, data_dir).train, BLEND_SETTINGS)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and recall for the top 1, 5 and 10 recommendations.

    A business is relevant if the user gave it at least four stars in the validation set. Unlike
    rating error, ``hit_rate`` and ``mean_recall`` evaluate the ranked lists shown to users.
    """
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_hit_rates(
        NeighborModel.fit(dataset.train), dataset.train, dataset.validation
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendation lists containing each business, alongside its rating count.

    This reveals gaps in catalog coverage and shows whether the recommendations have a
    popularity bias.
    """
    return evaluation.compute_exposure(
        NeighborModel.fit(Dataset(spark, data_dir).train)
    )


def pearson_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business correlations before and after applying the rating feed.

    The stored table is refreshed incrementally by recomputing the pairs affected by the feed. The
    old or new weight is null if the pair has no weight in that version.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    train_path = dataset.path("train_ratings")
    refresh.store_weights(spark, train_path, table_path)
    return refresh.refresh_weights(
        spark, train_path, dataset.path("rating_feed"), table_path
    )


def cf_predictions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's CF prediction before and after applying the rating feed.

    The published table matches the result of a full rebuild, but only changed predictions
    are written.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark)
    train_path = dataset.path("train_ratings")
    refresh.store_predictions(spark, train_path, dataset.path("test_pairs"), table_path)
    return refresh.refresh_predictions(
        spark, train_path, dataset.path("rating_feed"), table_path
    )
