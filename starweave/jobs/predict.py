"""Jobs that fit or load a model and write its predictions.

``input_dir`` must contain ``train_ratings``, ``user_profiles`` and ``business_profiles``.
"""

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.boosting import BoostingParams, ProfileModel
from starweave.operators.explanations import explain_predictions
from starweave.operators.factors import FactorModel
from starweave.operators.hybrid import BLEND_SETTINGS, HybridModel
from starweave.operators.learned_blend import LearnedBlend
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from starweave.plans.scratch import materialize
from starweave.sources.dataset import Dataset
from starweave.sources.readers import read_ratings, read_requests
from starweave.sources.sinks import write_predictions, write_table


def _write_predictions(predictions: DataFrame, output_path: str) -> DataFrame:
    materialized = materialize(predictions)
    write_predictions(materialized, output_path)
    return materialized


def predict_with_neighbors(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output_path: str,
    settings: NeighborSettings = NeighborSettings(),
) -> DataFrame:
    """Score every request with item-based collaborative filtering and write CSV.

    If the user has rated no correlated businesses, fall back to the business mean, then to the
    user mean if the business is unknown, then to the default if both are unknown. Duplicate
    requests each produce an output row.
    """
    requests = read_requests(spark, requests_path)
    model = NeighborModel.fit(
        read_ratings(spark, ratings_path), settings, only_for=requests
    )
    return _write_predictions(model.answer(requests), output_path)


def predict_with_trees(
    spark: SparkSession,
    input_dir: str,
    requests_path: str,
    output_path: str,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score every request with boosted trees trained on profile features and write CSV.

    The features are the review counts and average stars of the user and the business. Ids unseen
    during training default to zero reviews and 2.5 stars.
    """
    dataset = Dataset(spark, input_dir)
    requests = read_requests(spark, requests_path)
    model = ProfileModel.fit(dataset.train, dataset.profiles, params)
    return _write_predictions(
        model.predict(requests).select(*requests.columns, "prediction"), output_path
    )


def predict_with_hybrid(
    spark: SparkSession,
    input_dir: str,
    requests_path: str,
    output_path: str,
    settings: NeighborSettings = BLEND_SETTINGS,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score each distinct pair with a blend of the neighbor and tree models and write CSV.

    The neighbor model's weight is proportional to the user's rating count: 1 for the most active
    user in the requests and 0 for a cold-start user.
    """
    dataset = Dataset(spark, input_dir)
    requests = read_requests(spark, requests_path)
    model = HybridModel.fit(
        dataset.train, dataset.profiles, settings, params, only_for=requests
    )
    predictions = model.predict_pairs(requests)
    write_predictions(predictions, output_path)
    return predictions


def predict_with_saved_trees(
    spark: SparkSession, model_dir: str, requests_path: str, output_path: str
) -> DataFrame:
    """Score every request with a saved boosted model, without retraining, and write CSV."""
    model = ProfileModel.load(spark, model_dir)
    return _write_predictions(
        model.predict(read_requests(spark, requests_path)), output_path
    )


def explain_with_saved_trees(
    spark: SparkSession, model_dir: str, requests_path: str, output_path: str
) -> DataFrame:
    """Write a table of feature contributions to a saved model's prediction for each request."""
    model = ProfileModel.load(spark, model_dir)
    features = model.features.for_scoring(read_requests(spark, requests_path))
    return write_table(explain_predictions(model.boosted, features), output_path)


def predict_with_saved_factors(
    spark: SparkSession, model_dir: str, requests_path: str, output_path: str
) -> DataFrame:
    """Score requests with a known user and business using saved latent factors and write CSV."""
    model = FactorModel.load(spark, model_dir)
    return _write_predictions(
        model.predict(read_requests(spark, requests_path)), output_path
    )


def predict_with_learned_blend(
    spark: SparkSession, model_dir: str, requests_path: str, output_path: str
) -> DataFrame:
    """Score each distinct pair with a saved hybrid model and its learned weights, and write CSV."""
    model = LearnedBlend.load(spark, model_dir)
    return _write_predictions(
        model.predict_pairs(read_requests(spark, requests_path)), output_path
    )


def recommend_with_hybrid(
    spark: SparkSession,
    input_dir: str,
    requests_path: str,
    output_path: str,
    n: int = 5,
    settings: NeighborSettings = BLEND_SETTINGS,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Write a table of each user's top ``n`` requested businesses, excluding ones already rated."""
    dataset = Dataset(spark, input_dir)
    requests = read_requests(spark, requests_path)
    model = HybridModel.fit(
        dataset.train, dataset.profiles, settings, params, only_for=requests
    )
    return write_table(model.recommend(requests, dataset.train, n), output_path)
