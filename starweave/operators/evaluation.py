"""Evaluate prediction error and recommendation hit rates on held-out ratings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
    zeroifnull,
)

from starweave.functions.errors import mae, residual, rmse
from starweave.functions.validity import is_valid_rating
from starweave.operators.fallbacks import (
    find_rated_pairs,
    distinct_pairs,
    coalesce_with_fallbacks,
    request_route,
    with_rating_stats,
)
from starweave.operators.hybrid import HybridModel
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import (
    REQUEST_KEYS,
    NeighborGraph,
    top_k_neighbors,
    materialize_union,
    weighted_mean,
)
from starweave.operators.neighbors import NeighborModel
from starweave.operators.recommendations import recommend
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize
from starweave.schema import NEUTRAL_STARS, PAIR_KEYS

MIN_LIKED_STARS = 4

# Just under one star, so floating-point rounding never makes an error of exactly 1 count as close.
CLOSE_ERROR_THRESHOLD = 1 - 1e-9


def errors_by_source(model: NeighborModel, held_out: DataFrame) -> DataFrame:
    """Compute ``n_rows, rmse, mae`` per observed prediction ``source``, plus an ``all`` row."""
    scored = materialize(
        model.predict(held_out.filter(is_valid_rating())).select(
            "source", "prediction", "stars"
        )
    )
    metrics = [
        count("*").alias("n_rows"),
        rmse("prediction").alias("rmse"),
        mae("prediction").alias("mae"),
    ]
    overall = scored.agg(lit("all").alias("source"), *metrics)
    return scored.groupBy("source").agg(*metrics).unionByName(overall)


def errors_by_stars(model: NeighborModel, held_out: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_close``, ``bias`` and ``rmse`` per actual ``whole_stars`` rating.

    A prediction is close if it is off by less than one star. Bias is the mean of predicted minus
    actual stars.
    """
    error = residual("prediction")
    return (
        model.predict(held_out.filter(is_valid_rating()))
        .groupBy(floor("stars").alias("whole_stars"))
        .agg(
            count("*").alias("n_rows"),
            count_if(F.abs(error) < CLOSE_ERROR_THRESHOLD).alias("n_close"),
            avg(error).alias("bias"),
            rmse("prediction").alias("rmse"),
        )
    )


def sweep_neighbor_settings(
    ratings: DataFrame,
    held_out: DataFrame,
    min_commons: Sequence[int] = (50, 100, 200, 300),
    ks: Sequence[int] = (10, 25, 50),
    default: float = NEUTRAL_STARS,
) -> DataFrame:
    """Compute coverage (``n_by_neighbors`` of ``n_rows``) and ``rmse`` per ``(min_common, k)``.

    Weights and neighbours are computed once, for the loosest setting; the others are subsets.
    """
    held_out = held_out.filter(is_valid_rating())
    matrix = RatingMatrix.of_stars(ratings)
    graph = NeighborGraph.of_correlations(matrix, min(min_commons))
    param_grid = {f"estimate_{m}_{k}": (m, k) for m, k in product(min_commons, ks)}

    def compute_estimates(neighbors: DataFrame) -> DataFrame:
        by_min_common = neighbors.withColumn(
            "minimum", explode(lit(list(min_commons)))
        ).filter(col("n_common") >= col("minimum"))
        weights = {
            name: f"if(minimum = {m} AND rank <= {k}, weight, NULL)"
            for name, (m, k) in param_grid.items()
        }
        return (
            top_k_neighbors(by_min_common, [*REQUEST_KEYS, "minimum"], max(ks))
            .groupBy(*REQUEST_KEYS)
            .agg(
                *(weighted_mean(weight).alias(name) for name, weight in weights.items())
            )
        )

    def build_metrics(name: str, min_common: int, k: int) -> Column:
        return struct(
            lit(min_common).alias("min_common"),
            lit(k).alias("k"),
            count("*").alias("n_rows"),
            count(name).alias("n_by_neighbors"),
            rmse(coalesce_with_fallbacks(col(name), default)).alias("rmse"),
        )

    neighbor_dfs = graph.neighbor_ratings(held_out.select(*PAIR_KEYS), max(ks))
    scored = lookup(
        held_out, materialize_union(map(compute_estimates, neighbor_dfs)), PAIR_KEYS
    )
    results = array(
        *(build_metrics(name, *params) for name, params in param_grid.items())
    )
    return (
        with_rating_stats(scored, matrix)
        .agg(results.alias("results"))
        .select(inline("results"))
    )


def compute_hit_rates(
    model: NeighborModel,
    ratings: DataFrame,
    held_out: DataFrame,
    ks: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute hit rate and mean recall at each ``k`` against the businesses liked in ``held_out``.

    ``ratings`` is the model's training data. ``n_users`` counts the users who liked a business they
    had not rated before; recommendations are generated only for those users.
    """
    liked = distinct_pairs(
        held_out.filter(is_valid_rating() & (col("stars") >= MIN_LIKED_STARS))
    )
    liked = materialize(
        lookup(liked, find_rated_pairs(liked, ratings), PAIR_KEYS, "left_anti")
    )
    recommendations = recommend(
        model, max(ks), users=materialize(liked.select("user_id").distinct())
    )
    per_user = (
        liked.join(recommendations.hint("merge"), PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_liked"),
            *(count_if(col("rank") <= k).alias(f"hits_{k}") for k in ks),
        )
    )

    def build_metrics(k: int) -> Column:
        hits = col(f"hits_{k}")
        return struct(
            lit(k).alias("k"),
            count("*").alias("n_users"),
            zeroifnull(F.sum(hits)).alias("n_hits"),
            avg((hits > 0).cast("double")).alias("hit_rate"),
            avg(hits / col("n_liked")).alias("mean_recall"),
        )

    return per_user.agg(array(*map(build_metrics, ks)).alias("results")).select(
        inline("results")
    )


def compute_exposure(model: NeighborModel, n: int = 10) -> DataFrame:
    """Return each business's ``n_ratings`` and how often it ranks in the top ``n`` and first."""
    by_business = recommend(model, n).groupBy("business_id")
    counts = by_business.agg(
        count("*").alias("n_listed"), expr("count_if(rank = 1) AS n_first")
    )
    businesses = model.totals.businesses.select("business_id", "n_ratings")
    return lookup(businesses, materialize(counts), "business_id").fillna(0)


def compare_predictors(model: HybridModel, held_out: DataFrame) -> DataFrame:
    """Compute RMSE per ``route`` for the training mean, both predictors and their blend."""
    global_mean = model.neighbors.totals.mean_stars(NEUTRAL_STARS)
    return (
        model.predict(held_out.filter(is_valid_rating()))
        .groupBy(request_route().alias("route"))
        .agg(
            count("*").alias("n_rows"),
            rmse(lit(global_mean)).alias("mean_rmse"),
            rmse("cf_prediction").alias("cf_rmse"),
            rmse("model_prediction").alias("model_rmse"),
            rmse("prediction").alias("hybrid_rmse"),
        )
    )
