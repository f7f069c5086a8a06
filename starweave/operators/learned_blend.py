"""Blend weights for the hybrid model's two predictors, learned from errors on held-out ratings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from starweave.functions.errors import residual, rmse
from starweave.functions.validity import is_valid_rating
from starweave.operators.fallbacks import distinct_pairs
from starweave.operators.hybrid import BLEND_COLUMNS, HybridModel, blend
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize
from starweave.schema import PAIR_KEYS
from starweave.sources.sinks import write_table

# Lower bounds of the user activity bands, in ratings. One weight is learned per band.
ACTIVITY_BANDS = (0, 1, 5, 20, 50)


@dataclass(frozen=True)
class LearnedBlend:
    """A hybrid model and its materialized blend weights from ``learn_weights``."""

    hybrid: HybridModel
    weights: DataFrame

    @classmethod
    def fit(cls, hybrid: HybridModel, holdout: DataFrame) -> "LearnedBlend":
        """Fit the weights on valid ratings held out from the hybrid model's training data."""
        scored = hybrid.components(holdout.filter(is_valid_rating()))
        return cls(hybrid, materialize(learn_weights(scored)))

    def predict_pairs(self, requests: DataFrame) -> DataFrame:
        """Return ``BLEND_COLUMNS`` per distinct requested pair; ``alpha`` is the learned weight."""
        scored = self.hybrid.components(distinct_pairs(requests))
        return blend_with_weights(scored, self.weights).select(
            *PAIR_KEYS, *BLEND_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the hybrid model and its learned weights under ``path``."""
        self.hybrid.save(spark, path)
        write_table(self.weights, f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedBlend":
        """Read a model written by ``save``."""
        return cls(HybridModel.load(spark, path), spark.read.parquet(f"{path}/weights"))


def _activity_band(bands: Sequence[int]) -> Column:
    lower_bounds = F.filter(lit(list(bands)), lambda bound: bound <= col("n_ratings"))
    return array_max(lower_bounds).alias("min_ratings")


def learn_weights(
    scored: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Find the collaborative filtering ``weight`` in [0, 1] that minimizes RMSE per activity band.

    ``scored`` holds the component predictions for held-out ratings. The mean squared error is
    quadratic in the weight, so its minimum has a closed form in terms of three means.
    """
    diff = col("cf_prediction") - col("model_prediction")
    moments = scored.groupBy(_activity_band(bands)).agg(
        count("*").alias("n_rows"),
        rmse("cf_prediction").alias("cf_rmse"),
        rmse("model_prediction").alias("model_rmse"),
        avg(diff * diff).alias("curvature"),
        avg(diff * residual("model_prediction")).alias("slope"),
    )
    slope = col("slope")
    curvature = col("curvature")
    weight = col("weight")
    argmin = zeroifnull(try_divide(-slope, curvature))
    mse = col("model_rmse") ** 2 + weight * (2 * slope + weight * curvature)
    blend_rmse = least(sqrt(greatest(mse, lit(0.0))), "cf_rmse", "model_rmse")
    return moments.withColumn(
        "weight", greatest(lit(0.0), least(argmin, lit(1.0)))
    ).select(
        "min_ratings",
        "n_rows",
        "weight",
        "cf_rmse",
        "model_rmse",
        blend_rmse.alias("blend_rmse"),
    )


def blend_with_weights(
    scored: DataFrame, weights: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Blend the component predictions using materialized learned weights.

    Bands without a weight fall back to the tree model.
    """
    band_weights = weights.select("min_ratings", col("weight").alias("alpha"))
    weighted = lookup(
        scored.select("*", _activity_band(bands)), band_weights, "min_ratings"
    )
    return blend(weighted.fillna(0.0, ["alpha"]))
