"""Approximate statistics from compact, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    zeroifnull,
)

from starweave.functions.validity import has_ids

# 8,192 hashes: exact up to that many raters, with a standard error of 1.1% above that.
RATER_LG_SIZE = 13

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def rater_sketch(lg_size: int = RATER_LG_SIZE) -> Column:
    """Aggregate user ids into a theta sketch, which is unaffected by row order and duplicates.

    The ids are hashed first because the sketch would ignore an empty string.
    """
    return theta_sketch_agg(xxhash64("user_id"), lg_size)


def summarize_raters(ratings: DataFrame) -> DataFrame:
    """Return each business's exact ``n_rows`` and a ``sketch`` of its raters."""
    return (
        ratings.filter(has_ids())
        .groupBy("business_id")
        .agg(count("*").alias("n_rows"), rater_sketch().alias("sketch"))
    )


def add_raters(summaries: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Merge new ratings into stored summaries, keeping the previous sketch as ``old_sketch``."""
    old_summaries = summaries.toDF("business_id", "old_rows", "old_sketch")
    new_summaries = summarize_raters(new_ratings).toDF(
        "business_id", "new_rows", "new_sketch"
    )
    merged_sketch = theta_union("old_sketch", "new_sketch", RATER_LG_SIZE)
    return old_summaries.join(new_summaries, "business_id", "full").select(
        "business_id",
        (zeroifnull("old_rows") + zeroifnull("new_rows")).alias("n_rows"),
        coalesce(merged_sketch, "old_sketch", "new_sketch").alias("sketch"),
        "old_sketch",
    )


def estimated_count(sketch_column: str) -> Column:
    """Estimate the number of distinct values in a sketch, or return 0 if the sketch is null."""
    return zeroifnull(theta_sketch_estimate(sketch_column))


def percentiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approximate percentiles 1 to 99 in one pass, as ``feature, percentile, n_rows, value``."""
    probabilities = expr(f"array({', '.join(f'{p / 100}D' for p in range(1, 100))})")
    aggregates = (
        percentile_approx(
            col(name).cast("double"), probabilities, PERCENTILE_ACCURACY
        ).alias(name)
        for name in features
    )
    return (
        df.agg(count("*").alias("n_rows"), *aggregates)
        .unpivot("n_rows", list(features), "feature", "values")
        .select("feature", "n_rows", posexplode("values").alias("position", "value"))
        .select("feature", (col("position") + 1).alias("percentile"), "n_rows", "value")
    )
