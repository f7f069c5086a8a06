"""Exact Shapley values of the profile features, with an unknown user and business as the baseline.

Four features have only 16 subsets, so the model is evaluated on all of them. The outputs are added
as columns of each request row, which avoids a shuffle and keeps rows independent of each other.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from starweave.operators.boosting import BoostedModel
from starweave.operators.features import FEATURE_DEFAULTS, FEATURES

EFFECTS = [f"{name}_effect" for name in FEATURES]

# Maps each feature subset to the column holding the model output with other features at default.
_SUBSET_OUTPUT_COLUMNS = {
    frozenset(subset): "_with_".join(["_output", *subset])
    for size in range(len(FEATURES) + 1)
    for subset in combinations(FEATURES, size)
}


def explain_predictions(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Replace the features of ``df`` with ``base``, the ``EFFECTS`` and their sum, ``prediction``.

    ``base`` is the output with all features at their defaults. An effect is the change in output
    when its feature takes the row's value, averaged over all feature orderings. It is exactly 0 for
    a feature at its default.
    """
    passthrough_cols = df.drop(*FEATURES).columns
    scored = df.withColumn("_actual", struct(*FEATURES))
    for subset, output_col in _SUBSET_OUTPUT_COLUMNS.items():
        feature_cols = {
            name: col("_actual")[name] if name in subset else lit(default)
            for name, default in FEATURE_DEFAULTS.items()
        }
        scored = model.predict(scored.withColumns(feature_cols), output_col)
    return scored.select(
        *passthrough_cols,
        col(_SUBSET_OUTPUT_COLUMNS[frozenset()]).alias("base"),
        *(
            _shapley_value(name).alias(effect)
            for name, effect in zip(FEATURES, EFFECTS)
        ),
        col(_SUBSET_OUTPUT_COLUMNS[frozenset(FEATURES)]).alias("prediction"),
    )


def _shapley_value(feature: str) -> Column:
    """Sum the feature's marginal contributions, weighting each subset by its share of orderings."""
    n = len(FEATURES)
    return sum(
        (col(_SUBSET_OUTPUT_COLUMNS[subset | {feature}]) - col(output_col))
        / (n * math.comb(n - 1, len(subset)))
        for subset, output_col in _SUBSET_OUTPUT_COLUMNS.items()
        if feature not in subset
    )
