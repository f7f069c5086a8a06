"""Similarity measures, computed from counts and sums."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import expr

MOMENTS = ("n_common", "sum1", "sum2", "sum_sq1", "sum_sq2", "sum_product")


def jaccard() -> Column:
    """Compute Jaccard similarity (intersection over union) from ``size1, size2, n_common``."""
    return expr("n_common / (size1 + size2 - n_common)")


def positive_pearson(min_common: int, suffix: str = "") -> Column:
    """Compute the Pearson correlation from the ``MOMENTS`` columns.

    The result is null unless there are at least ``min_common`` co-raters, both variances are
    nonzero and the correlation is positive. Sums of whole and half stars are exact. Other sums
    have floating-point error, so a variance or covariance within that tolerance is treated as 0.
    """
    n, sum1, sum2, sum_sq1, sum_sq2, sum_product = (name + suffix for name in MOMENTS)
    variance1 = f"({n} * {sum_sq1} - {sum1} * {sum1})"
    variance2 = f"({n} * {sum_sq2} - {sum2} * {sum2})"
    covariance = f"({n} * {sum_product} - {sum1} * {sum2})"
    tolerance = f"{sys.float_info.epsilon} * {n} * {n}"
    return expr(f"""CASE WHEN {n} >= {min_common:d}
                  AND {variance1} > {tolerance} * {sum_sq1}
                  AND {variance2} > {tolerance} * {sum_sq2}
                  AND {covariance} > {tolerance} * sqrt({sum_sq1} * {sum_sq2})
            THEN try_divide({covariance}, sqrt({variance1} * {variance2})) END""")
