"""Validation expressions for ids, star ratings and numbers."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Optional sign, ASCII digits with an optional decimal point, optional exponent and space padding.
DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity)."""
    value = col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def has_ids() -> Column:
    """Check that ``user_id`` and ``business_id`` are both non-null."""
    return expr("user_id IS NOT NULL AND business_id IS NOT NULL")


def is_valid_rating() -> Column:
    """Check that a rating has both ids and finite stars. The result is never null."""
    has_finite_stars = (
        "stars IS NOT NULL AND stars > double('-inf') AND stars < double('inf')"
    )
    return has_ids() & expr(has_finite_stars)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``4d`` and ``0x1p2``.
    """
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER_PATTERN) & is_finite(number), number)
