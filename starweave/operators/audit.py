"""Pre-run data quality checks for the rating and request tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators.profiles import Profiles, current_profiles
from starweave.plans.joins import union_all
from starweave.schema import PAIR_KEYS, SIDES, Side

MIN_STARS, MAX_STARS = 1, 5

COUNT_COLUMNS = [
    "n_rows",
    "n_null_id",
    "n_bad_stars",
    "n_off_scale",
    "n_repeats",
    "n_no_user_profile",
    "n_no_business_profile",
    "n_leaked",
]


def audit_inputs(
    tables: Mapping[str, DataFrame], train_name: str, profiles: Profiles
) -> DataFrame:
    """Return one row of ``COUNT_COLUMNS`` per table; rating errors are 0 if ``stars`` is absent.

    Except for ``n_rows`` and ``n_null_id``, counts include only rows with both ids. A row counts as
    leaked if its pair also occurs in the training table, ``train_name``. Rows are aggregated by
    pair or id before any join to avoid skew from hot keys.
    """
    flagged_df = union_all(_flag_invalid_stars(df, name) for name, df in tables.items())
    with_ids_df = flagged_df.filter(has_ids())
    table_names_df = flagged_df.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    partial_counts = [
        table_names_df,
        _row_counts(flagged_df),
        _pair_counts(with_ids_df, list(tables), train_name),
        *(_missing_profile_counts(with_ids_df, profiles[side], side) for side in SIDES),
    ]
    return (
        union_all(partial_counts, fill_missing=True)
        .groupBy("table_name")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS))
    )


def _flag_invalid_stars(df: DataFrame, name: str) -> DataFrame:
    invalid = out_of_range = lit(False)
    if "stars" in df.columns:
        invalid = has_ids() & ~is_valid_rating()
        out_of_range = is_valid_rating() & ~col("stars").between(MIN_STARS, MAX_STARS)
    return df.select(
        lit(name).alias("table_name"),
        *PAIR_KEYS,
        invalid.alias("bad"),
        out_of_range.alias("off_scale"),
    )


def _row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("table_name").agg(
        count("*").alias("n_rows"),
        count_if(~has_ids()).alias("n_null_id"),
        count_if("bad").alias("n_bad_stars"),
        count_if("off_scale").alias("n_off_scale"),
    )


def _pair_counts(df: DataFrame, table_names: list[str], train_name: str) -> DataFrame:
    def count_rows(name: str) -> Column:
        return count_if(col("table_name") == name)

    in_training_set = count_rows(train_name) > 0
    per_table = (
        struct(
            lit(name).alias("table_name"),
            greatest(count_rows(name) - 1, lit(0)).alias("n_repeats"),
            when(in_training_set & lit(name != train_name), count_rows(name)).alias(
                "n_leaked"
            ),
        )
        for name in table_names
    )
    return (
        df.groupBy(*PAIR_KEYS)
        .agg(array(*per_table).alias("counts"))
        .select(inline("counts"))
    )


def _missing_profile_counts(
    df: DataFrame, profiles_df: DataFrame, side: Side
) -> DataFrame:
    return (
        df.groupBy("table_name", side.id)
        .agg(count("*").alias(f"n_no_{side.kind}_profile"))
        .join(current_profiles(profiles_df, side), side.id, "left_anti")
        .drop(side.id)
    )
