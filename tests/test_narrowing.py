"""Downcasting array columns and restoring their types is lossless."""

from starweave.plans.narrowing import downcast_arrays, restore_array_types


def test_downcasts_only_arrays_that_fit_target_type(spark):
    castable_rows = [
        ([1, 2**31 - 1], [1.0, 5.0]),
        ([], []),
        (None, None),
        ([None], [None, 2.0]),
    ]
    uncastable_rows = [
        ([1, 2**31], [1.0, 4.5]),
        ([-(2**40)], [128.0]),
        ([2**62], [1e300, float("inf")]),
    ]
    df = spark.createDataFrame(
        castable_rows + uncastable_rows, "idx array<bigint>, stars array<double>"
    )
    downcast_df = downcast_arrays(df, idx="int", stars="tinyint")
    assert downcast_df.select("idx", "stars").dropna("all").collect() == uncastable_rows
    assert restore_array_types(downcast_df).dtypes == df.dtypes
    assert restore_array_types(downcast_df).collect() == castable_rows + uncastable_rows
