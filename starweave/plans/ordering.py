"""Ranks, row positions and running sums that never move a table or a hot group into one task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize

# monotonically_increasing_id() stores the partition id above this many row-number bits.
ROW_BITS = 33


def top_k(
    df: DataFrame, keys: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so a hot group shuffles
    at most ``k`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_position(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add each row's 0-based global position when sorted by ``order_by``.

    The rows are range-sorted and materialized with a per-partition row number. One count per
    partition is collected, and each row number is offset by the sizes of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return sorted_df.withColumn(output_col, offset + col(output_col) % (1 << ROW_BITS))


def with_group_position(
    df: DataFrame, key: str, order_by: list[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the ``group_size``.

    Unlike a window function, this spreads a large group over many partitions.
    """
    numbered_df = with_position(df, [key, *order_by], "position")
    group_stats = numbered_df.groupBy(key).agg(
        F.min("position").alias("group_start"), count("*").alias("group_size")
    )
    return (
        lookup(numbered_df, materialize(group_stats), key)
        .withColumn("position", col("position") - col("group_start"))
        .drop("group_start")
    )


def with_sum_before(
    df: DataFrame, key: str, order_by: list[Column | str], value_col: str
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value_col`` over the preceding rows in each row's group."""
    return with_sums_before(df, key, order_by, sum_before=value_col)


def with_sums_before(
    df: DataFrame, key: str, order_by: list[Column | str], **value_cols: str
) -> DataFrame:
    """Add per-group running sums that exclude the current row, given as ``output=input`` columns.

    The rows are range-sorted, so a window holds one partition of a group, or one total for each.
    """

    def sum_preceding(
        value_col: str, partition_by: list[str], order_by: list[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_keys = [key, "_range"]
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumn("_range", spark_partition_id())
    )
    range_totals = sorted_df.groupBy(*range_keys).agg(
        *(F.sum(value_cols[name]).alias(name) for name in value_cols)
    )
    offsets = struct(
        *(sum_preceding(name, [key], ["_range"]).alias(name) for name in value_cols)
    )
    offsets_df = range_totals.select(*range_keys, offsets.alias("_start"))
    running_sums = (
        (col("_start")[name] + sum_preceding(value_col, range_keys, order_by)).alias(
            name
        )
        for name, value_col in value_cols.items()
    )
    return sorted_df.join(offsets_df, range_keys).select(*df.columns, *running_sums)
