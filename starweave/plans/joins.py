"""Joins that keep partitions balanced when join keys are skewed."""

import math
import posixpath
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starweave import filesystem
from starweave.plans.scratch import materialize
from starweave.session import broadcast_limit, shuffle_partitions, tuned

# Target rows per salt value. Each extra salt spreads a hot key over one more task.
ROWS_PER_SALT = 100_000

# Only the hottest keys are salted, which bounds their broadcast size. Any other key holds less
# than 1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000

# Rows per side in one tile of a many-to-many join, giving about 250,000 matches per tile.
TILE_ROWS = 500

# Approximate number of values that a task can sort or aggregate without spilling.
VALUES_PER_TASK = 8_000_000

SHARD_COLUMN = "_share"


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def repartition_for_fanout(df: DataFrame, *keys: str, n_values: int = 0) -> DataFrame:
    """Repartition by ``keys`` before a step that fans out rows.

    The explicit partition count stops Spark from coalescing partitions that are small only before
    the fan-out. It scales with ``n_values``, the step's output rows times columns, if given.
    """
    n_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(n_values / VALUES_PER_TASK)
    )
    return df.repartition(n_partitions, *keys)


def stored_bytes(table: DataFrame) -> float:
    """Return the on-disk size of the table's input folders, or infinity if it reads no files."""
    folders = {unquote(posixpath.dirname(file)) for file in table.inputFiles()}
    return (
        filesystem.get_total_size_bytes(table.sparkSession, folders)
        if folders
        else math.inf
    )


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's on-disk size is within the broadcast threshold."""
    return stored_bytes(table) <= broadcast_limit(table.sparkSession)


def materialize_selection(subset_df: DataFrame) -> DataFrame:
    """Materialize a small subset of a table if the source table is too large to broadcast.

    ``lookup`` then uses the subset's own size, and may be able to broadcast it.
    """
    return subset_df if can_broadcast(subset_df) else materialize(subset_df)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Prefilter ``df`` with a semi join to the materialized ``keys_df``, if it can be broadcast."""
    return (
        df.join(broadcast(keys_df), on, "left_semi") if can_broadcast(keys_df) else df
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a materialized table or a subset of one.

    The table is broadcast only if its on-disk size is within the session's broadcast threshold.
    Otherwise both sides are shuffled. ``counts`` holds each key's ``count`` in ``df`` and is read
    only for a shuffle join, to salt the hot keys. Without it, skew handling is left to adaptive
    query execution (AQE).
    """
    keys = [on] if isinstance(on, str) else on
    spark = df.sparkSession
    size_bytes = stored_bytes(table)
    threshold = broadcast_limit(spark)
    if size_bytes <= threshold:
        return df.join(broadcast(table), keys, how)

    if (
        counts is not None
        and (salt_counts := _compute_salt_counts(counts, keys)) is not None
    ):
        df, table = _salt_join_sides(df, table, salt_counts, keys)
        keys = [*keys, "_salt"]
    # Join on temporary copies of the keys so that no later step depends on the partitioning, which
    # AQE would then have to preserve. A shuffle hash join avoids sorting the rows.
    key_aliases = {key: f"_{key}" for key in keys}
    strategy = (
        "shuffle_hash"
        if size_bytes <= threshold * shuffle_partitions(spark)
        else "merge"
    )
    return (
        df.withColumns({alias: col(key) for key, alias in key_aliases.items()})
        .join(
            table.withColumnsRenamed(key_aliases).hint(strategy),
            list(key_aliases.values()),
            how,
        )
        .drop(*key_aliases.values(), "_salt")
    )


def salted_lookup(
    df: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` with key counts from ``df``, which is read twice for a shuffle join."""
    return lookup(df, table, on, how, df.groupBy(on).count())


def copartition(
    df: DataFrame,
    table: DataFrame,
    on: str,
    salt_by: str,
    counts: DataFrame,
    n_values: int,
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a join by a new ``SHARD_COLUMN`` derived from ``on``.

    Rows whose key is hot according to ``counts`` are spread over several shards by ``salt_by``, and
    the matching table rows are replicated to each. Under ``reuse_join_partitioning``, a join on
    ``SHARD_COLUMN`` and any other keys then needs no shuffle, so the rows can be fanned out first.
    """
    n_salts = lit(1)
    if (salt_counts := _compute_salt_counts(counts, [on])) is not None:
        df, table = (
            side.join(broadcast(salt_counts), on, "left") for side in (df, table)
        )
        n_salts = coalesce("_n_salts", n_salts)
    df = df.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))
    table = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    sides = (side.withColumn(SHARD_COLUMN, F.hash(on, "_salt")) for side in (df, table))
    return tuple(
        repartition_for_fanout(
            side.drop("_salt", "_n_salts"), SHARD_COLUMN, n_values=n_values
        )
        for side in sides
    )


def reuse_join_partitioning(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which joins skip the shuffle if co-partitioned on a subset of keys."""
    return tuned(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def materialize_for_salting(df: DataFrame, table: DataFrame) -> DataFrame:
    """Materialize an expensive ``df`` if a salted lookup in ``table`` must count its keys."""
    return df if can_broadcast(table) else materialize(df)


def _compute_salt_counts(counts: DataFrame, keys: list[str]) -> DataFrame | None:
    count = col("count")
    hot_keys = (
        counts.filter(count > ROWS_PER_SALT)
        .orderBy(count.desc())
        .limit(MAX_SALTED_KEYS)
    )
    return materialize_if_nonempty(
        hot_keys.select(*keys, ceil(count / ROWS_PER_SALT).alias("_n_salts"))
    )


def _salt_join_sides(
    df: DataFrame, table: DataFrame, salt_counts: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``df`` by input partition id, and replicate their table rows per salt.

    Unlike a row hash, the partition id can separate duplicate rows. Unlike a random number, it
    stays the same when a task is retried.
    """
    n_salts = coalesce("_n_salts", lit(1))
    row_salt = (spark_partition_id() % n_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    return (
        df.join(broadcast(salt_counts), keys, "left").select(*df.columns, row_salt),
        table.join(broadcast(salt_counts), keys, "left").select(
            *table.columns, all_salts
        ),
    )


def lookup_both(
    pairs: DataFrame, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Look up both members of each pair, suffixing ``on`` and the table's columns with 1 and 2."""
    for suffix in "12":
        pairs = lookup(pairs, add_column_suffix(table, suffix), on + suffix, how)
    return pairs


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Append ``suffix`` to the name of every column that is not in ``keep``."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df``, returning None if it is empty so that callers can skip a branch."""
    materialized_df = materialize(df)
    return None if materialized_df.isEmpty() else materialized_df


def find_hot_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none."""
    counts = df.groupBy(*keys).count()
    return materialize_if_nonempty(
        counts.filter(col("count") > threshold).select(*keys)
    )


def repartitioned_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many inner join at full parallelism, for keys with bounded row counts."""
    return repartition_for_fanout(left, *on).join(
        repartition_for_fanout(right, *on).hint("merge"), on
    )


def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key's matches across tasks.

    For a key with too many matches, both sides are split into blocks, and each pair of blocks (a
    tile) becomes a separate join key. Every match falls in exactly one tile. Both inputs are read
    twice, so they should be cheap to scan.
    """
    tagged_keys = union_all(
        side.select(*on, lit(is_left).alias("is_left"))
        for side, is_left in ((left, True), (right, False))
    )
    counts = tagged_keys.groupBy(*on).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    return _join_in_tiles(left, right, on, counts)


def tiled_self_join(df: DataFrame, on: list[str]) -> DataFrame:
    """Self-join ``df`` as in ``tiled_join``, suffixing the non-key columns with 1 and 2."""
    counts = df.groupBy(*on).agg(
        F.count("*").alias("n_left"), F.count("*").alias("n_right")
    )
    return _join_in_tiles(
        add_column_suffix(df, "1", on), add_column_suffix(df, "2", on), on, counts
    )


def _join_in_tiles(
    left: DataFrame, right: DataFrame, on: list[str], counts: DataFrame
) -> DataFrame:
    grid_sizes = materialize_if_nonempty(
        counts.filter(f"double(n_left) * n_right > {TILE_ROWS**2}").selectExpr(
            *on,
            f"ceil(n_left / {TILE_ROWS}) AS _n_row",
            f"ceil(n_right / {TILE_ROWS}) AS _n_column",
        )
    )
    if grid_sizes is None:
        return repartitioned_join(left, right, on)

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each row to one block on ``hash_axis`` and replicate it along ``replica_axis``."""
        n_blocks, n_replicas = (
            coalesce(f"_n{axis}", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return lookup(side, grid_sizes, on).select(
            *side.columns,
            pmod(xxhash64(*side.columns), n_blocks).alias(hash_axis),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_axis),
        )

    joined_df = repartitioned_join(
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        [*on, "_row", "_column"],
    )
    return joined_df.drop("_row", "_column")
