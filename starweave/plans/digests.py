"""Shuffle an 8-byte hash in place of a long key, after checking for hash collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from starweave.plans.joins import can_broadcast, lookup


def digest(key: str) -> Column:
    """Return a 64-bit hash of the key column. Collisions are rare but possible."""
    return xxhash64(key)


def has_unique_digests(keys_df: DataFrame, on: str) -> bool:
    """Return whether a table of distinct keys is free of hash collisions."""
    return not keys_df.groupBy(digest(on)).count().filter(col("count") > 1).count()


def surrogate_key(keys_df: DataFrame, on: str) -> Column:
    """Return a column that uniquely identifies each distinct key of a materialized table.

    This is the key's digest, or the key itself if digests collide or the table can be broadcast.
    """
    return (
        digest(on)
        if not can_broadcast(keys_df) and has_unique_digests(keys_df, on)
        else col(on)
    )


def replace_keys(
    df: DataFrame, tables: Mapping[str, DataFrame], counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner-join ``df`` to one materialized table per key, replacing the key with its columns.

    The materialized ``counts`` must list every key that occurs in ``df`` or in the table, with its
    ``count`` in ``df``. Broadcast joins run first, so that their keys are never shuffled.
    """
    surrogate_keys = {
        on: surrogate_key(counts[on], on)
        for on in tables
        if not can_broadcast(tables[on])
    }
    df = df.withColumns(surrogate_keys)
    for on in sorted(tables, key=lambda on: on in surrogate_keys):
        key = surrogate_keys.get(on, col(on))
        table, key_counts = (dfs[on].withColumn(on, key) for dfs in (tables, counts))
        df = lookup(df, table, on, "inner", key_counts).drop(on)
    return df
