"""Bloom filter joins that avoid shuffling rows with no matching join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from starweave.plans.joins import lookup, prefilter_by_keys, stored_bytes
from starweave.session import broadcast_limit

# Each Bloom filter word is broadcast as two longs: its index and its bits.
WORD_BYTES = 16

BITS_PER_KEY = 3


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` optimized for joins where most rows have no match.

    If the lookup table is too large to broadcast, broadcast a Bloom filter of its keys and shuffle
    only the rows that pass it for the exact join. In that case, ``df`` is scanned twice unless the
    join drops unmatched rows. The filter size is capped at the broadcast threshold, so a larger
    table only increases the false positive rate.
    """
    if not _needs_bloom_filter(lookup_df):
        return lookup(df, lookup_df, on, how)

    probe_df, may_match = _with_bloom_filter(df, lookup_df, on)
    joined_df = lookup(
        probe_df.filter(may_match).select(*df.columns), lookup_df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = probe_df.filter(~may_match).select(*df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Drop most rows whose join key is absent from a stored table, without shuffling them."""
    if not _needs_bloom_filter(keys_df):
        return prefilter_by_keys(df, keys_df, on)
    probe_df, may_match = _with_bloom_filter(df, keys_df, [on])
    return probe_df.filter(may_match).select(*df.columns)


def _needs_bloom_filter(lookup_df: DataFrame) -> bool:
    return (
        WORD_BYTES <= broadcast_limit(lookup_df.sparkSession) < stored_bytes(lookup_df)
    )


def _with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: list[str]
) -> tuple[DataFrame, Column]:
    """Return ``df`` joined to the lookup table's Bloom filter words, and a membership predicate."""
    max_bytes = broadcast_limit(df.sparkSession)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in on))
    word_index = shiftrightunsigned("_digest", 6 * BITS_PER_KEY) % (
        max_bytes // WORD_BYTES
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_digest", key_hash).withColumn("_word", word_index)

    bloom_df = (
        add_hash_columns(lookup_df).groupBy("_word").agg(bit_or(mask).alias("_bits"))
    )
    probe_df = add_hash_columns(df).join(broadcast(bloom_df), "_word", "left")
    return probe_df, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
