"""Pack narrow numeric rows into bundles, because a shuffle costs far more per row than per byte.

A bundle is a ``bucket`` id and its ``records``, a structured NumPy array serialized as bytes.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starweave.plans.joins import MAX_SALTED_KEYS, ROWS_PER_SALT

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = "bucket bigint, records binary"

# Target number of records per bucket. A task holds a whole bucket in memory.
ROWS_PER_BUCKET = 500_000

# Number of Arrow batches that are partitioned into buckets at a time.
BATCHES_PER_CHUNK = 50

_ENTRY_DTYPE = np.dtype([("key", np.int64), ("value", np.int64)])
_NULL_SENTINEL = -1


def pack_bundles(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize the records into one bundle per non-empty bucket."""
    bucket_sizes = np.bincount(buckets)
    order = np.argsort(
        buckets.astype(np.min_scalar_type(len(bucket_sizes))), kind="stable"
    )
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    offsets = np.append(
        0, np.cumsum(bucket_sizes[nonempty_buckets]) * records.itemsize
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(nonempty_buckets), buffers)
    return pa.table({"bucket": nonempty_buckets, "records": packed})


def unpack_bundles(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the bundles into a single structured array."""
    return np.frombuffer(bytearray().join(bundles["records"].to_numpy()), dtype)


def as_bundles(
    df: DataFrame, dtype: np.dtype, partitioner: Callable[[np.ndarray], pa.Table]
) -> DataFrame:
    """Bundle the columns named in ``dtype`` using ``partitioner``. They must not contain nulls."""
    n_batches = BATCHES_PER_CHUNK

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, n_batches)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            yield from partitioner(np.rec.fromarrays(columns, dtype=dtype)).to_batches()

    return df.select(*dtype.names).mapInArrow(pack_batches, BUNDLE_SCHEMA)


def bucket_count(n_rows: int) -> int:
    """Return the number of buckets needed for ``n_rows`` rows."""
    return max(math.ceil(n_rows / ROWS_PER_BUCKET), 1)


def hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign keys to buckets with a multiplicative hash that also spreads evenly spaced keys."""
    hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return hashes.view(np.int64) * n_buckets >> 32


@dataclass(frozen=True)
class BundleJoin:
    """An inner join that replaces the ``on`` field of bundled records with a lookup ``value``.

    The lookup table has one row per ``key``, with a non-negative ``value`` and the key's ``count``
    in the records. Records with ``hot`` keys are spread over all buckets, and the values for those
    keys are sent to every task.
    """

    on: str
    n_buckets: int
    hot: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, on: str, n_buckets: int) -> "BundleJoin":
        """Build a join by collecting the table's hot keys. A null ``value`` matches nothing."""
        count = col("count")
        hot_keys = table.filter(count > ROWS_PER_SALT).orderBy(count.desc())
        hot_entries = _to_entries(hot_keys.limit(MAX_SALTED_KEYS)).collect()
        return cls(on, n_buckets, np.array(list(map(tuple, hot_entries)), _ENTRY_DTYPE))

    def deal(self, records: np.ndarray) -> pa.Table:
        """Hash-partition records into bundles by join key, spreading hot keys over all buckets."""
        keys = records[self.on]
        buckets = hash_to_buckets(keys, self.n_buckets)
        hot_indices = np.flatnonzero(_find_positions(keys, self.hot["key"]) >= 0)
        buckets[hot_indices] = hash_to_buckets(hot_indices, self.n_buckets)
        return pack_bundles(records, buckets)

    def apply(
        self,
        bundles_df: DataFrame,
        dtype: np.dtype,
        table: DataFrame,
        output_partitioner: Callable[[np.ndarray], pa.Table],
    ) -> DataFrame:
        """Join bundles from ``deal`` to the table, then rebundle with ``output_partitioner``."""

        def join_bucket(bundles: pa.Table, lookup_bundles: pa.Table) -> pa.Table:
            records = unpack_bundles(bundles, dtype)
            entries = np.append(unpack_bundles(lookup_bundles, _ENTRY_DTYPE), self.hot)
            values = np.append(entries["value"], _NULL_SENTINEL)
            records[self.on] = values.take(
                _find_positions(records[self.on], entries["key"])
            )
            return output_partitioner(
                records.compress(records[self.on] != _NULL_SENTINEL)
            )

        def partition_entries(entries: np.ndarray) -> pa.Table:
            return pack_bundles(
                entries, hash_to_buckets(entries["key"], self.n_buckets)
            )

        lookup_df = as_bundles(_to_entries(table), _ENTRY_DTYPE, partition_entries)
        return (
            bundles_df.groupBy("bucket")
            .cogroup(lookup_df.groupBy("bucket"))
            .applyInArrow(join_bucket, BUNDLE_SCHEMA)
        )


def _to_entries(table: DataFrame) -> DataFrame:
    return table.select("key", "value").fillna(_NULL_SENTINEL, ["value"])


def _find_positions(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``lookup_keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(lookup_keys)).fill_null(-1).to_numpy()
