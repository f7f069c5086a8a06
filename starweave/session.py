"""SparkSession setup with recommended defaults, and helpers to read and override its config."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark would otherwise average shuffle block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Ratings compress well, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A job or micro-batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every event id and would soon outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}

_override_counts: Counter = Counter()
_original_settings: dict[tuple, str] = {}
_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("starweave").config(map=settings).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return int(number) * _UNIT_BYTES[unit]


@contextmanager
def tuned(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, which must not affect query results.

    Overlapping overrides are reference counted, and the last to exit restores the original value.
    """
    key = (spark, name)
    with _lock:
        _original_settings.setdefault(key, spark.conf.get(name))
        spark.conf.set(name, value)
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                spark.conf.set(name, _original_settings.pop(key))


def row_limited_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches by row count only, which suits numeric columns.

    This stops Spark from recomputing the batch size in bytes after every row.
    """
    return tuned(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))


def single_level_aggregation(spark: SparkSession) -> AbstractContextManager:
    """Temporarily disable the small first-level aggregation hash map, which most ids would miss."""
    return tuned(spark, "spark.sql.codegen.aggregate.map.twolevel.enabled", "false")
