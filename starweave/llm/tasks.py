"""Run Arrow functions on executors and materialize results so they survive executor loss."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starweave.filesystem import TemporaryFolder, get_qualified_uri, write_bytes
from starweave.plans.scratch import materialize, get_shared_folder

Batches = Iterator[pa.RecordBatch]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark)).path
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(get_qualified_uri(spark, path))


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, *settings
) -> DataFrame:
    """Run ``step(batches, *settings)`` over each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(lambda batches: step(batches, *settings), schema)


def store(rows: DataFrame, is_bulky: bool = False) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder and clean up its shuffle files.

    Set ``is_bulky`` to use stronger (zstd) compression for large data such as text.
    """
    conf = rows.sparkSession.conf
    overrides = {SHUFFLE_CLEANUP: "true"} | (
        {PARQUET_CODEC: "zstd"} if is_bulky else {}
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return materialize(rows)
