"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, lets later scans prune columns,
and has a known size for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starweave.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    key = (spark.sparkContext.applicationId, spark.conf.get(CHECKPOINT_SETTING, ""))
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, get_shared_folder(spark))
        return _application_folders[key]


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory, if unset, so that long fits can truncate their lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_application_folder(spark).path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that lasts as long as the current scope, or else the application."""
    folder = _scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit.

    DataFrames built inside can't be used afterwards. Long-running applications should wrap each
    unit of work in a scope, as the streaming jobs do with each batch.
    """
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Rotate scratch folders for a loop whose iterations read only the previous one's tables.

    Yields a callback that starts an iteration and deletes the tables from two iterations earlier.
    Tables from the last two iterations are kept until the enclosing scope ends.
    """
    parent_path = new_scratch_path(spark)
    iteration_folders = []

    def start_iteration() -> None:
        iteration_folders.append(TemporaryFolder(spark, parent_path))
        _scope.set(iteration_folders[-1])
        if len(iteration_folders) > 2:
            iteration_folders.pop(0).remove()

    token = _scope.set(_scope.get())
    try:
        yield start_iteration
    finally:
        _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, in the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    # Disable dictionary encoding so that on-disk size is a reasonable estimate of in-memory size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
