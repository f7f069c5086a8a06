"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from starweave.session import build_session
from starweave.sources.dataset import Dataset
from tests import made_up
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town_tables() -> dict[str, list[tuple]]:
    """Generate synthetic rows covering edge cases, keyed by table name."""
    return made_up.generate_tables()


@pytest.fixture(scope="session")
def town(spark, town_tables, tmp_path_factory) -> Dataset:
    """Write the synthetic tables to a temporary directory and return them as a dataset."""
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("town"), town_tables))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Return a dataset with empty tables."""
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("empty"), {}))
