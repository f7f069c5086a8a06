"""Ingestion jobs that parse raw input files.

Each job writes valid records to ``OUTPUT_DIR/accepted`` and malformed lines, with their file name
and rejection reason, to ``OUTPUT_DIR/quarantine``. It returns every line's status and fields.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from starweave.plans.concurrency import run_concurrently
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS, USER
from starweave.sources import parsers
from starweave.sources.readers import read_lines
from starweave.sources.sinks import write_table

logger = logging.getLogger(__name__)


def _write_valid_and_rejected(parsed: DataFrame, output_dir: str) -> DataFrame:
    parsed = materialize(parsed)
    _, n_rejected = run_concurrently(
        parsed.sparkSession,
        lambda: write_table(
            parsers.get_valid_records(parsed), f"{output_dir}/accepted"
        ),
        lambda: write_table(
            parsers.rejected(parsed), f"{output_dir}/quarantine"
        ).count(),
    )
    logger.info("%d lines are quarantined in %s/quarantine", n_rejected, output_dir)
    return parsed.drop("line")


def ingest_ratings(
    spark: SparkSession, delivery_path: str, output_dir: str
) -> DataFrame:
    """Ingest ratings from raw CSV files."""
    return _write_valid_and_rejected(
        parsers.parse_rating_lines(read_lines(spark, delivery_path)), output_dir
    )


def ingest_requests(
    spark: SparkSession, delivery_path: str, output_dir: str
) -> DataFrame:
    """Ingest prediction requests from raw CSV files."""
    return _write_valid_and_rejected(
        parsers.parse_request_lines(read_lines(spark, delivery_path)), output_dir
    )


def ingest_users(spark: SparkSession, delivery_path: str, output_dir: str) -> DataFrame:
    """Ingest user profiles from raw JSON Lines files."""
    lines = read_lines(spark, delivery_path)
    return _write_valid_and_rejected(
        parsers.parse_profile_lines(lines, USER), output_dir
    )


def ingest_businesses(
    spark: SparkSession, delivery_path: str, output_dir: str
) -> DataFrame:
    """Ingest business profiles from raw JSON Lines files."""
    lines = read_lines(spark, delivery_path)
    return _write_valid_and_rejected(
        parsers.parse_profile_lines(lines, BUSINESS), output_dir
    )
