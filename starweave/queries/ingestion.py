"""Ingestion queries that parse raw input files and upsert them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs import ingest, upsert
from starweave.plans.scratch import new_scratch_path
from starweave.sources.dataset import Dataset


def rating_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating CSV files, returning each line's status and, if valid, its typed fields.

    Any line identical to its file's first line is a ``header``. Other lines are ``short``,
    ``missing_id``, ``bad_stars`` or ``ok``. Valid rows are written to a table and invalid rows are
    quarantined, so a malformed line cannot fail the run or reach a model.
    """
    input_path = Dataset(spark, data_dir).path("rating_lines")
    return ingest.ingest_ratings(spark, input_path, new_scratch_path(spark))


def pair_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request CSV files, returning each line's status and, if valid, its two IDs.

    The status is ``header``, ``short``, ``missing_id`` or ``ok``. Header names and extra columns
    are ignored so that files from any producer can be ingested.
    """
    input_path = Dataset(spark, data_dir).path("pair_lines")
    return ingest.ingest_requests(spark, input_path, new_scratch_path(spark))


def user_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user profile JSON, returning each line's status and, if valid, its typed fields.

    The status is ``malformed``, ``missing_id``, ``bad_value`` or ``ok``. Only the top-level keys
    the model needs are read: ``user_id``, ``review_count`` and ``average_stars``.
    """
    input_path = Dataset(spark, data_dir).path("user_lines")
    return ingest.ingest_users(spark, input_path, new_scratch_path(spark))


def business_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse business profile JSON, returning each line's status and, if valid, its typed fields.

    The status is ``malformed``, ``missing_id``, ``bad_value`` or ``ok``. Only the top-level keys
    the model needs are read: ``business_id``, ``review_count`` and ``stars``.
    """
    input_path = Dataset(spark, data_dir).path("business_lines")
    return ingest.ingest_businesses(spark, input_path, new_scratch_path(spark))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the current ratings with their merge actions.

    The latest incoming ``stars`` value for each pair replaces its ``old_stars``. ``action`` is
    ``inserted``, ``updated`` or ``unchanged``. Only new and changed rows are written.
    """
    dataset = Dataset(spark, data_dir)
    store_path = new_scratch_path(spark)
    upsert.store_ratings(spark, dataset.path("train_ratings"), store_path)
    return upsert.upsert_ratings(spark, dataset.path("rating_lines"), store_path)


def profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming profiles and return the current profiles with their merge actions.

    The latest valid record for each ID replaces its entire profile, keeping the tree model's
    features up to date. ``action`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    store_path = new_scratch_path(spark)
    upsert.store_profiles(spark, data_dir, store_path)
    return upsert.upsert_profiles(spark, data_dir, store_path)
