"""Readers for job inputs.

A path that ends in ``.parquet`` is a table that already has a ``line_no``. Any other path is a
text file or a directory of them: unquoted CSV with a header for ratings and requests, JSON Lines
for profiles. Text is parsed once and materialized to a scratch table. Ids are read verbatim.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starweave import filesystem, schema
from starweave.functions.validity import parse_number
from starweave.plans.scratch import materialize
from starweave.schema import Side
from starweave.sources.lines import mark_headers, number_lines, with_input_split
from starweave.sources.parsers import with_profile_fields
from starweave.sources.sinks import QUOTED_OPTIONS

logger = logging.getLogger(__name__)

# Read stars as a string so that header rows can be detected anywhere in a file.
RATINGS_CSV_SCHEMA = "user_id string, business_id string, stars string"
REQUESTS_CSV_SCHEMA = "user_id string, business_id string"
OUTPUT_CSV_SCHEMA = "id1 string, id2 string, value double"
TEXT_LINES_SCHEMA = "line string"


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def _read_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    raw_df = (
        spark.read.schema(schema_ddl).options(quote="", mode="PERMISSIVE").csv(path)
    )
    lines = mark_headers(number_lines(with_input_split(raw_df)), raw_df.columns)
    return lines.filter(~col("is_header")).select("line_no", *raw_df.columns)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings as ``line_no, user_id, business_id, stars``; empty or unreadable fields are null."""
    if is_parquet_table(path):
        return spark.read.schema(schema.RATINGS_SCHEMA).parquet(path)
    raw_df = _read_csv(spark, path, RATINGS_CSV_SCHEMA)
    return materialize(raw_df.withColumn("stars", parse_number(col("stars"))))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction requests as ``line_no, user_id, business_id``, ignoring extra columns."""
    if is_parquet_table(path):
        return spark.read.schema(schema.REQUESTS_SCHEMA).parquet(path)
    return materialize(_read_csv(spark, path, REQUESTS_CSV_SCHEMA))


def read_profiles(spark: SparkSession, path: str, side: Side) -> DataFrame:
    """Read profiles as ``line_no``, id, review count and average rating, ignoring other keys.

    Text input gets the same strict validation as ingested files. Invalid fields become null, which
    excludes the record from every model, and the number of invalid records is logged.
    """
    if is_parquet_table(path):
        return spark.read.schema(f"line_no bigint, {side.profile_fields}").parquet(path)
    fields = [side.id, "review_count", side.profile_stars]
    parsed_df = with_profile_fields(
        with_input_split(spark.read.schema(TEXT_LINES_SCHEMA).text(path)), side
    )
    profiles_df = number_lines(parsed_df.drop("line", "record")).select(
        "line_no", *fields
    )
    if n_rejected := profiles_df.filter(
        " OR ".join(f"{name} IS NULL" for name in fields)
    ).count():
        logger.warning("%d lines of %s are not valid profiles", n_rejected, path)
    return profiles_df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw input files, unparsed, as ``line_no, file_name, line``."""
    if is_parquet_table(path):
        return spark.read.schema(schema.LINES_SCHEMA).parquet(path)
    return number_lines(
        with_input_split(spark.read.schema(TEXT_LINES_SCHEMA).text(path))
    )


def read_output(spark: SparkSession, path: str, quoted: bool) -> DataFrame:
    """Read published predictions or similar pairs as ``id1, id2, value``, skipping headers."""
    dialect = {**QUOTED_OPTIONS, "multiLine": True} if quoted else {"quote": ""}
    reader = spark.read.schema(OUTPUT_CSV_SCHEMA).options(
        header=True, mode="FAILFAST", **dialect
    )
    return reader.csv(path).fillna("")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all events currently in the rating feed as a batch."""
    return spark.read.schema(schema.FEED_SCHEMA).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema_ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
