"""Jobs that upsert incoming files into stored tables with last-write-wins semantics.

The jobs are idempotent, and every table remains readable if a job is interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starweave.functions.validity import is_valid_rating
from starweave.operators.profiles import current_profiles
from starweave.operators.ratings import union_sides, latest_ratings
from starweave.plans.concurrency import map_concurrently
from starweave.plans.scratch import materialize
from starweave.schema import PAIR_KEYS, SIDES, Side
from starweave.sources import parsers
from starweave.sources.dataset import Dataset
from starweave.sources.merge import merge_rows
from starweave.sources.readers import read_lines, read_ratings
from starweave.sources.tables import current_ratings_table, profile_table


def store_ratings(spark: SparkSession, ratings_path: str, store_dir: str) -> None:
    """Create the current ratings table if it does not exist."""
    table = current_ratings_table(spark, store_dir)
    table.create(
        read_ratings(spark, ratings_path).filter(is_valid_rating()), latest_by="line_no"
    )


def upsert_ratings(
    spark: SparkSession, delivery_path: str, store_dir: str
) -> DataFrame:
    """Upsert incoming files into the current ratings and report each pair's previous stars."""
    updates = parsers.get_valid_records(
        parsers.parse_rating_lines(read_lines(spark, delivery_path))
    )
    merged = merge_rows(
        current_ratings_table(spark, store_dir), latest_ratings(updates)
    )
    return merged.select(
        *PAIR_KEYS, "stars", col("old.stars").alias("old_stars"), "action"
    )


def store_profiles(spark: SparkSession, input_dir: str, store_dir: str) -> None:
    """Create the current profile tables if they do not exist."""
    profiles = Dataset(spark, input_dir).profiles

    def create_table(side: Side) -> None:
        profile_table(spark, store_dir, side).create(
            current_profiles(profiles[side], side)
        )

    map_concurrently(spark, create_table, SIDES)


def upsert_profiles(
    spark: SparkSession, delivery_dir: str, store_dir: str
) -> DataFrame:
    """Upsert the incoming ``user_lines`` and ``business_lines`` into the current profiles."""
    dataset = Dataset(spark, delivery_dir)

    def upsert_side(side: Side) -> DataFrame:
        lines = read_lines(spark, dataset.path(f"{side.kind}_lines"))
        updates = parsers.get_valid_records(
            materialize(parsers.parse_profile_lines(lines, side))
        )
        table = profile_table(spark, store_dir, side)
        merged = merge_rows(table, current_profiles(updates, side))
        return merged.drop("old").withColumnRenamed(side.profile_stars, "stars")

    return union_sides(
        dict(zip(SIDES, map_concurrently(spark, upsert_side, SIDES))).get
    )
