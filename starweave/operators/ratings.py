"""Deduplicate, aggregate and append to the ratings table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from starweave.functions.validity import is_valid_rating
from starweave.plans.joins import (
    find_hot_keys,
    lookup,
    repartition_for_fanout,
    union_all,
)
from starweave.plans.ordering import with_group_position, with_position
from starweave.schema import PAIR_KEYS, SIDES, Side

BLOCK_SIZE = 1000

# Ids with more ratings than this are treated as hot keys and sorted across multiple tasks.
MAX_WINDOW_ROWS = 250_000

# Sort order of feed events, oldest first; null timestamps sort first.
EVENT_ORDER = ["rated_at", "event_id"]


def union_sides(build_table: Callable[[Side], DataFrame]) -> DataFrame:
    """Union the user and business tables from ``build_table``, identifying rows by ``kind, id``."""
    return union_all(
        build_table(side)
        .select(lit(side.kind).alias("kind"), col(side.id).alias("id"), "*")
        .drop(side.id)
        for side in SIDES
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and business, with the latest, mean and max stars."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*PAIR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            max_by("stars", "line_no").alias("latest_stars"),
            avg("stars").alias("mean_stars"),
            F.max("stars").alias("max_stars"),
        )
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and business."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("line_no").alias("line_no"), max_by("stars", "line_no").alias("stars")
        )
    )


def rating_means(ratings: DataFrame, side: Side) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_stars`` per id, including repeated ratings.

    ``n_distinct`` is the number of distinct ids on the other side.
    """
    return (
        ratings.filter(is_valid_rating())
        .groupBy(side.id)
        .agg(
            count("*").alias("n_ratings"),
            count_distinct(side.other.id).alias("n_distinct"),
            avg("stars").alias("mean_stars"),
        )
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings, including repeats, into two parallel arrays, oldest first.

    Each history is held in a single row. Use ``rating_blocks`` if a history may be too large for
    one row.
    """
    history = sort_array(collect_list(struct("line_no", "business_id", "stars")))
    return (
        ratings.filter(is_valid_rating())
        .groupBy("user_id")
        .agg(count("*").alias("n_ratings"), history.alias("history"))
        .select(
            "user_id",
            "n_ratings",
            col("history.business_id").alias("business_ids"),
            col("history.stars").alias("stars"),
        )
    )


def rating_blocks(
    ratings: DataFrame, side: Side, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build an inverted index of each id's sorted partner ids and latest stars, split into blocks.

    Returns the id, ``block_no``, ``n_partners`` over all blocks, ``partner_ids`` and ``stars``.
    Non-skewed ids need a single shuffle. Rows of hot keys are numbered across multiple tasks.
    """
    partner_key = side.other.id

    def collect_blocks(numbered: DataFrame) -> DataFrame:
        block_no = expr(f"position div {block_size:d}").alias("block_no")
        entries = sort_array(collect_list(struct("position", partner_key, "stars")))
        return (
            numbered.groupBy(side.id, block_no, col("group_size").alias("n_partners"))
            .agg(entries.alias("entries"))
            .withColumn("partner_ids", col("entries")[partner_key])
            .withColumn("stars", col("entries.stars"))
            .drop("entries")
        )

    def number_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(side.id).orderBy(partner_key)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return latest_ratings(repartition_for_fanout(df, side.id)).withColumns(
            {
                "position": row_number().over(window) - 1,
                "group_size": count("*").over(full_window),
            }
        )

    valid_ratings = ratings.filter(is_valid_rating())
    hot_keys = find_hot_keys(valid_ratings, [side.id], MAX_WINDOW_ROWS)
    if hot_keys is None:
        return collect_blocks(number_with_window(valid_ratings))
    regular_ratings = number_with_window(
        lookup(valid_ratings, hot_keys, side.id, "left_anti")
    )
    skewed_ratings = with_group_position(
        latest_ratings(lookup(valid_ratings, hot_keys, side.id, "left_semi")),
        side.id,
        [partner_key],
    )
    return collect_blocks(regular_ratings).unionByName(collect_blocks(skewed_ratings))


def dedupe_events(feed: DataFrame) -> DataFrame:
    """Return the valid events of a batch or streaming feed, deduplicated by ``event_id``."""
    return feed.filter(is_valid_rating()).dropDuplicates(["event_id"])


def max_line_no(df: DataFrame) -> int:
    """Return the highest ``line_no``, or 0 if the DataFrame is empty."""
    return df.agg(F.max("line_no")).first()[0] or 0


def assign_line_numbers_after(
    last_line_no: int, new_ratings: DataFrame, order: list[Column | str]
) -> DataFrame:
    """Assign consecutive line numbers after ``last_line_no`` to the new ratings, in ``order``."""
    return with_position(new_ratings, order, "position").select(
        (col("position") + last_line_no + 1).alias("line_no"), *PAIR_KEYS, "stars"
    )


def append_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the feed's deduplicated events as new ratings, numbered after the existing ones."""
    events = assign_line_numbers_after(
        max_line_no(ratings), dedupe_events(feed), EVENT_ORDER
    )
    return ratings.unionByName(events)
