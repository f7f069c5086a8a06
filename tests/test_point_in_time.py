"""Point-in-time features use only the data that arrived before each event."""

from datetime import datetime

from starweave.operators.point_in_time import compute_point_in_time_features
from starweave.schema import FEED_SCHEMA
from starweave.sources.literals import create_small_df
from tests.support import assert_same_rows, make_ratings_df, session_settings


def march_date(day: int) -> datetime:
    return datetime(2024, 3, day)


def test_running_totals_continue_across_partitions(spark):
    events = [(n, f"u{n}", "hub", float(n), None, march_date(n)) for n in range(1, 29)]
    expected = [
        (n, f"u{n}", "hub", 0, 2.5, n, (n - 1) / 2, float(n)) for n in range(1, 29)
    ]
    ratings = make_ratings_df(spark, [("ann", "hub", 0.0)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            compute_point_in_time_features(
                ratings, create_small_df(spark, events, FEED_SCHEMA)
            ),
            expected,
        )
