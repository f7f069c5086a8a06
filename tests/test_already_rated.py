"""Tests that looking up already-rated pairs does not shuffle unrequested ratings."""

from starweave.operators.fallbacks import find_rated_pairs
from tests.costs import measured
from tests.support import assert_same_rows, session_settings


def test_unrequested_ratings_are_not_shuffled(spark):
    id_exprs = ["md5(string(id)) AS user_id", "md5(string(id % 7)) AS business_id"]
    ratings = spark.range(50_000).selectExpr(*id_exprs, "3D AS stars")
    requests = spark.range(49_900, 50_200).selectExpr(*id_exprs)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with measured(spark) as metrics:
            rated_pairs = find_rated_pairs(requests, ratings)
    assert_same_rows(rated_pairs, spark.range(49_900, 50_000).selectExpr(*id_exprs))
    assert metrics.shuffled_rows < 5_000
