"""Rating baskets of users with no prediction requests are filtered out before the shuffle."""

import random

from starweave.operators.neighbor_graph import materialize_union
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from tests.costs import measured
from tests.support import (
    assert_same_rows,
    make_ratings_df,
    make_requests_df,
    session_settings,
)


def test_baskets_are_prefiltered_when_requesting_users_exceed_broadcast_threshold(
    spark,
):
    # Synthetic users with long random IDs.
    rng = random.Random(0)
    users = [rng.randbytes(50).hex() for _ in range(10_000)]
    rows = [
        (user, business, 1.0 + n % 5)
        for n, user in enumerate(users)
        for business in "ab"
    ]
    graph = NeighborModel.fit(
        make_ratings_df(spark, rows), NeighborSettings(min_common=10)
    ).graph
    requests_df = make_requests_df(spark, [(user, "a") for user in users[:500]]).drop(
        "line_no"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with measured(spark) as metrics:
            matches_df = materialize_union(graph.neighbor_ratings(requests_df, k=2))
    assert_same_rows(
        matches_df.select("user_id", "stars"), [row[::2] for row in rows[:1000]]
    )
    assert metrics.shuffled_rows < len(users) / 2
