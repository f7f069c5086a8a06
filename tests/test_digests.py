"""Hash digests replace long join keys in shuffles without changing the result."""

import random

import pytest
from pyspark.sql.functions import length

from starweave.operators.cells import build_training_cells
from starweave.plans import digests
from starweave.plans.scratch import materialize
from starweave.schema import SIDES
from tests.costs import measured
from tests.support import assert_same_rows, make_ratings_df, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "digest", [digests.digest, length], ids=["distinct", "colliding"]
)
def test_replace_keys_matches_each_key_to_correct_row(spark, monkeypatch, digest):
    monkeypatch.setattr(digests, "digest", digest)
    df = spark.range(100).selectExpr("id", "concat('k', id % 20) AS key")
    lookup_df = materialize(
        spark.range(15).selectExpr("concat('k', id) AS key", "id AS value")
    )
    key_counts = materialize(df.groupBy("key").count())
    with session_settings(spark, NO_BROADCAST_CONF):
        replaced_df = digests.replace_keys(df, {"key": lookup_df}, {"key": key_counts})
        assert_same_rows(replaced_df, [(n, n % 20) for n in range(100) if n % 20 < 15])


def test_training_does_not_shuffle_full_ids_with_ratings(spark):
    # Synthetic long random IDs.
    rng = random.Random(0)
    ids = [rng.randbytes(100).hex() for _ in range(1000)]
    rows = [(rng.choice(ids), rng.choice(ids), 1.0 + n % 5) for n in range(20_000)]
    ratings = materialize(make_ratings_df(spark, rows).coalesce(1))
    profiles = {
        side: ratings.selectExpr(
            "line_no",
            side.id,
            "line_no % 7 AS review_count",
            f"stars AS {side.profile_stars}",
        )
        for side in SIDES
    }
    with session_settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        _, cells = build_training_cells(ratings, profiles)
    assert (cells.n_rows, cells.mean_label) == (len(rows), pytest.approx(3))
    assert metrics.shuffled_bytes < len(rows) * len(ids[0])
