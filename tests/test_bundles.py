"""Tests that a bundled join of ratings produces the same cells as a regular join."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length

from starweave.operators.cells import Cells, FeatureBins
from starweave.operators.features import FeatureTables
from starweave.plans import bundles, digests
from starweave.plans.scratch import materialize
from starweave.schema import SIDES
from tests.costs import measured
from tests.support import assert_same_rows, make_ratings_df, session_settings


@pytest.mark.parametrize(
    "hot_above, digest",
    [(10**6, digests.digest), (2, digests.digest), (10**6, length)],
    ids=["ordinary", "hot", "colliding"],
)
def test_bundled_join_cells_match_regular_join(town, monkeypatch, hot_above, digest):
    features = FeatureTables.build(town.train, town.profiles)
    bins = FeatureBins.fit(features, max_bins=4)
    monkeypatch.setattr(bundles, "ROWS_PER_BUCKET", features.n_ratings() // 40)
    monkeypatch.setattr(bundles, "ROWS_PER_SALT", hot_above)
    monkeypatch.setattr(digests, "digest", digest)
    expected = Cells.of(features.for_training(town.train), bins)
    assert expected.n_cells < expected.n_rows < features.n_ratings()
    assert_same_rows(Cells.of_ratings(town.train, features, bins).table, expected.table)


def test_bundling_reduces_shuffled_rows(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (f"u{rng.randrange(200)}", f"b{n % 100}", 1.0 + n % 5) for n in range(20_000)
    ]
    ratings = materialize(make_ratings_df(spark, rows))
    profiles = {
        side: ratings.selectExpr(
            "line_no",
            side.id,
            "line_no AS review_count",
            f"stars AS {side.profile_stars}",
        )
        for side in SIDES
    }
    features = FeatureTables.build(ratings, profiles)
    bins = FeatureBins.fit(features)
    monkeypatch.setattr(bundles, "ROWS_PER_BUCKET", len(rows) // 4)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), measured(spark) as metrics:
        cells = Cells.of_ratings(ratings, features, bins)
    assert (cells.n_rows, cells.mean_label) == (len(rows), pytest.approx(3))
    assert metrics.shuffled_rows < len(rows) / 10


def test_hot_key_is_salted_evenly_across_buckets(spark):
    n_records = 2 * bundles.ROWS_PER_SALT
    lookup_df = spark.range(1).selectExpr(
        "id AS key", "id AS value", f"{n_records} AS count"
    )
    bucketed = bundles.BundleJoin.of(lookup_df, "id", 10).deal(
        np.zeros(n_records, [("id", "i8")])
    )
    bucket_sizes = [len(records) // 8 for records in bucketed["records"].to_pylist()]
    assert bucket_sizes == pytest.approx([n_records / 10] * 10, rel=0.01)
