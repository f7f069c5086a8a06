"""Upserting a small batch into a stored table does not shuffle the unaffected rows."""

import pytest
from pyspark.sql.functions import expr

from starweave import schema
from starweave.jobs import upsert
from starweave.plans.scratch import materialize
from starweave.plans.sieve import sparse_lookup
from starweave.sources.merge import merge_rows
from starweave.sources.tables import current_ratings_table
from tests.costs import measured
from tests.support import (
    assert_same_rows,
    make_ratings_df,
    session_settings,
    write_parquet,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_with_saturated_filter_matches_regular_join(spark, how):
    df = spark.range(500).withColumn("key", expr("nullif(id % 300, 7)"))
    lookup_df = materialize(
        spark.range(40).selectExpr("nullif(int(id * 9), 0) AS key", "id AS value")
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "32"}):
        joined_df = sparse_lookup(df, lookup_df, ["key"], how)
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
        )


def test_storing_and_merging_ratings_shuffles_them_once(spark, tmp_path):
    rows = [(n, f"u{n % 5000}", "b", 1.0 + n // 5000) for n in range(5100)]
    path = write_parquet(tmp_path / "ratings.parquet", rows, schema.RATINGS_SCHEMA)
    updates_df = make_ratings_df(
        spark, [(f"u{n}", "b", 5.0) for n in range(4980, 5020)]
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "500"}), measured(
        spark
    ) as metrics:
        upsert.store_ratings(spark, path, str(tmp_path))
        merged_rows = merge_rows(
            current_ratings_table(spark, str(tmp_path)), updates_df
        ).collect()
    expected = [(f"u{n}", 1.0 + (n < 100), "unchanged") for n in range(4980)]
    expected += [
        (f"u{n}", 5.0, "updated" if n < 5000 else "inserted") for n in range(4980, 5020)
    ]
    assert_same_rows(
        [(row.user_id, row.stars, row.action) for row in merged_rows], expected
    )
    assert metrics.shuffled_rows < 1.5 * len(rows)
