"""Tests for shared query plan helpers: correctness, partition skew and broadcast size limits."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from starweave.operators import recommendations
from starweave.operators.fallbacks import with_rating_stats
from starweave.operators.neighbors import NeighborModel, NeighborSettings
from starweave.plans import joins
from starweave.plans.concurrency import run_concurrently
from starweave.plans.ordering import (
    top_k,
    with_group_position,
    with_position,
    with_sum_before,
)
from starweave.plans.scratch import (
    materialize,
    rolling_scratch,
    scratch_scope,
    get_shared_folder,
)
from starweave.queries import preparation
from starweave.session import broadcast_limit
from tests.support import (
    assert_same_rows,
    make_ratings_df,
    make_requests_df,
    session_settings,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_NO_AQE_CONF = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, n_rows):
    """Build a DataFrame of ``id`` and ``key`` in which two thirds of the rows have key 0."""
    key = when(col("id") % 3 == 0, col("id")).otherwise(0)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def max_partition_fraction(df):
    counts = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("77", 77), ("2k", 2048), ("1MB", 2**20)]
)
def test_broadcast_limit_parses_size_units(spark, setting, limit):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert broadcast_limit(spark) == limit


def test_lookup_broadcasts_only_materialized_tables_under_threshold(spark, plan_of):
    df, lazy_df = spark.range(10), spark.range(50_000)
    materialized_df = materialize(lazy_df)
    assert "BroadcastHashJoin" in plan_of(joins.lookup(df, materialized_df, "id"))
    assert "Broadcast" not in plan_of(joins.lookup(df, lazy_df, "id", "inner"))
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "20k"}):
        assert "Broadcast" not in plan_of(
            joins.lookup(df, materialized_df, "id", "inner")
        )
        small_df = joins.materialize_selection(materialized_df.filter("id < 5"))
        assert "BroadcastHashJoin" in plan_of(joins.lookup(df, small_df, "id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_salts_hot_keys_given_key_counts(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = make_skewed_df(spark, 3000)
    lookup_df = materialize(spark.range(2000).toDF("key"))
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = joins.lookup(
            skewed_df, lookup_df, "key", how, skewed_df.groupBy("key").count()
        )
        assert_same_rows(
            joined_df, skewed_df.join(lookup_df, "key", how).select("id", "key")
        )
        assert max_partition_fraction(joined_df) < 0.3


def test_lookup_without_key_counts_uses_aqe_skew_join(spark):
    skewed_df = make_skewed_df(spark, 90_000)
    lookup_df = materialize(spark.range(90_000).toDF("key"))
    skew_join_conf = {
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = joins.lookup(skewed_df, lookup_df, "key", "inner")
        partition_ids_df = materialize(
            joined_df.withColumn("task", spark_partition_id())
        )
    assert (
        partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0] < 20_000
    )


def test_hot_business_does_not_skew_partitions(spark, monkeypatch):
    rows = [
        (f"u{n}", b, float(n % 5)) for n in range(3000) for b in ("hub", f"b{n % 61}")
    ]
    ratings = make_ratings_df(spark, rows).repartition(16)
    model = NeighborModel.fit(ratings, NeighborSettings(min_common=10))
    expected = recommendations.recommend(model).collect()
    max_fractions = {}

    def lookup_spy(df, lookup_df, on, *args):
        joined_df = joins.lookup(df, lookup_df, on, *args)
        if on == "neighbor":
            max_fractions[on] = max_partition_fraction(joined_df)
        return joined_df

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert_same_rows(recommendations.recommend(model), expected)
        assert max_fractions["neighbor"] < 0.2
        assert max_partition_fraction(with_rating_stats(ratings, model.totals)) < 0.2


def test_neighbor_link_shared_by_all_requests_is_salted(spark, monkeypatch):
    rows = [
        (f"u{n}", b, float(n % 5)) for n in range(3000) for b in ("hub", f"b{n % 61}")
    ]
    model = NeighborModel.fit(
        make_ratings_df(spark, rows), NeighborSettings(min_common=10)
    )
    requests = make_requests_df(spark, [(f"u{n}", "hub") for n in range(3000)]).drop(
        "line_no"
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    with session_settings(
        spark, {**NO_BROADCAST_NO_AQE_CONF, "spark.sql.files.maxPartitionBytes": "64k"}
    ):
        (matched_df,) = model.graph.neighbor_ratings(requests, k=1)
        assert matched_df.count() == len(rows)
        assert max_partition_fraction(matched_df) < 0.2


def test_tiled_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 240).withColumnRenamed("id", "other")
    joined_df = joins.tiled_join(left, right, ["key"])
    assert_same_rows(joined_df.select("key", "id", "other"), left.join(right, "key"))
    assert max_partition_fraction(joined_df) < 0.4


def test_positions_are_contiguous_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_position(spark.range(1000), [desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(n, 999 - n) for n in range(1000)])


def test_group_positions_continue_across_partitions(spark):
    df = spark.range(1000).withColumn("key", col("id") >= 900)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_group_position(df, "key", ["id"]).select(
            "id", "position", "group_size"
        )
    assert_same_rows(
        numbered_df, [(n, n % 900, 900 if n < 900 else 100) for n in range(1000)]
    )


def test_running_sums_continue_across_partitions(spark):
    df = spark.range(1000).withColumn("key", col("id") >= 900)
    with session_settings(spark, NO_COALESCE_CONF):
        running_sums_df = with_sum_before(df, "key", ["id"], "id").select(
            "id", "sum_before"
        )
    assert_same_rows(
        running_sums_df, [(n, sum(range(n - n % 900, n))) for n in range(1000)]
    )


def test_top_k_limits_groups_before_shuffle(spark, plan_of):
    assert "3, Partial" in plan_of(
        top_k(make_skewed_df(spark, 100), ["key"], ["id"], 3)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, town, plan_of):
    plan = plan_of(preparation.business_rating_means(spark, town.folder))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in plan
    assert "IsNotNull(user_id)" in plan and "LessThan(stars,Infinity)" in plan


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_rolling_scratch_retains_last_two_iterations(spark):
    files = []
    with rolling_scratch(spark) as start_iteration:
        for _ in range(4):
            start_iteration()
            files.append(
                Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
            )
    assert [file.exists() for file in files] == [False, False, True, True]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
