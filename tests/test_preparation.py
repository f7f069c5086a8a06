"""Tests for dictionary encoding and approximate statistics."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from starweave.jobs import tables
from starweave.operators.dictionaries import decode_ratings
from starweave.operators.features import FEATURES
from starweave.operators.sketches import add_raters, estimated_count, summarize_raters
from starweave.plans.scratch import materialize
from starweave.queries import preparation, preparation_sql
from starweave.schema import SIDES
from tests.support import assert_same_rows, run_duckdb_query


def test_encoded_ratings_decode_without_loss(spark, town, town_tables, tmp_path):
    tables.build_encoded_ratings(spark, town.path("train_ratings"), str(tmp_path))
    dictionaries = {
        side: spark.read.parquet(f"{tmp_path}/{side.kind}_dictionary") for side in SIDES
    }
    expected = [
        (*row, stars if stars is not None and math.isfinite(stars) else None)
        for *row, stars in town_tables["train_ratings"]
        if None not in row
    ]
    assert_same_rows(
        decode_ratings(spark.read.parquet(f"{tmp_path}/ratings"), dictionaries),
        expected,
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, town):
    queries = {
        "train": preparation_sql.TRAINING_FEATURES,
        "test": preparation_sql.REQUEST_FEATURES,
    }
    sorted_values = {}
    for dataset, query in queries.items():
        columns, rows = run_duckdb_query(query, town.folder)
        for feature in FEATURES:
            sorted_values[dataset, feature] = sorted(
                row[columns.index(feature)] for row in rows
            )

    quantiles = preparation.approx_feature_quantiles(spark, town.folder).collect()
    assert len({row[:3] for row in quantiles}) == len(quantiles) == 2 * 4 * 99
    for dataset, feature, percentile, n_rows, value in quantiles:
        values = sorted_values[dataset, feature]
        n_below = bisect_left(values, value)
        n_at_or_below = bisect_right(values, value)
        assert n_rows == len(values) and n_below < n_at_or_below
        assert n_below - 1 <= (percentile + 0.5) / 100 * n_rows
        assert n_at_or_below + 1 >= (percentile - 0.5) / 100 * n_rows


def test_rater_counts_are_exact_within_sketch_capacity(spark, town, town_tables):
    train_raters = defaultdict(list)
    feed_raters = defaultdict(list)
    for raters, table in (
        (train_raters, "train_ratings"),
        (feed_raters, "rating_feed"),
    ):
        for _, user, business, *_ in town_tables[table]:
            if user is not None and business is not None:
                raters[business].append(user)
    all_raters = {
        business: train_raters[business] + feed_raters[business]
        for business in {*train_raters, *feed_raters}
    }
    expected = [
        (business, len(users), len(set(train_raters[business])), len(set(users)))
        for business, users in all_raters.items()
    ]
    assert_same_rows(preparation.approx_rater_counts(spark, town.folder), expected)


def test_large_rater_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def make_raters_df(start, end):
        users = spark.range(start, end).select(
            col("id").cast("string").alias("user_id")
        )
        return materialize(users.withColumn("business_id", lit("hub")))

    def estimate_counts(existing_df, new_df):
        merged_df = add_raters(summarize_raters(existing_df), new_df)
        return merged_df.select(
            estimated_count("old_sketch"), estimated_count("sketch")
        ).first()

    existing_df = make_raters_df(0, 100_000)
    new_df = make_raters_df(70_000, 150_000)
    baseline = estimate_counts(existing_df, new_df)
    assert tuple(baseline) == pytest.approx((100_000, 150_000), rel=0.04)
    assert (
        estimate_counts(
            existing_df.union(make_raters_df(500, 40_000)).repartition(3),
            new_df.union(new_df),
        )
        == baseline
    )
