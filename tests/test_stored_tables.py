"""Batch merges into stored tables are atomic and idempotent."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from starweave.jobs import refresh, upsert
from starweave.queries import ingestion_sql
from starweave.sources.literals import create_small_df
from starweave.sources.tables import current_ratings_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    crash_before_commit,
)

COLUMNS = "key string, value bigint"


def make_key_value_df(spark, **values):
    return create_small_df(spark, values.items(), COLUMNS)


def collect_as_dict(df):
    return dict(df.collect())


def get_input_folders(df):
    return {Path(unquote(urlparse(file).path)).parent for file in df.inputFiles()}


def test_interrupted_ratings_upsert_leaves_table_readable(spark, town, tmp_path):
    upsert.store_ratings(spark, town.path("train_ratings"), str(tmp_path))
    original_rows = current_ratings_table(spark, str(tmp_path)).read().collect()
    with crash_before_commit("current_ratings"), pytest.raises(SimulatedCrash):
        upsert.upsert_ratings(spark, town.path("rating_lines"), str(tmp_path))
    assert_same_rows(current_ratings_table(spark, str(tmp_path)).read(), original_rows)

    merged_df = upsert.upsert_ratings(spark, town.path("rating_lines"), str(tmp_path))
    assert_matches_sql(merged_df, ingestion_sql.MERGED_RATINGS, town.folder)
    rerun_df = upsert.upsert_ratings(spark, town.path("rating_lines"), str(tmp_path))
    assert_same_rows(
        rerun_df, [(*row[:3], row.stars, "unchanged") for row in merged_df.collect()]
    )


def test_rerun_completes_partial_profiles_upsert(spark, town, tmp_path):
    upsert.store_profiles(spark, town.folder, str(tmp_path))
    with crash_before_commit("business_profiles"), pytest.raises(SimulatedCrash):
        upsert.upsert_profiles(spark, town.folder, str(tmp_path))
    merged_df = upsert.upsert_profiles(spark, town.folder, str(tmp_path))
    _, expected = run_duckdb_query(ingestion_sql.MERGED_PROFILES, town.folder)
    assert_same_rows(merged_df.drop("action"), [row[:-1] for row in expected])


@pytest.mark.parametrize(
    "start, inputs, update",
    [
        (refresh.store_similar_pairs, ["train_ratings"], refresh.refresh_similar_pairs),
        (refresh.store_weights, ["train_ratings"], refresh.refresh_weights),
        (
            refresh.store_predictions,
            ["train_ratings", "test_pairs"],
            refresh.refresh_predictions,
        ),
    ],
)
def test_reapplying_feed_writes_no_new_files(
    spark, town, tmp_path, start, inputs, update
):
    start(spark, *map(town.path, inputs), str(tmp_path))
    listings = [set(tmp_path.rglob("*"))]
    for _ in range(2):
        update(
            spark, town.path("train_ratings"), town.path("rating_feed"), str(tmp_path)
        )
        listings.append(set(tmp_path.rglob("*")))
    assert listings[0] < listings[1] == listings[2]
