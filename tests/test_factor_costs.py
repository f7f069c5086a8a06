"""Latent factor training keeps task sizes and shuffle disk usage bounded."""

import random
from pathlib import Path

from starweave.operators import factors
from starweave.operators.factors import FactorModel, FactorParams
from tests.support import assert_same_rows, make_ratings_df

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_random_ratings_df(spark, n_rows):
    randrange = random.Random(0).randrange
    pairs = [
        (f"u{randrange(n_rows // 5)}", f"b{randrange(1 + randrange(99))}")
        for _ in range(n_rows)
    ]
    return make_ratings_df(spark, [(*pair, 1.0 + randrange(5)) for pair in pairs])


def test_fit_leaves_less_than_one_copy_of_ratings_in_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    FactorModel.fit(
        make_random_ratings_df(spark, 4000),
        FactorParams(iterations=1, baseline_sweeps=1),
    )
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 4000 * 64
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting


def test_chunking_ratings_per_id_does_not_change_predictions(spark, monkeypatch):
    ratings = make_random_ratings_df(spark, 300)
    params = FactorParams(iterations=1, baseline_sweeps=1)
    expected = FactorModel.fit(ratings, params).predict(ratings).collect()
    monkeypatch.setattr(factors, "RATINGS_PER_PIECE", 4)
    assert_same_rows(FactorModel.fit(ratings, params).predict(ratings), expected)
