"""Aggregations by ID disable Spark's two-level hash map and then restore the session config."""

from starweave.operators import features, matrix
from starweave.plans.scratch import materialize

TWO_LEVEL_AGG_MAP_KEY = "spark.sql.codegen.aggregate.map.twolevel.enabled"


def capture_settings_on_write(module, monkeypatch) -> set[str]:
    captured_settings = set()

    def materialize_spy(df):
        captured_settings.add(df.sparkSession.conf.get(TWO_LEVEL_AGG_MAP_KEY))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return captured_settings


def test_rating_totals_disable_two_level_hash_map(spark, town, monkeypatch):
    captured_settings = capture_settings_on_write(matrix, monkeypatch)
    matrix.RatingMatrix.of_stars(town.train)
    assert (captured_settings, spark.conf.get(TWO_LEVEL_AGG_MAP_KEY)) == (
        {"false"},
        "true",
    )


def test_feature_tables_disable_two_level_hash_map(spark, town, monkeypatch):
    captured_settings = capture_settings_on_write(features, monkeypatch)
    features.FeatureTables.build(town.train, town.profiles)
    assert (captured_settings, spark.conf.get(TWO_LEVEL_AGG_MAP_KEY)) == (
        {"false"},
        "true",
    )
