"""Tests for invariants of the boosted tree, hybrid and latent factor models."""

import logging

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from starweave.jobs import predict
from starweave.operators.boosting import BoostedModel, BoostingParams, ProfileModel
from starweave.operators.cells import (
    BIN_COLUMNS,
    Cells,
    FeatureBins,
    build_training_cells,
)
from starweave.operators.factors import FactorModel, FactorParams
from starweave.operators.features import FEATURES, FeatureTables
from starweave.operators.tuning import describe_fit
from starweave.plans.scratch import materialize
from starweave.queries import preparation_sql
from starweave.schema import BUSINESS, USER
from starweave.sources.dataset import Dataset
from starweave.sources.literals import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_ratings_df,
    run_duckdb_query,
)

SMALL_BOOSTING_PARAMS = BoostingParams(n_trees=4, max_depth=3)


def rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def column_to_array(rows, column):
    return np.array([row[column] for row in rows])


@pytest.fixture(scope="module")
def training(town):
    return build_training_cells(town.train, town.profiles)


def test_trees_fit_on_cells_match_mllib_on_binned_rows(town, training):
    features, cells = training
    scored_df = BoostedModel.fit(cells, SMALL_BOOSTING_PARAMS).predict(
        features.for_training(town.train), "by_cells"
    )
    assembler = VectorAssembler(inputCols=BIN_COLUMNS, outputCol="features")
    assembled_df = assembler.transform(cells.bins.assign(scored_df)).withMetadata(
        "features", {}
    )
    gbt = GBTRegressor(
        maxIter=4, maxDepth=3, stepSize=0.05, maxBins=SMALL_BOOSTING_PARAMS.max_bins
    )
    rows = gbt.fit(assembled_df).transform(assembled_df).collect()
    assert cells.n_cells < cells.n_rows == len(rows)
    assert column_to_array(rows, "by_cells") == pytest.approx(
        column_to_array(rows, "prediction")
    )


def make_users_by_review_count(spark, stars_by_count):
    """Build ratings and profiles with one user per review count, all rating the same business."""
    ratings = make_ratings_df(
        spark, [(f"u{n}", "b", stars) for n, stars in stars_by_count.items()]
    )
    profile_rows = {
        USER: [(n, f"u{n}", n, 3.0) for n in stars_by_count],
        BUSINESS: [(1, "b", 9, 3.0)],
    }
    return ratings, {
        side: create_small_df(spark, rows, f"line_no bigint, {side.profile_fields}")
        for side, rows in profile_rows.items()
    }


def test_trees_distinguish_adjacent_review_counts(spark):
    ratings, profiles = make_users_by_review_count(spark, {70: 1.0, 120: 5.0, 121: 2.0})
    rows = (
        ProfileModel.fit(ratings, profiles, SMALL_BOOSTING_PARAMS)
        .predict(ratings)
        .collect()
    )
    assert column_to_array(rows, "prediction") == pytest.approx(
        column_to_array(rows, "stars")
    )


@pytest.mark.parametrize(
    "restraint, expected",
    [
        ({}, [1, 3, 3, 5]),
        ({"min_leaf_ratings": 2}, [2, 2, 4, 4]),
        ({"min_gain": 2.0}, [3, 3, 3, 3]),
    ],
)
def test_min_leaf_size_and_min_gain_restrict_splits(spark, restraint, expected):
    ratings, profiles = make_users_by_review_count(
        spark, {1: 1.0, 2: 3.0, 3: 3.0, 4: 5.0}
    )
    model = ProfileModel.fit(ratings, profiles, BoostingParams(n_trees=1, **restraint))
    predictions = model.predict(ratings).orderBy("line_no").collect()
    assert column_to_array(predictions, "prediction") == pytest.approx(expected)


def test_uses_quantile_bins_when_cardinality_exceeds_max_bins(spark):
    ratings, profiles = make_users_by_review_count(
        spark, dict.fromkeys(range(1000), 3.0)
    )
    edges = build_training_cells(ratings, profiles, max_bins=4)[1].bins.edges
    assert edges["user_review_count"] == [0, 250, 500, 750]
    assert (
        len(build_training_cells(ratings, profiles)[1].bins.edges["user_review_count"])
        == 256
    )


def test_trees_fit_on_cells_match_mllib_rmse_on_raw_rows(spark, samples):
    dataset = Dataset(spark, samples / "sf0.01")
    model = ProfileModel.fit(
        dataset.train, dataset.profiles, BoostingParams(n_trees=10)
    )
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform
    gbt = GBTRegressor(featuresCol="raw", maxIter=10, stepSize=0.05, maxBins=256)
    reference_model = gbt.fit(assemble(model.features.for_training(dataset.train)))
    validation_df = reference_model.transform(
        assemble(model.features.for_training(dataset.validation))
    )
    rows = model.boosted.predict(validation_df, "by_cells").collect()
    labels = column_to_array(rows, "label")
    rmse_values = [
        rmse(column_to_array(rows, name), labels) for name in ("by_cells", "prediction")
    ]
    assert rmse_values[0] == pytest.approx(rmse_values[1], rel=0.005)


def test_boosting_step_scales_mean_residual_by_learning_rate(town, training):
    features, cells = training
    rows = features.for_training(town.train)
    for n_trees in (1, 2):
        model = BoostedModel.fit(
            cells, BoostingParams(n_trees, max_depth=1, learning_rate=0.1)
        )
        rows = model.predict(rows, f"after_{n_trees}")
    rows = rows.collect()
    step = column_to_array(rows, "after_2") - column_to_array(rows, "after_1")
    residual = column_to_array(rows, "label") - column_to_array(rows, "after_1")
    assert step.max() == pytest.approx(0.1 * residual[step > 0].mean())


def test_bins_are_independent_of_partitioning(town, training):
    features = FeatureTables.build(town.train.repartition(9), town.profiles)
    assert FeatureBins.fit(features) == training[1].bins


def test_warns_about_rows_without_profiles(town, town_tables, caplog):
    _, matched_rows = run_duckdb_query(preparation_sql.TRAINING_FEATURES, town.folder)
    n_unmatched = len(brute_force.valid_ratings(town_tables["train_ratings"])) - len(
        matched_rows
    )
    with caplog.at_level(logging.WARNING):
        build_training_cells(town.train, town.profiles)
    assert (
        f"{n_unmatched} training rows lack a user or business profile"
        in caplog.messages
    )


def test_feature_importance_is_fraction_of_explained_variance(spark):
    # User stars have twice the coefficient of business stars, so they explain 4x the variance.
    rows = [
        (1, user, 1, business, 2 * user + business)
        for user in (0, 1)
        for business in (0, 1)
    ]
    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    cells = Cells.of(
        create_small_df(spark, rows, schema),
        FeatureBins(dict.fromkeys(FEATURES, [0.5])),
    )
    model = BoostedModel.fit(
        cells, BoostingParams(n_trees=8, max_depth=1, learning_rate=0.5)
    )
    importances = column_to_array(describe_fit(model, cells).collect(), "importance")
    assert importances == pytest.approx([0, 0.8, 0, 0.2], abs=1e-4)


def test_feature_importance_is_zero_without_splits(spark):
    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    df = create_small_df(spark, [(0, 0, 0, 0, 4), (1, 1, 1, 1, 4)], schema)
    cells = Cells.of(df, FeatureBins(dict.fromkeys(FEATURES, [0.5])))
    report = describe_fit(BoostedModel.fit(cells, SMALL_BOOSTING_PARAMS), cells)
    assert_same_rows(report, [(name, 0.0, 2, 0.0, 0.0) for name in FEATURES])


def test_saved_factor_model_scores_known_users_and_businesses(
    spark, town, town_tables, tmp_path
):
    model = FactorModel.fit(town.train, FactorParams(iterations=1, baseline_sweeps=1))
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/predictions"
    model.save(spark, model_dir)
    scored_df = predict.predict_with_saved_factors(
        spark, model_dir, town.path("test_pairs"), output_dir
    )
    assert_same_rows(scored_df, model.predict(town.requests))

    _, users, businesses, _ = zip(
        *brute_force.valid_ratings(town_tables["train_ratings"])
    )
    warm_requests = [
        row
        for row in town_tables["test_pairs"]
        if row[1] in users and row[2] in businesses
    ]
    assert_same_rows(scored_df.dropna().drop("prediction"), warm_requests)
