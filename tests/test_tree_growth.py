"""Histogram-based trees are independent of how the training cells are partitioned."""

from dataclasses import replace

import pytest

from starweave.operators import tree_growth
from starweave.operators.boosting import BoostedModel, BoostingParams
from starweave.operators.cells import build_training_cells
from starweave.operators.explanations import explain_predictions
from starweave.operators.tuning import Holdout
from tests.costs import measured

PARAMS = BoostingParams(n_trees=7, max_depth=3)


@pytest.fixture(scope="module")
def training(town):
    return build_training_cells(town.train, town.profiles)


def test_small_training_set_runs_fewer_jobs_than_trees(spark, training):
    with measured(spark) as metrics:
        BoostedModel.fit(training[1], PARAMS)
    assert metrics.n_jobs < PARAMS.n_trees


def test_distributed_fit_matches_single_task_and_shuffles_cells_once(
    spark, training, monkeypatch
):
    cells = training[1]
    single_task_model = BoostedModel.fit(cells, PARAMS)
    monkeypatch.setattr(tree_growth, "CELLS_PER_TASK", cells.n_cells // 2)
    monkeypatch.setattr(
        tree_growth, "TREES_PER_CHECKPOINT", tree_growth.TREES_PER_REFRESH
    )
    with measured(spark) as metrics:
        distributed_model = BoostedModel.fit(cells, PARAMS)
    assert metrics.shuffled_rows == cells.n_cells
    for actual, expected in zip(
        distributed_model.trees, single_task_model.trees, strict=True
    ):
        assert actual.leaves == pytest.approx(expected.leaves)
        assert all(
            actual.splits[node] == pytest.approx(expected.splits[node])
            for node in expected.splits
        )


def test_hyperparameter_search_shares_passes_across_candidates(
    spark, town, training, monkeypatch
):
    cells = training[1]
    holdout = Holdout.of(*training, town.validation)
    monkeypatch.setattr(tree_growth, "CELLS_PER_TASK", cells.n_cells // 2)
    with measured(spark) as metrics:
        best_model, _ = holdout.search(depths=(2, 3), params=PARAMS)
    assert metrics.shuffled_rows == cells.n_cells
    assert metrics.n_jobs < 2 * PARAMS.n_trees * PARAMS.max_depth
    assert best_model == BoostedModel.fit(cells, best_model.params)


def test_fit_each_matches_individual_fits(training, monkeypatch):
    cells = training[1]
    monkeypatch.setattr(tree_growth, "CELLS_PER_TASK", cells.n_cells // 2)
    param_sets = [
        replace(PARAMS, max_depth=1),
        replace(PARAMS, n_trees=2, cell_share=0.5),
    ]
    expected = [BoostedModel.fit(cells, params) for params in param_sets]
    assert BoostedModel.fit_each(cells, param_sets) == expected


def test_explanations_plan_has_single_python_udf_node(town, training, capsys):
    features, cells = training
    model = BoostedModel.fit(cells, PARAMS)
    explain_predictions(model, features.for_scoring(town.requests)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
