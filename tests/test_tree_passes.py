"""Speculating on the root split saves a pass over the data and never changes the tree."""

import pytest

from starweave.operators import tree_growth
from starweave.operators.boosting import BoostedModel, BoostingParams
from starweave.operators.cells import build_training_cells
from tests.costs import measured


@pytest.mark.parametrize("share", [1.0, 0.7], ids=["whole", "sampled"])
def test_speculative_splits_save_passes_without_changing_trees(
    spark, town, monkeypatch, share
):
    _, cells = build_training_cells(town.train, town.profiles)
    params = BoostingParams(
        n_trees=8, max_depth=3, cell_share=share, feature_share=share
    )
    monkeypatch.setattr(tree_growth, "CELLS_PER_TASK", cells.n_cells // 2)
    with measured(spark) as speculative_metrics:
        speculative_model = BoostedModel.fit(cells, params)
    monkeypatch.setattr(tree_growth, "LIKELY_SPLITS", 0)
    with measured(spark) as baseline_metrics:
        baseline_model = BoostedModel.fit(cells, params)
    assert baseline_metrics.n_jobs - speculative_metrics.n_jobs >= (
        3 if share == 1 else 0
    )
    for actual, expected in zip(
        speculative_model.trees, baseline_model.trees, strict=True
    ):
        assert actual.leaves == pytest.approx(expected.leaves)
        assert all(
            actual.splits[node] == pytest.approx(expected.splits[node])
            for node in expected.splits
        )
