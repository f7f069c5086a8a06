"""Large sets of training cells stay packed from the training join through model fitting."""

import pytest

from starweave.functions import lines
from starweave.operators import cells, tree_growth
from starweave.operators.boosting import BoostedModel, BoostingParams
from starweave.plans import bundles
from tests.costs import measured


def test_packed_cells_fit_same_model_without_shuffling_cells(spark, town, monkeypatch):
    params = BoostingParams(n_trees=7, max_depth=3)
    features, unpacked = cells.build_training_cells(town.train, town.profiles)
    expected_model = BoostedModel.fit(unpacked, params)
    expected_sizes = expected_model.leaf_sizes(unpacked)
    expected_rmse = expected_model.rmse_by_trees(unpacked)

    monkeypatch.setattr(bundles, "ROWS_PER_BUCKET", unpacked.n_rows // 3)
    monkeypatch.setattr(cells, "CELLS_PER_RUN", unpacked.n_cells // 10)
    monkeypatch.setattr(tree_growth, "CELLS_PER_TASK", unpacked.n_cells // 2)
    monkeypatch.setattr(lines, "MIN_LENGTH", 1)
    packed = cells.Cells.of_ratings(town.train, features, unpacked.bins)
    with measured(spark) as metrics:
        model = BoostedModel.fit(packed, params)
    assert metrics.shuffled_rows < 20 < unpacked.n_cells
    for name in ("n_cells", "n_rows", "mean_label", "noise"):
        assert getattr(packed, name) == pytest.approx(getattr(unpacked, name))
    assert packed.label_stddev() == pytest.approx(unpacked.label_stddev())
    assert model.leaf_sizes(packed) == expected_sizes
    assert model.rmse_by_trees(packed) == pytest.approx(expected_rmse)


def test_packed_cells_are_empty_without_profiles(town, empty, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_BUCKET", 100)
    _, packed = cells.build_training_cells(town.train, empty.profiles)
    assert (packed.n_cells, packed.n_rows, packed.table.count()) == (0, 0, 0)
