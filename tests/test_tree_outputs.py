"""Tree predictions from lookup tables match row-by-row tree traversal."""

import numpy as np
import pytest

from starweave.functions import trees
from starweave.functions.trees import Outputs, Tree, half_of, histograms

SHAPE = [300, 20, 40, 9]


def make_random_tree(rng: np.random.Generator) -> Tree:
    features = {node: int(rng.integers(len(SHAPE))) for node in range(1, 12)}
    splits = {
        node: (n, int(rng.integers(SHAPE[n])), 1.0) for node, n in features.items()
    }
    return Tree(splits, {node: rng.normal() for node in range(12, 24)})


def predict_row(tree: Tree, row: tuple) -> float:
    node = 1
    while node in tree.splits:
        feature, threshold_bin, _ = tree.splits[node]
        node = 2 * node + int(row[feature] > threshold_bin)
    return tree.leaves[node]


def bins_to_halves(bins: list[np.ndarray]) -> list[trees.BlockSide]:
    return [
        half_of(bins[n] * SHAPE[n + 1] + bins[n + 1], SHAPE[n : n + 2]) for n in (0, 2)
    ]


@pytest.mark.parametrize("max_boxes", [trees.MAX_BOXES, 0], ids=["tabulated", "walked"])
def test_outputs_equal_sum_of_reached_leaf_values(monkeypatch, max_boxes):
    monkeypatch.setattr(trees, "MAX_BOXES", max_boxes)
    rng = np.random.default_rng(0)
    bins = [rng.integers(n, size=500) for n in SHAPE]
    constant_tree = Tree({}, {1: 0.5})
    for model in (
        [constant_tree],
        [make_random_tree(rng), constant_tree, make_random_tree(rng)],
    ):
        expected = [sum(predict_row(tree, row) for tree in model) for row in zip(*bins)]
        assert Outputs(model).of_bins(bins).tolist() == pytest.approx(expected)
        assert Outputs(model).of_cells(bins_to_halves(bins)).tolist() == pytest.approx(
            expected
        )


@pytest.mark.parametrize("n_cells", [50, 50_000])
def test_histograms_aggregate_cells_per_node(n_cells):
    rng = np.random.default_rng(0)
    bins = [rng.integers(n, size=n_cells) for n in SHAPE]
    weights = rng.integers(1, 9, n_cells)
    residuals = rng.normal(size=n_cells)
    node_indices = rng.integers(4, size=n_cells)
    prior_outputs = Outputs([make_random_tree(rng)])
    sums = histograms(
        (bins_to_halves(bins), weights, residuals),
        prior_outputs,
        node_indices,
        3,
        max(SHAPE),
    )
    terms = [weights, weights * (residuals - prior_outputs.of_bins(bins))]
    for node, term, feature in np.ndindex(sums.shape[:3]):
        expected = np.bincount(
            bins[feature], terms[term] * (node_indices == node + 1), max(SHAPE)
        )
        assert sums[node, term, feature] == pytest.approx(expected)
