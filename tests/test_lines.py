"""Cells in the line layout produce the same aggregates as a plain block."""

import math

import numpy as np
import pytest

from starweave.functions import trees
from starweave.functions.lines import (
    to_line_layout,
    build_node_histograms,
    sum_weights_by_node,
    remainder,
)
from starweave.functions.trees import Outputs
from tests.test_tree_outputs import SHAPE, bins_to_halves, make_random_tree


def make_random_block(rng: np.random.Generator, density: float) -> trees.Block:
    user_codes = rng.permutation(math.prod(SHAPE[:2]))[:30]
    n_business_codes = math.prod(SHAPE[2:])
    grid = (
        user_codes[:, None] * n_business_codes + np.arange(n_business_codes)
    ).reshape(-1)
    cells = rng.permutation(grid)[: int(density * len(grid))]
    weights = rng.integers(1, 256, len(cells)).astype(np.uint8)
    return (
        bins_to_halves(np.unravel_index(cells, SHAPE)),
        weights,
        rng.normal(size=len(cells)),
    )


@pytest.mark.parametrize("max_boxes", [trees.MAX_BOXES, 0], ids=["tabulated", "walked"])
def test_line_layout_aggregates_match_plain_block(monkeypatch, max_boxes):
    monkeypatch.setattr(trees, "MAX_BOXES", max_boxes)
    rng = np.random.default_rng(0)
    block = make_random_block(rng, 0.8)
    lines = to_line_layout(block)
    assert lines is not block
    for n_nodes in range(1, 13):
        tree, recent_outputs = make_random_tree(rng), Outputs([make_random_tree(rng)])
        node_args = Outputs.places(tree.splits, list(tree.leaves)[:n_nodes]), n_nodes
        assert (
            sum_weights_by_node(lines, *node_args).tolist()
            == sum_weights_by_node(block, *node_args).tolist()
        )
        histograms = [
            build_node_histograms(layout, recent_outputs, *node_args, max(SHAPE))
            for layout in (lines, block)
        ]
        np.testing.assert_allclose(*histograms, atol=1e-8)
        lines, block = (remainder(layout, Outputs([tree])) for layout in (lines, block))


def test_sparse_block_is_not_converted_to_line_layout():
    block = make_random_block(np.random.default_rng(0), 0.1)
    assert to_line_layout(block) is block
