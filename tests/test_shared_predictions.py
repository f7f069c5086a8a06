"""Rows with identical feature bins are deduplicated before the trees are evaluated."""

from unittest.mock import Mock

import numpy as np

from starweave.functions.trees import Outputs, predict_from_bins
from tests.test_tree_outputs import SHAPE, make_random_tree


def test_trees_are_evaluated_once_per_distinct_bin_combination():
    rng = np.random.default_rng(0)
    sample_indices = rng.integers(25, size=1000)
    bins = [rng.integers(n, size=25)[sample_indices] for n in SHAPE]
    outputs = [Mock(wraps=Outputs([make_random_tree(rng)])) for _ in range(3)]
    expected = sum(output.of_bins(bins) for output in outputs)
    assert predict_from_bins(outputs, bins).tolist() == expected.tolist()
    (evaluated_bins,) = outputs[0].of_bins.call_args.args
    assert sorted(zip(*evaluated_bins)) == sorted(set(zip(*bins)))
    assert not len(
        predict_from_bins(outputs, [feature_bins[:0] for feature_bins in bins])
    )
