"""Regression trees over binned features, with executor-side scoring and histogram aggregation."""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum lookup table size. If the splits create more regions than this, traverse the trees.
MAX_BOXES = 500_000

# The dictionary-encoded user or business side of a block: the distinct bin combinations, stored as
# one array per feature, and each cell's index into those combinations.
BlockSide = tuple[list[np.ndarray], np.ndarray]

# A block of cells: the user and business sides, the weights and the residuals.
Block = tuple[list[BlockSide], np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A regression tree keyed by node id. The root is 1, and node n has children 2n and 2n + 1.

    Each split holds the feature index, the highest bin routed to the left child (2n), and the gain
    (reduction in squared error). Each leaf holds its contribution to the prediction.
    """

    splits: dict[int, tuple[int, int, float]]
    leaves: dict[int, float]


class Outputs:
    """Evaluates a tree ensemble by summing leaf values. Terminal nodes without a value add 0.

    The split thresholds divide the feature space into regions (boxes) with constant output. Each
    task lazily builds a lookup table of them, so the cost per cell is independent of node count.
    """

    def __init__(self, trees: Sequence[Tree], dtype: np.dtype | type = float):
        self.trees = [tuple(tree) for tree in trees]
        self.dtype = dtype
        self._table = None
        self._by_bin = {}
        thresholds = {}
        for splits, _ in trees:
            for feature, threshold, _ in splits.values():
                thresholds.setdefault(feature, set()).add(threshold)
        self._cuts = {
            feature: np.array(sorted(thresholds[feature]))
            for feature in sorted(thresholds)
        }
        self._shape = [
            len(feature_thresholds) + 1 for feature_thresholds in self._cuts.values()
        ]
        self._steps = {
            feature: math.prod(self._shape[n:])
            for n, feature in enumerate(self._cuts, 1)
        }

    @classmethod
    def places(cls, splits: dict, nodes: Sequence[int]) -> "Outputs":
        """Build a lookup from cell to 1-based index in the unsplit ``nodes``; 0 for other nodes."""
        node_to_idx = {node: idx for idx, node in enumerate(nodes, 1)}
        return cls([Tree(dict(splits), node_to_idx)], np.min_scalar_type(len(nodes)))

    @classmethod
    def sides(cls, splits: Sequence[tuple[int, int]]) -> "Outputs":
        """Build a lookup from cell to 1 plus a bitmask of split directions.

        Bit n is set if the cell falls to the right of the n-th ``(feature, threshold)`` split.
        """
        stumps = [Tree({1: (*split, 0.0)}, {3: 2**n}) for n, split in enumerate(splits)]
        return cls([Tree({}, {1: 1}), *stumps], np.min_scalar_type(2 ** len(splits)))

    def of_bins(self, bins: list[np.ndarray]) -> np.ndarray:
        """Return the output for each row, given one array of bins per feature."""
        if math.prod(self._shape) > MAX_BOXES:
            return sum(
                _traverse_tree(*tree, bins).astype(self.dtype) for tree in self.trees
            )
        return _take_unchecked(self._tabulated(), self._offsets(bins, 0))

    def of_cells(self, sides: list[BlockSide]) -> np.ndarray:
        """Return each cell's output, computing offsets once per bin combination on each side."""
        if math.prod(self._shape) > MAX_BOXES:
            return self.of_bins(
                [col.take(indices) for bins, indices in sides for col in bins]
            )
        (user_bins, user_idx), (business_bins, business_idx) = sides
        table = self._tabulated()
        offset_dtype = np.min_scalar_type(len(table))
        offsets = _take_unchecked(
            self._offsets(user_bins, 0).astype(offset_dtype), user_idx
        )
        offsets += _take_unchecked(
            self._offsets(business_bins, len(user_bins)).astype(offset_dtype),
            business_idx,
        )
        return _take_unchecked(table, offsets)

    def of_lines(
        self,
        bins: list[np.ndarray],
        lengths: np.ndarray | int,
        feature: int,
        axis_bins: np.ndarray,
    ) -> np.ndarray:
        """Return each cell's output for lines that start at ``bins`` and vary along ``feature``."""
        if math.prod(self._shape) > MAX_BOXES:
            cell_bins = [col.repeat(lengths) for col in bins]
            cell_bins[feature] = axis_bins
            return self.of_bins(cell_bins)
        offsets = self._offsets(bins, 0).repeat(lengths)
        if feature in self._cuts:
            offsets += _take_unchecked(self._offsets_by_bin(feature), axis_bins)
        return _take_unchecked(self._tabulated(), offsets)

    def first_bins(self, feature: int) -> np.ndarray:
        """Return the first bin of each interval between a feature's thresholds, starting with 0."""
        return np.array([-1, *self._cuts.get(feature, [])]) + 1

    def _offsets(self, bins: list[np.ndarray], first_feature: int) -> np.ndarray:
        offsets = np.zeros(len(bins[0]), np.intp)
        for feature, col in enumerate(bins, first_feature):
            if feature in self._cuts:
                offsets += self._offsets_by_bin(feature).take(col, mode="clip")
        return offsets

    def _offsets_by_bin(self, feature: int) -> np.ndarray:
        """Return the lookup table offset per bin. The last one also applies to all higher bins."""
        if feature not in self._by_bin:
            thresholds = self._cuts[feature]
            interval_idx = thresholds.searchsorted(np.arange(thresholds[-1] + 2))
            self._by_bin[feature] = interval_idx * self._steps[feature]
        return self._by_bin[feature]

    def _tabulated(self) -> np.ndarray:
        if self._table is not None:
            return self._table
        table = np.zeros(self._shape, self.dtype)
        for splits, leaves in self.trees:
            stack = [
                (
                    1,
                    {
                        feature: slice(0, n)
                        for feature, n in zip(self._cuts, self._shape)
                    },
                )
            ]
            while stack:
                node, region = stack.pop()
                if node in splits:
                    feature, threshold, _ = splits[node]
                    span = region[feature]
                    split_idx = self._cuts[feature].searchsorted(threshold) + 1
                    left = region | {
                        feature: slice(span.start, min(split_idx, span.stop))
                    }
                    right = region | {
                        feature: slice(max(split_idx, span.start), span.stop)
                    }
                    stack += [(2 * node, left), (2 * node + 1, right)]
                elif node in leaves:
                    table[tuple(region.values())] += leaves[node]
        self._table = table.reshape(-1)
        return self._table


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. Clipping is faster than bounds checking."""
    return values.take(indices, mode="clip")


def _traverse_tree(splits: dict, leaves: dict, bins: list[np.ndarray]) -> np.ndarray:
    """Traverse the tree and return the leaf value for each row."""
    leaf_to_idx = {node: idx for idx, node in enumerate(leaves, 1)}
    leaf_idx = np.zeros(len(bins[0]), np.min_scalar_type(len(leaves)))
    stack = [(1, np.ones(len(leaf_idx), bool))]
    while stack:
        node, mask = stack.pop()
        if node in splits:
            feature, threshold, _ = splits[node]
            left_mask = mask & (bins[feature] <= threshold)
            stack += [(2 * node, left_mask), (2 * node + 1, mask ^ left_mask)]
        elif node in leaf_to_idx:
            leaf_idx += mask.view(np.uint8) * leaf_idx.dtype.type(leaf_to_idx[node])
    return np.array([0.0, *leaves.values()]).take(leaf_idx)


def half_of(codes: np.ndarray, shape: Sequence[int]) -> BlockSide:
    """Dictionary-encode one block side from flat indices into a bin grid of the given ``shape``."""
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    return [
        downcast_counts(col) for col in np.unravel_index(unique_codes, shape)
    ], downcast_counts(inverse)


def predict_from_bins(outputs: Sequence[Outputs], bins: list[np.ndarray]) -> np.ndarray:
    """Sum the outputs for each row, evaluating each distinct bin combination only once."""
    inverse = np.zeros(len(bins[0]), np.intp)
    for col in bins:
        codes = inverse * (col.max(initial=0) + 1) + col
        unique_codes, inverse = np.unique(codes, return_inverse=True)
    representative_idx = np.empty(len(unique_codes), np.intp)
    representative_idx[inverse] = np.arange(len(inverse))
    combinations = [col[representative_idx] for col in bins]
    return sum(output.of_bins(combinations) for output in outputs)[inverse]


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def update_residuals(block: Block, outputs: Outputs) -> Block:
    """Return the block with the tree outputs subtracted from its residuals."""
    sides, weights, residuals = block
    return (
        (sides, weights, residuals - outputs.of_cells(sides))
        if outputs.trees
        else block
    )


def histograms(
    block: Block, outputs: Outputs, place: np.ndarray | None, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Build per-node histograms of weights and weighted residuals after subtracting ``outputs``.

    ``place`` holds each cell's 1-based node index, or 0 to skip the cell. If it is None, all cells
    belong to one node. The result has axes (node, statistic, feature, bin).
    """
    sides, weights, residuals = block
    if place is not None and not place.all():
        assigned_idx = np.flatnonzero(place > 0)
        sides = [
            (bins, _take_unchecked(indices, assigned_idx)) for bins, indices in sides
        ]
        weights, residuals, place = (
            _take_unchecked(arr, assigned_idx) for arr in (weights, residuals, place)
        )
    node = 0 if place is None else (place - 1).astype(np.intp)
    sides = [(bins, indices.astype(np.intp)) for bins, indices in sides]
    _, weights, residuals = update_residuals((sides, weights, residuals), outputs)
    # Pack both statistics into one complex number to aggregate them in a single pass.
    terms = weights.astype(complex)
    np.multiply(terms.real, residuals, out=terms.imag)
    sums = np.array(
        [hist for side in sides for hist in _by_bin(side, node, terms, n_nodes, n_bins)]
    )
    return np.stack([sums.real, sums.imag]).transpose(2, 0, 1, 3).copy()


def _by_bin(
    side: BlockSide,
    node: np.ndarray | int,
    terms: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> list[np.ndarray]:
    """Sum ``terms`` by node and bin per feature, pre-aggregating by bin combination if cheaper."""
    bins, indices = side

    def sum_by_key(keys: np.ndarray, n_keys: int) -> np.ndarray:
        sums = np.zeros(n_nodes * n_keys, complex)
        np.add.at(
            sums, (node * n_keys + keys).reshape(-1) if n_nodes > 1 else keys, terms
        )
        return sums.reshape(n_nodes, n_keys)

    if n_nodes * len(bins[0]) > len(indices):
        return [sum_by_key(col.take(indices), n_bins) for col in bins]
    terms, node = (
        sum_by_key(indices, len(bins[0])).reshape(-1),
        np.arange(n_nodes)[:, None],
    )
    return [sum_by_key(col, n_bins) for col in bins]
