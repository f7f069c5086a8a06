"""Line layout for dense blocks. A line groups cells that differ only in business review count.

A tree splits each line into a few contiguous runs, so node lookup and aggregation for three of the
four features happen once per run instead of once per cell. More ratings increase line length rather
than line count. The public functions also accept plain blocks, which remain in use for sparse data.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from starweave.functions.trees import (
    Block,
    Outputs,
    downcast_counts,
    histograms,
    update_residuals,
)

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Index of the feature that varies within a line.
LINE_AXIS = 2

# Minimum average number of cells per line. Below this, the line layout gives no speedup.
MIN_LENGTH = 24

# Per line: feature bins (0 for ``LINE_AXIS``) and length. Per cell: ``LINE_AXIS`` bin, weight and
# residual. Cells are sorted by ascending ``LINE_AXIS`` bin within each line.
Lines = tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def to_line_layout(block: Block) -> Lines | Block:
    """Convert a block to the line layout, or return it unchanged if the lines are too short."""
    (
        ((user_bins, user_idx), ((count_bins, star_bins), business_idx)),
        weights,
        residuals,
    ) = block
    n_star_bins = int(star_bins.max()) + 1
    axis_bins = count_bins[business_idx]
    line_keys = user_idx.astype(np.intp) * n_star_bins + star_bins[business_idx]
    unique_keys, lengths = np.unique(line_keys, return_counts=True)
    if lengths.mean() < MIN_LENGTH:
        return block
    order = np.argsort(line_keys * (int(count_bins.max()) + 1) + axis_bins)
    line_users, line_stars = divmod(unique_keys, n_star_bins)
    bins = [
        *(col[line_users] for col in user_bins),
        np.zeros(len(line_users), np.uint8),
        downcast_counts(line_stars),
    ]
    return bins, lengths, axis_bins[order], weights[order], residuals[order]


def remainder(block: Lines | Block, outputs: Outputs) -> Lines | Block:
    """Return the block with the tree outputs subtracted from its residuals."""
    if _is_plain_block(block):
        return update_residuals(block, outputs)
    _, lengths, values = _find_output_runs(block, outputs)
    return (*block[:-1], block[-1] - values.repeat(lengths))


def sum_weights_by_node(
    block: Lines | Block, node_lookup: Outputs, n_nodes: int
) -> np.ndarray:
    """Sum the cell weights per node. ``node_lookup`` maps cells to 1-based node indices."""
    if _is_plain_block(block):
        return np.bincount(node_lookup.of_cells(block[0]), block[-2], n_nodes + 1)[1:]
    _, lengths, node_idx = _find_output_runs(block, node_lookup)
    return np.bincount(node_idx, _sum_segments(block[-2], lengths), n_nodes + 1)[1:]


def build_node_histograms(
    block: Lines | Block,
    outputs: Outputs,
    node_lookup: Outputs,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Compute per-node ``histograms``, assigning cells to nodes with ``node_lookup``."""
    if _is_plain_block(block):
        is_root_only = node_lookup.trees == [({}, {1: 1})]
        node_idx = None if is_root_only else node_lookup.of_cells(block[0])
        return histograms(block, outputs, node_idx, n_nodes, n_bins)
    bins, _, axis_bins, weights, residuals = block
    line_idx, lengths, node_idx = _find_output_runs(block, node_lookup)
    if not (is_assigned := node_idx > 0).all():
        mask = is_assigned.repeat(lengths)
        axis_bins = axis_bins[mask]
        weights = weights[mask]
        residuals = residuals[mask]
        line_idx, lengths, node_idx = (
            line_idx[is_assigned],
            lengths[is_assigned],
            node_idx[is_assigned],
        )
    bins, axis_bins = [col.take(line_idx) for col in bins], axis_bins.astype(np.intp)
    if outputs.trees:
        residuals = residuals - outputs.of_lines(bins, lengths, LINE_AXIS, axis_bins)
    terms = weights.astype(complex)
    np.multiply(terms.real, residuals, out=terms.imag)

    offsets = (node_idx.astype(np.intp) - 1) * n_bins
    run_sums = _sum_segments(terms, lengths)
    sums = np.zeros((len(bins), n_nodes * n_bins), complex)
    for feature, col in enumerate(bins):
        if feature == LINE_AXIS:
            np.add.at(sums[feature], offsets.repeat(lengths) + axis_bins, terms)
        else:
            np.add.at(sums[feature], offsets + col, run_sums)
    return (
        sums.view(float)
        .reshape(len(bins), n_nodes, n_bins, 2)
        .transpose(1, 3, 0, 2)
        .copy()
    )


def _is_plain_block(block: Lines | Block) -> bool:
    return len(block) == 3


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths.cumsum() - lengths)


def _find_output_runs(
    lines: Lines, outputs: Outputs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index, length and output of each run of cells with the same output."""
    (bins, lengths, axis_bins, _, _), start_bins = lines, outputs.first_bins(LINE_AXIS)
    grid = outputs.of_lines(
        bins, len(start_bins), LINE_AXIS, np.tile(start_bins, len(lengths))
    )
    is_run_start = np.append(True, grid[1:] != grid[:-1])
    is_run_start[:: len(start_bins)] = True
    change_points = np.flatnonzero(is_run_start)
    line_idx, interval_idx = divmod(change_points, len(start_bins))

    width = max(int(axis_bins.max()), int(start_bins[-1])) + 1
    key_dtype = np.min_scalar_type(len(lengths) * width)
    keys = (np.arange(len(lengths), dtype=key_dtype) * width).repeat(
        lengths
    ) + axis_bins
    starts = keys.searchsorted(
        (line_idx * width + start_bins[interval_idx]).astype(keys.dtype)
    )
    lengths = np.diff(starts, append=len(keys))
    non_empty = np.flatnonzero(lengths)
    return line_idx[non_empty], lengths[non_empty], grid[change_points[non_empty]]
