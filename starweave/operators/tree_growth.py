"""Level-wise training of gradient-boosted trees from per-task histograms of the cells.

Training scans the cells once per tree level, so they are cached as columnar blocks together with
their residuals, and a pass needs no shuffle. The driver collects only histograms, whose size
depends only on the hyperparameters. Models that are trained together share every pass.

The root pass also aggregates both sides of the top candidate splits. If the best split, which is
still chosen from the exact histograms, is one of them, the next level needs no separate pass.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql.functions import col

from starweave.functions.lines import to_line_layout, build_node_histograms, remainder
from starweave.functions.trees import (
    Block,
    Outputs,
    Tree,
    downcast_counts,
    half_of,
    histograms,
    update_residuals,
)
from starweave.operators.cells import (
    BIN_COLUMNS,
    BIN_CODE_COLUMNS,
    DEFAULT_MAX_BINS,
    Cells,
    unpacked,
)
from starweave.plans.concurrency import map_concurrently
from starweave.plans.scratch import enable_checkpoints
from starweave.schema import BUSINESS
from starweave.session import row_limited_arrow_batches

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Training runs one short job per tree level, so smaller tasks would only add scheduling overhead.
CELLS_PER_TASK = 500_000

# Arrow batches per block, chosen so that a block still fits in the CPU cache.
BATCHES_PER_BLOCK = 12

# Re-cache the residuals after this many trees. In between, each pass applies the new trees.
TREES_PER_REFRESH = 5

# Checkpoint the residuals after this many trees to bound recomputation if an executor is lost.
TREES_PER_CHECKPOINT = 7 * TREES_PER_REFRESH

# Number of candidate splits whose child histograms are precomputed in the root pass.
LIKELY_SPLITS = 3

# Relative tolerance for tied gains. A gain below its square is treated as rounding error.
TOLERANCE = 1e-9

# A TreeGenerator yields the next aggregator to run over the blocks and is sent the summed result.
# It returns the tree and an estimate of the next tree's root histograms.
BlockAggregator = Callable[[Block], np.ndarray]
TreeGenerator = Generator[BlockAggregator, np.ndarray, tuple[Tree, np.ndarray]]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and tree regularization.

    A feature with up to ``max_bins`` distinct values can be split between any two of them, and
    one with more at that many quantiles. A split must leave ``min_leaf_ratings`` in each child and
    reduce its node's variance by ``min_gain``. ``cell_share`` is the fraction of cells sampled per
    tree and ``feature_share`` the fraction of features sampled per split; both default to 1.
    """

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 0
    max_bins: int = DEFAULT_MAX_BINS
    min_leaf_ratings: int = 1
    min_gain: float = 0.0
    cell_share: float = 1.0
    feature_share: float = 1.0

    def __post_init__(self):
        if (
            self.n_trees < 1
            or min(self.max_depth, self.min_gain) < 0
            or self.learning_rate <= 0
        ):
            raise ValueError(
                f"Trees and rate must be positive, depth and gain at least 0: {self}"
            )
        if not (0 < self.cell_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(f"The shares must be above 0 and at most 1: {self}")


def cell_blocks(cells: Cells, ordered: bool = False) -> RDD:
    """Pack the cells into an RDD of blocks, with their labels as the initial residuals.

    Set ``ordered`` to make a seeded fit reproducible.
    """
    spark = cells.table.sparkSession
    column_names = [*BIN_CODE_COLUMNS.values(), "weight", "label"]
    shapes = [cells.bins.shape(side) for side in BIN_CODE_COLUMNS]
    n_codes = cells.bins.n_codes(BUSINESS)
    n_tasks = min(
        math.ceil(cells.n_cells / CELLS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    n_tasks = max(n_tasks, 1)
    n_batches = BATCHES_PER_BLOCK

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, n_batches)):
            columns = pa.Table.from_batches(chunk).select(column_names).columns
            *codes, weights, labels = (column.to_numpy() for column in columns)
            block = (
                list(map(half_of, codes, shapes)),
                downcast_counts(weights),
                labels,
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    if cells.runs is not None:
        partition_id = (col("place") * n_tasks).cast("int")
        runs = cells.runs.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "place"
        )
        blocks = runs.mapInArrow(
            lambda batches: pack_blocks(unpacked(batches, n_codes)), "block binary"
        )
        return blocks.rdd.map(lambda row: pickle.loads(row.block))

    df = cells.table.select(*column_names)
    if ordered:
        user_code, business_code = map(col, BIN_CODE_COLUMNS.values())
        # Sorting by a single numeric key is much faster than sorting by several columns.
        sort_key = user_code * float(n_codes) + business_code
        df = df.repartition(n_tasks, user_code).sortWithinPartitions(sort_key)
    with row_limited_arrow_batches(spark):
        return df.mapInArrow(pack_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )


def total(blocks: RDD, aggregator: BlockAggregator) -> np.ndarray:
    """Apply ``aggregator`` to every block and sum the results in partition order."""
    return blocks.map(aggregator).reduce(add)


def boost(cells: Cells, settings: Sequence[BoostingParams]) -> list[list[Tree]]:
    """Fit one ensemble per setting: the first tree to the labels, the rest to the residuals."""
    spark = cells.table.sparkSession
    n_bins = max(map(len, cells.bins.edges.values())) + 1

    def fit_in_single_task(params: BoostingParams) -> list[Tree]:
        blocks = cell_blocks(cells, ordered=True)
        return blocks.mapPartitions(
            lambda partition: _boost_single_task(list(partition), n_bins, params)
        ).collect()

    if cells.n_cells <= CELLS_PER_TASK:
        return map_concurrently(spark, fit_in_single_task, settings)
    enable_checkpoints(spark)
    return _boost_distributed(cell_blocks(cells, ordered=True), n_bins, settings)


def _boost_distributed(
    blocks: RDD, n_bins: int, settings: Sequence[BoostingParams]
) -> list[list[Tree]]:
    """Fit all models together, on per-model block views that share the bin and weight arrays."""
    sampling_flags = [params.cell_share < 1 for params in settings]

    def build_views(block: Block) -> list:
        line_block = to_line_layout(block)
        return [block if is_sampled else line_block for is_sampled in sampling_flags]

    views = blocks.map(build_views)
    models, cached_rdds, n_applied = [[] for _ in settings], [], 0
    candidate_splits = [[] for _ in settings]
    try:
        for tree_no in range(max(params.n_trees for params in settings)):
            if tree_no % TREES_PER_REFRESH == 0:
                pending, n_applied = [
                    Outputs(trees[n_applied:]) for trees in models
                ], tree_no
                views = views.map(
                    lambda block_views, pending=pending: list(
                        map(remainder, block_views, pending)
                    )
                )
                cached_rdds.append(views.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if tree_no % TREES_PER_CHECKPOINT == 0:
                    views.checkpoint()
            generators = {
                model_id: _grow_tree(
                    Outputs(trees[n_applied:]),
                    tree_no,
                    n_bins,
                    params,
                    candidate_splits[model_id],
                )
                for model_id, (trees, params) in enumerate(zip(models, settings))
                if tree_no < params.n_trees
            }
            for model_id, (tree, next_root_hist) in _grow_trees_by_level(
                generators, partial(_aggregate_blocks, views)
            ):
                models[model_id].append(tree)
                candidate_splits[model_id] = _top_candidate_splits(
                    next_root_hist, settings[model_id].min_leaf_ratings
                )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for views in cached_rdds:
            views.unpersist()
    return models


def _aggregate_blocks(
    views: RDD, measures: dict[int, BlockAggregator]
) -> dict[int, np.ndarray]:
    """Sum each model's aggregator over its view of the blocks, in a single Spark job."""

    def aggregate_partition(
        blocks: Iterator[list[Block]],
    ) -> Iterator[dict[int, np.ndarray]]:
        # Python workers run garbage collection between tasks. Freeze existing objects, because
        # scanning all loaded modules would take about as long as a pass.
        if not gc.get_freeze_count():
            gc.freeze()
        sums = dict.fromkeys(measures, 0)
        for block_views in blocks:
            for model_id, aggregator in measures.items():
                sums[model_id] += aggregator(block_views[model_id])
        yield sums

    partition_sums = views.mapPartitions(aggregate_partition).collect()
    return {
        model_id: sum(sums[model_id] for sums in partition_sums)
        for model_id in measures
    }


def _boost_single_task(
    blocks: list[Block], n_bins: int, params: BoostingParams
) -> Iterator[Tree]:
    """Fit an ensemble within one task, avoiding histogram exchange and a job per tree level."""

    def aggregate(measures: dict[int, BlockAggregator]) -> dict[int, np.ndarray]:
        return {
            model_id: sum(map(aggregator, blocks))
            for model_id, aggregator in measures.items()
        }

    for tree_no in range(params.n_trees):
        for _, (tree, _) in _grow_trees_by_level(
            {0: _grow_tree(Outputs([]), tree_no, n_bins, params, [])}, aggregate
        ):
            outputs = Outputs([tree])
            blocks[:] = [update_residuals(block, outputs) for block in blocks]
            yield tree


def _grow_trees_by_level(
    generators: dict[int, TreeGenerator], aggregate: Callable
) -> Iterator[tuple[int, tuple]]:
    """Grow one tree per model, batching each level's aggregations into one ``aggregate`` call."""
    hists = dict.fromkeys(generators)
    while hists:
        measures = {}
        for model_id, hist in hists.items():
            try:
                measures[model_id] = generators[model_id].send(hist)
            except StopIteration as stop:
                yield model_id, stop.value
        hists = aggregate(measures) if measures else {}


def _grow_tree(
    pending: Outputs,
    tree_no: int,
    n_bins: int,
    params: BoostingParams,
    candidate_splits: list[tuple],
) -> TreeGenerator:
    """Grow one tree using histogram subtraction.

    Only the lower-weight child of a split is aggregated; its sibling is derived from the parent.
    """
    splits = {}
    leaves = {}
    learning_rate = params.learning_rate if tree_no else 1.0
    seed = [params.seed % 2**64, tree_no]
    cell_share = params.cell_share
    rng = np.random.default_rng(seed)
    n_features = math.ceil(params.feature_share * len(BIN_COLUMNS))
    # After the first tree, gain is measured on the loss gradient, which is twice the residual.
    min_gain = params.min_gain / 4 if tree_no else params.min_gain

    def make_aggregator(groups: Outputs, n_groups: int) -> BlockAggregator:
        def aggregate_block(block: Block) -> np.ndarray:
            if cell_share == 1:
                return build_node_histograms(block, pending, groups, n_groups, n_bins)
            group_ids = groups.of_cells(block[0])
            first_cell_bins = (
                int(feature_bins[indices[0]])
                for bins, indices in block[0]
                for feature_bins in bins
            )
            group_ids *= (
                np.random.default_rng([*seed, *first_cell_bins]).random(len(group_ids))
                < cell_share
            )
            return histograms(block, pending, group_ids, n_groups, n_bins)

        return aggregate_block

    candidate_hists = yield make_aggregator(
        Outputs.sides(candidate_splits), 2 ** len(candidate_splits)
    )
    level_hists, precomputed_hists, node_weights = (
        {1: candidate_hists.sum(axis=0)},
        {},
        {},
    )
    root_weights, root_sums = level_hists[1]
    leaves[1] = learning_rate * float(
        root_sums[0].sum() / max(root_weights[0].sum(), 1)
    )
    for depth in range(1, params.max_depth + 1):
        smaller_children = []
        for node, hist in level_hists.items():
            node_weights[node] = hist[0]
            features = np.sort(rng.permutation(len(BIN_COLUMNS))[:n_features])
            if best_split := _find_best_split(
                hist, features, params.min_leaf_ratings, min_gain
            ):
                feature, last_bin, gain, child_stats = best_split
                # Divide bins with no training cells evenly between the two children.
                n_empty_bins = int(np.argmax(root_weights[feature, last_bin + 1 :] > 0))
                splits[node] = (feature, last_bin + (n_empty_bins + 1) // 2, gain)
                del leaves[node]
                for child, (weight, residual) in enumerate(child_stats, 2 * node):
                    leaves[child] = learning_rate * residual / weight
                smaller_children.append(
                    2 * node + (child_stats[1][0] < child_stats[0][0])
                )
                node_weights.update(
                    enumerate(
                        _estimate_child_weights(hist[0], feature, last_bin), 2 * node
                    )
                )
                if node == 1 and (feature, last_bin) in candidate_splits:
                    side = (
                        np.arange(len(candidate_hists))
                        >> candidate_splits.index((feature, last_bin))
                        & 1
                    )
                    precomputed_hists = {
                        child: candidate_hists[side == child % 2].sum(axis=0)
                        for child in smaller_children
                    }
        if not smaller_children or depth == params.max_depth:
            break
        if smaller_children[0] in precomputed_hists:
            child_hists = precomputed_hists
        else:
            hists = yield make_aggregator(
                Outputs.places(splits, smaller_children), len(smaller_children)
            )
            child_hists = dict(zip(smaller_children, hists))
        level_hists = child_hists | {
            node ^ 1: level_hists[node // 2] - child_hists[node] for node in child_hists
        }
    predicted_sums = sum(
        value * node_weights.get(node, root_weights) for node, value in leaves.items()
    )
    return Tree(splits, leaves), np.stack([root_weights, root_sums - predicted_sums])


def _estimate_child_weights(
    weights: np.ndarray, feature: int, last_bin: int
) -> list[np.ndarray]:
    """Estimate the per-bin weights of both children of a split, assuming independent features."""
    left_bin_weights = np.where(
        np.arange(weights.shape[1]) <= last_bin, weights[feature], 0
    )
    left = weights * (left_bin_weights.sum() / weights[feature].sum())
    left[feature] = left_bin_weights
    return [left, weights - left]


def _top_candidate_splits(
    estimated_hist: np.ndarray, min_leaf_weight: int
) -> list[tuple[int, int]]:
    """Return the feature and last left bin of the splits with the highest estimated gain."""
    gains, _, _ = _compute_split_gains(estimated_hist, min_leaf_weight, 0)
    top_indices = np.argsort(-gains, axis=None, kind="stable")[:LIKELY_SPLITS]
    return [
        divmod(int(index), gains.shape[1]) for index in top_indices if gains.flat[index]
    ]


def _compute_split_gains(
    hist: np.ndarray, min_leaf_weight: int, min_gain: float
) -> tuple[np.ndarray, ...]:
    """Return each split's variance reduction (0 if invalid) and its left and right sums."""
    is_nonempty = hist[0] > 0
    left = np.cumsum(hist * is_nonempty, axis=-1)
    right = left[..., -1:] - left
    total_weight = max(left[0, 0, -1], 1)
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / total_weight) ** 2
    is_valid = is_nonempty & (np.minimum(left[0], right[0]) >= min_leaf_weight)
    return (
        np.where(is_valid & (gains >= max(min_gain, TOLERANCE**2)), gains, 0),
        left,
        right,
    )


def _find_best_split(
    hist: np.ndarray, features: np.ndarray, min_leaf_weight: int, min_gain: float
) -> tuple[int, int, float, list[list[float]]] | None:
    """Return the best split's feature, last left bin, gain, and per-child weight and residual sum.

    Ties go to the earlier feature and then to the lower bin. Return None if no split is valid.
    """
    gains, left, right = _compute_split_gains(
        hist[:, features], min_leaf_weight, min_gain
    )
    if not gains.any():
        return None
    row, last_bin = divmod(
        int(np.argmax(gains >= gains.max() * (1 - TOLERANCE))), gains.shape[1]
    )
    child_stats = [side[:, row, last_bin].tolist() for side in (left, right)]
    return (
        int(features[row]),
        last_bin,
        float(gains[row, last_bin] * left[0, 0, -1]),
        child_stats,
    )
