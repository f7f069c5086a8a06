"""Export boosted trees as a flat table of splits and leaves, in the original feature units.

In each tree the root is node 1, and the children of node n are 2n and 2n + 1. A row goes to 2n if
its ``feature`` is at or below the ``threshold``. The prediction is the sum of the leaf values that
the row reaches, so scoring with the table needs neither the model nor its bins.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from starweave.functions.trees import Tree
from starweave.operators.boosting import BoostedModel
from starweave.operators.cells import Cells, FeatureBins
from starweave.operators.features import FEATURES
from starweave.sources.literals import create_small_df

NODE_SCHEMA = "tree_no int, node_no int, feature string, threshold double, value double, n_rows bigint"


class _Node(NamedTuple):
    node_no: int
    feature: str | None
    threshold: float | None
    value: float | None
    n_rows: int


def tree_table(model: BoostedModel, cells: Cells) -> DataFrame:
    """Return one row per tree node, or an empty DataFrame if the model has no trees.

    Splits have no ``value``, and leaves no ``feature`` or ``threshold``. ``n_rows`` counts all
    source rows in the cells that reach the node, even if the tree was fitted to a sample. The
    table's size depends only on the hyperparameters.
    """
    rows = []
    if model.trees:
        for tree_no, (tree, leaf_sizes) in enumerate(
            zip(model.trees, model.leaf_sizes(cells)), 1
        ):
            rows += [
                (tree_no, *node) for node in _flatten_tree(tree, leaf_sizes, model.bins)
            ]
    return create_small_df(cells.table.sparkSession, rows, NODE_SCHEMA)


def _flatten_tree(
    tree: Tree, leaf_sizes: dict[int, int], bins: FeatureBins
) -> list[_Node]:
    """List a tree's nodes in preorder, with row counts rolled up from ``leaf_sizes``."""

    def flatten_subtree(node_no: int) -> list[_Node]:
        if node_no in tree.leaves:
            return [
                _Node(node_no, None, None, tree.leaves[node_no], leaf_sizes[node_no])
            ]
        left = flatten_subtree(2 * node_no)
        right = flatten_subtree(2 * node_no + 1)
        feature_index, last_bin, _ = tree.splits[node_no]
        feature = FEATURES[feature_index]
        threshold = bins.highest_value(feature, last_bin)
        n_rows = left[0].n_rows + right[0].n_rows
        return [_Node(node_no, feature, threshold, None, n_rows), *left, *right]

    return flatten_subtree(1)
