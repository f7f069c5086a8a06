"""Gradient-boosted regression trees that predict ratings from the profile features.

The trees are fitted to the weighted cells of ``starweave.operators.cells``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from starweave import filesystem
from starweave.functions.lines import to_line_layout, sum_weights_by_node, remainder
from starweave.functions.trees import Block, Outputs, Tree, predict_from_bins
from starweave.operators.cells import Cells, FeatureBins, build_training_cells
from starweave.operators.features import FEATURES, FeatureTables
from starweave.operators.profiles import Profiles
from starweave.operators.tree_growth import BoostingParams, boost, cell_blocks, total
from starweave.schema import NEUTRAL_STARS


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble. With no training rows, it is empty and predicts ``NEUTRAL_STARS``."""

    params: BoostingParams
    bins: FeatureBins
    trees: list[Tree]

    @classmethod
    def fit(
        cls, cells: Cells, params: BoostingParams = BoostingParams()
    ) -> "BoostedModel":
        """Fit a model that minimizes squared error over the rows aggregated into ``cells``."""
        return cls.fit_each(cells, [params])[0]

    @classmethod
    def fit_each(
        cls, cells: Cells, param_grid: Sequence[BoostingParams]
    ) -> list["BoostedModel"]:
        """Fit one model per parameter set, as ``fit`` would, sharing passes over the cells."""
        ensembles = (
            boost(cells, param_grid) if cells.n_rows else [[] for _ in param_grid]
        )
        return [
            cls(params, cells.bins, trees)
            for params, trees in zip(param_grid, ensembles)
        ]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclipped prediction to a DataFrame that has the feature columns."""
        if not self.trees:
            return df.withColumn(output_col, lit(NEUTRAL_STARS))
        outputs = [Outputs([tree]) for tree in self.trees]
        edges = [self.bins.edges[feature] for feature in FEATURES]

        @arrow_udf("double")
        def boosted_prediction(*features: pa.Array) -> pa.Array:
            bins = [
                np.searchsorted(*feature, side="right")
                for feature in zip(edges, features)
            ]
            return pa.array(predict_from_bins(outputs, bins))

        feature_cols = (col(feature).cast("double") for feature in FEATURES)
        return df.withColumn(output_col, boosted_prediction(*feature_cols))

    def rmse_by_trees(self, cells: Cells) -> list[float]:
        """Return the RMSE over the cells' underlying rows after each boosting iteration."""
        outputs = [Outputs([tree]) for tree in self.trees]

        def sum_squared_errors(block: Block) -> np.ndarray:
            block, errors = to_line_layout(block), []
            for output in outputs:
                *_, weights, residuals = block = remainder(block, output)
                errors.append(np.sum(weights * residuals**2))
            return np.array(errors)

        errors = total(cell_blocks(cells), sum_squared_errors)
        return np.sqrt(errors / cells.n_rows + cells.noise).tolist()

    def leaf_sizes(self, cells: Cells) -> list[dict[int, int]]:
        """Count the cells' underlying rows that reach each leaf of each tree."""
        trees = self.trees
        leaf_lookups = [
            Outputs.places(splits, list(leaves)) for splits, leaves in trees
        ]

        def count_leaf_rows(block: Block) -> np.ndarray:
            block, by_tree = to_line_layout(block), []
            for leaf_lookup, (_, leaves) in zip(leaf_lookups, trees):
                by_tree.append(sum_weights_by_node(block, leaf_lookup, len(leaves)))
            return np.concatenate(by_tree)

        sizes = iter(total(cell_blocks(cells), count_leaf_rows))
        return [{leaf: int(next(sizes)) for leaf in tree.leaves} for tree in trees]

    def importances(self, errors: list[float]) -> dict[str, float]:
        """Return each feature's share of split gain, given the training RMSE after 0, 1, ... trees.

        Each tree is weighted by its reduction in squared error. MLlib's ensemble importances
        ignore the learning rate, so they overstate the features that later trees split on.
        """
        error_reductions = np.maximum(-np.diff(np.square(errors)), 0)
        gains = np.zeros(len(FEATURES))
        for tree, reduction in zip(self.trees, error_reductions):
            total_gain = sum(gain for _, _, gain in tree.splits.values())
            for feature, _, gain in tree.splits.values():
                gains[feature] += reduction * gain / total_gain
        return dict(zip(FEATURES, (gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees with their bins and parameters to ``model.json`` under ``path``."""
        payload = {
            "params": asdict(self.params),
            "features": FEATURES,
            "bin_edges": self.bins.edges,
            "trees": [tree._asdict() for tree in self.trees],
        }
        filesystem.write_json(spark, f"{path}/model.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Read a model written by ``save``."""
        saved = filesystem.read_json(spark, f"{path}/model.json")
        if saved["features"] != FEATURES:
            raise ValueError(
                f"The model at {path} expects other features: {saved['features']}"
            )
        if isinstance(saved["trees"], str):
            raise ValueError(
                f"The model at {path} is in MLlib's format; train it again"
            )
        trees = [
            Tree(
                {int(node): tuple(split) for node, split in tree["splits"].items()},
                {int(node): value for node, value in tree["leaves"].items()},
            )
            for tree in saved["trees"] or []
        ]
        return cls(
            BoostingParams(**saved["params"]), FeatureBins(saved["bin_edges"]), trees
        )


@dataclass(frozen=True)
class ProfileModel:
    """A boosted model and the tables that supply its features for a user-business pair."""

    features: FeatureTables
    boosted: BoostedModel

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        profiles: Profiles,
        params: BoostingParams = BoostingParams(),
    ) -> "ProfileModel":
        """Train on the valid ratings that have both profiles, and log how many lack one."""
        features, cells = build_training_cells(ratings, profiles, params.max_bins)
        return cls(features, BoostedModel.fit(cells, params))

    def predict(self, requests: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Return the requests that have both ids, with their features and prediction added."""
        return self.boosted.predict(self.features.for_scoring(requests), output_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature tables and the boosted model under ``path``."""
        self.features.save(path)
        self.boosted.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        """Read a model written by ``save``."""
        return cls(FeatureTables.load(spark, path), BoostedModel.load(spark, path))
