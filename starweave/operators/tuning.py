"""Fit summaries, learning curves and hyperparameter search for boosted models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame

from starweave.functions.validity import is_valid_rating
from starweave.operators.boosting import BoostedModel, BoostingParams
from starweave.operators.cells import Cells
from starweave.operators.features import FeatureTables
from starweave.plans.concurrency import map_concurrently
from starweave.sources.literals import create_small_df

ERROR_SCHEMA = (
    "n_train bigint, n_val bigint, train_rmse double, val_rmse double, is_best boolean"
)


def describe_fit(model: BoostedModel, train: Cells) -> DataFrame:
    """Return each feature's ``importance``, with the model and mean-baseline training RMSE."""
    rows = []
    if train.n_rows:
        errors = [train.label_stddev(), *model.rmse_by_trees(train)]
        fit_metrics = (train.n_rows, errors[0], errors[-1])
        rows = [
            (*importance, *fit_metrics)
            for importance in model.importances(errors).items()
        ]
    return create_small_df(
        train.table.sparkSession,
        rows,
        "feature string, importance double, n_rows bigint, baseline_rmse double, train_rmse double",
    )


@dataclass(frozen=True)
class Holdout:
    """Training and validation cells with the same bins. Validation cells never affect a fit.

    Reports are empty if either set is empty.
    """

    train: Cells
    validation: Cells

    @classmethod
    def of(
        cls, features: FeatureTables, train: Cells, holdout_df: DataFrame
    ) -> "Holdout":
        """Build a holdout from the valid ratings, using default features for unknown ids."""
        validation_df = features.for_scoring(
            holdout_df.filter(is_valid_rating())
        ).withColumnRenamed("stars", "label")
        return cls(train, Cells.of(validation_df, train.bins))

    @property
    def is_empty(self) -> bool:
        """Whether the training set or the validation set is empty."""
        return not (self.train.n_rows and self.validation.n_rows)

    def learning_curve(
        self, params: BoostingParams = BoostingParams(), step: int = 10
    ) -> DataFrame:
        """Fit one model and report its training and validation RMSE every ``step`` trees."""
        errors = {}
        if not self.is_empty:
            curve = self._errors(BoostedModel.fit(self.train, params))
            errors = {(n,): curve[n - 1] for n in range(step, params.n_trees + 1, step)}
        return self._report(errors, "n_trees int")

    def search(
        self,
        depths: Sequence[int] = (3, 5),
        rate_percents: Sequence[int] = (5, 10),
        params: BoostingParams = BoostingParams(),
    ) -> tuple[BoostedModel | None, DataFrame]:
        """Grid-search depth and learning rate; return the best model and every setting's errors."""
        param_schema = "max_depth int, rate_percent int"
        if self.is_empty:
            return None, self._report({}, param_schema)
        grid = list(product(depths, rate_percents))
        candidates = [
            replace(params, max_depth=depth, learning_rate=percent / 100)
            for depth, percent in grid
        ]
        models = BoostedModel.fit_each(self.train, candidates)
        curves = map_concurrently(self.train.table.sparkSession, self._errors, models)
        errors = {setting: curve[-1] for setting, curve in zip(grid, curves)}
        return models[grid.index(_select_best_setting(errors))], self._report(
            errors, param_schema
        )

    def _errors(self, model: BoostedModel) -> list[tuple[float, float]]:
        return list(
            zip(model.rmse_by_trees(self.train), model.rmse_by_trees(self.validation))
        )

    def _report(
        self, errors: dict[tuple, tuple[float, float]], param_schema: str
    ) -> DataFrame:
        row_counts = (self.train.n_rows, self.validation.n_rows)
        rows = [
            (*key, *row_counts, *errors[key], key == _select_best_setting(errors))
            for key in errors
        ]
        return create_small_df(
            self.train.table.sparkSession, rows, f"{param_schema}, {ERROR_SCHEMA}"
        )


def _select_best_setting(errors: dict[tuple, tuple[float, float]]) -> tuple:
    """Return the setting with the lowest validation error, preferring the simpler one on ties."""
    return min(errors, key=lambda setting: (errors[setting][1], setting))
