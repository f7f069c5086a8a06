"""Matrix factorization by alternating least squares (ALS) on the bias baseline's residuals."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from starweave import filesystem
from starweave.operators.baseline import BiasBaseline
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import latest_ratings
from starweave.plans.joins import lookup, materialize_if_nonempty
from starweave.plans.scratch import materialize, rolling_scratch
from starweave.schema import BUSINESS, SIDES, USER, Side
from starweave.session import tuned
from starweave.sources.sinks import write_table

# Target number of ratings per task. Each is held in memory with the other side's factors.
RATINGS_PER_TASK = 250_000

# Ids with more ratings than this are salted, and their partial normal equations summed afterwards.
RATINGS_PER_PIECE = 50_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class FactorParams:
    """Hyperparameters for fitting the ALS factors and the bias baseline."""

    rank: int = 10
    regularization: float = 0.3
    iterations: int = 6
    baseline_sweeps: int = 3
    seed: int = 0

    def __post_init__(self):
        if min(self.rank, self.iterations) < 1 or self.regularization <= 0:
            raise ValueError(
                f"Rank, iterations and regularization must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """The global mean rating and materialized tables of each id's ``offset`` and ``factors``."""

    mean: float
    tables: dict[Side, DataFrame]

    @classmethod
    def fit(
        cls, ratings: DataFrame, params: FactorParams = FactorParams()
    ) -> "FactorModel":
        """Fit the model on the latest valid rating of each user-business pair.

        An id's normal equations are several times larger than a rating joined to its factors, so
        the ratings are shuffled and the equations stay in the task that solves them. Equations for
        hot ids are summed across tasks. Shuffle files are cleaned up after each step.
        """
        with tuned(ratings.sparkSession, SHUFFLE_CLEANUP, "true"):
            return cls._fit(ratings, params)

    @classmethod
    def _fit(cls, ratings: DataFrame, params: FactorParams) -> "FactorModel":
        matrix = RatingMatrix.of_stars(materialize(latest_ratings(ratings)))
        baseline = BiasBaseline.fit(matrix, params.baseline_sweeps)
        offset_tables = {
            side: materialize(baseline.named_offsets(side)) for side in SIDES
        }
        residuals = materialize(_compute_residuals(baseline, offset_tables))

        n_tasks = math.ceil(residuals.count() / RATINGS_PER_TASK)
        n_tasks = max(n_tasks, matrix.spark.sparkContext.defaultParallelism)
        hot_ids = {side: _find_hot_ids(offset_tables[side], side) for side in SIDES}

        factors = {USER: _init_random_factors(offset_tables[USER], USER, params)}
        with rolling_scratch(matrix.spark) as begin_pass:
            for side, other in [(BUSINESS, USER), (USER, BUSINESS)] * params.iterations:
                begin_pass()
                counts = offset_tables[other].select(
                    other.idx, col("n_ratings").alias("count")
                )
                joined = lookup(residuals, factors[other], other.idx, "inner", counts)
                factors[side] = _solve_factors(
                    joined, side, hot_ids[side], n_tasks, params
                )

        def build_factor_table(side: Side) -> DataFrame:
            with_factors = lookup(offset_tables[side], factors[side], side.idx)
            return materialize(with_factors.select(side.id, "offset", "factors"))

        return cls(baseline.mean, {side: build_factor_table(side) for side in SIDES})

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction``, keeping only requests whose user and business both have factors."""
        joined = requests
        for side in SIDES:
            coefficients = struct("offset", "factors").alias(side.kind)
            table = self.tables[side].select(side.id, coefficients)
            joined = lookup(
                joined, table, side.id, "inner", requests.groupBy(side.id).count()
            )
        products = zip_with("user.factors", "business.factors", lambda u, b: u * b)
        baseline = self.mean + col("user.offset") + col("business.offset")
        prediction = aggregate(products, baseline, lambda acc, x: acc + x)
        return joined.select(*requests.columns, prediction.alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the factor tables and the global mean under ``path``."""
        for side, table in self.tables.items():
            write_table(table, f"{path}/{side.kind}_factors")
        filesystem.write_json(spark, f"{path}/model.json", {"mean": self.mean})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Read a model written by ``save``."""
        tables = {
            side: spark.read.parquet(f"{path}/{side.kind}_factors") for side in SIDES
        }
        return cls(filesystem.read_json(spark, f"{path}/model.json")["mean"], tables)


def _compute_residuals(
    baseline: BiasBaseline, offset_tables: dict[Side, DataFrame]
) -> DataFrame:
    """Return each rating's user index, business index and ``residual`` from the baseline."""
    offsets = {
        side: table.select(
            side.id, side.idx, col("offset").alias(f"{side.kind}_offset")
        )
        for side, table in offset_tables.items()
    }
    residual = expr("stars - user_offset - business_offset") - baseline.mean
    with_offsets = baseline.matrix.joined(offsets)
    return with_offsets.select(USER.idx, BUSINESS.idx, residual.alias("residual"))


def _init_random_factors(ids: DataFrame, side: Side, params: FactorParams) -> DataFrame:
    """Initialize vectors of roughly unit norm, deterministic for a given id and seed."""
    scale = math.sqrt(3 / params.rank) / 2**63
    draws = (
        xxhash64(lit(params.seed), lit(i), side.id) * scale for i in range(params.rank)
    )
    return materialize(ids.select(side.idx, array(*draws).alias("factors")))


def _find_hot_ids(ids: DataFrame, side: Side) -> DataFrame | None:
    """Return the ids that need salting with their salt count, ``n_pieces``, or None if none do."""
    n_salts = ceil(col("n_ratings") / RATINGS_PER_PIECE).alias("n_pieces")
    return materialize_if_nonempty(ids.select(side.idx, n_salts).filter("n_pieces > 1"))


def _solve_factors(
    joined: DataFrame,
    side: Side,
    hot_ids: DataFrame | None,
    n_tasks: int,
    params: FactorParams,
) -> DataFrame:
    """Solve for and materialize one side's ``factors``, holding the other side's fixed.

    ``joined`` has each rating's residual and the other side's factors. Regularization scales with
    the id's number of ratings (Zhou et al., 2008).
    """
    rank = params.rank
    penalty = params.regularization
    idx = side.idx
    rows, columns = np.triu_indices(rank)
    schema = f"{idx} bigint, factors array<double>, is_solved boolean"

    def to_batch(
        ids: np.ndarray, values: np.ndarray, is_solved: bool
    ) -> pa.RecordBatch:
        vectors = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
        vectors = vectors.cast(pa.list_(pa.float64()))
        flags = np.full(len(ids), is_solved)
        return pa.record_batch({idx: ids, "factors": vectors, "is_solved": flags})

    def solve_normal_equations(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        gram = np.empty((len(ids), rank, rank))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, 1 + rank :]
        gram[:, range(rank), range(rank)] += penalty * sums[:, :1]
        return to_batch(
            ids, np.linalg.solve(gram, sums[:, 1 : 1 + rank, None])[..., 0], True
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield factors for unsalted ids, and partial sums in the same column for hot ids."""
        if not (batches := list(batches)):
            return
        keys, residuals, salts = (
            np.concatenate([batch[name] for batch in batches])
            for name in (idx, "residual", "piece")
        )
        fixed = np.concatenate([batch["factors"].flatten() for batch in batches])
        del batches
        fixed = fixed.reshape(-1, rank).T.copy()
        ids, group_idx = np.unique(keys, return_inverse=True)
        rhs_terms = (np.bincount(group_idx, residuals * factor) for factor in fixed)
        gram_terms = (
            np.bincount(group_idx, fixed[i] * fixed[j]) for i, j in zip(rows, columns)
        )
        sums = np.array([np.bincount(group_idx), *rhs_terms, *gram_terms]).T
        is_salted = np.bincount(group_idx, salts) > 0
        if is_salted.any():
            yield to_batch(ids[is_salted], sums[is_salted], False)
        for chunk in np.array_split(np.flatnonzero(~is_salted), rank):
            if len(chunk):
                yield solve_normal_equations(ids[chunk], sums[chunk])

    def solve_hot_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            yield solve_normal_equations(batch[idx].to_numpy(), sums)

    salt = lit(0)
    if hot_ids is not None:
        joined = lookup(joined, hot_ids, idx)
        salt = zeroifnull(1 + pmod(xxhash64(side.other.idx), col("n_pieces")))
    ratings = joined.select(idx, "residual", "factors", salt.alias("piece"))
    results = materialize(
        ratings.repartition(n_tasks, idx, "piece").mapInArrow(solve_partition, schema)
    )
    factors = results.filter("is_solved")
    if hot_ids is not None:
        sums = array(*(expr(f"sum(factors[{i}])") for i in range(1 + rank + len(rows))))
        equations = results.filter("NOT is_solved").groupBy(idx).agg(sums.alias("sums"))
        factors = factors.unionByName(
            materialize(equations.mapInArrow(solve_hot_ids, schema))
        )
    return factors.drop("is_solved")
