"""Aggregate labelled feature rows into a table of bounded size for tree training.

A cell is one combination of feature bins. Trees only split between bins, so under squared error
the rows in a cell are equivalent to one weighted row with their mean label. Ratings are therefore
aggregated into cells once, and the hundreds of boosting passes run over the cells. There are never
more cells than ratings or bin combinations, and every rating still contributes.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from starweave.functions.validity import is_valid_rating
from starweave.operators.features import FEATURES, FeatureTables, get_feature_names
from starweave.operators.matrix import RatingTotals
from starweave.operators.profiles import Profiles
from starweave.plans import digests
from starweave.plans.bundles import (
    BundleJoin,
    as_bundles,
    bucket_count,
    hash_to_buckets,
    pack_bundles,
    unpack_bundles,
)
from starweave.plans.concurrency import map_concurrently
from starweave.plans.ordering import with_sum_before
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS, PAIR_KEYS, SIDES, USER, Side
from starweave.session import row_limited_arrow_batches

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_BINS = 256

BIN_COLUMNS = [f"{name}_bin" for name in FEATURES]

# For each side, the column that encodes the bins of both its features as one integer.
BIN_CODE_COLUMNS = {side: f"{side.kind}_bins" for side in SIDES}

# Large cell tables are packed into runs, one per row, of at most this many cells.
CELLS_PER_RUN = 8_000

# Cells with the same user code share a bucket per range of this many business codes. This keeps
# each line of the line layout in one bucket and limits the skew from a frequent user code.
CODES_PER_GROUP = 4096

_COLUMNS = [
    BIN_CODE_COLUMNS[USER],
    BIN_CODE_COLUMNS[BUSINESS],
    "label",
    "weight",
    "variance",
]
_RUN_SCHEMA = "place double, records binary, n_cells bigint, label double, weight bigint, variance double"
_RATING_DTYPE = np.dtype([("user", "i8"), ("business", "i8"), ("label", "f8")])
_CELL_DTYPE = np.dtype(
    [("number", "i8"), ("label", "f8"), ("weight", "i8"), ("variance", "f8")]
)


@dataclass(frozen=True)
class FeatureBins:
    """The lower bin edges of each feature, in ascending order."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(
        cls, features: FeatureTables, max_bins: int = DEFAULT_MAX_BINS
    ) -> "FeatureBins":
        """Fit one bin per distinct value, or exact quantile bins if that exceeds ``max_bins``.

        Each value is weighted by the square root of its rating count, so rare extremes such as
        one-star businesses get their own bins unless they are too rare to learn from.
        """
        values = materialize(
            features.values()
            .groupBy("feature", "value")
            .agg(ceil(sqrt(F.sum("n_ratings"))).alias("weight"))
        )
        totals = values.groupBy("feature").agg(
            F.sum("weight").alias("total"), count("*")
        )
        quantile = floor(
            (col("sum_before") + col("weight") / 2) * max_bins / col("total")
        )
        bin_key = when(col("n_values") > max_bins, quantile).otherwise(col("value"))
        edges = dict(
            with_sum_before(values, "feature", ["value"], "weight")
            .join(totals.toDF("feature", "total", "n_values"), "feature")
            .groupBy("feature", bin_key)
            .agg(F.min("value").alias("edge"))
            .groupBy("feature")
            .agg(sort_array(collect_list("edge")))
            .collect()
        )
        return cls({name: edges.get(name, [0.0]) for name in FEATURES})

    def assign(self, df: DataFrame, names: list[str] = FEATURES) -> DataFrame:
        """Bucketize the named features of ``df`` into their ``BIN_COLUMNS``."""
        splits = [[-math.inf, *self.edges[name], math.inf] for name in names]
        bin_cols = [f"{name}_bin" for name in names]
        return Bucketizer(
            splitsArray=splits, inputCols=names, outputCols=bin_cols
        ).transform(df)

    def shape(self, side: Side) -> list[int]:
        """Return the number of bins for each of a side's features."""
        return [len(self.edges[name]) + 1 for name in get_feature_names(side)]

    def n_codes(self, side: Side) -> int:
        """Return the number of bin combinations for a side."""
        return math.prod(self.shape(side))

    def encode(self, df: DataFrame, side: Side) -> DataFrame:
        """Replace a side's features with its bin code, a flat index into ``shape``."""
        names = get_feature_names(side)
        count_bin, stars_bin = (col(f"{name}_bin").cast("long") for name in names)
        code = (count_bin * self.shape(side)[1] + stars_bin).alias(
            BIN_CODE_COLUMNS[side]
        )
        return self.assign(df, names).select(*df.drop(*names).columns, code)

    def highest_value(self, feature: str, bin_idx: int) -> float:
        """Return the largest double that ``assign`` maps to a bin, which must not be the last."""
        return math.nextafter(self.edges[feature][bin_idx], -math.inf)


@dataclass(frozen=True)
class Cells:
    """The materialized mean ``label`` and ``weight`` per combination of ``BIN_CODE_COLUMNS``.

    ``noise`` is the within-cell label variance, averaged over rows: the part of any model's mean
    squared error that aggregation hides.

    Large cell tables are stored as ``runs`` of packed ``records``, where ``place`` is a run's
    relative position among all cells, in [0, 1). ``table`` then unpacks the runs on every read.
    """

    bins: FeatureBins
    table: DataFrame
    n_cells: int
    n_rows: int
    mean_label: float
    noise: float
    runs: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, bins: FeatureBins) -> "Cells":
        """Aggregate rows of features and ``label`` into cells in one pass."""
        by_cell = reduce(bins.encode, SIDES, df).groupBy(*BIN_CODE_COLUMNS.values())
        cells = by_cell.agg(
            avg("label").alias("label"),
            count("*").alias("weight"),
            var_pop("label").alias("variance"),
        )
        return cls._stored(cells, bins)

    @classmethod
    def of_ratings(
        cls, ratings: DataFrame, features: FeatureTables, bins: FeatureBins
    ) -> "Cells":
        """Join the ratings to the ``features`` built from them, and aggregate into cells.

        Large inputs are shuffled as packed numeric bundles, unless id digests collide or cell ids
        would overflow int64.
        """
        n_buckets = bucket_count(features.n_ratings())
        max_cells = math.prod(n_bins for side in SIDES for n_bins in bins.shape(side))

        def is_collision_free(side: Side) -> bool:
            return digests.has_unique_digests(features.tables[side], side.id)

        can_pack = n_buckets > 1 and max_cells <= np.iinfo(np.int64).max
        if can_pack and all(
            map_concurrently(ratings.sparkSession, is_collision_free, SIDES)
        ):
            with row_limited_arrow_batches(ratings.sparkSession):
                return cls._of_runs(
                    _aggregate_packed_cells(ratings, features, bins, n_buckets), bins
                )
        return cls.of(features.labelled(ratings), bins)

    @classmethod
    def _stored(cls, cells: DataFrame, bins: FeatureBins) -> "Cells":
        table = materialize(cells)
        return cls(bins, table, *_compute_totals(table.withColumn("n_cells", lit(1))))

    @classmethod
    def _of_runs(cls, runs: DataFrame, bins: FeatureBins) -> "Cells":
        runs = materialize(runs)
        schema = "{} bigint, {} bigint, {} double, {} bigint, {} double".format(
            *_COLUMNS
        )
        table = runs.mapInArrow(
            partial(unpacked, n_codes=bins.n_codes(BUSINESS)), schema
        )
        return cls(bins, table, *_compute_totals(runs), runs)

    def label_stddev(self) -> float:
        """Return the population standard deviation of the underlying rows' labels."""
        between_cells = self.table.agg(
            _weighted_mean((col("label") - self.mean_label) ** 2)
        )
        return math.sqrt(self.noise + between_cells.first()[0])


def unpacked(runs: Iterator[pa.RecordBatch], n_codes: int) -> Iterator[pa.RecordBatch]:
    """Unpack each run into a batch of cells. ``n_codes`` is the number of business bin codes."""
    for batch in runs:
        for records in batch["records"]:
            cells = np.frombuffer(records.as_buffer(), _CELL_DTYPE)
            cell_ids, *moments = (cells[name].copy() for name in _CELL_DTYPE.names)
            yield pa.record_batch(
                [*divmod(cell_ids, n_codes), *moments], names=_COLUMNS
            )


def _compute_totals(cells: DataFrame) -> tuple[int, int, float, float]:
    """Return the cell count, row count, mean label and mean within-cell variance."""
    counts = (zeroifnull(F.sum(name)) for name in ("n_cells", "weight"))
    return cells.agg(
        *counts, _weighted_mean(col("label")), _weighted_mean(col("variance"))
    ).first()


def _aggregate_packed_cells(
    ratings: DataFrame, features: FeatureTables, bins: FeatureBins, n_buckets: int
) -> DataFrame:
    """Map each rating's ids to bin codes, and aggregate by cell before and after the shuffle."""
    n_codes = bins.n_codes(BUSINESS)
    run_length = CELLS_PER_RUN

    def build_code_lookup(side: Side) -> DataFrame:
        return bins.encode(features.tables[side], side).select(
            digests.digest(side.id).alias("key"),
            col(BIN_CODE_COLUMNS[side]).alias("value"),
            col("n_ratings").alias("count"),
        )

    def combine_and_partition(records: np.ndarray) -> pa.Table:
        cell_ids = records["user"] * n_codes + records["business"]
        cells = _merge_cell_stats(
            cell_ids, records["label"], np.ones(len(records)), 0.0
        )
        group_keys = cells["number"] - cells["number"] % n_codes % CODES_PER_GROUP
        return pack_bundles(cells, hash_to_buckets(group_keys, n_buckets))

    def merge_bucket(bundles: pa.Table) -> pa.Table:
        partial_stats = unpack_bundles(bundles, _CELL_DTYPE)
        cells = _merge_cell_stats(*(partial_stats[name] for name in _CELL_DTYPE.names))
        bucket, runs = bundles["bucket"][0].as_py(), []
        for start in range(0, len(cells), run_length):
            position = (bucket + start / len(cells)) / n_buckets
            runs.append(
                {"place": position, **_pack_cell_run(cells[start : start + run_length])}
            )
        return pa.Table.from_pylist(runs)

    users = build_code_lookup(USER)
    businesses = build_code_lookup(BUSINESS)
    user_join = BundleJoin.of(users, "user", n_buckets)
    business_join = BundleJoin.of(businesses, "business", n_buckets)
    df = ratings.filter(is_valid_rating()).select(
        *map(digests.digest, PAIR_KEYS), "stars"
    )
    df = as_bundles(df.toDF(*_RATING_DTYPE.names), _RATING_DTYPE, user_join.deal)
    df = user_join.apply(df, _RATING_DTYPE, users, business_join.deal)
    df = business_join.apply(df, _RATING_DTYPE, businesses, combine_and_partition)
    return df.groupBy("bucket").applyInArrow(merge_bucket, _RUN_SCHEMA)


def _pack_cell_run(cells: np.ndarray) -> dict:
    """Pack cells into a run, with summary statistics so ``_compute_totals`` can skip unpacking."""
    return {
        "records": cells.tobytes(),
        "n_cells": len(cells),
        "label": np.average(cells["label"], weights=cells["weight"]),
        "weight": cells["weight"].sum(),
        "variance": np.average(cells["variance"], weights=cells["weight"]),
    }


def _merge_cell_stats(
    cell_ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    variances: np.ndarray | float,
) -> np.ndarray:
    """Merge partial mean labels, weights and variances into one record per cell id."""
    unique_ids, inverse = np.unique(cell_ids, return_inverse=True)
    weight = np.bincount(inverse, weights)
    label = np.bincount(inverse, weights * labels) / weight
    variance = (
        np.bincount(inverse, weights * (variances + (labels - label[inverse]) ** 2))
        / weight
    )
    return np.rec.fromarrays([unique_ids, label, weight, variance], dtype=_CELL_DTYPE)


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate for the mean of ``value`` weighted by row count, or 0 with no rows."""
    return zeroifnull(F.sum(value * col("weight")) / F.sum("weight"))


def build_training_cells(
    ratings: DataFrame,
    profiles: Profiles,
    max_bins: int = DEFAULT_MAX_BINS,
    totals: RatingTotals | None = None,
) -> tuple[FeatureTables, Cells]:
    """Join ratings to their features, aggregate into cells, and log how many lack a profile."""
    features = FeatureTables.build(ratings, profiles, totals)
    cells = Cells.of_ratings(ratings, features, FeatureBins.fit(features, max_bins))
    features.report_unprofiled(cells.n_rows)
    return features, cells
