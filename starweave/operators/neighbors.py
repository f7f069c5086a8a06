"""Item-based collaborative filtering.

A rating is predicted as the weighted mean of the user's ratings of businesses that correlate with
the requested business. If there are none, the prediction falls back to mean ratings.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starweave import filesystem
from starweave.functions.validity import has_ids, is_valid_rating
from starweave.operators.fallbacks import with_rating_stats, with_prediction
from starweave.operators.histories import Histories
from starweave.operators.matrix import RatingMatrix, RatingTotals
from starweave.operators.neighbor_graph import (
    REQUEST_KEYS,
    NeighborGraph,
    top_k_neighbors,
    materialize_union,
    weighted_mean,
)
from starweave.plans.concurrency import map_concurrently
from starweave.plans.joins import lookup, tiled_join, union_all
from starweave.plans.scratch import materialize
from starweave.schema import PAIR_KEYS
from starweave.sources.sinks import write_table


@dataclass(frozen=True)
class NeighborSettings:
    """Settings for neighbour selection.

    Two businesses need ``min_common`` common raters to get a weight, and a prediction uses the
    top ``k`` neighbours by weight. ``default`` is predicted if neither id is known. With
    ``include_self``, a user's earlier rating of the requested business also counts as a neighbour.
    """

    min_common: int = 300
    k: int = 50
    default: float = 0.0
    include_self: bool = True

    def __post_init__(self):
        if min(self.min_common, self.k) < 1:
            raise ValueError(f"min_common and k must be at least 1: {self}")


@dataclass(frozen=True)
class NeighborModel:
    """Predicts from the user's ratings of correlated businesses, falling back to mean ratings."""

    ANSWER = "prediction double, source string"

    totals: RatingTotals
    graph: NeighborGraph
    settings: NeighborSettings

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: NeighborSettings = NeighborSettings(),
        only_for: DataFrame | None = None,
    ) -> "NeighborModel":
        """Compute the means and correlations of the valid ratings.

        With ``only_for``, correlations are computed only for the businesses in those requests, so
        the model is valid for those requests only.
        """
        return cls.of(RatingMatrix.of_stars(ratings), settings, only_for)

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        settings: NeighborSettings,
        only_for: DataFrame | None = None,
    ) -> "NeighborModel":
        """Build the model from a rating matrix whose means are already computed."""
        targets = None
        if only_for is not None:
            targets = materialize(
                only_for.filter(has_ids()).select("business_id").distinct()
            )
        graph = NeighborGraph.of_correlations(
            matrix, settings.min_common, settings.include_self, targets
        )
        return cls(matrix, graph, settings)

    def stricter(self, settings: NeighborSettings) -> "NeighborModel":
        """Derive a model for stricter settings by filtering the links instead of refitting."""
        current = self.settings
        if (
            settings.min_common < current.min_common
            or settings.include_self != current.include_self
        ):
            raise ValueError(f"{settings} needs other links than {current}")
        links = self.graph.links.filter(col("n_common") >= settings.min_common)
        return NeighborModel(self.totals, replace(self.graph, links=links), settings)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Predict ratings for the requests that have both ids.

        Adds ``prediction``, ``source`` and the columns from ``with_rating_stats``.
        """
        requests = requests.filter(has_ids())
        estimates = materialize_union(
            neighbors.groupBy(*REQUEST_KEYS).agg(weighted_mean().alias("estimate"))
            for neighbors in self._top_neighbors(requests)
        )
        with_stats = with_rating_stats(requests, self.totals)
        request_counts = requests.groupBy(*PAIR_KEYS).count()
        with_estimates = lookup(with_stats, estimates, PAIR_KEYS, counts=request_counts)
        return with_prediction(
            with_estimates, self.settings.default, col("estimate")
        ).drop("estimate")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have both ids, adding only ``prediction`` and ``source``."""
        return self.predict(requests).select(*requests.columns, "prediction", "source")

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return each request's neighbours as ``rank, neighbor_id, stars, weight``."""
        detail_columns = ["rank", "neighbor_id", "stars", "weight"]
        neighbor_ids = self.graph.nodes.toDF("neighbor_id", "neighbor")
        neighbors = materialize_union(
            lookup(part, neighbor_ids, "neighbor").select(*PAIR_KEYS, *detail_columns)
            for part in self._top_neighbors(requests.filter(has_ids()))
        )
        request_counts = requests.groupBy(*PAIR_KEYS).count()
        explanations = lookup(requests, neighbors, PAIR_KEYS, "inner", request_counts)
        return explanations.select(*requests.columns, *detail_columns)

    def requested_weights(self, requests: DataFrame) -> DataFrame:
        """Return ``neighbor_id, target_id, n_common, weight`` for each link a request can use.

        Such a link connects a requested business to one that the same user has rated.
        """
        parts = self.graph.neighbor_ratings(
            requests.filter(has_ids()).select(*PAIR_KEYS), k=1
        )
        used_links = union_all(
            part.select(*self.graph.links.columns) for part in parts
        ).distinct()
        for endpoint in ("neighbor", "target"):
            used_links = lookup(
                used_links,
                self.graph.nodes.toDF(f"{endpoint}_id", endpoint),
                endpoint,
                "inner",
            )
        return used_links.select("neighbor_id", "target_id", "n_common", "weight")

    def _top_neighbors(self, requests: DataFrame) -> list[DataFrame]:
        parts = self.graph.neighbor_ratings(
            requests.select(*PAIR_KEYS), self.settings.k
        )
        return [top_k_neighbors(part, REQUEST_KEYS, self.settings.k) for part in parts]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tables needed for prediction under ``path``, followed by ``model.json``."""
        tables = {
            "users": self.totals.users,
            "businesses": self.totals.businesses,
            "nodes": self.graph.nodes,
            "links": self.graph.links,
            "baskets": self.graph.histories.baskets,
        }
        if self.graph.histories.heavy is not None:
            tables["heavy"] = self.graph.histories.heavy
        map_concurrently(
            spark, lambda name: write_table(tables[name], f"{path}/{name}"), tables
        )
        schemas = {name: table.schema.toDDL() for name, table in tables.items()}
        metadata = {"settings": asdict(self.settings), "tables": schemas}
        filesystem.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborModel":
        """Read a model written by ``save``."""
        metadata = filesystem.read_json(spark, f"{path}/model.json")
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in metadata["tables"].items()
        }
        histories = Histories(tables["baskets"], tables.get("heavy"))
        return cls(
            RatingTotals(tables["users"], tables["businesses"]),
            NeighborGraph(tables["nodes"], tables["links"], histories),
            NeighborSettings(**metadata["settings"]),
        )


def get_required_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``neighbor_id, target_id`` pairs whose correlations the requests need.

    ``n_users`` is the number of users who need each pair.
    """
    rated_pairs = ratings.filter(is_valid_rating()).select(*PAIR_KEYS)
    rated_businesses = materialize(rated_pairs.select("business_id").distinct())
    requested_pairs = materialize(
        lookup(requests, rated_businesses, "business_id", "left_semi")
        .select(*PAIR_KEYS)
        .distinct()
    )
    history = lookup(
        rated_pairs,
        materialize(requested_pairs.select("user_id").distinct()),
        "user_id",
        "left_semi",
    )
    matches = tiled_join(
        materialize(history.distinct()).withColumnRenamed("business_id", "neighbor_id"),
        requested_pairs.withColumnRenamed("business_id", "target_id"),
        ["user_id"],
    )
    return matches.groupBy("neighbor_id", "target_id").agg(count("*").alias("n_users"))
