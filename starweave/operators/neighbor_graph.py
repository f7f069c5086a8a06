"""Join each (user, business) request to the user's ratings of that business's neighbours."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, expr, lit, posexplode_outer

from starweave.functions.similarity import positive_pearson
from starweave.operators.co_ratings import (
    IDX_PAIR,
    PairAggregationSpec,
    flag_requested_businesses,
)
from starweave.operators.histories import Histories, get_frequent_businesses
from starweave.operators.matrix import RatingMatrix
from starweave.plans.joins import (
    SHARD_COLUMN,
    can_broadcast,
    materialize_for_salting,
    reuse_join_partitioning,
    lookup,
    salted_lookup,
    copartition,
    repartition_for_fanout,
    tiled_join,
    union_all,
)
from starweave.plans.narrowing import downcast_arrays, restore_array_types
from starweave.plans.ordering import top_k
from starweave.plans.scratch import materialize
from starweave.plans.sieve import bloom_prefilter
from starweave.schema import PAIR_KEYS

# Users with more requests for graph nodes than this are joined across multiple tasks.
MAX_REQUESTS = 2000

# Grouping a request's neighbours by these columns reuses the join's partitioning.
REQUEST_KEYS = [*PAIR_KEYS, SHARD_COLUMN]

# Approximate size of a matched neighbour row in numeric values, including its request's ids.
VALUES_PER_MATCH = 10


@dataclass(frozen=True)
class NeighborGraph:
    """A materialized business similarity graph, with the users' ratings of those businesses.

    ``nodes`` has the ``business_id`` and ``idx`` of businesses with enough ratings to be linked.
    ``links`` has ``target`` and ``neighbor`` (both indexes) and the weights, in both directions.
    """

    nodes: DataFrame
    links: DataFrame
    histories: Histories

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        pair_spec: PairAggregationSpec,
        *weights: Column,
        targets: DataFrame | None = None,
    ) -> "NeighborGraph":
        """Build the graph from the pairs in ``pair_spec`` whose computed ``weights`` are non-null.

        If given, ``targets`` is a materialized table of distinct ``business_id`` values, and only
        the links of those businesses are built.
        """
        nodes = get_frequent_businesses(matrix, pair_spec.min_common)
        histories = Histories.of(
            matrix, flag_requested_businesses(nodes, targets)
        ).stored()
        pair_spec = replace(pair_spec, only_wanted=targets is not None)
        pairs = pair_spec.of(histories).select(*IDX_PAIR, *weights).dropna()
        links = (
            pairs.selectExpr(
                "*", "explode(array_distinct(array(idx1, idx2))) AS target"
            )
            .selectExpr("*", "if(target = idx1, idx2, idx1) AS neighbor")
            .drop(*IDX_PAIR)
        )
        return cls(nodes, materialize(links), histories)

    @classmethod
    def of_correlations(
        cls,
        matrix: RatingMatrix,
        min_common: int,
        include_self: bool = True,
        targets: DataFrame | None = None,
    ) -> "NeighborGraph":
        """Build a graph whose links have ``n_common`` and a positive Pearson ``weight``."""
        pair_spec = PairAggregationSpec(min_common, include_self=include_self)
        weight = positive_pearson(min_common).alias("weight")
        return cls.of(matrix, pair_spec, col("n_common"), weight, targets=targets)

    def neighbor_ratings(self, requests: DataFrame, k: int) -> list[DataFrame]:
        """Join the distinct requests to their user's ratings of linked businesses.

        Every rating that can be in a request's top ``k`` is returned as ``neighbor``,
        ``rating_no`` and ``stars``, with its link's columns. Non-skewed users are returned in a
        separate DataFrame, partitioned by a subset of ``REQUEST_KEYS``. Rank and aggregate each
        DataFrame by ``REQUEST_KEYS`` before ``materialize_union`` to avoid shuffling the largest
        intermediate result.
        """
        target_index = self.nodes.toDF("business_id", "target")
        indexed_requests = salted_lookup(requests, target_index, "business_id", "inner")
        request_counts = materialize(indexed_requests.groupBy("user_id").count())
        baskets = bloom_prefilter(self.histories.baskets, request_counts, "user_id")
        skewed_ratings = [] if self.histories.heavy is None else [self.histories.heavy]

        regular_requests = indexed_requests
        hot_users = request_counts.filter(col("count") > MAX_REQUESTS)
        if not hot_users.isEmpty():
            hot_users = materialize(hot_users)
            regular_requests = lookup(
                indexed_requests, hot_users, "user_id", "left_anti"
            )
            skewed_ratings.append(
                _explode_baskets(lookup(baskets, hot_users, "user_id", "left_semi"))
            )

        regular_requests = repartition_for_fanout(
            regular_requests, "user_id"
        ).distinct()
        baskets = repartition_for_fanout(baskets, "user_id")
        parts = [
            self._match_baskets(
                indexed_requests,
                regular_requests.join(baskets.hint("merge"), "user_id"),
            )
        ]
        if skewed_ratings:
            ratings = union_all(df.select("user_id", "rating") for df in skewed_ratings)
            matches = self._match_across_tasks(
                indexed_requests, as_neighbors(ratings), k
            )
            parts.append(matches.withColumn(SHARD_COLUMN, lit(0)))
        return parts

    def _match_baskets(
        self, indexed_requests: DataFrame, request_baskets: DataFrame
    ) -> DataFrame:
        """Join baskets to links, shuffling before the explode unless the links can be broadcast."""
        if can_broadcast(self.links):
            return self._linked(
                as_neighbors(_explode_baskets(request_baskets))
            ).withColumn(SHARD_COLUMN, lit(0))
        fields = {"neighbor": "idx", "rating_no": "line_no", "stars": "stars"}
        packed = request_baskets.withColumns(
            {name: col("basket")[fields[name]] for name in fields}
        )
        # A user's request count tends to be proportional to their rating count.
        n_ratings, n_squared = self.histories.sizes
        n_values = (
            VALUES_PER_MATCH * indexed_requests.count() * n_squared // max(n_ratings, 1)
        )
        target_counts = indexed_requests.groupBy("target").count()
        packed = downcast_arrays(
            packed.drop("basket"), neighbor="int", rating_no="int", stars="tinyint"
        )
        packed, links = copartition(
            packed, self.links, "target", "user_id", target_counts, n_values
        )
        matches = restore_array_types(packed).select(
            "*", posexplode_outer("neighbor").alias("place", "idx")
        )
        matches = matches.withColumns(
            {name: col(name)[col("place")] for name in fields}
        )
        join_keys = [SHARD_COLUMN, "target", "neighbor"]
        return matches.drop("place", "idx").join(links.hint("shuffle_hash"), join_keys)

    def _linked(self, matches: DataFrame) -> DataFrame:
        matches = materialize_for_salting(matches, self.links)
        return salted_lookup(matches, self.links, ["target", "neighbor"], "inner")

    def _match_across_tasks(
        self, requests: DataFrame, ratings: DataFrame, k: int
    ) -> DataFrame:
        """Join each request first to the smaller side: the user's ratings or the target's links."""
        # Ties go to the earlier rating, so only a user's first k ratings of a business can qualify.
        earliest_ratings = top_k(ratings, ["user_id", "neighbor"], ["rating_no"], k)
        ratings = materialize(earliest_ratings.drop("rank"))
        rating_counts = materialize(
            ratings.groupBy("user_id").agg(count("*").alias("n_rated"))
        )
        link_counts = materialize(
            self.links.groupBy("target").agg(count("*").alias("n_links"))
        )
        requests = lookup(
            lookup(requests, rating_counts, "user_id", "inner"),
            link_counts,
            "target",
            "inner",
        )
        requests = materialize(requests.distinct())

        request_links = tiled_join(
            requests.filter("n_links <= n_rated"), self.links, ["target"]
        )
        request_ratings = tiled_join(
            requests.filter("n_links > n_rated"), ratings, ["user_id"]
        )
        rated_links = lookup(request_links, ratings, ["user_id", "neighbor"], "inner")
        return rated_links.unionByName(self._linked(request_ratings))


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("rating", explode("basket")).drop("basket")


def as_neighbors(df: DataFrame) -> DataFrame:
    """Flatten the ``rating`` struct into the columns ``neighbor, rating_no, stars``."""
    fields = ("rating.idx AS neighbor", "rating.line_no AS rating_no", "rating.stars")
    return df.selectExpr("*", *fields).drop("rating")


def materialize_union(parts: Iterable[DataFrame]) -> DataFrame:
    """Union and materialize the results derived from each ``neighbor_ratings`` DataFrame."""
    combined = union_all(parts).drop(SHARD_COLUMN)
    with reuse_join_partitioning(combined.sparkSession):
        return materialize(combined)


def top_k_neighbors(neighbors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return each group's top ``k`` neighbours by ``weight``, breaking ties by earliest rating."""
    return top_k(neighbors, keys, [desc("weight"), "rating_no"], k)


def weighted_mean(weight_expr: str = "weight") -> Column:
    """Return the mean of ``stars`` weighted by a SQL expression; null if the weighted sum is 0."""
    return expr(f"nullif(sum({weight_expr} * stars), 0) / sum({weight_expr})")
