"""Top-N recommendations of unrated businesses from the neighbour model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    inline,
    rint,
    struct,
)

from starweave.operators.histories import dedupe_basket
from starweave.operators.neighbor_graph import as_neighbors
from starweave.operators.neighbors import NeighborModel
from starweave.plans.joins import (
    can_broadcast,
    materialize_for_salting,
    lookup,
    salted_lookup,
    repartition_for_fanout,
    union_all,
)
from starweave.plans.ordering import top_k
from starweave.plans.scratch import materialize
from starweave.schema import USER

# Scores are rounded to this many decimals for ranking, so summation order does not affect ranks.
RANK_DECIMALS = 6


def recommend(
    model: NeighborModel, n: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``n`` unrated businesses.

    The output columns are ``user_id, rank, business_id, score, support``.

    Each rated business contributes its top ``k`` neighbours by weight as candidates. Over the
    businesses that contribute a candidate, ``support`` is the sum of weights and ``score`` is the
    weighted mean of the user's latest stars. Candidates are ranked by score, then support, then id.
    ``users``, a materialized table of ``user_id``, restricts the output to those users.
    """
    user_index = model.totals.dictionary(USER)
    users = (
        user_index
        if users is None
        else materialize(lookup(user_index, users, "user_id", "left_semi"))
    )
    top_candidates = union_all(
        _top_candidates(part, n) for part in get_ratings_with_candidates(model, users)
    )
    businesses = model.graph.nodes.toDF("business_id", "target")
    with_user_ids = materialize_for_salting(
        lookup(top_candidates, users, "user_idx"), businesses
    )
    recommendations = salted_lookup(with_user_ids, businesses, "target")
    return recommendations.select("user_id", "rank", "business_id", "score", "support")


def get_ratings_with_candidates(
    model: NeighborModel, users: DataFrame
) -> list[DataFrame]:
    """Join the users' latest ratings to their candidate arrays (``proposed``).

    Returns one DataFrame for regular users and another for heavy users, if any. The first is
    partitioned by user, so its candidates are exploded, aggregated and ranked without another
    shuffle. If the candidates are too large to broadcast, they are joined first, with hot
    businesses salted, and then shuffled by user as one array per rating.
    """
    histories = model.graph.histories
    candidates = _candidates_by_business(model)
    rating_counts = model.totals.businesses.selectExpr(
        "idx AS neighbor", "n_ratings AS count"
    )

    def join_candidates(ratings: DataFrame) -> DataFrame:
        return lookup(
            as_neighbors(ratings), candidates, "neighbor", "inner", rating_counts
        )

    def explode_latest_ratings(baskets: DataFrame) -> DataFrame:
        return baskets.select("user_idx", explode(dedupe_basket()).alias("rating"))

    baskets = lookup(histories.baskets, users, "user_id", "inner")
    if can_broadcast(candidates):
        parts = [
            join_candidates(
                explode_latest_ratings(repartition_for_fanout(baskets, "user_idx"))
            )
        ]
    else:
        parts = [
            repartition_for_fanout(
                join_candidates(explode_latest_ratings(baskets)), "user_idx"
            )
        ]
    if histories.heavy is not None:
        heavy_ratings = lookup(
            histories.heavy, users, "user_id", "inner", model.totals.counts(USER)
        )
        latest = heavy_ratings.groupBy("user_idx", "rating.idx").agg(
            F.max("rating").alias("rating")
        )
        parts.append(join_candidates(latest))
    return parts


def _candidates_by_business(model: NeighborModel) -> DataFrame:
    """Collect each business's top neighbours by weight, plus itself with a null weight."""
    links = model.graph.links.filter("target != neighbor")
    top_links = top_k(links, ["neighbor"], [desc("weight"), "target"], model.settings.k)
    self_links = model.graph.nodes.selectExpr("idx AS neighbor", "idx AS target")
    return materialize(
        union_all(
            [top_links.select(*self_links.columns, "weight"), self_links],
            fill_missing=True,
        )
        .groupBy("neighbor")
        .agg(collect_list(struct("target", "weight")).alias("proposed"))
    )


def _top_candidates(ratings: DataFrame, n: int) -> DataFrame:
    candidates = (
        ratings.select("user_idx", "stars", inline("proposed"))
        .groupBy("user_idx", "target")
        .agg(
            F.sum(col("weight") * col("stars")).alias("votes"),
            F.sum("weight").alias("support"),
            bool_or(col("weight").isNull()).alias("is_rated"),
        )
        .filter(~col("is_rated"))
        .select(
            "user_idx",
            "target",
            (col("votes") / col("support")).alias("score"),
            "support",
        )
        .withColumns(
            {f"{name}_key": _round_for_ranking(name) for name in ("score", "support")}
        )
    )
    order = [desc("score_key"), desc("support_key"), "target"]
    return top_k(candidates, ["user_idx"], order, n)


def _round_for_ranking(name: str) -> Column:
    return rint(col(name) * 10**RANK_DECIMALS)
