"""Aggregate over the common raters of business pairs, and derive correlations from the sums.

Businesses with fewer than ``min_common`` ratings are filtered out first. Pairing a user's remaining
ratings is still quadratic in their number, so there are two strategies:

* A regular user's basket is bounded. Each rating is shuffled by business with the rest of its
  basket as arrays. Pairs are then exploded and summed within the partition, so neither the pairs
  nor their sums are shuffled. Pairs whose first business is a hot key are instead exploded without
  repartitioning and summed across tasks.
* Heavy users' ratings are mostly not exploded. Each business defers its ``min_common - 1`` heaviest
  raters (prefix filtering). A pair with ``min_common`` common raters has one that neither business
  defers, so it still becomes a candidate, and the heavy users' contribution to its sums is joined
  in afterwards. An account that rated everything thus costs one probe per existing candidate.

Both strategies are exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from starweave.functions.similarity import positive_pearson
from starweave.operators.histories import (
    Histories,
    dedupe_basket,
    get_frequent_businesses,
)
from starweave.operators.matrix import RatingMatrix
from starweave.plans.joins import (
    lookup,
    lookup_both,
    materialize_if_nonempty,
    repartition_for_fanout,
    add_column_suffix,
    tiled_join,
    tiled_self_join,
    union_all,
)
from starweave.plans.narrowing import downcast_arrays, restore_array_types
from starweave.plans.ordering import top_k
from starweave.plans.scratch import materialize
from starweave.schema import BUSINESS_PAIR_KEYS

IDX_PAIR = ["idx1", "idx2"]

# Each common rater's contribution to the sums needed for a Pearson correlation.
MOMENT_TERMS = {
    "sum1": "rating1.stars",
    "sum2": "rating2.stars",
    "sum_sq1": "rating1.stars * rating1.stars",
    "sum_sq2": "rating2.stars * rating2.stars",
    "sum_product": "rating1.stars * rating2.stars",
}


@dataclass(frozen=True)
class PairAggregationSpec:
    """The business pairs to aggregate and the terms to sum for each.

    ``terms`` are SQL expressions over one rater's ``rating1`` and ``rating2``. ``include_self``
    also pairs each business with itself. With ``only_wanted``, a pair must include a business whose
    ratings are flagged ``wanted``. A pair may be omitted if all its common raters are in ``bots``.
    ``fields`` maps every ``rating`` field that the terms reference to its SQL expression.
    """

    min_common: int
    terms: Mapping[str, str] = field(default_factory=MOMENT_TERMS.copy)
    include_self: bool = False
    only_wanted: bool = False
    bots: Sequence[str | int] = ()
    fields: Mapping[str, str] = field(default_factory=lambda: {"stars": "rating.stars"})

    def of(self, histories: Histories) -> DataFrame:
        """Compute ``n_common`` and the sums per ``idx1 <= idx2`` from raters' latest ratings."""
        if histories.heavy is None:
            sums = self._sum_baskets(histories)
        else:
            sums = self._sum_with_heavy_raters(
                histories, _latest_heavy_ratings(histories.heavy)
            )
        return sums.filter(col("n_common") >= self.min_common)

    def basket_pairs(self, baskets: DataFrame) -> DataFrame:
        """Pair each rating with the rest of its basket, generating only the required pairs."""
        return self._unrolled(self._leads(baskets))

    def _sum_baskets(
        self, histories: Histories, extra_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Sum over the materialized baskets. ``extra_pairs`` get a row even with no raters."""
        anchors = self._leads(histories.baskets)
        if extra_pairs is not None:
            placeholders = extra_pairs.select("idx1", array("idx2").alias("rest_idx"))
            anchors = anchors.unionByName(placeholders, allowMissingColumns=True)
        pair_dfs = []
        if histories.hot is not None:
            hot_keys = add_column_suffix(histories.hot, "1")
            pairs = self.basket_pairs(histories.baskets)
            if extra_pairs is not None:
                pairs = pairs.unionByName(extra_pairs, allowMissingColumns=True)
            pair_dfs.append(lookup(pairs, hot_keys, "idx1", "left_semi"))
            anchors = lookup(anchors, hot_keys, "idx1", "left_anti")
        n_pairs = histories.sizes[1] // 2
        n_values = n_pairs * (len(IDX_PAIR) + 1 + len(self.fields))
        narrow_types = {f"rest_{name}": "tinyint" for name in self.fields}
        anchors = downcast_arrays(
            anchors.filter(size("rest_idx") > 0), rest_idx="int", **narrow_types
        )
        pair_dfs.append(
            self._unrolled(
                restore_array_types(
                    repartition_for_fanout(anchors, "idx1", n_values=n_values)
                )
            )
        )
        return union_all(map(self._sum, pair_dfs))

    def _leads(self, baskets: DataFrame) -> DataFrame:
        """Return an anchor row per rating: ``idx1``, its fields and its partners' field arrays."""
        fields = {"idx": "rating.idx", **self.fields}
        ratings = baskets.select(dedupe_basket().alias("basket"))
        array_exprs = {"all": "basket"}
        if self.only_wanted:
            array_exprs["wanted"] = "filter(basket, rating -> rating.wanted)"
        columns = (
            f"transform({array_expr}, rating -> {field_expr}) AS {prefix}_{name}"
            for prefix, array_expr in array_exprs.items()
            for name, field_expr in fields.items()
        )

        def slice_partners(name: str) -> Column:
            start = col("place") + (1 if self.include_self else 2)
            tail = F.slice(f"all_{name}", start, size("all_idx"))
            if not self.only_wanted:
                return tail
            # A rating not flagged ``wanted`` is paired only with the flagged ratings after it.
            n_wanted = size("wanted_idx")
            wanted_tail = F.slice(f"wanted_{name}", col("n_passed") + 1, n_wanted)
            return when(col("n_passed").isNull(), tail).otherwise(wanted_tail)

        # posexplode_outer is used only to avoid building each basket twice for an emptiness check.
        anchors = ratings.selectExpr(*columns).select(
            "*", posexplode_outer("all_idx").alias("place", "idx1")
        )
        if self.only_wanted:
            count_expr = "size(array_intersect(slice(all_idx, 1, place), wanted_idx))"
            n_wanted_before = expr(
                f"if(array_contains(wanted_idx, idx1), NULL, {count_expr})"
            )
            anchors = anchors.withColumn("n_passed", n_wanted_before)
        return anchors.select(
            "idx1",
            lit(True).alias("is_rated"),
            *(
                col(f"all_{name}")[col("place")].alias(f"{name}1")
                for name in self.fields
            ),
            *(slice_partners(name).alias(f"rest_{name}") for name in fields),
        )

    def _unrolled(self, anchors: DataFrame) -> DataFrame:
        left_fields = (col(f"{name}1").alias(name) for name in self.fields)
        right_fields = (
            col(f"rest_{name}")[col("place")].alias(name) for name in self.fields
        )
        # posexplode_outer keeps Spark from rebuilding the arrays for an emptiness check.
        pairs = anchors.select("*", posexplode_outer("rest_idx").alias("place", "idx2"))
        return pairs.filter(col("place").isNotNull()).select(
            *IDX_PAIR,
            struct(expr("if(is_rated, idx1, NULL) AS idx"), *left_fields).alias(
                "rating1"
            ),
            struct(col("idx2").alias("idx"), *right_fields).alias("rating2"),
        )

    def _selected(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(
            f"rating1.idx {'<=' if self.include_self else '<'} rating2.idx"
        )
        if self.only_wanted:
            pairs = pairs.filter("rating1.wanted OR rating2.wanted")
        return _with_idx_pair(pairs)

    def _sum(self, pairs: DataFrame) -> DataFrame:
        sums = (expr(f"sum({term}) AS {name}") for name, term in self.terms.items())
        return pairs.groupBy(*IDX_PAIR).agg(
            count("rating1.idx").alias("n_common"), *sums
        )

    def _sum_with_heavy_raters(
        self, histories: Histories, heavy_ratings: DataFrame
    ) -> DataFrame:
        basket_sums = self._sum_baskets(
            histories, self._heavy_candidates(heavy_ratings)
        )
        heavy_counts = materialize(
            heavy_ratings.groupBy("idx").agg(count("*").alias("n_heavy"))
        )
        candidates = materialize(
            lookup_both(basket_sums, heavy_counts, "idx")
            .fillna(0, ["n_heavy1", "n_heavy2"])
            .filter(col("n_common") + least("n_heavy1", "n_heavy2") >= self.min_common)
        )
        heavy_sums = materialize(
            self._sum(_common_heavy_raters(candidates, heavy_ratings))
        )
        joined = lookup(
            candidates, add_column_suffix(heavy_sums, "_heavy", keep=IDX_PAIR), IDX_PAIR
        ).fillna(0)
        totals = (
            f"{name} + {name}_heavy AS {name}" for name in ("n_common", *self.terms)
        )
        return joined.selectExpr(*IDX_PAIR, *totals)

    def _heavy_candidates(self, heavy_ratings: DataFrame) -> DataFrame | None:
        """Return pairs sharing a heavy rater that neither defers, or None if all are deferred."""
        deferred = top_k(
            heavy_ratings, ["idx"], [desc("n_ratings"), "user_id"], self.min_common - 1
        )
        remaining = materialize_if_nonempty(
            heavy_ratings.filter(~col("user_id").isin(*self.bots))
            .join(deferred, ["idx", "user_id"], "left_anti")
            .select("user_id", "rating")
        )
        if remaining is None:
            return None
        return self._selected(tiled_self_join(remaining, ["user_id"])).select(*IDX_PAIR)


def _with_idx_pair(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "rating1.idx AS idx1", "rating2.idx AS idx2", "rating1", "rating2"
    )


def _latest_heavy_ratings(heavy_ratings: DataFrame) -> DataFrame:
    by_business = heavy_ratings.groupBy(
        "user_id", "n_ratings", col("rating.idx").alias("idx")
    )
    return materialize(by_business.agg(F.max("rating").alias("rating")))


def _common_heavy_raters(candidates: DataFrame, heavy_ratings: DataFrame) -> DataFrame:
    """Find each candidate pair's common heavy raters, probing from the business that has fewer."""
    probes = candidates.filter("least(n_heavy1, n_heavy2) > 0").selectExpr(
        *IDX_PAIR,
        "if(n_heavy1 <= n_heavy2, idx1, idx2) AS idx_near",
        "if(n_heavy1 <= n_heavy2, idx2, idx1) AS idx_far",
    )
    probe_side, lookup_side = (
        add_column_suffix(heavy_ratings, suffix, keep=["user_id"])
        for suffix in ("_near", "_far")
    )
    raters = tiled_join(probes, probe_side, ["idx_near"])
    return lookup(raters, lookup_side, ["idx_far", "user_id"], "inner").select(
        *IDX_PAIR,
        least("rating_near", "rating_far").alias("rating1"),
        greatest("rating_near", "rating_far").alias("rating2"),
    )


def _with_business_ids(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    with_ids = lookup_both(pairs, businesses.select("idx", "business_id"), "idx")
    return with_ids.select(*BUSINESS_PAIR_KEYS, *pairs.drop(*IDX_PAIR).columns)


def _build_minimal_histories(matrix: RatingMatrix, businesses: DataFrame) -> Histories:
    """Materialize histories pruned to the data needed to sum over pairs of distinct businesses."""
    histories = Histories.of(matrix.anonymous(), businesses)
    basket = transform(dedupe_basket(), lambda rating: rating.dropFields("line_no"))
    baskets = histories.baskets.filter(size("basket") > 1).select(
        basket.alias("basket")
    )
    return replace(histories, baskets=baskets).stored()


def flag_requested_businesses(
    businesses: DataFrame, requested_ids: DataFrame | None
) -> DataFrame:
    """Add a ``wanted`` flag and materialize, or return the input if ``requested_ids`` is None."""
    if requested_ids is None:
        return businesses
    flagged = lookup(
        businesses, requested_ids.withColumn("wanted", lit(True)), "business_id"
    )
    return materialize(flagged.fillna(False, ["wanted"]))


def compute_co_rating_moments(matrix: RatingMatrix, min_common: int = 2) -> DataFrame:
    """Compute ``n_common`` and the ``MOMENT_TERMS`` sums for pairs with enough common raters."""
    businesses = get_frequent_businesses(matrix, min_common)
    sums = PairAggregationSpec(min_common).of(
        _build_minimal_histories(matrix, businesses)
    )
    return _with_business_ids(sums, businesses)


def compute_correlations(
    matrix: RatingMatrix, min_common: int, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return pairs with enough common raters; ``weight`` is their correlation if positive.

    ``requested_ids`` is a materialized table of distinct ``business_id`` values. If given, each
    pair must include at least one of them.
    """
    businesses = flag_requested_businesses(
        get_frequent_businesses(matrix, min_common), requested_ids
    )
    spec = PairAggregationSpec(min_common, only_wanted=requested_ids is not None)
    sums = spec.of(_build_minimal_histories(matrix, businesses))
    weights = sums.select(
        *IDX_PAIR, "n_common", positive_pearson(min_common).alias("weight")
    )
    return _with_business_ids(weights, businesses)


def compute_pearson_weights(matrix: RatingMatrix, min_common: int) -> DataFrame:
    """Return all positive correlations between businesses with enough common raters."""
    return compute_correlations(matrix, min_common).dropna(subset="weight")
