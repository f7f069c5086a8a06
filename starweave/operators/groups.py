"""Grouping of similar sets by connected components of the similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from starweave.operators.jaccard import Threshold, prefix_candidates, verify
from starweave.operators.sets import PackedSets
from starweave.plans.joins import lookup
from starweave.plans.scratch import materialize, rolling_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two numeric columns. Roots have no output row. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., SoCC 2014), which takes about
    log n iterations even for a path of n nodes. Each step needs only a node's minimum neighbour,
    so adjacency lists are never collected.
    """
    cols = edges.columns
    edges = materialize(
        edges.select(greatest(*cols).alias("node"), least(*cols).alias("root")).filter(
            col("node") != col("root")
        )
    )
    with rolling_scratch(edges.sparkSession) as begin_pass:
        while True:
            begin_pass()
            min_neighbors = _min_neighbors(edges)
            joined = lookup(
                edges, min_neighbors.selectExpr("node AS root", "lowest"), "root"
            )
            unconverged = joined.filter(col("lowest").isNotNull()).select("node")
            if min_neighbors.filter("is_torn").isEmpty() and unconverged.isEmpty():
                return min_neighbors.select("node", col("lowest").alias("root"))
            edges = _small_star(
                joined.select("node", coalesce("lowest", "root").alias("root"))
            )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(
            F.min("root").alias("lowest"),
            (F.min("root") < F.max("root")).alias("is_torn"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges = lookup(edges, _min_neighbors(edges), "node").select(source, "lowest")
    return materialize(new_edges.toDF("node", "root").distinct())


def find_similar_groups(
    sets: PackedSets, threshold: Threshold = Threshold()
) -> DataFrame:
    """Return ``group_id`` (the minimum id), ``group_size`` and ``n_links`` per connected ``id``.

    Identical sets are deduplicated into one node, so their mutual edges are counted without being
    enumerated.
    """
    edges = materialize(verify(sets, prefix_candidates(sets, threshold), threshold))
    roots = connected_components(edges.select("idx1", "idx2")).withColumnRenamed(
        "node", "idx"
    )

    neighbor_counts = edges.select(
        stack(lit(2), "idx1", "n_copies2", "idx2", "n_copies1")
    )
    duplicate_counts = sets.sizes.filter(col("n_copies") > 1).select(
        "idx", col("n_copies") - 1
    )
    edge_counts = neighbor_counts.union(duplicate_counts).toDF("idx", "n")
    degrees = edge_counts.groupBy("idx").agg(F.sum("n").alias("n_links"))
    nodes = materialize(
        lookup(degrees, roots, "idx").withColumn("root", coalesce("root", "idx"))
    )

    members = lookup(sets.names, nodes, "idx", "inner")
    groups = members.groupBy("root").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, materialize(groups), "root").select(
        "id", "group_id", "group_size", "n_links"
    )
