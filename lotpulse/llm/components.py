"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.reuse import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, given edges with `parent <= node`.

    The smallest nodes (the roots) get no output row. Large-star and small-star steps alternate until
    every component is a star, which takes few iterations even for long chains (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Each iteration is checkpointed.
    """
    edges = checkpointed(
        edges.select("node", "parent").where("node <> parent").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined_df = join_lookup(
        edges.withColumnRenamed("parent", "via"), min_parents, ["via"], "node"
    )
    return joined_df.select("node", F.coalesce("least", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to the node's minimum parent."""
    edges = checkpointed(edges.distinct())
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_edges = edges.join(min_parents, "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    )
    return role_counts.toDF("id", "n_roles").where(F.col("n_roles") > 1).count() == 0
