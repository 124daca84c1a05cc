"""Traversal of successor chains using pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.reuse import checkpointed


def traverse_chains(
    edges: DataFrame, keys: Sequence[str], is_start: Column, max_hops: int
) -> DataFrame:
    """Return the edges reachable from each group's start node, for chains of up to `max_hops` hops.

    Each edge has a `node`, unique in its group, and a `successor` that may be another edge's node.
    Each iteration doubles both the pointer distance and the length of the known chain, so the
    number of iterations is logarithmic in the chain length.
    """
    pointers = edges.select(
        *keys, "node", F.col("successor").alias("target"), is_start.alias("is_on")
    )
    for iteration in range(max_hops.bit_length()):
        pointers = checkpointed(
            _propagate_reachability(
                _double_pointers(pointers, keys) if iteration else pointers, keys
            )
        )
    return edges.join(pointers.where("is_on"), [*keys, "node"], "left_semi")


def _propagate_reachability(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark targets of reachable nodes, and prune unmarked nodes with no incoming pointer."""
    targets = pointers.select(*keys, F.col("target").alias("node"), "is_on").dropna(
        subset="node"
    )
    return (
        pointers.withColumn("may_be_on", F.col("is_on"))
        .unionByName(
            targets.withColumn("may_be_on", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys, "node")
        .agg(*(F.max(name).alias(name) for name in ("target", "is_on", "may_be_on")))
        .where("may_be_on")
    )


def _double_pointers(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_hops = pointers.select(*keys, "node", F.col("target").alias("via"), "is_on")
    second_hops = pointers.select(*keys, F.col("node").alias("via"), "target")
    return join_lookup(first_hops, second_hops, [*keys, "via"], "node").drop("via")
