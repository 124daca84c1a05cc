"""Mixing of sources to target weights by Poisson replication, with built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.columns import int_range
from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import get_shuffle_partitions

ADDED_COLUMNS = ("copy", "shuffle_key")

# A document with more copies than this has them made by several tasks.
COPIES_PER_BLOCK = 64

# The distribution's tail beyond this many deviations is too thin for a 53-bit draw to reach.
_TAIL_DEVIATIONS = 12


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that each `source` has its target share of the text, in random order.

    A document is repeated a Poisson-distributed number of times, possibly none, with its source's
    rate from `repetition_rates` as the mean. The draw is a hash of `seed` and `doc_id`, so reruns,
    retried tasks and any partitioning give the same rows in the same order.

    Rows keep their columns. Added, or replaced if present, are `copy`, counted from 0, and
    `shuffle_key`, by which the result ascends across all partitions. Null is a source like any
    other. Null and empty texts have no size, and are repeated at their source's rate. Rows with one
    id get one draw, and each is repeated that often. A row without an id is drawn by its text
    instead. An empty table stays empty.
    """
    rates = compute_repetition_rates(
        documents, weights, temperature=temperature, epochs=epochs, size=size
    )
    # The rows' own columns travel under numbers, out of the way of the working ones.
    own = {f"own_{at}": name for at, name in enumerate(documents.columns)}
    carried = [
        F.col(f"`{name.replace('`', '``')}`").alias(alias)
        for alias, name in own.items()
    ]
    # Unlike null, a struct that holds null finds itself in a join.
    source = F.struct("source").alias("source")
    identity = F.struct("doc_id", F.when(F.isnull("doc_id"), F.xxhash64("text")))
    rows = documents.select(identity.alias("identity"), source, *carried)
    draw = _hash_to_unit_interval(F.xxhash64(F.lit(seed), "identity"))
    counted = join_lookup(
        rows, rates.select(source, "rate"), ["source"], "identity"
    ).select("identity", *own, poisson_quantile(draw, F.col("rate")).alias("copies"))
    highest_rate = rates.agg(F.max("rate")).first()[0] or 0
    copies = _explode_copies(counted, spread=highest_rate > COPIES_PER_BLOCK)

    # The key is uniform, so equal ranges of it are equal partitions, and nothing is sampled.
    partitions = get_shuffle_partitions(documents.sparkSession)
    key = _hash_to_unit_interval(F.xxhash64(F.lit(seed), "identity", "copy"))
    kept = [
        F.col(alias).alias(name)
        for alias, name in own.items()
        if name.lower() not in ADDED_COLUMNS
    ]
    return (
        copies.select(*kept, "copy", key.alias("shuffle_key"))
        .repartitionById(partitions, (F.col("shuffle_key") * partitions).cast("int"))
        .sortWithinPartitions("shuffle_key", "doc_id", "copy")
    )


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """For each source: its `size`, its target `share`, and the `rate` that reaches it.

    A document's `size` is by default its characters, and the mix is to have `epochs` times the size
    of the input. Shares follow `weights`, in which a missing source has 0; without them, a source
    weighs its size to the power 1 / `temperature`. A source of no size gets no share, and its
    weight goes to the others.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive; weights and epochs finite, not below 0"
        )
    size = F.length("text") if size is None else size
    total = F.col("size")
    weight = (
        F.pow(total, 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = checkpointed(
        documents.groupBy("source")
        .agg(F.coalesce(F.sum(size), F.lit(0)).alias("size"))
        .withColumn("weight", F.when(total > 0, weight).otherwise(0.0))
    )
    all_size, all_weight = sources.agg(F.sum(total), F.sum("weight")).first()
    share = F.col("weight") / (all_weight or 1.0)
    rate = F.coalesce(F.try_divide(share * epochs * (all_size or 0), total), F.lit(0.0))
    return sources.select("source", total, share.alias("share"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds `probability`.

    Terms are carried as logarithms, since the first ones underflow for a mean of some hundreds.
    """

    def state(count: Column, log_term: Column, below: Column) -> Column:
        total = below + F.exp(log_term)
        return F.struct(
            count.alias("count"), log_term.alias("log_term"), total.alias("total")
        )

    def advance(last: Column, count: Column) -> Column:
        following = state(count, last["log_term"] + F.log(mean / count), last["total"])
        return F.when(last["total"] > probability, last).otherwise(following)

    furthest = F.ceil(mean + _TAIL_DEVIATIONS * (F.sqrt(mean) + 1))
    zero = state(F.lit(0).cast("bigint"), -mean, F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), furthest), zero, advance)["count"]


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    table = F.map_from_arrays(
        F.lit(list(named)).cast("array<string>"),
        F.lit(list(named.values())).cast("array<double>"),
    )
    of_null = F.when(F.isnull("source"), float(weights.get(None, 0)))
    return F.coalesce(F.try_element_at(table, F.col("source")), of_null, F.lit(0.0))


def _explode_copies(counted: DataFrame, spread: bool) -> DataFrame:
    """Each row once for every `copy`. With `spread`, blocks of copies are dealt out first."""
    n_blocks = F.ceil(F.col("copies") / COPIES_PER_BLOCK)
    blocks = counted.withColumn("block", F.explode(int_range(F.lit(0), n_blocks)))
    if spread:
        partitions = get_shuffle_partitions(counted.sparkSession)
        blocks = blocks.repartition(partitions, "identity", "block")
    first = F.col("block") * COPIES_PER_BLOCK
    numbers = int_range(first, F.least("copies", first + COPIES_PER_BLOCK))
    return blocks.withColumn("copy", F.explode(numbers))


def _hash_to_unit_interval(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 11) / float(2**53)
