"""Partition each anchor's sets into cells of bounded size and run a similarity join per cell.

An anchor's members are hashed into blocks, and a cell is a single block or a pair of blocks. Block
assignments map each (`set_id`, `anchor`) to its `block`, the blocks to compare it with
(`partners`), and a `component` within which comparisons are skipped. Each pair is owned by the
smallest anchor that contains both sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import RaggedArray, runs
from lotpulse.llm.columns import int_range
from lotpulse.llm.set_relations import find_similar_sets
from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import get_shuffle_partitions

# Maximum tokens per block, and minimum sets per block when splitting only for load balancing.
TOKENS_PER_BLOCK = 1_000_000
MIN_SETS_PER_BLOCK = 128


def with_block_counts(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Add per-anchor `n_members` and `n_blocks` to `members` (`set_id`, `anchor`, `n_tokens`)."""
    sets_per_partition = members.count() / get_shuffle_partitions(members.sparkSession)
    block_size = min(sets_per_block, max(sets_per_partition, MIN_SETS_PER_BLOCK))
    required_blocks = F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("n_tokens") / TOKENS_PER_BLOCK)
    )
    multi_block_anchors = checkpointed(
        members.groupBy("anchor")
        .agg(
            F.count("*").alias("n_members"),
            F.least(required_blocks, F.count("*")).alias("n_blocks"),
        )
        .where(F.col("n_blocks") > 1)
    )
    return join_lookup(members, multi_block_anchors, ["anchor"], "set_id").fillna(
        {"n_blocks": 1}
    )


def assign_all_block_pairs(members: DataFrame) -> DataFrame:
    """Return block assignments that cover every pair of sets within an anchor."""
    n_blocks = F.col("n_blocks")
    return _build_block_assignments(
        members, _hash_to_block(n_blocks), int_range(F.lit(0), n_blocks), "set_id"
    )


def assign_ring_block_pairs(members: DataFrame) -> DataFrame:
    """Return block assignments that pair each block with itself and its two ring neighbours."""
    block = _hash_to_block(F.col("n_blocks"))
    partners = F.array(
        *(F.pmod(block + offset, F.col("n_blocks")) for offset in (-1, 0, 1))
    )
    return _build_block_assignments(
        members, block, F.array_distinct(partners), "set_id"
    )


def assign_cross_component_block_pairs(
    members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return block assignments covering all set pairs with different `roots` (`node`, `parent`).

    Minority sets, those outside their anchor's largest component, go in the first blocks and are
    paired with every block. Sets in the largest component are paired only with minority blocks.
    """
    members_with_roots = checkpointed(
        members.join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
            "root", F.coalesce("parent", "set_id")
        )
    )
    minority_fraction = 1 - F.max("count") / F.col("n_members")
    largest_components = checkpointed(
        members_with_roots.groupBy("anchor", "n_members", "n_blocks", "root")
        .count()
        .groupBy("anchor", "n_members", "n_blocks")
        .agg(
            F.max_by("root", "count").alias("main_root"),
            F.ceil(minority_fraction * F.col("n_blocks")).alias("stray_blocks"),
        )
        .drop("n_members", "n_blocks")
    )
    n_minority_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("n_blocks") - F.col("stray_blocks") + 1
    is_minority = F.col("root") != F.col("main_root")
    return _build_block_assignments(
        join_lookup(members_with_roots, largest_components, ["anchor"], "set_id").where(
            n_minority_blocks > 0
        ),
        F.when(is_minority, _hash_to_block(n_minority_blocks)).otherwise(
            n_minority_blocks + _hash_to_block(n_main_blocks)
        ),
        int_range(
            F.lit(0),
            F.when(is_minority, n_minority_blocks + n_main_blocks).otherwise(
                n_minority_blocks
            ),
        ),
        "root",
    )


def join_cells(sets: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Join the sets in each cell, returning `node`, `parent` and `n_links` per cell and linked set.

    `parent` is the minimum set id reachable within the cell. `sets` holds each `set_id` with its
    `size`, `tokens` and `copies`, the duplicate count by which links to it are weighted.
    `meetings` holds the block assignments.
    """
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    high_block = F.col("high_block")
    cell_index = F.shiftright(high_block * (high_block + 1), 1) + F.col("low_block")
    assignments_by_set = meetings.groupBy("set_id", "component").agg(
        F.collect_list(F.struct("anchor", "block", "partners")).alias("places")
    )
    return checkpointed(
        sets.join(assignments_by_set, "set_id")
        .select("*", F.inline("places"))
        .withColumn(
            "earlier",
            F.filter(
                "places.anchor", lambda other_anchor: other_anchor < F.col("anchor")
            ),
        )
        .withColumn("partner", F.explode("partners"))
        .select(
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            *(
                "anchor",
                "block",
                "earlier",
                "component",
                "set_id",
                "size",
                "copies",
                "tokens",
            ),
        )
        # Distribute each anchor's cells across tasks round-robin.
        .withColumn(
            "task",
            F.pmod(F.hash("anchor") + cell_index, F.lit(n_partitions)).cast("int"),
        )
        .repartitionById(n_partitions, "task")
        .groupBy("task", "anchor", "low_block", "high_block")
        .applyInArrow(
            lambda cell: _join_cell(cell, percent),
            "node bigint, parent bigint, n_links bigint",
        )
    )


def _join_cell(cell: pa.Table, percent: int) -> pa.Table:
    cell = cell.sort_by("size")
    ids, sizes, copies = (
        np.asarray(cell[name]) for name in ("set_id", "size", "copies")
    )
    parents = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    pair_mask = _owned_pair_mask(cell)
    if pair_mask.any():
        for row, matches in find_similar_sets(
            RaggedArray.of_arrow(cell["tokens"]), sizes, percent, pair_mask
        ):
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            linked_roots = np.append(parents[matches], parents[row])
            if linked_roots.min() < linked_roots.max():
                parents[np.isin(parents, linked_roots)] = linked_roots.min()
    return pa.table({"node": ids, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def _owned_pair_mask(cell: pa.Table) -> np.ndarray:
    """Return a lower-triangular mask of the cross-component pairs that this cell must compare.

    Pairs owned by a smaller anchor or another cell are excluded.
    """
    components = np.asarray(cell["component"])
    pair_mask = np.tril(components[:, None] != components)
    if cell["low_block"][0] != cell["high_block"][0]:
        blocks = np.asarray(cell["block"])
        pair_mask &= blocks[:, None] != blocks
    smaller_anchors = RaggedArray.of_arrow(cell["earlier"])
    order = np.argsort(smaller_anchors.values)
    rows = smaller_anchors.rows[order]
    starts, lengths = runs(smaller_anchors.values[order])
    for start, length in zip(starts[lengths > 1], lengths[lengths > 1]):
        anchor_rows = rows[start : start + length]
        pair_mask[np.ix_(anchor_rows, anchor_rows)] = False
    return pair_mask


def _build_block_assignments(
    members: DataFrame, block: Column, partners: Column, component: str
) -> DataFrame:
    assignment_cols = {
        "block": block,
        "partners": partners,
        "component": F.col(component),
    }
    return members.withColumns(assignment_cols).select(
        "set_id", "anchor", *assignment_cols
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_blocks)
