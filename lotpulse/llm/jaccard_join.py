"""Exact Jaccard similarity self-join on word shingles, with connected-component clustering.

1. Reduce each document to the shingles it shares with other documents (`shingles`). Most documents
   share too few to reach the similarity threshold.
2. Deduplicate similar documents with the same size and shared shingles into a single set.
3. Apply prefix filtering: similar sets must share one of their rarest tokens. Group the sets of
   each such token under an anchor, their minimum set id, so that near-duplicates are compared
   under a few anchors instead of once per token.
4. Join each anchor's sets in one task, or by block pair for large groups (`join_cells`).
5. Emit link counts and a spanning forest per task instead of all pairs, then merge the forests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm import join_cells
from lotpulse.llm.columns import null_to_empty
from lotpulse.llm.components import connected_components
from lotpulse.llm.corpus import deduplicate_by_id, deduplicate_texts_by_id
from lotpulse.llm.shingles import find_shared_shingles
from lotpulse.plans.lookups import broadcast_if_small, join_lookup
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import temporary_settings

# The shingle shuffle is by far the largest, and its files are not needed after checkpointing.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    *,
    count_links: bool = False,
    sets_per_block: int = 2048,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and, if `count_links`, `n_links` for each `doc_id`.

    Shingles are the distinct n-grams of `width` words, after splitting on ASCII whitespace and
    lowercasing A to Z. A text with fewer words forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least `percent` percent, and `component_id` is the minimum id in
    the connected component. The only approximation is that shingles are compared by 64-bit hash.

    Large groups of near-duplicates join adjacent blocks first, then only the sets that are still
    in different components, so the cost of a well-connected group is linear in its size. Counting
    links, which includes links to exact duplicates, requires joining all block pairs.

    Null texts and texts without words have no shingles or links. Duplicate ids count once, using
    the minimum text, and rows with a null id are dropped. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the similarity 1 to 100 percent"
        )
    shared_shingles = find_shared_shingles(deduplicate_texts_by_id(documents), width)
    with temporary_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sets = checkpointed(_add_dedup_key(shared_shingles, percent))
    unique_sets = checkpointed(
        sets.where(F.isnotnull("twin_key"))
        .groupBy("twin_key", "size")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
        )
    )
    members = join_cells.with_block_counts(
        _extract_anchors(unique_sets, percent), sets_per_block
    )
    assignments = (
        join_cells.assign_all_block_pairs(members)
        if count_links
        else join_cells.assign_ring_block_pairs(members)
    )
    links = join_cells.join_cells(unique_sets, assignments, percent)
    roots = connected_components(links)
    if not count_links:
        roots = _merge_cross_block_components(roots, unique_sets, members, percent)

    set_results = checkpointed(
        unique_sets.select("twin_key", F.col("set_id").alias("node"), "copies")
        .unionByName(links.drop("parent"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("twin_key").alias("twin_key"),
            F.coalesce(F.min("parent"), "node").alias("component_id"),
            (F.max("copies") - 1 + F.zeroifnull(F.sum("n_links"))).alias("n_links"),
        )
    )
    result = join_lookup(
        sets.drop("tokens"), set_results, ["twin_key"], "doc_id"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_join` component, preserving all columns.

    Rows with a null id cannot be linked and are always kept.
    """
    components = jaccard_join(documents, width, percent)
    duplicate_ids = components.where(F.col("component_id") != F.col("doc_id")).select(
        "doc_id"
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = deduplicate_by_id(rows, least=null_to_empty("row.text")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.unionByName(rows.where(F.isnull("doc_id"))).select("row.*")


def _add_dedup_key(sets: DataFrame, percent: int) -> DataFrame:
    """Add a 128-bit dedup key (`twin_key`) to candidate sets and null out `tokens` for the rest."""
    size = F.col("size")
    n_shared = F.size("tokens").cast("bigint")
    is_candidate = (size > 0) & (100 * n_shared >= percent * size)
    can_deduplicate = 100 * n_shared >= percent * (2 * size - n_shared)
    key_cols = (size, "tokens", F.when(~can_deduplicate, F.col("doc_id")))
    key = F.struct(F.xxhash64(*key_cols), F.xxhash64(F.lit(1), *key_cols))
    return sets.withColumns(
        {
            "twin_key": F.when(is_candidate, key),
            "tokens": F.when(is_candidate, F.col("tokens")),
        }
    )


def _extract_anchors(unique_sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (`set_id`, `anchor`) pairs, with each set's `n_tokens`."""
    size, n_tokens = F.col("size"), F.col("n_tokens")
    prefix_length = n_tokens - _ceil_div(percent * size, 100) + 1
    postings = unique_sets.withColumn("n_tokens", F.size("tokens")).select(
        "set_id",
        size,
        n_tokens,
        F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
            "position", "token"
        ),
    )
    # In the smaller set of a similar pair, the first common token must be in a shorter prefix.
    in_short_prefix = n_tokens - F.col("position") >= _ceil_div(
        2 * percent * size, 100 + percent
    )
    token_anchors = checkpointed(
        postings.groupBy("token")
        .agg(
            F.min("set_id").alias("anchor"),
            ((F.count("*") > 1) & F.max(in_short_prefix)).alias("meets"),
        )
        .where("meets")
        .drop("meets")
    )
    anchored_postings = join_lookup(
        postings.drop("size", "position"), token_anchors, ["token"], "set_id"
    )
    return checkpointed(
        anchored_postings.where(F.isnotnull("anchor")).drop("token").distinct()
    )


def _merge_cross_block_components(
    roots: DataFrame, unique_sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Merge components that are linked across non-adjacent blocks of the same anchor."""
    multi_block_members = members.where(F.col("n_blocks") > 1)
    if multi_block_members.isEmpty():
        return roots
    assignments = checkpointed(
        join_cells.assign_cross_component_block_pairs(multi_block_members, roots)
    )
    if assignments.isEmpty():
        return roots
    candidate_sets = unique_sets.join(
        broadcast_if_small(assignments.select("set_id")), "set_id", "left_semi"
    )
    links = join_cells.join_cells(candidate_sets, assignments, percent)
    return connected_components(roots.unionByName(links.drop("n_links")))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
