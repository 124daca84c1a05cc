"""Exact top-k inner product search with per-shard MaxScore pruning.

Vector dimensions are treated as terms and their values as impacts. Because the vectors are dense,
a term's posting list is simply its impacts ordered by vector id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import RaggedArray
from lotpulse.plans.ranks import top_n_per_group
from lotpulse.session import get_shuffle_partitions

# Bounds are stored per block of postings. The first block is small, to get a threshold cheaply.
FIRST_BLOCK_SIZE = 512
BLOCK_SIZE = 8192

_INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: str | Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), clamped to the int64 range.

    Returns null if the vector is null or has a null or non-finite component.
    """

    def quantize(x: Column) -> Column:
        return F.floor(
            F.greatest(F.least(x * scale, F.lit(2.0**63 - 1024)), F.lit(-(2.0**63)))
        )

    components = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, quantize))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = 32_768,
    query_block_rows: int = 256,
) -> DataFrame:
    """Return the top `k` `vectors` (`vec_id`, `impacts`) for each query (`query_id`, `impacts`).

    Impacts are integer arrays. The output columns are `query_id`, a one-based `rank`, `vec_id` and
    `score`, the exact inner product. Ties are broken by ascending `vec_id`. With `skip_own_id`,
    the vector with the same id as the query is excluded.

    Vectors are hashed into shards of about `shard_rows`, and queries into blocks of at least
    `query_block_rows`. Each task finds the top `k` per query for one shard and one block, and the
    partial results are merged. Neither side is broadcast, and task memory does not grow with input.

    Rows with a null id, null impacts or a null element are dropped. Duplicate ids count once, using
    the minimum impacts. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Other columns are ignored. A query with no candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_shards = math.ceil(vectors.count() / shard_rows) or 1
    n_queries = queries.count()
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    # Each block replicates the vectors, so use only as many as memory and parallelism require.
    blocks_for_parallelism = min(
        math.ceil(n_partitions / n_shards), n_queries // query_block_rows
    )
    n_blocks = max(1, blocks_for_parallelism, math.ceil(n_queries / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    blocks = _partition_and_replicate(
        queries, "query_id", own=("block", n_blocks), copied=("shard", n_shards)
    )
    shards = _partition_and_replicate(
        vectors, "vec_id", own=("shard", n_shards), copied=("block", n_blocks)
    )
    group_keys = ("shard", "block")
    candidates = (
        blocks.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .cogroup(shards.repartition(n_partitions, *group_keys).groupBy(*group_keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class ShardIndex:
    """Posting lists for one shard, stored in blocks with per-term minimum and maximum impacts."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray):
        order = np.argsort(ids)
        split_points = range(FIRST_BLOCK_SIZE, len(ids), BLOCK_SIZE)
        self._blocks = []
        for rows in np.split(order, split_points) if len(ids) else []:
            postings = np.ascontiguousarray(impacts[rows].T)
            self._blocks.append(
                (ids[rows], postings, postings.min(axis=1), postings.max(axis=1))
            )
        self.postings_read = 0

    def search(
        self, weights: np.ndarray, k: int, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores by descending score, excluding the id `skip`."""
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0, np.int64)
        for ids, postings, min_impacts, max_impacts in self._blocks:
            # Ids ascend and ties go to the smaller id, so later vectors must exceed the k-th score.
            threshold = int(best_scores[-1]) if len(best_scores) == k else -math.inf
            upper_bounds = np.maximum(
                np.maximum(weights * min_impacts, weights * max_impacts), 0
            )
            rows, scores = self._beating(threshold, weights, upper_bounds, postings)
            keep_mask = ids[rows] != skip
            scores = np.clip(
                scores[keep_mask], _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            best_ids = np.concatenate([best_ids, ids[rows][keep_mask]])
            best_scores = np.concatenate([best_scores, scores])
            order = np.argsort(~best_scores, kind="stable")[:k]
            best_ids = best_ids[order]
            best_scores = best_scores[order]
        return best_ids, best_scores

    def _beating(
        self,
        threshold: float,
        weights: np.ndarray,
        upper_bounds: np.ndarray,
        postings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the block's rows that score above `threshold`.

        The terms with the smallest upper bounds are non-essential as long as those bounds sum to at
        most half the threshold. Using the full threshold would also be correct, but would leave
        most rows to probe, which costs more than traversing a few more postings.
        """
        terms = np.flatnonzero(weights)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = [0, *np.cumsum(upper_bounds[terms]).tolist()]
        if cumulative_bounds[-1] <= threshold:
            return terms[:0], weights[:0]
        n_non_essential = sum(2 * bound <= threshold for bound in cumulative_bounds[1:])
        essential_terms = terms[n_non_essential:]
        scores = np.einsum(
            "t,tv->v", weights[essential_terms], postings[essential_terms]
        )
        self.postings_read += len(essential_terms) * len(scores)

        rows = np.flatnonzero(scores > threshold - cumulative_bounds[n_non_essential])
        scores = scores[rows]
        for i in reversed(range(n_non_essential)):
            if not len(rows):
                break
            self.postings_read += len(rows)
            scores += weights[terms[i]] * postings[terms[i], rows]
            is_competitive = scores > threshold - cumulative_bounds[i]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return rows, scores


def _partition_and_replicate(
    rows: DataFrame, key: str, own: tuple[str, int], copied: tuple[str, int]
) -> DataFrame:
    """Hash-partition valid, deduplicated rows over `own` and replicate them across `copied`.

    `own` and `copied` are (column name, bucket count) pairs.
    """
    impacts = F.col("impacts").cast("array<bigint>")
    valid_rows = rows.select(F.col(key).cast("bigint"), impacts.alias("impacts")).where(
        F.col(key).isNotNull() & F.forall("impacts", lambda impact: impact.isNotNull())
    )
    return (
        valid_rows.groupBy(key)
        .agg(F.min("impacts").alias("impacts"))
        .withColumn(own[0], F.pmod(F.hash(key), F.lit(own[1])))
        .withColumn(copied[0], F.explode(F.sequence(F.lit(0), F.lit(copied[1] - 1))))
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = np.asarray(block["query_id"])
    weights, impacts = _to_aligned_matrices(
        *(RaggedArray.of_arrow(table["impacts"]) for table in (block, shard))
    )
    index = ShardIndex(np.asarray(shard["vec_id"]), impacts)
    results = [
        index.search(query_weights, k, query_id if skip_own_id else None)
        for query_id, query_weights in zip(query_ids.tolist(), weights)
    ]
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, np.array([len(ids) for ids, _ in results], int)
            ),
            "vec_id": pa.chunked_array(
                [ids for ids, _ in results], pa.int64()
            ).combine_chunks(),
            "score": pa.chunked_array(
                [scores for _, scores in results], pa.int64()
            ).combine_chunks(),
        }
    )


def _to_aligned_matrices(*arrays: RaggedArray) -> list[np.ndarray]:
    """Zero-pad arrays to equal-width matrices, using Python ints if a score could overflow."""
    width = max(array.lengths.max(initial=0) for array in arrays)
    max_product = math.prod(
        np.abs(array.values.astype(float)).max(initial=1) for array in arrays
    )
    dtype = np.int64 if max_product * width < 2.0**61 else object
    matrices = [np.zeros((len(array), width), dtype) for array in arrays]
    for matrix, array in zip(matrices, arrays):
        matrix[np.arange(width) < array.lengths[:, None]] = array.values
    return matrices
