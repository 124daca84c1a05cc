"""Tests for MaxScore top-k search against brute-force scoring."""

from random import Random

import numpy as np
import pytest

from lotpulse.llm import queries
from lotpulse.llm.max_score import ShardIndex, quantize_vector, top_k_search
from tests.building import INF, NAN, make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.texts import assert_matches_statement, add_extra_columns


def brute_force_top_k(query_rows, vector_rows, k, skip_own_id):
    for query_id, weights in query_rows:
        scores = [
            (
                max(
                    -(2**63),
                    min(sum(a * b for a, b in zip(weights, impacts)), 2**63 - 1),
                ),
                vec_id,
            )
            for vec_id, impacts in vector_rows
            if not (skip_own_id and vec_id == query_id)
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def search(spark, query_rows, vector_rows, k, **options):
    input_dfs = (
        add_extra_columns(
            make_dataframe(spark, f"{id_col} bigint, impacts array<bigint>", rows),
            "shard",
            "score",
        )
        for id_col, rows in (("query_id", query_rows), ("vec_id", vector_rows))
    )
    return top_k_search(*input_dfs, k, **options)


@pytest.mark.parametrize(("low", "high"), [(-100, 100), (-1, 1), (-9, -1), (0, 0)])
def test_shard_returns_top_k_with_ties_and_negative_impacts(low, high):
    rng = np.random.default_rng(14)
    ids = rng.permutation(20_000)
    impacts = rng.integers(low, high + 1, (20_000, 12))
    index = ShardIndex(ids, impacts)
    for weights in rng.integers(-20, 21, (20, 12)) * rng.integers(0, 2, (20, 12)):
        scores = impacts @ weights
        ranking = np.lexsort((ids, -scores))
        actual_ids, actual_scores = index.search(weights, 5, skip=ids[ranking[0]])
        assert actual_ids.tolist() == ids[ranking[1:6]].tolist()
        assert actual_scores.tolist() == scores[ranking[1:6]].tolist()


def test_prunes_most_postings_of_low_weight_terms():
    impacts = np.random.default_rng(15).integers(0, 100, (20_000, 32))
    index = ShardIndex(np.arange(len(impacts)), impacts)
    index.search(np.array([500, 400, 300, *[5] * 29]), 5, skip=None)
    assert index.postings_read < 0.25 * impacts.size


@pytest.mark.parametrize("skip_own_id", [False, True])
def test_matches_brute_force_across_shards_and_query_blocks(spark, skip_own_id):
    rng = Random(16)
    vectors = [(n, rng.choices(range(-3, 4), k=rng.randrange(7))) for n in range(2500)]
    size_options = {"shard_rows": 900, "query_block_rows": 5}
    result = search(
        spark, vectors[::99], vectors, 4, skip_own_id=skip_own_id, **size_options
    )
    assert_rows_equal(result, brute_force_top_k(vectors[::99], vectors, 4, skip_own_id))


def test_handles_nulls_duplicates_overflow_and_empty_inputs(spark):
    valid_rows = [
        (1, [2**62, 1]),
        (2, [-(2**62)]),
        (3, []),
        (4, [0, 7]),
        (5, [1] * 5000),
    ]
    rows = [*valid_rows, *valid_rows, (4, [1]), (6, None), (7, [1, None]), (None, [9])]
    assert_rows_equal(
        search(spark, rows, rows, 9),
        brute_force_top_k(valid_rows, valid_rows, 9, False),
    )
    assert_rows_equal(search(spark, rows, [], 3), [])
    assert_rows_equal(search(spark, [], rows, 3), [])


def test_quantization_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 1e30], [], None, [1.0, None], [NAN], [-INF]]
    df = make_dataframe(spark, "n int, embedding array<float>", enumerate(vectors))
    expected = [[128, -1, 2**63 - 1024], [], None, None, None, None]
    assert_rows_equal(
        df.select("n", quantize_vector("embedding", 256)), enumerate(expected)
    )


def test_query_matches_reference_sql(spark, fleet_dir):
    result = queries.nearest_embeddings(spark, fleet_dir)
    assert_matches_statement(result, fleet_dir, "nearest_embeddings")
