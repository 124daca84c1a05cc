"""Tests for Poisson replication: copy count distribution, source proportions and shuffling."""

import math
from collections import Counter
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotpulse.llm import queries
from lotpulse.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from lotpulse.session import temporary_settings
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    add_extra_columns,
)


def quantile(probability, mean):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        if cdf > probability:
            return k


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 500
    return make_documents_df(
        spark, [{"text": "0123456789", "source": source} for source in sources]
    )


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product([0.0, 0.001, 0.3, 0.5, 0.9, 0.999999], [0.0, 0.01, 1.0, 7.5, 3000.0])
    )
    cases.remove((0.0, 3000.0))
    df = make_dataframe(spark, "probability double, mean double", cases)
    result = df.withColumn(
        "count", poisson_quantile(F.col("probability"), F.col("mean"))
    )
    assert_rows_equal(result, [(*case, quantile(*case)) for case in cases])


def test_source_proportions_match_weights_with_poisson_copy_counts(corpus):
    weights = {"web": 3, "books": 4, None: 1, "absent": 9}
    mixed_rows = to_tuples(
        mix_sources(corpus, weights, epochs=1.5).select("source", "doc_id", "copy")
    )
    source_counts = Counter(source for source, _, _ in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 4500, "books": 6000, None: 1500}, rel=0.07
    )
    copy_counts = np.bincount([doc_id for _, doc_id, _ in mixed_rows], minlength=8000)
    assert copy_counts[6000:7500].var() == pytest.approx(4, rel=0.15)
    expected = [
        (doc_id, copy) for doc_id in range(8000) for copy in range(copy_counts[doc_id])
    ]
    assert sorted(row[1:] for row in mixed_rows) == expected


def test_temperature_smooths_proportions_and_unlisted_sources_are_dropped(corpus):
    sqrt_sizes = {"web": 6000**0.5, "books": 1500**0.5, None: 500**0.5}
    shares = [
        (source, weight / sum(sqrt_sizes.values()))
        for source, weight in sqrt_sizes.items()
    ]
    assert_rows_equal(
        compute_repetition_rates(corpus).select("source", "share"), shares
    )
    assert_rows_equal(
        mix_sources(corpus, {"books": 1}).select("source").distinct(), [("books",)]
    )


def test_row_order_is_random_and_depends_only_on_seed(spark, corpus):
    def collect_row_order(df, seed=0):
        return to_tuples(
            mix_sources(df, seed=seed).select("shuffle_key", "doc_id", "copy")
        )

    baseline = collect_row_order(corpus)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_row_order(corpus.repartition(7)) == baseline == sorted(baseline)
    assert collect_row_order(corpus, seed=1) != baseline
    assert (
        abs(np.corrcoef([row[1] for row in baseline], range(len(baseline)))[0, 1])
        < 0.05
    )


def test_single_document_can_be_upsampled_to_half_the_mix(spark):
    df = make_documents_df(
        spark, [{"text": "x", "source": "rare"}, {"text": "y" * 9999}]
    )
    mixed_df = mix_sources(df, {"rare": 1, "web": 1}).where("source = 'rare'")
    copy_ids = sorted(copy_id for (copy_id,) in to_tuples(mixed_df.select("copy")))
    assert copy_ids == list(range(len(copy_ids))) and len(copy_ids) == pytest.approx(
        5000, rel=0.06
    )


def test_preserves_columns_of_edge_case_and_duplicate_rows(spark):
    df = add_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        "rate",
        "copies",
        "copy",
        "own_0",
        "a.b",
    )
    mixed_df = mix_sources(df.union(df), epochs=20)
    assert_rows_equal(
        mixed_df.select("doc_id", "text").distinct(), enumerate(EDGE_CASE_TEXTS)
    )
    assert_rows_equal(
        mixed_df.select("rate", "own_0", "`a.b`").distinct(), [("clutter",) * 3]
    )
    assert_rows_equal(
        mixed_df.groupBy("doc_id", "copy").count().select("count").distinct(), [(2,)]
    )


def test_null_id_rows_are_sampled_and_partitioned_independently(spark):
    df = make_documents_df(
        spark, [{"doc_id": None, "text": f"{i:04d}"} for i in range(4000)]
    )
    mixed_rows = to_tuples(
        mix_sources(df, epochs=3).select("text", F.spark_partition_id())
    )
    copy_counts = np.bincount([int(text) for text, _ in mixed_rows], minlength=4000)
    assert (copy_counts.mean(), copy_counts.var()) == pytest.approx((3, 3), rel=0.1)
    assert (
        max(Counter(partition for _, partition in mixed_rows).values())
        < len(mixed_rows) / 6
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_text_returns_no_rows(spark, texts):
    assert_rows_equal(mix_sources(make_documents_df(spark, texts)), [])


def test_query_has_native_plan_with_at_most_one_shuffle(spark, fleet_dir, capsys):
    assert_native_plan(queries.source_mix(spark, fleet_dir), capsys, shuffles=1)
