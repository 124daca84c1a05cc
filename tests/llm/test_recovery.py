"""Tests that text operators which shuffle or persist intermediate data survive executor loss."""

import os

import pytest

from lotpulse.llm import queries
from tests.losses import assert_recovers


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.stored_tokens,
        queries.document_pieces,
        queries.deduplicated_lines,
    ],
)
def test_query_recovers_from_executor_data_loss(spark, query):
    assert_recovers(query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
