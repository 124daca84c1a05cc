"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import string
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotpulse.llm import join_cells, queries
from lotpulse.llm.arrays import RaggedArray
from lotpulse.llm.components import connected_components
from lotpulse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lotpulse.llm.set_relations import SkippingIndex, find_similar_sets
from lotpulse.plans import lookups
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    add_extra_columns,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def are_similar(left, right, threshold_pct):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_similarity_groups(texts, width=5, threshold_pct=75):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(LOWER_CASE))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    component_ids = np.arange(len(shingle_sets))
    link_counts = np.zeros(len(shingle_sets), int)
    for pair in map(list, combinations(range(len(shingle_sets)), 2)):
        if are_similar(shingle_sets[pair[0]], shingle_sets[pair[1]], threshold_pct):
            link_counts[pair] += 1
            component_ids[component_ids == component_ids[pair].max()] = component_ids[
                pair
            ].min()
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids.tolist(),
            link_counts.tolist(),
        )
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of texts with varying overlap.

    Includes near-duplicate clusters, a long chain of overlapping texts, shared passages, exact
    duplicates and very short texts.
    """
    rng = Random(17)
    base_texts = [generate_text(rng, length) for length in (12, 40, 70, 150)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in base_texts
        for _ in range(45)
    ]
    chain_words = generate_text(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 6)]
    texts += [
        f"{base_texts[2]} {generate_text(rng, length)}"
        for length in (3, 3, 3, 14, 14, 22, 23, 60)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(12))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é"]
    rng.shuffle(texts)
    return texts


def run_local_join(sets, threshold_pct):
    sizes = np.array([len(s) for s in sets])
    pair_mask = np.tri(len(sets), k=-1, dtype=bool)
    matches = find_similar_sets(
        RaggedArray.of_lists([sorted(s) for s in sets]), sizes, threshold_pct, pair_mask
    )
    return sorted(
        (neighbor, row) for row, neighbors in matches for neighbor in neighbors.tolist()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(1, 100)
)
def test_skipping_index_finds_each_similar_pair_exactly_once(sets, threshold_pct):
    sets.sort(key=len)
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (a, b) for a, b in pairs if are_similar(sets[a], sets[b], threshold_pct)
    ]
    assert run_local_join(sets, threshold_pct) == expected


def test_near_duplicate_cluster_probes_index_once():
    sets = [set(range(100)) - {omitted} for omitted in range(50)]
    original_candidates = SkippingIndex.candidates
    with patch.object(
        SkippingIndex, "candidates", autospec=True, side_effect=original_candidates
    ) as candidates_spy:
        assert len(run_local_join(sets, 75)) == 50 * 49 // 2
    assert candidates_spy.call_count == 1


@pytest.mark.parametrize(
    ("width", "percent", "sets_per_block"), [(5, 75, 2048), (2, 60, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, corpus, width, percent, sets_per_block
):
    docs_df = make_documents_df(spark, corpus).repartition(3)
    result_df = jaccard_join(
        docs_df, width, percent, count_links=True, sets_per_block=sets_per_block
    )
    assert_rows_equal(result_df, brute_force_similarity_groups(corpus, width, percent))


def test_finds_links_between_distant_blocks_of_a_large_group(spark):
    rng = Random(24)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(5, 7))) for _ in range(150)
    ]
    result_df = jaccard_join(make_documents_df(spark, texts), width=1, sets_per_block=4)
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force_similarity_groups(texts, width=1)]
    )


def test_large_connected_cluster_is_joined_in_one_round(spark):
    rng = Random(25)
    base_text = generate_text(rng, 300)
    docs_df = make_documents_df(
        spark, [apply_random_edits(rng, base_text, 2) for _ in range(3000)]
    )
    with patch.object(
        join_cells, "join_cells", wraps=join_cells.join_cells
    ) as join_spy:
        result_df = jaccard_join(docs_df, sets_per_block=256)
    assert_rows_equal(result_df.groupBy("component_id").count(), [(0, 3000)])
    [((_, block_pairs_df, _), _)] = join_spy.call_args_list
    assert block_pairs_df.selectExpr(
        "max(block) > 3", "max(size(partners))"
    ).first() == (True, 3)


def test_result_is_unchanged_when_broadcast_is_disabled(spark, corpus, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LOOKUP_ROWS", 0)
    texts = corpus + [max(corpus, key=lambda text: len(split_words(text)))] * 400
    assert_rows_equal(
        jaccard_join(make_documents_df(spark, texts), count_links=True),
        brute_force_similarity_groups(texts),
    )


def test_similarity_threshold_is_exact_for_very_long_texts(spark):
    words = [f"w{i}" for i in range(80_004)]
    texts = [" ".join(words), " ".join(words[:60_004]), " ".join(words[-60_003:])]
    expected = [(0, 80_000, 0), (1, 60_000, 0), (2, 59_999, 2)]
    assert_rows_equal(jaccard_join(make_documents_df(spark, texts)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (7, "z"),
        (9, "A  B"),
        (1, None),
        (2, ""),
        (None, "a b"),
    ]
    docs_df = add_extra_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows), "component_id", "row"
    )
    deduped_df = drop_near_duplicates(docs_df).drop("row")
    assert_rows_equal(deduped_df, [(*row, "clutter") for row in [rows[0], *rows[-3:]]])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(jaccard_join(make_documents_df(spark, [])), [])


def test_long_randomly_ordered_path_forms_one_component(spark):
    path = Random(18).sample(range(200), 200)
    edges_df = make_dataframe(
        spark, "parent bigint, node bigint", map(sorted, zip(path, path[1:]))
    )
    assert_rows_equal(
        connected_components(edges_df), [(node, 0) for node in range(1, 200)]
    )


def test_near_duplicate_query_matches_brute_force_on_full_table(spark, fleet_dir):
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_stored_rows(fleet_dir, "documents")
    }
    ids = sorted(text_by_id)
    expected = [
        (ids[a], n, ids[b])
        for a, n, b, _ in brute_force_similarity_groups(map(text_by_id.get, ids))
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, fleet_dir), expected)
