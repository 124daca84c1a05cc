"""Tests for weak supervision: components on simulated votes, end to end on held-out documents.

The abusive texts here are synthetic test data.
"""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotpulse.llm import queries
from lotpulse.llm.label_model import UNKNOWN_LABEL, fit_label_model
from lotpulse.llm.term_classifier import collect_examples
from lotpulse.llm.terms import find_terms
from lotpulse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lotpulse.llm.voters import STANDARD_VOTERS, cast_votes
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    add_extra_columns,
)


def make_labels_df(spark, rows):
    return make_dataframe(spark, "doc_id bigint, toxic int", rows)


def scores(model, *texts):
    return model.classifier.scores(pa.array(texts, pa.string())).to_pylist()


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(19)
    y_true = rng.random(200_000) < 0.2
    rates = [(0.02, 0.7), (0.05, 0.6), (0.01, 0.4), (0.03, 0.5), (0.2, 0.4)]
    votes = [rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for fpr, tpr in rates]
    votes += [votes[4] ^ (rng.random(len(y_true)) < 0.02) for _ in range(2)]
    vote_masks = sum(vote.astype(int) << bit for bit, vote in enumerate(votes))
    unique_masks, counts = np.unique(vote_masks, return_counts=True)

    model = fit_label_model(
        unique_masks, np.full(len(unique_masks), UNKNOWN_LABEL), counts, len(votes)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[vote].mean() for vote in votes], abs=0.03
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b1110000, 0b0000011])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_terms_match_words_and_prefixes_case_insensitively():
    texts = pa.array(["“IDIOT”,idiots! Él", None, "id"])
    matches = find_terms(texts, ["idiot", "idio*", "él", "id*"])
    assert [row.tolist() for row in matches.terms] == [[0, 1, 2], [], []]
    assert matches.counts.tolist() == [1, 2, 1]


def test_voters_fire_only_on_matching_texts():
    cases = {
        "What a Moron.": {"insults"},
        "scum, scum": {"dehumanising", "several"},
        "Oh, shut up. You're such a f*cking pain": {"dismissal", "attack", "masked"},
        "An oxymoron from Scunthorpe": set(),
    }
    vote_masks = cast_votes(pa.array(list(cases)), STANDARD_VOTERS)
    voter_names = [
        {v.name for bit, v in enumerate(STANDARD_VOTERS) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert voter_names == list(cases.values())


def test_classifier_learns_jargon_not_covered_by_voters(spark):
    rng = Random(20)
    insults = ["idiot", "moron", "scum", "pathetic", "vermin", "loser"]
    texts = [generate_text(rng, 60) for _ in range(400)]
    texts += [
        f"{generate_text(rng, 60)} {' zorgles '.join(rng.sample(insults, 2))}"
        for _ in range(80)
    ]
    model = fit_toxicity(make_documents_df(spark, texts), make_labels_df(spark, []))
    unseen_text = generate_text(rng, 60)
    clean_score, jargon_score = scores(model, unseen_text, f"{unseen_text} zorgles")
    assert clean_score < 0.1 and jargon_score > 0.5


@pytest.fixture(scope="module")
def anchored(spark):
    """Fit a model on a synthetic language's toxic terms, with duplicate, null and orphan labels."""
    rng = Random(21)
    texts = [
        generate_text(rng, 80) + f" vrax{generate_text(rng, 1)}" * 3 * (n % 6 == 0)
        for n in range(360)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(150)] * 2 + [
        (200, None),
        (9999, 1),
        (None, 1),
    ]
    df = add_extra_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        "label",
        "ballot",
        "target",
    )
    return fit_toxicity(df.union(df), make_labels_df(spark, labels), max_sample=300)


def test_learns_voters_for_new_language_from_labels(anchored):
    assert ("vrax*",) in [getattr(voter, "terms", None) for voter in anchored.voters]
    long_text = generate_text(Random(22), 400_000)
    clean_score, toxic_suffix_score = scores(
        anchored, long_text, long_text + " vraxen" * 5000
    )
    assert clean_score < 0.1 and toxic_suffix_score > 0.9


def test_scores_edge_case_and_duplicate_rows_by_text_only(spark, anchored):
    df = add_extra_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "vraxo vraxi"]), "score"
    )
    df = df.union(df)
    flags_df = score_toxicity(df, anchored).selectExpr("doc_id", "score >= 0.5")
    assert_rows_equal(
        flags_df,
        [(n, n == len(EDGE_CASE_TEXTS)) for n in range(len(EDGE_CASE_TEXTS) + 1)] * 2,
    )
    filtered_df = drop_toxic(df, anchored).select("doc_id", "text", "score")
    assert_rows_equal(
        filtered_df, [(*row, "clutter") for row in enumerate(EDGE_CASE_TEXTS)] * 2
    )


def generate_rare_words(rng, n_words):
    return ["".join(rng.choices("bcdfghjkpqwxyz", k=9)) for _ in range(n_words)]


@pytest.mark.parametrize("n_changes", [0, 10])
def test_heavily_duplicated_toxic_text_does_not_mask_other_abuse(spark, n_changes):
    rng = Random(23)
    benign_words = generate_rare_words(rng, 500)
    template_words = [*benign_words * 3, *["idiot", "moron"] * 15]

    def make_near_duplicate():
        changed_indices = set(rng.sample(range(len(template_words)), n_changes))
        return " ".join(
            generate_text(rng, 1) if i in changed_indices else word
            for i, word in enumerate(template_words)
        )

    def make_toxic_text(n):
        return (
            generate_text(rng, 80) + f" {['vrax', 'zorg', 'gluk', 'pfuj'][n % 4]}" * 3
        )

    toxic_texts = [
        *(make_near_duplicate() for _ in range(200)),
        *map(make_toxic_text, range(40)),
    ]
    texts = [*toxic_texts, *(generate_text(rng, 80) for _ in range(360))]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(make_documents_df(spark, texts), make_labels_df(spark, labels))
    assert (
        sum(score >= 0.5 for score in scores(model, *map(make_toxic_text, range(40))))
        == 40
    )
    assert scores(model, make_near_duplicate())[0] >= 0.5
    assert (
        max(
            scores(
                model, *(f"{generate_text(rng, 80)} {word}" for word in benign_words)
            )
        )
        < 0.1
    )


def test_training_examples_include_all_predictive_terms_of_large_vocabulary(spark):
    words = generate_rare_words(Random(24), 35_000)
    texts = [[] for _ in range(270)]
    for word, pair in zip(words, combinations(texts, 2)):
        for text in pair:
            text.append(word)
    rows = [*((" ".join(text), 1.0) for text in texts), ("harmless", 0.0)]
    examples = collect_examples(
        make_dataframe(spark, "text string, target double", rows)
    )
    assert {f"{word}*" for word in words} <= set(examples.terms)


def test_detects_toxicity_in_every_language_at_one_percent_prevalence(spark):
    rng = Random(25)
    stems = {"de": "vrax", "fr": "zorg", "es": "gluk"}

    def make_text(stem, n_occurrences):
        return " ".join(
            [
                generate_text(rng, 80),
                *(stem + suffix for suffix in generate_rare_words(rng, n_occurrences)),
            ]
        )

    toxic_texts = [make_text(stem, 4) for stem in stems.values() for _ in range(12)]
    benign_texts = [make_text(stem, 1) for stem in stems.values() for _ in range(40)]
    texts = [
        *toxic_texts,
        *benign_texts,
        *(generate_text(rng, 80) for _ in range(3444)),
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(make_documents_df(spark, texts), make_labels_df(spark, labels))

    def count_flagged(stem, n_occurrences):
        unseen_texts = [make_text(stem, n_occurrences) for _ in range(20)]
        return sum(score >= 0.5 for score in scores(model, *unseen_texts))

    assert {
        lang: count_flagged(stem, 4) for lang, stem in stems.items()
    } == dict.fromkeys(stems, 20)
    assert not any(
        count_flagged(stem, n_occurrences)
        for stem in stems.values()
        for n_occurrences in (0, 1)
    )


def test_model_fit_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]))
    assert scores(model, "idiot", None) == pytest.approx([0.1, 0.1])
    assert_rows_equal(score_toxicity(make_documents_df(spark, []), model), [])


def test_high_precision_and_recall_on_held_out_documents(spark, fleet_dir):
    large_data_dir = fleet_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(large_data_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    train_ids_df = queries.training_labels(spark, large_data_dir).select("doc_id")
    assert_rows_equal(train_ids_df, zip(set(labels) - held_out_ids))

    result = to_tuples(queries.toxicity_scores(spark, large_data_dir).where("held_out"))
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, _, _, predicted in result
        if doc_id in labels
    ]
    assert len(pairs) == len(held_out_ids)
    true_positives = pairs.count((1, 1))
    # Allow for false negatives: some texts labeled toxic are junk with no abusive words left.
    assert (
        pairs.count((1, 0)) <= 0.1 * true_positives
        and pairs.count((0, 1)) <= 0.05 * true_positives
    )
