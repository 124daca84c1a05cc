"""A sparse linear text classifier over term features, trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import (
    RaggedArray,
    split_batches,
    to_string_list,
    slice_by_text_size,
)
from lotpulse.llm.label_model import logistic
from lotpulse.llm.terms import find_terms

Batches = Iterator[pa.RecordBatch]

# A term is predictive if it occurs in at least two positive texts and positives account for at
# least this fraction of its density.
MIN_PRECISION = 0.7

# Maximum ratio of total negative to total positive weight. However rare positives are, terms are
# then selected and weighted by their mean density in each class.
MAX_IMBALANCE = 8

# Minimum coverage gain, in texts, to add a term to a lexicon. No single text can reach it alone.
MIN_GAIN = 1.5

# L1 drops spurious terms; L2 spreads weight across co-occurring terms.
_L1_PENALTY, _L2_PENALTY = 0.3, 0.1
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingExamples:
    """Per-text `targets` in [0, 1], plus each term's text indices (`texts`) and `densities`."""

    terms: list[str]
    texts: RaggedArray
    densities: RaggedArray
    targets: np.ndarray


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression with two `weights` per term: one for presence and one for density."""

    weights: dict[str, tuple[float, float]]
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Return the probability of label 1. Null and empty texts score as having no known terms."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return self.scores(texts)

        return score(text)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text in an in-memory Arrow array."""
        presence_weights, density_weights = np.reshape(
            list(self.weights.values()), (-1, 2)
        ).T
        logits = np.full(len(texts), self.intercept)
        for row_slice in slice_by_text_size(texts):
            matches = find_terms(texts[row_slice], list(self.weights))
            terms = matches.terms
            contributions = (
                presence_weights[terms.values]
                + density_weights[terms.values] * matches.densities
            )
            logits[row_slice] += np.bincount(terms.rows, contributions, len(terms))
        return pa.array(logistic(logits))


def collect_examples(
    sample: DataFrame, lexicon: Sequence[str] = ()
) -> TrainingExamples:
    """Collect features for `lexicon` and all predictive terms from a bounded sample.

    `sample` has `text` and `target` columns. Terms are counted in Spark, so texts never reach the
    driver. Predictive terms are ranked strongest first. Among those with identical occurrences,
    such as a word and its prefix, only the longest is kept.
    """
    positive_stats = _aggregate_term_stats(sample.where(F.col("target") >= 0.5), None)
    candidates = to_string_list(
        positive_stats.where(F.col("texts") > 1).select("term").toArrow()["term"]
    )
    negative_weight = _negative_class_weight(
        np.asarray(sample.select("target").toArrow()["target"])
    )
    positive = F.col("positive")
    total = positive + negative_weight * (F.col("total") - positive)
    predictive_stats = _aggregate_term_stats(sample, candidates).where(
        positive >= MIN_PRECISION * total
    )
    terms = list(
        dict.fromkeys(
            [*lexicon, *_rank_terms(predictive_stats, positive * positive / total)]
        )
    )

    schema = "terms array<int>, densities array<float>, target double"
    features = sample.mapInArrow(
        partial(_extract_term_features, terms), schema
    ).toArrow()
    term_ids = RaggedArray.of_arrow(features["terms"])
    densities = RaggedArray.of_arrow(features["densities"])
    text_ids = RaggedArray.grouped(term_ids.values, term_ids.rows, len(terms))
    densities = RaggedArray.grouped(term_ids.values, densities.values, len(terms))
    first_by_signature = {}
    for term_id, columns in enumerate(zip(text_ids, densities)):
        first_by_signature.setdefault(
            b"".join(column.tobytes() for column in columns), term_id
        )
    selected = np.union1d(
        np.arange(len(set(lexicon))), np.fromiter(first_by_signature.values(), int)
    )
    targets = np.asarray(features["target"])
    return TrainingExamples(
        [terms[idx] for idx in selected],
        text_ids.take(selected),
        densities.take(selected),
        targets,
    )


def select_covering_terms(examples: TrainingExamples) -> list[str]:
    """Greedily select a small set of terms that is dense in positive texts but not in negatives.

    A text is covered once the selected terms reach a total density of 1 in it. This excludes terms
    that a few positives share by chance or because they are duplicates.
    """
    term_ids = examples.texts.rows
    text_ids = examples.texts.values
    densities = examples.densities.values
    negative_densities = np.bincount(
        term_ids, (1 - examples.targets[text_ids]) * densities
    )
    costs = _negative_class_weight(examples.targets) * negative_densities
    uncovered = np.ones(len(examples.targets))
    selected = []
    while True:
        coverage = examples.targets[text_ids] * np.clip(
            uncovered[text_ids], 0, densities
        )
        gains = np.bincount(term_ids, coverage) - costs
        if gains.max(initial=0) < MIN_GAIN:
            return selected
        best = gains.argmax()
        selected.append(examples.terms[best])
        uncovered[examples.texts[best]] -= examples.densities[best]
        costs[best] = np.inf


def fit_classifier(examples: TrainingExamples) -> TermClassifier:
    """Minimize the regularized cross-entropy loss by coordinate descent until convergence.

    Weights are constrained to be non-negative, so no term contributes negatively to a score.
    """
    targets = examples.targets
    n_terms = len(examples.terms)
    text_ids = examples.texts.take(np.tile(np.arange(n_terms), 2))
    densities = examples.densities.values
    feature_values = RaggedArray(
        np.concatenate([np.ones(len(densities)), densities]), text_ids.offsets
    )
    weights = np.zeros(len(text_ids))
    feature_ids = text_ids.rows
    sample_weights = targets + _negative_class_weight(targets) * (1 - targets)
    intercept = np.log((targets.sum() + 0.1) / ((sample_weights - targets).sum() + 0.9))
    logits = np.full(len(targets), intercept)

    def compute_step(
        rows: np.ndarray | slice, x: np.ndarray | float, gradient: float, hessian: float
    ) -> float:
        """Compute a Newton step, damped so that it never increases the loss."""
        probs = logistic(logits[rows])
        gradient += np.sum(x * (sample_weights[rows] * probs - targets[rows]))
        hessian += np.sum(x * x * sample_weights[rows] * probs * (1 - probs))
        return -np.sign(gradient) * np.log1p(abs(gradient) / hessian)

    max_step = np.inf
    while max_step > _TOLERANCE:
        # One pseudo-observation with target 0.1 keeps the intercept finite.
        base_prob = logistic(intercept)
        step = compute_step(
            slice(None), 1.0, base_prob - 0.1, base_prob * (1 - base_prob)
        )
        intercept, logits, max_step = intercept + step, logits + step, abs(step)
        residuals = (targets - sample_weights * logistic(logits))[text_ids.values]
        neg_gradients = np.bincount(
            feature_ids, residuals * feature_values.values, len(weights)
        )
        for idx in np.flatnonzero((weights > 0) | (neg_gradients > _L1_PENALTY)):
            penalty_gradient = _L1_PENALTY + _L2_PENALTY * weights[idx]
            step = max(
                compute_step(
                    text_ids[idx], feature_values[idx], penalty_gradient, _L2_PENALTY
                ),
                -weights[idx],
            )
            weights[idx] += step
            logits[text_ids[idx]] += step * feature_values[idx]
            max_step = max(max_step, abs(step))
    term_weights = zip(
        examples.terms, zip(weights[:n_terms].tolist(), weights[n_terms:].tolist())
    )
    return TermClassifier(
        {term: pair for term, pair in term_weights if any(pair)}, float(intercept)
    )


def _negative_class_weight(targets: np.ndarray) -> float:
    """Return the negative class weight, at most 1, that caps class imbalance at `MAX_IMBALANCE`."""
    return float(min(MAX_IMBALANCE * targets.sum() / max((1 - targets).sum(), 1), 1))


def _aggregate_term_stats(sample: DataFrame, wanted: Sequence[str] | None) -> DataFrame:
    """Aggregate document frequency (`texts`) and `total` and `positive` density per `term`."""
    schema = "term string, texts bigint, total double, positive double"
    counts = sample.mapInArrow(partial(_count_terms, wanted), schema)
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _rank_terms(term_stats: DataFrame, strength: Column) -> list[str]:
    terms = term_stats.select("term", F.round(strength, 6), F.length("term"))
    sort_keys = [
        ("strength", "descending"),
        ("length", "descending"),
        ("term", "ascending"),
    ]
    return to_string_list(
        terms.toDF("term", "strength", "length").toArrow().sort_by(sort_keys)["term"]
    )


def _count_terms(wanted: Sequence[str] | None, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        matches = find_terms(batch["text"], wanted)
        term_ids = matches.terms.values
        n_terms = len(matches.vocabulary)
        targets = np.asarray(batch["target"])[matches.terms.rows]
        counts = {
            "term": matches.vocabulary,
            "texts": np.bincount(term_ids, minlength=n_terms),
            "total": np.bincount(term_ids, matches.densities, n_terms).astype(float),
            "positive": np.bincount(
                term_ids, targets * matches.densities, n_terms
            ).astype(float),
        }
        yield pa.record_batch(counts).filter(pa.array(counts["texts"] > 0))


def _extract_term_features(wanted: Sequence[str], batches: Batches) -> Batches:
    for batch in split_batches(batches):
        matches = find_terms(batch["text"], wanted)
        offsets = matches.terms.offsets
        yield pa.record_batch(
            {
                "terms": RaggedArray(
                    matches.terms.values.astype(np.int32), offsets
                ).to_arrow(),
                "densities": RaggedArray(
                    matches.densities.astype(np.float32), offsets
                ).to_arrow(),
                "target": batch["target"],
            }
        )
