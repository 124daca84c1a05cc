"""Toxicity scoring with weak supervision.

Lexicon and pattern voters (labelling functions) are applied to every document, producing a bitmask
of votes called a ballot. A generative label model estimates the voters' accuracies and correlations,
and converts each ballot into a soft label. A linear classifier is trained on those labels, so it
generalizes to terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import split_batches
from lotpulse.llm.copies import deduplicate_by_sketch, compute_lsh_sketches
from lotpulse.llm.corpus import deduplicate_texts_by_id
from lotpulse.llm.label_model import UNKNOWN_LABEL, LabelModel, fit_label_model
from lotpulse.llm.term_classifier import (
    TermClassifier,
    collect_examples,
    select_covering_terms,
    fit_classifier,
)
from lotpulse.llm.voters import (
    STANDARD_VOTERS,
    LexiconVoter,
    Voter,
    cast_votes,
    get_lexicon_terms,
)
from lotpulse.plans.reuse import cache_scope, cached

Batches = Iterator[pa.RecordBatch]

THRESHOLD = 0.5

# Counts per distinct ballot are collected to the driver, so limiting the voters bounds that result.
MAX_VOTERS = 20

# Mined terms are split across this many voters. The full lexicon also gets one voter per density.
MINED_LEXICON_SPLITS = 3
MINED_DENSITIES = (0.5, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """The text `classifier`, with the `voters` and `label_model` that labelled its training data."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: TermClassifier


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    max_sample: int = 20_000,
) -> ToxicityModel:
    """Fit a model on `documents` (`doc_id`, `text`) and any number of `labels` (`doc_id`, `toxic`).

    Known labels anchor the label model and are used to mine extra lexicon voters for the languages
    and jargon of the corpus. The label model is fit on all documents. Lexicons are mined from up to
    `max_sample` labelled documents, and the classifier is trained on up to `max_sample` documents
    from the whole corpus.

    Exact and near duplicates are removed before either sample is drawn, so repeated texts get no
    extra weight. Duplicates with different labels or votes are kept as separate examples.

    Null labels, labels without a matching document and rows with a null id are ignored. Rows are
    deduplicated by id, keeping the minimum text, and count as toxic if any of their labels is. Null
    texts are treated as empty. Other columns are ignored. With no documents, the model scores every
    text 0.1.
    """
    max_base_voters = MAX_VOTERS - MINED_LEXICON_SPLITS - len(MINED_DENSITIES)
    if not 0 < len(voters) <= max_base_voters:
        raise ValueError(f"There must be 1 to {max_base_voters} voters")
    texts = deduplicate_texts_by_id(documents)
    known_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    with cache_scope() as cache:
        sketches = texts.mapInArrow(
            _sketch_batches, "doc_id bigint, sketch array<bigint>"
        )
        sketches = cache(sketches.join(known_labels, "doc_id", "left"))
        labelled = deduplicate_by_sketch(
            sketches.where(F.isnotnull("label")), "doc_id", "label"
        )
        voters = (
            *voters,
            *_mine_voters(_sample_documents(texts, labelled, max_sample)),
        )

        votes = texts.mapInArrow(
            partial(_apply_voters, voters), "doc_id bigint, ballot bigint"
        )
        ballots = cache(
            deduplicate_by_sketch(
                sketches.join(votes, "doc_id"), "doc_id", "ballot", "label"
            )
        )
        ballot_counts = (
            ballots.groupBy(
                "ballot", F.coalesce("label", F.lit(UNKNOWN_LABEL)).alias("label")
            )
            .count()
            .toArrow()
            .sort_by([("ballot", "ascending"), ("label", "ascending")])
        )
        label_model = fit_label_model(
            *map(np.asarray, ballot_counts.columns), n_voters=len(voters)
        )
        sample = _sample_documents(texts, ballots, max_sample)
        training = sample.mapInArrow(
            partial(_predict_soft_labels, label_model), "text string, target double"
        )
        examples = collect_examples(cache(training), get_lexicon_terms(voters))
    return ToxicityModel(voters, label_model, fit_classifier(examples))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column with the toxicity of each row's full `text`.

    Scores range from 0 to 1 and depend only on the text. Null and empty texts get the lowest score.
    """
    return documents.withColumn("score", model.classifier.score("text"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below `THRESHOLD`, unchanged."""
    return documents.where(model.classifier.score("text") < THRESHOLD)


def _sample_documents(texts: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows of `candidates` by `doc_id` hash, and join them to their texts."""
    sample = candidates.orderBy(F.xxhash64("doc_id")).limit(size)
    n_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism, size // 500 + 1
    )
    return texts.join(F.broadcast(sample), "doc_id").repartition(n_partitions)


def _mine_voters(labelled: DataFrame) -> list[Voter]:
    """Build lexicon voters from the terms that predict the known labels.

    Each voter requires two hits, because a single occurrence of a term may be benign.
    """
    with cached(
        labelled.select("text", F.col("label").cast("double").alias("target"))
    ) as sample:
        terms = tuple(select_covering_terms(collect_examples(sample)))
    splits = [
        (terms[i::MINED_LEXICON_SPLITS], MINED_DENSITIES[0])
        for i in range(MINED_LEXICON_SPLITS)
    ]
    lexicons = [*splits, *((terms, density) for density in MINED_DENSITIES)]
    return [
        LexiconVoter(f"mined_{i}", lexicon, min_hits=2, min_density=density)
        for i, (lexicon, density) in enumerate(lexicons)
        if lexicon
    ]


def _sketch_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "sketch": compute_lsh_sketches(batch["text"])}
        )


def _apply_voters(voters: Sequence[Voter], batches: Batches) -> Batches:
    for batch in split_batches(batches):
        ballots = cast_votes(batch["text"], voters)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ballot": ballots})


def _predict_soft_labels(label_model: LabelModel, batches: Batches) -> Batches:
    for batch in batches:
        targets = label_model.posterior(np.asarray(batch["ballot"]))
        yield pa.record_batch({"text": batch["text"], "target": targets})
