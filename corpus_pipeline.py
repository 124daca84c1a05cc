"""Five-stage pipeline that turns raw documents into a shuffled, tokenized training mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All but the last return the five columns of the documents table
and ignore any others. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.sharing import evaluated_once
from lotpulse.llm.corpus import read_table
from lotpulse.llm.jaccard_join import drop_near_duplicates
from lotpulse.llm.line_dedup import remove_repeated_lines
from lotpulse.llm.mixing import mix_sources
from lotpulse.llm.queries import PIECE_MODEL, training_labels
from lotpulse.llm.sentence_pieces import encode_pieces
from lotpulse.llm.toxicity import drop_toxic, fit_toxicity
from lotpulse.llm.vocabulary import tokenizer_path
from lotpulse.session import build_session, new_workspace_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and the labels in `sf_dir`, then drop toxic documents.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences, and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .transform(evaluated_once, "text", "n_removed_lines")
        .where(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, rebalancing sources (null included). Duplicates keep their id."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, duplicates included, as SentencePiece ids. Null or empty text gets none."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("source_mix", mixed),
    ("sentence_pieces", encoded),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each as Parquet for the next.

    Each stage writes a new directory under `output_dir` (default: an application-scoped workspace).
    """
    base_dir = output_dir or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one new table per stage"
    )
    options = parser.parse_args(argv)
    run_pipeline(
        SparkSession.getActiveSession() or build_session("corpus"),
        options.data,
        options.output,
    )


if __name__ == "__main__":
    main()
