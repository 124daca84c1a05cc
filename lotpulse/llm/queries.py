"""Predefined queries that run each text operator on a full table with its standard settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.corpus import read_table
from lotpulse.llm.fertility import evaluate_fertility
from lotpulse.llm.jaccard_join import jaccard_join
from lotpulse.llm.line_dedup import remove_repeated_lines
from lotpulse.llm.max_score import quantize_vector, top_k_search
from lotpulse.llm.mixing import mix_sources
from lotpulse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from lotpulse.llm.sentence_pieces import encode_pieces
from lotpulse.llm.token_store import write_token_store
from lotpulse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from lotpulse.llm.vocabulary import tokenizer_path
from lotpulse.session import new_workspace_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_SQL_FOLDER = Path(__file__).parent / "sql"


def document_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's word counts, fertility under two tokenizers, and keep flag."""
    filenames = {"piece": PIECE_MODEL, "word": WORD_TOKENIZER}
    paths = {
        name: tokenizer_path(filename, tokenizer_dir)
        for name, filename in filenames.items()
    }
    return evaluate_fertility(read_table(spark, data_dir, "documents"), paths)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("impacts")
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(queries, vectors, k=5, skip_own_id=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), width=5, percent=75)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to a token store, then look up each document in its index."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store = write_token_store(
        documents, new_workspace_path(spark, "tokens"), tokenizer, EOS_TOKEN_ID
    )
    fetched = store.fetch(documents)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, piece count, and round-trip check result."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model_path)
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already appeared earlier in the corpus."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_lines(documents.select("doc_id", "text"))
    spans = F.transform(
        "removed_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return cleaned.withColumn("removed_spans", F.array_join(spans, ","))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out for model evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def load_sql(name: str) -> str:
    """Load the DuckDB SQL for the named query. It expects views named after the tables."""
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
