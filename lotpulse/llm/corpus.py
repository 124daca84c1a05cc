"""Read corpus tables from a data directory and deduplicate documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.columns import null_to_empty

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, least: Column) -> DataFrame:
    """Keep one row per non-null `doc_id`, choosing the row with the minimum value of `least`.

    Checks for duplicate ids first, to avoid shuffling full rows when the ids are already unique.
    """
    df = df.where(F.isnotnull("doc_id"))
    if df.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0:
        return df
    return (
        df.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), least).alias("one"))
        .select("one.*")
    )


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return the lexicographically smallest `text` per `doc_id`, treating null text as empty."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return deduplicate_by_id(texts, least=F.col("text"))
