"""Helpers for building synthetic test documents and checking query results and plans."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.corpus import SCHEMAS
from lotpulse.llm.queries import load_sql
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples

_SYLLABLES = "an en in on ar er or ta te ti la le li ma me mi ra re ri so".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünï 😀 e\u0301\u00a0no-break\u2028line \x00 \x1c \x85 İ ΣΑΣ",
    "\n\n\n\n",
    "漢字かな交じり文" * 20,
    "a" * 3000,
    " padded  text \r\n",
]


def generate_text(rng: Random, n_words: int) -> str:
    """Return `n_words` random synthetic words joined by spaces."""
    return " ".join(rng.choices(WORDS, k=n_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | dict | None]
) -> DataFrame:
    """Build documents from texts or partial rows, defaulting to English and zero-based ids."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    full_rows = [
        {"doc_id": i, "lang": "en", "source": "web", **row}
        for i, row in enumerate(partial_rows)
    ]
    return make_dataframe(spark, SCHEMAS["documents"], full_rows)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy string columns to test for collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("clutter") for name in names})


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet test table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_statement(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result's columns and rows match the query's reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = pa.table(connection.sql(load_sql(query_name)))
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def assert_native_plan(df: DataFrame, capsys, shuffles: int) -> None:
    """Assert the plan has no Python UDFs, nested-loop or Cartesian joins, or excess shuffles."""
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|InArrow|NestedLoop|Cartesian", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles
