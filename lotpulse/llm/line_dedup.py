"""Removal of runs of lines that were seen earlier in the corpus, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.columns import int_range, span

_DOCUMENT_KEY = ("doc_id", "version")
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Take out of `text` every line that a later occurrence of a repeated window covers.

    A window is any `window_lines` consecutive lines, not all blank. Lines end at `\\n` and are
    compared exactly. The first occurrence of a window is the one with the least `doc_id` and then
    the least position; all others are later, also those in the same document that overlap it.

    Every row is returned with its columns. Added, or replaced if present, are `n_removed_lines`
    and `removed_spans`, the merged ranges of line numbers from 0. Null, empty and shorter texts
    stay as they are; a text that loses every line becomes empty. Rows with one id and text count
    as one document, and each gets its result. Rows without an id come after all others.

    Only the first occurrence of each window is sent back to its document, which then knows all its
    other windows to be later ones. A window that every document holds thus shrinks to one row per
    task before any shuffle, and is never a join key.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    rows = documents.select(
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    lines, covered = F.col("lines"), F.col("covered")
    later = F.array_except(
        _window_starts(lines, window_lines), F.coalesce("firsts", F.array())
    )
    positions = F.transform(
        later, lambda start: F.sequence(start, start + window_lines - 1)
    )
    kept = F.transform(
        F.array_except(int_range(F.lit(0), F.size(lines)), covered),
        lambda at: lines[at],
    )
    text = F.when(F.size(covered) > 0, F.array_join(kept, "\n")).otherwise(
        F.col("row.text")
    )
    cleaned = (
        F.col("row")
        .withField("text", text)
        .withField("n_removed_lines", F.size(covered).cast("bigint"))
        .withField("removed_spans", _merge_into_spans(covered))
    )
    return (
        rows.join(
            _find_first_occurrences(rows, window_lines), list(_DOCUMENT_KEY), "left"
        )
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("covered", F.array_distinct(F.flatten(positions)))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _find_first_occurrences(rows: DataFrame, window_lines: int) -> DataFrame:
    """For each document that has any: the starts of the windows that it is the `firsts` to hold."""
    lines = F.col("lines")

    def hashed(start: Column) -> Column:
        window = F.slice(lines, start + 1, window_lines)
        # 64 bits alone would confuse some windows of a very large corpus.
        high = F.xxhash64(window)
        low = F.xxhash64(F.lit(1), window)
        return F.struct(start.alias("start"), high.alias("high"), low.alias("low"))

    return (
        rows.select(*_DOCUMENT_KEY, F.split("row.text", "\n").alias("lines"))
        .select(
            *_DOCUMENT_KEY,
            F.inline(F.transform(_window_starts(lines, window_lines), hashed)),
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )


def _window_starts(lines: Column, window_lines: int) -> Column:
    def has_content(start: Column) -> Column:
        return F.exists(F.slice(lines, start + 1, window_lines), _is_non_blank)

    return F.filter(int_range(F.lit(0), F.size(lines) - window_lines + 1), has_content)


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) != ""


def _merge_into_spans(positions: Column) -> Column:
    """Ascending positions as the fewest spans."""
    following = F.transform(positions, lambda at: at + 1)
    starts = F.array_except(positions, following)
    ends = F.array_except(following, positions)
    return F.zip_with(starts, ends, span)
