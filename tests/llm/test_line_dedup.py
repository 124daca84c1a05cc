"""Tests for sliding-window line deduplication against a single-pass reference implementation."""

from random import Random

from lotpulse.llm import queries
from lotpulse.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_matches_statement,
    make_documents_df,
    add_extra_columns,
)


def reference_line_dedup(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and "".join(window).strip(" \t\v\f\r"):
                removed_indices.update(range(start, start + 3))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(removed_indices)


def run_line_dedup(df):
    return remove_repeated_lines(df).select("doc_id", "text", "n_removed_lines")


def test_matches_reference_on_random_lines(spark):
    rng = Random(1)
    lines = ["a", "b", "ab", "", " ", "c\r", "é", "d"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert_rows_equal(
        run_line_dedup(make_documents_df(spark, texts).repartition(5)),
        reference_line_dedup(texts),
    )


def test_merges_overlapping_windows_and_keeps_two_line_repeats(spark):
    df = make_documents_df(
        spark, ["a\nb\nc\nd\nx\ny\nz", "a\nb\nc\nd\nnew\nx\ny\nz\na\nb"]
    )
    result = (
        remove_repeated_lines(df).where("doc_id = 1").select("text", "removed_spans")
    )
    assert_rows_equal(
        result, [("new\na\nb", [{"start": 0, "end": 4}, {"start": 5, "end": 8}])]
    )


def test_removes_only_duplicate_suffix_from_long_text(spark):
    lines = [f"line {i}" for i in range(60_000)]
    text = "\n".join(lines)
    assert_rows_equal(
        run_line_dedup(make_documents_df(spark, ["\n".join(lines + lines[:9])])),
        [(0, text, 9)],
    )


def test_treats_duplicate_rows_as_one_document_and_preserves_extra_columns(spark):
    df = add_extra_columns(
        make_documents_df(spark, ["a\nb\nc"] * 2), "row", "lines", "firsts", "version"
    )
    result = remove_repeated_lines(
        add_extra_columns(df.union(df), "n_removed_lines", "a.b")
    )
    expected = [
        (0, "a\nb\nc", 0, "clutter", "clutter"),
        (1, "", 3, "clutter", "clutter"),
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "n_removed_lines", "row", "`a.b`"), expected * 2
    )


def test_null_doc_id_is_ordered_last(spark):
    df = make_documents_df(
        spark, [{"doc_id": None, "text": "a\nb\nc\nx\ny\nz"}, "a\nb\nc"]
    )
    assert_rows_equal(run_line_dedup(df), [(None, "x\ny\nz", 3), (1, "a\nb\nc", 0)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(run_line_dedup(make_documents_df(spark, [])), [])


def test_query_has_native_plan_and_matches_reference_sql(spark, fleet_dir, capsys):
    result = queries.deduplicated_lines(spark, fleet_dir)
    assert_native_plan(result, capsys, shuffles=3)
    assert_matches_statement(result, fleet_dir, "deduplicated_lines")
