"""Tests for secret scanning against a plain regex reference. All credentials here are fake."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from lotpulse.llm import queries
from lotpulse.llm.secret_scan import ALLOW_LIST, find_secrets, max_window_entropy
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    read_stored_rows,
    add_extra_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
RANDOM_KEY = "q7Zp2LxV9mB4kTwYc8RfN3hJ"


def shaped(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(df, **options):
    rows = sorted(to_tuples(find_secrets(df, **options)), key=lambda row: row[0])
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in rows
    ]


def test_pattern_spans_match_regex_reference(spark):
    rng = Random(3)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "short", "0123abcd" * 2, "ABCDEF123456", "secret="]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    assert collect_secret_spans(make_documents_df(spark, texts), classes=()) == [
        shaped(text) for text in texts
    ]
    with_entropy = collect_secret_spans(make_documents_df(spark, texts))
    assert [
        [x for x in spans if x[0] in SECRET_PATTERNS] for spans in with_entropy
    ] == [*map(shaped, texts)]


def test_max_window_entropy_matches_reference(spark):
    def reference_max_entropy(token):
        window_counts = (
            Counter(token[i : i + 8]).values() for i in range(len(token) - 7)
        )
        return max(
            (sum(n / 8 * math.log2(8 / n) for n in w) for w in window_counts),
            default=None,
        )

    rng = Random(4)
    tokens = [
        "".join(rng.choices("aaabbcdefgh", k=rng.randint(1, 60))) for _ in range(200)
    ]
    tokens += ["a" * 8, "a" * 40, "abcdefgh"]
    tokens += [
        "a" * prefix_len + "abcdefgh" + "h" * 5000 for prefix_len in range(4087, 4098)
    ]
    df = make_dataframe(spark, "run string", [(token,) for token in tokens])
    result = df.withColumn("entropy", max_window_entropy(F.col("run"), "abcdefgh", 8))
    assert_rows_equal(
        result, [(token, reference_max_entropy(token)) for token in tokens]
    )


def test_applies_entropy_threshold_per_character_class(spark):
    texts = [
        f"😀 {RANDOM_KEY}.",
        "zzzzzzzzzzzz_3FA9C01B7E3FA9C01B7E",
        "7JRZTN6QHW6JK5AM2PXD",
        "z" * 200 + "7" + RANDOM_KEY,
        "ab12" * 10 + "Z",
    ]
    assert collect_secret_spans(make_documents_df(spark, texts), shapes=()) == [
        [("entropy_base64", 2, 26)],
        [("entropy_hex", 13, 33)],
        [("entropy_base32", 0, 20)],
        [("entropy_base64", 0, 225)],
        [],
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = Random(5)
    alphabets = ["0123456789ABCDEF", string.ascii_letters + string.digits + "+/"] * 100
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    assert sum(map(bool, collect_secret_spans(make_documents_df(spark, keys)))) >= 196


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    benign_texts = [
        "theQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/org/quickly/bewitched_v2",
        "3f2b8c1e-9d47-4a6b-b5c0-7e1d92f4a8c6",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(collect_secret_spans(make_documents_df(spark, benign_texts)))
    assert all(
        collect_secret_spans(make_documents_df(spark, benign_texts), allow_list=())
    )
    assignment_df = make_documents_df(spark, [f"token={RANDOM_KEY}"])
    assert collect_secret_spans(assignment_df, allow_list=[*ALLOW_LIST, "q7Zp"]) == [
        [("assign", 0, 30)]
    ]


def test_handles_long_texts_duplicates_extra_columns_and_empty_input(spark):
    text = "é password=hunter22 " * 20_000
    df = add_extra_columns(make_documents_df(spark, [text]), "spans", "start", "value")
    assert collect_secret_spans(df.union(df)) == [shaped(text)] * 2
    long_tokens = ["longCamelCase" * 100_000, "snake_" * 200_000, RANDOM_KEY * 2000]
    assert collect_secret_spans(make_documents_df(spark, long_tokens)) == [
        [],
        [],
        [("entropy_base64", 0, 48_000)],
    ]
    assert collect_secret_spans(make_documents_df(spark, [])) == []


def test_query_counts_and_hashes_pattern_matches_without_udfs_or_shuffle(
    spark, fleet_dir, capsys
):
    def build_expected_row(row):
        spans = shaped(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result = queries.document_secrets(spark, fleet_dir)
    assert_native_plan(result, capsys, shuffles=0)
    assert_rows_equal(
        result.drop("spans"),
        map(build_expected_row, read_stored_rows(fleet_dir, "documents")),
    )
