"""Test word counts and fertility against plain Python, and quality bounds on synthetic junk text."""

import math
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from lotpulse.llm import queries
from lotpulse.llm.fertility import compute_fertility_metrics, evaluate_fertility
from lotpulse.llm.word_counts import COUNT_COLUMNS
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    add_extra_columns,
    split_words,
)

LATIN_TO_CYRILLIC = str.maketrans("aneiortlms", "анеиортлмс")


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_repeated_lines,
        n_repeated_words,
        base_failed,
    )


def test_counts_match_python_reference_on_edge_case_long_and_duplicate_rows(
    spark, piece_model
):
    rng = Random(11)
    fragments = ["a", "b", "A", "é#", "<", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 400_000), "x y z", "x y z"]
    docs_df = add_extra_columns(
        make_documents_df(spark, texts), "n_words", "script", "kept", "group", "usual"
    )
    result_df = evaluate_fertility(docs_df.union(docs_df), {"piece": piece_model})
    expected = [
        (doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected * 2
    )
    assert result_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_metrics_match_reference_tokenizer(spark, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)

    def compute_expected_metrics(text):
        ids = tokenizer.encode(text)
        n_fallback = sum(
            tokenizer.is_byte(token) and tokenizer.id_to_piece(token) != "<0x0A>"
            for token in ids
        )
        windows = (
            [ids] if len(ids) <= 128 else [ids[: len(ids) // 2], ids[len(ids) // 2 :]]
        )
        entropy_bits = sum(
            n * math.log2(len(w) / n) for w in windows for n in Counter(w).values()
        )
        max_entropy_bits = sum(len(w) * math.log2(len(w)) for w in windows)
        return (
            len("".join(split_words(text))) / len(ids),
            n_fallback / len(ids),
            entropy_bits / max_entropy_bits,
        )

    texts = {generate_text(Random(12), 70): "Latin", "да да\nнет 𝒳": "Cyrillic"}
    texts |= {"漢字": "Han", "12 3": "Other"}
    metrics_df = compute_fertility_metrics(
        make_documents_df(spark, [*texts, None]), {"piece": piece_model}
    )
    expected = [
        (i, script, *compute_expected_metrics(text))
        for i, (text, script) in enumerate(texts.items())
    ]
    assert_rows_equal(
        metrics_df.drop("lang", *COUNT_COLUMNS),
        [*expected, (4, "Other", None, None, None)],
    )


def test_uses_language_bounds_with_fallback_to_script_bounds(spark, piece_model):
    rng = Random(13)
    english_words = "people of this country would never believe that their government was working".split()

    def generate_transformed_text(transform):
        return " ".join(map(transform, generate_text(rng, 200).split()))

    def generate_english_text():
        return " ".join(rng.choices(english_words, k=100))

    rows = [generate_text(rng, 200) for _ in range(40)]
    rows += [{"text": generate_english_text(), "lang": None} for _ in range(25)]
    rows += [
        {"text": generate_text(rng, 200).translate(LATIN_TO_CYRILLIC)},
        {"text": rows[0], "lang": "rare"},
    ]
    corrupted_text = rows[1].replace("an ", "an𝒳 ").replace("on ", "on𝒳 ")
    junk_cases = [
        ("chars_per_token", {"text": generate_english_text()}),
        (
            "chars_per_token",
            {"text": generate_transformed_text(lambda _: rng.randbytes(5).hex())},
        ),
        ("fallback_share", {"text": corrupted_text, "lang": "rare"}),
        (
            "token_entropy",
            {"text": generate_transformed_text(lambda word: f"{word} ### |")},
        ),
    ]
    docs_df = make_documents_df(spark, [*rows, *(row for _, row in junk_cases)])
    result_df = evaluate_fertility(docs_df, {"piece": piece_model})
    reasons = dict(to_tuples(result_df.where("NOT kept").select("doc_id", "reasons")))
    assert sorted(reasons) == list(range(len(rows), len(rows) + len(junk_cases)))
    assert all(
        metric in reasons[doc_id]
        for doc_id, (metric, _) in enumerate(junk_cases, len(rows))
    )


@pytest.mark.parametrize("n_changes", [0, 4])
def test_rejects_junk_when_its_duplicates_are_a_third_of_the_rows(
    spark, piece_model, n_changes
):
    rng = Random(14)

    # The junk text is synthetic.
    def generate_noise():
        return [rng.randbytes(5).hex() for _ in range(200)]

    def make_near_duplicate(words):
        changed_indices = rng.sample(range(len(words)), n_changes)
        replacements = generate_noise()
        return " ".join(
            replacements[i] if i in changed_indices else word
            for i, word in enumerate(words)
        )

    clean_texts = [generate_text(rng, 200) for _ in range(120)]
    junk_texts = [
        *map(make_near_duplicate, [generate_noise()] * 60),
        " ".join(generate_noise()),
    ]
    result_df = evaluate_fertility(
        make_documents_df(spark, [*clean_texts, *junk_texts]), {"piece": piece_model}
    )
    kept_by_id = dict(to_tuples(result_df.select("doc_id", "kept")))
    assert (
        sum(kept_by_id[doc_id] for doc_id, _ in enumerate(junk_texts, len(clean_texts)))
        == 0
    )
    assert all(kept_by_id[doc_id] for doc_id in range(len(clean_texts)))


def test_uses_fixed_script_bounds_when_too_few_texts_for_quartiles(spark, piece_model):
    rng = Random(15)
    latin_to_telugu = str.maketrans("aneiortlms", "అనఎఇఒరతలమస")
    clean_texts = [
        generate_text(rng, 200),
        generate_text(rng, 200).translate(LATIN_TO_CYRILLIC),
    ]
    clean_texts += [f"{generate_text(rng, 200).translate(latin_to_telugu)} Linux"]
    # The junk text is synthetic.
    junk_by_metric = {
        "chars_per_token": " ".join(rng.randbytes(5).hex() for _ in range(200)),
        "fallback_share": clean_texts[0].replace(" ", "𝒳 "),
        "token_entropy": " ".join(
            f"{'ъ' * 30}{word}" for word in clean_texts[1].split()
        ),
    }
    result_df = evaluate_fertility(
        make_documents_df(spark, [*clean_texts, *junk_by_metric.values()]),
        {"piece": piece_model},
    )
    reasons = dict(to_tuples(result_df.where("NOT kept").select("doc_id", "reasons")))
    assert sorted(reasons) == [3, 4, 5]
    assert all(
        metric in reasons[doc_id]
        for doc_id, metric in enumerate(junk_by_metric, len(clean_texts))
    )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert_rows_equal(
        evaluate_fertility(make_documents_df(spark, []), {"piece": piece_model}), []
    )


def test_quality_query_keeps_good_documents_and_rejects_most_bad_ones(spark, fleet_dir):
    result = queries.document_quality(spark, fleet_dir).toArrow()
    rows = read_stored_rows(fleet_dir, "documents")
    expected = [(row["doc_id"], *compute_text_stats(row["text"])) for row in rows]
    assert_rows_equal(
        result.select(["doc_id", *COUNT_COLUMNS, "base_failed"]), expected
    )

    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_stored_rows(fleet_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    bad_kept, good_kept = (
        [kept_by_id[x["doc_id"]] for x in labels if x["quality"] == q] for q in (0, 1)
    )
    assert sum(good_kept) == pytest.approx(len(good_kept), rel=0.01) and sum(
        bad_kept
    ) <= 0.2 * len(bad_kept)
