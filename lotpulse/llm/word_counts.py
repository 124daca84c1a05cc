"""Exact counts of words, symbols and repetition for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotpulse.llm.arrays import RaggedArray, dictionary_encode_lists, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOL_PATTERN = r"[#*$%&|<>]"
PHRASE_WORDS = 3


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text. All counts are 0 for a null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered
    by any trigram that occurs more than once in the text, including its first occurrence.
    """
    texts = texts.fill_null("")
    unique_words, words = split_words(texts)
    counts = (
        words.lengths,
        words.sums(np.asarray(pc.utf8_length(unique_words))[words.values]),
        np.asarray(pc.count_substring_regex(texts, SYMBOL_PATTERN), np.int64),
        _count_duplicate_lines(texts),
        _count_words_in_repeated_phrases(words, len(unique_words)),
    )
    return dict(zip(COUNT_COLUMNS, counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    unique_lines, lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(unique_lines))) > 0
    non_blank_lines = lines.where(has_word[lines.values])
    return non_blank_lines.lengths - non_blank_lines.distinct().lengths


def _count_words_in_repeated_phrases(words: RaggedArray, n_distinct: int) -> np.ndarray:
    starts = RaggedArray.ranges(
        words.offsets[:-1], np.maximum(words.lengths - PHRASE_WORDS + 1, 0)
    )
    ngram_ids = starts.rows
    for offset in range(PHRASE_WORDS):
        # Dictionary-encode after each word to keep ids small without risking hash collisions.
        extended_ids = ngram_ids * n_distinct + words.values[starts.values + offset]
        ngram_ids = np.asarray(
            pa.array(extended_ids).dictionary_encode().indices, np.int64
        )
    repeat_starts = starts.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[repeat_starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return words.sums(is_covered)
