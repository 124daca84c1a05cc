"""Term extraction: lowercase words and their prefix stems, written as `idio*`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotpulse.llm.arrays import RaggedArray, run_start_mask, split_words

STEM_LENGTHS = range(3, 10)

# Density is occurrences per this many words. It is also added to each text's word count as
# smoothing, so a single occurrence never reaches the maximum density.
DENSITY_WORDS = 100


@dataclass(frozen=True)
class TermOccurrences:
    """Each text's distinct `terms`, as indices into `vocabulary`, with counts and densities."""

    vocabulary: pa.Array
    terms: RaggedArray
    counts: np.ndarray
    densities: np.ndarray


def find_terms(
    texts: pa.Array, search_terms: Sequence[str] | None = None
) -> TermOccurrences:
    """Find occurrences of `search_terms`, or of all terms by default. Null texts have no terms."""
    unique_tokens, tokens = split_words(texts)
    words = pc.split_pattern_regex(pc.utf8_lower(unique_tokens), r"[^\p{L}\p{M}]+")
    token_ids, words = np.asarray(pc.list_parent_indices(words)), words.flatten().cast(
        pa.string()
    )
    if search_terms is not None:
        vocabulary = pa.array(search_terms, pa.string())
        may_match = pc.is_in(
            _stems(words, STEM_LENGTHS[0]), _stems(vocabulary, STEM_LENGTHS[0])
        )
        token_ids, words = token_ids[np.asarray(may_match)], words.filter(may_match)

    lengths = np.asarray(pc.utf8_length(words))
    stems = (_stems(words.filter(lengths >= length), length) for length in STEM_LENGTHS)
    terms = pa.concat_arrays([words.filter(lengths > 0), *stems])
    token_ids = np.concatenate(
        [token_ids[lengths >= length] for length in (1, *STEM_LENGTHS)]
    )
    if search_terms is None:
        vocabulary = terms.unique()
    term_ids = np.asarray(pc.index_in(terms, vocabulary).fill_null(-1))
    terms_by_token = RaggedArray.grouped(
        token_ids[term_ids >= 0], term_ids[term_ids >= 0], len(unique_tokens)
    )

    matched_tokens = tokens.where((terms_by_token.lengths > 0)[tokens.values])
    token_terms = terms_by_token.take(matched_tokens.values)
    text_terms = RaggedArray(
        token_terms.values, token_terms.offsets[matched_tokens.offsets]
    ).sorted()
    is_first = run_start_mask(text_terms.values, text_terms.rows)
    unique_terms = text_terms.where(is_first)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    densities = (
        counts * DENSITY_WORDS / (tokens.lengths[unique_terms.rows] + DENSITY_WORDS)
    )
    return TermOccurrences(vocabulary, unique_terms, counts, np.minimum(densities, 1.0))


def _stems(words: pa.Array, length: int) -> pa.Array:
    return pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
