"""Test that cached encoding matches the reference tokenizers' token IDs for whole texts."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotpulse.llm.arrays import RaggedArray, split_words
from lotpulse.llm.encoders import FragmentCache, JsonEncoder, SentencePieceEncoder
from lotpulse.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from lotpulse.llm.vocabulary import Vocabulary, tokenizer_path

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u0301",
    "~",
    "'s",
    "The",
    "ΣΑΣ",
    "▁",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


@cache
def both_ways(name):
    path = tokenizer_path(name)
    if name == PIECE_MODEL:
        return (
            SentencePieceEncoder(Path(path).read_bytes()),
            SentencePieceProcessor(model_file=path).encode,
        )
    tokenizer = Tokenizer.from_file(path)
    encoder = JsonEncoder(Path(path).read_bytes())
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECE_MODEL, WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150, database=None)
@given(texts=st.lists(st.none() | TEXT_STRATEGY, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, reference_encode = both_ways(name)
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in token_ids] == [
        reference_encode(text or "") for text in texts
    ]


@pytest.mark.parametrize(("max_bytes", "n_encoded"), [(10**6, 4), (0, 7)])
def test_cache_avoids_reencoding_and_returns_same_ids_when_full(max_bytes, n_encoded):
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return RaggedArray.of_lists([list(word.encode()) for word in words]).to_arrow()

    fragment_cache = FragmentCache(encode, max_bytes)
    for text in ("a bb a", "bb c", "dd a c"):
        [token_ids] = fragment_cache.ids(*split_words(pa.array([text])))
        assert bytes(token_ids.tolist()).decode() == text.replace(" ", "")
    assert len(encoded_words) == n_encoded


def test_vocabulary_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError):
        Vocabulary(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
