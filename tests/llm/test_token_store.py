"""Tests for the token store's file layout, index and lossless round trip."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from lotpulse.llm import queries, token_store
from lotpulse.llm.perfect_hash import PerfectHash
from lotpulse.llm.token_store import TokenStore, write_token_store
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    add_extra_columns,
)


def build_expected_token_rows(texts_by_id, tokenizer_path, end_id=1):
    """Yield (doc_id, start offset, token count, token ids packed as uint32) per document."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(texts_by_id.items()):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.fixture(scope="module")
def texts_by_id():
    rng = Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 9) for _ in range(300)),
    ]
    return dict(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 400)], texts)
    )


@pytest.fixture(scope="module")
def corpus(spark, texts_by_id):
    return make_documents_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts_by_id.items()],
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys) * 7 - 100
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert len(serialized) <= n_keys / 2 + 200


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_key_lookup_returns_stored_tokens(
    spark, corpus, texts_by_id, word_tokenizer, tmp_path, end_id, id_type
):
    write_token_store(
        corpus, str(tmp_path), word_tokenizer, end_id, shards=5, keys_per_index=70
    )
    store = TokenStore(str(tmp_path))
    expected = list(build_expected_token_rows(texts_by_id, word_tokenizer, end_id))
    assert (len(store.manifest["shards"]), len(store.manifest["indexes"])) == (5, 5)

    payload = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*.ids")))
    expected_ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    assert np.array_equal(np.frombuffer(payload, id_type), expected_ids)

    assert all(store.get(row[0]).astype("<u4").tobytes() == row[3] for row in expected)
    assert all(store.get(missing_key) is None for missing_key in range(300))
    keys_df = make_dataframe(
        spark,
        "doc_id bigint",
        [(key,) for key in [*texts_by_id, *range(300), None] * 2],
    )
    assert_rows_equal(store.fetch(keys_df), expected)


def test_deduplicates_by_doc_id_and_drops_null_ids(spark, word_tokenizer, tmp_path):
    rows = [(4, "b"), (4, "a"), (4, "a"), (None, "lost"), (2, None)]
    df = add_extra_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows),
        "shard",
        "part",
        "file",
    )
    store = write_token_store(df, tmp_path.as_uri(), word_tokenizer, 1)
    assert_rows_equal(
        store.fetch(df), build_expected_token_rows({2: "", 4: "a"}, word_tokenizer)
    )


def test_overwrite_with_empty_input_leaves_store_empty(
    corpus, word_tokenizer, tmp_path
):
    write_token_store(corpus, str(tmp_path), word_tokenizer, 1)
    store = write_token_store(corpus.limit(0), str(tmp_path), word_tokenizer, 1)
    assert store.get(2**63 - 1) is None
    assert_rows_equal(store.fetch(corpus), [])


def test_write_tolerates_task_retries(
    corpus, texts_by_id, word_tokenizer, tmp_path, monkeypatch
):
    write_shard = token_store._write_shard

    def fail_first_attempt(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(token_store, "_write_shard", fail_first_attempt)
    store = write_token_store(corpus, str(tmp_path), word_tokenizer, 1, shards=2)
    assert len(list(tmp_path.glob("*.ids"))) == 4
    assert_rows_equal(
        store.fetch(corpus), build_expected_token_rows(texts_by_id, word_tokenizer)
    )


def test_query_reads_back_all_documents(spark, fleet_dir, word_tokenizer):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(fleet_dir, "documents")
    }
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_token_rows(texts, word_tokenizer)
    ]
    assert_rows_equal(queries.stored_tokens(spark, fleet_dir), expected)
