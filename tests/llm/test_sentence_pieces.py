"""Tests for the max-plus scan against the SentencePiece library, for BPE and unigram models."""

from collections import Counter
from functools import reduce
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lotpulse.llm import max_plus, queries
from lotpulse.llm.sentence_pieces import decode_pieces, encode_pieces
from lotpulse.session import temporary_settings
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    add_extra_columns,
)


def make_edge_case_texts():
    """Build repetitions whose segmentation depends on start offset, plus spaced and unspaced text."""
    rng = Random(7)
    repetitions = [
        unit * n for unit in (" ", "-", "ab", "😀", "\n") for n in (63, 130, 201)
    ]
    random_texts = ["".join(rng.choices("aeinst  =𝒳", k=300)) for _ in range(10)]
    return [
        *repetitions,
        *random_texts,
        generate_text(rng, 300),
        generate_text(rng, 300).replace(" ", ""),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def unigram_model(piece_model, tmp_path_factory):
    """Return the path of a unigram model with the public vocabulary and random log-probabilities."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(piece_model).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = Random(8)
    for piece in model.pieces:
        piece.score = -rng.randint(256, 1024) / 64 if piece.type == piece.NORMAL else 0
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("chunk_chars", [1, 45, 32_768])
def test_matches_sentencepiece_and_round_trips_for_any_chunk_size(
    spark, piece_model, chunk_chars
):
    texts = make_edge_case_texts()
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    encoded_df = encode_pieces(
        make_documents_df(spark, texts), piece_model, chunk_chars
    )
    expected = [
        (i, tokenizer.encode(text or ""), True, text or "")
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(decode_pieces(encoded_df, piece_model), expected)


def test_unigram_model_yields_maximum_likelihood_segmentation(spark, unigram_model):
    texts = make_edge_case_texts()
    tokenizer = SentencePieceProcessor(model_file=unigram_model)
    encoded_rows = to_tuples(
        encode_pieces(make_documents_df(spark, texts), unigram_model, chunk_chars=37)
    )
    assert len(encoded_rows) == len(texts)
    for doc_id, ids, round_trip in encoded_rows:
        reference_ids = tokenizer.encode(texts[doc_id] or "")
        assert round_trip and sum(map(tokenizer.get_score, ids)) == sum(
            map(tokenizer.get_score, reference_ids)
        )


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_max_plus_tree_reduction_finds_best_state_path(n_chunks):
    rng = np.random.default_rng(n_chunks)
    state_counts = [1, *rng.integers(1, 4, n_chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states):
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    best_path = max(product(*map(range, state_counts)), key=score_path)
    assert max_plus.find_best_state_path(matrices) == list(best_path)
    left_fold = reduce(lambda left, right: max_plus.product(left, right)[0], matrices)
    assert left_fold.item() == pytest.approx(score_path(best_path))


def test_encodes_long_texts_and_duplicate_rows(spark, piece_model):
    text = generate_text(Random(9), 50_000)
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    df = add_extra_columns(
        make_documents_df(spark, [text, text, "a▁b"]), "digest", "chunk", "piece_ids"
    )
    ids = tokenizer.encode(text)
    expected = [(0, ids, True), (1, ids, True), (2, tokenizer.encode("a b"), False)]
    assert_rows_equal(encode_pieces(df.union(df), piece_model), expected * 2)
    assert_rows_equal(encode_pieces(make_documents_df(spark, []), piece_model), [])


def test_duplicate_long_texts_do_not_skew_partitions(spark, piece_model):
    df = make_documents_df(
        spark, [{"doc_id": 7, "text": generate_text(Random(26), 50)}] * 2000
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, no_broadcast_or_aqe):
        encoded_df = encode_pieces(df, piece_model, chunk_chars=100)
        partition_sizes = Counter(
            to_tuples(encoded_df.select(F.spark_partition_id(), "round_trip"))
        )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 600
    assert all(round_trip for _, round_trip in partition_sizes)


def test_invalid_ids_decode_to_null(spark, piece_model):
    cases = [
        (None, None),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, None], None),
        ([32_000], None),
    ]
    df = make_dataframe(
        spark, "n int, piece_ids array<int>", enumerate(ids for ids, _ in cases)
    )
    decoded_df = decode_pieces(add_extra_columns(df, "text"), piece_model)
    assert_rows_equal(
        decoded_df.select("n", "text"), enumerate(text for _, text in cases)
    )


def test_query_encodes_all_documents(spark, fleet_dir, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    rows = read_stored_rows(fleet_dir, "documents")
    ids_by_doc = {row["doc_id"]: tokenizer.encode(row["text"]) for row in rows}
    expected = [(doc_id, ids, True, len(ids)) for doc_id, ids in ids_by_doc.items()]
    assert_rows_equal(queries.document_pieces(spark, fleet_dir), expected)
