"""SentencePiece encoding and decoding, with very large documents split across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotpulse.llm import max_plus
from lotpulse.llm.arrays import (
    RaggedArray,
    split_batches,
    slice_by_size,
    to_string_list,
)
from lotpulse.llm.columns import null_to_empty
from lotpulse.llm.vocabulary import Vocabulary
from lotpulse.plans.lookups import join_salted
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_CHUNK_KEY_FIELDS = {"digest": pa.string(), "chunk": pa.int32()}
_INT_LIST_TYPE = pa.list_(pa.int32())
_CHUNKS_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS | {"text": pa.string(), "left": pa.int32(), "right": pa.int32()}
)
_MATRICES_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS
    | {
        "entries": _INT_LIST_TYPE,
        "exits": _INT_LIST_TYPE,
        "scores": pa.list_(pa.float64()),
    }
)
_BOUNDARIES_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS | {"start": pa.int32(), "end": pa.int32()}
)
_CHUNK_IDS_SCHEMA = pa.schema(_CHUNK_KEY_FIELDS | {"ids": _INT_LIST_TYPE})
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece_ids": _INT_LIST_TYPE, "round_trip": pa.bool_()}
)


def encode_pieces(
    documents: DataFrame, model_path: str, chunk_chars: int = 32_768
) -> DataFrame:
    """Encode each row's full `text`, returning `doc_id`, `piece_ids` and a `round_trip` flag.

    The ids match the SentencePiece library's for any `chunk_chars`. Texts longer than that are
    split into chunks at fixed offsets. Each chunk yields a transfer matrix between its boundary
    states, a document's matrices are combined to resolve those states, and each chunk is then
    backtracked independently (see `max_plus`). Texts that fit in one chunk skip these steps and are
    encoded without a shuffle.

    Null and empty texts have no ids. Duplicate rows are preserved; identical long texts are encoded
    once, and a salted join spreads the result across tasks. Other columns are ignored. Decoding
    restores a text unless the model normalizes it; every model treats the whitespace marker U+2581
    as a space.
    """
    vocabulary = Vocabulary(documents.sparkSession, model_path)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    # Check the byte length first: it needs no scan of the text and rules out most rows.
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    short_results = texts.where(~is_long).mapInArrow(
        partial(_encode_whole_texts, vocabulary), from_arrow_schema(_ENCODED_SCHEMA)
    )
    long_texts = texts.where(is_long).withColumn("digest", F.sha2("text", 256))
    encoded = _encode_in_chunks(
        long_texts.select("digest", "text"), vocabulary, chunk_chars
    )
    verified = _add_decoded_text(encoded, vocabulary).select(
        "digest",
        "piece_ids",
        (F.sha2("text", 256) == F.col("digest")).alias("round_trip"),
    )
    doc_digests = checkpointed(
        long_texts.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    long_results = join_salted(doc_digests, verified, ["digest"], "row")
    return short_results.unionByName(long_results.drop("digest", "row"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `piece_ids` into a `text` column, replacing any existing one.

    An empty array decodes to an empty string. A null array, or one containing a null or unknown id,
    decodes to null.
    """
    return _add_decoded_text(encoded, Vocabulary(encoded.sparkSession, model_path))


def _add_decoded_text(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        invalid_ids = pa.scalar([-1], id_lists.type)
        id_lists = id_lists.fill_null(invalid_ids)
        lengths = np.asarray(pc.list_value_length(id_lists))
        texts = []
        for row_slice in slice_by_size(lengths):
            ids = np.asarray(id_lists[row_slice].flatten().fill_null(-1))
            texts += vocabulary.encoder().decode(
                RaggedArray.of_lengths(ids, lengths[row_slice])
            )
        return pa.array(texts, pa.string())

    return encoded.withColumn("text", decode("piece_ids"))


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Compute `piece_ids` for each distinct `digest`.

    Chunks are processed in parallel; only their matrices and ids are gathered into a single task.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    chunks = (
        texts.mapInArrow(
            partial(_split_into_chunks, vocabulary, chunk_chars),
            from_arrow_schema(_CHUNKS_SCHEMA),
        )
        .repartition(n_partitions, *_CHUNK_KEY_FIELDS)
        .dropDuplicates(list(_CHUNK_KEY_FIELDS))
    )
    boundaries = (
        chunks.mapInArrow(
            partial(_compute_transfer_matrices, vocabulary),
            from_arrow_schema(_MATRICES_SCHEMA),
        )
        .groupBy("digest")
        .applyInArrow(_find_best_boundaries, from_arrow_schema(_BOUNDARIES_SCHEMA))
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return (
        chunks.join(boundaries, list(_CHUNK_KEY_FIELDS))
        .mapInArrow(
            partial(_encode_resolved_chunks, vocabulary),
            from_arrow_schema(_CHUNK_IDS_SCHEMA),
        )
        .groupBy("digest")
        .agg(F.flatten(sorted_chunks["ids"]).alias("piece_ids"))
    )


def _encode_whole_texts(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        model = vocabulary.encoder()
        ids = model.encode(batch["text"])
        round_trip = pc.equal(
            pa.array(model.decode(ids), batch["text"].type), batch["text"]
        )
        yield pa.record_batch(
            [batch["doc_id"], ids.to_arrow(), round_trip], schema=_ENCODED_SCHEMA
        )


def _split_into_chunks(
    vocabulary: Vocabulary, chunk_chars: int, batches: Batches
) -> Batches:
    seen = set()
    for batch in split_batches(batches):
        model = vocabulary.encoder()
        for digest, text in zip(
            to_string_list(batch["digest"]), to_string_list(batch["text"])
        ):
            if digest in seen:
                continue
            seen.add(digest)
            chunks = enumerate(
                max_plus.split_chunks(model, model.normalized(text), chunk_chars)
            )
            rows = [
                {"digest": digest, "chunk": idx, **asdict(chunk)}
                for idx, chunk in chunks
            ]
            yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)


def _compute_transfer_matrices(vocabulary: Vocabulary, batches: Batches) -> Batches:
    def add_matrix(chunk: dict) -> dict:
        model, text = vocabulary.encoder(), chunk["text"]
        entries = max_plus.boundary_states(model, text, chunk["left"])
        exits = max_plus.boundary_states(model, text, chunk["right"])
        return chunk | {
            "entries": [start for start, _ in entries],
            "exits": [start for start, _ in exits],
            "scores": max_plus.transfer_matrix(model, text, entries, exits).ravel(),
        }

    for batch in split_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [add_matrix(row) for row in batch.to_pylist()], _MATRICES_SCHEMA
        )


def _find_best_boundaries(matrices: pa.Table) -> pa.Table:
    """Find where the first piece starts and the last piece ends in each chunk of one document."""
    chunks = matrices.sort_by("chunk")
    entries, exits, scores = (
        RaggedArray.of_arrow(chunks[x]) for x in ("entries", "exits", "scores")
    )
    states = max_plus.find_best_state_path(
        [flat.reshape(n, -1) for flat, n in zip(scores, entries.lengths)]
    )
    starts = entries.values[entries.offsets[:-1] + states[:-1]]
    ends = exits.values[exits.offsets[:-1] + states[1:]]
    return pa.table(
        [chunks["digest"], chunks["chunk"], starts, ends], schema=_BOUNDARIES_SCHEMA
    )


def _encode_resolved_chunks(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        encode = vocabulary.encoder().encode_normalized
        ids = [
            encode(row["text"][row["start"] : row["end"]]) for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            [batch["digest"], batch["chunk"], ids], schema=_CHUNK_IDS_SCHEMA
        )
