"""Build each document's set of word shingles, keeping only those shared with another document.

A shingle unique to one document counts toward its set size but never toward an intersection.
Finding the shared shingles takes one shuffle of 64-bit hashes packed into arrays; texts are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import (
    RaggedArray,
    split_batches,
    runs,
    splitmix64,
    split_words,
    to_string_list,
)
from lotpulse.plans.reuse import cached

Batches = Iterator[pa.RecordBatch]

POSTINGS_PER_BUCKET = 2_000_000

# Size limit for the broadcast list of hot keys: shingles too frequent to count in a single task.
MAX_COMMON_SHINGLES = 2**18

# A token packs a shingle's document frequency, bucket and index in that bucket, so rarer shingles
# sort first.
_MAX_COUNT = 2**15 - 1
_COUNT_SHIFT, _BUCKET_SHIFT = 48, 24

_POSTINGS_SCHEMA = "bucket int, doc_ids array<bigint>, values array<bigint>"


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each distinct `doc_id` with its set `size` and its shared shingles as sorted `tokens`.

    Token ids order the corpus's shingles from rarest to most frequent.
    """
    sc = texts.sparkSession.sparkContext
    n_postings, common = _find_common_shingles(texts, width)
    n_buckets = max(math.ceil(n_postings / POSTINGS_PER_BUCKET), sc.defaultParallelism)
    n_buckets = min(n_buckets, 2 ** (_COUNT_SHIFT - _BUCKET_SHIFT) - 1)
    return (
        texts.mapInArrow(
            partial(_partition_postings, width, sc.broadcast(common), n_buckets),
            _POSTINGS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _filter_shared_postings(postings, n_buckets),
            _POSTINGS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            _assemble_token_sets, "doc_id bigint, size bigint, tokens array<bigint>"
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    """
    distinct_words, words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_string_list(distinct_words)), np.uint64
    )
    # Zero-pad the end of each text so that short texts still fill one shingle.
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    positions = RaggedArray.ranges(starts, counts)
    return RaggedArray(
        hashes.view(np.int64)[positions.values], positions.offsets
    ).distinct()


def _find_common_shingles(texts: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Return the total posting count and the high-frequency shingles, least frequent first.

    Counts are approximate because tasks only report shingles seen in several texts of one batch.
    Which shingles are selected affects load balancing, never correctness.
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, width), "shingle bigint, n bigint"
    )
    with cached(partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))) as counts:
        n_postings = counts.where(F.isnull("shingle")).agg(F.sum("n")).first()[0] or 0
        min_count = max(n_postings / MAX_COMMON_SHINGLES, math.sqrt(n_postings))
        common = counts.where(
            F.isnotnull("shingle") & (F.col("n") >= min_count)
        ).toArrow()
    sort_keys = [("n", "ascending"), ("shingle", "ascending")]
    return n_postings, np.array(common.sort_by(sort_keys)["shingle"], np.int64)


def _count_shingles(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        shingles = np.sort(build_shingle_sets(batch["text"], width).values)
        starts, counts = runs(shingles)
        yield pa.record_batch(
            {"shingle": shingles[starts[counts > 1]], "n": counts[counts > 1]}
        )
        yield pa.record_batch(
            {"shingle": pa.nulls(1, pa.int64()), "n": [len(shingles)]}
        )


def _partition_postings(
    width: int, common: Broadcast, n_buckets: int, batches: Batches
) -> Batches:
    """Partition postings into buckets by shingle hash.

    Values that need no counting go to negative pass-through buckets: common shingles as their token
    ids, and each set's size as its bitwise complement.
    """
    for batch in split_batches(batches):
        doc_ids = np.asarray(batch["doc_id"])
        sets = build_shingle_sets(batch["text"], width)
        posting_doc_ids = doc_ids[sets.rows]
        common_idx = np.asarray(
            pc.index_in(sets.values, pa.array(common.value)).fill_null(-1)
        )
        is_rare = common_idx < 0
        rare_shingles = sets.values[is_rare]
        yield _pack_postings(
            rare_shingles % n_buckets, posting_doc_ids[is_rare], rare_shingles
        )

        passthrough_ids = np.concatenate([doc_ids, posting_doc_ids[~is_rare]])
        passthrough_values = np.concatenate(
            [
                ~sets.lengths,
                _encode_token_ids(_MAX_COUNT, n_buckets, common_idx[~is_rare]),
            ]
        )
        yield _pack_postings(
            ~_get_document_bucket(passthrough_ids, n_buckets),
            passthrough_ids,
            passthrough_values,
        )


def _filter_shared_postings(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count one bucket's shingles, keep those in multiple documents, and rebucket by document."""
    bucket = postings["bucket"][0].as_py()
    if bucket < 0:
        return postings.set_column(0, "bucket", pc.bit_wise_not(postings["bucket"]))
    doc_ids, shingles = _unpack_postings(postings)
    order = np.argsort(shingles)
    starts, counts = runs(shingles[order])
    shared = RaggedArray.ranges(starts[counts > 1], counts[counts > 1])
    tokens = _encode_token_ids(shared.lengths, bucket, np.arange(len(shared)))[
        shared.rows
    ]
    posting_doc_ids = doc_ids[order[shared.values]]
    doc_order = np.argsort(posting_doc_ids, kind="stable")
    posting_doc_ids = posting_doc_ids[doc_order]
    tokens = tokens[doc_order]
    return pa.table(
        _pack_postings(
            _get_document_bucket(posting_doc_ids, n_buckets), posting_doc_ids, tokens
        )
    )


def _assemble_token_sets(postings: pa.Table) -> pa.Table:
    doc_ids, values = _unpack_postings(postings)
    order = np.argsort(doc_ids, kind="stable")
    starts, lengths = runs(doc_ids[order])
    sets = RaggedArray.of_lengths(values[order], lengths).distinct()
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "size": ~sets.values[sets.offsets[:-1]],
            "tokens": sets.where(sets.values >= 0).to_arrow(),
        }
    )


def _encode_token_ids(
    counts: np.ndarray | int, bucket: int, indices: np.ndarray
) -> np.ndarray:
    count_bits = np.minimum(counts, _MAX_COUNT, dtype=np.int64) << _COUNT_SHIFT
    return count_bits | bucket << _BUCKET_SHIFT | indices.astype(np.int64)


def _get_document_bucket(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return splitmix64(doc_ids).view(np.int64) % n_buckets


def _pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving order so runs of an id compress well."""
    # NumPy sorts integers of up to 16 bits in linear time.
    downcast_buckets = buckets.astype(
        np.min_scalar_type(-1 - int(np.abs(buckets).max(initial=0)))
    )
    order = np.argsort(downcast_buckets, kind="stable")
    starts, lengths = runs(downcast_buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "doc_ids": RaggedArray.of_lengths(doc_ids[order], lengths).to_arrow(),
            "values": RaggedArray.of_lengths(values[order], lengths).to_arrow(),
        }
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        RaggedArray.of_arrow(postings["doc_ids"]).values,
        RaggedArray.of_arrow(postings["values"]).values,
    )
