"""Token ids as raw binary shards, with a minimal perfect hash index for access by document key.

A store is a folder containing these files, all little-endian:

* `shard-*.ids`: raw token ids, 16-bit if the vocabulary allows and otherwise 32-bit. Documents are
  sorted by key within and across shards, and each is terminated by the end id.
* `index-*.mph`: a `PerfectHash` for one partition of the keys, followed by one
  `INDEX_RECORD_DTYPE` record per slot.
* `manifest.json`: the id type and the files above. It is written last, and only the files it lists
  are read, so orphan files from failed or duplicate task attempts are harmless.

The folder may be on any file system that PyArrow supports and all executors can access.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import split_batches, runs, splitmix64, slice_by_size
from lotpulse.llm.corpus import deduplicate_texts_by_id
from lotpulse.llm.perfect_hash import PerfectHash
from lotpulse.llm.vocabulary import Vocabulary
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

MANIFEST_FILE = "manifest.json"

# Offsets and lengths are in tokens. The fingerprint is bijective, so lookups have no false positives.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4"), ("shard", "<i4")]
)

# Byte ranges that start in the same block of this size are coalesced into one read.
_READ_BLOCK_BYTES = 1024 * 1024


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shards: int | None = None,
    keys_per_index: int = 100_000,
) -> TokenStore:
    """Tokenize each `text` in full, append `end_id`, and store the ids keyed by `doc_id`.

    Writes at most `shards` shards (by default the number of shuffle partitions) and one index file
    per roughly `keys_per_index` keys. Executors write both; only file names and sizes are collected.
    An existing store in the folder stays readable until its manifest is overwritten.

    A null or empty text is stored as the end id alone. Rows are deduplicated by id, keeping the
    minimum text, and rows with a null id are dropped. Other columns are ignored. Empty input
    produces an empty store.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    id_type = "<u2" if max(vocabulary.encoder().size - 1, end_id) < 2**16 else "<u4"
    locations = checkpointed(
        deduplicate_texts_by_id(documents)
        .repartitionByRange(shards or get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            partial(_write_shard, folder, vocabulary, end_id, id_type),
            "doc_id bigint, shard int, file string, offset bigint, length bigint",
        )
    )
    shard_sizes = (
        locations.groupBy("shard", "file").agg(F.sum("length"), F.count("*")).collect()
    )
    shard_entries, n_ids, n_keys = {}, 0, 0
    for shard, file, n_shard_ids, n_shard_keys in sorted(shard_sizes):
        shard_entries[shard] = {"file": file, "start": n_ids}
        n_ids = n_ids + n_shard_ids
        n_keys = n_keys + n_shard_keys

    n_parts = n_keys // keys_per_index + 1
    indexes = (
        locations.drop("file")
        .withColumn("part", _get_index_partition(n_parts))
        .groupBy("part")
        .applyInArrow(
            lambda rows: _write_index(folder, rows),
            "part int, file string, size bigint",
        )
        .collect()
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_ids": n_ids,
        "n_parts": n_parts,
        "shards": shard_entries,
        "indexes": {
            part: {"file": file, "hash_bytes": size} for part, file, size in indexes
        },
    }
    with _open_output_stream(folder, MANIFEST_FILE) as out:
        out.write(json.dumps(manifest, indent=1).encode())
    return TokenStore(folder)


class TokenStore:
    """Token store reader, supporting point lookups without Spark and bulk lookups with Spark."""

    def __init__(self, folder: str):
        self._folder = folder
        with _open(folder, MANIFEST_FILE) as file:
            self.manifest = json.loads(file.read())
        self._id_type = np.dtype(self.manifest["id_type"])
        self._hashes: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's ids, or None. Takes two small reads once the index hash is cached."""
        part = zlib.crc32(str(doc_id).encode()) % self.manifest["n_parts"]
        _, records = self._look_up(part, np.array([doc_id], np.int64))
        if not len(records):
            return None
        return next(
            self._read_ids(records["shard"][0], records["offset"], records["length"])
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return `start`, `n_tokens` and `ids` for each distinct `doc_id` in `keys` that is stored.

        `start` is the document's global token offset. `ids` is binary, always with four
        little-endian bytes per id. Each index file and each shard is read by one task, in order.
        """
        n_partitions = get_shuffle_partitions(keys.sparkSession)
        return (
            keys.select(F.col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .withColumn("part", _get_index_partition(self.manifest["n_parts"]))
            .repartitionById(n_partitions, "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate, "doc_id bigint, shard int, offset bigint, length bigint"
            )
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._load, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
            )
        )

    def _locate(self, batches: Batches) -> Batches:
        for part, batch in _split_batches_by_key(batches, "part"):
            keys, records = self._look_up(part, np.asarray(batch["doc_id"]))
            location = {name: records[name].copy() for name in ("shard", "offset")}
            length = records["length"].astype(np.int64)
            yield pa.record_batch({"doc_id": keys, **location, "length": length})

    def _load(self, batches: Batches) -> Batches:
        for shard, batch in _split_batches_by_key(batches, "shard"):
            offsets = np.asarray(batch["offset"])
            lengths = np.asarray(batch["length"])
            starts = self.manifest["shards"][str(shard)]["start"] + offsets
            for chunk in slice_by_size(lengths):
                id_arrays = self._read_ids(shard, offsets[chunk], lengths[chunk])
                ids = pa.array(
                    [array.astype("<u4").tobytes() for array in id_arrays], pa.binary()
                )
                columns = [batch["doc_id"][chunk], starts[chunk], lengths[chunk], ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in index partition `part`, and their records."""
        index = self.manifest["indexes"].get(str(part))
        if index is None:
            return keys[:0], np.empty(0, INDEX_RECORD_DTYPE)
        with _open(self._folder, index["file"]) as file:
            if part not in self._hashes:
                self._hashes[part] = PerfectHash.from_bytes(
                    file.read_at(index["hash_bytes"], 0)
                )
            slots = self._hashes[part].slots(keys)
            order = np.argsort(slots)[np.count_nonzero(slots < 0) :]
            starts = index["hash_bytes"] + slots[order] * INDEX_RECORD_DTYPE.itemsize
            content = b"".join(
                _read_ranges(file, starts, starts + INDEX_RECORD_DTYPE.itemsize)
            )
        records = np.frombuffer(content, INDEX_RECORD_DTYPE)
        is_match = records["fingerprint"] == splitmix64(keys[order])
        return keys[order][is_match], records[is_match]

    def _read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        itemsize = self._id_type.itemsize
        with _open(self._folder, self.manifest["shards"][str(shard)]["file"]) as file:
            for content in _read_ranges(
                file, offsets * itemsize, (offsets + lengths) * itemsize
            ):
                yield np.frombuffer(content, self._id_type)


def _write_shard(
    folder: str, vocabulary: Vocabulary, end_id: int, id_type: str, batches: Batches
) -> Batches:
    """Write a partition's ids to a file unique to this task attempt, and yield row locations."""
    batches = split_batches(batches)
    batch, n_written = next(batches, None), 0
    if batch is None:
        return
    name = f"shard-{batch['shard'][0].as_py():06d}-{uuid.uuid4().hex[:12]}.ids"
    with _open_output_stream(folder, name) as out:
        while batch is not None:
            ids = vocabulary.encoder().encode(batch["text"])
            out.write(np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id))
            lengths = ids.lengths + 1
            location = {
                "shard": batch["shard"],
                "file": pa.repeat(name, len(batch)),
                "offset": n_written + np.cumsum(lengths) - lengths,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **location, "length": lengths}
            )
            batch, n_written = next(batches, None), n_written + lengths.sum()


def _write_index(folder: str, locations: pa.Table) -> pa.Table:
    keys = np.asarray(locations["doc_id"])
    perfect_hash = PerfectHash.build(keys)
    records = np.empty(len(keys), INDEX_RECORD_DTYPE)
    slots = perfect_hash.slots(keys)
    records["fingerprint"][slots] = splitmix64(keys)
    for field in ("offset", "length", "shard"):
        records[field][slots] = locations[field]
    name = f"index-{locations['part'][0].as_py():06d}-{uuid.uuid4().hex[:12]}.mph"
    with _open_output_stream(folder, name) as out:
        hash_bytes = out.write(perfect_hash.to_bytes())
        out.write(records.tobytes())
    return pa.table(
        {"part": locations["part"][:1], "file": [name], "size": [hash_bytes]}
    )


def _get_index_partition(n_parts: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_parts).cast("int")


def _split_batches_by_key(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = np.asarray(batch[column])
        for start, length in zip(*runs(values)):
            yield int(values[start]), batch.slice(start, length)


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    """Yield the bytes of each range. Ranges must be ascending and non-overlapping."""
    for first, count in zip(*runs(starts // _READ_BLOCK_BYTES)):
        offset, in_block = starts[first], slice(first, first + count)
        block = memoryview(file.read_at(ends[in_block][-1] - offset, offset))
        yield from (
            block[a:b]
            for a, b in zip(starts[in_block] - offset, ends[in_block] - offset)
        )


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{name}", compression=None)
