"""Deduplication of wide rows that shuffles only the potential duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.plans.lookups import MAX_BROADCAST_BYTES
from lotpulse.plans.reuse import checkpointed
from lotpulse.session import use_small_partitions

# Each bitmap row is two longs, so the bitmap can be broadcast however many ids are duplicated.
BITMAP_WORDS = MAX_BROADCAST_BYTES // 16
_BITS_PER_ID = 3


def deduplicate_by_id(df: DataFrame, row_id: str) -> DataFrame:
    """Return one row per `row_id`, including null. `df` must yield the same rows on every scan.

    The id column is counted eagerly, and duplicate ids are added to a Bloom filter. Rows that don't
    match the filter are unique and stay in their partition. Only matching rows are shuffled and
    compared, so false positives don't affect the result. Selecting them takes an extra scan, which
    Spark skips if there are no duplicate ids.
    """
    word_index = F.pmod(F.xxhash64(row_id), F.lit(BITMAP_WORDS)).alias("_word")
    bit_positions = (
        F.pmod(F.hash(row_id, F.lit(seed)), F.lit(64)) for seed in range(_BITS_PER_ID)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    duplicate_ids_df = df.groupBy(row_id).count().where(F.col("count") > 1)
    with use_small_partitions(df.sparkSession):
        bitmap_df = checkpointed(
            duplicate_ids_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
        )
    matches_bitmap = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    unique_df = df.join(F.broadcast(bitmap_df), matches_bitmap, "left_anti")
    candidates_df = df.join(F.broadcast(bitmap_df), matches_bitmap, "left_semi")
    return unique_df.union(candidates_df.dropDuplicates([row_id]))
