"""Remove exact and near-duplicate texts so that heavy duplication cannot skew a statistic.

Duplicates are detected with MinHash LSH, in two aggregations that both combine map-side. The result
is approximate and intended for statistics; use `jaccard_join` for exact document similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import RaggedArray, splitmix64
from lotpulse.llm.shingles import build_shingle_sets

SHINGLE_WORDS = 5

# Two texts collide in at least one band with probability 99.8% at 75% similarity, and 0.2% at 10%.
BANDS, HASHES_PER_BAND = 16, 4


def compute_lsh_sketches(texts: pa.Array) -> pa.ListArray:
    """Compute `BANDS` band hashes per text. All texts without words get the same sketch."""
    shingle_sets = build_shingle_sets(texts, SHINGLE_WORDS)
    shingles = shingle_sets.values.astype(np.uint32)
    has_words = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][has_words]
    multipliers = splitmix64(np.arange(BANDS * HASHES_PER_BAND)).astype(np.uint32) | 1
    bands = np.tile(splitmix64(np.arange(BANDS)), (len(shingle_sets), 1))
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, starts)
        bands[has_words, i % BANDS] = splitmix64(
            bands[has_words, i % BANDS] + min_hashes
        )
    return RaggedArray.of_lengths(
        bands.view(np.int64).ravel(), np.full(len(shingle_sets), BANDS)
    ).to_arrow()


def deduplicate_by_sketch(
    df: DataFrame, id_column: str, *group_columns: str
) -> DataFrame:
    """Return the distinct ids whose `sketch` shares no band with the sketch of a smaller id.

    Rows are compared only within groups defined by `group_columns`, which are also returned.
    """
    bands = df.select(id_column, *group_columns, F.explode("sketch").alias("band"))
    min_ids = bands.groupBy("band", *group_columns).agg(
        F.min(id_column).alias(id_column)
    )
    return (
        min_ids.groupBy(id_column, *group_columns)
        .count()
        .where(F.col("count") == BANDS)
        .drop("count")
    )
