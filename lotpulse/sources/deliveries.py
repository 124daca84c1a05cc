"""Split a stored table into consecutive batches that reproduce its original arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_DELIVERY = 200


def split_into_ordered_batches(
    df: DataFrame, order_by: tuple[str, str], num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` consecutive batches of similar size, following `order_by`.

    `order_by` names a timestamp column and an id column, both non-null. Each batch is a range
    filter pushed down to the scan, so there is no shuffle. A fixed-size sample is used only to
    choose the batch boundaries.
    """
    time_col, id_col = (F.col(name) for name in order_by)
    fraction = min(1.0, num_batches * _SAMPLES_PER_DELIVERY / max(df.count(), 1))
    sampled_df = df.select(F.unix_micros(time_col), id_col).sample(
        fraction=fraction, seed=0
    )
    sample_keys = sorted(set(sampled_df.collect())) or [(0, 0)]

    def is_before(bound_micros: int, bound_id: int) -> Column:
        bound_time = F.timestamp_micros(F.lit(bound_micros))
        return (time_col < bound_time) | (
            (time_col == bound_time) & (id_col < bound_id)
        )

    bound_filters = [
        is_before(*sample_keys[i * len(sample_keys) // num_batches])
        for i in range(1, num_batches)
    ]
    return [
        df.where(~before_start & before_end)
        for before_start, before_end in pairwise(
            [F.lit(False), *bound_filters, F.lit(True)]
        )
    ]
