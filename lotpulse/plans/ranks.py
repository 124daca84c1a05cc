"""Top-N selection and exact order statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.plans.ordered import has_duplicate_skew


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `position`.

    The limit is applied per input partition first, so no task receives an entire skewed group.
    """
    return _filter_by_rank(df, keys, order, limit, F.row_number())


def top_n_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int, row_id: str
) -> DataFrame:
    """Return the top `limit` distinct rows of each group. `order` must end with `row_id`.

    Rows with the same `row_id` are duplicates. They share a rank and are dropped from the small
    top-N result. Deduplication runs first only under duplicate skew, which the limit can't reduce.
    """
    if has_duplicate_skew(df, row_id):
        return top_n_per_group(df.distinct(), keys, order, limit)
    return _filter_by_rank(df, keys, order, limit, F.dense_rank()).distinct()


def top_n_overall(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows overall. `position` is computed only after the limit."""
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("position", position)


def descending_order(columns: Sequence[str]) -> list[Column]:
    """Return a descending sort expression for each column."""
    return [F.desc(name) for name in columns]


def ranked_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `OrderedGroups.ranked` rows to the nearest-rank percentile (no interpolation)."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("group_size") * percent, F.col(value_col))
    )


def ranked_median(value_col: str) -> Column:
    """Aggregate `OrderedGroups.ranked` rows to the median (mean of the middle two if even)."""
    is_middle = (F.col("rank") * 2 - F.col("group_size")).between(0, 2)
    return F.avg(F.when(is_middle, F.col(value_col)))


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_expr: Column,
) -> DataFrame:
    def limit_per_group(df: DataFrame, *partition_cols: str) -> DataFrame:
        position = rank_expr.over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("position", position).where(F.col("position") <= limit)

    # Up to this threshold, Spark already applies the limit per partition before the shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_task", F.spark_partition_id())
        df = limit_per_group(tagged_df, *keys, "_task").drop("_task", "position")
    return limit_per_group(df, *keys)
