"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.plans.ordered import build_ordered_groups


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    row_order: tuple[str, str],
    history_order: tuple[str, str],
    into: str,
) -> DataFrame:
    """Add a struct column `into` with the history entry in effect at each distinct row's timestamp.

    `into` is null if there is no match. `row_order` and `history_order` each name a timestamp and
    an ID column; ties between entries are broken by the highest ID. Entries with a null join key
    never match. Both tables are unioned into one timeline per key and the entries are
    forward-filled, which avoids a pairwise range join.
    """
    value_columns = [
        name for name in history.columns if name not in (*keys, *history_order)
    ]
    entries = history.dropna(subset=list(keys)).select(
        *keys,
        F.col(history_order[0]).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.col(history_order[1]).alias("_id"),
        F.struct(*history_order, *value_columns).alias("_entry"),
    )
    rename_map = dict(zip(row_order, ("_time", "_id")))
    timeline = (
        df.withColumnsRenamed(rename_map)
        .withColumn("_is_row", F.lit(True))
        .unionByName(entries, allowMissingColumns=True)
    )
    return (
        build_ordered_groups(
            timeline, keys, ["_time", "_is_row", "_id"], has_copies=True
        )
        .preceding(maxima={into: F.col("_entry")})
        .rows.where("_is_row")
        .withColumnsRenamed({new: old for old, new in rename_map.items()})
        .select(*df.columns, into)
    )
