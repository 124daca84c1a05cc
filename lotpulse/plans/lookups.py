"""Size-checked use of lookup tables, such as the catalog and the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.session import get_shuffle_partitions

MAX_LOOKUP_ROWS = 10_000
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

_SALTS_PER_TASK = 8


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it is measured to be small; otherwise leave it to a shuffle."""
    return F.broadcast(table) if is_broadcastable(table) else table


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join to a table of any size with one row per key, even if one key has many `rows`.

    A table that is measured to be small is broadcast, and any other goes through `join_salted`.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    return join_salted(rows, table, keys, row_id)


def join_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join that spreads each key's `rows` over the tasks by `row_id`.

    The key's one row of `table` is copied to those tasks only. `rows` are read twice, `table` once.
    """
    tasks = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), F.lit(_SALTS_PER_TASK * tasks))
    )
    copies = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")


def join_with_pruning(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on a text. A small table is broadcast, and its keys filter the scan of `rows`."""
    keys = _collect_values_if_small(table, F.col(key))
    if keys is None:
        return rows.join(table, key)
    return rows.where(F.col(key).isin(keys)).join(F.broadcast(table), key)


def is_broadcastable(table: DataFrame) -> bool:
    """Whether a table is within the rows and bytes that may be broadcast. It is measured now."""
    return _collect_values_if_small(table, F.lit(0)) is not None


def _collect_values_if_small(table: DataFrame, value: Column) -> list | None:
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    first_rows = table.select(value, row_bytes).take(MAX_LOOKUP_ROWS + 1)
    if (
        len(first_rows) > MAX_LOOKUP_ROWS
        or sum(size for _, size in first_rows) > MAX_BROADCAST_BYTES
    ):
        return None
    return [value for value, _ in first_rows]
