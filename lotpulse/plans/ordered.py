"""Skew-tolerant window calculations over ordered groups.

A plain window sorts each group in one task, which becomes a straggler when one sensor or lot holds
a large share of the table. This module range-partitions skewed groups into slices of roughly equal
size and evaluates windows per slice. Boundaries are sampled from the full sort key, so they can
also split rows with the same timestamp. Results do not depend on where the boundaries fall:

* lag and lead are exact because boundary rows are replicated to both adjacent slices;
* running aggregates are exact because each slice receives the totals of the preceding slices;
* runs are exact because partial runs at slice boundaries are merged afterwards.

Only skewed groups are split. If there are none, the plan is a plain window.

Duplicates are adjacent after sorting, so deduplication needs no extra shuffle. They are removed up
front only if the sample shows skew caused by duplicates, which range boundaries cannot split.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotpulse.plans.reuse import cached
from lotpulse.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.lotpulse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# MAX_SLICES bounds the size of the sample, the boundary list and the broadcast slice totals.
MAX_SLICES = 16_384
SLICES_PER_SHUFFLE_PARTITION = 4
MIN_SAMPLES_PER_SLICE = 32
SAMPLES_PER_SHARED_ROW = 8

_SLICE_COL = "_slice"
_SHARED_COL = "_shared"
_RUN_COL = "_run"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Window builder from `build_ordered_groups`. Methods add columns; `rows` is the result."""

    sliced_rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_copies: bool
    in_large_group: Column | None = None

    @property
    def rows(self) -> DataFrame:
        """The deduplicated DataFrame with all columns added so far."""
        return self._once_each(self.sliced_rows).drop(_SLICE_COL, _SHARED_COL)

    @property
    def window(self) -> WindowSpec:
        """The window spec to use in `look_back` and `look_ahead` expressions."""
        partition_cols = (
            self.keys if self.in_large_group is None else (*self.keys, _SLICE_COL)
        )
        return _build_partition_window(partition_cols).orderBy(*self.order)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows. Call after `look_back` or `look_ahead`, as this may drop boundary rows."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def look_back(self, **columns: Column) -> OrderedGroups:
        """Add columns that read up to `reach` preceding rows of `window`."""
        return self._with_neighbours(columns, owner=0)

    def look_ahead(self, **columns: Column) -> OrderedGroups:
        """Add columns that read up to `reach` following rows of `window`."""
        return self._with_neighbours(columns, owner=1)

    def preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add sums and maxima over the group's preceding rows (0 and null for its first row)."""
        sums, maxima = sums or {}, maxima or {}
        inputs = {**sums, **maxima}
        agg_fns = {name: F.sum if name in sums else F.max for name in inputs}
        preceding_rows = self.window.rowsBetween(*_PRECEDING_FRAME)
        deduped_df = self._once_each(self.sliced_rows)
        df = deduped_df.withColumns(
            {
                name: agg_fns[name](column).over(preceding_rows)
                for name, column in inputs.items()
            }
        ).withColumns({name: F.zeroifnull(name) for name in sums})
        if self.in_large_group is not None:
            preceding_slices = self._slice_window.rowsBetween(*_PRECEDING_FRAME)
            df = self._join_slice_totals(
                df,
                # Duplicates don't affect a maximum, so it can be computed before any shuffle.
                totals_of=deduped_df if sums else self.sliced_rows,
                totals=[
                    agg_fns[name](column).alias(name) for name, column in inputs.items()
                ],
                carried=[
                    agg_fns[name](name).over(preceding_slices).alias(name)
                    for name in inputs
                ],
            ).withColumns(
                {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in sums}
                | {name: F.greatest(name, f"_carried.{name}") for name in maxima}
            )
        return replace(self, sliced_rows=df.drop("_carried"), has_copies=False)

    def ranked(self) -> OrderedGroups:
        """Add each row's 1-based `rank` within its group, and the `group_size`."""
        deduped_df = self._once_each(self.sliced_rows)
        df = deduped_df.withColumns(
            {
                "rank": F.row_number().over(self.window).cast("bigint"),
                "group_size": F.count("*").over(
                    self.window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        )
        if self.in_large_group is not None:
            df = self._join_slice_totals(
                df,
                totals_of=deduped_df,
                totals=[F.count("*").alias("size")],
                carried=[
                    F.sum("size")
                    .over(self._slice_window.rowsBetween(*_PRECEDING_FRAME))
                    .alias("before"),
                    F.sum("size")
                    .over(self._slice_window.rowsBetween(*_UNBOUNDED_FRAME))
                    .alias("size"),
                ],
            ).withColumns(
                {
                    "rank": F.col("rank") + F.zeroifnull("_carried.before"),
                    "group_size": F.coalesce("_carried.size", "group_size"),
                }
            )
        return replace(self, sliced_rows=df.drop("_carried"), has_copies=False)

    def runs(
        self,
        is_run_start: Column,
        *,
        sums: Mapping[str, Column],
        minima: Mapping[str, Column],
        maxima: Mapping[str, Column],
    ) -> DataFrame:
        """Return the keys and aggregates of each run, starting a new one at each `is_run_start`.

        The input is scanned once. Each slice aggregates its own partial runs, and only its first
        and last are merged with those of other slices.
        """
        agg_specs = ((F.sum, sums), (F.min, minima), (F.max, maxima))
        agg_exprs = [
            agg_fn(name).alias(name)
            for agg_fn, columns in agg_specs
            for name in columns
        ]
        run_id = F.count_if(is_run_start).over(
            self.window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        df = self._once_each(self.sliced_rows).withColumn(_RUN_COL, run_id)
        df = df.withColumns({**sums, **minima, **maxima})
        if self.in_large_group is None:
            return df.groupBy(*self.keys, _RUN_COL).agg(*agg_exprs).drop(_RUN_COL)

        slice_keys = (*self.keys, _SLICE_COL)
        is_last_run = F.isnull(
            F.lead(_RUN_COL).over(_build_partition_window(slice_keys).orderBy(_RUN_COL))
        )
        starts_in_slice = F.col(_RUN_COL) > 0
        merge_keys = (*self.keys, "_inside")
        merge_window = (
            _build_partition_window(merge_keys)
            .orderBy(_SLICE_COL, _RUN_COL)
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        return (
            df.groupBy(*slice_keys, _RUN_COL)
            .agg(*agg_exprs)
            .withColumn(
                "_inside", F.when(starts_in_slice & ~is_last_run, F.col(_SLICE_COL))
            )
            .withColumn(_RUN_COL, F.count_if(starts_in_slice).over(merge_window))
            .groupBy(*merge_keys, _RUN_COL)
            .agg(*agg_exprs)
            .drop("_inside", _RUN_COL)
        )

    @property
    def _slice_window(self) -> WindowSpec:
        return _build_partition_window(self.keys).orderBy(_SLICE_COL)

    def _once_each(self, df: DataFrame) -> DataFrame:
        if not self.has_copies:
            return df
        order_key = F.struct(*self.order)
        is_duplicate = F.lag(order_key).over(self.window).eqNullSafe(order_key)
        return (
            df.withColumn("_is_copy", is_duplicate)
            .where(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def _with_neighbours(
        self, columns: Mapping[str, Column], owner: int
    ) -> OrderedGroups:
        """Add window columns, replicating the rows before each boundary into the next slice.

        `owner` selects the replica with the complete window frame: 0 for the original slice, 1 for
        the next.
        """
        if self.in_large_group is None:
            df = self._once_each(self.sliced_rows).withColumns(dict(columns))
        else:
            slice_offsets = F.when(F.col(_SHARED_COL), F.lit([0, 1])).otherwise(
                F.lit([0])
            )
            replicated_df = self.sliced_rows.withColumn(
                "_moved", F.explode(slice_offsets)
            )
            df = (
                self._once_each(
                    replicated_df.withColumn(
                        _SLICE_COL, F.col(_SLICE_COL) + F.col("_moved")
                    )
                )
                .withColumns(dict(columns))
                .where(~F.col(_SHARED_COL) | (F.col("_moved") == owner))
            )
            if owner:
                df = df.withColumn(_SLICE_COL, F.col(_SLICE_COL) - F.col("_moved"))
        return replace(self, sliced_rows=df.drop("_moved"), has_copies=False)

    def _join_slice_totals(
        self,
        df: DataFrame,
        totals_of: DataFrame,
        totals: Sequence[Column],
        carried: Sequence[Column],
    ) -> DataFrame:
        """Add a `_carried` struct, computed from per-slice totals, to the rows of skewed groups."""
        slice_id = F.struct(*self.keys, _SLICE_COL)
        slice_totals_df = (
            totals_of.where(self.in_large_group)
            .groupBy(*self.keys, _SLICE_COL)
            .agg(*totals)
            .select(slice_id.alias("_slice_id"), F.struct(*carried).alias("_carried"))
        )
        joined_df = df.join(
            F.broadcast(slice_totals_df), slice_id == F.col("_slice_id"), "left"
        )
        return joined_df.drop("_slice_id")


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    has_copies: bool = False,
    reach: int = 1,
) -> OrderedGroups:
    """Prepare `df` for window calculations partitioned by `keys` and sorted ascending by `order`.

    `keys` and `order` together must uniquely identify a row. Set `has_copies` if the input may
    contain duplicates, which are then dropped. Null is a valid key, and with no keys the whole
    table is one group. `reach` is the maximum row offset for `look_back` and `look_ahead`. The
    input is sampled eagerly.
    """
    skewed_groups = _find_skewed_groups(df, keys, order, reach)
    if has_copies and any(group.is_flooded for group in skewed_groups):
        df, has_copies = df.distinct(), False

    boundaries = [boundary for group in skewed_groups for boundary in group.cuts]
    if not boundaries:
        return OrderedGroups(df, tuple(keys), tuple(order), has_copies)
    in_large_group = _hash_group_keys(keys).isin(
        sorted({group.hash for group in skewed_groups})
    )
    sliced_df = _assign_slices(
        df, _build_sort_key(df, keys, order), boundaries, in_large_group
    )
    return OrderedGroups(
        sliced_df, tuple(keys), tuple(order), has_copies, in_large_group
    )


def deduplicate_salted(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the distinct rows, partitioned by `keys` and a new `part` column.

    Skewed groups are salted by `row_id` into many `part` values; other groups get one. The
    deduplication shuffle thus also co-locates rows for the next aggregation. The input is sampled
    eagerly.
    """
    skewed_groups = _find_skewed_groups(df, keys, [row_id], reach=1)
    if any(group.is_flooded for group in skewed_groups):
        df = df.distinct()
    num_partitions = get_shuffle_partitions(df.sparkSession)
    in_large_group = _hash_group_keys(keys).isin(
        sorted({group.hash for group in skewed_groups})
    )
    salt = F.pmod(
        F.xxhash64(row_id), F.lit(SLICES_PER_SHUFFLE_PARTITION * num_partitions)
    )
    # Spark doesn't preserve partitioning on a constant, so `part` also hashes the keys.
    part = F.hash(*keys, F.when(in_large_group, salt))
    return (
        df.withColumn("part", part)
        .repartition(num_partitions, *keys, "part")
        .distinct()
    )


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the session's configured row count up to which a group is never split."""
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )


def has_duplicate_skew(df: DataFrame, row_id: str) -> bool:
    """Estimate from a sample whether any `row_id` has more duplicates than fit in one slice."""
    fraction = min(1.0, MIN_SAMPLES_PER_SLICE / get_min_slice_rows(df))
    sample_counts_df = (
        df.select(row_id).sample(fraction=fraction, seed=0).groupBy(row_id).count()
    )
    return not sample_counts_df.where(F.col("count") > MIN_SAMPLES_PER_SLICE).isEmpty()


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> list[Row]:
    """Sample `df` and return one row for each group larger than a slice.

    Each row has the group's `hash`, its slice boundaries (`cuts`) and a duplicate skew flag
    (`is_flooded`). Groups and boundaries are sorted ascending. A boundary holds the first and last
    sort keys of its shared rows as JSON. Both come from sampled rows `reach - 1` samples apart, so
    at least `reach` rows are shared.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_slices = min(SLICES_PER_SHUFFLE_PARTITION * num_partitions, MAX_SLICES)
    samples_per_slice = max(MIN_SAMPLES_PER_SLICE, SAMPLES_PER_SHARED_ROW * reach)

    def build_boundary(sample: Column, index: Column) -> Column:
        shared_from = F.get("samples", index - reach + 1)
        boundary = F.struct(
            F.to_json(sample).alias("last"), F.to_json(shared_from).alias("shared_from")
        )
        return F.when((index + 1) % samples_per_slice == 0, boundary)

    # Sample enough rows for the minimum slice size in one scan, then downsample to a fixed size.
    fraction = min(1.0, samples_per_slice / get_min_slice_rows(df))
    with cached(
        df.select(*keys, *order).sample(fraction=fraction, seed=0)
    ) as sample_df:
        sample_size = sample_df.count()
        if sample_size <= samples_per_slice:
            return []
        return (
            sample_df.sample(
                fraction=min(1.0, max_slices * samples_per_slice / sample_size),
                seed=sample_size,
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias("drawn"),
                F.sort_array(F.collect_set(_build_sort_key(df, keys, order))).alias(
                    "samples"
                ),
            )
            .where(F.col("drawn") > samples_per_slice)
            .orderBy(F.get("samples", 0))
            .select(
                _hash_group_keys(keys).alias("hash"),
                F.array_compact(F.transform("samples", build_boundary)).alias("cuts"),
                (F.col("drawn") - F.size("samples") > samples_per_slice).alias(
                    "is_flooded"
                ),
            )
            .take(MAX_SLICES)
        )


def _assign_slices(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Row], in_large_group: Column
) -> DataFrame:
    """Assign slice ids in skewed groups by binary search over `boundaries`, and flag shared rows.

    Each search step is a separate column so that the search stays within Spark's codegen.
    """
    df = df.withColumns({"_sort_key": sort_key, _SLICE_COL: F.when(in_large_group, 0)})
    key = F.col("_sort_key")
    key_array_type = ArrayType(df.schema["_sort_key"].dataType)

    def get_slice_bound(sort_keys: Iterable[str]) -> Column:
        return F.get(
            F.from_json(F.lit(f"[{','.join(sort_keys)}]"), key_array_type),
            F.col(_SLICE_COL),
        )

    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**power - 1 :: 2 ** (power + 1)]
        is_after_midpoint = (
            get_slice_bound(boundary.last for boundary in midpoints) < key
        ).eqNullSafe(True)
        df = df.withColumn(
            _SLICE_COL, F.col(_SLICE_COL) * 2 + is_after_midpoint.cast("int")
        )
    is_shared = (
        get_slice_bound(boundary.shared_from for boundary in boundaries) <= key
    ).eqNullSafe(True)
    return df.withColumns(
        {_SHARED_COL: is_shared, _SLICE_COL: F.zeroifnull(_SLICE_COL)}
    ).drop("_sort_key")


def _build_sort_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct of `keys` and `order`, with timestamps as microseconds for lossless JSON."""
    dtypes = dict(df.dtypes)
    return F.struct(
        *(
            (F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)).alias(
                f"c{i}"
            )
            for i, name in enumerate([*keys, *order])
        )
    )


def _hash_group_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _build_partition_window(columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*columns or [F.lit(0)])
