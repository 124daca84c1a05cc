"""Run order-dependent streaming jobs as batch plans that persist one state row per key.

Spark's per-key state functions would send all rows of a hot sensor or section to one task, whereas
a batch plan can pre-aggregate them and spread them across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.plans.lookups import broadcast_if_small, join_lookup
from lotpulse.plans.reuse import CacheScope, cache_scope
from lotpulse.sources.stores import BatchLog
from lotpulse.streaming.sinks import Trigger, numbered_batch_sink

# Write a full state snapshot every N batches and deltas otherwise. Checkpoints rely on this value.
FULL_COPY_EVERY = 20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchState:
    """State from earlier batches. The latest row per key in `versions` is the current state."""

    versions: DataFrame
    keys: Sequence[str]

    def all(self) -> DataFrame:
        """Return the latest state row for every key."""
        latest = F.max_by(F.struct("*").dropFields("batch_id"), "batch_id")
        return (
            self.versions.groupBy(*self.keys).agg(latest.alias("row")).select("row.*")
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Return the latest state row for each key in `df`.

        If the key set is small enough to broadcast, state for other keys is not shuffled.
        """
        key = F.struct(*self.keys)
        lookup_keys = broadcast_if_small(df.select(key.alias("wanted")).distinct())
        matched_versions = self.versions.join(
            lookup_keys, key == F.col("wanted"), "left_semi"
        )
        return BatchState(matched_versions, self.keys).all()


def stateful_batch_sink(
    df: DataFrame,
    process_batch: Callable[[DataFrame, BatchState, int, CacheScope], DataFrame],
    state_schema: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
    still_needed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Run `process_batch(batch, state, batch_id, cache)` on each micro-batch.

    The callback returns the changed state rows. These are stored in the checkpoint by batch ID, so
    a replayed batch sees the same input state. A full snapshot retains only the rows returned by
    `still_needed` and allows earlier batches to be pruned.
    """
    state_path = f"{checkpoint}/carried"
    state_log = BatchLog(
        df.sparkSession, state_path, state_schema, keep_last=FULL_COPY_EVERY + 1
    )
    state_log.create()

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        previous_id = batch_id - 1
        versions = state_log.read_batches(
            previous_id - previous_id % FULL_COPY_EVERY, previous_id
        )
        with cache_scope() as cache:
            state_df = process_batch(batch, BatchState(versions, keys), batch_id, cache)
            if batch_id and batch_id % FULL_COPY_EVERY == 0:
                updates = state_df.withColumn("batch_id", F.lit(batch_id)).select(
                    *versions.columns
                )
                state_df = still_needed(BatchState(versions.union(updates), keys).all())
            state_log.append(state_df, batch_id)

    return numbered_batch_sink(df, run_batch, checkpoint, trigger, mode)


class LateRowsTable:
    """Side table for rows that arrived too late to process. Logs a warning per affected batch."""

    def __init__(
        self, template_df: DataFrame, path: str | None, checkpoint: str
    ) -> None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in template_df.dtypes)
        self._table = BatchLog(
            template_df.sparkSession, path or f"{checkpoint}/late", schema
        )
        self._table.create()

    def report(self, late_df: DataFrame, batch_id: int) -> None:
        """Append a batch's late rows, if any, and log a warning."""
        if count := late_df.count():
            self._table.append(late_df, batch_id)
            _log.warning(
                "%d rows of batch %d came too late: %s",
                count,
                batch_id,
                self._table.path,
            )

    def set_aside(
        self,
        batch: DataFrame,
        position: Column,
        high_water_marks: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Write late rows to the table and return the remaining rows.

        A row is late if its `position` is below its key's high-water mark. `high_water_marks` holds
        the key columns and a `reached` column with the highest position processed for that key.
        """
        marks_ahead = high_water_marks.where(
            F.col("reached") > batch.agg(F.min(position)).scalar()
        )
        if marks_ahead.isEmpty():
            return batch
        joined = join_lookup(
            batch, marks_ahead, high_water_marks.drop("reached").columns, "reading_id"
        )
        is_late = (position < F.col("reached")).eqNullSafe(True)
        self.report(joined.where(is_late), batch_id)
        return joined.where(~is_late).select(*batch.columns)
