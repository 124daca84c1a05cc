"""Output tables stored as plain partitioned Parquet, readable by any engine.

Updates use Spark's dynamic partition overwrite. Tasks write to a staging directory, and the
affected partitions are swapped in only after all tasks succeed, so a failed job or a lost executor
leaves the table unchanged. Writes are idempotent.

The swap itself is not atomic. New rows derived from existing ones are therefore first staged in the
table's `_pending` directory, and the next writer applies any fully staged changes left there.
Concurrent writers to one table are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotpulse import schemas
from lotpulse.functions.times import utc_date
from lotpulse.plans.lookups import is_broadcastable
from lotpulse.plans.repeats import deduplicate_by_id
from lotpulse.plans.reuse import cached
from lotpulse.session import use_small_partitions, temporary_settings
from lotpulse.sources.paths import ScratchDirectory, StorePath

# Up to this many partitions, writing one file per task per partition is cheaper than a shuffle.
_MAX_UNSORTED_PARTITIONS = 16

# Each task keeps one writer open per partition instead of sorting by the partition column first.
# If a task sees more partitions than the limit, Spark falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_UNSORTED_PARTITIONS + 1)
}

# A pending change holds staged rows, a directory per partition to truncate, and a status marker.
_PENDING = "_pending"
_ROWS = "rows"
_EMPTIED = "emptied"
_READY = "ready"
_DONE = "done"


class UpsertTarget(Protocol):
    """A table that supports upserts by key with last-write-wins semantics."""

    def create(self) -> object:
        """Prepare the table for writing."""

    def upsert(self, df: DataFrame) -> None:
        """Update rows whose keys match `df`, and insert rows with new keys."""

    def read(self) -> DataFrame:
        """Read the table."""


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return a hash bucket expression for partitioning tables that have no date column."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


class PartitionedTable:
    """A Parquet table with a declared schema and one derived partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        partition_expr: Column,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition = partition
        self._derived_as = partition_expr
        self._folder = StorePath(spark, path)
        self._empty = create_empty_dataframe(spark, schema)
        self.columns = self._empty.columns
        self._stored_schema = self._with_partition(self._empty).schema

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if missing, optionally from `initial_df`, then apply pending changes.

        Every job calls this before reading the table to modify it.
        """
        if initial_df is None:
            self._folder.make_folder()
        else:
            df = self._arranged(self._with_partition(initial_df))
            self._writer(df).mode("ignore").save(self.path)
        self._finish_pending()

    def scan(self) -> DataFrame:
        """Read the table with its partition column, allowing filters to prune partitions."""
        return self.spark.read.schema(self._stored_schema).parquet(self.path)

    def read(self) -> DataFrame:
        """Read the table's declared columns."""
        return self.scan().select(*self.columns)

    def replace_partitions(self, df: DataFrame, to_truncate: Sequence = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate those in `to_truncate`.

        `df` may read from this table: it is staged first, so an interruption cannot lose data.
        """
        staging = ScratchDirectory(self._folder / _PENDING, uuid.uuid4().hex)
        self._with_partition(df).write.parquet(str(staging / _ROWS))
        for value in to_truncate:
            (staging / _EMPTIED / self._folder_name(value)).make_folder()
        (staging / _READY).make_folder()
        self._apply(staging)
        staging.remove()

    def rebuild_partitions(
        self, df: DataFrame, partition_values: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others in `partition_values`.

        This skips `_pending`, so use it only for rows that a rerun can recompute from other data.
        """
        dir_names = map(self._folder_name, partition_values)
        old_files = {name: (self._folder / name).names() for name in dir_names}
        self._overwrite(self._with_partition(df))
        for name, files in old_files.items():
            if files and files == (self._folder / name).names():
                self._write_no_rows(name)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of `df`, one per partition directory."""
        values_df = df.select(self._derived_as).distinct()
        return [value for (value,) in values_df.collect()]

    def read_partitions(self, partition_values: Sequence) -> DataFrame:
        """Read the given partitions, pruning the rest."""
        return self.scan().where(self._is_in(partition_values)).select(*self.columns)

    def _finish_pending(self) -> None:
        pending = self._folder / _PENDING
        for name in pending.names():
            if (pending / name / _READY).exists():
                self._apply(pending / name)

    def _apply(self, staging: StorePath) -> None:
        self._overwrite(
            self.spark.read.schema(self._stored_schema).parquet(str(staging / _ROWS))
        )
        for name in (staging / _EMPTIED).names():
            self._write_no_rows(name)
        (staging / _READY).rename(staging / _DONE)

    def _write_no_rows(self, partition_dir: str) -> None:
        """Truncate a partition by writing a zero-row file, as dynamic overwrite can't clear one."""
        empty_df = self._empty.drop(self.partition)
        empty_df.write.mode("overwrite").parquet(str(self._folder / partition_dir))

    def _folder_name(self, value: object) -> str:
        return f"{self.partition}={value}"

    def _is_in(self, partition_values: Sequence) -> Column:
        partition = F.col(self.partition)
        is_listed = partition.isin(
            [value for value in partition_values if value is not None]
        )
        return is_listed | partition.isNull() if None in partition_values else is_listed

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, self._derived_as).select(
            *(name for name in self.columns if name != self.partition), self.partition
        )

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(self._arranged(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").partitionBy(self.partition)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files and split skewed partitions across tasks.
        return df.hint("rebalance", self.partition)


class KeyedTable(PartitionedTable):
    """A table with one row per key. Rows with the same key must fall in the same partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str,
        partition_expr: Column,
    ) -> None:
        super().__init__(spark, path, schema, partition, partition_expr)
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, rewriting only the affected partitions. Its keys must be unique."""
        self._finish_pending()
        with cached(df.select(*self.columns)) as updates:
            partitions = self.partitions_of(updates)
            if partitions:
                unchanged = self.read_partitions(partitions).join(
                    updates, self.keys, "left_anti"
                )
                self.replace_partitions(unchanged.unionByName(updates))

    def insert_missing(self, df: DataFrame, time_col: str) -> None:
        """Append one row per key not yet in the table, without rewriting existing files.

        Rows sharing a key must have the same non-null `time_col` value. Only existing rows within
        the input's time range are read, and only keys are compared; full rows are shuffled only
        once some are known to be missing.
        """
        micros = F.unix_micros(time_col)
        time_ranges = (
            df.groupBy(self._derived_as).agg(F.min(micros), F.max(micros)).collect()
        )
        if not time_ranges:
            return
        partitions, starts, ends = zip(*time_ranges)
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound)) for bound in (min(starts), max(ends))
        )
        existing = self.read_partitions(partitions).where(
            F.col(time_col).between(min_ts, max_ts)
        )
        existing_keys = existing.select(*self.keys)
        if existing_keys.isEmpty():
            self._append(self._one_per_key(df), len(partitions))
            return
        new_keys = (
            df.select(*self.keys).distinct().join(existing_keys, self.keys, "left_anti")
        )
        with cached(new_keys):
            with use_small_partitions(df.sparkSession):
                can_broadcast = is_broadcastable(new_keys)
            if can_broadcast:
                new_rows = df.join(F.broadcast(new_keys), self.keys, "left_semi")
                inserts = new_rows.dropDuplicates(self.keys)
            else:
                inserts = self._one_per_key(df).join(new_keys, self.keys, "left_semi")
            self._append(inserts, len(partitions))

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(self.keys)

    def _append(self, df: DataFrame, num_partitions: int) -> None:
        df = self._with_partition(df)
        output = self._arranged(df) if num_partitions > _MAX_UNSORTED_PARTITIONS else df
        self._writer(output).mode("append").save(self.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df).sortWithinPartitions(self.partition, *self.keys)


class ArchiveTable(KeyedTable):
    """A table with a single key column, optimized for large batches of wide rows.

    Duplicates are detected by key, so only candidate duplicates are sorted for comparison. When a
    new batch spans few partitions, all other rows are written without a shuffle.
    """

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        (key,) = self.keys
        return deduplicate_by_id(df, key)

    def _append(self, df: DataFrame, num_partitions: int) -> None:
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            super()._append(df, num_partitions)


class ExpiringTable(PartitionedTable):
    """A table that supports deleting expired rows. Partition values must not be null.

    It is intended for wide rows that arrive roughly in partition order, so they are written
    without a shuffle or a sort.
    """

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Create or recover the table, writing `initial_df` without a shuffle or a sort."""
        with temporary_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            super().create(initial_df)

    def expire(self, condition: Column, partition_filter: Column) -> None:
        """Delete rows matching `condition` and `partition_filter` by rewriting their partitions."""
        self._finish_pending()
        is_expired = condition.eqNullSafe(True)
        partitions = (
            self.scan()
            .where(partition_filter)
            .groupBy(self.partition)
            .agg(
                F.bool_or(is_expired).alias("some"), F.bool_and(is_expired).alias("all")
            )
            .where("some")
            .collect()
        )
        if partitions:
            rewrite_df = self.read_partitions(
                [row[0] for row in partitions if not row["all"]]
            )
            to_truncate = [row[0] for row in partitions if row["all"]]
            self.replace_partitions(rewrite_df.where(~is_expired), to_truncate)

    def _overwrite(self, df: DataFrame) -> None:
        with temporary_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            super()._overwrite(df)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df


class SnapshotTable(PartitionedTable):
    """A table published as a full snapshot. The old version remains until the next is written."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema, "version", F.lit("current"))

    def publish(self, df: DataFrame) -> None:
        """Replace the snapshot with `df`. If `df` is empty, the previous version is kept."""
        self.rebuild_partitions(df)


class BatchLog(PartitionedTable):
    """A table partitioned by micro-batch, which makes batch replays idempotent.

    With `keep_last`, that many partitions form a ring buffer and older batches are overwritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep_last: int | None = None
    ) -> None:
        partition_expr = (
            F.col("batch_id") % keep_last if keep_last else F.col("batch_id")
        )
        super().__init__(
            spark, path, f"{schema}, batch_id bigint", "batch", partition_expr
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch."""
        self.rebuild_partitions(
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Read all retained batches, without `batch_id`."""
        return super().read().drop("batch_id")

    def read_batches(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Read an inclusive range of batches, with their `batch_id`."""
        if last_batch_id < 0:
            return self._empty
        return (
            super()
            .read()
            .where(F.col("batch_id").between(first_batch_id, last_batch_id))
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table in an external database that treats appends as upserts on its primary key.

    A file format with a `path` option can be used instead, provided no key is written twice.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    schema: str

    def create(self) -> None:
        """Do nothing: the table and its replication are defined in the database."""

    def upsert(self, df: DataFrame) -> None:
        """Write `df` through the connector."""
        writer = self._declared(df).write.format(self.format).options(**self.options)
        writer.mode("append").save()

    def read(self) -> DataFrame:
        """Read the table, including other writers' rows. Filters push down to the connector."""
        reader = self.spark.read.format(self.format).options(**self.options)
        # Database connectors reject a user-specified schema, while file sources may need one.
        configured_reader = (
            reader.schema(self.schema) if "path" in self.options else reader
        )
        return self._declared(configured_reader.load())

    def _declared(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))


def open_aggregate_table(
    spark: SparkSession, path: str, with_counts: bool = False
) -> KeyedTable:
    """Open the aggregate table, keyed by sensor type and window, partitioned by UTC window date."""
    schema = schemas.COUNTED_AGGREGATES if with_counts else schemas.AGGREGATES
    window_date = utc_date("window_start")
    return KeyedTable(
        spark, path, schema, schemas.WINDOW_KEY, "window_date", window_date
    )


def get_or_create_aggregate_table(
    spark: SparkSession, path: str, history: DataFrame | None = None
) -> KeyedTable:
    """Open the aggregate table, creating it and loading `history` if it does not exist."""
    table = open_aggregate_table(spark, path)
    table.create(history)
    return table


def open_external_aggregate_table(
    spark: SparkSession, format: str, **options: str
) -> ConnectorTable:
    """Open an aggregate table in the data source specified by `format` and `options`."""
    return ConnectorTable(spark, format, options, schemas.AGGREGATES)


def open_cassandra_aggregate_table(
    spark: SparkSession, keyspace: str, table: str
) -> ConnectorTable:
    """Open a Cassandra aggregate table. Requires the Spark Cassandra connector on the classpath."""
    connector = "org.apache.spark.sql.cassandra"
    return open_external_aggregate_table(
        spark, connector, keyspace=keyspace, table=table
    )
