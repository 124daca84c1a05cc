"""Message transports: a Kafka topic, or a directory of JSON Lines files that emulates one."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.sources.delivery_log import DeliveryLog

# Message IDs pack the offset above the partition bits, so they increase within a partition.
_PARTITION_BITS = 16

# Streaming consumers load each file whole to number its lines, so producers keep files small.
MAX_LINES_PER_FILE = 50_000

# This encoding maps every byte to a character, so malformed messages round-trip unchanged.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class Topic:
    """The format and options of a Spark data source with messages in its `value` column."""

    format: str
    options: Mapping[str, str]

    @classmethod
    def kafka(cls, servers: str, name: str, **options: str) -> Topic:
        """Return a Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""
        connection_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "topic": name,
        }
        return cls(
            "kafka", {**connection_options, "startingOffsets": "earliest", **options}
        )

    @classmethod
    def folder(cls, path: str, **options: str) -> Topic:
        """Return a multi-producer topic backed by UTF-8 text files with one message per line.

        Files are written with gzip unless the `compression` option names another codec or `none`.
        Readers accept both compressed and uncompressed files.
        """
        return _DirectoryTopic("text", {"path": path, **options})

    def write(self, messages: DataFrame, name: str | None = None) -> None:
        """Publish the `value` column as unkeyed messages.

        Directory writes are idempotent per `name`; repeated Kafka writes produce duplicates.
        """
        messages.write.format(self.format).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as strings in the `payload` column."""
        records = spark.read.format(self.format).options(**self.options).load()
        return records.select(F.col("value").cast("string").alias("payload"))

    def follow(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of raw messages for the streaming jobs."""
        records = spark.readStream.format(self.format).options(**self.options).load()
        return from_kafka_records(records)


class _DirectoryTopic(Topic):
    def write(self, messages: DataFrame, name: str | None = None) -> None:
        log, options = self._open(messages.sparkSession)
        options = {
            "maxRecordsPerFile": str(MAX_LINES_PER_FILE),
            "compression": "gzip",
            **options,
        }
        log.add(messages, name or f"batch-{uuid.uuid4().hex}", **options)

    def read(self, spark: SparkSession) -> DataFrame:
        log, options = self._open(spark)
        return log.read(**options).toDF("payload")

    def follow(self, spark: SparkSession) -> DataFrame:
        log, options = self._open(spark)
        return from_text_files(log.follow(wholetext="true", **options))

    def _open(self, spark: SparkSession) -> tuple[DeliveryLog, dict[str, str]]:
        options = dict(self.options)
        return (
            DeliveryLog(spark, options.pop("path"), "value string", self.format),
            options,
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages, deriving IDs from partition and offset."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def from_text_files(files: DataFrame) -> DataFrame:
    """Split whole text files into one raw message per line, with file mtime as `received_at`.

    The message ID is the file path's hash plus the line number, independent of content. Identical
    lines are therefore distinct messages, and IDs increase within a file and are stable on replay.
    """
    content = F.decode(F.col("value").cast("binary"), _BYTE_PRESERVING_ENCODING)
    lines = F.split(F.regexp_replace(content, r"\r?\n\z", ""), r"\r?\n")
    first_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2)
    return (
        files.where(F.col("value") != "")
        .select(
            first_id.alias("first_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.posexplode(lines).alias("number", "line"),
        )
        .select(
            (F.col("first_id") + F.col("number")).alias("message_id"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.col("number").cast("bigint").alias("topic_offset"),
            "received_at",
            F.encode("line", _BYTE_PRESERVING_ENCODING).alias("payload"),
        )
    )
