"""An append-only directory that supports multiple writers and streaming readers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotpulse.session import temporary_settings
from lotpulse.sources.paths import ScratchDirectory, StorePath

_PARTITION = "delivery"
_INCOMING = "_incoming"
_READY = "_ready"

# Without this, each task sorts its rows by the partition column, even though it is constant.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class DeliveryLog:
    """A log of named deliveries, each committed as an immutable subdirectory.

    Spark's file sink also provides exactly-once output, but it ties each directory to a single
    query and each query to a single directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._format = format
        self._folder = StorePath(spark, path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._folder.make_folder()

    def add(self, df: DataFrame, name: str, **options: str) -> None:
        """Write `df` as delivery `name`, unless that delivery already exists or `df` is empty."""
        partition_dir = f"{_PARTITION}={name}"
        target = self._folder / partition_dir
        if target.exists():
            self._complete(name, target)
            return
        staging = ScratchDirectory(
            self._folder / _INCOMING, f"{name}.{uuid.uuid4().hex}"
        )
        output = df.select(
            *StructType.fromDDL(self._schema).names, F.lit(name).alias(_PARTITION)
        )
        with temporary_settings(output.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            output.write.save(
                str(staging), self._format, "append", _PARTITION, **options
            )
        if (staging / partition_dir).exists():
            (staging / _READY).make_folder()
            (staging / partition_dir).rename(target)
        staging.remove()

    def read(self, **options: str) -> DataFrame:
        """Read all deliveries, plus any files added to the directory by external writers."""
        reader = self.spark.read.options(recursiveFileLookup="true", **options)
        return reader.load(self.path, self._format, self._schema)

    def follow(self, **options: str) -> DataFrame:
        """Read the directory as a stream, which can start before the first delivery."""
        self.create()
        reader = self.spark.readStream.options(recursiveFileLookup="true", **options)
        return reader.load(self.path, self._format, self._schema)

    def _complete(self, name: str, target: StorePath) -> None:
        """Finish any interrupted commit, since directory renames aren't atomic on object stores."""
        incoming = self._folder / _INCOMING
        for attempt in incoming.names():
            if (
                attempt.startswith(f"{name}.")
                and (incoming / attempt / _READY).exists()
            ):
                source = incoming / attempt / f"{_PARTITION}={name}"
                for file in source.names() - target.names():
                    (source / file).rename(target / file)
