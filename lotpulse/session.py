"""Spark session settings and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from lotpulse.sources.paths import ScratchDirectory, StorePath

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Microsecond timestamps have Parquet statistics, which let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up checkpoints in the shared directory once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each streaming query runs in its own session. These settings let them share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes, but keys take many times more space in a hash table.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 32 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * 1024 * 1024,
}


def build_session(
    app_name: str = "lotpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings. Streams started in the block keep them while they run."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes for operations that hold every input key in memory.

    Session settings that are already below the caps are left unchanged.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        name: str(min(max_bytes, parse_bytes(spark.conf.get(name))))
        for name, max_bytes in _SMALL_PARTITION_SETTINGS.items()
    }
    return temporary_settings(spark, sizes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    The path comes from `spark.checkpoint.dir` or the existing checkpoint directory. If neither is
    set, local mode falls back to a temporary directory and other modes raise `ValueError`.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lotpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for one run's tables and checkpoints.

    The path is inside a dedicated scratch directory that is deleted when the application exits.
    """
    scratch_dir = ScratchDirectory(
        StorePath(spark, ensure_shared_dir(spark)), f"workspace-{uuid.uuid4().hex}"
    )
    scratch_dir.remove_at_exit()
    return str(scratch_dir / label)
