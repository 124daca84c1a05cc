"""Shuffle, input and memory metrics for Spark actions. Assumes a local-mode session."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total size in bytes of the shuffle files it creates."""
    sizes_before = _get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in sizes_before
    )


def measure_peak_task_memory(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run `action` and return the peak execution memory (sort, aggregate, join) of any task."""
    return max(
        task["Peak Execution Memory"]
        for task in _collect_task_metrics(spark, action, log_dir)
    )


def measure_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run `action` and return the total number of rows read by its scans."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, action, log_dir)
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run `action` and return the maximum number of shuffle records written by a single task."""
    tasks = _collect_task_metrics(spark, action, log_dir)
    return max(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run `action` with event logging to `log_dir` and return the metrics for each task."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = jvm.org.apache.spark.SparkConf(False)
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirs():
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data"):
            # Spark deletes old shuffle files in the background, so the file may no longer exist.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes
