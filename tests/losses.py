"""Helpers for simulating executor loss in a single-executor Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def simulate_executor_data_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and every second map output of each shuffle."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    block_manager = spark_env.blockManager()
    map_output_tracker = spark_env.mapOutputTracker()
    for rdd_id in sc._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    shuffle_statuses = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        map_output_tracker.shuffleStatuses().values().toList()
    )
    for status in shuffle_statuses:
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager.shuffleServerId())
    map_output_tracker.incrementEpoch()


def assert_recovers(result: DataFrame) -> None:
    """Assert that the result is non-empty and unchanged after half of its map tasks are rerun."""
    expected = sorted(map(repr, result.collect()))
    simulate_executor_data_loss(result.sparkSession)
    assert expected and sorted(map(repr, result.collect())) == expected
