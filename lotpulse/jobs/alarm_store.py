"""Job that rebuilds the alarm table from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.thresholds import CRITICAL, WARNING
from lotpulse.operators.alarms import alarm_log
from lotpulse.sources.stores import PartitionedTable


def write_alarm_log(
    readings: DataFrame, rules: DataFrame, acks: DataFrame, path: str
) -> DataFrame:
    """Overwrite a table with all alarms and their acknowledged flags, and return its contents.

    The previous log is kept until the new one is written, so the job is safe to rerun at any time.
    """
    alarms = alarm_log(readings, rules, acks)
    spark = readings.sparkSession
    schema = alarms.schema.toDDL()
    table = PartitionedTable(spark, path, schema, "severity", F.col("severity"))
    table.create()
    table.rebuild_partitions(alarms, [CRITICAL, WARNING])
    return table.read()
