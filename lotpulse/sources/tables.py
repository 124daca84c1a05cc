"""Access to the input tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotpulse import schemas


@dataclass(frozen=True)
class TableReader:
    """Reads tables from `folder` with their declared schemas. A table is a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table's files in place as a stream. File order is not guaranteed."""
        # The file stream source rejects a path to a single file, but accepts a glob matching one.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self.spark.readStream.schema(schemas.TABLES[name]).parquet(pattern)

    @property
    def messages(self) -> DataFrame:
        """Raw messages from the topic."""
        return self.read("sensor_messages")

    @property
    def readings(self) -> DataFrame:
        """Decoded but unvalidated readings. Rows sharing an ID are duplicates."""
        return self.read("sensor_readings")

    @property
    def samples(self) -> DataFrame:
        """Raw device values that have not been published yet."""
        return self.read("sensor_samples")

    @property
    def overrides(self) -> DataFrame:
        """Manual overrides of sensor values."""
        return self.read("manual_overrides")

    @property
    def acks(self) -> DataFrame:
        """Alarm acknowledgements from staff."""
        return self.read("alarm_acks")

    @property
    def rule_changes(self) -> DataFrame:
        """Thresholds configured for individual parking lots."""
        return self.read("rule_changes")

    @property
    def aggregate_writes(self) -> DataFrame:
        """Emitted window aggregates not yet merged into the stored history."""
        return self.read("aggregate_writes")

    @property
    def aggregates(self) -> DataFrame:
        """Historical per-minute aggregates."""
        return self.read("sensor_aggregates")

    @property
    def catalog(self) -> DataFrame:
        """The registered sensor types."""
        return self.read("sensor_catalog")

    @property
    def rules(self) -> DataFrame:
        """The default alarm thresholds."""
        return self.read("alarm_rules")
