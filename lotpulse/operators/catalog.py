"""Enrich readings with units, descriptions and valid ranges from the sensor catalog.

Sensor types are matched exactly, so joins are sensitive to case and whitespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.values import LOCATION_FIELDS, clamp, is_finite
from lotpulse.plans.lookups import broadcast_if_small
from lotpulse.schemas import SECTION_KEY

# Default parking lot, floor and section for values without a location.
DEFAULT_LOCATION = ("A", "1", "B")


def filter_registered_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep only readings whose sensor type is in the catalog."""
    registered_types = broadcast_if_small(catalog.select("sensor_type"))
    return readings.join(registered_types, "sensor_type", "left_semi").select(
        *readings.columns
    )


def join_units(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's `unit`, defaulting to an empty string for unregistered types."""
    units = broadcast_if_small(catalog.select("sensor_type", "unit"))
    return readings.join(units, "sensor_type", "left").fillna({"unit": ""})


def join_ranges(
    readings: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `range_min` and `range_max`. Unregistered types are dropped unless `how` is `left`."""
    ranges = broadcast_if_small(catalog.select("sensor_type", "range_min", "range_max"))
    return readings.join(ranges, "sensor_type", how)


def filter_readings_in_range(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep readings within their type's range (inclusive) and add the range columns."""
    in_range = F.col("value").between(F.col("range_min"), F.col("range_max"))
    return join_ranges(readings, catalog).where(in_range)


def clamp_to_range(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clamp each `value` to its type's range, adding `raw_value` and a `was_clamped` flag."""
    clamped_value = clamp(F.col("raw_value"), F.col("range_min"), F.col("range_max"))
    return (
        join_ranges(readings.withColumnRenamed("value", "raw_value"), catalog, "left")
        .withColumn("value", clamped_value)
        .withColumn("was_clamped", ~F.col("value").eqNullSafe(F.col("raw_value")))
        .select(*readings.columns, "raw_value", "was_clamped")
    )


def enrich_readings(
    readings: DataFrame,
    catalog: DataFrame,
    default_location: tuple[str, str, str] = DEFAULT_LOCATION,
) -> DataFrame:
    """Enrich raw readings with metadata and a location. Unregistered types are dropped.

    `metadata` comes from the catalog. Rows missing all location fields get `default_location`.
    """
    location = F.struct(
        *(
            F.lit(value).alias(field)
            for field, value in zip(SECTION_KEY, default_location)
        )
    )
    if "location" in readings.columns:
        location = F.when(F.coalesce(*LOCATION_FIELDS).isNull(), location).otherwise(
            F.col("location")
        )
    metadata = F.create_map(F.lit("unit"), "unit", F.lit("description"), "description")
    metadata_lookup = broadcast_if_small(
        catalog.select("sensor_type", metadata.alias("metadata"))
    )
    return readings.join(metadata_lookup, "sensor_type").withColumn(
        "location", location
    )


def convert_samples_to_readings(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert device samples to publishable readings by clamping and enriching them."""
    valid_samples = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return enrich_readings(
        clamp_to_range(valid_samples, catalog).select(*samples.columns), catalog
    )


def convert_overrides_to_readings(
    overrides: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Convert finite manual overrides to readings, unclamped so that staff can set any value."""
    return enrich_readings(overrides.where(is_finite()), catalog).withColumns(
        {"sensor_id": F.lit(None).cast("string"), "origin": F.lit("manual")}
    )


def merge_overrides(
    readings: DataFrame, overrides: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append one reading per valid override. Existing readings are not replaced."""
    return readings.unionByName(
        convert_overrides_to_readings(overrides, catalog), allowMissingColumns=True
    )
