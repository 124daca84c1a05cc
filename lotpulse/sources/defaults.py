"""Default sensor catalog and alarm rules for sites that don't define their own."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotpulse import schemas

# Sensor type, unit, description, valid range, and the default value shown before the first reading.
STANDARD_CATALOG = (
    ("occupancy", "%", "Fraction of bays in use", 0.0, 1.0, 0.0),
    ("distance", "cm", "Gap to the nearest vehicle", 0.0, 500.0, 100.0),
    ("temperature", "°C", "Air temperature", -10.0, 50.0, 25.0),
    ("light", "lux", "Illuminance", 0.0, 1000.0, 500.0),
    ("cars_per_sqm", "cars/m²", "Vehicles per square metre", 0.0, 0.5, 0.1),
    ("avg_speed", "km/h", "Mean speed of moving vehicles", 0.0, 20.0, 5.0),
    ("co2_level", "ppm", "Carbon dioxide in the air", 300.0, 2000.0, 400.0),
    ("noise_level", "dB", "Sound pressure", 30.0, 100.0, 50.0),
    ("humidity", "%", "Moisture in the air", 0.0, 100.0, 50.0),
    ("wait_time", "min", "Time needed to find a bay", 0.0, 30.0, 5.0),
)

# Sensor type, breach direction, inclusive warning and critical thresholds, and their messages.
STANDARD_RULES = (
    (
        "distance",
        "low",
        20.0,
        0.0,
        "Vehicles are very close",
        "Vehicles are in contact",
    ),
    ("temperature", "high", 35.0, 40.0, "It is getting hot", "It is dangerously hot"),
    ("cars_per_sqm", "high", 0.3, 0.4, "Space is getting tight", "No space is left"),
    ("avg_speed", "high", 10.0, 15.0, "Traffic is fast", "Traffic is dangerously fast"),
    ("co2_level", "high", 1000.0, 1500.0, "The air is stale", "The air is unsafe"),
    ("noise_level", "high", 70.0, 80.0, "It is loud", "It is harmfully loud"),
    (
        "wait_time",
        "high",
        15.0,
        20.0,
        "Bays are hard to find",
        "Bays can hardly be found",
    ),
)


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog of the ten standard sensor types."""
    return _create_arrow_dataframe(spark, STANDARD_CATALOG, schemas.CATALOG)


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the standard alarm rules. Occupancy, light and humidity have no thresholds."""
    return _create_arrow_dataframe(spark, STANDARD_RULES, schemas.RULES)


def _create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so micro-batches can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, zip(*rows)))), struct_type
    )
