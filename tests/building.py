"""Helpers for building synthetic test rows and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotpulse import schemas

START = datetime(2025, 3, 11, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)
NAN = float("nan")
INF = float("inf")


def time_at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def place(
    lot: str | None = "A", floor: str | None = "1", section: str | None = "B"
) -> dict:
    """Build a location struct as a dictionary."""
    return {"parking_lot": lot, "floor": floor, "section": section}


def reading(value: float | None, minute: float = 0, **fields: object) -> dict:
    """Build a temperature reading received at its event time. `fields` override the defaults."""
    defaults = {
        "sensor_id": "s1",
        "sensor_type": "temperature",
        "event_time": time_at(minute),
        "received_at": time_at(minute),
        "location": place(),
        "origin": "sensor",
    }
    return {**defaults, "value": value, **fields}


def make_payload(value: object, minute: float = 0, **fields: object) -> bytes:
    """Build the JSON payload for a temperature reading. `fields` override the defaults."""
    timestamp = time_at(minute).replace(tzinfo=None).isoformat()
    defaults = {
        "timestamp": timestamp,
        "sensor_type": "temperature",
        "location": place(),
    }
    return json.dumps({**defaults, "value": value, **fields}).encode()


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and dict or tuple rows. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and dict or tuple rows. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def assign_reading_ids(rows: Iterable[Mapping]) -> list[dict]:
    """Set `reading_id` to each row's 1-based position unless the row already has one."""
    return [
        {"reading_id": reading_id, **row}
        for reading_id, row in enumerate(rows, start=1)
    ]


def readings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of readings, assigning IDs where they are missing."""
    return make_dataframe(spark, schemas.READINGS, assign_reading_ids(rows))


def make_message(message_id: int, payload: bytes | None, minute: float = 0) -> dict:
    """Build a raw message received at `minute`."""
    position = {"topic_partition": 0, "topic_offset": message_id}
    return {
        "message_id": message_id,
        **position,
        "received_at": time_at(minute),
        "payload": payload,
    }


def messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Build a DataFrame of raw messages with sequential IDs starting at 0."""
    return make_dataframe(
        spark, schemas.MESSAGES, [make_message(*pair) for pair in enumerate(payloads)]
    )
