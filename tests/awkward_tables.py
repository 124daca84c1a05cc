"""Generate a small synthetic dataset dominated by edge cases.

Timestamps fall on a coarse grid, or one microsecond off it, to produce ties and hit every boundary.
Values fall on thresholds and range limits. The tables are skewed toward one sensor, one duplicated
reading and one payload, and the configuration has swapped thresholds and an empty sensor type.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lotpulse.plans.ordered import MIN_SLICE_ROWS_SETTING
from lotpulse.schemas import TABLES
from lotpulse.sources.defaults import STANDARD_CATALOG, STANDARD_RULES
from tests.building import (
    INF,
    NAN,
    TICK,
    make_arrow_table,
    time_at,
    make_payload,
    place,
)

# Lower the large-group threshold to a few dozen rows so that even these small tables get split.
SMALL_SLICE_CONF = {MIN_SLICE_ROWS_SETTING: "30"}

_VALUES_BY_SENSOR_TYPE = {
    "distance": [-0.001, 0.0, 2.675, 20.0, 20.01, 49.995, 50.0, 100.0, 500.0],
    "temperature": [-10.0, 25.0, 31.0, 34.99, 35.0, 40.0, 50.0, 60.0],
    "avg_speed": [0.0, 5.0, 7.0, 10.0, 15.0],
    "co2_level": [300.0, 1000.0, 1500.0, 1234567.125],
    "occupancy": [0.0, 0.25, 1.0, 1.5],
    "light": [100.0, 400.0, 600.0, 900.0],
    "": [0.0, 5.0],
    "Distance ": [1.0],
    None: [1.0],
}
_INVALID_VALUES = [None, NAN, INF, -INF]
_PARKING_LOTS = ["A", "A", "A", 'Süd, "Nord"', "a", "", None]
_BAD_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
    datetime(1970, 1, 1, tzinfo=timezone.utc),
    # In New York, this wall-clock time is skipped by daylight saving.
    datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
    datetime(2026, 3, 11, tzinfo=timezone.utc),
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[1]",
    b"\xff\xfe",
    b'{"value": 1',
    b"not json",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write each table to `output_dir` as multiple Parquet files with rows in random order."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    rows_by_table = {
        "sensor_readings": readings,
        "sensor_messages": _generate_messages(rng),
        "sensor_samples": _generate_minimal_readings(rng),
        "manual_overrides": _generate_minimal_readings(rng),
        "alarm_acks": _generate_acks(rng, readings),
        "rule_changes": _generate_rule_changes(rng),
        "aggregate_writes": [
            (write_id, time_at(rng.randrange(3)), *window)
            for write_id, window in enumerate(_windows(rng) + _windows(rng))
        ],
        "sensor_aggregates": _windows(rng),
        "sensor_catalog": list(STANDARD_CATALOG),
        "alarm_rules": [
            *STANDARD_RULES,
            ("light", "high", 900.0, 600.0, "Bright", "Too bright"),
            ("", "low", 1.0, -1.0, "Nameless and low", "Nameless and very low"),
        ],
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(TABLES[name], rows[part::3]), path)


def _jitter_timestamp(rng: Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice([-TICK, TICK, *[timedelta(0)] * 6])


def _generate_measurement(rng: Random) -> dict:
    sensor_type = rng.choice(
        [*_VALUES_BY_SENSOR_TYPE, *["distance"] * 5, "temperature", "avg_speed"]
    )
    value = rng.choice(
        _INVALID_VALUES if rng.random() < 0.08 else _VALUES_BY_SENSOR_TYPE[sensor_type]
    )
    location_fields = (
        rng.choice(_PARKING_LOTS),
        rng.choice([*"1112", None]),
        rng.choice([*"BBBC", None]),
    )
    location = rng.choice(
        [None, place(None, None, None), *[place(*location_fields)] * 18]
    )
    sensor_id = rng.choice([*["gate"] * 5, "s1", "é", "Z", "", None])
    return {
        "sensor_id": sensor_id,
        "sensor_type": sensor_type,
        "value": value,
        "location": location,
    }


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for reading_id in rng.sample(range(-50, 5000), 1500):
        minute = rng.choice([rng.randrange(-6, 30), 5 * rng.randrange(130)])
        lag = rng.choice([*[0] * 10, -1, -2, 1, 2, 5, 15, 60, 61, 24 * 60])
        event_time = _jitter_timestamp(rng, time_at(minute - lag))
        rows.append(
            {
                "reading_id": reading_id,
                **_generate_measurement(rng),
                "event_time": (
                    rng.choice(_BAD_TIMESTAMPS) if rng.random() < 0.04 else event_time
                ),
                "received_at": _jitter_timestamp(rng, time_at(minute)),
                "metadata": rng.choice(
                    [None, {}, {"unit": None}, {"unit": "cm", "n": '"\n'}]
                ),
                "origin": rng.choice(["sensor", "manual"]),
            }
        )
    stuck_reading = {**rows[0], "sensor_id": "frozen", "sensor_type": "temperature"}
    for step in range(200):
        timestamps = {
            "event_time": time_at(step // 3 * 10),
            "received_at": time_at(step // 3 * 10),
        }
        value = 41.0 if step > 60 else float(step % 19 < 10)
        rows.append(
            {**stuck_reading, **timestamps, "reading_id": 6000 + step, "value": value}
        )
    hot_key_row = {
        **rows[1],
        "reading_id": 7000,
        "sensor_type": "distance",
        "value": 0.0,
    }
    return [*rows, *rng.sample(rows, 200), *[hot_key_row] * 500]


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for message_id in range(500):
        minute = 24 * 60 + rng.choice([0.5, 5 * rng.randrange(-25, 25)])
        payload = make_payload(
            minute=minute - rng.choice([0, 0, 3, 2000]), **_generate_measurement(rng)
        )
        bad_payloads = [
            *_MALFORMED_PAYLOADS,
            make_payload("12.5"),
            make_payload(1, timestamp="2025-02-30T00:00:00"),
        ]
        rows.append(
            {
                "message_id": message_id,
                "topic_partition": rng.choice([0, 0, 0, 1, 2]),
                "topic_offset": rng.choice([rng.randrange(140), rng.randrange(30_000)]),
                "received_at": _jitter_timestamp(rng, time_at(minute)),
                "payload": rng.choice(
                    [
                        payload,
                        payload,
                        payload,
                        make_payload(45),
                        rng.choice(bad_payloads),
                    ]
                ),
            }
        )
    return rows


def _generate_minimal_readings(rng: Random) -> list[dict]:
    return [
        {
            "reading_id": i,
            **_generate_measurement(rng),
            "event_time": _jitter_timestamp(rng, time_at(i % 9)),
        }
        for i in range(200)
    ]


def _generate_acks(rng: Random, readings: list[dict]) -> list[tuple]:
    acks = [(i, time_at(i)) for i in range(0, 200, 3)]
    for row in rng.sample(readings, 1200):
        ack_delay = timedelta(minutes=rng.choice([-1, 0, 7, 15, 16, 300]))
        acks.append(
            (row["reading_id"], _jitter_timestamp(rng, row["received_at"] + ack_delay))
        )
    return acks


def _generate_rule_changes(rng: Random) -> list[tuple]:
    changes = []
    for change_id in range(80):
        sensor_type = rng.choice(["distance", "temperature", "occupancy"])
        thresholds = rng.choices([None, *_VALUES_BY_SENSOR_TYPE[sensor_type]], k=2)
        lot = rng.choice(["A", ""])
        changed_at = time_at(5 * rng.randrange(12))
        changes.append((change_id, lot, sensor_type, *thresholds, changed_at))
    return changes


def _windows(rng: Random) -> list[tuple]:
    keys = set()
    for _ in range(400):
        start = rng.choice([-30 * 60, -18 * 60, 0, 24 * 60]) + rng.randrange(-40, 40)
        end = start + rng.choice([*[1] * 12, -1, 0, 0.5, 7])
        keys.add(
            (rng.choice(["co2_level", "distance", ""]), time_at(start), time_at(end))
        )
    return [(*key, *rng.choices([None, NAN, 1.0, 2.0], k=3)) for key in sorted(keys)]
