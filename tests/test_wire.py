"""Tests for payload decoding and encoding. The invalid payloads are synthetic."""

import json
import math
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotpulse import schemas
from lotpulse.operators import wire
from lotpulse.operators.feed_health import profile_payload_fields
from tests.building import (
    NAN,
    time_at,
    messages,
    make_payload,
    place,
    reading,
    readings,
)
from tests.comparing import assert_rows_equal, to_tuples

PAYLOAD_PREFIX = b'{"timestamp": "2025-03-11T00:00:00", "sensor_type": "light", '

REJECT_REASON_BY_PAYLOAD = {
    None: "malformed",
    b"": "malformed",
    b"  ": "malformed",
    b"null": "malformed",
    b"12": "malformed",
    b'"{}"': "malformed",
    b"[" + make_payload(1) + b"]": "malformed",
    make_payload(1)[:-1]: "malformed",
    make_payload(1) + b" trailing": "malformed",
    make_payload(1) + b"]}": "malformed",
    make_payload(1) + make_payload(2): "malformed",
    make_payload(1) + b"," + make_payload(2): "malformed",
    b"\xef\xbb\xbf" + make_payload(1): "malformed",
    make_payload(1).replace(b"temperature", b"temp\xffrature"): "malformed",
    make_payload(1).replace(b'"', b"'"): "malformed",
    make_payload("12.5"): "malformed",
    make_payload("NaN"): "malformed",
    make_payload("-Infinity"): "malformed",
    make_payload(""): "malformed",
    make_payload(True): "malformed",
    make_payload([1]): "malformed",
    make_payload("hot", sensor_type=None): "malformed",
    PAYLOAD_PREFIX + b'"value": 01}': "malformed",
    PAYLOAD_PREFIX + b'"value": 1,}': "malformed",
    PAYLOAD_PREFIX + b'"value": +Infinity}': "malformed",
    PAYLOAD_PREFIX + b'"value": 1, "extra": -INF}': "malformed",
    PAYLOAD_PREFIX + b'"value": 1, "location": {"floor": "1",}}': "malformed",
    PAYLOAD_PREFIX + b'"value": 1, "note": "raw\ttab"}': "malformed",
    PAYLOAD_PREFIX + b'"value": 1, "value": "x"}': "malformed",
    b"{}": "missing_type",
    make_payload(1, sensor_type=None, timestamp=None): "missing_type",
    make_payload(1).replace(b"sensor_type", b"Sensor_Type"): "missing_type",
    make_payload(None, timestamp=None): "bad_timestamp",
    make_payload(1, timestamp=1741651200): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11"): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11 00:00:00"): "bad_timestamp",
    make_payload(1, timestamp="2025-02-30T00:00:00"): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11T24:00:00"): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11T00:00:60"): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11T00:00:00\n"): "bad_timestamp",
    make_payload(1, timestamp="2025-03-11T00:00:00.1234567"): "bad_timestamp",
    make_payload(None): "bad_value",
    make_payload(NAN): "bad_value",
    make_payload(-math.inf): "bad_value",
    PAYLOAD_PREFIX + b'"value": 1e999}': "bad_value",
    PAYLOAD_PREFIX + b'"radio": {"value": 1}}': "bad_value",
    PAYLOAD_PREFIX + b'"value": 1, "value": null}': "bad_value",
    PAYLOAD_PREFIX + b'"value": "x", "value": 1}': None,
    PAYLOAD_PREFIX + b'"v\\u0061lue": 1}': None,
    PAYLOAD_PREFIX + b'"value": 1, "seal": 5, "rejected_text": "x", "items": 1}': None,
    b"\r\n " + make_payload(1) + b"\n": None,
    make_payload(1, sensor_type=""): None,
    make_payload(1, location="roof", metadata=[1]): None,
    make_payload(1, note='INF +Infinity "quoted" \\' * 3000, battery=NAN): None,
}


def decode_payloads(spark, *payloads):
    decoded_df = wire.decode_readings(messages(spark, payloads)).orderBy("message_id")
    return decoded_df.toArrow().column("reading").to_pylist()


def test_assigns_first_matching_reject_reason(spark):
    decoded_df = wire.decode_readings(messages(spark, REJECT_REASON_BY_PAYLOAD))
    assert (
        dict(to_tuples(decoded_df.select("payload", "reason")))
        == REJECT_REASON_BY_PAYLOAD
    )


def test_every_message_is_either_accepted_or_rejected(spark):
    valid_df, rejected_df = wire.quarantine_bad_records(
        wire.decode_readings(messages(spark, REJECT_REASON_BY_PAYLOAD))
    )
    ids_df = valid_df.select("reading_id").union(rejected_df.select("message_id"))
    assert_rows_equal(ids_df, zip(range(len(REJECT_REASON_BY_PAYLOAD))))


def test_unparseable_field_does_not_affect_other_fields(spark):
    location_json = json.dumps(place())
    [fields] = decode_payloads(
        spark, make_payload("hot", location=location_json, metadata={"unit": "°C"})
    )
    assert (fields["value"], fields["location"]) == (None, None)
    assert (fields["sensor_type"], fields["event_time"]) == ("temperature", time_at())
    assert fields["metadata"] == [("unit", "°C")]


def test_invalid_json_decodes_to_null(spark):
    assert decode_payloads(spark, make_payload(1)[:-1], make_payload(1) + b"x") == [
        None,
        None,
    ]


def test_duplicate_json_keys_use_last_value(spark):
    first, second = decode_payloads(
        spark,
        PAYLOAD_PREFIX
        + b'"sensor_type": "b", "metadata": {"unit": "x", "n": "1", "unit": "y"}}',
        PAYLOAD_PREFIX + b'"location": {"floor": "1"}, "location": 5}',
    )
    assert (first["sensor_type"], first["metadata"]) == (
        "b",
        [("n", "1"), ("unit", "y")],
    )
    assert second["location"] is None


def test_non_string_values_in_string_fields_decode_as_json_text(spark):
    [fields] = decode_payloads(
        spark, make_payload(1, sensor_id=[1], location=place(True, -2, 1.5))
    )
    assert (fields["sensor_id"], fields["location"]) == (
        "[1]",
        place("true", "-2", "1.5"),
    )


def test_timestamps_default_to_utc_unless_offset_is_given(spark):
    timestamps = [
        "2025-03-11T00:00:00.5",
        "2025-03-11T00:00:00.500Z",
        "2025-03-11T05:30:00.5+05:30",
    ]
    records = decode_payloads(
        spark, *(make_payload(1, timestamp=timestamp) for timestamp in timestamps)
    )
    assert [record["event_time"] for record in records] == [time_at(seconds=0.5)] * 3


def test_missing_received_at_defaults_to_clock_time(spark):
    readings_df = readings(spark, [reading(1.0, 1), reading(1.0, 2, received_at=None)])
    actual_df = wire.with_received_at(readings_df, F.lit(time_at(9))).select(
        "event_time", "received_at"
    )
    assert_rows_equal(actual_df, [(time_at(1), time_at(1)), (time_at(2), time_at(9))])


def test_recovers_only_quoted_numbers_and_bad_timestamps(spark):
    recoverable = [
        make_payload("-1.5e1", 7),
        make_payload(2, timestamp="no fix"),
        make_payload("3", timestamp=None),
    ]
    unrecoverable = [
        make_payload("NaN"),
        make_payload("12 cm"),
        make_payload("4", sensor_type=None),
        make_payload("5")[:-1],
    ]
    rejected_df = wire.get_rejected_messages(
        messages(spark, [*recoverable, *unrecoverable, make_payload(6)])
    )
    recovered_df = wire.recover_quarantined_readings(rejected_df)
    expected = [
        (-15.0, time_at(7), True, False),
        (2.0, time_at(), False, True),
        (3.0, time_at(), True, True),
    ]
    assert_rows_equal(
        recovered_df.select("value", "event_time", "was_quoted", "was_untimed"),
        expected,
    )


def test_field_profile_distinguishes_json_types_and_counts_paths_once_per_message(
    spark,
):
    body = (
        b'{"a": "12", "b": 12, "c": "{}", "d": {"e": NaN, "f": {"g": 1}, "e ": "true"}, '
        b'"d.e": 1, "h": [{"i": 1}], "\\u00e9": null, "j": 1, "j": false}'
    )
    profile_df = profile_payload_fields(
        messages(spark, [body, body, b"[1]", body + b"x", b"{}", None])
    )
    expected_types = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "d.e": "number",
        "d.e ": "string",
        "d.f": "object",
        "h": "array",
        "é": "null",
        "j": "boolean",
    }
    assert_rows_equal(
        profile_df,
        [
            (path, json_type, 2, time_at(), time_at())
            for path, json_type in expected_types.items()
        ],
    )


TEXT_STRATEGY = st.text(max_size=12)
READING_STRATEGY = st.fixed_dictionaries(
    {
        "sensor_id": st.none() | TEXT_STRATEGY,
        "sensor_type": TEXT_STRATEGY,
        "value": st.floats(allow_nan=False, allow_infinity=False),
        "event_time": st.datetimes(
            datetime(1900, 1, 1), timezones=st.just(timezone.utc)
        ),
        "location": st.builds(
            place, TEXT_STRATEGY, st.none() | TEXT_STRATEGY, TEXT_STRATEGY
        ),
        "metadata": st.dictionaries(
            TEXT_STRATEGY, st.none() | TEXT_STRATEGY, max_size=3
        ),
    }
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(READING_STRATEGY, min_size=10, max_size=20))
def test_encode_decode_round_trip_is_lossless(spark, rows):
    original_df = readings(spark, rows).drop("received_at", "origin")
    encoded_df = wire.encode_readings(original_df).toDF("payload")
    decoded_df = wire.flatten_readings(
        wire.decode_readings(encoded_df, schemas.PUBLISHED_PAYLOAD)
    )
    assert sorted(to_tuples(decoded_df.select(*original_df.columns))) == sorted(
        to_tuples(original_df)
    )
